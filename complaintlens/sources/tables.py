"""Readers for the Parquet tables the jobs start from.

Every reader returns a lazy DataFrame over one Parquet dataset, so column pruning and
filter push-down reach the scan. Paths are always arguments.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Positional column order of the prepared extract (and of the delivered landing file).
PREPARED_COLUMNS = (
    "date_received",
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "company_public_response",
    "company",
    "state",
    "zip_code",
    "tags",
    "submitted_via",
    "date_sent_to_company",
    "company_response_to_consumer",
    "timely_response",
    "complaint_id",
    "year",
    "month_start",
    "has_company_response",
    "timely_response_flag",
)

# The 15 columns the preparation pass takes from the raw export, by name.
SOURCE_COLUMNS = PREPARED_COLUMNS[:15]

# The 11 category columns cleaned by the preparation pass.
CATEGORY_COLUMNS = (
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "company_public_response",
    "company",
    "state",
    "tags",
    "submitted_via",
    "company_response_to_consumer",
    "timely_response",
)


def table_path(table_dir: str, name: str) -> str:
    """Path of the Parquet file of table ``name`` in ``table_dir``."""
    return os.path.join(table_dir, f"{name}.parquet")


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read ``<table_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(table_dir, name))


def read_complaint_export(spark: SparkSession, table_dir: str) -> DataFrame:
    """The raw published export, one row per published record version."""
    return read_table(spark, table_dir, "complaint_export")


def read_landing_extract(spark: SparkSession, table_dir: str) -> DataFrame:
    """The delivered prepared extract, columns taken by position."""
    return read_table(spark, table_dir, "landing_extract")


def read_state_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """The fixed list of state and territory codes with their names."""
    return read_table(spark, table_dir, "state_names")


def read_product_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """The reviewed label of each product label that was ever published."""
    return read_table(spark, table_dir, "product_label_crosswalk")
