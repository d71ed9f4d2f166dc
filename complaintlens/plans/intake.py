"""From delivered CSV files to the warehouse.

A published complaint CSV has quoted fields with line breaks, so one file is read by one task. It
is therefore converted once, to Parquet with the 15 source columns; all later work is parallel and
reads only what it needs. The prepared extract made from it is delivered as CSV and loaded by
position. A malformed row stops the load, and the landing table that was live before stays live.

The daily export files hold republished complaints several times, which the publish gate refuses.
``publish_current_complaints`` takes each complaint's newest version through all stages instead.
"""

from __future__ import annotations

import logging

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ..operators import prepare, publication
from ..operators.marts import MART_RESPONSE_PERFORMANCE_SQL
from ..sources import files
from . import local, pipeline

LOG = logging.getLogger(__name__)


def prepare_source_csv(spark: SparkSession, csv_path: str, root: str) -> str:
    """Replaces the prepared extract under ``root`` with that of a published CSV; returns its folder."""
    source = spark.read.parquet(files.land_source_csv(spark, csv_path, f"{root}/source", f"{root}/_work"))
    return local.write_prepared(spark, prepare.prepare_extract(source), root)


def load_delivery_csv(
    spark: SparkSession, csv_path: str, target: str, replace: bool = False, compression: str | None = None
) -> DataFrame:
    """Loads a delivered prepared extract (CSV, read by position) into the landing table at ``target``."""
    try:
        return pipeline.load_landing(spark, files.read_landing_csv(spark, csv_path, compression), target, replace)
    except (PySparkException, Py4JError) as error:
        raise pipeline.LoadError(f"the delivery {csv_path} can't be read: {error}") from error


def marts_from_source_csv(spark: SparkSession, csv_path: str, root: str) -> pipeline.Warehouse:
    """The whole way under ``root``: prepare a published CSV, deliver and load it, build fact, dimensions and marts."""
    delivered = prepare_source_csv(spark, csv_path, f"{root}/prepared")
    landing = load_delivery_csv(spark, delivered, f"{root}/landing", replace=True)
    return pipeline.build_warehouse(spark, landing, root)


def publish_current_complaints(spark: SparkSession, export: DataFrame, root: str) -> dict[str, DataFrame]:
    """Prepares, loads, builds, checks and exports each complaint's newest version, all under ``root``.

    Returns the exported marts as read from their files, or none if a stage failed; a load without any complaint in the
    window does. Rows without a usable ID are left out.
    """
    delivered = local.write_prepared(spark, prepare.prepare_extract(publication.current_complaints(export)), f"{root}/prepared")
    try:
        load_delivery_csv(spark, delivered, f"{root}/landing", replace=True)
    except pipeline.LoadError:
        LOG.exception("the current complaints were not loaded")
        return {}
    stages = pipeline.refresh_and_publish(spark, None, root, f"{root}/export", reuse_landing=True).collect()
    if stages[-1].status != "PASS":
        return {}
    return files.read_extracts(spark, f"{root}/export", f"{root}/summary")


_PREPARED_SQL = prepare.PREPARE_EXTRACT_SQL.replace("FROM complaint_export", f"FROM ({publication.CURRENT_COMPLAINTS_SQL}) n")
PUBLISH_CURRENT_COMPLAINTS_SQL = MART_RESPONSE_PERFORMANCE_SQL.replace("FROM landing_extract", f"""FROM (
  SELECT * REPLACE (CAST(year AS VARCHAR) AS year, CAST(has_company_response AS VARCHAR) AS has_company_response)
  FROM ({_PREPARED_SQL}) p) d""")
