"""Each job against an independently written DuckDB statement of the same result."""

import os

import pytest

from complaintlens.operators import (
    profiling,
    quality,
    warehouse,
)
from complaintlens.plans import jobs
from frames import compare
ORDERED = {"reconciliation_report"}


# Layers that carry the load time: compared without it, since it is the wall clock.
LOAD_TIME_CASES = {
    "landing": (jobs.landing, "SELECT * EXCLUDE (loaded_at) FROM landing"),
    "stg_complaints": (jobs.stg_complaints, "SELECT * EXCLUDE (loaded_at) FROM stg"),
    "int_complaints_enriched": (jobs.int_complaints_enriched, "SELECT * EXCLUDE (loaded_at) FROM enriched"),
    "fct_complaints": (jobs.fact, "SELECT * EXCLUDE (loaded_at) FROM fact"),
}


@pytest.mark.parametrize("name", sorted(LOAD_TIME_CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_layers_match_their_sql_statement(spark, data_root, name, folder):
    table_dir = os.path.join(data_root, folder)
    if not os.path.isdir(table_dir):
        pytest.skip(f"no {folder} tables")
    job, select = LOAD_TIME_CASES[name]
    compare(job(spark, table_dir).drop("loaded_at"), table_dir, warehouse.WAREHOUSE_CTES_SQL + select)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_pass_export_figures_match_the_profiles(spark, data_root, folder):
    table_dir = os.path.join(data_root, folder)
    export = spark.read.parquet(os.path.join(table_dir, "complaint_export.parquet"))
    figures = profiling.export_figures(export)
    compare(profiling.extent_of(figures), table_dir, profiling.PROFILE_SOURCE_EXTENT_SQL)
    compare(profiling.missingness_of(figures), table_dir, profiling.PROFILE_MISSINGNESS_SQL)
