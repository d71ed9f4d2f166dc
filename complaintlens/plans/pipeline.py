"""The refresh workflow: load, build, test, reconcile, export.

Each stage writes whole new table versions under a root folder and later stages read
what was written, so the fact is computed once and every mart, check and export scans
compact Parquet instead of re-deriving the fact from raw text. A table's new version
becomes live only after it was written (and, for the landing, validated), so a failed
run never leaves a half-replaced table behind. Only small check results are collected
on the Spark driver.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import marts as mart_ops
from ..operators import quality, warehouse
from ..sources import files

LOG = logging.getLogger(__name__)

# Tables written by the build stage, with their Parquet partition columns.
BUILT_TABLES = {
    "fct_complaints": ("received_year",),
    "dim_date": (),
    "dim_company": (),
    "dim_product": (),
    "dim_state": (),
    **{name: () for name in mart_ops.MART_NAMES},
}

# How many table writes of one build run at the same time.
PARALLEL_WRITES = 4

# Key columns appended to each mart's sort order so exported files are deterministic.
MART_KEYS = {
    "mart_monthly_operations": ("month_start",),
    "mart_product_workload": ("received_year", "product"),
    "mart_issue_workload": ("received_year", "product", "issue"),
    "mart_response_performance": ("received_year", "product", "company_response_to_consumer"),
    "mart_channel_mix": ("received_year", "submitted_via"),
    "mart_state_workload": ("received_year", "state_code"),
    "mart_company_concentration": ("received_year", "company_name", "product"),
    "mart_data_quality_reconciliation": ("check_name",),
}


class LoadError(RuntimeError):
    """The landing load was refused or its input is unusable."""


@dataclass
class Warehouse:
    """Live tables of one warehouse root, as DataFrames over their written versions."""

    root: str
    tables: dict[str, DataFrame] = field(default_factory=dict)
    #: Rows that fail the row tests of a table, counted while the fact was written.
    observed: dict[str, dict[str, int]] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def _work(root: str) -> str:
    return f"{root}/_work"


def load_landing(
    spark: SparkSession,
    delivered: DataFrame,
    target: str,
    replace: bool = False,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load the delivered extract into the landing table at ``target``.

    Refuses a non-empty live table unless ``replace``; a malformed delivery (wrong
    number of columns here, or a bad CSV row under FAILFAST reading) aborts; a load of
    zero rows fails; the new version is validated before it replaces the live one.
    """
    existing = files.read_table_version(spark, target)
    if existing is not None and not replace and not existing.isEmpty():
        raise LoadError(f"landing table {target} is not empty; pass replace=True to reload")
    try:
        landing = warehouse.minimize_privacy(delivered, loaded_at)
    except ValueError as err:
        raise LoadError(str(err)) from err

    def validate(written: DataFrame) -> None:
        if written.isEmpty():
            raise LoadError("the load produced zero rows")

    folder = files.write_table_version(spark, landing, target, f"{target}/_work", validate=validate)
    return spark.read.parquet(folder)


def build_warehouse(spark: SparkSession, landing: DataFrame, root: str) -> Warehouse:
    """Rebuild fact, dimensions and marts in full under ``root`` from the landing table.

    Staging and enriched rows are views (lazy DataFrames); the fact is written once,
    partitioned by received year, and everything downstream reads the written fact.
    The same pass counts the landing, staged and fact rows that fail a row test.
    """
    star = warehouse.build_star(landing)
    out = Warehouse(root, {"landing": landing, "stg_complaints": star["stg_complaints"]})
    out.tables["int_complaints_enriched"] = star["int_complaints_enriched"]

    def publish(name: str, df: DataFrame) -> DataFrame:
        folder = files.write_table_version(
            spark, df, f"{root}/{name}", _work(root), partition_by=BUILT_TABLES[name]
        )
        written = spark.read.parquet(folder)
        return written.select(*df.columns)

    # Each task sorts its fact rows by month before writing (no shuffle), so Parquet
    # row-group statistics let month and date filters skip most of each year's files.
    observations = {name: Observation(f"{name}-{uuid.uuid4().hex}") for name in ("landing", "stg_complaints", "fct_complaints")}

    def watched(name: str, df: DataFrame) -> DataFrame:
        return df.observe(observations[name], *quality.failure_counts(name))

    staged = watched("stg_complaints", warehouse.stg_complaints(watched("landing", landing)))
    rows = watched("fct_complaints", warehouse.fct_complaints(warehouse.int_complaints_enriched(staged)))
    fact = publish("fct_complaints", rows.sortWithinPartitions(*warehouse.FACT_ORDER))
    out.tables["fct_complaints"] = fact
    out.observed = {name: observation.get for name, observation in observations.items()}
    pending = {**warehouse.dimensions(fact), **mart_ops.build_marts(landing, fact)}
    # Dimensions and marts are independent jobs over the written fact; submitting them
    # together lets the scheduler overlap their small tail stages.
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        futures = {name: pool.submit(publish, name, df) for name, df in pending.items()}
        for name, future in futures.items():
            out.tables[name] = future.result()
    return out


def quality_suite(built: Warehouse) -> DataFrame:
    """The 31 declared checks over a built warehouse."""
    return quality.run_quality_suite(built.tables, built.observed)


def gate_results(built: Warehouse) -> DataFrame:
    """The six reconciliation rows of a built warehouse."""
    return quality.reconcile_pipeline(built["landing"], built["fct_complaints"], built.tables)


def publish_gate(spark: SparkSession, built: Warehouse, evidence_path: str) -> tuple[str, DataFrame]:
    """Run the six reconciliation checks, write the evidence report, return the overall status."""
    results = gate_results(built)
    rows = [r.asDict() for r in results.collect()]
    status = "PASS" if rows and all(r["status"] == "PASS" for r in rows) else "FAIL"
    files.write_report(spark, {"overall_status": status, "checks": rows}, evidence_path, _work(built.root))
    schema = results.schema
    return status, spark.createDataFrame(rows, schema)


EXPORT_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def mart_order(name: str) -> list[Column]:
    """The order of an exported mart's rows: its stated order, then its key."""
    stated = mart_ops.MART_SORT_KEYS[name]
    return [F.col(k.lower()).asc_nulls_first() for k in (*stated, *(k for k in MART_KEYS[name] if k not in stated))]


def export_marts(
    spark: SparkSession, built: Warehouse, export_dir: str, gate_status: str
) -> DataFrame:
    """Write each mart as one sorted CSV file with a lower-case header, only if the gate passed."""
    if gate_status != "PASS":
        return spark.createDataFrame([], EXPORT_SCHEMA)
    written = []
    for name in mart_ops.MART_NAMES:
        df = built[name]
        files.write_single_csv(spark, df, f"{export_dir}/{name}.csv", mart_order(name), _work(built.root))
        written.append((f"{name}.csv", df.count()))
    return spark.createDataFrame(written, EXPORT_SCHEMA)


STAGES = ("load", "build", "test", "reconcile", "export")
STAGE_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def refresh_and_publish(
    spark: SparkSession,
    delivered: DataFrame | None,
    root: str,
    export_dir: str,
    reuse_landing: bool = False,
) -> DataFrame:
    """Run the stages in order, stopping at the first failure; one status row per stage.

    With ``reuse_landing`` the load is skipped and the live landing table under
    ``root`` is used (the skipped load counts as passed).
    """
    status: dict[str, str] = {}
    landing = None
    try:
        if reuse_landing:
            landing = files.read_table_version(spark, f"{root}/landing")
            if landing is None:
                raise LoadError("no landing table to reuse")
            status["load"] = "SKIPPED"
        else:
            landing = load_landing(spark, delivered, f"{root}/landing", replace=True)
            status["load"] = "PASS"
    except Exception:
        LOG.exception("stage load failed")
        status["load"] = "FAIL"
    if status["load"] != "FAIL":
        try:
            built = build_warehouse(spark, landing, root)
            status["build"] = "PASS"
        except Exception:
            LOG.exception("stage build failed")
            status["build"] = "FAIL"
    if status.get("build") == "PASS":
        try:
            status["test"] = quality.overall_status(quality_suite(built))
        except Exception:
            LOG.exception("stage test failed")
            status["test"] = "FAIL"
    if status.get("test") == "PASS":
        try:
            status["reconcile"], _ = publish_gate(spark, built, f"{root}/evidence/publish_gate.json")
        except Exception:
            LOG.exception("stage reconcile failed")
            status["reconcile"] = "FAIL"
    if status.get("reconcile") == "PASS":
        try:
            export_marts(spark, built, export_dir, "PASS")
            status["export"] = "PASS"
        except Exception:
            LOG.exception("stage export failed")
            status["export"] = "FAIL"
    rows = [(i + 1, stage, status.get(stage, "SKIPPED")) for i, stage in enumerate(STAGES)]
    return spark.createDataFrame(rows, STAGE_SCHEMA)


# Independent DuckDB statements of the stage results over the raw tables.

_GATE_PASSES_SQL = f"(SELECT bool_and(status = 'PASS') FROM ({quality.PUBLISH_GATE_SQL}) g)"
_SUITE_PASSES_SQL = f"(SELECT bool_and(status = 'PASS') FROM ({quality.RUN_QUALITY_SUITE_SQL}) s)"

_MART_SQL = (
    ("mart_monthly_operations", mart_ops.MART_MONTHLY_OPERATIONS_SQL),
    ("mart_product_workload", mart_ops.MART_PRODUCT_WORKLOAD_SQL),
    ("mart_issue_workload", mart_ops.MART_ISSUE_WORKLOAD_SQL),
    ("mart_response_performance", mart_ops.MART_RESPONSE_PERFORMANCE_SQL),
    ("mart_channel_mix", mart_ops.MART_CHANNEL_MIX_SQL),
    ("mart_state_workload", mart_ops.MART_STATE_WORKLOAD_SQL),
    ("mart_company_concentration", mart_ops.MART_COMPANY_CONCENTRATION_SQL),
    ("mart_data_quality_reconciliation", mart_ops.MART_DATA_QUALITY_RECONCILIATION_SQL),
)

EXPORT_MARTS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{name}.csv' AS file_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql}) m) c "
    f"WHERE {_GATE_PASSES_SQL}"
    for name, sql in _MART_SQL
)

REFRESH_AND_PUBLISH_SQL = f"""
WITH s AS (
  SELECT (SELECT count(*) FROM landing_extract) > 0 AS loaded, {_SUITE_PASSES_SQL} AS tested,
         {_GATE_PASSES_SQL} AS reconciled
)
SELECT 1 AS step, 'load' AS stage, CASE WHEN loaded THEN 'PASS' ELSE 'FAIL' END AS status FROM s
UNION ALL SELECT 2, 'build', CASE WHEN loaded THEN 'PASS' ELSE 'SKIPPED' END FROM s
UNION ALL SELECT 3, 'test', CASE WHEN NOT loaded THEN 'SKIPPED' WHEN tested THEN 'PASS' ELSE 'FAIL' END FROM s
UNION ALL SELECT 4, 'reconcile',
  CASE WHEN NOT loaded OR NOT tested THEN 'SKIPPED' WHEN reconciled THEN 'PASS' ELSE 'FAIL' END FROM s
UNION ALL SELECT 5, 'export', CASE WHEN loaded AND tested AND reconciled THEN 'PASS' ELSE 'SKIPPED' END FROM s
"""
