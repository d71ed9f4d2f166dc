"""Builds the legacy dashboard extract: four sheets, header-checked, then written.

The sheets come from the marts when all eight exist, else from the six local
summaries. Every sheet's header is checked against its contract before anything is
written, so a changed mart can never silently reshape the extract.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import dashboard, summaries
from ..sources import files
from . import pipeline

LOG = logging.getLogger(__name__)

SHEET_FILES = {
    "Monthly Volume": "monthly_volume.csv",
    "Product Summary": "product_summary.csv",
    "State Summary": "state_summary.csv",
    "Response Performance": "response_performance.csv",
}
# Sort order of each sheet in the extract: (column, descending).
SHEET_ORDER = {
    "Monthly Volume": (("month_start", False),),
    "Product Summary": (("complaint_count", True), ("product", False)),
    "State Summary": (("complaint_count", True), ("state", False)),
    "Response Performance": (("year", False),),
}
SHEET_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("sheet", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("header", T.StringType()),
    ]
)


#: Workbook sheets that hold an exported mart as it is.
MART_SHEETS = {
    "Monthly Operations": "mart_monthly_operations",
    "Product Workload": "mart_product_workload",
    "Issue Workload": "mart_issue_workload",
    "Response Performance by Product": "mart_response_performance",
    "Channel Mix": "mart_channel_mix",
    "State Workload": "mart_state_workload",
    "Company Concentration": "mart_company_concentration",
    "Quality Reconciliation": "mart_data_quality_reconciliation",
}
#: Workbook sheets when the marts are not complete: the local summaries.
SUMMARY_SHEETS = {
    "Monthly Volume": "summary_monthly_volume",
    "Product Summary": "summary_product",
    "Issue Summary": "summary_issue",
    "Response Performance": "summary_response_performance",
    "Channel Mix": "summary_channel_mix",
    "State Summary": "summary_state",
}
WORKBOOK_SCHEMA = "sheet string, row_count bigint, header string, complaint_total bigint"


def build_dashboard_extract(
    spark: SparkSession,
    marts: dict[str, DataFrame] | None,
    summaries: dict[str, DataFrame] | None,
    state_names: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Check the four sheet headers, write the sheets, and report rows and header per sheet."""
    sheets = dashboard.dashboard_sheets(marts, summaries, state_names)
    for name, df in sheets.items():
        dashboard.check_schema_contract(df, dashboard.SHEET_HEADERS[name], name)
    rows = []
    for name, df in sheets.items():
        order = [
            (df[c].desc() if desc else df[c].asc()) for c, desc in SHEET_ORDER[name]
        ]
        files.write_single_csv(spark, df, f"{out_dir}/{SHEET_FILES[name]}", order, f"{out_dir}/_work")
        rows.append((name, df.count(), ",".join(df.columns)))
    return spark.createDataFrame(rows, SHEET_REPORT_SCHEMA)


def build_workbook(
    spark: SparkSession, mart_dir: str, summary_dir: str, state_names: DataFrame, out_dir: str
) -> DataFrame:
    """Write the dashboard workbook's sheets from exported files; one row per sheet.

    If all eight mart files exist, there is a sheet for each and four more in the legacy
    layout, whose headers are checked before anything is written. Otherwise the six local summaries
    take their place, and ``workbook.json`` marks the workbook as that fallback.
    ``complaint_total`` adds up a sheet's complaints, null if it counts none.
    """
    extracts = files.read_extracts(spark, mart_dir, summary_dir)
    complete = set(MART_SHEETS.values()) <= extracts.keys()
    sheets: dict[str, tuple[DataFrame, list[Column]]] = {}
    if complete:
        for sheet, name in MART_SHEETS.items():
            sheets[sheet] = extracts[name], pipeline.mart_order(name)
        for sheet, df in dashboard.dashboard_sheets(extracts, None, state_names).items():
            dashboard.check_schema_contract(df, dashboard.SHEET_HEADERS[sheet], sheet)
            sheets[sheet] = df, summaries.sort_columns(SHEET_ORDER[sheet])
    else:
        for sheet, name in SUMMARY_SHEETS.items():
            sheets[sheet] = extracts[name], summaries.sort_columns(summaries.SUMMARY_SORT[name])
    rows = []
    for sheet, (df, order) in sheets.items():
        path = f"{out_dir}/{sheet.lower().replace(' ', '_')}.csv"
        files.write_single_csv(spark, df, path, order, f"{out_dir}/_work")
        counted = [c for c in ("complaint_volume", "complaint_count") if c in df.columns]
        total = F.coalesce(F.sum(counted[0]), F.lit(0)) if counted else F.lit(None)
        row_count, complaints = df.agg(F.count(F.lit(1)), total.cast("bigint")).first()
        rows.append((sheet, row_count, ",".join(df.columns), complaints))
    source = "exported marts" if complete else "local-summary fallback"
    files.write_report(spark, {"source": source, "sheets": [row[0] for row in rows]}, f"{out_dir}/workbook.json", f"{out_dir}/_work")
    return spark.createDataFrame(rows, WORKBOOK_SCHEMA)


def publish_delivery(spark: SparkSession, delivered: DataFrame, state_names: DataFrame, root: str) -> DataFrame:
    """Load a delivery, refresh from the loaded table, export the marts and build the workbook from the files.

    Returns the workbook's sheets, or no rows if the load or any later stage fails.
    """
    nothing = spark.createDataFrame([], WORKBOOK_SCHEMA)
    try:
        pipeline.load_landing(spark, delivered, f"{root}/landing", replace=True)
    except pipeline.LoadError:
        LOG.exception("the delivery was not loaded")
        return nothing
    stages = pipeline.refresh_and_publish(spark, None, root, f"{root}/export", reuse_landing=True).collect()
    if stages[-1].status != "PASS":
        return nothing
    return build_workbook(spark, f"{root}/export", f"{root}/summary", state_names, f"{root}/workbook")


def build_dashboard_extract_from_files(
    spark: SparkSession, mart_dir: str, summary_dir: str, state_names: DataFrame, out_dir: str
) -> DataFrame:
    """The same extract built from exported files: the marts if all eight exist, else the summaries."""
    extracts = files.read_extracts(spark, mart_dir, summary_dir)
    from_marts = "mart_monthly_operations" in extracts
    return build_dashboard_extract(
        spark, extracts if from_marts else None, None if from_marts else extracts, state_names, out_dir
    )
