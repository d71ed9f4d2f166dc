"""Runnable jobs: each takes a SparkSession and the folder holding the input tables
(``complaint_export``, ``landing_extract``, ``state_names`` as Parquet) and returns one
DataFrame. They wire readers to operators; all logic lives in operators.

Most jobs are lazy. The workflow-stage jobs (load, build, test, reconcile, export,
prepare, local summaries, dashboard extract, quarantine) write their outputs into a new
folder under the session's shared folder first, and jobs that read the fact many times
write it once; see ``complaintlens.storage``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import (
    analysis,
    daily_flow,
    dashboard,
    estimates,
    export_audit,
    marts,
    models,
    prepare,
    profiling,
    publication,
    quality,
    summaries,
    warehouse,
    workload_review,
)
from ..sources import files
from ..sources.tables import (
    read_complaint_export,
    read_landing_extract,
    read_product_labels,
    read_state_names,
    table_path,
)
from ..storage import new_run_dir, shared_root, written_once
from . import dashboard_extract, intake, local, pipeline


def landing(spark: SparkSession, table_dir: str) -> DataFrame:
    """The privacy-minimized landing rows of the delivered extract (not persisted)."""
    return warehouse.minimize_privacy(read_landing_extract(spark, table_dir))


def _windowed_star(spark: SparkSession, table_dir: str) -> dict[str, DataFrame]:
    """The layers after landing, from the delivered rows that the scan can't rule out by their date."""
    possible = warehouse.possible_rows(read_landing_extract(spark, table_dir))
    return warehouse.build_star(warehouse.minimize_privacy(possible))


def fact(spark: SparkSession, table_dir: str) -> DataFrame:
    """The complaint fact derived from the delivered extract (not persisted)."""
    return _windowed_star(spark, table_dir)["fct_complaints"]


def _enriched(spark: SparkSession, table_dir: str) -> DataFrame:
    return _windowed_star(spark, table_dir)["int_complaints_enriched"]


def stg_complaints(spark: SparkSession, table_dir: str) -> DataFrame:
    """Staged landing rows of the analysis window, with a validity flag."""
    return _windowed_star(spark, table_dir)["stg_complaints"]


def int_complaints_enriched(spark: SparkSession, table_dir: str) -> DataFrame:
    """Valid staged complaints with calendar attributes and response flags."""
    return _enriched(spark, table_dir)


def dim_date(spark: SparkSession, table_dir: str) -> DataFrame:
    """Observed received dates with their calendar attributes."""
    return warehouse.dim_date(_enriched(spark, table_dir))


def dim_company(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct company names of valid complaints."""
    return warehouse.dim_company(_enriched(spark, table_dir))


def dim_product(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct product and sub-product pairs of valid complaints."""
    return warehouse.dim_product(_enriched(spark, table_dir))


def dim_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct normalized state codes of valid complaints."""
    return warehouse.dim_state(_enriched(spark, table_dir))


def mart_monthly_operations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Monthly volume, rates, change, growth and three-row rolling mean."""
    return marts.mart_monthly_operations(fact(spark, table_dir))


def mart_product_workload(spark: SparkSession, table_dir: str) -> DataFrame:
    """Product volume per year with share, rank and timely rate."""
    return marts.mart_product_workload(fact(spark, table_dir))


def mart_issue_workload(spark: SparkSession, table_dir: str) -> DataFrame:
    """Issue volume within each year and product, with share and rank."""
    return marts.mart_issue_workload(fact(spark, table_dir))


def mart_response_performance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Timely and coverage figures per year, product and outcome."""
    return marts.mart_response_performance(fact(spark, table_dir))


def mart_channel_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Intake-channel volume per year with share and rank."""
    return marts.mart_channel_mix(fact(spark, table_dir))


def mart_state_workload(spark: SparkSession, table_dir: str) -> DataFrame:
    """State volume per year with share, rank and timely rate."""
    return marts.mart_state_workload(fact(spark, table_dir))


def mart_company_concentration(spark: SparkSession, table_dir: str) -> DataFrame:
    """Company-by-product volume per year with share, rank and 100-complaint band."""
    return marts.mart_company_concentration(fact(spark, table_dir))


def mart_data_quality_reconciliation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Four checks of the whole landing table against the fact."""
    land = landing(spark, table_dir)
    return marts.mart_data_quality_reconciliation(land, warehouse.build_star(land)["fct_complaints"])


def annual_id_reconciliation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows, distinct IDs and repeated-ID rows per year."""
    return analysis.annual_id_reconciliation(fact(spark, table_dir))


def monthly_growth(spark: SparkSession, table_dir: str) -> DataFrame:
    """Monthly volume with change and growth against the previous month row."""
    return analysis.monthly_growth(fact(spark, table_dir))


def annual_growth(spark: SparkSession, table_dir: str) -> DataFrame:
    """Annual volume with the prior year's volume and growth."""
    return analysis.annual_growth(fact(spark, table_dir))


def product_share_rank(spark: SparkSession, table_dir: str) -> DataFrame:
    """Product volume, share of year and rank."""
    return analysis.product_share_rank(fact(spark, table_dir))


def issue_volume_bands(spark: SparkSession, table_dir: str) -> DataFrame:
    """Issue volume bands and ranks within product."""
    return analysis.issue_volume_bands(fact(spark, table_dir))


def annual_response_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Annual timely rate and known-outcome coverage."""
    return analysis.annual_response_rates(fact(spark, table_dir))


def channel_share_rank(spark: SparkSession, table_dir: str) -> DataFrame:
    """Channel volume, share of year and rank."""
    return analysis.channel_share_rank(fact(spark, table_dir))


def company_concentration(spark: SparkSession, table_dir: str) -> DataFrame:
    """Companies with 100+ complaints a year, shares among them."""
    return analysis.company_concentration(fact(spark, table_dir))


def state_share_rank(spark: SparkSession, table_dir: str) -> DataFrame:
    """State volume, share of year and rank."""
    return analysis.state_share_rank(fact(spark, table_dir))


def channel_mix_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Channel shares per month and their change from the previous month."""
    return analysis.channel_mix_by_month(fact(spark, table_dir))


def reconciliation_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """The reconciliation rows ordered by check name."""
    return analysis.reconciliation_report(mart_data_quality_reconciliation(spark, table_dir))


# Preparation pass over the raw export.


def prepared(spark: SparkSession, table_dir: str) -> DataFrame:
    """The prepared extract computed from the raw export (not persisted)."""
    return prepare.prepare_extract(read_complaint_export(spark, table_dir))


def summary_monthly_volume(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct complaints per month of the prepared extract."""
    return summaries.summary_monthly_volume(prepared(spark, table_dir))


def summary_product(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct complaints per product with a rounded percentage share."""
    return summaries.summary_product(prepared(spark, table_dir))


def summary_issue(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct complaints per product and issue."""
    return summaries.summary_issue(prepared(spark, table_dir))


def summary_response_performance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-year distinct complaints, known outcomes and timeliness percentages."""
    return summaries.summary_response_performance(prepared(spark, table_dir))


def summary_channel_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct complaints per year and channel."""
    return summaries.summary_channel_mix(prepared(spark, table_dir))


def summary_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Prepared rows per state value."""
    return summaries.summary_state(prepared(spark, table_dir))


def profile_source_extent(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw export rows and the range of parseable received dates."""
    return profiling.profile_source_extent(read_complaint_export(spark, table_dir))


def profile_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows, distinct IDs, surplus rows and repeated IDs of the prepared extract."""
    return profiling.profile_duplicates(prepared(spark, table_dir))


def profile_year_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Prepared rows per year."""
    return profiling.profile_year_counts(prepared(spark, table_dir))


def profile_missingness(spark: SparkSession, table_dir: str) -> DataFrame:
    """Missing values per source column over the whole raw export."""
    return profiling.profile_missingness(read_complaint_export(spark, table_dir))


def profile_cardinality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct values per category column of the prepared extract."""
    return profiling.profile_cardinality(prepared(spark, table_dir))


def profile_top_categories(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 50 most frequent values per category column."""
    return profiling.profile_top_categories(prepared(spark, table_dir))


def profile_qa_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ten labelled QA figures of the preparation."""
    export = read_complaint_export(spark, table_dir)
    return profiling.profile_qa_summary(export, prepare.prepare_extract(export))


def profile_landing(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows, distinct raw and parsed IDs, unparseable IDs and dates of the landing."""
    return profiling.profile_landing(landing(spark, table_dir))


# Checks over the warehouse layers (lazy; nothing is written).


def _star(spark: SparkSession, table_dir: str) -> dict[str, DataFrame]:
    """All layers lazily (for jobs that read few of them or only their schemas)."""
    land = landing(spark, table_dir)
    star = warehouse.build_star(land)
    return {"landing": land, **star, **marts.build_marts(land, star["fct_complaints"])}


#: Fact columns that no mart, dimension or check of totals reads.
UNREAD = ("sub_issue", "company_public_response", "date_sent_to_company", "loaded_at")


#: To be raised when the fact's rules or columns change, so that facts written before are not taken for current ones.
FACT_LAYOUT = 1


def _star_on_written_fact(spark: SparkSession, table_dir: str) -> dict[str, DataFrame]:
    """Fact, dimensions and marts, with the fact parsed once and written as year-partitioned Parquet.

    For jobs that read the fact many times. A fact that was written from the same delivery is
    used again. Each consumer reads only its columns of the written fact (and only the years it
    filters on) instead of re-parsing the raw text. Dimensions and marts are derived from it.
    """
    land = landing(spark, table_dir)
    star = _windowed_star(spark, table_dir)
    fact_rows = star["fct_complaints"].drop(*UNREAD)
    # The same delivery gives the same fact: it is found again by the fingerprint of its input.
    made_from = files.table_fingerprint(spark, table_path(table_dir, "landing_extract"))
    root = f"{shared_root(spark)}/complaintlens/fact-{FACT_LAYOUT}/{made_from}"
    folder = files.current_version(spark, f"{root}/fct_complaints")
    if folder is None:
        clustered = fact_rows.sortWithinPartitions(*warehouse.FACT_ORDER)
        folder = files.write_table_version(
            spark, clustered, f"{root}/fct_complaints", f"{root}/_work", partition_by=("received_year",)
        )
    written = spark.read.schema(fact_rows.schema).parquet(folder).select(*fact_rows.columns)
    return {
        "landing": land,
        "stg_complaints": star["stg_complaints"],
        "fct_complaints": written,
        **warehouse.dimensions(written),
        **marts.build_marts(land, written),
    }


def check_calendar_fields(spark: SparkSession, table_dir: str) -> DataFrame:
    """Staged rows whose source year or month disagrees with the received date."""
    return quality.check_calendar_fields(stg_complaints(spark, table_dir))


def check_mart_volume_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """A row only when fact rows and the monthly mart total differ."""
    f = fact(spark, table_dir)
    return quality.check_mart_volume_totals(f, marts.mart_monthly_operations(f))


def check_fact_relationships(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fact values missing from the date, company or state dimension."""
    t = _star_on_written_fact(spark, table_dir)
    return quality.check_fact_relationships(t["fct_complaints"], t["dim_date"], t["dim_company"], t["dim_state"])


def check_duplicate_complaint_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Complaint IDs on more than one fact row."""
    return quality.check_duplicate_complaint_ids(fact(spark, table_dir))


def check_accepted_values(spark: SparkSession, table_dir: str) -> DataFrame:
    """Staged timeliness values and reconciliation statuses outside their sets."""
    t = _star(spark, table_dir)
    return quality.check_accepted_values_report(t["stg_complaints"], t["mart_data_quality_reconciliation"])


def check_privacy_fields(spark: SparkSession, table_dir: str) -> DataFrame:
    """Column names of every output after landing, named after the job that produces it."""
    t = _star(spark, table_dir)
    tables = {
        "load_landing": t["landing"],
        "stg_complaints": t["stg_complaints"],
        "int_complaints_enriched": t["int_complaints_enriched"],
        "build_warehouse": t["fct_complaints"],
        **{name: t[name] for name in ("dim_date", "dim_company", "dim_product", "dim_state")},
        **{name: t[name] for name in marts.MART_NAMES},
        "prepare_extract": prepared(spark, table_dir),
    }
    return quality.check_privacy_fields(spark, tables)


def reconcile_summaries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Eight checks of the prepared extract against two summaries."""
    p = prepared(spark, table_dir)
    return quality.reconcile_summaries(p, summaries.summary_monthly_volume(p), summaries.summary_state(p))


def reconcile_dashboard(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fact totals against the marts the dashboard reads."""
    t = _star_on_written_fact(spark, table_dir)
    return quality.reconcile_dashboard(t["fct_complaints"], t)


# Dashboard sheets and measures over the marts.


def adapter_monthly_volume(spark: SparkSession, table_dir: str) -> DataFrame:
    """The legacy monthly-volume sheet."""
    return dashboard.adapter_monthly_volume(mart_monthly_operations(spark, table_dir))


def adapter_product_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The legacy product sheet with an unrounded 0-1 share."""
    return dashboard.adapter_product_summary(mart_product_workload(spark, table_dir))


def adapter_state_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The legacy state sheet with codes mapped to names."""
    return dashboard.adapter_state_summary(mart_state_workload(spark, table_dir), read_state_names(spark, table_dir))


def adapter_response_performance(spark: SparkSession, table_dir: str) -> DataFrame:
    """The legacy response sheet as ratios of sums."""
    return dashboard.adapter_response_performance(mart_response_performance(spark, table_dir))


def kpi_band(spark: SparkSession, table_dir: str) -> DataFrame:
    """Headline total, timely rate and coverage."""
    return dashboard.kpi_band(mart_monthly_operations(spark, table_dir))


def monthly_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    """Monthly trend rows of 2024-2025, comparisons computed before the selection."""
    return dashboard.monthly_trend(mart_monthly_operations(spark, table_dir))


def product_share_of_selection(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ranked products of 2024-2025 with shares within each year."""
    return dashboard.product_share_of_selection(mart_product_workload(spark, table_dir))


def top_issues(spark: SparkSession, table_dir: str) -> DataFrame:
    """Top five issue ranks of the credit-reporting product per year."""
    return dashboard.top_issues(mart_issue_workload(spark, table_dir))


def response_by_product(spark: SparkSession, table_dir: str) -> DataFrame:
    """Timely counts and rate per year and product."""
    return dashboard.response_by_product(mart_response_performance(spark, table_dir))


def top_companies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Top ten 100+ companies of 2025 with shares of the selection."""
    return dashboard.top_companies(mart_company_concentration(spark, table_dir))


def apply_selection(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows and volume left in each mart after the dashboard filters."""
    return dashboard.apply_selection(_star_on_written_fact(spark, table_dir))


def outcome_share(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of 'Closed with explanation' among known outcomes."""
    return dashboard.outcome_share(fact(spark, table_dir))


def top_issues_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Top three issue ranks per product and month."""
    return dashboard.top_issues_by_month(fact(spark, table_dir))


def format_measures(spark: SparkSession, table_dir: str) -> DataFrame:
    """Display text of the monthly mart."""
    return dashboard.format_measures(mart_monthly_operations(spark, table_dir))


# Reviews of the workload.


def workload_growth_drivers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each product and issue's part in the growth of a year."""
    return workload_review.workload_growth_drivers(fact(spark, table_dir))


def mart_cross_filter(spark: SparkSession, table_dir: str) -> DataFrame:
    """Additive counts that year, product, state and channel filters all reach."""
    return workload_review.mart_cross_filter(fact(spark, table_dir))


def company_timeliness_vs_product_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Late answers of larger companies against those their products explain."""
    return workload_review.company_timeliness_vs_product_mix(fact(spark, table_dir))


def credit_reporting_crosswalk_volume(spark: SparkSession, table_dir: str) -> DataFrame:
    """Monthly credit-reporting volume under one reviewed label."""
    labels = read_product_labels(spark, table_dir)
    return workload_review.credit_reporting_crosswalk_volume(fact(spark, table_dir), labels)


def complaint_version_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The written history of every complaint's versions."""
    history = workload_review.complaint_version_history(read_complaint_export(spark, table_dir))
    return written_once(history, "complaint_versions")


def forwarding_backlog_by_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """Complaints of each product that wait to be forwarded, day by day."""
    return daily_flow.forwarding_backlog_by_day(fact(spark, table_dir))


def web_intake_health(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each day's web intake against its weekday's usual level."""
    return daily_flow.web_intake_health(fact(spark, table_dir))


def monthly_figures_as_published(spark: SparkSession, table_dir: str) -> DataFrame:
    """Monthly figures as they stood at each monthly refresh."""
    return publication.monthly_figures_as_published(workload_review.complaint_version_history(read_complaint_export(spark, table_dir)))


def category_label_timeline(spark: SparkSession, table_dir: str) -> DataFrame:
    """First and last use of each product and issue label."""
    return publication.category_label_timeline(read_complaint_export(spark, table_dir), read_product_labels(spark, table_dir))


def recent_volume_nowcast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated final volume of months that are still being published."""
    return publication.recent_volume_nowcast(read_complaint_export(spark, table_dir))


def publish_current_complaints(spark: SparkSession, table_dir: str) -> DataFrame:
    """The exported response mart of all complaints in their newest version."""
    exported = intake.publish_current_complaints(spark, read_complaint_export(spark, table_dir), new_run_dir(spark, "current_complaints"))
    mart = "mart_response_performance"
    return exported[mart] if exported else spark.createDataFrame([], files.MART_FILE_SCHEMAS[mart])


# Audits of the raw export as a sequence of daily files.


def export_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Writes the quarantined rows to their own table and returns what was written."""
    root = new_run_dir(spark, "export_quarantine")
    rows = export_audit.export_quarantine(read_complaint_export(spark, table_dir))
    folder = files.write_table_version(spark, rows, f"{root}/quarantine", f"{root}/_work")
    return spark.read.parquet(folder)


def publication_lag_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Time to first publication per received month."""
    return export_audit.publication_lag_by_month(read_complaint_export(spark, table_dir))


def late_rows_by_export_file(spark: SparkSession, table_dir: str) -> DataFrame:
    """Late and unparseable rows per export file."""
    return export_audit.late_rows_by_export_file(read_complaint_export(spark, table_dir))


def response_update_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Complaints whose outcome changed between first and newest version."""
    return export_audit.response_update_audit(read_complaint_export(spark, table_dir))


def export_file_load_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows, distinct, new and republished IDs per export file."""
    return export_audit.export_file_load_audit(read_complaint_export(spark, table_dir))


# Approximate figures and predictive jobs.


def approx_distinct_ids_by_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sketch estimate of distinct complaints per received year."""
    return estimates.approx_distinct_ids_by_year(read_complaint_export(spark, table_dir))


def approx_top_companies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Companies holding at least 2% of a year's complaints."""
    return estimates.approx_top_companies(fact(spark, table_dir))


def approx_company_volume_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of company volumes per year."""
    return estimates.approx_company_volume_quantiles(fact(spark, table_dir))


def timely_response_risk_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Untimely-response scores of 2025 complaints learned from earlier years."""
    return models.timely_response_risk_model(fact(spark, table_dir))


def monthly_volume_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Forecast monthly volume of 2025 from earlier months."""
    return models.monthly_volume_forecast(mart_monthly_operations(spark, table_dir))


# Whole workflow stages. Each run writes into a new folder under the session's shared
# working folder (``spark.checkpoint.dir``) and returns what the stage produced.


def _built(spark: SparkSession, table_dir: str, purpose: str) -> tuple[str, pipeline.Warehouse]:
    root = new_run_dir(spark, purpose)
    land = pipeline.load_landing(spark, read_landing_extract(spark, table_dir), f"{root}/landing")
    return root, pipeline.build_warehouse(spark, land, root)


def load_landing(spark: SparkSession, table_dir: str) -> DataFrame:
    """Loads the delivered extract into a new landing table and returns it."""
    root = new_run_dir(spark, "load_landing")
    return pipeline.load_landing(spark, read_landing_extract(spark, table_dir), f"{root}/landing")


def build_warehouse(spark: SparkSession, table_dir: str) -> DataFrame:
    """Loads, builds fact, dimensions and marts, and returns the written fact."""
    _, built = _built(spark, table_dir, "build_warehouse")
    return built["fct_complaints"]


def run_quality_suite(spark: SparkSession, table_dir: str) -> DataFrame:
    """Loads and builds, then runs the 31 declared checks."""
    _, built = _built(spark, table_dir, "run_quality_suite")
    return pipeline.quality_suite(built)


def publish_gate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Loads and builds, then runs the six reconciliation checks and writes the evidence."""
    root, built = _built(spark, table_dir, "publish_gate")
    _, results = pipeline.publish_gate(spark, built, f"{root}/evidence/publish_gate.json")
    return results


def export_marts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Loads, builds and gates, then exports the marts if the gate passes."""
    root, built = _built(spark, table_dir, "export_marts")
    status, _ = pipeline.publish_gate(spark, built, f"{root}/evidence/publish_gate.json")
    return pipeline.export_marts(spark, built, f"{root}/export", status)


def refresh_and_publish(spark: SparkSession, table_dir: str) -> DataFrame:
    """The whole refresh with one status row per stage."""
    root = new_run_dir(spark, "refresh_and_publish")
    return pipeline.refresh_and_publish(spark, read_landing_extract(spark, table_dir), root, f"{root}/export")


def prepare_extract(spark: SparkSession, table_dir: str) -> DataFrame:
    """Writes the prepared extract and its profile report, returns the extract."""
    root = new_run_dir(spark, "prepare_extract")
    return local.run_prepare(spark, read_complaint_export(spark, table_dir), root)


def build_local_summaries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Prepares, loads the typed table and writes the six summary files."""
    root = new_run_dir(spark, "build_local_summaries")
    extract = local.run_prepare(spark, read_complaint_export(spark, table_dir), f"{root}/prepare")
    return local.run_local_summaries(spark, extract, f"{root}/local")


def profile_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Prepares the extract and returns the figures of the profile report that was written with it."""
    root = new_run_dir(spark, "profile_report")
    local.run_prepare(spark, read_complaint_export(spark, table_dir), root)
    return local.read_profile_report(spark, root)


def summary_extract_fallback(spark: SparkSession, table_dir: str) -> DataFrame:
    """Writes the six local summaries and builds the dashboard workbook from them, as no marts are exported."""
    root = new_run_dir(spark, "summary_extract_fallback")
    extract = written_once(prepared(spark, table_dir), "prepared_extract")
    local.export_summaries(spark, summaries.build_summaries(extract), f"{root}/summary", f"{root}/_work")
    return dashboard_extract.build_workbook(
        spark, f"{root}/export", f"{root}/summary", read_state_names(spark, table_dir), f"{root}/workbook"
    )


def build_dashboard_extract(spark: SparkSession, table_dir: str) -> DataFrame:
    """Loads and builds, then writes the four header-checked dashboard sheets."""
    root, built = _built(spark, table_dir, "build_dashboard_extract")
    return dashboard_extract.build_dashboard_extract(
        spark, built.tables, None, read_state_names(spark, table_dir), f"{root}/dashboard"
    )
