"""Dashboard sheets and measures, computed from the marts.

The marts are additive (counts, never rates), so every dashboard figure is a ratio of
sums over mart rows: re-aggregating a mart never averages rates. All inputs here are
already aggregated tables of a few thousand rows at most; windows without a partition
key (whole-selection shares and positions) run over those rows only.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import dense_volume_rank, percent, rate
from .marts import (
    MART_CHANNEL_MIX_SQL,
    MART_COMPANY_CONCENTRATION_SQL,
    MART_DATA_QUALITY_RECONCILIATION_SQL,
    MART_ISSUE_WORKLOAD_SQL,
    MART_MONTHLY_OPERATIONS_SQL,
    MART_NAMES,
    MART_PRODUCT_WORKLOAD_SQL,
    MART_RESPONSE_PERFORMANCE_SQL,
    MART_STATE_WORKLOAD_SQL,
)
from .warehouse import WAREHOUSE_CTES_SQL

# Column headers each legacy dashboard sheet must carry, in order.
SHEET_HEADERS = {
    "Monthly Volume": ("month_start", "year", "complaint_count"),
    "Product Summary": ("product", "complaint_count", "share_pct"),
    "State Summary": ("state", "complaint_count"),
    "Response Performance": (
        "year",
        "complaint_count",
        "known_public_response_count",
        "response_coverage_pct",
        "timely_yes_count",
        "timely_known_count",
        "timely_response_rate_pct",
    ),
}


class SchemaContractError(ValueError):
    """A sheet's columns differ from the header its consumers expect."""


def adapter_monthly_volume(monthly: DataFrame) -> DataFrame:
    """Monthly sheet: yyyy-MM label, year and volume from the monthly mart."""
    return monthly.select(
        F.date_format("month_start", "yyyy-MM").alias("month_start"),
        F.col("received_year").alias("year"),
        F.col("complaint_volume").alias("complaint_count"),
    )


def adapter_product_summary(product: DataFrame) -> DataFrame:
    """Product volume over all years with an unrounded 0-1 share of the total."""
    per_product = product.groupBy("product").agg(F.sum("complaint_volume").cast("bigint").alias("complaint_count"))
    total = F.sum("complaint_count").over(Window.partitionBy())
    return per_product.select("product", "complaint_count", rate("complaint_count", total).alias("share_pct"))


def adapter_state_summary(state: DataFrame, state_names: DataFrame) -> DataFrame:
    """State volume over all years; codes mapped to names, unmapped codes kept."""
    code = F.upper(F.trim(F.col("state_code")))
    coded = state.select(code.alias("_code"), "complaint_volume")
    names = state_names.select(F.col("state_code").alias("_code"), "state_name")
    joined = coded.join(names, "_code", "left")
    label = F.when(F.col("_code") == "", F.lit("Unknown")).otherwise(F.coalesce("state_name", "_code"))
    return joined.groupBy(label.alias("state")).agg(F.sum("complaint_volume").cast("bigint").alias("complaint_count"))


def adapter_response_performance(response: DataFrame) -> DataFrame:
    """Response sheet: yearly counts and percentages as ratios of summed mart counts."""
    per_year = response.groupBy(F.col("received_year").alias("year")).agg(
        F.sum("complaint_volume").cast("bigint").alias("complaint_count"),
        F.sum("company_response_count").cast("bigint").alias("known_public_response_count"),
        F.sum("timely_response_count").cast("bigint").alias("timely_yes_count"),
        F.sum("timely_response_denominator").cast("bigint").alias("timely_known_count"),
    )
    return per_year.select(
        "year",
        "complaint_count",
        "known_public_response_count",
        percent("known_public_response_count", "complaint_count").alias("response_coverage_pct"),
        "timely_yes_count",
        "timely_known_count",
        percent("timely_yes_count", "timely_known_count").alias("timely_response_rate_pct"),
    )


def dashboard_sheets(
    marts: dict[str, DataFrame] | None,
    summaries: dict[str, DataFrame] | None,
    state_names: DataFrame,
) -> dict[str, DataFrame]:
    """The four legacy sheets: from the marts if all eight exist, else from the summaries."""
    if marts is not None and all(name in marts for name in MART_NAMES):
        return {
            "Monthly Volume": adapter_monthly_volume(marts["mart_monthly_operations"]),
            "Product Summary": adapter_product_summary(marts["mart_product_workload"]),
            "State Summary": adapter_state_summary(marts["mart_state_workload"], state_names),
            "Response Performance": adapter_response_performance(marts["mart_response_performance"]),
        }
    if summaries is None:
        raise ValueError("neither all eight marts nor the summaries are available")
    return {
        "Monthly Volume": summaries["summary_monthly_volume"],
        "Product Summary": summaries["summary_product"],
        "State Summary": summaries["summary_state"],
        "Response Performance": summaries["summary_response_performance"],
    }


def check_schema_contract(df: DataFrame, columns: Iterable[str], sheet: str = "") -> None:
    """Raise unless ``df`` has exactly ``columns``, in order."""
    want = list(columns)
    if df.columns != want:
        raise SchemaContractError(f"sheet {sheet!r} has columns {df.columns}, expected {want}")


def _select_years(df: DataFrame, years, column: str = "received_year") -> DataFrame:
    return df.filter(F.col(column).isin(list(years))) if years else df


def kpi_band(monthly: DataFrame, years=None) -> DataFrame:
    """Total complaints, timely rate and coverage of the selection, as ratios of sums."""
    picked = _select_years(monthly, years)
    sums = picked.agg(
        F.sum("complaint_volume").cast("bigint").alias("total_complaints"),
        F.sum("timely_response_count").alias("_t"),
        F.sum("timely_response_denominator").alias("_d"),
        F.sum("company_response_count").alias("_c"),
    )
    return sums.select(
        "total_complaints",
        rate("_t", "_d").alias("timely_response_rate"),
        rate("_c", "total_complaints").alias("known_response_coverage_rate"),
    )


def monthly_trend(monthly: DataFrame, years=(2024, 2025)) -> DataFrame:
    """Mart rows of the selected years; comparisons were computed before the selection."""
    return _select_years(monthly, years).select(
        "month_start",
        "complaint_volume",
        "month_over_month_volume_change",
        "month_over_month_volume_growth_rate",
        "rolling_3_month_avg_complaint_volume",
    )


def product_share_of_selection(product: DataFrame, years=(2024, 2025)) -> DataFrame:
    """Products of the selected years with shares and ranks recomputed within each year."""
    picked = _select_years(product, years)
    year = Window.partitionBy("received_year")
    return picked.select(
        "received_year",
        "product",
        "complaint_volume",
        rate("complaint_volume", F.sum("complaint_volume").over(year)).alias("share_of_selected_year"),
        dense_volume_rank("complaint_volume", ["received_year"]).alias("product_volume_rank_in_year"),
    )


def top_issues(
    issue: DataFrame, product: str = "Credit file and consumer report services", k: int = 5, years=None
) -> DataFrame:
    """Issues of one product ranked at most k (ties can give more than k rows a year)."""
    picked = _select_years(issue, years).filter(
        (F.col("product") == product) & (F.col("issue_volume_rank_within_product") <= k)
    )
    return picked.select("received_year", "issue", "complaint_volume", "issue_volume_rank_within_product")


def response_by_product(response: DataFrame, years=None, products=None) -> DataFrame:
    """Timely counts and rate per year and product, summed over outcomes."""
    picked = _select_years(response, years)
    if products:
        picked = picked.filter(F.col("product").isin(list(products)))
    sums = picked.groupBy("received_year", "product").agg(
        F.sum("timely_response_count").cast("bigint").alias("timely_response_count"),
        F.sum("timely_response_denominator").cast("bigint").alias("timely_response_denominator"),
    )
    return sums.withColumn("timely_response_rate", rate("timely_response_count", "timely_response_denominator"))


def top_companies(concentration: DataFrame, k: int = 10, years=(2025,), products=None, threshold: int = 100) -> DataFrame:
    """Top k companies of the 100+ band in the selection, share of all kept companies.

    The top k is taken with ``orderBy().limit(k)`` (each task keeps its own top k before
    the merge); the selection total is one global aggregate unioned next to those k
    rows, so the window that spreads it and numbers the positions sees k + 1 rows.
    """
    picked = _select_years(concentration, years).filter(F.col("volume_threshold_band") == f"{threshold}+ complaints")
    if products:
        picked = picked.filter(F.col("product").isin(list(products)))
    per_company = picked.groupBy("company_name").agg(
        F.sum("complaint_volume").cast("bigint").alias("complaint_volume"),
        F.sum("timely_response_count").alias("_t"),
        F.sum("timely_response_denominator").alias("_d"),
    )
    top = per_company.orderBy(F.col("complaint_volume").desc(), F.col("company_name").asc()).limit(k)
    total = per_company.agg(F.sum("complaint_volume").alias("_total"), F.lit(True).alias("_is_total"))
    both = top.unionByName(total, allowMissingColumns=True)
    whole = Window.partitionBy()
    with_total = both.withColumn("_all", F.max("_total").over(whole)).filter(F.col("_is_total").isNull())
    order = Window.orderBy(F.col("complaint_volume").desc(), F.col("company_name").asc())
    return with_total.select(
        F.row_number().over(order).alias("position"),
        "company_name",
        "complaint_volume",
        rate("complaint_volume", "_all").alias("complaint_share"),
        rate("_t", "_d").alias("timely_response_rate"),
    )


# Which dashboard filter reaches which mart.
SELECTION_RULES = {
    "mart_monthly_operations": ("year",),
    "mart_product_workload": ("year",),
    "mart_issue_workload": ("year", "product"),
    "mart_response_performance": ("year", "product"),
    "mart_channel_mix": ("year", "channel"),
    "mart_state_workload": ("year", "state"),
    "mart_company_concentration": ("year", "product"),
    "mart_data_quality_reconciliation": (),
}
_FILTER_COLUMNS = {"year": "received_year", "product": "product", "state": "state_code", "channel": "submitted_via"}


def select_marts(marts: dict[str, DataFrame], years=None, products=None, states=None, channels=None):
    """Each mart filtered by the selections that reach it; an empty selection means all."""
    chosen = {"year": years, "product": products, "state": states, "channel": channels}
    out = {}
    for name, rules in SELECTION_RULES.items():
        df = marts[name]
        for rule in rules:
            if chosen[rule]:
                df = df.filter(F.col(_FILTER_COLUMNS[rule]).isin(list(chosen[rule])))
        out[name] = df
    return out


def apply_selection(
    marts: dict[str, DataFrame],
    years=(2025,),
    products=("Debt recovery",),
    states=("TX",),
    channels=("Web",),
) -> DataFrame:
    """Rows and volume left in each mart after the selection; one row per mart."""
    selected = select_marts(marts, years, products, states, channels)
    parts = []
    for name, df in selected.items():
        volume = (
            F.sum("complaint_volume").cast("bigint")
            if "complaint_volume" in df.columns
            else F.lit(None).cast("bigint")
        )
        parts.append(
            df.agg(F.count(F.lit(1)).alias("selected_rows"), volume.alias("selected_volume")).select(
                F.lit(name).alias("mart"), "selected_rows", "selected_volume"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def outcome_share(fact: DataFrame, outcome: str = "Closed with explanation") -> DataFrame:
    """Share of one outcome among complaints with a known outcome."""
    outcome_col = F.col("company_response_to_consumer")
    sums = fact.agg(
        F.count_if(outcome_col == outcome).alias("outcome_count"),
        F.count_if(outcome_col != "Unknown").alias("known_outcome_count"),
    )
    return sums.withColumn("outcome_share", rate("outcome_count", "known_outcome_count"))


def top_issues_by_month(fact: DataFrame, k: int = 3) -> DataFrame:
    """Issues ranked at most k within each (month, product) by volume; ties kept."""
    grouped = fact.groupBy("month_start", "product", "issue").agg(F.count(F.lit(1)).alias("complaint_volume"))
    ranked = grouped.withColumn("issue_rank", dense_volume_rank("complaint_volume", ["month_start", "product"]))
    return ranked.filter(F.col("issue_rank") <= k)


def _display_count(c):
    return F.format_number(F.round(c.cast("double"), 0), 0)


def format_measures(monthly: DataFrame) -> DataFrame:
    """Every mart column as display text: one-decimal percentages, separated counts, N/A."""
    out = []
    for name in monthly.columns:
        c = F.col(name)
        if name == "month_start":
            text = F.date_format(c, "yyyy-MM-dd")
        elif "_rate" in name:
            # In decimals, so that a half is rounded up as it is written (0.0725 is 7.3%).
            percent = F.round(c.cast("decimal(28,18)") * 100, 1).cast("double")
            text = F.when(c.isNotNull(), F.format_string("%.1f%%", percent))
        elif any(part in name for part in ("volume", "count", "change", "denominator")):
            text = _display_count(c)
        else:
            text = c.cast("string")
        out.append(F.coalesce(text, F.lit("N/A")).alias(name))
    return monthly.select(*out)


# Independent DuckDB statements of the fact-level dashboard measures.

OUTCOME_SHARE_SQL = WAREHOUSE_CTES_SQL + """
, s AS (SELECT CAST(count(*) FILTER (WHERE company_response_to_consumer = 'Closed with explanation') AS BIGINT) AS oc,
               CAST(count(*) FILTER (WHERE company_response_to_consumer <> 'Unknown') AS BIGINT) AS kc FROM fact)
SELECT oc AS outcome_count, kc AS known_outcome_count,
       CASE WHEN kc = 0 THEN NULL ELSE CAST(oc AS DOUBLE) / kc END AS outcome_share FROM s
"""

TOP_ISSUES_BY_MONTH_SQL = WAREHOUSE_CTES_SQL + """
, g AS (SELECT month_start, product, issue, CAST(count(*) AS BIGINT) AS complaint_volume
        FROM fact GROUP BY month_start, product, issue),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY month_start, product ORDER BY complaint_volume DESC) AS INTEGER)
        AS issue_rank FROM g)
SELECT * FROM r WHERE issue_rank <= 3
"""

# Independent DuckDB statements of the sheets and measures, over the mart statements.

ADAPTER_MONTHLY_VOLUME_SQL = f"""
SELECT strftime(month_start, '%Y-%m') AS month_start, received_year AS year, complaint_volume AS complaint_count
FROM ({MART_MONTHLY_OPERATIONS_SQL}) m
"""

ADAPTER_PRODUCT_SUMMARY_SQL = f"""
WITH g AS (SELECT product, CAST(sum(complaint_volume) AS BIGINT) AS complaint_count
        FROM ({MART_PRODUCT_WORKLOAD_SQL}) m GROUP BY product)
SELECT product, complaint_count,
       CASE WHEN sum(complaint_count) OVER () = 0 THEN NULL
            ELSE CAST(complaint_count AS DOUBLE) / sum(complaint_count) OVER () END AS share_pct
FROM g
"""

ADAPTER_STATE_SUMMARY_SQL = f"""
WITH m AS ({MART_STATE_WORKLOAD_SQL}),
c AS (SELECT upper(trim(state_code)) AS code, complaint_volume FROM m),
l AS (SELECT CASE WHEN code = '' THEN 'Unknown' ELSE coalesce(n.state_name, code) END AS state, complaint_volume
      FROM c LEFT JOIN state_names n ON n.state_code = c.code)
SELECT state, CAST(sum(complaint_volume) AS BIGINT) AS complaint_count FROM l GROUP BY state
"""

ADAPTER_RESPONSE_PERFORMANCE_SQL = f"""
WITH m AS ({MART_RESPONSE_PERFORMANCE_SQL}),
g AS (SELECT received_year AS year, CAST(sum(complaint_volume) AS BIGINT) AS complaint_count,
             CAST(sum(company_response_count) AS BIGINT) AS known_public_response_count,
             CAST(sum(timely_response_count) AS BIGINT) AS timely_yes_count,
             CAST(sum(timely_response_denominator) AS BIGINT) AS timely_known_count
      FROM m GROUP BY received_year)
SELECT year, complaint_count, known_public_response_count,
       CASE WHEN complaint_count = 0 THEN NULL
            ELSE CAST(known_public_response_count AS DOUBLE) / complaint_count * 100.0 END AS response_coverage_pct,
       timely_yes_count, timely_known_count,
       CASE WHEN timely_known_count = 0 THEN NULL
            ELSE CAST(timely_yes_count AS DOUBLE) / timely_known_count * 100.0 END AS timely_response_rate_pct
FROM g
"""

KPI_BAND_SQL = f"""
WITH m AS ({MART_MONTHLY_OPERATIONS_SQL}),
s AS (SELECT CAST(sum(complaint_volume) AS BIGINT) AS total_complaints, sum(timely_response_count) AS t,
             sum(timely_response_denominator) AS d, sum(company_response_count) AS c FROM m)
SELECT total_complaints,
       CASE WHEN d = 0 THEN NULL ELSE CAST(t AS DOUBLE) / d END AS timely_response_rate,
       CASE WHEN total_complaints = 0 THEN NULL ELSE CAST(c AS DOUBLE) / total_complaints END
         AS known_response_coverage_rate
FROM s
"""

MONTHLY_TREND_SQL = f"""
SELECT month_start, complaint_volume, month_over_month_volume_change, month_over_month_volume_growth_rate,
       rolling_3_month_avg_complaint_volume
FROM ({MART_MONTHLY_OPERATIONS_SQL}) m WHERE received_year IN (2024, 2025)
"""

PRODUCT_SHARE_OF_SELECTION_SQL = f"""
WITH m AS (SELECT * FROM ({MART_PRODUCT_WORKLOAD_SQL}) x WHERE received_year IN (2024, 2025))
SELECT received_year, product, complaint_volume,
       CAST(complaint_volume AS DOUBLE) / sum(complaint_volume) OVER (PARTITION BY received_year)
         AS share_of_selected_year,
       CAST(dense_rank() OVER (PARTITION BY received_year ORDER BY complaint_volume DESC) AS INTEGER)
         AS product_volume_rank_in_year
FROM m
"""

TOP_ISSUES_SQL = f"""
SELECT received_year, issue, complaint_volume, issue_volume_rank_within_product
FROM ({MART_ISSUE_WORKLOAD_SQL}) m
WHERE product = 'Credit file and consumer report services' AND issue_volume_rank_within_product <= 5
"""

RESPONSE_BY_PRODUCT_SQL = f"""
WITH m AS ({MART_RESPONSE_PERFORMANCE_SQL}),
g AS (SELECT received_year, product, CAST(sum(timely_response_count) AS BIGINT) AS timely_response_count,
             CAST(sum(timely_response_denominator) AS BIGINT) AS timely_response_denominator
      FROM m GROUP BY received_year, product)
SELECT *, CASE WHEN timely_response_denominator = 0 THEN NULL
               ELSE CAST(timely_response_count AS DOUBLE) / timely_response_denominator END AS timely_response_rate
FROM g
"""

TOP_COMPANIES_SQL = f"""
WITH m AS (SELECT * FROM ({MART_COMPANY_CONCENTRATION_SQL}) x
           WHERE received_year IN (2025) AND volume_threshold_band = '100+ complaints'),
g AS (SELECT company_name, CAST(sum(complaint_volume) AS BIGINT) AS complaint_volume,
             sum(timely_response_count) AS t, sum(timely_response_denominator) AS d FROM m GROUP BY company_name),
r AS (SELECT CAST(row_number() OVER (ORDER BY complaint_volume DESC, company_name ASC) AS INTEGER) AS position,
             company_name, complaint_volume,
             CAST(complaint_volume AS DOUBLE) / sum(complaint_volume) OVER () AS complaint_share,
             CASE WHEN d = 0 THEN NULL ELSE CAST(t AS DOUBLE) / d END AS timely_response_rate
      FROM g)
SELECT * FROM r WHERE position <= 10
"""

FORMAT_MEASURES_SQL = f"""
WITH m AS ({MART_MONTHLY_OPERATIONS_SQL})
SELECT strftime(month_start, '%Y-%m-%d') AS month_start,
       CAST(received_year AS VARCHAR) AS received_year,
       coalesce(format('{{:,}}', CAST(round(complaint_volume) AS BIGINT)), 'N/A') AS complaint_volume,
       coalesce(format('{{:,}}', CAST(round(timely_response_count) AS BIGINT)), 'N/A') AS timely_response_count,
       coalesce(format('{{:,}}', timely_response_denominator), 'N/A') AS timely_response_denominator,
       coalesce(printf('%.1f%%', round(timely_response_rate * 100.0, 1)), 'N/A') AS timely_response_rate,
       coalesce(format('{{:,}}', CAST(round(company_response_count) AS BIGINT)), 'N/A') AS company_response_count,
       coalesce(printf('%.1f%%', round(company_response_coverage_rate * 100.0, 1)), 'N/A')
         AS company_response_coverage_rate,
       coalesce(format('{{:,}}', CAST(round(prior_month_complaint_volume) AS BIGINT)), 'N/A')
         AS prior_month_complaint_volume,
       coalesce(format('{{:,}}', CAST(round(month_over_month_volume_change) AS BIGINT)), 'N/A')
         AS month_over_month_volume_change,
       coalesce(printf('%.1f%%', round(month_over_month_volume_growth_rate * 100.0, 1)), 'N/A')
         AS month_over_month_volume_growth_rate,
       coalesce(format('{{:,}}', CAST(round(rolling_3_month_avg_complaint_volume) AS BIGINT)), 'N/A')
         AS rolling_3_month_avg_complaint_volume
FROM m
"""

_SELECTION_PARTS = (
    ("mart_monthly_operations", MART_MONTHLY_OPERATIONS_SQL, "received_year IN (2025)", True),
    ("mart_product_workload", MART_PRODUCT_WORKLOAD_SQL, "received_year IN (2025)", True),
    ("mart_issue_workload", MART_ISSUE_WORKLOAD_SQL,
     "received_year IN (2025) AND product IN ('Debt recovery')", True),
    ("mart_response_performance", MART_RESPONSE_PERFORMANCE_SQL,
     "received_year IN (2025) AND product IN ('Debt recovery')", True),
    ("mart_channel_mix", MART_CHANNEL_MIX_SQL, "received_year IN (2025) AND submitted_via IN ('Web')", True),
    ("mart_state_workload", MART_STATE_WORKLOAD_SQL, "received_year IN (2025) AND state_code IN ('TX')", True),
    ("mart_company_concentration", MART_COMPANY_CONCENTRATION_SQL,
     "received_year IN (2025) AND product IN ('Debt recovery')", True),
    ("mart_data_quality_reconciliation", MART_DATA_QUALITY_RECONCILIATION_SQL, "TRUE", False),
)

APPLY_SELECTION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS mart, CAST(count(*) AS BIGINT) AS selected_rows, "
    + ("CAST(sum(complaint_volume) AS BIGINT)" if has_volume else "CAST(NULL AS BIGINT)")
    + f" AS selected_volume FROM ({sql}) m WHERE {condition}"
    for name, sql, condition, has_volume in _SELECTION_PARTS
)

BUILD_DASHBOARD_EXTRACT_SQL = f"""
SELECT 'Monthly Volume' AS sheet, CAST(count(*) AS BIGINT) AS row_count,
       'month_start,year,complaint_count' AS header FROM ({MART_MONTHLY_OPERATIONS_SQL}) a
UNION ALL
SELECT 'Product Summary', CAST(count(DISTINCT product) AS BIGINT), 'product,complaint_count,share_pct'
FROM ({MART_PRODUCT_WORKLOAD_SQL}) b
UNION ALL
SELECT 'State Summary', CAST(count(*) AS BIGINT), 'state,complaint_count' FROM ({ADAPTER_STATE_SUMMARY_SQL}) c
UNION ALL
SELECT 'Response Performance', CAST(count(DISTINCT received_year) AS BIGINT),
       'year,complaint_count,known_public_response_count,response_coverage_pct,timely_yes_count,'
       || 'timely_known_count,timely_response_rate_pct'
FROM ({MART_RESPONSE_PERFORMANCE_SQL}) d
"""
