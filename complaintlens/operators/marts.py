"""The eight reporting marts built from the complaint fact.

Every mart aggregates first (partial aggregation on each task, one shuffle on the
group key) and only then applies windows for shares, ranks, lags and moving means,
so windows see group rows, never raw complaints. Rates are ratios of counts with a
null result on a zero denominator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import (
    count_where,
    dense_volume_rank,
    growth,
    rate,
    share_of,
    timely_measures,
)
from ..functions.parsing import parse_complaint_id
from .warehouse import WAREHOUSE_CTES_SQL

MART_NAMES = (
    "mart_monthly_operations",
    "mart_product_workload",
    "mart_issue_workload",
    "mart_response_performance",
    "mart_channel_mix",
    "mart_state_workload",
    "mart_company_concentration",
    "mart_data_quality_reconciliation",
)

# Sort keys of each mart's published file.
MART_SORT_KEYS = {
    "mart_monthly_operations": ("month_start",),
    "mart_product_workload": ("received_year", "product"),
    "mart_issue_workload": ("received_year", "product", "issue_volume_rank_within_product"),
    "mart_response_performance": ("received_year", "product", "company_response_to_consumer"),
    "mart_channel_mix": ("received_year", "channel_volume_rank_in_year"),
    "mart_state_workload": ("received_year", "state_volume_rank_in_year"),
    "mart_company_concentration": ("received_year", "company_volume_rank_in_year"),
    "mart_data_quality_reconciliation": ("check_name",),
}

VOLUME = "complaint_volume"


def _volume():
    return F.count(F.lit(1)).alias(VOLUME)


def _timely_rate():
    return rate("timely_response_count", "timely_response_denominator").alias("timely_response_rate")


def monthly_volume_window():
    """Months in ascending order. The window is unpartitioned on purpose: it runs over
    one row per month (tens of rows), after the aggregate."""
    return Window.orderBy("month_start")


def mart_monthly_operations(fact: DataFrame) -> DataFrame:
    """Monthly volume, timely and coverage rates, prior-row change and growth, 3-row mean."""
    monthly = fact.groupBy("month_start", "received_year").agg(
        _volume(),
        *timely_measures(),
        count_where(F.col("has_company_response") == 1).alias("company_response_count"),
    )
    w = monthly_volume_window()
    prior = F.lag(VOLUME).over(w)
    return monthly.select(
        "month_start",
        "received_year",
        VOLUME,
        "timely_response_count",
        "timely_response_denominator",
        _timely_rate(),
        "company_response_count",
        rate("company_response_count", VOLUME).alias("company_response_coverage_rate"),
        prior.alias("prior_month_complaint_volume"),
        (F.col(VOLUME) - prior).alias("month_over_month_volume_change"),
        growth(F.col(VOLUME), prior).alias("month_over_month_volume_growth_rate"),
        F.avg(VOLUME).over(w.rowsBetween(-2, 0)).alias("rolling_3_month_avg_complaint_volume"),
    )


def mart_product_workload(fact: DataFrame) -> DataFrame:
    """Product volume per year with share, dense rank and timely rate."""
    grouped = fact.groupBy("received_year", "product").agg(_volume(), *timely_measures())
    return grouped.select(
        "received_year",
        "product",
        VOLUME,
        share_of(VOLUME, ["received_year"]).alias("complaint_share_of_year"),
        dense_volume_rank(VOLUME, ["received_year"]).alias("product_volume_rank_in_year"),
        "timely_response_count",
        "timely_response_denominator",
        _timely_rate(),
    )


def mart_issue_workload(fact: DataFrame) -> DataFrame:
    """Issue volume within each year and product, with share and dense rank there."""
    grouped = fact.groupBy("received_year", "product", "issue").agg(_volume())
    within = ["received_year", "product"]
    return grouped.select(
        "received_year",
        "product",
        "issue",
        VOLUME,
        share_of(VOLUME, within).alias("issue_share_within_product"),
        dense_volume_rank(VOLUME, within).alias("issue_volume_rank_within_product"),
    )


def mart_response_performance(fact: DataFrame) -> DataFrame:
    """Volume, timely counts and rates per year, product and company outcome."""
    grouped = fact.groupBy("received_year", "product", "company_response_to_consumer").agg(
        _volume(),
        *timely_measures(),
        count_where(F.col("has_company_response") == 1).alias("company_response_count"),
    )
    return grouped.select(
        "received_year",
        "product",
        "company_response_to_consumer",
        VOLUME,
        "timely_response_count",
        "timely_response_denominator",
        "company_response_count",
        _timely_rate(),
        rate("company_response_count", VOLUME).alias("company_response_coverage_rate"),
    )


def mart_channel_mix(fact: DataFrame) -> DataFrame:
    """Intake-channel volume per year with share and dense rank."""
    grouped = fact.groupBy("received_year", "submitted_via").agg(_volume())
    return grouped.select(
        "received_year",
        "submitted_via",
        VOLUME,
        share_of(VOLUME, ["received_year"]).alias("complaint_share_of_year"),
        dense_volume_rank(VOLUME, ["received_year"]).alias("channel_volume_rank_in_year"),
    )


def mart_state_workload(fact: DataFrame) -> DataFrame:
    """State volume per year with share, dense rank and timely rate."""
    grouped = fact.groupBy("received_year", "state_code").agg(_volume(), *timely_measures())
    return grouped.select(
        "received_year",
        "state_code",
        VOLUME,
        share_of(VOLUME, ["received_year"]).alias("complaint_share_of_year"),
        dense_volume_rank(VOLUME, ["received_year"]).alias("state_volume_rank_in_year"),
        "timely_response_count",
        "timely_response_denominator",
        _timely_rate(),
    )


def mart_company_concentration(fact: DataFrame, threshold: int = 100) -> DataFrame:
    """Company x product per year: share of the whole year, rank, volume band, timely rate."""
    grouped = fact.groupBy("received_year", "company_name", "product").agg(_volume(), *timely_measures())
    return grouped.select(
        "received_year",
        "company_name",
        "product",
        VOLUME,
        share_of(VOLUME, ["received_year"]).alias("complaint_share_of_year"),
        dense_volume_rank(VOLUME, ["received_year"]).alias("company_volume_rank_in_year"),
        F.when(F.col(VOLUME) >= threshold, F.lit(f"{threshold}+ complaints"))
        .otherwise(F.lit(f"Below {threshold} complaints"))
        .alias("volume_threshold_band"),
        "timely_response_count",
        "timely_response_denominator",
        _timely_rate(),
    )


RECONCILIATION_CHECKS = (
    "Raw row count equals fact row count",
    "Raw distinct Complaint ID count equals fact row count",
    "Missing Complaint IDs in fact",
    "Invalid Date received values in fact",
)


def mart_data_quality_reconciliation(landing: DataFrame, fact: DataFrame) -> DataFrame:
    """Four expected-versus-actual rows comparing the whole landing table with the fact.

    Landing and fact rows are tagged and unioned, so every figure comes from one global
    aggregate: partial counts per task, and the distinct ID count shuffled on the
    parsed ID, which spreads evenly. The one result row is unpivoted into four checks.
    """
    raw = landing.select(
        F.lit(True).alias("_raw"), parse_complaint_id("complaint_id_raw").alias("_id"), F.lit(None).cast("date").alias("_d")
    )
    built = fact.select(F.lit(False).alias("_raw"), F.col("complaint_id").alias("_id"), F.col("date_received").alias("_d"))
    is_raw = F.col("_raw")
    figures = raw.unionByName(built).agg(
        F.count_if(is_raw).alias("raw_rows"),
        F.countDistinct(F.when(is_raw, F.col("_id"))).alias("raw_ids"),
        F.count_if(~is_raw).alias("fact_rows"),
        F.count_if(~is_raw & F.col("_id").isNull()).alias("null_ids"),
        F.count_if(~is_raw & F.col("_d").isNull()).alias("null_dates"),
        F.lit(0).cast("bigint").alias("zero"),
    )
    checks = F.array(
        *[
            F.struct(F.lit(name).alias("check_name"), F.col(e).alias("e"), F.col(a).alias("a"))
            for name, e, a in (
                (RECONCILIATION_CHECKS[0], "raw_rows", "fact_rows"),
                (RECONCILIATION_CHECKS[1], "raw_ids", "fact_rows"),
                (RECONCILIATION_CHECKS[2], "zero", "null_ids"),
                (RECONCILIATION_CHECKS[3], "zero", "null_dates"),
            )
        ]
    )
    rows = figures.select(F.inline(checks))
    return rows.select(
        "check_name",
        F.col("e").alias("expected_value"),
        F.col("a").alias("actual_value"),
        (F.col("a") - F.col("e")).alias("difference_value"),
        F.when(F.col("a") == F.col("e"), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


def build_marts(landing: DataFrame, fact: DataFrame) -> dict[str, DataFrame]:
    """All eight marts as lazy DataFrames over one fact."""
    return {
        "mart_monthly_operations": mart_monthly_operations(fact),
        "mart_product_workload": mart_product_workload(fact),
        "mart_issue_workload": mart_issue_workload(fact),
        "mart_response_performance": mart_response_performance(fact),
        "mart_channel_mix": mart_channel_mix(fact),
        "mart_state_workload": mart_state_workload(fact),
        "mart_company_concentration": mart_company_concentration(fact),
        "mart_data_quality_reconciliation": mart_data_quality_reconciliation(landing, fact),
    }


# Independent DuckDB statements of the marts, over the warehouse CTEs.

_TIMELY_SQL = (
    "CAST(count(*) FILTER (WHERE is_timely_response = 1) AS BIGINT) AS timely_response_count, "
    "CAST(count(*) FILTER (WHERE has_timely_response_status = 1) AS BIGINT) AS timely_response_denominator"
)
_RATE_SQL = (
    "CASE WHEN timely_response_denominator = 0 THEN NULL "
    "ELSE CAST(timely_response_count AS DOUBLE) / timely_response_denominator END AS timely_response_rate"
)

MART_MONTHLY_OPERATIONS_SQL = WAREHOUSE_CTES_SQL + f"""
, m AS (
  SELECT month_start, received_year, CAST(count(*) AS BIGINT) AS complaint_volume, {_TIMELY_SQL},
         CAST(count(*) FILTER (WHERE has_company_response = 1) AS BIGINT) AS company_response_count
  FROM fact GROUP BY month_start, received_year
), l AS (
  SELECT *, lag(complaint_volume) OVER (ORDER BY month_start) AS prior_month_complaint_volume,
         avg(complaint_volume) OVER (ORDER BY month_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
           AS rolling_3_month_avg_complaint_volume
  FROM m
)
SELECT month_start, received_year, complaint_volume, timely_response_count, timely_response_denominator,
       {_RATE_SQL}, company_response_count,
       CAST(company_response_count AS DOUBLE) / complaint_volume AS company_response_coverage_rate,
       prior_month_complaint_volume,
       complaint_volume - prior_month_complaint_volume AS month_over_month_volume_change,
       CASE WHEN prior_month_complaint_volume IS NULL OR prior_month_complaint_volume = 0 THEN NULL
            ELSE CAST(complaint_volume AS DOUBLE) / prior_month_complaint_volume - 1 END
         AS month_over_month_volume_growth_rate,
       CAST(rolling_3_month_avg_complaint_volume AS DOUBLE) AS rolling_3_month_avg_complaint_volume
FROM l
"""

MART_PRODUCT_WORKLOAD_SQL = WAREHOUSE_CTES_SQL + f"""
, g AS (
  SELECT received_year, product, CAST(count(*) AS BIGINT) AS complaint_volume, {_TIMELY_SQL}
  FROM fact GROUP BY received_year, product
)
SELECT received_year, product, complaint_volume,
       CAST(complaint_volume AS DOUBLE) / sum(complaint_volume) OVER (PARTITION BY received_year)
         AS complaint_share_of_year,
       CAST(dense_rank() OVER (PARTITION BY received_year ORDER BY complaint_volume DESC) AS INTEGER)
         AS product_volume_rank_in_year,
       timely_response_count, timely_response_denominator, {_RATE_SQL}
FROM g
"""

MART_ISSUE_WORKLOAD_SQL = WAREHOUSE_CTES_SQL + """
, g AS (
  SELECT received_year, product, issue, CAST(count(*) AS BIGINT) AS complaint_volume
  FROM fact GROUP BY received_year, product, issue
)
SELECT received_year, product, issue, complaint_volume,
       CAST(complaint_volume AS DOUBLE) / sum(complaint_volume) OVER (PARTITION BY received_year, product)
         AS issue_share_within_product,
       CAST(dense_rank() OVER (PARTITION BY received_year, product ORDER BY complaint_volume DESC) AS INTEGER)
         AS issue_volume_rank_within_product
FROM g
"""

MART_RESPONSE_PERFORMANCE_SQL = WAREHOUSE_CTES_SQL + f"""
, g AS (
  SELECT received_year, product, company_response_to_consumer, CAST(count(*) AS BIGINT) AS complaint_volume,
         {_TIMELY_SQL},
         CAST(count(*) FILTER (WHERE has_company_response = 1) AS BIGINT) AS company_response_count
  FROM fact GROUP BY received_year, product, company_response_to_consumer
)
SELECT received_year, product, company_response_to_consumer, complaint_volume, timely_response_count,
       timely_response_denominator, company_response_count, {_RATE_SQL},
       CAST(company_response_count AS DOUBLE) / complaint_volume AS company_response_coverage_rate
FROM g
"""

MART_CHANNEL_MIX_SQL = WAREHOUSE_CTES_SQL + """
, g AS (
  SELECT received_year, submitted_via, CAST(count(*) AS BIGINT) AS complaint_volume
  FROM fact GROUP BY received_year, submitted_via
)
SELECT received_year, submitted_via, complaint_volume,
       CAST(complaint_volume AS DOUBLE) / sum(complaint_volume) OVER (PARTITION BY received_year)
         AS complaint_share_of_year,
       CAST(dense_rank() OVER (PARTITION BY received_year ORDER BY complaint_volume DESC) AS INTEGER)
         AS channel_volume_rank_in_year
FROM g
"""

MART_STATE_WORKLOAD_SQL = WAREHOUSE_CTES_SQL + f"""
, g AS (
  SELECT received_year, state_code, CAST(count(*) AS BIGINT) AS complaint_volume, {_TIMELY_SQL}
  FROM fact GROUP BY received_year, state_code
)
SELECT received_year, state_code, complaint_volume,
       CAST(complaint_volume AS DOUBLE) / sum(complaint_volume) OVER (PARTITION BY received_year)
         AS complaint_share_of_year,
       CAST(dense_rank() OVER (PARTITION BY received_year ORDER BY complaint_volume DESC) AS INTEGER)
         AS state_volume_rank_in_year,
       timely_response_count, timely_response_denominator, {_RATE_SQL}
FROM g
"""

MART_COMPANY_CONCENTRATION_SQL = WAREHOUSE_CTES_SQL + f"""
, g AS (
  SELECT received_year, company_name, product, CAST(count(*) AS BIGINT) AS complaint_volume, {_TIMELY_SQL}
  FROM fact GROUP BY received_year, company_name, product
)
SELECT received_year, company_name, product, complaint_volume,
       CAST(complaint_volume AS DOUBLE) / sum(complaint_volume) OVER (PARTITION BY received_year)
         AS complaint_share_of_year,
       CAST(dense_rank() OVER (PARTITION BY received_year ORDER BY complaint_volume DESC) AS INTEGER)
         AS company_volume_rank_in_year,
       CASE WHEN complaint_volume >= 100 THEN '100+ complaints' ELSE 'Below 100 complaints' END
         AS volume_threshold_band,
       timely_response_count, timely_response_denominator, {_RATE_SQL}
FROM g
"""

_PARSED_LANDING_ID_SQL = (
    "TRY_CAST(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(complaint_id_raw, '\\.0$', ''), "
    "'^ *[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)? *$') "
    "THEN trim(regexp_replace(complaint_id_raw, '\\.0$', '')) END AS DECIMAL(38,0)) AS BIGINT)"
)

MART_DATA_QUALITY_RECONCILIATION_SQL = WAREHOUSE_CTES_SQL + f"""
, raw AS (
  SELECT CAST(count(*) AS BIGINT) AS raw_rows,
         CAST(count(DISTINCT {_PARSED_LANDING_ID_SQL}) AS BIGINT) AS raw_ids
  FROM landing
), built AS (
  SELECT CAST(count(*) AS BIGINT) AS fact_rows,
         CAST(count(*) FILTER (WHERE complaint_id IS NULL) AS BIGINT) AS null_ids,
         CAST(count(*) FILTER (WHERE date_received IS NULL) AS BIGINT) AS null_dates
  FROM fact
), pairs AS (
  SELECT 'Raw row count equals fact row count' AS check_name, raw_rows AS e, fact_rows AS a FROM raw, built
  UNION ALL SELECT 'Raw distinct Complaint ID count equals fact row count', raw_ids, fact_rows FROM raw, built
  UNION ALL SELECT 'Missing Complaint IDs in fact', CAST(0 AS BIGINT), null_ids FROM built
  UNION ALL SELECT 'Invalid Date received values in fact', CAST(0 AS BIGINT), null_dates FROM built
)
SELECT check_name, e AS expected_value, a AS actual_value, a - e AS difference_value,
       CASE WHEN a = e THEN 'PASS' ELSE 'FAIL' END AS status
FROM pairs
"""
