"""The ten analysis queries over the complaint fact and the reconciliation mart.

Like the marts, each groups first and windows over group rows. ``company_concentration``
filters its groups before the share and rank windows, so shares sum to 1 over the
surviving companies; ``mart_company_concentration`` divides by the whole year instead.
Both behaviours are intended and kept apart.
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
from .marts import (
    MART_DATA_QUALITY_RECONCILIATION_SQL,
    VOLUME,
    mart_channel_mix,
)
from .warehouse import WAREHOUSE_CTES_SQL


def _volume():
    return F.count(F.lit(1)).alias(VOLUME)


def annual_id_reconciliation(fact: DataFrame) -> DataFrame:
    """Per year: rows, distinct IDs and the surplus rows that repeat an ID."""
    per_year = fact.groupBy("received_year").agg(
        _volume(), F.countDistinct("complaint_id").alias("distinct_complaint_ids")
    )
    return per_year.withColumn(
        "duplicate_complaint_id_rows", F.col(VOLUME) - F.col("distinct_complaint_ids")
    )


def monthly_growth(fact: DataFrame) -> DataFrame:
    """Monthly volume with change and growth against the previous observed month."""
    monthly = fact.groupBy("month_start").agg(_volume())
    prior = F.lag(VOLUME).over(Window.orderBy("month_start"))
    return monthly.select(
        "month_start",
        VOLUME,
        (F.col(VOLUME) - prior).alias("month_over_month_volume_change"),
        growth(F.col(VOLUME), prior).alias("month_over_month_volume_growth_rate"),
    )


def annual_growth(fact: DataFrame) -> DataFrame:
    """Annual volume with the previous year's volume and year-over-year growth."""
    annual = fact.groupBy("received_year").agg(_volume())
    prior = F.lag(VOLUME).over(Window.orderBy("received_year"))
    return annual.select(
        "received_year",
        VOLUME,
        prior.alias("prior_year_complaint_volume"),
        growth(F.col(VOLUME), prior).alias("year_over_year_volume_growth_rate"),
    )


def product_share_rank(fact: DataFrame) -> DataFrame:
    """Product volume, share of the year and dense rank within the year."""
    grouped = fact.groupBy("received_year", "product").agg(_volume())
    return grouped.select(
        "received_year",
        "product",
        VOLUME,
        share_of(VOLUME, ["received_year"]).alias("complaint_share_of_year"),
        dense_volume_rank(VOLUME, ["received_year"]).alias("product_volume_rank_in_year"),
    )


def issue_volume_bands(fact: DataFrame, high: int = 10000, moderate: int = 1000) -> DataFrame:
    """Volume band (inclusive bounds) and dense rank of each issue within its product."""
    grouped = fact.groupBy("received_year", "product", "issue").agg(_volume())
    v = F.col(VOLUME)
    return grouped.select(
        "received_year",
        "product",
        "issue",
        VOLUME,
        F.when(v >= high, F.lit("High-volume issue"))
        .when(v >= moderate, F.lit("Moderate-volume issue"))
        .otherwise(F.lit("Low-volume issue"))
        .alias("volume_band"),
        dense_volume_rank(VOLUME, ["received_year", "product"]).alias("issue_volume_rank_within_product"),
    )


def annual_response_rates(fact: DataFrame) -> DataFrame:
    """Annual timely rate and known-outcome coverage with their counts."""
    annual = fact.groupBy("received_year").agg(
        _volume(),
        *timely_measures(),
        count_where(F.col("has_company_response") == 1).alias("known_company_response_count"),
    )
    return annual.select(
        "received_year",
        VOLUME,
        "timely_response_count",
        "timely_response_denominator",
        rate("timely_response_count", "timely_response_denominator").alias("timely_response_rate"),
        "known_company_response_count",
        rate("known_company_response_count", VOLUME).alias("known_company_response_coverage_rate"),
    )


def channel_share_rank(fact: DataFrame) -> DataFrame:
    """Channel share and rank per year: the same result as the channel-mix mart."""
    return mart_channel_mix(fact)


def company_concentration(fact: DataFrame, min_volume: int = 100) -> DataFrame:
    """Companies with at least ``min_volume`` complaints in a year; shares among survivors."""
    grouped = fact.groupBy("received_year", "company_name").agg(_volume(), *timely_measures())
    surviving = grouped.filter(F.col(VOLUME) >= min_volume)
    return surviving.select(
        "received_year",
        "company_name",
        VOLUME,
        share_of(VOLUME, ["received_year"]).alias("complaint_share_of_year"),
        rate("timely_response_count", "timely_response_denominator").alias("timely_response_rate"),
        dense_volume_rank(VOLUME, ["received_year"]).alias("company_volume_rank_in_year"),
    )


def state_share_rank(fact: DataFrame) -> DataFrame:
    """State volume (raw, not per capita), share of the year and dense rank."""
    grouped = fact.groupBy("received_year", "state_code").agg(_volume())
    return grouped.select(
        "received_year",
        "state_code",
        VOLUME,
        share_of(VOLUME, ["received_year"]).alias("complaint_share_of_year"),
        dense_volume_rank(VOLUME, ["received_year"]).alias("state_volume_rank_in_year"),
    )


def channel_mix_by_month(fact: DataFrame) -> DataFrame:
    """Per month and channel: volume, share of the month, and the change in that share
    against the channel's previous observed month, to flag shifts in intake channels.

    The lag window is partitioned by channel and runs over (month, channel) groups,
    at most a few hundred rows per channel.
    """
    grouped = fact.groupBy("month_start", "submitted_via").agg(_volume())
    share = share_of(VOLUME, ["month_start"])
    with_share = grouped.withColumn("complaint_share_of_month", share)
    prior = F.lag("complaint_share_of_month").over(Window.partitionBy("submitted_via").orderBy("month_start"))
    return with_share.select(
        "month_start",
        "submitted_via",
        VOLUME,
        "complaint_share_of_month",
        (F.col("complaint_share_of_month") - prior).alias("share_change_from_prior_month"),
    )


def reconciliation_report(reconciliation: DataFrame) -> DataFrame:
    """The reconciliation rows in ascending check-name order."""
    return reconciliation.orderBy("check_name")


# Independent DuckDB statements of the analysis queries.

ANNUAL_ID_RECONCILIATION_SQL = WAREHOUSE_CTES_SQL + """
SELECT received_year, CAST(count(*) AS BIGINT) AS complaint_volume,
       CAST(count(DISTINCT complaint_id) AS BIGINT) AS distinct_complaint_ids,
       CAST(count(*) - count(DISTINCT complaint_id) AS BIGINT) AS duplicate_complaint_id_rows
FROM fact GROUP BY received_year
"""

MONTHLY_GROWTH_SQL = WAREHOUSE_CTES_SQL + """
, m AS (SELECT month_start, CAST(count(*) AS BIGINT) AS complaint_volume FROM fact GROUP BY month_start),
l AS (SELECT *, lag(complaint_volume) OVER (ORDER BY month_start) AS prior FROM m)
SELECT month_start, complaint_volume, complaint_volume - prior AS month_over_month_volume_change,
       CASE WHEN prior IS NULL OR prior = 0 THEN NULL ELSE CAST(complaint_volume AS DOUBLE) / prior - 1 END
         AS month_over_month_volume_growth_rate
FROM l
"""

ANNUAL_GROWTH_SQL = WAREHOUSE_CTES_SQL + """
, m AS (SELECT received_year, CAST(count(*) AS BIGINT) AS complaint_volume FROM fact GROUP BY received_year),
l AS (SELECT *, lag(complaint_volume) OVER (ORDER BY received_year) AS prior FROM m)
SELECT received_year, complaint_volume, prior AS prior_year_complaint_volume,
       CASE WHEN prior IS NULL OR prior = 0 THEN NULL ELSE CAST(complaint_volume AS DOUBLE) / prior - 1 END
         AS year_over_year_volume_growth_rate
FROM l
"""

PRODUCT_SHARE_RANK_SQL = WAREHOUSE_CTES_SQL + """
, g AS (SELECT received_year, product, CAST(count(*) AS BIGINT) AS complaint_volume
        FROM fact GROUP BY received_year, product)
SELECT received_year, product, complaint_volume,
       CAST(complaint_volume AS DOUBLE) / sum(complaint_volume) OVER (PARTITION BY received_year)
         AS complaint_share_of_year,
       CAST(dense_rank() OVER (PARTITION BY received_year ORDER BY complaint_volume DESC) AS INTEGER)
         AS product_volume_rank_in_year
FROM g
"""

ISSUE_VOLUME_BANDS_SQL = WAREHOUSE_CTES_SQL + """
, g AS (SELECT received_year, product, issue, CAST(count(*) AS BIGINT) AS complaint_volume
        FROM fact GROUP BY received_year, product, issue)
SELECT received_year, product, issue, complaint_volume,
       CASE WHEN complaint_volume >= 10000 THEN 'High-volume issue'
            WHEN complaint_volume >= 1000 THEN 'Moderate-volume issue'
            ELSE 'Low-volume issue' END AS volume_band,
       CAST(dense_rank() OVER (PARTITION BY received_year, product ORDER BY complaint_volume DESC) AS INTEGER)
         AS issue_volume_rank_within_product
FROM g
"""

ANNUAL_RESPONSE_RATES_SQL = WAREHOUSE_CTES_SQL + """
, g AS (
  SELECT received_year, CAST(count(*) AS BIGINT) AS complaint_volume,
         CAST(count(*) FILTER (WHERE is_timely_response = 1) AS BIGINT) AS timely_response_count,
         CAST(count(*) FILTER (WHERE has_timely_response_status = 1) AS BIGINT) AS timely_response_denominator,
         CAST(count(*) FILTER (WHERE has_company_response = 1) AS BIGINT) AS known_company_response_count
  FROM fact GROUP BY received_year
)
SELECT received_year, complaint_volume, timely_response_count, timely_response_denominator,
       CASE WHEN timely_response_denominator = 0 THEN NULL
            ELSE CAST(timely_response_count AS DOUBLE) / timely_response_denominator END AS timely_response_rate,
       known_company_response_count,
       CAST(known_company_response_count AS DOUBLE) / complaint_volume AS known_company_response_coverage_rate
FROM g
"""

COMPANY_CONCENTRATION_SQL = WAREHOUSE_CTES_SQL + """
, g AS (
  SELECT received_year, company_name, CAST(count(*) AS BIGINT) AS complaint_volume,
         count(*) FILTER (WHERE is_timely_response = 1) AS t,
         count(*) FILTER (WHERE has_timely_response_status = 1) AS d
  FROM fact GROUP BY received_year, company_name
  HAVING count(*) >= 100
)
SELECT received_year, company_name, complaint_volume,
       CAST(complaint_volume AS DOUBLE) / sum(complaint_volume) OVER (PARTITION BY received_year)
         AS complaint_share_of_year,
       CASE WHEN d = 0 THEN NULL ELSE CAST(t AS DOUBLE) / d END AS timely_response_rate,
       CAST(dense_rank() OVER (PARTITION BY received_year ORDER BY complaint_volume DESC) AS INTEGER)
         AS company_volume_rank_in_year
FROM g
"""

STATE_SHARE_RANK_SQL = WAREHOUSE_CTES_SQL + """
, g AS (SELECT received_year, state_code, CAST(count(*) AS BIGINT) AS complaint_volume
        FROM fact GROUP BY received_year, state_code)
SELECT received_year, state_code, complaint_volume,
       CAST(complaint_volume AS DOUBLE) / sum(complaint_volume) OVER (PARTITION BY received_year)
         AS complaint_share_of_year,
       CAST(dense_rank() OVER (PARTITION BY received_year ORDER BY complaint_volume DESC) AS INTEGER)
         AS state_volume_rank_in_year
FROM g
"""

RECONCILIATION_REPORT_SQL = (
    "SELECT * FROM (" + MART_DATA_QUALITY_RECONCILIATION_SQL + ") r ORDER BY check_name"
)

CHANNEL_MIX_BY_MONTH_SQL = WAREHOUSE_CTES_SQL + """
, g AS (SELECT month_start, submitted_via, CAST(count(*) AS BIGINT) AS complaint_volume
        FROM fact GROUP BY month_start, submitted_via),
s AS (SELECT *, CAST(complaint_volume AS DOUBLE) / sum(complaint_volume) OVER (PARTITION BY month_start)
                AS complaint_share_of_month FROM g)
SELECT month_start, submitted_via, complaint_volume, complaint_share_of_month,
       complaint_share_of_month - lag(complaint_share_of_month)
         OVER (PARTITION BY submitted_via ORDER BY month_start) AS share_change_from_prior_month
FROM s
"""
