"""Approximate monitoring figures: distinct complaints, top companies, volume quantiles.

* Distinct complaints per year use a HyperLogLog sketch (``hll_sketch_agg`` with
  2^16 buckets, relative standard error about 0.4%, so a 2% bound holds with a wide
  margin): each task ships one compact sketch per year instead of its IDs, and the
  sketches merge exactly, so per-file or per-day sketches could be kept and combined.
* Top companies are found from the exact (year, company) counts: the number of such
  groups is bounded by companies x years, so the partial-aggregated count is already
  smaller than any sketch would need to be, and its shares are exact.
* Company-volume quantiles use ``percentile_approx`` (a Greenwald-Khanna summary) with
  accuracy 10,000, i.e. a rank error of at most 0.01% of the companies of a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .export_audit import with_parsed
from .warehouse import WAREHOUSE_CTES_SQL

SKETCH_LG_BUCKETS = 16
QUANTILE_ACCURACY = 10000


def approx_distinct_ids_by_year(export: DataFrame, lg_buckets: int = SKETCH_LG_BUCKETS) -> DataFrame:
    """Estimated distinct parsed complaint IDs per UTC received year of the raw export."""
    parsed = with_parsed(export).filter(F.col("parsed_id").isNotNull() & F.col("received_day").isNotNull())
    sketches = parsed.groupBy(F.year("received_day").alias("received_year")).agg(
        F.hll_sketch_agg("parsed_id", lg_buckets).alias("_sketch")
    )
    return sketches.select(
        "received_year", F.hll_sketch_estimate("_sketch").cast("double").alias("approx_distinct_ids")
    )


def approx_top_companies(fact: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Companies holding at least ``min_share`` of a year's fact rows, with their shares."""
    per_company = fact.groupBy("received_year", "company_name").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("received_year"))
    shares = per_company.select("received_year", "company_name", share.alias("estimated_share"))
    return shares.filter(F.col("estimated_share") >= min_share)


def approx_company_volume_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per year: approximate 50th, 90th and 99th percentile of company complaint volumes."""
    volumes = fact.groupBy("received_year", "company_name").agg(F.count(F.lit(1)).alias("volume"))
    q = volumes.groupBy("received_year").agg(
        F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select(
        "received_year",
        F.col("q")[0].cast("bigint").alias("p50_volume"),
        F.col("q")[1].cast("bigint").alias("p90_volume"),
        F.col("q")[2].cast("bigint").alias("p99_volume"),
    )


# Independent DuckDB statement of the top companies (the shares are exact).

APPROX_TOP_COMPANIES_SQL = WAREHOUSE_CTES_SQL + """
, c AS (SELECT received_year, company_name, count(*) AS n FROM fact GROUP BY received_year, company_name),
s AS (SELECT received_year, company_name,
             CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY received_year) AS estimated_share FROM c)
SELECT * FROM s WHERE estimated_share >= 0.02
"""
