"""Reviews of the workload: what drives its growth, who answers late, and what was known when.

All but the version history start from the complaint fact, count repeated IDs, and shuffle
only rows that each task has already summed up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import count_where, rate, timely_measures
from ..functions.parsing import parse_export_id
from .export_audit import EXPORT_CTES_SQL
from .warehouse import WAREHOUSE_CTES_SQL

#: Rows that a company needs in a year to be reviewed.
REVIEWED_FROM = 100
CREDIT_REPORTING = "Credit file and consumer report services"
#: What makes a republished complaint a new version.
TRACKED = (
    "date_received",
    "product",
    "issue",
    "company",
    "state",
    "submitted_via",
    "company_response_to_consumer",
    "timely_response",
)


def workload_growth_drivers(fact: DataFrame) -> DataFrame:
    """Each product and issue's part in the growth of a year over the one before.

    A pair that vanished stays, with a volume of 0. Years without a preceding year in the
    fact are left out. The contributions of a year sum to its growth rate.
    """
    volumes = fact.groupBy("received_year", "product", "issue").agg(F.count(F.lit(1)).alias("_n"))
    years = volumes.groupBy("received_year").agg(F.sum("_n").alias("_total"))
    covered = years.select(
        (F.col("received_year") + 1).alias("received_year"), F.col("_total").alias("_prior_total")
    ).join(years.select("received_year"), "received_year")
    # Every volume counts for its own year and, as the prior volume, for the next one.
    both = volumes.select("product", "issue", F.inline(F.array(
        F.struct(F.col("received_year"), F.col("_n").alias("_now"), F.lit(0).cast("long").alias("_before")),
        F.struct((F.col("received_year") + 1).alias("received_year"), F.lit(0).cast("long").alias("_now"), F.col("_n").alias("_before")),
    )))
    pairs = both.groupBy("received_year", "product", "issue").agg(
        F.sum("_now").alias("complaint_volume"), F.sum("_before").alias("prior_year_complaint_volume")
    )
    change = F.col("complaint_volume") - F.col("prior_year_complaint_volume")
    return pairs.join(covered, "received_year").select(
        "received_year",
        "product",
        "issue",
        "complaint_volume",
        "prior_year_complaint_volume",
        change.alias("volume_change"),
        rate(change, "_prior_total").alias("growth_contribution"),
    )


def mart_cross_filter(fact: DataFrame) -> DataFrame:
    """Counts by month, product, state and channel that can be summed over any selection."""
    return fact.groupBy("month_start", "received_year", "product", "state_code", "submitted_via").agg(
        F.count(F.lit(1)).alias("complaint_volume"),
        *timely_measures(),
        count_where(F.col("has_company_response") == 1).alias("company_response_count"),
    )


def company_timeliness_vs_product_mix(fact: DataFrame, reviewed_from: int = REVIEWED_FROM) -> DataFrame:
    """Late answers of larger companies against what the products they handle would lead one to expect.

    A ratio above 1 means more late answers than the mix of products explains; it is null
    where none are expected.
    """
    known = F.col("has_timely_response_status") == 1
    sums = fact.groupBy("received_year", "company_name", "product").agg(
        F.count(F.lit(1)).alias("_rows"),
        count_where(known).alias("_known"),
        count_where(known & (F.col("is_timely_response") == 0)).alias("_late"),
    )
    products = sums.groupBy("received_year", "product").agg(rate(F.sum("_late"), F.sum("_known")).alias("_share"))
    expected = F.col("_known") * F.coalesce("_share", F.lit(0.0))
    companies = sums.join(products, ["received_year", "product"]).groupBy("received_year", "company_name").agg(
        F.sum("_rows").alias("complaint_volume"),
        F.sum("_known").alias("timely_response_denominator"),
        F.sum("_late").alias("untimely_response_count"),
        F.sum(expected).alias("expected_untimely_count"),
    )
    ratio = rate("untimely_response_count", "expected_untimely_count")
    return companies.filter(F.col("complaint_volume") >= reviewed_from).withColumn("untimely_ratio", ratio)


def credit_reporting_crosswalk_volume(fact: DataFrame, crosswalk: DataFrame, label: str = CREDIT_REPORTING) -> DataFrame:
    """Monthly volume of all published products that were reviewed as ``label``."""
    labels = crosswalk.filter(F.col("reviewed_label") == label).select(F.col("product_label").alias("product"))
    volumes = fact.groupBy("month_start", "product").agg(F.count(F.lit(1)).alias("_n"))
    relabelled = F.when(F.col("product") != label, F.col("_n")).otherwise(0)
    return volumes.join(labels, "product").groupBy("month_start").agg(
        F.lit(label).alias("reviewed_label"),
        F.sum("_n").alias("complaint_volume"),
        F.sum(relabelled).alias("relabelled_volume"),
    )


def complaint_version_history(export: DataFrame) -> DataFrame:
    """Every published version of each complaint with the time from and to which it held.

    Rows without a usable ID are left out. Of several rows of one ID and time the greatest
    counts, and a republished row that changes nothing tracked is no new version.
    """
    rows = export.select(parse_export_id("complaint_id").alias("complaint_id"), "exported_at", F.struct(*TRACKED).alias("_row"))
    published = rows.filter(F.col("complaint_id").isNotNull()).groupBy("complaint_id", "exported_at").agg(F.max("_row").alias("_row"))
    in_time = Window.partitionBy("complaint_id").orderBy("exported_at")
    earlier = published.withColumn("_earlier", F.lag("_row").over(in_time))
    versions = earlier.filter(F.col("_earlier").isNull() | ~F.col("_row").eqNullSafe(F.col("_earlier")))
    return versions.select(
        "complaint_id",
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(in_time).alias("valid_to"),
        "_row.*",
    )


WORKLOAD_GROWTH_DRIVERS_SQL = WAREHOUSE_CTES_SQL + """
, y AS (SELECT received_year, count(*) AS total FROM fact GROUP BY 1),
g AS (SELECT received_year, product, issue, count(*) AS n FROM fact GROUP BY ALL),
k AS (SELECT DISTINCT y.received_year, g.product, g.issue, p.total
      FROM y JOIN y p ON p.received_year = y.received_year - 1
      JOIN g ON g.received_year IN (y.received_year, y.received_year - 1))
SELECT k.received_year, k.product, k.issue, coalesce(a.n, 0) AS complaint_volume,
       coalesce(b.n, 0) AS prior_year_complaint_volume, coalesce(a.n, 0) - coalesce(b.n, 0) AS volume_change,
       CAST(coalesce(a.n, 0) - coalesce(b.n, 0) AS DOUBLE) / k.total AS growth_contribution
FROM k LEFT JOIN g a ON (a.received_year, a.product, a.issue) = (k.received_year, k.product, k.issue)
LEFT JOIN g b ON (b.received_year, b.product, b.issue) = (k.received_year - 1, k.product, k.issue)
"""

MART_CROSS_FILTER_SQL = WAREHOUSE_CTES_SQL + """
SELECT month_start, received_year, product, state_code, submitted_via, count(*) AS complaint_volume,
       count(*) FILTER (WHERE is_timely_response = 1) AS timely_response_count,
       count(*) FILTER (WHERE has_timely_response_status = 1) AS timely_response_denominator,
       count(*) FILTER (WHERE has_company_response = 1) AS company_response_count
FROM fact GROUP BY ALL
"""

COMPANY_TIMELINESS_VS_PRODUCT_MIX_SQL = WAREHOUSE_CTES_SQL + """
, f AS (SELECT *, has_timely_response_status = 1 AS known,
               has_timely_response_status = 1 AND is_timely_response = 0 AS late FROM fact),
s AS (SELECT *, count(*) FILTER (WHERE late) OVER w / nullif(count(*) FILTER (WHERE known) OVER w, 0) AS share
      FROM f WINDOW w AS (PARTITION BY received_year, product)),
c AS (SELECT received_year, company_name, count(*) AS complaint_volume,
             count(*) FILTER (WHERE known) AS timely_response_denominator,
             count(*) FILTER (WHERE late) AS untimely_response_count,
             CAST(coalesce(sum(share) FILTER (WHERE known), 0) AS DOUBLE) AS expected_untimely_count
      FROM s GROUP BY ALL HAVING count(*) >= 100)
SELECT *, untimely_response_count / nullif(expected_untimely_count, 0) AS untimely_ratio FROM c
"""

CREDIT_REPORTING_CROSSWALK_VOLUME_SQL = WAREHOUSE_CTES_SQL + """
SELECT month_start, reviewed_label, count(*) AS complaint_volume,
       count(*) FILTER (WHERE product <> reviewed_label) AS relabelled_volume
FROM fact JOIN product_label_crosswalk ON product = product_label
WHERE reviewed_label = 'Credit file and consumer report services' GROUP BY ALL
"""

_TRACKED_SQL = ", ".join(TRACKED)
_GREATEST_SQL = ", ".join(f"e.{c} DESC NULLS LAST" for c in TRACKED)
COMPLAINT_VERSION_HISTORY_SQL = EXPORT_CTES_SQL + f"""
, one AS (SELECT parsed_id, exported_at, {_TRACKED_SQL}, row({_TRACKED_SQL}) AS tracked FROM e WHERE parsed_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY parsed_id, exported_at ORDER BY {_GREATEST_SQL}) = 1),
p AS (SELECT *, lag(tracked) OVER w AS earlier, row_number() OVER w AS nth
      FROM one WINDOW w AS (PARTITION BY parsed_id ORDER BY exported_at))
SELECT parsed_id AS complaint_id, exported_at AS valid_from,
       lead(exported_at) OVER (PARTITION BY parsed_id ORDER BY exported_at) AS valid_to, {_TRACKED_SQL}
FROM p WHERE nth = 1 OR tracked IS DISTINCT FROM earlier
"""
