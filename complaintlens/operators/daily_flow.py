"""The flow of complaints day by day: what waits to be forwarded, and whether web intake is as usual.

Both operators lay the fact's daily counts over a full calendar, so that a day on which nothing
happened shows as 0 and not as a missing row. Windows run over daily totals only.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import rate
from .warehouse import WAREHOUSE_CTES_SQL, WINDOW_END, WINDOW_START

WEB = "Web"
#: Earlier days of the same weekday that make up the usual level.
USUAL_WEEKS = 4


def calendar_days() -> Column:
    """Every day of the analysis window, one row each."""
    return F.explode(F.sequence(F.lit(WINDOW_START), F.lit(WINDOW_END - timedelta(days=1))))


def forwarding_backlog_by_day(fact: DataFrame) -> DataFrame:
    """Per product and day: complaints received, forwarded to the company, and waiting at the day's end.

    A complaint without a forwarding date, or with one before its receipt, is undated: it is
    counted on its day of receipt but never waits. What is forwarded after the window waits until its end.
    """
    sent, none = F.col("date_sent_to_company"), F.lit(0).cast("long")
    dated = F.coalesce(sent >= F.col("date_received"), F.lit(False))
    per_pair = fact.groupBy("product", "date_received", F.when(dated, sent).alias("_sent")).agg(F.count(F.lit(1)).alias("_n"))
    is_dated, n = F.col("_sent").isNotNull(), F.col("_n")

    def counted(day: Column, received: Column, forwarded: Column, undated: Column) -> Column:
        return F.struct(day.alias("day"), received.alias("_received"), forwarded.alias("_forwarded"), undated.alias("_undated"))

    moves = per_pair.select("product", F.inline(F.array(
        counted(F.col("date_received"), F.when(is_dated, n).otherwise(0), none, F.when(is_dated, 0).otherwise(n)),
        counted(F.col("_sent"), none, n, none),
    )))
    quiet = fact.select("product").distinct().select("product", calendar_days().alias("day"), *[
        none.alias(name) for name in ("_received", "_forwarded", "_undated")
    ])
    days = moves.filter(F.col("day") < F.lit(WINDOW_END)).unionByName(quiet).groupBy("day", "product").agg(
        F.sum("_received").alias("received_volume"),
        F.sum("_forwarded").alias("forwarded_volume"),
        F.sum("_undated").alias("undated_volume"),
    )
    waiting = F.sum(F.col("received_volume") - F.col("forwarded_volume")).over(Window.partitionBy("product").orderBy("day"))
    return days.withColumn("waiting_volume", waiting).select(
        "day", "product", "received_volume", "forwarded_volume", "waiting_volume", "undated_volume"
    )


def web_intake_health(fact: DataFrame) -> DataFrame:
    """Per day: web complaints against the mean of the same weekday in the four weeks before, and incomplete ones.

    A ratio near 0 points to an outage, many incomplete complaints to a form that lets people skip fields.
    """
    unknown = [F.lower(c) == "unknown" for c in ("product", "issue", "state_code")]
    received = fact.filter(F.col("submitted_via") == WEB).groupBy(F.col("date_received").alias("day")).agg(
        F.count(F.lit(1)).alias("web_volume"), F.count_if(unknown[0] | unknown[1] | unknown[2]).alias("incomplete_volume")
    )
    days = fact.sparkSession.range(1).select(calendar_days().alias("day")).join(received, "day", "left")
    days = days.na.fill(0, ["web_volume", "incomplete_volume"])
    before = Window.partitionBy(F.dayofweek("day")).orderBy("day").rowsBetween(-USUAL_WEEKS, -1)
    usual = F.when(F.count("day").over(before) == USUAL_WEEKS, F.avg("web_volume").over(before))
    return days.withColumn("usual_volume", usual).select(
        "day", "web_volume", "usual_volume", rate("web_volume", "usual_volume").alias("volume_ratio"), "incomplete_volume"
    )


_DAYS_SQL = """
, days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) r(d))
"""

FORWARDING_BACKLOG_BY_DAY_SQL = WAREHOUSE_CTES_SQL + _DAYS_SQL + """
, g AS (SELECT product, date_received AS r, CASE WHEN date_sent_to_company >= date_received THEN date_sent_to_company END AS s,
               count(*) AS n FROM fact GROUP BY ALL)
SELECT day, p.product,
       CAST(coalesce(sum(n) FILTER (WHERE r = day AND s IS NOT NULL), 0) AS BIGINT) AS received_volume,
       CAST(coalesce(sum(n) FILTER (WHERE s = day), 0) AS BIGINT) AS forwarded_volume,
       CAST(coalesce(sum(n) FILTER (WHERE r <= day AND s > day), 0) AS BIGINT) AS waiting_volume,
       CAST(coalesce(sum(n) FILTER (WHERE r = day AND s IS NULL), 0) AS BIGINT) AS undated_volume
FROM days CROSS JOIN (SELECT DISTINCT product FROM fact) p
LEFT JOIN g ON g.product = p.product AND r <= day AND coalesce(s, r) >= day
GROUP BY ALL
"""

WEB_INTAKE_HEALTH_SQL = WAREHOUSE_CTES_SQL + _DAYS_SQL + """
, w AS (SELECT day, count(date_received) AS web_volume,
               count(*) FILTER (WHERE 'UNKNOWN' IN (upper(product), upper(issue), upper(state_code))) AS incomplete_volume
        FROM days LEFT JOIN fact ON date_received = day AND submitted_via = 'Web' GROUP BY day),
u AS (SELECT a.day, avg(b.web_volume) AS usual_volume FROM w a JOIN w b ON a.day - b.day IN (7, 14, 21, 28)
      GROUP BY a.day HAVING count(*) = 4)
SELECT day, web_volume, usual_volume, web_volume / nullif(usual_volume, 0) AS volume_ratio, incomplete_volume
FROM w LEFT JOIN u USING (day)
"""
