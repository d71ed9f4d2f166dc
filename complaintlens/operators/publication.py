"""What was published when: past figures, labels in use, recent volume still to come, and current rows.

A complaint appears in the export some weeks after its receipt, and again when its outcome is known. These
operators follow complaints by their parsed ID through the daily export files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import rate
from ..functions.parsing import parse_export_id
from ..functions.text import null_if_token, prepared_category
from ..sources.tables import SOURCE_COLUMNS
from .export_audit import EXPORT_CTES_SQL, received_day, utc_day, with_parsed
from .prepare import _TOKENS_SQL, _sql_category
from .warehouse import WINDOW_END, WINDOW_START, in_window
from .workload_review import COMPLAINT_VERSION_HISTORY_SQL, TRACKED

FIRST_REFRESH = date(2023, 2, 1)
LAST_REFRESH = date(2026, 8, 1)
LABEL_LEVELS = ("product", "sub_product", "issue", "sub_issue")
NOWCAST_AS_OF = date(2025, 10, 1)
NOWCAST_MONTHS = 3
#: The source columns that versions are not told apart by.
_COMPLETING = tuple(c for c in SOURCE_COLUMNS if c not in (*TRACKED, "complaint_id"))


def next_refresh(at: str) -> Column:
    """The first monthly refresh (midnight UTC of a month's first day) at or after a time."""
    just_before = F.timestamp_micros(F.unix_micros(at) - 1)
    return F.add_months(F.trunc(utc_day(just_before), "month"), 1)


def monthly_figures_as_published(history: DataFrame, first: date = FIRST_REFRESH, last: date = LAST_REFRESH) -> DataFrame:
    """Monthly volume and timeliness as they stood at each monthly refresh, with the change since the one before.

    ``history`` holds every version of each complaint and the times between which it held. A
    version adds to its month at the first refresh that sees it and is taken out at the first that no
    longer does, so only two entries per version are summed, not one for every refresh.
    """
    timely, day = F.upper(F.trim("timely_response")), received_day()
    entry = [F.lit(1), F.coalesce(timely == "YES", F.lit(False)).cast("int"), F.coalesce(timely.isin("YES", "NO"), F.lit(False)).cast("int")]
    names = ("complaint_volume", "timely_response_count", "timely_response_denominator")

    def change(at: str, sign: int) -> Column:
        seen = F.greatest(next_refresh(at), F.lit(first))
        return F.struct(seen.alias("refresh_date"), *[(sign * value).cast("long").alias(name) for name, value in zip(names, entry)])

    changes = history.filter(in_window(day, WINDOW_START, WINDOW_END)).select(
        F.trunc(day, "month").alias("month_start"),
        F.inline(F.when(F.col("valid_to").isNull(), F.array(change("valid_from", 1))).otherwise(
            F.array(change("valid_from", 1), change("valid_to", -1))
        )),
    )
    summed = changes.groupBy("month_start", "refresh_date").agg(*[F.sum(name).alias(name) for name in names])
    refreshes = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH")))
    quiet = summed.select("month_start").distinct().select(
        "month_start", refreshes.alias("refresh_date"), *[F.lit(0).cast("long").alias(name) for name in names]
    )
    every = summed.filter(F.col("refresh_date") <= F.lit(last)).unionByName(quiet)
    every = every.groupBy("month_start", "refresh_date").agg(*[F.sum(name).alias(name) for name in names])
    so_far = Window.partitionBy("month_start").orderBy("refresh_date")
    figures = every.select(
        "refresh_date", "month_start", *[F.sum(name).over(so_far).alias(name) for name in names],
        F.col("complaint_volume").alias("volume_revision"),
    )
    return figures.filter("complaint_volume > 0").select(
        "refresh_date", "month_start", *names,
        rate("timely_response_count", "timely_response_denominator").alias("timely_response_rate"), "volume_revision",
    )


def category_label_timeline(export: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """First and last use of every product, sub-product, issue and sub-issue label, with its complaints.

    ``reviewed_label`` is null for products that the crosswalk lacks: those still to be reviewed.
    """
    rows = with_parsed(export).filter(F.col("parsed_id").isNotNull() & F.col("received_day").isNotNull()).select(
        "parsed_id", "received_day", *[prepared_category(null_if_token(F.col(c))).alias(c) for c in LABEL_LEVELS]
    )
    # Rows move once, by ID. A complaint's few different rows become labels only after they are grouped, so
    # that a task sorts each row once and never holds all labels of all its complaints.
    per_id = rows.repartition("parsed_id").groupBy("parsed_id").agg(
        F.collect_set(F.struct("received_day", *LABEL_LEVELS)).alias("versions")
    )

    def uses(level: str) -> Column:
        """The label of each version; the first version with a label counts the complaint."""
        keys = F.transform("versions", lambda v: F.struct(v["product"].alias("product"), v[level].alias("label")))
        return F.transform("versions", lambda v, i: F.struct(
            F.lit(level).alias("level"), v["product"].alias("product"), v[level].alias("label"), v["received_day"].alias("day"),
            (F.array_position(keys, F.get(keys, i)) == i + 1).cast("long").alias("first"),
        ))

    labels = per_id.select(F.inline(F.concat(*map(uses, LABEL_LEVELS))))
    timeline = labels.groupBy("level", "product", "label").agg(
        F.min("day").alias("first_received"), F.max("day").alias("last_received"), F.sum("first").alias("complaint_volume")
    )
    reviewed = crosswalk.select(F.col("product_label").alias("product"), "reviewed_label")
    return timeline.join(reviewed, "product", "left").select(
        "level", "product", "label", "first_received", "last_received", "complaint_volume", "reviewed_label"
    )


def published_shares(delays: DataFrame, longest: int) -> DataFrame:
    """age, share: the part of a day's complaints that is published within ``age`` days, up to ``longest``.

    ``delays`` counts complaints (``n``) by ``age``, the longest delay that could be seen by now,
    and their ``delay``. Recent days show short delays only. So each delay is set against those
    complaints alone that could have shown it: of the complaints published within k days, the part that took
    exactly k. The share within an age is what remains after taking out all longer delays.
    """
    moves = delays.select(F.inline(F.array(
        F.struct(F.col("delay").alias("age"), F.col("n").alias("took"), F.col("n").alias("entered")),
        F.struct((F.col("age") + 1).alias("age"), F.lit(0).cast("long").alias("took"), (-F.col("n")).alias("entered")),
    )))
    none = F.lit(0).cast("long")
    ages = delays.sparkSession.range(longest + 1).select(F.col("id").cast("int").alias("age"), none.alias("took"), none.alias("entered"))
    by_age = moves.unionByName(ages).groupBy("age").agg(F.sum("took").alias("took"), F.sum("entered").alias("entered"))
    seen = by_age.withColumn("seen", F.sum("entered").over(Window.orderBy("age")))
    kept = 1 - F.coalesce(rate("took", "seen"), F.lit(0.0))
    longer = Window.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, -1)
    shares = seen.select("age", F.coalesce(F.product(kept).over(longer), F.lit(1.0)).alias("share"))
    return shares.filter(F.col("age") <= longest)


def recent_volume_nowcast(export: DataFrame, as_of: date = NOWCAST_AS_OF, months: int = NOWCAST_MONTHS) -> DataFrame:
    """Published and estimated final volume of the months before ``as_of``, from what was published by then.

    For each day of receipt, the complaints still to come are the usual volume of its weekday times the share that is
    published later than the day's age. The usual volume is what the weekday's published complaints of these months
    amount to, each day weighed by the share that can be published by now; so days of which nearly nothing is
    published yet don't sway it.
    """
    day = F.lit(as_of)
    known = with_parsed(export).filter(F.col("exported_at") < F.timestamp_seconds(F.unix_date(day).cast("long") * 86400))
    per_id = known.filter(F.col("parsed_id").isNotNull() & F.col("received_day").isNotNull()).groupBy("parsed_id").agg(
        F.min("received_day").alias("received"), F.min("exported_at").alias("published")
    )
    delay = F.greatest(F.datediff(utc_day("published"), "received"), F.lit(0))
    by_day = per_id.filter(F.col("received") < day).groupBy("received", delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    age = F.datediff(day, "received") - 1
    start = F.add_months(day, -months)
    shares = published_shares(by_day.withColumn("age", age), 31 * months)
    days = export.sparkSession.range(1).select(F.explode(F.sequence(start, F.date_sub(day, 1))).alias("received"))
    published = by_day.groupBy("received").agg(F.sum("n").alias("n"))
    days = days.join(published, "received", "left").na.fill(0, ["n"]).withColumn("age", age).join(shares, "age")
    weekday = Window.partitionBy(F.dayofweek("received"))
    usual = F.coalesce(rate(F.sum("n").over(weekday), F.sum("share").over(weekday)), F.lit(0.0))
    return days.withColumn("to_come", usual * (1 - F.col("share"))).groupBy(F.trunc("received", "month").alias("month_start")).agg(
        F.sum("n").alias("published_volume"), (F.sum("n") + F.sum("to_come")).alias("estimated_volume")
    )


def current_complaints(export: DataFrame) -> DataFrame:
    """Each complaint once, as its newest version has it, with the source columns and its ID in plain digits.

    Rows without a usable ID are left out. Of several newest rows of one time the greatest counts.
    """
    row = F.struct("exported_at", *TRACKED, *_COMPLETING).alias("_row")
    rows = export.select(parse_export_id("complaint_id").alias("_id"), row).filter(F.col("_id").isNotNull())
    newest = rows.groupBy("_id").agg(F.max("_row").alias("_row"))
    return newest.select(F.col("_id").cast("string").alias("complaint_id"), "_row.*").select(*SOURCE_COLUMNS)


MONTHLY_FIGURES_AS_PUBLISHED_SQL = f"""
WITH h AS ({COMPLAINT_VERSION_HISTORY_SQL}),
r AS (SELECT CAST(d AS DATE) AS refresh_date FROM range(DATE '2023-02-01', DATE '2026-08-02', INTERVAL 1 MONTH) t(d)),
v AS (SELECT h.*, upper(trim(h.timely_response)) AS timely, e.received_day AS day FROM h
      JOIN (SELECT DISTINCT date_received, received_day FROM ({EXPORT_CTES_SQL} SELECT * FROM e) x) e
        ON e.date_received = h.date_received
      WHERE e.received_day >= DATE '2023-01-01' AND e.received_day < DATE '2026-01-01'),
m AS (SELECT refresh_date, CAST(date_trunc('month', day) AS DATE) AS month_start, count(*) AS complaint_volume,
             count(*) FILTER (WHERE timely = 'YES') AS timely_response_count,
             count(*) FILTER (WHERE timely IN ('YES', 'NO')) AS timely_response_denominator
      FROM r JOIN v ON valid_from <= timezone('UTC', CAST(refresh_date AS TIMESTAMP))
                   AND (valid_to IS NULL OR valid_to > timezone('UTC', CAST(refresh_date AS TIMESTAMP)))
      GROUP BY ALL)
SELECT m.*, m.timely_response_count / nullif(m.timely_response_denominator, 0) AS timely_response_rate,
       m.complaint_volume - coalesce(p.complaint_volume, 0) AS volume_revision
FROM m LEFT JOIN m p ON p.month_start = m.month_start AND p.refresh_date + INTERVAL 1 MONTH = m.refresh_date
"""

_LABELS_SQL = " UNION ALL ".join(f"SELECT parsed_id, received_day, product, '{c}' AS level, {c} AS label FROM c" for c in LABEL_LEVELS)
_CLEAN_SQL = ", ".join(
    f"{_sql_category(f'(CASE WHEN {c} NOT IN ({_TOKENS_SQL}) THEN {c} END)')} AS {c}" for c in LABEL_LEVELS
)
CATEGORY_LABEL_TIMELINE_SQL = EXPORT_CTES_SQL + f"""
, c AS (SELECT parsed_id, received_day, {_CLEAN_SQL} FROM e WHERE parsed_id IS NOT NULL AND received_day IS NOT NULL),
l AS ({_LABELS_SQL})
SELECT level, product, label, min(received_day) AS first_received, max(received_day) AS last_received,
       count(DISTINCT parsed_id) AS complaint_volume, any_value(reviewed_label) AS reviewed_label
FROM l LEFT JOIN product_label_crosswalk ON product_label = product GROUP BY level, product, label
"""

_NEWEST_FIRST_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in ("exported_at", *TRACKED, *_COMPLETING))
CURRENT_COMPLAINTS_SQL = EXPORT_CTES_SQL + f"""
SELECT * REPLACE (CAST(parsed_id AS VARCHAR) AS complaint_id) FROM e WHERE parsed_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parsed_id ORDER BY {_NEWEST_FIRST_SQL}) = 1
"""
