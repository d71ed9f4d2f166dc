"""Audits of the raw export as a sequence of daily files.

Each complaint can be published several times (a later file carries a filled-in
outcome). These operators group by the parsed complaint ID or by export file. Both
group keys are high-cardinality or bounded, and every aggregate is partial per task
before its shuffle, so a very large file or a much-republished ID collapses to one
row per task before anything moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import parse_export_date_utc, parse_export_id
from ..functions.text import null_if_token, strip_whitespace
from .prepare import _TOKENS_SQL, _WS_SQL, _sql_utc_day


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def received_day(c: str = "date_received") -> Column:
    """UTC received day after the export's null tokens; null when it does not parse."""
    return parse_export_date_utc(null_if_token(F.col(c)))


def with_parsed(export: DataFrame) -> DataFrame:
    """Adds ``parsed_id`` and ``received_day`` to the export rows."""
    return export.withColumn("parsed_id", parse_export_id("complaint_id")).withColumn("received_day", received_day())


def export_quarantine(export: DataFrame) -> DataFrame:
    """Rows whose complaint ID or received date cannot be parsed, with the reason."""
    parsed = with_parsed(export)
    bad_id = F.col("parsed_id").isNull()
    bad_date = F.col("received_day").isNull()
    reason = (
        F.when(bad_id & bad_date, F.lit("bad_id_and_date"))
        .when(bad_id, F.lit("bad_id"))
        .otherwise(F.lit("bad_date"))
    )
    return parsed.filter(bad_id | bad_date).select(
        "complaint_id", "date_received", "export_file", "exported_at", reason.alias("reason")
    )


def publication_lag_by_month(export: DataFrame) -> DataFrame:
    """Per received month: IDs by how many days passed until their first publication."""
    parsed = with_parsed(export).filter(F.col("parsed_id").isNotNull() & F.col("received_day").isNotNull())
    per_id = parsed.groupBy("parsed_id").agg(
        F.min("received_day").alias("received"), F.min("exported_at").alias("first_published")
    )
    lagged = per_id.select(
        F.trunc("received", "month").alias("month_start"),
        F.datediff(utc_day("first_published"), F.col("received")).alias("lag_days"),
    )
    lag = F.col("lag_days")
    return lagged.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_if(lag <= 30).alias("published_within_30_days"),
        F.count_if((lag >= 31) & (lag <= 90)).alias("published_31_to_90_days"),
        F.count_if(lag > 90).alias("published_after_90_days"),
        F.max(lag).alias("max_lag_days"),
    )


def late_rows_by_export_file(export: DataFrame, late_after_days: int = 60) -> DataFrame:
    """Per export file: rows, rows received more than 60 days before export, unparsed dates."""
    parsed = with_parsed(export)
    late = F.datediff(utc_day("exported_at"), F.col("received_day")) > late_after_days
    return parsed.groupBy("export_file").agg(
        utc_day(F.min("exported_at")).alias("export_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("received_day").isNotNull() & late).alias("late_rows"),
        F.count_if(F.col("received_day").isNull()).alias("unparsed_date_rows"),
    )


def _outcome() -> Column:
    v = strip_whitespace("company_response_to_consumer")
    return F.when(v.isNull() | (v == ""), F.lit("Unknown")).otherwise(v)


def response_update_audit(export: DataFrame) -> DataFrame:
    """IDs republished with a different outcome between their first and newest version."""
    parsed = with_parsed(export).filter(F.col("parsed_id").isNotNull())
    versions = parsed.select("parsed_id", F.struct(F.col("exported_at"), _outcome().alias("outcome")).alias("v"))
    per_id = versions.groupBy("parsed_id").agg(F.min("v").alias("first"), F.max("v").alias("latest"))
    changed = per_id.filter(
        (F.col("first.exported_at") < F.col("latest.exported_at")) & (F.col("first.outcome") != F.col("latest.outcome"))
    )
    return changed.select(
        F.col("parsed_id").alias("complaint_id"),
        F.col("first.exported_at").alias("first_exported_at"),
        F.col("latest.exported_at").alias("latest_exported_at"),
        F.col("first.outcome").alias("first_response"),
        F.col("latest.outcome").alias("latest_response"),
    )


def export_file_load_audit(export: DataFrame) -> DataFrame:
    """Per export file: rows, distinct parsed IDs, IDs first seen there, republished IDs."""
    parsed = with_parsed(export)
    per_file = parsed.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("parsed_id").isNull()).alias("unparsed_id_rows"),
    )
    # An ID is new in every file that has its earliest time, also when several do.
    in_file = (
        parsed.filter(F.col("parsed_id").isNotNull())
        .groupBy("export_file", "parsed_id")
        .agg(F.min("exported_at").alias("first_here"))
        .withColumn("first", F.min("first_here").over(Window.partitionBy("parsed_id")))
        .groupBy("export_file")
        .agg(
            F.count(F.lit(1)).alias("parsed_ids"),
            F.count_if(F.col("first_here") == F.col("first")).alias("new_ids"),
        )
    )
    joined = per_file.join(in_file, "export_file", "left")
    parsed_ids = F.coalesce("parsed_ids", F.lit(0).cast("bigint"))
    new_ids = F.coalesce("new_ids", F.lit(0).cast("bigint"))
    return joined.select(
        "export_file",
        "rows",
        parsed_ids.alias("parsed_ids"),
        new_ids.alias("new_ids"),
        (parsed_ids - new_ids).alias("repeat_ids"),
        "unparsed_id_rows",
    )


# Independent DuckDB statements of the export audits.

_EXPORT_ID_SQL = (
    "CASE WHEN regexp_matches(regexp_replace(trim(complaint_id, " + _WS_SQL + "), '\\.0$', ''), '^[0-9]{1,18}$') "
    "THEN CAST(regexp_replace(trim(complaint_id, " + _WS_SQL + "), '\\.0$', '') AS BIGINT) END"
)

EXPORT_CTES_SQL = f"""
WITH e AS (
  SELECT *, {_EXPORT_ID_SQL} AS parsed_id,
         {_sql_utc_day(f"(CASE WHEN date_received IN ({_TOKENS_SQL}) THEN NULL ELSE date_received END)")} AS received_day,
         CAST(timezone('UTC', exported_at) AS DATE) AS export_day
  FROM complaint_export
)
"""

EXPORT_QUARANTINE_SQL = EXPORT_CTES_SQL + """
SELECT complaint_id, date_received, export_file, exported_at,
       CASE WHEN parsed_id IS NULL AND received_day IS NULL THEN 'bad_id_and_date'
            WHEN parsed_id IS NULL THEN 'bad_id' ELSE 'bad_date' END AS reason
FROM e WHERE parsed_id IS NULL OR received_day IS NULL
"""

PUBLICATION_LAG_BY_MONTH_SQL = EXPORT_CTES_SQL + """
, per_id AS (
  SELECT parsed_id, min(received_day) AS received, min(exported_at) AS first_published
  FROM e WHERE parsed_id IS NOT NULL AND received_day IS NOT NULL GROUP BY parsed_id
), lagged AS (
  SELECT CAST(date_trunc('month', received) AS DATE) AS month_start,
         CAST(CAST(timezone('UTC', first_published) AS DATE) - received AS INTEGER) AS lag_days
  FROM per_id
)
SELECT month_start, CAST(count(*) AS BIGINT) AS complaints,
       CAST(count(*) FILTER (WHERE lag_days <= 30) AS BIGINT) AS published_within_30_days,
       CAST(count(*) FILTER (WHERE lag_days BETWEEN 31 AND 90) AS BIGINT) AS published_31_to_90_days,
       CAST(count(*) FILTER (WHERE lag_days > 90) AS BIGINT) AS published_after_90_days,
       max(lag_days) AS max_lag_days
FROM lagged GROUP BY month_start
"""

LATE_ROWS_BY_EXPORT_FILE_SQL = EXPORT_CTES_SQL + """
SELECT export_file, CAST(timezone('UTC', min(exported_at)) AS DATE) AS export_date,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE received_day IS NOT NULL AND export_day - received_day > 60) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE received_day IS NULL) AS BIGINT) AS unparsed_date_rows
FROM e GROUP BY export_file
"""

EXPORT_FILE_LOAD_AUDIT_SQL = EXPORT_CTES_SQL + """
, per_file AS (
  SELECT export_file, count(*) AS rows, count(*) FILTER (WHERE parsed_id IS NULL) AS unparsed_id_rows
  FROM e GROUP BY export_file
), in_file AS (
  SELECT export_file, count(DISTINCT parsed_id) AS parsed_ids FROM e WHERE parsed_id IS NOT NULL GROUP BY export_file
), first_file AS (
  SELECT parsed_id, arg_min(export_file, (exported_at, export_file)) AS export_file
  FROM e WHERE parsed_id IS NOT NULL GROUP BY parsed_id
), new AS (SELECT export_file, count(*) AS new_ids FROM first_file GROUP BY export_file)
SELECT p.export_file, CAST(p.rows AS BIGINT) AS rows,
       CAST(coalesce(i.parsed_ids, 0) AS BIGINT) AS parsed_ids,
       CAST(coalesce(n.new_ids, 0) AS BIGINT) AS new_ids,
       CAST(coalesce(i.parsed_ids, 0) - coalesce(n.new_ids, 0) AS BIGINT) AS repeat_ids,
       CAST(p.unparsed_id_rows AS BIGINT) AS unparsed_id_rows
FROM per_file p LEFT JOIN in_file i USING (export_file) LEFT JOIN new n USING (export_file)
"""

RESPONSE_UPDATE_AUDIT_SQL = EXPORT_CTES_SQL + f"""
, o AS (
  SELECT parsed_id, exported_at,
         CASE WHEN company_response_to_consumer IS NULL OR trim(company_response_to_consumer, {_WS_SQL}) = ''
              THEN 'Unknown' ELSE trim(company_response_to_consumer, {_WS_SQL}) END AS outcome
  FROM e WHERE parsed_id IS NOT NULL
), per_id AS (
  SELECT parsed_id, min(exported_at) AS first_at, max(exported_at) AS last_at
  FROM o GROUP BY parsed_id
), ends AS (
  SELECT o.parsed_id, p.first_at, p.last_at,
         min(o.outcome) FILTER (WHERE o.exported_at = p.first_at) AS first_response,
         max(o.outcome) FILTER (WHERE o.exported_at = p.last_at) AS latest_response
  FROM o JOIN per_id p USING (parsed_id) GROUP BY o.parsed_id, p.first_at, p.last_at
)
SELECT parsed_id AS complaint_id, first_at AS first_exported_at, last_at AS latest_exported_at,
       first_response, latest_response
FROM ends WHERE first_at < last_at AND first_response <> latest_response
"""
