"""Profiles of the raw export, the prepared extract and the landing table.

Each profile is a distributed aggregate that returns one small DataFrame: global
counts are partial per task and merged once; distinct counts shuffle on the counted
key; per-column figures are computed in one pass and unpivoted afterwards.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import parse_complaint_id, parse_export_date_utc, parse_strict_date
from ..sources.tables import CATEGORY_COLUMNS, SOURCE_COLUMNS
from .prepare import SOURCE_CTES_SQL, _sql_utc_day, read_source
from .warehouse import WAREHOUSE_CTES_SQL, WINDOW_END, WINDOW_START

DATE_COLUMNS = ("date_received", "date_sent_to_company")
LAST_WINDOW_DAY = WINDOW_END - timedelta(days=1)


def export_figures(export: DataFrame) -> DataFrame:
    """One pass over the raw export: row count, received-date range and missing counts.

    A single row with ``raw_row_count``, ``raw_date_min``, ``raw_date_max`` and one
    ``missing_<column>`` count per source column; the extent and missingness profiles
    are projections of it, so a job that needs both scans the export once.
    """
    source = read_source(export)
    received = parse_export_date_utc("date_received")
    missing = []
    for c in SOURCE_COLUMNS:
        value = parse_export_date_utc(c) if c in DATE_COLUMNS else F.col(c)
        missing.append(F.count_if(value.isNull()).alias(f"missing_{c}"))
    return source.agg(
        F.count(F.lit(1)).alias("raw_row_count"),
        F.min(received).alias("raw_date_min"),
        F.max(received).alias("raw_date_max"),
        *missing,
    )


def extent_of(figures: DataFrame) -> DataFrame:
    return figures.select("raw_row_count", "raw_date_min", "raw_date_max")


def missingness_of(figures: DataFrame) -> DataFrame:
    wide = figures.select(*[F.col(f"missing_{c}").alias(c) for c in SOURCE_COLUMNS])
    return wide.unpivot([], list(SOURCE_COLUMNS), "column_name", "missing_count")


def profile_source_extent(export: DataFrame) -> DataFrame:
    """All raw rows, and the earliest and latest parseable UTC received day."""
    source = read_source(export)
    received = parse_export_date_utc("date_received")
    return source.agg(
        F.count(F.lit(1)).alias("raw_row_count"),
        F.min(received).alias("raw_date_min"),
        F.max(received).alias("raw_date_max"),
    )


def profile_duplicates(prepared: DataFrame) -> DataFrame:
    """Rows, distinct IDs (null is one value), surplus rows and IDs seen more than once."""
    per_id = prepared.groupBy("complaint_id").agg(F.count(F.lit(1)).alias("n"))
    totals = per_id.agg(
        F.sum("n").cast("bigint").alias("processed_row_count"),
        F.count(F.lit(1)).alias("processed_unique_complaint_ids"),
        F.count_if(F.col("n") > 1).alias("duplicate_complaint_ids_in_processed_window"),
    )
    return totals.select(
        F.coalesce("processed_row_count", F.lit(0).cast("bigint")).alias("processed_row_count"),
        "processed_unique_complaint_ids",
        (F.coalesce("processed_row_count", F.lit(0).cast("bigint")) - F.col("processed_unique_complaint_ids")).alias(
            "duplicate_rows_in_processed_window"
        ),
        "duplicate_complaint_ids_in_processed_window",
    )


def profile_year_counts(prepared: DataFrame) -> DataFrame:
    """Prepared rows per received year."""
    return prepared.groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))


def profile_missingness(export: DataFrame) -> DataFrame:
    """Nulls per source column over every raw row; unparseable dates count as missing."""
    source = read_source(export)
    missing = []
    for c in SOURCE_COLUMNS:
        value = parse_export_date_utc(c) if c in DATE_COLUMNS else F.col(c)
        missing.append(F.count_if(value.isNull()).alias(c))
    wide = source.agg(*missing)
    return wide.unpivot([], list(SOURCE_COLUMNS), "column_name", "missing_count")


def category_value_counts(prepared: DataFrame) -> DataFrame:
    """Rows per (category column, exact value) for the 11 category columns.

    The unpivot multiplies rows by 11 inside each task, but the partial aggregate that
    follows collapses them to the distinct pairs of the task before anything shuffles.
    """
    long = prepared.select(*CATEGORY_COLUMNS).unpivot([], list(CATEGORY_COLUMNS), "column_name", "category")
    return long.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("processed_row_count"))


def profile_cardinality(prepared: DataFrame) -> DataFrame:
    """Distinct values (Unknown included) of each category column."""
    counts = category_value_counts(prepared)
    return counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))


def profile_top_categories(prepared: DataFrame, k: int = 50) -> DataFrame:
    """The k most frequent values per category column (ties broken by value, binary order)."""
    counts = category_value_counts(prepared)
    w = Window.partitionBy("column_name").orderBy(F.col("processed_row_count").desc(), F.col("category"))
    return counts.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= k).drop("_n")


def profile_qa_summary(export: DataFrame, prepared: DataFrame) -> DataFrame:
    """Ten labelled QA figures as text: each one-row profile is unpivoted, then unioned."""
    extent = profile_source_extent(export)
    dupes = profile_duplicates(prepared)

    def rows(df: DataFrame, figures) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(name).alias("check"), value.alias("value")) for name, value in figures])
        return df.select(F.inline(arr))

    def text(c):
        return F.col(c).cast("string")

    extent_rows = rows(
        extent,
        [
            ("Raw row count", text("raw_row_count")),
            ("Raw date minimum", F.date_format("raw_date_min", "yyyy-MM-dd")),
            ("Raw date maximum", F.date_format("raw_date_max", "yyyy-MM-dd")),
        ],
    )
    duplicate_rows = rows(
        dupes,
        [
            ("Processed row count", text("processed_row_count")),
            ("Processed unique Complaint IDs", text("processed_unique_complaint_ids")),
            ("Duplicate rows in processed window", text("duplicate_rows_in_processed_window")),
            ("Duplicate Complaint IDs in processed window", text("duplicate_complaint_ids_in_processed_window")),
        ],
    )
    constant_rows = rows(
        dupes,
        [
            ("Analysis start", F.lit(WINDOW_START.isoformat())),
            ("Analysis end", F.lit(LAST_WINDOW_DAY.isoformat())),
            ("Narrative included", F.lit("No")),
        ],
    )
    return extent_rows.unionByName(duplicate_rows).unionByName(constant_rows)


def profile_landing(landing: DataFrame) -> DataFrame:
    """Rows, distinct text and parsed IDs, unparseable IDs and received dates of the landing."""
    parsed = parse_complaint_id("complaint_id_raw")
    return landing.agg(
        F.count(F.lit(1)).alias("raw_row_count"),
        F.countDistinct("complaint_id_raw").alias("raw_distinct_text_ids"),
        F.countDistinct(parsed).alias("raw_distinct_parsed_ids"),
        F.count_if(parsed.isNull()).alias("raw_missing_complaint_id_count"),
        F.count_if(parse_strict_date("date_received_raw").isNull()).alias("raw_invalid_date_count"),
    )


# Independent DuckDB statements of the profiles.

PROFILE_SOURCE_EXTENT_SQL = SOURCE_CTES_SQL + """
SELECT CAST(count(*) AS BIGINT) AS raw_row_count, min(received_day) AS raw_date_min, max(received_day) AS raw_date_max
FROM parsed
"""

PROFILE_DUPLICATES_SQL = SOURCE_CTES_SQL + """
, per_id AS (SELECT complaint_id, count(*) AS n FROM prepared GROUP BY complaint_id)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS processed_row_count,
       CAST(count(*) AS BIGINT) AS processed_unique_complaint_ids,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS duplicate_rows_in_processed_window,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_complaint_ids_in_processed_window
FROM per_id
"""

PROFILE_YEAR_COUNTS_SQL = SOURCE_CTES_SQL + """
SELECT year, CAST(count(*) AS BIGINT) AS row_count FROM prepared GROUP BY year
"""

PROFILE_MISSINGNESS_SQL = SOURCE_CTES_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE "
    + (_sql_utc_day(c) if c in DATE_COLUMNS else c)
    + " IS NULL) AS BIGINT) AS missing_count FROM source"
    for c in SOURCE_COLUMNS
)

_CATEGORY_LONG_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS category FROM prepared" for c in CATEGORY_COLUMNS
)

PROFILE_CARDINALITY_SQL = SOURCE_CTES_SQL + f"""
, long AS ({_CATEGORY_LONG_SQL})
SELECT column_name, CAST(count(DISTINCT category) AS BIGINT) AS distinct_values FROM long GROUP BY column_name
"""

PROFILE_TOP_CATEGORIES_SQL = SOURCE_CTES_SQL + f"""
, long AS ({_CATEGORY_LONG_SQL}),
counts AS (SELECT column_name, category, CAST(count(*) AS BIGINT) AS processed_row_count
           FROM long GROUP BY column_name, category),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name
                                        ORDER BY processed_row_count DESC, category) AS n
           FROM counts)
SELECT column_name, category, processed_row_count FROM ranked WHERE n <= 50
"""

PROFILE_LANDING_SQL = WAREHOUSE_CTES_SQL + """
, ids AS (
  SELECT complaint_id_raw, date_received_raw,
    TRY_CAST(TRY_CAST(CASE WHEN regexp_matches(regexp_replace(complaint_id_raw, '\\.0$', ''),
      '^ *[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)? *$')
      THEN trim(regexp_replace(complaint_id_raw, '\\.0$', '')) END AS DECIMAL(38,0)) AS BIGINT) AS parsed_id
  FROM landing
)
SELECT CAST(count(*) AS BIGINT) AS raw_row_count,
       CAST(count(DISTINCT complaint_id_raw) AS BIGINT) AS raw_distinct_text_ids,
       CAST(count(DISTINCT parsed_id) AS BIGINT) AS raw_distinct_parsed_ids,
       CAST(count(*) FILTER (WHERE parsed_id IS NULL) AS BIGINT) AS raw_missing_complaint_id_count,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_matches(date_received_raw, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                              AND TRY_CAST(date_received_raw AS DATE) IS NOT NULL, false))
            AS BIGINT) AS raw_invalid_date_count
FROM ids
"""

PROFILE_QA_SUMMARY_SQL = SOURCE_CTES_SQL + """
, ext AS (SELECT count(*) AS raw_rows, min(received_day) AS dmin, max(received_day) AS dmax FROM parsed),
per_id AS (SELECT complaint_id, count(*) AS n FROM prepared GROUP BY complaint_id),
dup AS (SELECT coalesce(sum(n), 0) AS rows_, count(*) AS uniq, count(*) FILTER (WHERE n > 1) AS dup_ids FROM per_id)
SELECT 'Raw row count' AS "check", CAST(raw_rows AS VARCHAR) AS value FROM ext
UNION ALL SELECT 'Raw date minimum', strftime(dmin, '%Y-%m-%d') FROM ext
UNION ALL SELECT 'Raw date maximum', strftime(dmax, '%Y-%m-%d') FROM ext
UNION ALL SELECT 'Processed row count', CAST(CAST(rows_ AS BIGINT) AS VARCHAR) FROM dup
UNION ALL SELECT 'Processed unique Complaint IDs', CAST(uniq AS VARCHAR) FROM dup
UNION ALL SELECT 'Duplicate rows in processed window', CAST(CAST(rows_ - uniq AS BIGINT) AS VARCHAR) FROM dup
UNION ALL SELECT 'Duplicate Complaint IDs in processed window', CAST(dup_ids AS VARCHAR) FROM dup
UNION ALL SELECT 'Analysis start', '2023-01-01'
UNION ALL SELECT 'Analysis end', '2025-12-31'
UNION ALL SELECT 'Narrative included', 'No'
"""
