"""Preparation of the raw complaint export into the 19-column prepared extract.

The export is read by column name (never the narrative), null tokens become null,
dates are parsed to UTC days, rows outside the analysis window are dropped, and the
11 category columns are stripped and filled with 'Unknown'. The whole pass is a
single narrow stage: no shuffle, no UDF, one scan that reads only the 15 columns.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import parse_export_date_utc, text_in_window
from ..functions.text import (
    PY_WHITESPACE,
    SOURCE_NULL_TOKENS,
    null_if_token,
    prepared_category,
    strip_whitespace,
)
from ..sources.tables import CATEGORY_COLUMNS, PREPARED_COLUMNS, SOURCE_COLUMNS
from .warehouse import WINDOW_END, WINDOW_START, in_window


def read_source(export: DataFrame) -> DataFrame:
    """The 15 source columns of the export, by name, as text with null tokens nulled."""
    missing = [c for c in SOURCE_COLUMNS if c not in export.columns]
    if missing:
        raise ValueError(f"complaint export lacks columns {missing}")
    return export.select(*[null_if_token(F.col(c).cast("string")).alias(c) for c in SOURCE_COLUMNS])


def parse_source_dates(source: DataFrame, columns=("date_received", "date_sent_to_company")) -> DataFrame:
    """Adds the UTC day of each date column as ``_<name>_day`` (null if unparseable)."""
    out = source
    for c in columns:
        out = out.withColumn(f"_{c}_day", parse_export_date_utc(c))
    return out


def filter_window(df: DataFrame, day_column: str, start: date = WINDOW_START, end: date = WINDOW_END) -> DataFrame:
    """Rows whose day lies in the half-open window [start, end); null days are dropped."""
    return df.filter(in_window(F.col(day_column), start, end))


def normalize_categories(df: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Strips the category columns; '', 'nan', 'None' and null become 'Unknown'."""
    return df.withColumns({c: prepared_category(c) for c in columns})


def normalize_identifiers(df: DataFrame) -> DataFrame:
    """Strips ZIP code (null becomes 'Unknown') and complaint ID (null stays null)."""
    return df.withColumns(
        {
            "zip_code": F.coalesce(strip_whitespace("zip_code"), F.lit("Unknown")),
            "complaint_id": strip_whitespace("complaint_id"),
        }
    )


def derive_prepared_fields(df: DataFrame) -> DataFrame:
    """ISO dates, year, yyyy-MM month, the 0/1 outcome flag and the exact Yes/No flag."""
    received = F.col("_date_received_day")
    timely = F.col("timely_response")
    return df.withColumns(
        {
            "date_received": F.date_format(received, "yyyy-MM-dd"),
            "date_sent_to_company": F.date_format("_date_sent_to_company_day", "yyyy-MM-dd"),
            "year": F.year(received),
            "month_start": F.date_format(received, "yyyy-MM"),
            "has_company_response": F.when(F.col("company_response_to_consumer") == "Unknown", F.lit(0)).otherwise(
                F.lit(1)
            ),
            "timely_response_flag": F.when(timely.isin("Yes", "No"), timely).otherwise(F.lit("Unknown")),
        }
    )


def prepare_complaints(source: DataFrame, start: date = WINDOW_START, end: date = WINDOW_END) -> DataFrame:
    """The prepared extract: parse dates, keep the window, clean, derive, 19 columns in order.

    The window filter runs before any string cleaning, and the whole chain is one
    narrow stage.
    """
    parsed = parse_source_dates(source)
    kept = filter_window(parsed, "_date_received_day", start, end)
    cleaned = normalize_identifiers(normalize_categories(kept))
    return derive_prepared_fields(cleaned).select(*PREPARED_COLUMNS)


def prepare_extract(export: DataFrame, start: date = WINDOW_START, end: date = WINDOW_END) -> DataFrame:
    """The prepared extract straight from the raw export table.

    Rows whose date text can't be in the window are left out by the scan itself.
    """
    possible = export.filter(text_in_window("date_received", start, end, slack_days=1))
    return prepare_complaints(read_source(possible), start, end)


# Independent DuckDB statement of the prepared extract over the ``complaint_export`` view.

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in SOURCE_NULL_TOKENS)
_WS_SQL = "'" + PY_WHITESPACE + "'"


def _sql_source(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}"


def _sql_utc_day(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({c} AS DATE) "
        f"WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN CAST(timezone('UTC', TRY_CAST({c} AS TIMESTAMPTZ)) AS DATE) END"
    )


def _sql_category(c: str) -> str:
    s = f"trim({c}, {_WS_SQL})"
    return f"CASE WHEN {c} IS NULL OR {s} IN ('', 'nan', 'None') THEN 'Unknown' ELSE {s} END"


SOURCE_CTES_SQL = f"""
WITH source AS (
  SELECT {", ".join(_sql_source(c) for c in SOURCE_COLUMNS)}
  FROM complaint_export
),
parsed AS (
  SELECT *, {_sql_utc_day('date_received')} AS received_day, {_sql_utc_day('date_sent_to_company')} AS sent_day
  FROM source
),
prepared AS (
  SELECT
    strftime(received_day, '%Y-%m-%d') AS date_received,
    {_sql_category('product')} AS product,
    {_sql_category('sub_product')} AS sub_product,
    {_sql_category('issue')} AS issue,
    {_sql_category('sub_issue')} AS sub_issue,
    {_sql_category('company_public_response')} AS company_public_response,
    {_sql_category('company')} AS company,
    {_sql_category('state')} AS state,
    COALESCE(trim(zip_code, {_WS_SQL}), 'Unknown') AS zip_code,
    {_sql_category('tags')} AS tags,
    {_sql_category('submitted_via')} AS submitted_via,
    strftime(sent_day, '%Y-%m-%d') AS date_sent_to_company,
    {_sql_category('company_response_to_consumer')} AS company_response_to_consumer,
    {_sql_category('timely_response')} AS timely_response,
    trim(complaint_id, {_WS_SQL}) AS complaint_id,
    CAST(year(received_day) AS INTEGER) AS year,
    strftime(received_day, '%Y-%m') AS month_start,
    CASE WHEN {_sql_category('company_response_to_consumer')} = 'Unknown' THEN 0 ELSE 1 END AS has_company_response,
    CASE WHEN {_sql_category('timely_response')} IN ('Yes', 'No') THEN {_sql_category('timely_response')}
         ELSE 'Unknown' END AS timely_response_flag
  FROM parsed
  WHERE received_day >= DATE '2023-01-01' AND received_day < DATE '2026-01-01'
)
"""

PREPARE_EXTRACT_SQL = SOURCE_CTES_SQL + "SELECT * FROM prepared"
