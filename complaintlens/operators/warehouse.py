"""Warehouse layers: landing, staging, enriched rows, the complaint fact and four dimensions.

All of these are narrow, per-row projections and filters (no shuffle) except the
dimensions, which are ``distinct`` over one to six low-cardinality columns; Spark
aggregates those map-side first, so each task ships at most one row per distinct key.
Nothing here deduplicates complaint IDs: repeated IDs must survive to the fact so the
quality gate can stop publication.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import (
    parse_complaint_id,
    parse_month_start,
    parse_strict_date,
    text_in_window,
)
from ..functions.text import (
    LANDING_NULL_TOKENS,
    blank_to_unknown,
    normalize_state,
    normalize_yes_no,
    null_if_token,
    parse_flag,
)
from ..sources.tables import PREPARED_COLUMNS

WINDOW_START = date(2023, 1, 1)
WINDOW_END = date(2026, 1, 1)

# Columns that must never reach the landing table or anything built from it.
PRIVATE_COLUMNS = ("zip_code", "tags")

LANDING_COLUMNS = tuple(f"{c}_raw" for c in PREPARED_COLUMNS if c not in PRIVATE_COLUMNS)

# Category columns that the staging pass trims and fills with 'Unknown'.
STAGED_CATEGORIES = (
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "company_public_response",
    "company",
)

AUDIT_COLUMNS = (
    "source_year",
    "source_month_start",
    "source_has_company_response",
    "source_timely_response_flag",
)

CALENDAR_COLUMNS = (
    "month_start",
    "received_year",
    "received_quarter",
    "received_weekday_number",
    "received_weekday",
)

FACT_COLUMNS = (
    "complaint_id",
    "date_received",
    *CALENDAR_COLUMNS,
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "company_public_response",
    "company_name",
    "state_code",
    "submitted_via",
    "date_sent_to_company",
    "company_response_to_consumer",
    "timely_response",
    "has_company_response",
    "has_timely_response_status",
    "is_timely_response",
    "loaded_at",
)


def load_time_now() -> datetime:
    """The current UTC wall-clock time, used as the one ``loaded_at`` of a load."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def minimize_privacy(delivered: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Landing table from the delivered 19-column extract, read by position.

    '' and 'NULL' become null in every column, other text is kept untrimmed, ZIP code
    and tags (positions 9 and 10) are dropped, the rest get a ``_raw`` suffix, and one
    ``loaded_at`` value stamps the whole load. The allow-list is explicit because it is
    a privacy rule, not an optimisation.
    """
    if len(delivered.columns) != len(PREPARED_COLUMNS):
        raise ValueError(
            f"delivered extract has {len(delivered.columns)} columns, expected {len(PREPARED_COLUMNS)}"
        )
    positional = delivered.toDF(*PREPARED_COLUMNS)
    stamp = (loaded_at or load_time_now()).isoformat(sep=" ")
    kept = [
        null_if_token(F.col(c).cast("string"), LANDING_NULL_TOKENS).alias(f"{c}_raw")
        for c in PREPARED_COLUMNS
        if c not in PRIVATE_COLUMNS
    ]
    return positional.select(*kept, F.lit(stamp).cast("timestamp_ntz").alias("loaded_at"))


def in_window(c: Column, start: date = WINDOW_START, end: date = WINDOW_END) -> Column:
    """Half-open date window [start, end); null dates fall outside."""
    return (c >= F.lit(start)) & (c < F.lit(end))


def possible_rows(delivered: DataFrame, start: date = WINDOW_START, end: date = WINDOW_END) -> DataFrame:
    """Delivered rows that staging may keep, by the text of the received date (the first column)."""
    return delivered.filter(text_in_window(f"`{delivered.columns[0]}`", start, end))


def parse_audit_fields() -> list[Column]:
    """The source's own year, month start, outcome flag and timeliness flag, parsed."""
    return [
        F.col("year_raw").try_cast("int").alias("source_year"),
        parse_month_start("month_start_raw").alias("source_month_start"),
        parse_flag("has_company_response_raw").alias("source_has_company_response"),
        normalize_yes_no("timely_response_flag_raw").alias("source_timely_response_flag"),
    ]


def stg_complaints(landing: DataFrame, start: date = WINDOW_START, end: date = WINDOW_END) -> DataFrame:
    """Standardized in-window landing rows with a validity flag; invalid rows are kept."""
    staged = landing.filter(text_in_window("date_received_raw", start, end)).select(
        parse_complaint_id("complaint_id_raw").alias("complaint_id"),
        parse_strict_date("date_received_raw").alias("date_received"),
        *[blank_to_unknown(f"{c}_raw").alias(c) for c in STAGED_CATEGORIES],
        normalize_state("state_raw").alias("state_code"),
        blank_to_unknown("submitted_via_raw").alias("submitted_via"),
        parse_strict_date("date_sent_to_company_raw").alias("date_sent_to_company"),
        blank_to_unknown("company_response_to_consumer_raw").alias("company_response_to_consumer"),
        normalize_yes_no("timely_response_raw").alias("timely_response"),
        *parse_audit_fields(),
        F.col("loaded_at"),
    )
    return staged.filter(in_window(F.col("date_received"), start, end)).withColumn(
        "is_valid_complaint",
        F.col("complaint_id").isNotNull() & F.col("date_received").isNotNull(),
    )


def add_calendar(df: DataFrame, day: str = "date_received") -> DataFrame:
    """Adds month start, year, quarter, ISO weekday number and day name of ``day``."""
    return df.select("*", *calendar_attributes(F.col(day)))


def add_response_flags(df: DataFrame) -> DataFrame:
    """Adds the 0/1 outcome-known, timeliness-known and timely flags."""
    return df.select("*", *response_flags())


def calendar_attributes(d: Column) -> list[Column]:
    """Month start, year, quarter, ISO weekday number (Mon=1) and three-letter day name."""
    return [
        F.trunc(d, "month").alias("month_start"),
        F.year(d).alias("received_year"),
        F.quarter(d).alias("received_quarter"),
        (F.weekday(d) + 1).alias("received_weekday_number"),
        F.date_format(d, "EEE").alias("received_weekday"),
    ]


def response_flags() -> list[Column]:
    """0/1 flags for a known outcome, a known timeliness and a timely response."""
    outcome = F.col("company_response_to_consumer")
    timely = F.col("timely_response")
    return [
        F.when(outcome != "Unknown", 1).otherwise(0).alias("has_company_response"),
        F.when(timely.isin("Yes", "No"), 1).otherwise(0).alias("has_timely_response_status"),
        F.when(timely == "Yes", 1).otherwise(0).alias("is_timely_response"),
    ]


def int_complaints_enriched(staging: DataFrame) -> DataFrame:
    """Valid staged complaints with calendar attributes and 0/1 response flags."""
    enriched = add_response_flags(add_calendar(staging.filter(F.col("is_valid_complaint"))))
    return enriched.select(
        "complaint_id",
        "date_received",
        *CALENDAR_COLUMNS,
        *STAGED_CATEGORIES,
        "state_code",
        "submitted_via",
        "date_sent_to_company",
        "company_response_to_consumer",
        "timely_response",
        "has_company_response",
        "has_timely_response_status",
        "is_timely_response",
        *AUDIT_COLUMNS,
        "loaded_at",
    )


def fct_complaints(enriched: DataFrame) -> DataFrame:
    """The complaint fact: enriched rows, company renamed, audit columns dropped."""
    return enriched.withColumnRenamed("company", "company_name").select(*FACT_COLUMNS)


#: Order of the fact's rows within a file; the year comes first because files are split by it.
FACT_ORDER = ("received_year", "month_start", "date_received")


def dim_date(enriched: DataFrame) -> DataFrame:
    """Observed received dates with their calendar attributes (no gap filling)."""
    days = enriched.select(F.col("date_received").alias("date_day")).distinct()
    return days.select("date_day", *calendar_attributes(F.col("date_day")))


def dim_company(enriched: DataFrame) -> DataFrame:
    """Distinct company names of the valid complaints."""
    return enriched.select(F.col("company").alias("company_name")).distinct()


def dim_product(enriched: DataFrame) -> DataFrame:
    """Distinct (product, sub-product) pairs of the valid complaints."""
    return enriched.select("product", "sub_product").distinct()


def dim_state(enriched: DataFrame) -> DataFrame:
    """Distinct normalized state codes of the valid complaints."""
    return enriched.select("state_code").distinct()


def dimensions(fact: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions, from a fact that is already written."""
    enriched = fact.withColumnRenamed("company_name", "company")
    return {
        "dim_date": dim_date(enriched),
        "dim_company": dim_company(enriched),
        "dim_product": dim_product(enriched),
        "dim_state": dim_state(enriched),
    }


def build_star(landing: DataFrame) -> dict[str, DataFrame]:
    """Staging, enriched rows, fact and the four dimensions, as lazy DataFrames."""
    staging = stg_complaints(landing)
    enriched = int_complaints_enriched(staging)
    return {
        "stg_complaints": staging,
        "int_complaints_enriched": enriched,
        "fct_complaints": fct_complaints(enriched),
        "dim_date": dim_date(enriched),
        "dim_company": dim_company(enriched),
        "dim_product": dim_product(enriched),
        "dim_state": dim_state(enriched),
    }


def _sql_nullif_tokens(c: str) -> str:
    return f"CASE WHEN {c} IN ('', 'NULL') THEN NULL ELSE {c} END AS {c}_raw"


def _sql_unknown(c: str) -> str:
    return f"COALESCE(NULLIF(trim({c}), ''), 'Unknown')"


def _sql_yes_no(c: str) -> str:
    return (
        f"CASE WHEN upper(trim({c})) = 'YES' THEN 'Yes' "
        f"WHEN upper(trim({c})) = 'NO' THEN 'No' ELSE 'Unknown' END"
    )


def _sql_strict_date(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({c} AS DATE) END"


def _sql_staging_id(c: str) -> str:
    t = f"regexp_replace({c}, '\\.0$', '')"
    return (
        f"TRY_CAST(TRY_CAST(CASE WHEN regexp_matches({t}, "
        f"'^ *[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)? *$') "
        f"THEN trim({t}) END AS DECIMAL(38,0)) AS BIGINT)"
    )


_LANDING_SELECT = ",\n    ".join(
    _sql_nullif_tokens(c) for c in PREPARED_COLUMNS if c not in PRIVATE_COLUMNS
)

# DuckDB statement of the warehouse layers over the raw ``landing_extract`` view, as
# common table expressions (landing, stg, enriched, fact). ``loaded_at`` is a fixed
# literal so results can be compared value by value.
WAREHOUSE_CTES_SQL = f"""
WITH landing AS (
  SELECT
    {_LANDING_SELECT},
    TIMESTAMP '2000-01-01 00:00:00' AS loaded_at
  FROM landing_extract
),
stg_all AS (
  SELECT
    {_sql_staging_id('complaint_id_raw')} AS complaint_id,
    {_sql_strict_date('date_received_raw')} AS date_received,
    {_sql_unknown('product_raw')} AS product,
    {_sql_unknown('sub_product_raw')} AS sub_product,
    {_sql_unknown('issue_raw')} AS issue,
    {_sql_unknown('sub_issue_raw')} AS sub_issue,
    {_sql_unknown('company_public_response_raw')} AS company_public_response,
    {_sql_unknown('company_raw')} AS company,
    COALESCE(NULLIF(upper(trim(state_raw)), ''), 'Unknown') AS state_code,
    {_sql_unknown('submitted_via_raw')} AS submitted_via,
    {_sql_strict_date('date_sent_to_company_raw')} AS date_sent_to_company,
    {_sql_unknown('company_response_to_consumer_raw')} AS company_response_to_consumer,
    {_sql_yes_no('timely_response_raw')} AS timely_response,
    TRY_CAST(year_raw AS INTEGER) AS source_year,
    {_sql_strict_date("(month_start_raw || '-01')")} AS source_month_start,
    CASE WHEN upper(trim(has_company_response_raw)) IN ('1', 'TRUE', 'YES') THEN 1
         WHEN upper(trim(has_company_response_raw)) IN ('0', 'FALSE', 'NO') THEN 0 END
      AS source_has_company_response,
    {_sql_yes_no('timely_response_flag_raw')} AS source_timely_response_flag,
    loaded_at
  FROM landing
),
stg AS (
  SELECT *, (complaint_id IS NOT NULL AND date_received IS NOT NULL) AS is_valid_complaint
  FROM stg_all
  WHERE date_received >= DATE '2023-01-01' AND date_received < DATE '2026-01-01'
),
enriched AS (
  SELECT
    complaint_id, date_received,
    CAST(date_trunc('month', date_received) AS DATE) AS month_start,
    CAST(year(date_received) AS INTEGER) AS received_year,
    CAST(quarter(date_received) AS INTEGER) AS received_quarter,
    CAST(isodow(date_received) AS INTEGER) AS received_weekday_number,
    strftime(date_received, '%a') AS received_weekday,
    product, sub_product, issue, sub_issue, company_public_response, company, state_code,
    submitted_via, date_sent_to_company, company_response_to_consumer, timely_response,
    CASE WHEN company_response_to_consumer <> 'Unknown' THEN 1 ELSE 0 END AS has_company_response,
    CASE WHEN timely_response IN ('Yes', 'No') THEN 1 ELSE 0 END AS has_timely_response_status,
    CASE WHEN timely_response = 'Yes' THEN 1 ELSE 0 END AS is_timely_response,
    source_year, source_month_start, source_has_company_response, source_timely_response_flag,
    loaded_at
  FROM stg
  WHERE is_valid_complaint
),
fact AS (
  SELECT
    complaint_id, date_received, month_start, received_year, received_quarter,
    received_weekday_number, received_weekday, product, sub_product, issue, sub_issue,
    company_public_response, company AS company_name, state_code, submitted_via,
    date_sent_to_company, company_response_to_consumer, timely_response,
    has_company_response, has_timely_response_status, is_timely_response, loaded_at
  FROM enriched
)
"""

DIM_DATE_SQL = WAREHOUSE_CTES_SQL + """
SELECT DISTINCT date_received AS date_day, month_start, received_year, received_quarter,
       received_weekday_number, received_weekday
FROM enriched
"""

DIM_COMPANY_SQL = WAREHOUSE_CTES_SQL + "SELECT DISTINCT company AS company_name FROM enriched"

DIM_PRODUCT_SQL = WAREHOUSE_CTES_SQL + "SELECT DISTINCT product, sub_product FROM enriched"

DIM_STATE_SQL = WAREHOUSE_CTES_SQL + "SELECT DISTINCT state_code FROM enriched"
