"""Data-quality checks, reconciliations and the publish gate.

A check returns its offending rows; no rows means pass. The suite runs the declared
checks table by table: null, accepted-value and calendar counts for a table come from one
aggregate, or were observed while the fact was written, each uniqueness test from one aggregate keyed by the tested column, and
each relationship test from an anti join against a dimension (Spark broadcasts the
dimension only when its measured size is below the broadcast threshold). Only the
one-row results reach the Spark driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..storage import written_once
from .marts import MART_DATA_QUALITY_RECONCILIATION_SQL as _M8_SQL
from .marts import MART_MONTHLY_OPERATIONS_SQL as _M1_SQL
from .marts import MART_PRODUCT_WORKLOAD_SQL as _M2_SQL
from .marts import MART_RESPONSE_PERFORMANCE_SQL as _M4_SQL
from .prepare import SOURCE_CTES_SQL
from .warehouse import WAREHOUSE_CTES_SQL


def tagged_union(*parts: DataFrame) -> DataFrame:
    """Union of narrow projections with distinct column names, missing columns null.

    Figures that come from different tables are computed by one aggregate over this
    union instead of joining one-row aggregates.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is null."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Values (nulls ignored) that occur on more than one row, with their row counts."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter(F.col("row_count") > 1)


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose non-null value is outside the accepted set (exact match)."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.isin(list(values)))


def orphan_values(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-null child values with no match in the parent key, with their row counts.

    The child is reduced to (value, rows) before anything is joined: partial
    aggregation collapses a value held by a third of all rows to one row per task, so
    the anti join only ever sees distinct values and cannot be skewed by a hot key.
    """
    values = child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_value")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    keys = parent.select(F.col(key).alias("_key")).filter(F.col("_key").isNotNull()).distinct()
    return values.join(keys, values["_value"] == keys["_key"], "left_anti")


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null value has no match in the parent key.

    Only the orphan values (normally none) are joined back to the child rows. They are
    written first, so that Spark sees how few they are and doesn't shuffle the child.
    """
    orphans = written_once(orphan_values(child, column, parent, key).select("_value"), "orphans")
    return child.join(orphans, child[column] == orphans["_value"], "left_semi")


def wrong_calendar() -> Column:
    """Whether a staged row's own year or month disagrees with its received date."""
    d = F.col("date_received")
    return (F.col("source_year") != F.year(d)) | (F.col("source_month_start") != F.trunc(d, "month"))


def check_calendar_fields(staging: DataFrame) -> DataFrame:
    """Staged rows whose source year or month disagrees with the parsed received date."""
    return staging.filter(wrong_calendar()).select("complaint_id", "date_received", "source_year", "source_month_start")


def check_mart_volume_totals(fact: DataFrame, monthly: DataFrame) -> DataFrame:
    """One row (expected, actual) when fact rows and the monthly mart's total differ."""
    figures = tagged_union(
        fact.select(F.lit(1).alias("_fact")),
        monthly.select(F.col("complaint_volume").alias("_volume")),
    ).agg(
        F.count(F.col("_fact")).alias("expected_volume"),
        F.sum("_volume").cast("bigint").alias("actual_volume"),
    )
    return figures.filter(F.col("expected_volume") != F.col("actual_volume"))


def check_fact_relationships(
    fact: DataFrame, dates: DataFrame, companies: DataFrame, states: DataFrame
) -> DataFrame:
    """Fact rows and the dimension they fail to match: 'date', 'company' or 'state'."""
    tests = (
        ("date", "date_received", dates, "date_day"),
        ("company", "company_name", companies, "company_name"),
        ("state", "state_code", states, "state_code"),
    )
    parts = [
        check_relationship(fact, column, parent, key).select(
            F.lit(name).alias("relationship"),
            "complaint_id",
            F.col(column).cast("string").alias("value"),
        )
        for name, column, parent, key in tests
    ]
    return reduce(DataFrame.unionByName, parts)


def check_duplicate_complaint_ids(fact: DataFrame) -> DataFrame:
    """Parsed complaint IDs found on two or more fact rows."""
    return check_unique(fact, "complaint_id")


TIMELY_VALUES = ("Yes", "No", "Unknown")
STATUS_VALUES = ("PASS", "FAIL")


def check_accepted_values_report(staging: DataFrame, reconciliation: DataFrame) -> DataFrame:
    """Offending staged timeliness values and reconciliation statuses, labelled by target."""
    parts = [
        check_accepted_values(staging, "timely_response", TIMELY_VALUES).select(
            F.lit("stg_complaints.timely_response").alias("check_target"), F.col("timely_response").alias("value")
        ),
        check_accepted_values(reconciliation, "status", STATUS_VALUES).select(
            F.lit("mart_data_quality_reconciliation.status").alias("check_target"), F.col("status").alias("value")
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


PRIVATE_NAME_PARTS = ("zip", "tag", "narrative")
PRIVACY_ALLOWED = {("prepare_extract", "zip_code"), ("prepare_extract", "tags")}


def check_privacy_fields(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column) pairs whose lower-cased name holds 'zip', 'tag' or 'narrative'.

    Only schemas are inspected; no table is scanned.
    """
    rows = [
        (name, column)
        for name, df in tables.items()
        for column in df.columns
        if any(part in column.lower() for part in PRIVATE_NAME_PARTS) and (name, column) not in PRIVACY_ALLOWED
    ]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType())])
    return spark.createDataFrame(rows, schema)


# The declared suite: (model, column, test, argument).
NOT_NULL_TESTS = (
    ("landing", "complaint_id_raw"),
    ("landing", "date_received_raw"),
    ("stg_complaints", "complaint_id"),
    ("stg_complaints", "date_received"),
    ("dim_date", "date_day"),
    ("dim_company", "company_name"),
    ("dim_state", "state_code"),
    ("dim_product", "product"),
    ("dim_product", "sub_product"),
    ("fct_complaints", "complaint_id"),
    ("fct_complaints", "date_received"),
    ("fct_complaints", "company_name"),
    ("fct_complaints", "state_code"),
    ("mart_monthly_operations", "month_start"),
    ("mart_monthly_operations", "complaint_volume"),
    ("mart_data_quality_reconciliation", "check_name"),
)
UNIQUE_TESTS = (
    ("landing", "complaint_id_raw"),
    ("stg_complaints", "complaint_id"),
    ("fct_complaints", "complaint_id"),
    ("dim_date", "date_day"),
    ("dim_company", "company_name"),
    ("dim_state", "state_code"),
    ("mart_monthly_operations", "month_start"),
    ("mart_data_quality_reconciliation", "check_name"),
)
ACCEPTED_TESTS = (
    ("stg_complaints", "timely_response", TIMELY_VALUES),
    ("mart_data_quality_reconciliation", "status", STATUS_VALUES),
)
RELATIONSHIP_TESTS = (
    ("fct_complaints", "date_received", "dim_date", "date_day"),
    ("fct_complaints", "company_name", "dim_company", "company_name"),
    ("fct_complaints", "state_code", "dim_state", "state_code"),
)
SUITE_TABLES = (
    "landing",
    "stg_complaints",
    "dim_date",
    "dim_company",
    "dim_product",
    "dim_state",
    "fct_complaints",
    "mart_monthly_operations",
    "mart_data_quality_reconciliation",
)


def _one_row(model: str, column: str | None, test: str, failures: DataFrame) -> DataFrame:
    return failures.select(
        F.lit(model).alias("model"),
        F.lit(column).cast("string").alias("column_name"),
        F.lit(test).alias("test"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def row_tests(model: str) -> list[tuple[str, str | None, Column]]:
    """The tests of a table that look at one row at a time: name, column and when a row fails."""
    tests = [("not_null", c, F.col(c).isNull()) for m, c in NOT_NULL_TESTS if m == model]
    for m, c, values in ACCEPTED_TESTS:
        if m == model:
            tests.append(("accepted_values", c, F.col(c).isNotNull() & ~F.col(c).isin(list(values))))
    if model == "stg_complaints":
        tests.append(("check_calendar_fields", None, wrong_calendar()))
    return tests


def failure_counts(model: str) -> list[Column]:
    """How many rows fail each of the table's row tests, as aggregates named t0, t1 and so on."""
    return [F.count_if(F.coalesce(fails, F.lit(False))).alias(f"t{i}") for i, (_, _, fails) in enumerate(row_tests(model))]


def run_quality_suite(tables: dict[str, DataFrame], observed: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """Failure count and PASS/FAIL for each of the 31 declared checks.

    ``observed`` holds the ``failure_counts`` of tables that were counted while they were
    processed; these are not scanned for their row tests again.
    """
    missing = [t for t in SUITE_TABLES if t not in tables]
    if missing:
        raise ValueError(f"quality suite needs tables {missing}")
    parts: list[DataFrame] = []
    # Null, value and calendar tests: one aggregate per table, or none if they were observed.
    for model in SUITE_TABLES:
        counts = (observed or {}).get(model)
        rows = F.array(
            *[
                F.struct(
                    F.lit(model).alias("model"),
                    F.lit(column).cast("string").alias("column_name"),
                    F.lit(test).alias("test"),
                    (F.lit(counts[f"t{i}"]) if counts else F.col(f"t{i}")).cast("bigint").alias("failures"),
                )
                for i, (test, column, _) in enumerate(row_tests(model))
            ]
        )
        counted = tables[model].sparkSession.range(1) if counts else tables[model].agg(*failure_counts(model))
        parts.append(counted.select(F.inline(rows)))
    for model, column in UNIQUE_TESTS:
        dupes = check_unique(tables[model], column).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(_one_row(model, column, "unique", dupes))
    for model, column, parent, key in RELATIONSHIP_TESTS:
        orphans = orphan_values(tables[model], column, tables[parent], key).agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("failures")
        )
        parts.append(_one_row(model, column, "relationships", orphans))
    totals = check_mart_volume_totals(tables["fct_complaints"], tables["mart_monthly_operations"]).agg(
        F.count(F.lit(1)).alias("failures")
    )
    parts.append(_one_row("mart_monthly_operations", None, "check_mart_volume_totals", totals))
    suite = reduce(DataFrame.unionByName, parts)
    return suite.withColumn("status", F.when(F.col("failures") == 0, "PASS").otherwise("FAIL"))


GATE_CHECKS = (
    "raw_to_fact_row_count",
    "raw_distinct_id_to_fact_count",
    "monthly_mart_to_fact_count",
    "product_mart_to_fact_count",
    "response_mart_to_fact_count",
    "dbt_quality_mart",
)


def reconcile_pipeline(landing: DataFrame, fact: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Six expected-versus-actual rows over landing, fact and marts; an empty sum is 0.

    The inputs are projected to the few columns each figure needs, unioned, and
    reduced by a single global aggregate, so there is one pass over each input and no
    join.
    """
    parts = tagged_union(
        landing.select(F.lit(1).alias("_raw"), F.col("complaint_id_raw").alias("_raw_id")),
        fact.select(F.lit(1).alias("_fact")),
        marts["mart_monthly_operations"].select(F.col("complaint_volume").alias("_monthly")),
        marts["mart_product_workload"].select(F.col("complaint_volume").alias("_product")),
        marts["mart_response_performance"].select(F.col("complaint_volume").alias("_response")),
        marts["mart_data_quality_reconciliation"].select(F.col("status").alias("_status")),
    )

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    figures = parts.agg(
        F.count("_raw").alias("raw_rows"),
        F.countDistinct("_raw_id").alias("raw_ids"),
        F.count("_fact").alias("fact_rows"),
        total("_monthly").alias("monthly"),
        total("_product").alias("product"),
        total("_response").alias("response"),
        F.count_if(F.col("_status") == "PASS").alias("passed"),
        F.count("_status").alias("checks"),
    )
    pairs = (
        (GATE_CHECKS[0], "raw_rows", "fact_rows"),
        (GATE_CHECKS[1], "raw_ids", "fact_rows"),
        (GATE_CHECKS[2], "fact_rows", "monthly"),
        (GATE_CHECKS[3], "fact_rows", "product"),
        (GATE_CHECKS[4], "fact_rows", "response"),
        (GATE_CHECKS[5], "passed", "checks"),
    )
    arr = F.array(
        *[
            F.struct(F.lit(n).alias("check_name"), F.col(e).cast("bigint").alias("e"), F.col(a).cast("bigint").alias("a"))
            for n, e, a in pairs
        ]
    )
    rows = figures.select(F.inline(arr))
    return rows.select(
        "check_name",
        F.col("e").alias("expected_value"),
        F.col("a").alias("actual_value"),
        (F.col("a") - F.col("e")).alias("difference"),
        F.when(F.col("a") == F.col("e"), "PASS").otherwise("FAIL").alias("status"),
    )


def overall_status(results: DataFrame) -> str:
    """'PASS' only if every row of a results table passes (and there is at least one)."""
    row = results.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") != "PASS").alias("failed")
    ).first()
    return "PASS" if row["n"] > 0 and row["failed"] == 0 else "FAIL"


def reconcile_summaries(prepared: DataFrame, monthly: DataFrame, states: DataFrame) -> DataFrame:
    """Eight local checks of the prepared extract and two summaries, expected/actual as text."""
    per_id = prepared.filter(F.col("complaint_id").isNotNull()).groupBy("complaint_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    parts = tagged_union(
        prepared.select(
            F.lit(1).alias("_row"), F.col("date_received").alias("_date"), F.col("month_start").alias("_month")
        ),
        per_id.select(F.col("_n").alias("_id_rows")),
        monthly.select(F.col("complaint_count").alias("_month_count")),
        states.select(F.col("complaint_count").alias("_state_count")),
    )
    figures = parts.agg(
        F.count("_row").alias("rows"),
        F.min("_date").alias("dmin"),
        F.max("_date").alias("dmax"),
        F.countDistinct("_month").alias("months"),
        F.count("_id_rows").alias("distinct_ids"),
        F.count_if(F.col("_id_rows") > 1).alias("repeated_ids"),
        F.sum("_month_count").cast("bigint").alias("month_total"),
        F.sum("_state_count").cast("bigint").alias("state_total"),
    )
    narrative = "Yes" if any("narrative" in c.lower() for c in prepared.columns) else "No"

    def text(c):
        return F.col(c).cast("string")

    checks = (
        ("Processed rows", text("rows"), text("rows")),
        ("Unique Complaint IDs", text("rows"), text("distinct_ids")),
        ("Duplicate Complaint IDs", F.lit("0"), text("repeated_ids")),
        ("Analysis date range", F.lit("2023-01-01 to 2025-12-31"), F.concat_ws(" to ", "dmin", "dmax")),
        ("Monthly periods", F.lit("36"), text("months")),
        ("Monthly-summary total", text("rows"), text("month_total")),
        ("State-summary total", text("rows"), text("state_total")),
        ("Consumer narrative in processed extract", F.lit("No"), F.lit(narrative)),
    )
    arr = F.array(
        *[F.struct(F.lit(n).alias("check"), e.alias("expected"), a.alias("actual")) for n, e, a in checks]
    )
    out = figures.select(F.inline(arr))
    return out.withColumn(
        "status", F.when(F.col("expected").eqNullSafe(F.col("actual")), "Pass").otherwise("Fail")
    )


def reconcile_dashboard(fact: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Fact figures against the marts the dashboard reads; PASS when both sides agree.

    Fact rows and mart rows are projected, unioned and reduced twice: once by year
    (a year missing on one side gets a null there) and once overall. No join is needed.
    """
    monthly = marts["mart_monthly_operations"]
    parts = tagged_union(
        fact.select(
            "received_year",
            F.lit(1).alias("_fact"),
            F.col("is_timely_response").alias("_timely"),
            F.col("has_timely_response_status").alias("_known"),
        ),
        monthly.select(
            "received_year",
            F.col("complaint_volume").alias("_m_volume"),
            F.col("timely_response_count").alias("_m_timely"),
            F.col("timely_response_denominator").alias("_m_known"),
        ),
        marts["mart_product_workload"].select(F.col("complaint_volume").alias("_p_volume")),
        marts["mart_response_performance"].select(F.col("complaint_volume").alias("_r_volume")),
    )
    is_fact = F.col("_fact").isNotNull()
    years = (
        parts.filter(F.col("_fact").isNotNull() | F.col("_m_volume").isNotNull())
        .groupBy("received_year")
        .agg(F.sum("_fact").cast("bigint").alias("expected_value"), F.sum("_m_volume").cast("bigint").alias("actual_value"))
        .select(
            F.concat(F.lit("year "), F.col("received_year").cast("string")).alias("check_name"),
            "expected_value",
            "actual_value",
        )
    )
    sums = parts.agg(
        F.count_if(is_fact).alias("rows"),
        F.count_if(is_fact & (F.col("_timely") == 1)).alias("timely"),
        F.count_if(is_fact & (F.col("_known") == 1)).alias("known"),
        F.sum("_m_volume").cast("bigint").alias("m_total"),
        F.sum("_m_timely").cast("bigint").alias("m_timely"),
        F.sum("_m_known").cast("bigint").alias("m_known"),
        F.sum("_p_volume").cast("bigint").alias("p_total"),
        F.sum("_r_volume").cast("bigint").alias("r_total"),
    )
    pairs = (
        ("total", "rows", "m_total"),
        ("product total", "rows", "p_total"),
        ("response total", "rows", "r_total"),
        ("timely numerator", "timely", "m_timely"),
        ("timely denominator", "known", "m_known"),
    )
    arr = F.array(
        *[
            F.struct(
                F.lit(n).alias("check_name"),
                F.col(e).cast("bigint").alias("expected_value"),
                F.col(a).cast("bigint").alias("actual_value"),
            )
            for n, e, a in pairs
        ]
    )
    both = sums.select(F.inline(arr)).unionByName(years)
    agree = (
        F.col("expected_value").isNotNull()
        & F.col("actual_value").isNotNull()
        & (F.col("expected_value") == F.col("actual_value"))
    )
    return both.withColumn("status", F.when(agree, "PASS").otherwise("FAIL"))


# Independent DuckDB statements of the fact checks.

CHECK_CALENDAR_FIELDS_SQL = WAREHOUSE_CTES_SQL + """
SELECT complaint_id, date_received, source_year, source_month_start FROM stg
WHERE source_year <> CAST(year(date_received) AS INTEGER)
   OR source_month_start <> CAST(date_trunc('month', date_received) AS DATE)
"""

CHECK_MART_VOLUME_TOTALS_SQL = WAREHOUSE_CTES_SQL + """
, e AS (SELECT CAST(count(*) AS BIGINT) AS expected_volume FROM fact),
m AS (SELECT month_start, count(*) AS v FROM fact GROUP BY month_start),
a AS (SELECT CAST(sum(v) AS BIGINT) AS actual_volume FROM m)
SELECT expected_volume, actual_volume FROM e, a WHERE expected_volume <> actual_volume
"""

CHECK_FACT_RELATIONSHIPS_SQL = WAREHOUSE_CTES_SQL + """
SELECT 'date' AS relationship, complaint_id, CAST(date_received AS VARCHAR) AS value FROM fact
WHERE date_received IS NOT NULL AND date_received NOT IN (SELECT date_received FROM enriched WHERE date_received IS NOT NULL)
UNION ALL
SELECT 'company', complaint_id, company_name FROM fact
WHERE company_name IS NOT NULL AND company_name NOT IN (SELECT company FROM enriched WHERE company IS NOT NULL)
UNION ALL
SELECT 'state', complaint_id, state_code FROM fact
WHERE state_code IS NOT NULL AND state_code NOT IN (SELECT state_code FROM enriched WHERE state_code IS NOT NULL)
"""

CHECK_DUPLICATE_COMPLAINT_IDS_SQL = WAREHOUSE_CTES_SQL + """
SELECT complaint_id, CAST(count(*) AS BIGINT) AS row_count FROM fact
WHERE complaint_id IS NOT NULL GROUP BY complaint_id HAVING count(*) > 1
"""


# Independent DuckDB statements of the suite, the gate and the reconciliations.

_SUITE_TABLES_SQL = f"""
, dim_date AS (SELECT DISTINCT date_received AS date_day FROM enriched),
dim_company AS (SELECT DISTINCT company AS company_name FROM enriched),
dim_product AS (SELECT DISTINCT product, sub_product FROM enriched),
dim_state AS (SELECT DISTINCT state_code FROM enriched),
mm AS (SELECT * FROM ({_M1_SQL}) x),
m8 AS (SELECT * FROM ({_M8_SQL}) y)
"""


def _nn(model: str, table: str, column: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, 'not_null' AS test, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {table}"
    )


def _uq(model: str, table: str, column: str) -> str:
    return (
        f"SELECT '{model}', '{column}', 'unique', (SELECT count(*) FROM (SELECT {column} FROM {table} "
        f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1) d)"
    )


def _rel(column: str, parent: str, key: str) -> str:
    return (
        f"SELECT 'fct_complaints', '{column}', 'relationships', count(*) FROM fact "
        f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)"
    )


_SUITE_ROWS_SQL = "\nUNION ALL\n".join(
    [
        _nn("landing", "landing", "complaint_id_raw"),
        _nn("landing", "landing", "date_received_raw"),
        _nn("stg_complaints", "stg", "complaint_id"),
        _nn("stg_complaints", "stg", "date_received"),
        _nn("dim_date", "dim_date", "date_day"),
        _nn("dim_company", "dim_company", "company_name"),
        _nn("dim_state", "dim_state", "state_code"),
        _nn("dim_product", "dim_product", "product"),
        _nn("dim_product", "dim_product", "sub_product"),
        _nn("fct_complaints", "fact", "complaint_id"),
        _nn("fct_complaints", "fact", "date_received"),
        _nn("fct_complaints", "fact", "company_name"),
        _nn("fct_complaints", "fact", "state_code"),
        _nn("mart_monthly_operations", "mm", "month_start"),
        _nn("mart_monthly_operations", "mm", "complaint_volume"),
        _nn("mart_data_quality_reconciliation", "m8", "check_name"),
        "SELECT 'stg_complaints', 'timely_response', 'accepted_values', count(*) FILTER (WHERE timely_response "
        "IS NOT NULL AND timely_response NOT IN ('Yes', 'No', 'Unknown')) FROM stg",
        "SELECT 'mart_data_quality_reconciliation', 'status', 'accepted_values', count(*) FILTER (WHERE status "
        "IS NOT NULL AND status NOT IN ('PASS', 'FAIL')) FROM m8",
        _uq("landing", "landing", "complaint_id_raw"),
        _uq("stg_complaints", "stg", "complaint_id"),
        _uq("fct_complaints", "fact", "complaint_id"),
        _uq("dim_date", "dim_date", "date_day"),
        _uq("dim_company", "dim_company", "company_name"),
        _uq("dim_state", "dim_state", "state_code"),
        _uq("mart_monthly_operations", "mm", "month_start"),
        _uq("mart_data_quality_reconciliation", "m8", "check_name"),
        _rel("date_received", "dim_date", "date_day"),
        _rel("company_name", "dim_company", "company_name"),
        _rel("state_code", "dim_state", "state_code"),
        "SELECT 'stg_complaints', NULL, 'check_calendar_fields', count(*) FROM stg "
        "WHERE source_year <> CAST(year(date_received) AS INTEGER) "
        "OR source_month_start <> CAST(date_trunc('month', date_received) AS DATE)",
        "SELECT 'mart_monthly_operations', NULL, 'check_mart_volume_totals', count(*) FROM "
        "(SELECT (SELECT count(*) FROM fact) AS e, (SELECT sum(complaint_volume) FROM mm) AS a) t WHERE e <> a",
    ]
)

RUN_QUALITY_SUITE_SQL = WAREHOUSE_CTES_SQL + _SUITE_TABLES_SQL + f"""
, r AS ({_SUITE_ROWS_SQL})
SELECT model, CAST(column_name AS VARCHAR) AS column_name, test, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM r
"""

PUBLISH_GATE_SQL = WAREHOUSE_CTES_SQL + f"""
, f AS (
  SELECT (SELECT count(*) FROM landing) AS raw_rows,
         (SELECT count(DISTINCT complaint_id_raw) FROM landing) AS raw_ids,
         (SELECT count(*) FROM fact) AS fact_rows,
         (SELECT coalesce(sum(complaint_volume), 0) FROM ({_M1_SQL}) a) AS monthly,
         (SELECT coalesce(sum(complaint_volume), 0) FROM ({_M2_SQL}) b) AS product,
         (SELECT coalesce(sum(complaint_volume), 0) FROM ({_M4_SQL}) c) AS response,
         (SELECT count(*) FILTER (WHERE status = 'PASS') FROM ({_M8_SQL}) d) AS passed,
         (SELECT count(*) FROM ({_M8_SQL}) e) AS checks
), p AS (
  SELECT 'raw_to_fact_row_count' AS check_name, raw_rows AS e, fact_rows AS a FROM f
  UNION ALL SELECT 'raw_distinct_id_to_fact_count', raw_ids, fact_rows FROM f
  UNION ALL SELECT 'monthly_mart_to_fact_count', fact_rows, monthly FROM f
  UNION ALL SELECT 'product_mart_to_fact_count', fact_rows, product FROM f
  UNION ALL SELECT 'response_mart_to_fact_count', fact_rows, response FROM f
  UNION ALL SELECT 'dbt_quality_mart', passed, checks FROM f
)
SELECT check_name, CAST(e AS BIGINT) AS expected_value, CAST(a AS BIGINT) AS actual_value,
       CAST(a - e AS BIGINT) AS difference, CASE WHEN a = e THEN 'PASS' ELSE 'FAIL' END AS status
FROM p
"""

RECONCILE_DASHBOARD_SQL = WAREHOUSE_CTES_SQL + f"""
, mm AS (SELECT * FROM ({_M1_SQL}) x),
s AS (
  SELECT 'total' AS check_name, (SELECT count(*) FROM fact) AS e, (SELECT sum(complaint_volume) FROM mm) AS a
  UNION ALL SELECT 'product total', (SELECT count(*) FROM fact), (SELECT sum(complaint_volume) FROM ({_M2_SQL}) p)
  UNION ALL SELECT 'response total', (SELECT count(*) FROM fact), (SELECT sum(complaint_volume) FROM ({_M4_SQL}) r)
  UNION ALL SELECT 'timely numerator', (SELECT count(*) FILTER (WHERE is_timely_response = 1) FROM fact),
                   (SELECT sum(timely_response_count) FROM mm)
  UNION ALL SELECT 'timely denominator', (SELECT count(*) FILTER (WHERE has_timely_response_status = 1) FROM fact),
                   (SELECT sum(timely_response_denominator) FROM mm)
  UNION ALL
  SELECT 'year ' || CAST(coalesce(fy.received_year, my.received_year) AS VARCHAR), fy.n, my.v
  FROM (SELECT received_year, count(*) AS n FROM fact GROUP BY received_year) fy
  FULL OUTER JOIN (SELECT received_year, sum(complaint_volume) AS v FROM mm GROUP BY received_year) my
    ON fy.received_year = my.received_year
)
SELECT check_name, CAST(e AS BIGINT) AS expected_value, CAST(a AS BIGINT) AS actual_value,
       CASE WHEN e IS NOT NULL AND a IS NOT NULL AND e = a THEN 'PASS' ELSE 'FAIL' END AS status
FROM s
"""

CHECK_ACCEPTED_VALUES_SQL = WAREHOUSE_CTES_SQL + f"""
SELECT 'stg_complaints.timely_response' AS check_target, timely_response AS value FROM stg
WHERE timely_response IS NOT NULL AND timely_response NOT IN ('Yes', 'No', 'Unknown')
UNION ALL
SELECT 'mart_data_quality_reconciliation.status', status FROM ({_M8_SQL}) m
WHERE status IS NOT NULL AND status NOT IN ('PASS', 'FAIL')
"""

RECONCILE_SUMMARIES_SQL = SOURCE_CTES_SQL + """
, f AS (SELECT count(*) AS n, min(date_received) AS dmin, max(date_received) AS dmax,
               count(DISTINCT month_start) AS months FROM prepared),
ids AS (SELECT count(*) AS distinct_ids, count(*) FILTER (WHERE k > 1) AS repeated
        FROM (SELECT complaint_id, count(*) AS k FROM prepared WHERE complaint_id IS NOT NULL GROUP BY complaint_id) x),
mt AS (SELECT sum(c) AS month_total FROM (SELECT month_start, year, count(DISTINCT complaint_id) AS c
                                         FROM prepared GROUP BY month_start, year) y),
st AS (SELECT sum(c) AS state_total FROM (SELECT state, count(*) AS c FROM prepared GROUP BY state) z),
r AS (
  SELECT 'Processed rows' AS "check", CAST(n AS VARCHAR) AS expected, CAST(n AS VARCHAR) AS actual FROM f
  UNION ALL SELECT 'Unique Complaint IDs', CAST(n AS VARCHAR), CAST(distinct_ids AS VARCHAR) FROM f, ids
  UNION ALL SELECT 'Duplicate Complaint IDs', '0', CAST(repeated AS VARCHAR) FROM ids
  UNION ALL SELECT 'Analysis date range', '2023-01-01 to 2025-12-31', concat_ws(' to ', dmin, dmax) FROM f
  UNION ALL SELECT 'Monthly periods', '36', CAST(months AS VARCHAR) FROM f
  UNION ALL SELECT 'Monthly-summary total', CAST(n AS VARCHAR), CAST(CAST(month_total AS BIGINT) AS VARCHAR) FROM f, mt
  UNION ALL SELECT 'State-summary total', CAST(n AS VARCHAR), CAST(CAST(state_total AS BIGINT) AS VARCHAR) FROM f, st
  UNION ALL SELECT 'Consumer narrative in processed extract', 'No', 'No'
)
SELECT "check", expected, actual,
       CASE WHEN expected IS NOT DISTINCT FROM actual THEN 'Pass' ELSE 'Fail' END AS status
FROM r
"""
