"""Warehouse rules on a small hand-made landing delivery with one dirty case per row.

The rows are invented for the test; the expected figures are derived by hand from the
staging, fact and reconciliation rules.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from complaintlens.operators import analysis, marts, quality, warehouse
from complaintlens.sources.tables import PREPARED_COLUMNS

LOADED_AT = dt.datetime(2026, 7, 29, 12, 0, 0)

# (id, received, product, state, timely, outcome, year, month)
DIRTY = [
    ("1", "2023-01-01", "Card", "FL", "Yes", "Closed", "2023", "2023-01"),
    ("2.0", "2023-01-15", " Card ", " tx ", " yes ", "Closed", "2023", "2023-01"),
    ("3", "2023-01-31", "", "Unknown", "No", None, "2023", "2023-01"),
    ("4", "2023-02-05", "Loan", None, "maybe", "Closed", "2023", "2023-02"),
    ("5", "2023-04-10", "Loan", "AE", "Yes", "Closed", "2022", "2023-04"),
    ("5.0", "2023-04-11", "Loan", "FL", "No", "Closed", None, None),
    ("7", "2025-12-31", "Card", "FL", "Yes", "Closed", "2025", "2025-12"),
    ("8", "2026-01-01", "Card", "FL", "Yes", "Closed", "2026", "2026-01"),
    ("9", "2022-12-31", "Card", "FL", "Yes", "Closed", "2022", "2022-12"),
    ("10", "2023-02-30", "Card", "FL", "Yes", "Closed", "2023", "2023-02"),
    ("abc", "2023-02-06", "Card", "FL", "Yes", "Closed", "2023", "2023-02"),
    (None, "2023-02-07", "Card", "FL", "Yes", "Closed", "2023", "2023-02"),
]


def delivered_rows(rows):
    out = []
    for cid, received, product, state, timely, outcome, year, month in rows:
        record = {c: "x" for c in PREPARED_COLUMNS}
        record.update(
            date_received=received,
            product=product,
            state=state,
            timely_response=timely,
            company_response_to_consumer=outcome,
            complaint_id=cid,
            year=year,
            month_start=month,
            company="Acme",
            has_company_response="1",
            timely_response_flag="Yes",
            date_sent_to_company=received,
        )
        out.append(tuple(record[c] for c in PREPARED_COLUMNS))
    return out


@pytest.fixture(scope="module")
def layers(spark):
    schema = ", ".join(f"{c} string" for c in PREPARED_COLUMNS)
    delivered = spark.createDataFrame(delivered_rows(DIRTY), schema)
    landing = warehouse.minimize_privacy(delivered, LOADED_AT)
    star = warehouse.build_star(landing)
    return landing, star


def test_landing_drops_private_columns_and_stamps_one_load_time(layers):
    landing, _ = layers
    assert landing.columns == list(warehouse.LANDING_COLUMNS) + ["loaded_at"]
    assert not any("zip" in c or "tag" in c for c in landing.columns)
    stamps = {r.loaded_at for r in landing.select("loaded_at").distinct().collect()}
    assert stamps == {LOADED_AT}
    assert dict(landing.dtypes)["loaded_at"] == "timestamp_ntz"


def test_row_counts_through_the_layers(layers):
    landing, star = layers
    assert landing.count() == 12
    assert landing.select("complaint_id_raw").distinct().filter("complaint_id_raw is not null").count() == 11
    assert star["stg_complaints"].count() == 9
    fact = star["fct_complaints"]
    assert fact.count() == 7
    assert fact.select("complaint_id").distinct().count() == 6


def test_staging_normalizes_values(layers):
    _, star = layers
    rows = {r.complaint_id: r for r in star["stg_complaints"].collect() if r.complaint_id is not None}
    assert rows[2].product == "Card" and rows[2].state_code == "TX" and rows[2].timely_response == "Yes"
    assert rows[3].product == "Unknown" and rows[3].state_code == "UNKNOWN"
    assert rows[3].company_response_to_consumer == "Unknown"
    assert rows[4].state_code == "Unknown" and rows[4].timely_response == "Unknown"
    invalid = star["stg_complaints"].filter("not is_valid_complaint").count()
    assert invalid == 2


def test_enriched_calendar_of_a_sunday(layers):
    _, star = layers
    row = star["int_complaints_enriched"].filter("complaint_id = 4").first()
    assert row.received_weekday == "Sun" and row.received_weekday_number == 7
    assert row.month_start == dt.date(2023, 2, 1) and row.received_quarter == 1


def test_reconciliation_mart(layers):
    landing, star = layers
    got = {
        r.check_name: (r.expected_value, r.actual_value, r.difference_value, r.status)
        for r in marts.mart_data_quality_reconciliation(landing, star["fct_complaints"]).collect()
    }
    assert got["Raw row count equals fact row count"] == (12, 7, -5, "FAIL")
    assert got["Raw distinct Complaint ID count equals fact row count"] == (9, 7, -2, "FAIL")
    assert got["Missing Complaint IDs in fact"] == (0, 0, 0, "PASS")
    assert got["Invalid Date received values in fact"] == (0, 0, 0, "PASS")


def test_monthly_mart_compares_rows_not_calendar_months(layers):
    _, star = layers
    rows = marts.mart_monthly_operations(star["fct_complaints"]).orderBy("month_start").collect()
    assert [r.month_start for r in rows] == [
        dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 4, 1), dt.date(2025, 12, 1)
    ]
    assert [r.complaint_volume for r in rows] == [3, 1, 2, 1]
    assert [(r.timely_response_count, r.timely_response_denominator) for r in rows] == [(2, 3), (0, 0), (1, 2), (1, 1)]
    assert rows[1].timely_response_rate is None
    assert [r.company_response_count for r in rows] == [2, 1, 2, 1]
    assert [r.prior_month_complaint_volume for r in rows] == [None, 3, 1, 2]
    growth = [r.month_over_month_volume_growth_rate for r in rows]
    assert growth[0] is None and growth[1] == pytest.approx(-2 / 3) and growth[2] == 1.0 and growth[3] == -0.5
    rolling = [r.rolling_3_month_avg_complaint_volume for r in rows]
    assert rolling == pytest.approx([3.0, 2.0, 2.0, 4 / 3])


def test_state_mart_keeps_unknown_spellings_apart(layers):
    _, star = layers
    rows = marts.mart_state_workload(star["fct_complaints"]).filter("received_year = 2023").collect()
    got = {r.state_code: (r.complaint_volume, r.state_volume_rank_in_year) for r in rows}
    assert got == {"FL": (2, 1), "TX": (1, 2), "AE": (1, 2), "UNKNOWN": (1, 2), "Unknown": (1, 2)}


def test_checks_on_the_dirty_rows(layers):
    landing, star = layers
    calendar = quality.check_calendar_fields(star["stg_complaints"]).collect()
    assert [(r.complaint_id, r.source_year) for r in calendar] == [(5, 2022)]
    assert quality.check_unique(star["fct_complaints"], "complaint_id").count() == 1
    assert quality.check_unique(landing, "complaint_id_raw").count() == 0


def test_quality_suite_has_31_checks_and_flags_duplicates(spark, layers):
    landing, star = layers
    tables = {"landing": landing, **star, **marts.build_marts(landing, star["fct_complaints"])}
    suite = quality.run_quality_suite(tables)
    rows = {(r.model, r.column_name, r.test): (r.failures, r.status) for r in suite.collect()}
    assert len(rows) == 31
    assert rows[("fct_complaints", "complaint_id", "unique")] == (1, "FAIL")
    assert rows[("stg_complaints", None, "check_calendar_fields")] == (1, "FAIL")
    assert rows[("landing", "complaint_id_raw", "not_null")] == (1, "FAIL")
    assert rows[("fct_complaints", "state_code", "relationships")] == (0, "PASS")


def test_relationship_check_finds_a_removed_dimension_key(layers):
    _, star = layers
    fact = star["fct_complaints"]
    states = star["dim_state"].filter(F.col("state_code") != "AE")
    orphans = quality.check_fact_relationships(fact, star["dim_date"], star["dim_company"], states).collect()
    assert [(r.relationship, r.complaint_id, r.value) for r in orphans] == [("state", 5, "AE")]


def test_privacy_check_flags_only_disallowed_columns(spark, layers):
    landing, star = layers
    tables = {"landing": landing, "fact": star["fct_complaints"], "leaky": landing.withColumn("Zip_Code", F.lit("1"))}
    rows = quality.check_privacy_fields(spark, tables).collect()
    assert [(r.table_name, r.column_name) for r in rows] == [("leaky", "Zip_Code")]


def test_analysis_reconciliation_counts_repeated_ids(layers):
    _, star = layers
    row = analysis.annual_id_reconciliation(star["fct_complaints"]).filter("received_year = 2023").first()
    assert (row.complaint_volume, row.distinct_complaint_ids, row.duplicate_complaint_id_rows) == (6, 5, 1)
