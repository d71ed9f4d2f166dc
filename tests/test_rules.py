"""Parsing rules, thresholds and invariants on small inputs made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from complaintlens.functions import parsing, text
from complaintlens.operators import analysis, dashboard, marts


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_staging_id_rule(spark):
    values = ["12", "12.0", " 7000002529", "12.5", "x1", "abc", None, "1.0.0", "-12.5", "99999999999999999999", ".0"]
    got = [r.id for r in one_column(spark, values).select(parsing.parse_complaint_id("v").alias("id")).collect()]
    assert got == [12, 12, 7000002529, 13, None, None, None, 1, -13, None, None]


def test_export_id_rule(spark):
    values = [" 3000005144 ", "3000003476.0", "1e9", "N/A", "#REF!", "12.00", "1234567890123456789", "\t42\n"]
    got = [r.id for r in one_column(spark, values).select(parsing.parse_export_id("v").alias("id")).collect()]
    assert got == [3000005144, 3000003476, None, None, None, None, None, 42]


def test_strict_dates(spark):
    values = ["2023-02-30", "2023-2-5", "2023-01-01 ", "2024-02-29", "01/16/2024", "2023-13-01", None]
    got = [r.d for r in one_column(spark, values).select(parsing.parse_strict_date("v").alias("d")).collect()]
    assert got == [None, None, None, dt.date(2024, 2, 29), None, None, None]


def test_export_dates_are_utc_days(spark):
    values = [
        "2025-12-31T23:30:00-05:00",
        "2024-03-01T01:00:00+02:00",
        "2024-03-01",
        "2024-02-30T10:00:00-05:00",
        "2024-03-01T25:00:00-05:00",
        "NaT",
        "2024-03-01T10:00:00",
    ]
    got = [r.d for r in one_column(spark, values).select(parsing.parse_export_date_utc("v").alias("d")).collect()]
    assert got == [dt.date(2026, 1, 1), dt.date(2024, 2, 29), dt.date(2024, 3, 1), None, None, None, None]


def test_export_dates_ignore_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = one_column(spark, ["2025-12-31T23:30:00-05:00"]).select(parsing.parse_export_date_utc("v").alias("d"))
        assert row.first().d == dt.date(2026, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_preparation_categories_and_tokens(spark):
    values = ["  Web\t", "nan", "None", "", None, "NA", " Phone "]
    df = one_column(spark, values).select(text.null_if_token("v").alias("v"))
    got = [r.c for r in df.select(text.prepared_category("v").alias("c")).collect()]
    assert got == ["Web", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown", "Phone"]


def test_staging_yes_no_and_flags(spark):
    values = [" yes ", "NO", "maybe", None, "TRUE", " 1 ", "N", "False"]
    df = one_column(spark, values)
    got = [(r.a, r.b) for r in df.select(text.normalize_yes_no("v").alias("a"), text.parse_flag("v").alias("b")).collect()]
    assert got == [
        ("Yes", 1),
        ("No", 0),
        ("Unknown", None),
        ("Unknown", None),
        ("Unknown", 1),
        ("Unknown", 1),
        ("Unknown", None),
        ("Unknown", 0),
    ]


def fact_of(spark, groups):
    """Fact-shaped rows: one row per complaint for each (year, company, product, issue, n)."""
    rows = []
    cid = 0
    for year, company, product, issue, n in groups:
        for _ in range(n):
            cid += 1
            rows.append((cid, year, company, product, issue, "Web", "TX", 1, 1, "Closed"))
    schema = (
        "complaint_id bigint, received_year int, company_name string, product string, issue string, "
        "submitted_via string, state_code string, is_timely_response int, has_timely_response_status int, "
        "company_response_to_consumer string"
    )
    return spark.createDataFrame(rows, schema)


def test_company_thresholds_filter_before_shares(spark):
    fact = fact_of(spark, [(2024, "A", "Card", "i", 150), (2024, "B", "Card", "i", 50)])
    q8 = analysis.company_concentration(fact).collect()
    assert [(r.company_name, r.complaint_share_of_year, r.company_volume_rank_in_year) for r in q8] == [("A", 1.0, 1)]
    m7 = {r.company_name: r for r in marts.mart_company_concentration(fact).collect()}
    assert m7["A"].complaint_share_of_year == 0.75 and m7["B"].complaint_share_of_year == 0.25
    assert m7["A"].volume_threshold_band == "100+ complaints"
    assert m7["B"].volume_threshold_band == "Below 100 complaints"


def test_band_bounds_are_inclusive(spark):
    fact = fact_of(spark, [(2024, "A", "Card", f"i{n}", n) for n in (99, 100, 999, 1000)])
    got = {r.complaint_volume: r.volume_band for r in analysis.issue_volume_bands(fact, high=1000, moderate=100).collect()}
    assert got == {
        99: "Low-volume issue",
        100: "Moderate-volume issue",
        999: "Moderate-volume issue",
        1000: "High-volume issue",
    }
    m7 = marts.mart_company_concentration(fact_of(spark, [(2024, "A", "Card", "i", 99), (2024, "B", "Card", "i", 100)]))
    bands = {r.complaint_volume: r.volume_threshold_band for r in m7.collect()}
    assert bands == {99: "Below 100 complaints", 100: "100+ complaints"}


def test_ranks_are_dense_and_shares_sum_to_one(spark):
    fact = fact_of(spark, [(2024, "A", p, "i", n) for p, n in (("P1", 5), ("P2", 5), ("P3", 2), ("P4", 1))])
    rows = analysis.product_share_rank(fact).collect()
    assert sorted((r.complaint_volume, r.product_volume_rank_in_year) for r in rows) == [(1, 3), (2, 2), (5, 1), (5, 1)]
    assert sum(r.complaint_share_of_year for r in rows) == pytest.approx(1.0)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from complaintlens.plans import jobs

    fact = jobs.fact(spark, sf001)
    a = sorted(marts.mart_product_workload(fact).collect())
    b = sorted(marts.mart_product_workload(fact.repartition(17, "complaint_id")).collect())
    assert a == b


def test_format_measures_rounds_half_away_from_zero(spark):
    monthly = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 2024, 1234567, 0.99571, -0.00049, None, 2.5, -1234.5, 12345)],
        "month_start date, received_year int, complaint_volume bigint, timely_response_rate double, "
        "month_over_month_volume_growth_rate double, prior_month_complaint_volume bigint, "
        "rolling_3_month_avg_complaint_volume double, month_over_month_volume_change double, "
        "timely_response_denominator bigint",
    )
    row = dashboard.format_measures(monthly).first()
    assert row.month_start == "2024-01-01" and row.received_year == "2024"
    assert row.complaint_volume == "1,234,567"
    assert row.timely_response_rate == "99.6%"
    assert row.month_over_month_volume_growth_rate == "0.0%"
    assert row.prior_month_complaint_volume == "N/A"
    assert row.rolling_3_month_avg_complaint_volume == "3"
    assert row.month_over_month_volume_change == "-1,235"
    assert row.timely_response_denominator == "12,345"


def test_top_companies_orders_by_volume_then_name(spark):
    rows = [
        (2025, "B", "Card", 120, 1.0, "100+ complaints", 110, 120),
        (2025, "A", "Card", 120, 1.0, "100+ complaints", 100, 120),
        (2025, "C", "Card", 50, 1.0, "Below 100 complaints", 50, 50),
        (2024, "D", "Card", 500, 1.0, "100+ complaints", 500, 500),
    ]
    schema = (
        "received_year int, company_name string, product string, complaint_volume bigint, "
        "complaint_share_of_year double, volume_threshold_band string, timely_response_count bigint, "
        "timely_response_denominator bigint"
    )
    got = dashboard.top_companies(spark.createDataFrame(rows, schema), k=10).collect()
    assert [(r.position, r.company_name, r.complaint_share) for r in got] == [(1, "A", 0.5), (2, "B", 0.5)]


def test_state_adapter_merges_unknown_spellings(spark):
    mart = spark.createDataFrame(
        [(2024, "UNKNOWN", 2), (2024, "Unknown", 3), (2024, " tx", 4), (2025, "TX", 1), (2024, "AE", 1), (2024, "", 1)],
        "received_year int, state_code string, complaint_volume bigint",
    )
    names = spark.createDataFrame([("TX", "Texas")], "state_code string, state_name string")
    got = {r.state: r.complaint_count for r in dashboard.adapter_state_summary(mart, names).collect()}
    assert got == {"UNKNOWN": 5, "Texas": 5, "AE": 1, "Unknown": 1}


def test_selection_rules_reach_only_their_marts(spark, sf001):
    from complaintlens.plans import jobs

    out = {r.mart: r for r in jobs.apply_selection(spark, sf001).collect()}
    assert len(out) == 8
    assert out["mart_data_quality_reconciliation"].selected_volume is None
    assert out["mart_data_quality_reconciliation"].selected_rows == 4
    assert out["mart_monthly_operations"].selected_volume == out["mart_product_workload"].selected_volume
    assert out["mart_issue_workload"].selected_volume == out["mart_response_performance"].selected_volume
    assert out["mart_state_workload"].selected_rows <= 1 and out["mart_channel_mix"].selected_rows <= 1


def test_mart_totals_equal_fact_rows(spark, sf001):
    from complaintlens.plans import jobs

    fact = jobs.fact(spark, sf001)
    n = fact.count()
    for build in (marts.mart_monthly_operations, marts.mart_product_workload, marts.mart_issue_workload,
                  marts.mart_response_performance, marts.mart_channel_mix, marts.mart_state_workload,
                  marts.mart_company_concentration):
        assert build(fact).agg(F.sum("complaint_volume")).first()[0] == n


def test_growth_reproduces_published_annual_figures(spark):
    from pyspark.sql import Window

    from complaintlens.functions.measures import growth

    # Published annual complaint counts for 2023-2025 and their year-over-year growth.
    annual = spark.createDataFrame([(2023, 1185973), (2024, 2734308), (2025, 5443430)], "y int, v bigint")
    prior = F.lag("v").over(Window.orderBy("y"))
    got = [r.g for r in annual.select(growth(F.col("v"), prior).alias("g")).orderBy("y").collect()]
    assert got[0] is None
    assert round(got[1] * 100, 2) == 130.55 and round(got[2] * 100, 2) == 99.08


def test_sheet_header_contract_is_exact_and_ordered(spark):
    sheet = spark.createDataFrame([("Card", 1, 0.5)], "product string, complaint_count bigint, share_pct double")
    dashboard.check_schema_contract(sheet, dashboard.SHEET_HEADERS["Product Summary"], "Product Summary")
    with pytest.raises(dashboard.SchemaContractError):
        dashboard.check_schema_contract(sheet.select("complaint_count", "product", "share_pct"),
                                        dashboard.SHEET_HEADERS["Product Summary"], "Product Summary")
    with pytest.raises(dashboard.SchemaContractError):
        dashboard.check_schema_contract(sheet.drop("share_pct"), dashboard.SHEET_HEADERS["Product Summary"])
