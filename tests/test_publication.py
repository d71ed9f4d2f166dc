"""Daily flow, past figures and estimates of unpublished complaints, on rows made up for the tests."""

import os
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from complaintlens.operators import daily_flow, publication
from complaintlens.plans import intake, jobs
from complaintlens.sources.tables import SOURCE_COLUMNS


def test_complaints_wait_until_they_are_sent(spark):
    first, sent = date(2023, 1, 1), [date(2023, 1, 1), date(2023, 1, 3), date(2026, 2, 1), date(2022, 12, 31), None]
    fact = spark.createDataFrame([("p", first, day) for day in sent], "product string, date_received date, date_sent_to_company date")
    days = [tuple(r)[2:] for r in daily_flow.forwarding_backlog_by_day(fact).orderBy("day").collect()]
    assert len(days) == 1096
    assert days[:4] == [(3, 1, 2, 2), (0, 0, 2, 0), (0, 1, 1, 0), (0, 0, 1, 0)] and days[-1] == (0, 0, 1, 0)


def test_a_day_without_web_intake_stands_out(spark):
    days = [date(2023, 1, 1) + timedelta(days=i) for i in range(60) if i != 30]
    rows = [("Web", day, "p", "unknown", "Unknown") for day in days] + [("Phone", date(2023, 1, 31), "p", "i", "TX")]
    fact = spark.createDataFrame(rows, "submitted_via string, date_received date, product string, issue string, state_code string")
    got = [tuple(r)[1:] for r in daily_flow.web_intake_health(fact).orderBy("day").collect()]
    assert got[27] == (1, None, None, 1) and got[28] == (1, 1.0, 1.0, 1) and got[30] == (0, 1.0, 0.0, 0)
    assert got[37] == (1, 0.75, 1 / 0.75, 1) and got[-1] == (0, 0.0, None, 0)


def test_figures_change_with_later_versions(spark):
    moments = [datetime(2023, 2, 1), datetime(2023, 2, 1, 0, 0, 1), datetime(2023, 4, 1)]
    rows = [
        (moments[0], moments[1], "2023-01-05", "No"),  # seen by the first refresh only
        (moments[1], moments[2], "2023-01-05", " yes "),
        (moments[2], None, "2023-02-05", None),
    ]
    history = spark.createDataFrame(rows, "valid_from timestamp, valid_to timestamp, date_received string, timely_response string")
    got = publication.monthly_figures_as_published(history, last=date(2023, 5, 1)).orderBy("refresh_date")
    assert [(r[0].month, r[1].month, *r[2:]) for r in got.collect()] == [
        (2, 1, 1, 0, 1, 0.0, 1), (3, 1, 1, 1, 1, 1.0, 0), (4, 2, 1, 0, 0, None, 1), (5, 2, 1, 0, 0, None, 0),
    ]


def test_labels_count_each_complaint_once(spark):
    # Complaints made up for this test; the first was published three times, with another issue in between.
    rows = [("1", "2024-01-03", "Card", "Fees"), ("1", "2024-01-02", "Card", "Fraud"), ("1.0", "2024-01-05", "Card", "Fees"),
            ("2", "2024-01-04", "Card", "Fees"), ("x", "2024-01-01", "Card", "Fees")]
    export = spark.createDataFrame([(*r[:3], None, r[3], None) for r in rows],
                                   "complaint_id string, date_received string, product string, sub_product string, issue string, sub_issue string")
    found = publication.category_label_timeline(export, spark.createDataFrame([("Card", "Cards")], "product_label string, reviewed_label string"))
    got = {(r.level, r.label): (r.first_received.day, r.last_received.day, r.complaint_volume) for r in found.collect()}
    assert got["product", "Card"] == (2, 5, 2)
    assert (got["issue", "Fees"], got["issue", "Fraud"]) == ((3, 5, 2), (2, 2, 1))
    # Complaints are grouped as single rows, before each becomes one row for every label.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate [parsed_id")


def test_shares_are_learned_from_complaints_that_could_show_their_delay(spark):
    # Half of each day's complaints take 1 day, half take 3; the two newest days can't show the latter.
    rows = [(age, delay, 10) for age in range(1, 9) for delay in (1, 3) if delay <= age]
    shares = publication.published_shares(spark.createDataFrame(rows, "age int, delay int, n long"), 5)
    assert [round(r.share, 9) for r in shares.orderBy("age").collect()] == [0, 0.5, 0.5, 1, 1, 1]


def test_estimate_comes_near_the_final_volume(spark):
    draw, rows = random.Random(1), []
    for i in range(20_000):
        received = date(2025, 1, 1) + timedelta(days=draw.randrange(300))
        published = received + timedelta(days=draw.choice([5, 15, 20, 40, 80]))
        rows.append((str(i), received.isoformat(), datetime(published.year, published.month, published.day, 12)))
    export = spark.createDataFrame(rows, "complaint_id string, date_received string, exported_at timestamp")
    got = publication.recent_volume_nowcast(export).orderBy("month_start").collect()
    final = {m: sum(r[1].startswith(f"2025-{m:02}") for r in rows) for m in (7, 8, 9)}
    assert [r.month_start for r in got] == [date(2025, m, 1) for m in (7, 8, 9)]
    for r in got:
        assert r.published_volume <= r.estimated_volume
        assert abs(r.estimated_volume / final[r.month_start.month] - 1) < 0.06
    assert got[2].published_volume < 0.6 * final[9]
    nothing = publication.recent_volume_nowcast(export.limit(0)).collect()
    assert [(r.published_volume, r.estimated_volume) for r in nothing] == [(0, 0.0)] * 3


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_estimate_on_the_given_export(spark, data_root, folder):
    table_dir = os.path.join(data_root, folder)
    final = {r.month_start: r.complaints for r in jobs.publication_lag_by_month(spark, table_dir).collect()}
    got = jobs.recent_volume_nowcast(spark, table_dir).collect()
    assert len(got) == 3
    volumes = [final[r.month_start] for r in got]
    error = sum(abs(r.estimated_volume / n - 1) for r, n in zip(got, volumes)) / 3
    assert error <= 0.05 + 2 / (sum(volumes) / 3) ** 0.5


def test_nothing_is_published_without_a_complaint_in_the_window(spark, tmp_path):
    columns = ", ".join(f"{c} string" for c in SOURCE_COLUMNS) + ", exported_at timestamp"
    old = {c: "x" for c in SOURCE_COLUMNS} | {"complaint_id": "1", "date_received": "2020-01-01", "exported_at": datetime(2024, 1, 1)}
    newer = old | {"date_received": "2024-01-01", "exported_at": datetime(2023, 1, 1)}  # in the window, but not the newest version
    export = spark.createDataFrame([old, newer], columns)
    assert publication.current_complaints(export).select(F.col("date_received")).first()[0] == "2020-01-01"
    assert intake.publish_current_complaints(spark, export, str(tmp_path)) == {}
