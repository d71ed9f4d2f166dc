"""From delivered files to marts and workbook, with rows that are made up for the tests."""

import csv
import datetime as dt
import json
import os

import pytest

from complaintlens.__main__ import main
from complaintlens.operators import prepare, quality, warehouse
from complaintlens.plans import dashboard_extract, intake, jobs, local, pipeline
from complaintlens.sources import files
from complaintlens.sources.tables import PREPARED_COLUMNS

HEADER = [*files.SOURCE_CSV_HEADERS.values(), "Consumer complaint narrative"]


def source_row(day, number, timely="Yes", product="Loan", state="TX"):
    values = {
        "date_received": day, "product": product, "issue": 'A "quoted", odd\nissue', "company": "Acme, Inc.", "state": state,
        "zip_code": "123XX", "submitted_via": "Web", "company_response_to_consumer": "Closed", "timely_response": timely,
        "complaint_id": number,
    }
    return [*(values.get(c, "") for c in files.SOURCE_CSV_HEADERS), 'Told, "twice",\nin two lines']


def delivered_row(number, day="2024-01-05", product="Loan", state="TX", timely="Yes"):
    values = dict.fromkeys(PREPARED_COLUMNS, "x") | {
        "date_received": day, "product": product, "company": "Acme", "state": state, "submitted_via": "Web",
        "date_sent_to_company": day, "timely_response": timely, "complaint_id": number, "year": day[:4],
        "month_start": day[:7], "has_company_response": "1", "timely_response_flag": timely,
    }
    return [values[c] for c in PREPARED_COLUMNS]


def write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)


@pytest.fixture
def names(spark):
    return spark.createDataFrame([("TX", "Texas")], "state_code string, state_name string")


def test_marts_of_a_published_csv(spark, tmp_path):
    rows = [
        source_row("2024-01-05", "1"),
        source_row("2024-01-31T22:00:00-05:00", "1e3", timely="No"),  # the first of February in UTC
        source_row("2024-02-09", "3.0"),
        source_row("2022-12-31", "4"),
        source_row("2024-02-30", "5"),
    ]
    root = str(tmp_path / "warehouse")
    built = intake.marts_from_source_csv(spark, write_csv(tmp_path / "complaints.csv", HEADER, rows), root)
    monthly = [(r.month_start, r.complaint_volume, r.timely_response_count) for r in built["mart_monthly_operations"].collect()]
    assert sorted(monthly) == [(dt.date(2024, 1, 1), 1, 1), (dt.date(2024, 2, 1), 2, 1)]
    assert sorted(r.complaint_id for r in built["fct_complaints"].collect()) == [1, 3, 1000]
    assert {r.issue for r in built["mart_issue_workload"].collect()} == {'A "quoted", odd\nissue'}
    assert not {"zip_code_raw", "tags_raw"} & set(built["landing"].columns)
    assert all(os.path.isdir(f"{root}/{name}") for name in pipeline.mart_ops.MART_NAMES)


@pytest.mark.parametrize("fields", [3, 18, 20])
def test_a_malformed_row_keeps_the_live_table(spark, tmp_path, fields):
    target = str(tmp_path / "landing")
    good = write_csv(tmp_path / "good.csv", PREPARED_COLUMNS, [delivered_row("1"), delivered_row("2")])
    assert intake.load_delivery_csv(spark, good, target).count() == 2
    broken = [delivered_row("3"), [*delivered_row("4"), "more"][:fields], delivered_row("5")]
    with pytest.raises(pipeline.LoadError):
        intake.load_delivery_csv(spark, write_csv(tmp_path / "bad.csv", PREPARED_COLUMNS, broken), target, replace=True)
    assert sorted(r.complaint_id_raw for r in files.read_table_version(spark, target).collect()) == ["1", "2"]


def test_a_clean_delivery_becomes_a_workbook(spark, tmp_path, names):
    rows = [delivered_row("1"), delivered_row("2", "2025-03-01", state="ZZ", timely="No"), delivered_row("3", product="Card")]
    delivered = spark.createDataFrame(rows, list(PREPARED_COLUMNS))
    sheets = {r.sheet: r for r in dashboard_extract.publish_delivery(spark, delivered, names, str(tmp_path)).collect()}
    assert list(sheets) == [*dashboard_extract.MART_SHEETS, *dashboard_extract.SHEET_FILES]
    assert {s: r.complaint_total for s, r in sheets.items()} == dict.fromkeys(sheets, 3) | {"Quality Reconciliation": None}
    assert (sheets["Product Workload"].row_count, sheets["Product Summary"].row_count) == (3, 2)
    assert sheets["State Summary"].header == "state,complaint_count"
    with open(tmp_path / "workbook" / "state_summary.csv", encoding="utf-8") as file:
        assert file.read().splitlines() == ["state,complaint_count", "Texas,2", "ZZ,1"]
    with open(tmp_path / "workbook" / "workbook.json", encoding="utf-8") as file:
        assert json.load(file)["source"] == "exported marts"


def test_nothing_is_published_of_an_empty_or_dirty_delivery(spark, tmp_path, names):
    delivered = spark.createDataFrame([delivered_row("1"), delivered_row("1")], list(PREPARED_COLUMNS))
    assert dashboard_extract.publish_delivery(spark, delivered.limit(0), names, str(tmp_path / "empty")).count() == 0
    assert dashboard_extract.publish_delivery(spark, delivered, names, str(tmp_path / "dirty")).count() == 0
    assert not os.path.exists(tmp_path / "dirty" / "workbook")


def test_the_workbook_falls_back_on_local_summaries(spark, tmp_path, names):
    rows = [delivered_row("1"), delivered_row("1"), delivered_row(None)]
    prepared = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in PREPARED_COLUMNS))
    prepared = prepared.withColumns({c: prepared[c].cast("int") for c in ("year", "has_company_response")})
    local.export_summaries(spark, local.summaries.build_summaries(prepared), str(tmp_path / "summary"), str(tmp_path / "work"))
    out = dashboard_extract.build_workbook(spark, str(tmp_path / "none"), str(tmp_path / "summary"), names, str(tmp_path / "book"))
    sheets = {r.sheet: (r.row_count, r.header, r.complaint_total) for r in out.collect()}
    assert len(sheets) == 6
    assert sheets["State Summary"] == (1, "state,complaint_count", 3)
    assert sheets["Issue Summary"] == (1, "product,issue,complaint_count", 1)
    with open(tmp_path / "book" / "workbook.json", encoding="utf-8") as file:
        assert json.load(file)["source"] == "local-summary fallback"


def test_profile_report_reads_back(spark, tmp_path):
    schema = ", ".join(f"{c} string" for c in PREPARED_COLUMNS[:15])
    export = spark.createDataFrame([delivered_row("1")[:15], delivered_row(None, "2025-01-01")[:15]], schema)
    local.run_prepare(spark, export, str(tmp_path))
    figures = {(r.section, r.key): r.value for r in local.read_profile_report(spark, str(tmp_path)).collect()}
    assert figures["profile", "raw_row_count"] == "2" and figures["profile", "raw_date_min"] == "2024-01-05"
    assert figures["analysis_window", "years"] == "2023,2024,2025"
    assert figures["processed_year_counts", "2025"] == "1" and figures["raw_missing_counts", "complaint_id"] == "1"
    assert figures["category_cardinality", "state"] == "1"
    empty = str(tmp_path / "empty")
    local.run_prepare(spark, export.limit(0), empty)
    assert {r.value for r in local.read_profile_report(spark, empty).collect() if r.key == "raw_date_max"} == {None}


def test_row_tests_observed_in_a_build_equal_a_scan(spark, tmp_path, sf001):
    delivered = jobs.read_landing_extract(spark, sf001)
    built = pipeline.build_warehouse(spark, pipeline.load_landing(spark, delivered, f"{tmp_path}/landing"), str(tmp_path))
    assert set(built.observed) == {"landing", "stg_complaints", "fct_complaints"}
    assert any(sum(counts.values()) for counts in built.observed.values())
    scanned = quality.run_quality_suite(built.tables)
    assert sorted(map(str, pipeline.quality_suite(built).collect())) == sorted(map(str, scanned.collect()))


def test_the_scan_skips_dates_outside_the_window(spark, sf0001, tmp_path):
    for frame in (jobs.fact(spark, sf0001), jobs.prepared(spark, sf0001)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(date_received,202" in plan
    days = ["2022-12-31T23:30:00-05:00", "2023-01-01T01:00:00+05:00", "2025-12-31T20:00:00-05:00", "2026-01-01T03:00:00+05:00", "2026-01-01"]
    rows = [delivered_row(str(i), day)[:15] for i, day in enumerate(days)]
    kept = prepare.prepare_extract(spark.createDataFrame(rows, list(PREPARED_COLUMNS[:15]))).collect()
    assert {r.complaint_id: r.date_received for r in kept} == {"0": "2023-01-01", "3": "2025-12-31"}


def test_a_written_fact_is_found_again_until_its_input_changes(spark, tmp_path):
    tables = str(tmp_path / "tables")
    path = f"{tables}/landing_extract.parquet"
    spark.createDataFrame([delivered_row("1")], list(PREPARED_COLUMNS)).write.parquet(path)
    first = jobs._star_on_written_fact(spark, tables)["fct_complaints"].inputFiles()
    assert jobs._star_on_written_fact(spark, tables)["fct_complaints"].inputFiles() == first
    spark.createDataFrame([delivered_row("2"), delivered_row("3")], list(PREPARED_COLUMNS)).write.mode("append").parquet(path)
    assert jobs._star_on_written_fact(spark, tables)["fct_complaints"].count() == 3


def test_command_line_takes_files_all_the_way(spark, tmp_path, sf0001, capsys):
    source = write_csv(tmp_path / "complaints.csv", HEADER, [source_row("2024-01-05", "1"), source_row("2024-02-05", "2")])
    assert main(["prepare", source, str(tmp_path / "prepared")]) == 0
    assert os.path.isdir(capsys.readouterr().out.strip().splitlines()[-1])
    delivery = write_csv(tmp_path / "extract.csv", PREPARED_COLUMNS, [delivered_row("1")])
    root = str(tmp_path / "warehouse")
    assert main(["refresh", delivery, root]) == 0
    assert main(["refresh", "--reuse-landing", root]) == 0
    assert "load       SKIPPED" in capsys.readouterr().out
    assert main(["workbook", sf0001, f"{root}/export", str(tmp_path / "none"), str(tmp_path / "book")]) == 0
    with pytest.raises(SystemExit):
        main(["refresh", root])
