"""Sources, sinks, load guards and the staged refresh, each in a fresh temporary folder.

The CSV rows written here (complaints, narratives) are made up for the test.
"""

import csv
import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from complaintlens.operators import warehouse
from complaintlens.plans import local, pipeline
from complaintlens.sources import files
from complaintlens.sources.tables import PREPARED_COLUMNS, read_landing_extract

SOURCE_HEADER = [files.SOURCE_CSV_HEADERS[c] for c in files.SOURCE_COLUMNS]


def write_source_csv(path, rows, extra_narrative=True):
    header = SOURCE_HEADER + (["Consumer complaint narrative"] if extra_narrative else [])
    with open(path, "w", newline="", encoding="utf-8") as fh:
        writer = csv.writer(fh)
        writer.writerow(header)
        for row in rows:
            writer.writerow(row)


def source_row(**kw):
    base = {c: "" for c in files.SOURCE_COLUMNS}
    base.update(kw)
    return [base[c] for c in files.SOURCE_COLUMNS]


def test_source_csv_keeps_quotes_commas_and_newlines(spark, tmp_path):
    path = str(tmp_path / "complaints.csv")
    rows = [
        source_row(date_received="2024-01-02", product='Loan, "personal"', complaint_id="1", company="A")
        + ["a narrative\nover two lines, with a comma"],
        source_row(date_received="2024-01-03", product="NULL", complaint_id="2", company="B") + [""],
    ]
    write_source_csv(path, rows)
    df = files.read_source_csv(spark, path)
    assert df.columns == list(files.SOURCE_COLUMNS)
    got = {r.complaint_id: r for r in df.collect()}
    assert got["1"].product == 'Loan, "personal"'
    assert got["2"].product == "NULL"
    assert "narrative" not in " ".join(df.columns)


def test_missing_source_file_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        files.read_source_csv(spark, str(tmp_path / "absent.csv"))


def test_landing_csv_reads_gzip_and_aborts_on_a_short_row(spark, tmp_path):
    good = tmp_path / "good.csv.gz"
    with gzip.open(good, "wt", encoding="utf-8", newline="") as fh:
        writer = csv.writer(fh)
        writer.writerow(PREPARED_COLUMNS)
        writer.writerow(["2024-01-02"] + ["x"] * 13 + ["5", "2024", "2024-01", "1", "Yes"])
    df = files.read_landing_csv(spark, str(good))
    landing = warehouse.minimize_privacy(df)
    assert landing.count() == 1
    bad = tmp_path / "bad.csv"
    bad.write_text(",".join(PREPARED_COLUMNS) + "\n2024-01-02,x,x\n", encoding="utf-8")
    with pytest.raises(Exception):
        warehouse.minimize_privacy(files.read_landing_csv(spark, str(bad))).collect()


def test_header_only_landing_file_loads_nothing(spark, tmp_path):
    path = tmp_path / "empty.csv"
    path.write_text(",".join(PREPARED_COLUMNS) + "\n", encoding="utf-8")
    with pytest.raises(pipeline.LoadError):
        pipeline.load_landing(spark, files.read_landing_csv(spark, str(path)), str(tmp_path / "landing"))


def test_load_guards(spark, tmp_path, sf0001):
    target = str(tmp_path / "landing")
    delivered = read_landing_extract(spark, sf0001)
    first = pipeline.load_landing(spark, delivered, target, loaded_at=dt.datetime(2026, 1, 1))
    assert first.count() == delivered.count()
    with pytest.raises(pipeline.LoadError):
        pipeline.load_landing(spark, delivered, target)
    second = pipeline.load_landing(spark, delivered.limit(5), target, replace=True)
    assert second.count() == 5
    assert files.read_table_version(spark, target).count() == 5
    with pytest.raises(pipeline.LoadError):
        pipeline.load_landing(spark, delivered.limit(0), target, replace=True)
    assert files.read_table_version(spark, target).count() == 5
    with pytest.raises(pipeline.LoadError):
        pipeline.load_landing(spark, delivered.select(delivered.columns[:5]), target, replace=True)


def test_single_csv_export_is_sorted_with_lower_case_header(spark, tmp_path):
    df = spark.createDataFrame([(2, "b"), (1, "a"), (3, "c")], "Rank int, Name string")
    path = str(tmp_path / "out" / "sheet.csv")
    files.write_single_csv(spark, df, path, [F.col("rank")], str(tmp_path / "work"))
    files.write_single_csv(spark, df, path, [F.col("rank").desc()], str(tmp_path / "work"))
    with open(path, encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines == ["rank,name", "3,c", "2,b", "1,a"]


def test_prepare_writes_extract_and_report(spark, tmp_path, sf0001):
    export = spark.read.parquet(os.path.join(sf0001, "complaint_export.parquet"))
    out = str(tmp_path / "prepare")
    extract = local.run_prepare(spark, export, out)
    assert extract.columns == list(PREPARED_COLUMNS)
    with open(os.path.join(out, "data_profile.json"), encoding="utf-8") as fh:
        report = json.load(fh)
    assert report["generated_at_utc"].endswith("+00:00")
    assert report["profile"]["processed_row_count"] == extract.count()
    assert report["narrative_included"] is False


def test_local_summaries_refuse_null_required_columns(spark, tmp_path):
    row = {c: "x" for c in PREPARED_COLUMNS}
    row.update(year="2024", has_company_response="1", month_start="2024-01", complaint_id="1")
    clean = spark.createDataFrame([tuple(row[c] for c in PREPARED_COLUMNS)], ", ".join(f"{c} string" for c in PREPARED_COLUMNS))
    out = str(tmp_path / "local")
    loaded = local.run_local_summaries(spark, clean, out)
    assert loaded.count() == 1
    assert os.path.exists(os.path.join(out, "summary", "summary_state.csv"))
    dirty = clean.withColumn("complaint_id", F.lit(""))
    out2 = str(tmp_path / "local2")
    assert local.run_local_summaries(spark, dirty, out2).count() == 0
    assert not os.path.exists(os.path.join(out2, "summary"))


def clean_delivery(spark, sf0001):
    """The delivered extract restricted to rows that pass every check (unique, parseable, in window)."""
    delivered = read_landing_extract(spark, sf0001)
    staged = warehouse.stg_complaints(warehouse.minimize_privacy(delivered))
    ok_ids = (
        staged.filter("is_valid_complaint")
        .filter((F.col("source_year") == F.year("date_received")))
        .filter(F.col("source_month_start") == F.trunc("date_received", "month"))
        .groupBy("complaint_id").count().filter("count = 1").select(F.col("complaint_id").alias("_ok"))
    )
    text_id = F.trim(F.col("complaint_id"))
    return (
        delivered.filter(text_id.rlike("^[0-9]+$"))
        .filter(F.col("date_received").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
        .join(ok_ids, text_id.cast("bigint") == ok_ids["_ok"], "left_semi")
        .dropDuplicates(["complaint_id"])
    )


def test_refresh_publishes_clean_data_and_stops_on_dirty_data(spark, tmp_path, sf0001):
    clean = clean_delivery(spark, sf0001)
    root = str(tmp_path / "clean")
    stages = pipeline.refresh_and_publish(spark, clean, root, f"{root}/export").collect()
    assert [(r.step, r.stage, r.status) for r in stages] == [
        (1, "load", "PASS"), (2, "build", "PASS"), (3, "test", "PASS"), (4, "reconcile", "PASS"), (5, "export", "PASS")
    ]
    exported = sorted(n for n in os.listdir(f"{root}/export") if not n.startswith("."))
    assert exported == sorted(f"{m}.csv" for m in pipeline.mart_ops.MART_NAMES)
    with open(f"{root}/export/mart_monthly_operations.csv", encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == lines[0].lower() and len(lines) == 37
    assert lines[1:] == sorted(lines[1:])
    with open(f"{root}/evidence/publish_gate.json", encoding="utf-8") as fh:
        assert json.load(fh)["overall_status"] == "PASS"

    rerun = pipeline.refresh_and_publish(spark, None, root, f"{root}/export", reuse_landing=True).collect()
    assert [r.status for r in rerun] == ["SKIPPED", "PASS", "PASS", "PASS", "PASS"]

    dirty_root = str(tmp_path / "dirty")
    dirty = read_landing_extract(spark, sf0001)
    stages = pipeline.refresh_and_publish(spark, dirty, dirty_root, f"{dirty_root}/export").collect()
    assert [r.status for r in stages] == ["PASS", "PASS", "FAIL", "SKIPPED", "SKIPPED"]
    assert not os.path.exists(f"{dirty_root}/export")


def test_exported_marts_read_back_with_types(spark, tmp_path, sf0001):
    clean = clean_delivery(spark, sf0001)
    root = str(tmp_path / "wh")
    pipeline.refresh_and_publish(spark, clean, root, f"{root}/export")
    extracts = files.read_extracts(spark, f"{root}/export", str(tmp_path / "no-summaries"))
    assert set(extracts) == set(pipeline.mart_ops.MART_NAMES)
    monthly = extracts["mart_monthly_operations"]
    assert dict(monthly.dtypes)["month_start"] == "date"
    built = files.read_table_version(spark, f"{root}/mart_monthly_operations")
    assert sorted(monthly.collect()) == sorted(built.select(*monthly.columns).collect())


def test_extracts_fall_back_to_summaries(spark, tmp_path):
    summary_dir = tmp_path / "summary"
    summary_dir.mkdir()
    for name, ddl in files.SUMMARY_FILE_SCHEMAS.items():
        header = ",".join(part.strip().split(" ")[0] for part in ddl.split(","))
        (summary_dir / f"{name}.csv").write_text(header + "\n", encoding="utf-8")
    extracts = files.read_extracts(spark, str(tmp_path / "no-marts"), str(summary_dir))
    assert set(extracts) == set(files.SUMMARY_FILE_SCHEMAS)
    with pytest.raises(FileNotFoundError):
        files.read_extracts(spark, str(tmp_path / "no-marts"), str(tmp_path / "nothing"))


def test_dashboard_extract_from_summary_files(spark, tmp_path, sf0001):
    from complaintlens.plans import dashboard_extract
    from complaintlens.sources.tables import read_state_names

    row = {c: "x" for c in PREPARED_COLUMNS}
    row.update(year="2024", has_company_response="1", month_start="2024-01", complaint_id="1", state="TX")
    prepared = spark.createDataFrame(
        [tuple(row[c] for c in PREPARED_COLUMNS)], ", ".join(f"{c} string" for c in PREPARED_COLUMNS)
    )
    local.run_local_summaries(spark, prepared, str(tmp_path / "local"))
    out = dashboard_extract.build_dashboard_extract_from_files(
        spark, str(tmp_path / "no-marts"), str(tmp_path / "local" / "summary"),
        read_state_names(spark, sf0001), str(tmp_path / "dashboard"),
    )
    got = {r.sheet: (r.row_count, r.header) for r in out.collect()}
    assert got["State Summary"] == (1, "state,complaint_count")
    assert got["Monthly Volume"] == (1, "month_start,year,complaint_count")
    assert os.path.exists(tmp_path / "dashboard" / "response_performance.csv")


def test_source_csv_lands_as_parquet_without_narrative(spark, tmp_path):
    path = str(tmp_path / "complaints.csv")
    rows = [source_row(date_received="2024-01-02", complaint_id=str(i), company="A") + ["text\nwith newline"]
            for i in range(20)]
    write_source_csv(path, rows)
    folder = files.land_source_csv(spark, path, str(tmp_path / "source"), str(tmp_path / "work"), partitions=4)
    landed = spark.read.parquet(folder)
    assert landed.count() == 20
    assert landed.columns == list(files.SOURCE_COLUMNS)


def test_csv_parts_stay_small_enough_for_one_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "PART_ROWS", 10)
    rows = spark.range(95).selectExpr("id", "concat('line\n', id) AS text").coalesce(1)
    files.write_csv(rows, str(tmp_path / "a"))
    version = files.write_table_version(spark, rows, str(tmp_path / "b"), str(tmp_path / "work"), fmt="csv")
    for folder in (str(tmp_path / "a"), version):
        written = spark.read.option("header", True).option("multiLine", True).csv(folder)
        assert written.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] == 10
        assert written.distinct().count() == 95
