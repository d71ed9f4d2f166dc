"""The export ingest stream against a brute-force newest-version computation.

Export rows are invented for the test: several versions of a few complaints spread
over files that arrive in three deliveries, with restarts from the checkpoint.
"""

import datetime as dt

from pyspark.sql import types as T

from complaintlens.streaming import ingest

EXPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in (
        "complaint_id", "date_received", "product", "issue", "company", "state", "submitted_via",
        "company_response_to_consumer", "timely_response", "export_file")]
    + [T.StructField("exported_at", T.TimestampType())]
)


def row(cid, received, outcome, timely, day, hour=12):
    at = dt.datetime(2024, 1, day, hour, 0, 0)
    return (cid, received, "Card", "Billing", "Acme", "TX", "Web", outcome, timely, f"complaints_202401{day:02d}.csv", at)


DELIVERIES = [
    [
        row("1", "2023-12-20", None, "Yes", 2),
        row("2", "2023-12-21", None, "No", 2),
        row("2.0", "2023-12-21", None, "No", 2),
        row(" 3 ", "2023-11-30T23:30:00-05:00", "In progress", "yes", 3),
        row("abc", "2023-12-01", None, "Yes", 3),
        row("4", "not a date", None, "Yes", 3),
    ],
    [
        row("1", "2023-12-20", "Closed with explanation", "No", 10),
        row("3", "2023-12-01", "Closed", "No", 11),
        row("5", "2025-12-31", None, "Yes", 11),
    ],
    [
        row("1", "2023-12-20", "Closed late", "Yes", 5),
        row("2", "2024-01-05", "Closed", "Yes", 20),
        row("2", "2024-01-05", "Closed", "Yes", 20),
    ],
]


def brute_force_current(rows):
    best = {}
    for r in rows:
        text = r[0].strip()
        if text.endswith(".0"):
            text = text[:-2]
        if not (text.isdigit() and 1 <= len(text) <= 18):
            continue
        key = int(text)
        if key not in best or r[10] > best[key][10]:
            best[key] = r
    return best


def run(spark, tmp_path, deliveries):
    source, table, checkpoint = str(tmp_path / "source"), str(tmp_path / "table"), str(tmp_path / "checkpoint")
    for rows in deliveries:
        df = spark.createDataFrame(rows, EXPORT_SCHEMA).repartition(2)
        df.write.mode("append").parquet(source)
        ingest.start_export_ingest(spark, source, table, checkpoint, EXPORT_SCHEMA, max_files_per_trigger=1).awaitTermination()
    return table


def test_current_table_holds_newest_version_after_restarts(spark, tmp_path):
    table = run(spark, tmp_path, DELIVERIES)
    got = {r.complaint_id: r for r in ingest.current_table(spark, table).collect()}
    want = brute_force_current([r for rows in DELIVERIES for r in rows])
    assert set(got) == set(want) == {1, 2, 3, 4, 5}
    for key, r in want.items():
        assert got[key].company_response_to_consumer == r[7]
        assert got[key].date_received == r[1]
        assert got[key].exported_at == r[10]
        assert got[key].export_file == r[9]
    assert got[1].company_response_to_consumer == "Closed with explanation"


def test_monthly_view_replaces_older_versions(spark, tmp_path):
    table = run(spark, tmp_path, DELIVERIES)
    got = {r.month_start: r for r in ingest.monthly_volume(spark, table).collect()}
    # Newest versions: 1 -> 2023-12 (No), 2 -> 2024-01 (Yes), 3 -> 2023-12 (No), 4 -> no date, 5 -> 2025-12 (Yes).
    assert set(got) == {dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2025, 12, 1)}
    dec = got[dt.date(2023, 12, 1)]
    assert (dec.complaint_volume, dec.timely_response_count, dec.timely_response_denominator) == (2, 0, 2)
    jan = got[dt.date(2024, 1, 1)]
    assert (jan.complaint_volume, jan.timely_response_count, jan.timely_response_rate) == (1, 1, 1.0)


def test_a_replayed_batch_does_not_double_count(spark, tmp_path):
    table = run(spark, tmp_path, DELIVERIES[:2])
    first, rows = sorted(ingest.monthly_volume(spark, table).collect()), sorted(ingest.current_table(spark, table).collect())
    for delivery in DELIVERIES[:2]:
        ingest.merge_batch(ingest.export_versions(spark.createDataFrame(delivery, EXPORT_SCHEMA)), table)
        assert sorted(ingest.monthly_volume(spark, table).collect()) == first
        assert sorted(ingest.current_table(spark, table).collect()) == rows


def test_a_batch_rewrites_only_the_parts_of_its_ids(spark, tmp_path):
    def merge(numbers, day):
        rows = spark.createDataFrame([row(str(i), "2024-01-01", None, "Yes", day) for i in numbers], EXPORT_SCHEMA)
        ingest.merge_batch(ingest.export_versions(rows), str(tmp_path))
        return ingest.live_parts(spark, str(tmp_path))

    before = merge(range(0, 1_000_000, 5_000), 2)
    after = merge([5, 6, 7], 3)
    assert len(before) > 50 and before.keys() == after.keys()
    assert sum(before[part] != after[part] for part in before) == 1
    assert ingest.current_table(spark, str(tmp_path)).count() == 203
    assert merge([], 4) == after


def test_later_batches_do_not_rewrite_a_large_part(spark, tmp_path):
    def merge(numbers, outcome, day):
        rows = [row(str(i), "2024-01-01", outcome, "Yes", day) for i in numbers]
        ingest.merge_batch(ingest.export_versions(spark.createDataFrame(rows, EXPORT_SCHEMA)), str(tmp_path))
        written = f"{tmp_path}/parts/{max(ingest.live_parts(spark, str(tmp_path)).values())}"
        return spark.read.parquet(written).count()

    assert merge(range(100), None, 2) == 100
    assert [merge(range(k, k + 30), "Closed", 3 + k // 30) for k in (0, 30, 60)] == [30, 30, 30]
    outcomes = [r.company_response_to_consumer for r in ingest.current_table(spark, str(tmp_path)).collect()]
    assert sorted(map(str, outcomes)) == ["Closed"] * 90 + ["None"] * 10
    assert [r.complaint_volume for r in ingest.monthly_volume(spark, str(tmp_path)).collect()] == [100]
    # With this batch the changes have as many rows as the part, and all are merged.
    assert merge(range(90, 120), "Closed", 9) == 120
    assert ingest.current_table(spark, str(tmp_path)).count() == 120
    assert [r.complaint_volume for r in ingest.monthly_volume(spark, str(tmp_path)).collect()] == [120]


def test_rows_of_a_batch_that_failed_are_not_seen(spark, tmp_path):
    table = run(spark, tmp_path, DELIVERIES[:1])
    version = next(iter(ingest.live_parts(spark, table).values()))
    part = spark.read.parquet(f"{table}/parts/{version}")
    part.write.partitionBy("part").parquet(f"{table}/parts/000000000009-unfinished")
    assert ingest.current_table(spark, table).count() == 4


def test_nothing_ingested_yet(spark, tmp_path):
    assert ingest.current_table(spark, str(tmp_path)).count() == ingest.monthly_volume(spark, str(tmp_path)).count() == 0


def test_no_private_columns_are_stored(spark, tmp_path):
    table = run(spark, tmp_path, DELIVERIES[:1])
    columns = [c.lower() for c in ingest.current_table(spark, table).columns]
    assert not any("zip" in c or "narrative" in c for c in columns)


def test_quarantine_stream_keeps_unparseable_rows_apart(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.createDataFrame(DELIVERIES[0], EXPORT_SCHEMA).write.parquet(source)
    query = ingest.start_quarantine(spark, source, str(tmp_path / "quarantine"), str(tmp_path / "qcp"), EXPORT_SCHEMA)
    query.awaitTermination()
    rows = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert sorted((r.complaint_id, r.reason) for r in rows) == [("4", "bad_date"), ("abc", "bad_id")]
    kept = ingest.rows_without_id(spark, str(tmp_path / "quarantine"))
    assert [r.complaint_id for r in kept.collect()] == ["abc"] and "reason" not in kept.columns
