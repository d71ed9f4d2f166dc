"""Values worked out by hand: rounding ties, equal publication times, empty texts in files."""

import datetime as dt

from pyspark.sql import functions as F

from complaintlens.operators import dashboard, export_audit
from complaintlens.plans import local
from complaintlens.sources import files


def test_percentages_round_halves_up(spark):
    rates = spark.createDataFrame([(0.0725,), (0.1425,), (-0.0725,), (0.0,), (None,)], "timely_response_rate double")
    shown = [r[0] for r in dashboard.format_measures(rates).collect()]
    assert shown == ["7.3%", "14.3%", "-7.3%", "0.0%", "N/A"]


def test_an_id_is_new_in_every_file_with_its_earliest_time(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("1", "a", early), ("1", "b", early), ("1.0", "c", late), ("2", "c", late), ("x", "c", late)]
    export = spark.createDataFrame(rows, "complaint_id string, export_file string, exported_at timestamp")
    export = export.withColumn("date_received", F.lit("2024-01-01"))
    got = {r.export_file: tuple(r)[1:] for r in export_audit.export_file_load_audit(export).collect()}
    assert got == {"a": (1, 1, 1, 0, 0), "b": (1, 1, 1, 0, 0), "c": (3, 2, 1, 1, 1)}


def test_empty_texts_and_nulls_stay_apart_in_the_prepared_extract(spark, tmp_path):
    row = {f.name: None for f in files.PREPARED_SCHEMA}
    row |= {"complaint_id": "", "zip_code": "", "product": 'a "b", c', "state": None}
    prepared = spark.createDataFrame([row], files.PREPARED_SCHEMA)
    path = local.write_prepared(spark, prepared, str(tmp_path))
    assert local.read_prepared_extract(spark, path).collect() == prepared.collect()
