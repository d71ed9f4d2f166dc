"""Small tables joined to all complaints are known to be small, however large the input was."""

from datetime import date

from pyspark.sql import functions as F

from complaintlens.operators import models, quality
from complaintlens.plans import jobs, pipeline


def estimate(df) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def test_fitted_table_keeps_its_size_as_complaints_grow(spark, sf0001):
    known = jobs.fact(spark, sf0001).filter("has_timely_response_status = 1")
    many = known.crossJoin(F.broadcast(spark.range(40))).drop("id")
    few_values = estimate(models.fit_risk_encodings(known)[1]["product"])
    assert estimate(models.fit_risk_encodings(many)[1]["product"]) < 1.5 * few_values


def test_unmatched_values_are_found_without_shuffling_the_child(spark):
    columns = "complaint_id long, date_received date, company_name string, state_code string"
    day = date(2024, 1, 1)
    fact = spark.createDataFrame([(1, day, "A", "TX"), (2, day, "B", "TX"), (3, None, "B", None)], columns)
    days = spark.createDataFrame([(day,)], "date_day date")
    companies = spark.createDataFrame([("A",), (None,)], "company_name string")
    states = spark.createDataFrame([], "state_code string")
    found = quality.check_fact_relationships(fact, days, companies, states)
    assert sorted(map(tuple, found.collect())) == [
        ("company", 2, "B"), ("company", 3, "B"), ("state", 1, "TX"), ("state", 2, "TX"),
    ]
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_fact_files_are_sorted_by_month(spark, sf0001, tmp_path):
    built = pipeline.build_warehouse(spark, jobs.landing(spark, sf0001), str(tmp_path))
    rows = built["fct_complaints"].select(F.input_file_name().alias("file"), "month_start").collect()
    months = {}
    for row in rows:
        months.setdefault(row.file, []).append(row.month_start)
    assert months and all(part == sorted(part) for part in months.values())
