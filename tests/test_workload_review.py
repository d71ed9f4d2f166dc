"""Workload reviews on a few rows with results worked out by hand."""

from datetime import datetime

from complaintlens.operators import workload_review as review


def test_growth_is_split_among_pairs_that_came_stayed_and_went(spark):
    rows = [(2021, "p", "a")] + [(2023, "p", "a")] * 3 + [(2023, "p", "b")] + [(2024, "p", "a")] * 5 + [(2024, "q", "a")]
    fact = spark.createDataFrame(rows, "received_year int, product string, issue string")
    assert sorted(map(tuple, review.workload_growth_drivers(fact).collect())) == [
        (2024, "p", "a", 5, 3, 2, 0.5), (2024, "p", "b", 0, 1, -1, -0.25), (2024, "q", "a", 1, 0, 1, 0.25),
    ]


def test_late_answers_are_compared_with_those_of_the_same_products(spark):
    columns = "received_year int, company_name string, product string, has_timely_response_status int, is_timely_response int"
    rows = [(2024, "A", "p", 1, 0)] * 2 + [(2024, "B", "p", 1, 1)] * 2 + [(2024, "C", "q", 0, 0)] * 2 + [(2024, "D", "p", 1, 1)]
    got = review.company_timeliness_vs_product_mix(spark.createDataFrame(rows, columns), reviewed_from=2)
    assert sorted(map(tuple, got.collect())) == [
        (2024, "A", 2, 2, 2, 0.8, 2.5), (2024, "B", 2, 2, 0, 0.8, 0.0), (2024, "C", 2, 0, 0, 0.0, None),
    ]


def test_only_changes_make_new_versions(spark):
    def row(number, day, outcome):
        return (number, datetime(2024, 1, day), "2024-01-01", "p", None, "c", "TX", "Web", outcome, "Yes")

    columns = "complaint_id string, exported_at timestamp, " + ", ".join(f"{c} string" for c in review.TRACKED)
    rows = [row("7", 1, None), row("7.0", 2, None), row("7", 3, "Closed"), row("7", 3, None), row("7", 4, None), row("x", 1, "Closed")]
    got = review.complaint_version_history(spark.createDataFrame(rows, columns)).orderBy("valid_from").collect()
    assert [(r.complaint_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.company_response_to_consumer) for r in got] == [
        (7, 1, 3, None), (7, 3, 4, "Closed"), (7, 4, None, None),
    ]
