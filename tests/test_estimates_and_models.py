"""Approximate figures against exact counts, and the predictive jobs against held-out data."""

import math
import os

import pytest
from pyspark.sql import functions as F

from complaintlens.operators import estimates, export_audit, models
from complaintlens.plans import jobs


def test_distinct_ids_within_two_percent(spark, sf001):
    export = spark.read.parquet(os.path.join(sf001, "complaint_export.parquet"))
    parsed = export_audit.with_parsed(export).filter("parsed_id is not null and received_day is not null")
    exact = {r[0]: r[1] for r in parsed.groupBy(F.year("received_day")).agg(F.countDistinct("parsed_id")).collect()}
    approx = {r.received_year: r.approx_distinct_ids for r in estimates.approx_distinct_ids_by_year(export).collect()}
    assert set(approx) == set(exact)
    for year, n in exact.items():
        assert abs(approx[year] - n) <= 0.02 * n


def test_top_companies_meet_the_share_bounds(spark, sf001):
    fact = jobs.fact(spark, sf001)
    counts = fact.groupBy("received_year", "company_name").count().collect()
    totals = {}
    for r in counts:
        totals[r.received_year] = totals.get(r.received_year, 0) + r["count"]
    true_share = {(r.received_year, r.company_name): r["count"] / totals[r.received_year] for r in counts}
    got = {(r.received_year, r.company_name): r.estimated_share for r in estimates.approx_top_companies(fact).collect()}
    for key, share in true_share.items():
        if share >= 0.025:
            assert key in got
        if share < 0.015:
            assert key not in got
    for key, est in got.items():
        assert abs(est - true_share[key]) <= 0.005


def test_volume_quantiles_are_within_rank_tolerance(spark, sf001):
    fact = jobs.fact(spark, sf001)
    volumes = {}
    for r in fact.groupBy("received_year", "company_name").count().collect():
        volumes.setdefault(r.received_year, []).append(r["count"])
    for r in estimates.approx_company_volume_quantiles(fact).collect():
        values = sorted(volumes[r.received_year])
        n = len(values)
        for q, v in ((0.5, r.p50_volume), (0.9, r.p90_volume), (0.99, r.p99_volume)):
            target = q * n
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= max(0.01 * n, 1)


def auc(pairs):
    pairs = sorted(pairs)
    ranks, i = {}, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        for k in range(i, j):
            ranks[k] = (i + j + 1) / 2
        i = j
    pos = [ranks[k] for k, (_, y) in enumerate(pairs) if y == 1]
    n_pos, n_neg = len(pos), len(pairs) - len(pos)
    return (sum(pos) - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_risk_model_ranks_untimely_complaints(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    if not os.path.isdir(folder):
        pytest.skip("no sf0.1 tables")
    fact = jobs.fact(spark, folder)
    known = fact.filter("has_timely_response_status = 1")
    prior, enc = models.fit_risk_encodings(known.filter(F.col("date_received") < F.lit("2025-01-01").cast("date")))
    scored = models.score_risk(known.filter("received_year = 2025"), prior, enc)
    pairs = [(r.score, r.y) for r in scored.select("score", (F.col("timely_response") == "No").cast("int").alias("y")).collect()]
    assert sum(y for _, y in pairs) >= 200
    assert auc(pairs) >= 0.60
    out = models.timely_response_risk_model(fact)
    assert out.count() == len(pairs)
    assert out.agg(F.min("score"), F.max("score")).first()[0] >= 0.0


def test_forecast_error_within_bound(spark, sf001):
    monthly = jobs.mart_monthly_operations(spark, sf001)
    forecast = {r.month_start: r.forecast_volume for r in models.monthly_volume_forecast(monthly).collect()}
    actual = {r.month_start: r.complaint_volume for r in monthly.filter("received_year = 2025").collect()}
    assert set(forecast) == set(actual)
    assert all(v >= 0 for v in forecast.values())
    mape = sum(abs(forecast[m] - a) / a for m, a in actual.items()) / len(actual)
    mean = sum(actual.values()) / len(actual)
    assert mape <= 0.10 + 3 / math.sqrt(mean)
