"""Physical-plan properties the jobs rely on at scale."""

import re

import pytest

from complaintlens.plans import jobs

LAZY_JOBS = [
    "prepared", "stg_complaints", "dim_date", "mart_monthly_operations", "mart_product_workload",
    "mart_company_concentration", "mart_data_quality_reconciliation", "annual_id_reconciliation",
    "company_concentration", "summary_product", "summary_response_performance", "profile_duplicates",
    "profile_missingness", "profile_top_categories", "profile_qa_summary", "profile_landing",
    "check_duplicate_complaint_ids", "reconcile_summaries", "adapter_product_summary", "top_companies",
    "top_issues_by_month", "publication_lag_by_month", "response_update_audit", "export_file_load_audit",
    "approx_distinct_ids_by_year", "approx_company_volume_quantiles", "channel_mix_by_month",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_shape(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    assert "consumer_complaint_narrative" not in plan
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert operator not in plan
    scans = re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)
    assert scans and all(len(s.split(",")) <= 17 for s in scans)


def test_aggregates_combine_before_they_shuffle(spark, sf0001):
    plan = plan_of(jobs.mart_company_concentration(spark, sf0001))
    assert "partial_count" in plan
    # The window over shares and ranks is keyed by year, after the grouped aggregate.
    assert plan.index("Window") < plan.index("partial_count")
