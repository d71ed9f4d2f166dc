"""The command line: listing, running one job into a new folder."""

import os

from complaintlens.__main__ import available_jobs, main


def test_every_job_is_listed():
    found = available_jobs()
    assert "mart_monthly_operations" in found and "refresh_and_publish" in found
    assert "landing" not in found and "_star" not in found


def test_run_writes_the_result(spark, tmp_path, sf0001):
    out = str(tmp_path / "channel")
    assert main(["run", "mart_channel_mix", sf0001, "--out", out, "--format", "csv"]) == 0
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    with open(os.path.join(out, parts[0]), encoding="utf-8") as fh:
        assert fh.readline().startswith("received_year,submitted_via,complaint_volume")
