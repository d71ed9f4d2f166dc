"""Command line: run one job, or the whole refresh, over a folder of input tables.

    python -m complaintlens list
    python -m complaintlens run mart_monthly_operations /data/complaints --out /data/out/monthly --format csv
    python -m complaintlens prepare /data/complaints.csv /shared/prepared
    python -m complaintlens refresh /data/complaints /shared/warehouse
    python -m complaintlens refresh /data/extract.csv /shared/warehouse
    python -m complaintlens refresh --reuse-landing /shared/warehouse
    python -m complaintlens workbook /data/complaints /shared/warehouse/export /shared/summary /shared/workbook

``run`` writes the job's result to ``--out`` (a new folder) or shows its first rows.
``prepare`` makes the prepared extract of a published complaint CSV and prints its folder.
``refresh`` loads a delivery (a folder of tables, or a CSV), builds, tests, reconciles and exports
under the warehouse folder and prints the stage statuses; it exits with status 1 when a
stage fails. With ``--reuse-landing`` it starts from the landing table that is there.
``workbook`` builds the dashboard sheets from exported marts or, if they are not complete,
from the local summaries.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from .plans import dashboard_extract, intake, jobs, pipeline
from .session import configure
from .sources import files
from .sources.tables import read_landing_extract, read_state_names

# Helpers in the jobs module that are not jobs of their own.
_NOT_JOBS = {"landing", "fact", "prepared"}


def available_jobs() -> dict:
    """Every public function of ``complaintlens.plans.jobs`` taking (spark, table_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name in _NOT_JOBS or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "table_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="complaintlens")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("table_dir")
    run.add_argument("--out", help="folder to write the result to (must not exist)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    refresh = commands.add_parser("refresh", help="load, build, test, reconcile and export")
    refresh.add_argument("delivery", nargs="?", help="folder of tables, or a delivered CSV (.csv or .csv.gz)")
    refresh.add_argument("warehouse_dir")
    refresh.add_argument("--reuse-landing", action="store_true", help="start from the landing table that is there")
    prepare = commands.add_parser("prepare", help="make the prepared extract of a published complaint CSV")
    prepare.add_argument("csv")
    prepare.add_argument("out_dir")
    workbook = commands.add_parser("workbook", help="build the dashboard sheets from exported files")
    for name in ("table_dir", "mart_dir", "summary_dir", "out_dir"):
        workbook.add_argument(name)
    args = parser.parse_args(argv)
    if args.command == "refresh" and bool(args.delivery) == args.reuse_landing:
        parser.error("refresh takes either a delivery or --reuse-landing")

    if args.command == "list":
        print("\n".join(sorted(available_jobs())))
        return 0
    spark = configure(SparkSession.builder.appName("complaintlens")).getOrCreate()
    if args.command == "run":
        found = available_jobs()
        if args.job not in found:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        result = found[args.job](spark, args.table_dir)
        if args.out:
            writer = result.write.mode("errorifexists")
            if args.format == "csv":
                writer = writer.option("header", "true").option("escape", '"')
            writer.format(args.format).save(args.out)
        else:
            result.show(50, truncate=False)
        return 0
    if args.command == "prepare":
        print(intake.prepare_source_csv(spark, args.csv, args.out_dir))
        return 0
    if args.command == "workbook":
        names = read_state_names(spark, args.table_dir)
        dashboard_extract.build_workbook(spark, args.mart_dir, args.summary_dir, names, args.out_dir).show(truncate=False)
        return 0
    if args.reuse_landing:
        delivered = None
    elif args.delivery.endswith((".csv", ".csv.gz")):
        delivered = files.read_landing_csv(spark, args.delivery)
    else:
        delivered = read_landing_extract(spark, args.delivery)
    root = args.warehouse_dir
    stages = pipeline.refresh_and_publish(spark, delivered, root, f"{root}/export", args.reuse_landing).collect()
    for row in stages:
        print(f"{row.step} {row.stage:10s} {row.status}")
    return 0 if all(row.status in ("PASS", "SKIPPED") for row in stages) and stages[-1].status == "PASS" else 1


if __name__ == "__main__":
    sys.exit(main())
