"""Incremental ingest of the complaint export as a stream of daily files.

Each micro-batch is merged into a current table that holds the newest version of every complaint. The
table is split into ``PARTS`` parts by complaint ID; a batch touches only the parts that its IDs fall into. The
stream itself keeps no state, however many complaints there are.

What a batch brings to a part is put beside it as a change. Only when the changes have as many rows as
the part, or are ``MOST_CHANGES``, are they merged with it. A complaint is thus rewritten a few times while the
table grows, not once for every later batch, also if each batch touches all parts.

Parts and changes go to a new folder. One small file, written last, makes them live: it names the parts and
holds their monthly totals. A batch that fails half-way therefore changes nothing, and one that is
replayed merges the same versions again, with the same result. ``monthly_volume`` adds up the totals and reads
complaints only of parts with changes. Replaced folders stay until whoever owns the table removes them.

Rows without a parsed ID are never stored; the quarantine stream writes them to their own table.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.measures import rate
from ..functions.parsing import parse_export_id
from ..operators.export_audit import export_quarantine, received_day
from ..sources.files import path_exists

CURRENT_COLUMNS = (
    "complaint_id",
    "date_received",
    "product",
    "issue",
    "company",
    "state",
    "submitted_via",
    "company_response_to_consumer",
    "timely_response",
    "exported_at",
    "export_file",
)
_TEXT = CURRENT_COLUMNS[1:9]
MONTH_FROM = date(2023, 1, 1)
MONTH_TO = date(2026, 1, 1)

VERSION_FIELDS = ("exported_micros", "export_file", *_TEXT, "month_start", "is_timely", "is_known")


def export_versions(export: DataFrame) -> DataFrame:
    """Export rows with a parsed ID, reduced to the columns the current table keeps."""
    day = received_day()
    month = F.when((day >= F.lit(MONTH_FROM)) & (day < F.lit(MONTH_TO)), F.trunc(day, "month"))
    timely = F.upper(F.trim(F.col("timely_response")))
    return (
        export.withColumn("_id", parse_export_id("complaint_id"))
        .filter(F.col("_id").isNotNull())
        .select(
            F.col("_id").alias("complaint_id"),
            *[F.col(c).cast("string") for c in _TEXT],
            F.unix_micros("exported_at").alias("exported_micros"),
            "export_file",
            month.alias("month_start"),
            F.when(timely == "YES", 1).otherwise(0).alias("is_timely"),
            F.when(timely.isin("YES", "NO"), 1).otherwise(0).alias("is_known"),
        )
    )


def newest_versions(versions: DataFrame, *also: str) -> DataFrame:
    """One row per ID: its version with the greatest export time (ties broken by the row).

    ``also`` names columns that follow from the ID and are kept.
    """
    newest = versions.groupBy(*also, "complaint_id").agg(F.max(F.struct(*VERSION_FIELDS)).alias("v"))
    return newest.select(*also, "complaint_id", *[F.col(f"v.{c}").alias(c) for c in VERSION_FIELDS])


#: Parts of the current table. A table keeps the number that it was begun with.
PARTS = 256
#: Neighbouring IDs that share a part.
NEIGHBOURS = 10_000
#: Changes that may wait beside a part.
MOST_CHANGES = 50


def part_of(complaint_id: Column) -> Column:
    """The part of the current table that holds a complaint."""
    return F.pmod(F.xxhash64(F.floor(complaint_id / NEIGHBOURS)), F.lit(PARTS)).cast("int")


def _totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The totals of all live versions: of each part the one last merged and the changes since."""
    if not path_exists(spark, f"{table_dir}/totals"):
        return _empty(spark, TOTALS_SCHEMA)
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(f"{table_dir}/totals")
    merged = F.max(F.when(~F.coalesce("is_change", F.lit(False)), F.col("version"))).over(Window.partitionBy("part"))
    return totals.withColumn("merged", merged).filter("version >= merged").drop("merged")


def _live_versions(spark: SparkSession, table_dir: str) -> dict[int, dict[str, int]]:
    """The live versions of each part, the merged one first, with their rows."""
    found: dict[int, dict[str, int]] = {}
    rows = _totals(spark, table_dir).groupBy("part", "version").agg(F.sum("complaints").alias("n")).collect()
    for row in sorted(rows):
        found.setdefault(row.part, {})[row.version] = row.n
    return found


def live_parts(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The newest version of each part, at most ``PARTS`` of them."""
    return {part: max(versions) for part, versions in _live_versions(spark, table_dir).items()}


def _read_parts(spark: SparkSession, table_dir: str, parts: dict[int, dict[str, int]]) -> DataFrame:
    """The rows of the given versions of parts."""
    if not parts:
        return _empty(spark, VERSIONS_SCHEMA)
    folders = [f"{table_dir}/parts/{version}/part={part}" for part, versions in parts.items() for version in versions]
    return spark.read.schema(VERSIONS_SCHEMA).parquet(*folders)


def merge_batch(versions: DataFrame, table_dir: str) -> None:
    """Merge a batch of versions into the current table."""
    spark = versions.sparkSession
    part = part_of(F.col("complaint_id")).alias("part")
    new = dict(versions.groupBy(part).count().collect())
    if not new:
        return
    live = _live_versions(spark, table_dir)
    full = {}
    for number in new.keys() & live.keys():
        merged, *changes = live[number].values()
        if sum(changes) + new[number] >= merged or len(changes) >= MOST_CHANGES:
            full[number] = live[number]
    changed = [number for number in new if number in live and number not in full]
    rows = _read_parts(spark, table_dir, full).unionByName(versions)
    # Rows move once: a part's rows lie in one task, which finds the newest ones and writes them.
    newest = newest_versions(rows.withColumn("part", part).repartition("part"), "part")
    last = max((version for versions in live.values() for version in versions), default="0")
    version = f"{1 + int(last.split('-')[0]):012d}-{uuid.uuid4().hex}"
    folder = f"{table_dir}/parts/{version}"
    newest.write.partitionBy("part").parquet(folder)
    written = spark.read.schema(f"{VERSIONS_SCHEMA}, part int").parquet(folder)
    totals = written.groupBy("part", "month_start").agg(
        F.count(F.lit(1)).alias("complaints"), F.sum("is_timely").alias("timely"), F.sum("is_known").alias("known")
    )
    totals = totals.withColumns({"version": F.lit(version), "is_change": F.col("part").isin(changed)})
    totals.coalesce(1).write.mode("append").parquet(f"{table_dir}/totals")


def start_export_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream over the export files arriving in ``source_dir``.

    With ``available_now`` the query processes what is there (in as many micro-batches
    as ``max_files_per_trigger`` dictates) and stops; otherwise it keeps running.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    versions = export_versions(reader.parquet(source_dir))

    def write_batch(batch: DataFrame, _: int) -> None:
        merge_batch(batch, table_dir)

    writer = versions.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_quarantine(
    spark: SparkSession, source_dir: str, quarantine_dir: str, checkpoint_dir: str, schema: T.StructType
) -> StreamingQuery:
    """Append rows without a parsed ID or received date to the quarantine table (exactly once)."""
    export = spark.readStream.schema(schema).parquet(source_dir)
    return (
        export_quarantine(export)
        .writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def rows_without_id(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Quarantined rows whose complaint ID can't be parsed, as they were published."""
    return spark.read.parquet(quarantine_dir).filter(F.col("reason") != "bad_date").drop("reason")


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


VERSIONS_SCHEMA = ", ".join(
    ["complaint_id long", "exported_micros long", "export_file string"]
    + [f"{c} string" for c in _TEXT]
    + ["month_start date", "is_timely int", "is_known int"]
)
TOTALS_SCHEMA = "part int, month_start date, complaints long, timely long, known long, version string, is_change boolean"


def _current_versions(spark: SparkSession, table_dir: str, parts: dict[int, dict[str, int]]) -> DataFrame:
    """The newest version of each complaint in the given parts."""
    changed = {part: versions for part, versions in parts.items() if len(versions) > 1}
    merged = {part: versions for part, versions in parts.items() if len(versions) == 1}
    rows = _read_parts(spark, table_dir, merged)
    return rows.unionByName(newest_versions(_read_parts(spark, table_dir, changed))) if changed else rows


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-state complaint table: the newest version of each parsed ID."""
    return _current_versions(spark, table_dir, _live_versions(spark, table_dir)).select(
        "complaint_id",
        *_TEXT,
        F.timestamp_micros("exported_micros").alias("exported_at"),
        "export_file",
    )


def monthly_volume(spark: SparkSession, table_dir: str) -> DataFrame:
    """Monthly volume and timeliness over the current version of each complaint.

    Parts without changes add their totals, the others their complaints.
    """
    changed = {part: versions for part, versions in _live_versions(spark, table_dir).items() if len(versions) > 1}
    counted = _totals(spark, table_dir).filter(~F.col("part").isin(list(changed)))
    rows = _current_versions(spark, table_dir, changed).select(
        "month_start", F.lit(1).alias("complaints"), F.col("is_timely").alias("timely"), F.col("is_known").alias("known")
    )
    live = counted.select(rows.columns).unionByName(rows)
    sums = live.filter(F.col("month_start").isNotNull()).groupBy("month_start").agg(
        F.sum("complaints").alias("complaint_volume"),
        F.sum("timely").alias("timely_response_count"),
        F.sum("known").alias("timely_response_denominator"),
    )
    return sums.withColumn("timely_response_rate", rate("timely_response_count", "timely_response_denominator"))
