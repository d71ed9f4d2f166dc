"""CSV and JSON sources and sinks.

CSV is read with a fixed all-text schema (no inference pass over the data), with
RFC 4180 quoting: doubled quotes and embedded newlines survive. Writers never trim
white space. Single-file exports (small aggregate tables) are written by one task and
renamed through the Hadoop FileSystem API, so they work on any shared file system.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import PREPARED_COLUMNS, SOURCE_COLUMNS

# Header of each source column in the published complaint CSV.
SOURCE_CSV_HEADERS = {
    "date_received": "Date received",
    "product": "Product",
    "sub_product": "Sub-product",
    "issue": "Issue",
    "sub_issue": "Sub-issue",
    "company_public_response": "Company public response",
    "company": "Company",
    "state": "State",
    "zip_code": "ZIP code",
    "tags": "Tags",
    "submitted_via": "Submitted via",
    "date_sent_to_company": "Date sent to company",
    "company_response_to_consumer": "Company response to consumer",
    "timely_response": "Timely response?",
    "complaint_id": "Complaint ID",
}

_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PREPARED_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c in ("year", "has_company_response") else T.StringType())
        for c in PREPARED_COLUMNS
    ]
)

# Columns of the prepared extract that may be null in the typed summary table.
PREPARED_OPTIONAL = ("date_sent_to_company", "timely_response_flag")


def table_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and modification times of all files under ``path``.

    It changes whenever the table is written anew, so results derived from a table can be
    found again by it. Only the file listing is read.
    """
    fs, root = _hadoop_fs(spark, path)
    listing, found = fs.listFiles(root, True), []
    while listing.hasNext():
        status = listing.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:32]


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (Hadoop) file system."""
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def read_source_csv(spark: SparkSession, path: str) -> DataFrame:
    """The 15 source columns of a published complaint CSV, picked by header, as text.

    Other columns, the narrative included, are never selected. A missing file fails.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    raw = spark.read.options(**_READ_OPTIONS).csv(path)
    wanted = {}
    for c in SOURCE_COLUMNS:
        header = SOURCE_CSV_HEADERS[c]
        if header not in raw.columns:
            raise ValueError(f"source CSV lacks the column {header!r}")
        wanted[c] = F.col(f"`{header}`")
    return raw.select(*[v.cast("string").alias(k) for k, v in wanted.items()])


def read_landing_csv(spark: SparkSession, path: str, compression: str | None = None) -> DataFrame:
    """A delivered prepared extract as CSV, read by position, failing on a malformed row.

    The header row is skipped and columns are taken in order; '' and 'NULL' stay text
    here and become null in the landing projection. Every column is parsed even if few
    are used, since a row with too many or too few fields would otherwise pass unnoticed.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in PREPARED_COLUMNS])
    reader = spark.read.options(**_READ_OPTIONS).schema(schema).option("mode", "FAILFAST").option("columnPruning", "false")
    reader = reader.option("nullValue", "\u0000never\u0000").option("emptyValue", "")
    if compression:
        reader = reader.option("compression", compression)
    return reader.csv(path)


#: Rows of one CSV part. A part may hold quoted line breaks and is therefore read by one task.
PART_ROWS = 100_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new folder ``path`` as CSV parts with a header, of at most ``PART_ROWS`` rows each."""
    df.write.mode("errorifexists").options(**_WRITE_OPTIONS, maxRecordsPerFile=PART_ROWS).csv(path)


def _replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Atomically move ``source`` onto ``target``, replacing a file that is already there."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    context.mkdir(dst.getParent(), jvm.org.apache.hadoop.fs.permission.FsPermission.getDirDefault(), True)
    rename_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(src, dst, rename_options)


def write_single_csv(spark: SparkSession, df: DataFrame, path: str, order: list[Column], work_dir: str) -> None:
    """Replace the file ``path`` with ``df`` sorted by ``order``, as one CSV file.

    Meant for small aggregate tables. One task sorts and writes the file
    into a fresh folder under ``work_dir``, whose single part is then renamed onto
    ``path`` in one step, so readers never see a half-written export.
    """
    staging = f"{work_dir}/{uuid.uuid4().hex}"
    lower = df.toDF(*[c.lower() for c in df.columns])
    lower.repartition(1).sortWithinPartitions(*order).write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(staging)
    fs, src_dir = _hadoop_fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part in {staging}, found {len(parts)}")
    _replace_file(spark, parts[0].toString(), path)
    fs.delete(src_dir, True)


def write_report(spark: SparkSession, figures: dict, path: str, work_dir: str) -> dict:
    """Write a JSON report with a UTC generation time; returns the document written."""
    doc = {"generated_at_utc": datetime.now(timezone.utc).isoformat(), **figures}
    staging = f"{work_dir}/{uuid.uuid4().hex}.json"
    fs, tmp = _hadoop_fs(spark, staging)
    fs.mkdirs(tmp.getParent())
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(json.dumps(doc, indent=2, default=str).encode("utf-8")))
    finally:
        out.close()
    _replace_file(spark, staging, path)
    return doc


CURRENT_POINTER = "_CURRENT"


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """Folder of the live version of a versioned table, or None if it has none."""
    pointer = f"{table_path}/{CURRENT_POINTER}"
    if not path_exists(spark, pointer):
        return None
    name = read_text_file(spark, pointer).strip()
    return f"{table_path}/{name}" if name else None


def write_table_version(
    spark: SparkSession,
    df: DataFrame,
    table_path: str,
    work_dir: str,
    partition_by: tuple[str, ...] = (),
    validate=None,
    fmt: str = "parquet",
) -> str:
    """Write ``df`` as a new version of the table at ``table_path`` and make it live.

    The new version lands in its own folder; ``validate(version_df)`` runs on what was
    written, and only if it passes is the ``_CURRENT`` pointer swapped, atomically. A
    failed or interrupted load therefore never replaces the live table, and earlier
    versions are left untouched.
    """
    name = f"v-{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    folder = f"{table_path}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**_WRITE_OPTIONS, maxRecordsPerFile=PART_ROWS).csv(folder)
    else:
        writer.format(fmt).save(folder)
    if validate is not None:
        written = spark.read.options(**_READ_OPTIONS).csv(folder) if fmt == "csv" else spark.read.format(fmt).load(folder)
        validate(written)
    staging = f"{work_dir}/{uuid.uuid4().hex}.pointer"
    fs, tmp = _hadoop_fs(spark, staging)
    fs.mkdirs(tmp.getParent())
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(name.encode("utf-8")))
    finally:
        out.close()
    _replace_file(spark, staging, f"{table_path}/{CURRENT_POINTER}")
    return folder


def read_table_version(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The live version of a versioned table, or None."""
    folder = current_version(spark, table_path)
    return spark.read.parquet(folder) if folder else None


def read_text_file(spark: SparkSession, path: str) -> str:
    """Whole content of a small text file (a pointer or a report) on any Hadoop file system."""
    fs, jpath = _hadoop_fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()




# Typed schemas of the exported mart and summary files, for reading them back.
MART_FILE_SCHEMAS = {
    "mart_monthly_operations": (
        "month_start date, received_year int, complaint_volume bigint, timely_response_count bigint, "
        "timely_response_denominator bigint, timely_response_rate double, company_response_count bigint, "
        "company_response_coverage_rate double, prior_month_complaint_volume bigint, "
        "month_over_month_volume_change bigint, month_over_month_volume_growth_rate double, "
        "rolling_3_month_avg_complaint_volume double"
    ),
    "mart_product_workload": (
        "received_year int, product string, complaint_volume bigint, complaint_share_of_year double, "
        "product_volume_rank_in_year int, timely_response_count bigint, timely_response_denominator bigint, "
        "timely_response_rate double"
    ),
    "mart_issue_workload": (
        "received_year int, product string, issue string, complaint_volume bigint, "
        "issue_share_within_product double, issue_volume_rank_within_product int"
    ),
    "mart_response_performance": (
        "received_year int, product string, company_response_to_consumer string, complaint_volume bigint, "
        "timely_response_count bigint, timely_response_denominator bigint, company_response_count bigint, "
        "timely_response_rate double, company_response_coverage_rate double"
    ),
    "mart_channel_mix": (
        "received_year int, submitted_via string, complaint_volume bigint, complaint_share_of_year double, "
        "channel_volume_rank_in_year int"
    ),
    "mart_state_workload": (
        "received_year int, state_code string, complaint_volume bigint, complaint_share_of_year double, "
        "state_volume_rank_in_year int, timely_response_count bigint, timely_response_denominator bigint, "
        "timely_response_rate double"
    ),
    "mart_company_concentration": (
        "received_year int, company_name string, product string, complaint_volume bigint, "
        "complaint_share_of_year double, company_volume_rank_in_year int, volume_threshold_band string, "
        "timely_response_count bigint, timely_response_denominator bigint, timely_response_rate double"
    ),
    "mart_data_quality_reconciliation": (
        "check_name string, expected_value bigint, actual_value bigint, difference_value bigint, status string"
    ),
}
SUMMARY_FILE_SCHEMAS = {
    "summary_monthly_volume": "month_start string, year int, complaint_count bigint",
    "summary_product": "product string, complaint_count bigint, share_pct double",
    "summary_issue": "product string, issue string, complaint_count bigint",
    "summary_response_performance": (
        "year int, complaint_count bigint, known_public_response_count bigint, response_coverage_pct double, "
        "timely_yes_count bigint, timely_known_count bigint, timely_response_rate_pct double"
    ),
    "summary_channel_mix": "year int, submitted_via string, complaint_count bigint",
    "summary_state": "state string, complaint_count bigint",
}


def _read_typed_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.options(**_READ_OPTIONS).schema(ddl).option("mode", "FAILFAST").csv(path)


def read_extracts(spark: SparkSession, mart_dir: str, summary_dir: str) -> dict[str, DataFrame]:
    """The exported marts if all eight files exist, else the six summary files, typed.

    Dates and numbers get their types from fixed schemas; a malformed line fails.
    """
    mart_paths = {name: f"{mart_dir}/{name}.csv" for name in MART_FILE_SCHEMAS}
    if all(path_exists(spark, p) for p in mart_paths.values()):
        return {name: _read_typed_csv(spark, p, MART_FILE_SCHEMAS[name]) for name, p in mart_paths.items()}
    summary_paths = {name: f"{summary_dir}/{name}.csv" for name in SUMMARY_FILE_SCHEMAS}
    missing = [p for p in summary_paths.values() if not path_exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"neither all eight marts nor all six summaries exist; missing {missing}")
    return {name: _read_typed_csv(spark, p, SUMMARY_FILE_SCHEMAS[name]) for name, p in summary_paths.items()}


def land_source_csv(spark: SparkSession, csv_path: str, table_path: str, work_dir: str, partitions: int | None = None) -> str:
    """Convert a published complaint CSV once into a Parquet table of its 15 source columns.

    A CSV with quoted newlines is read by one task per file; converting it once (and
    optionally spreading it over ``partitions``) lets every later pass split the work
    and read only the columns it needs. The narrative is never written.
    """
    source = read_source_csv(spark, csv_path)
    if partitions:
        source = source.repartition(partitions)
    return write_table_version(spark, source, table_path, work_dir)
