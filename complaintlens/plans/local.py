"""The local preparation workflow: raw export -> prepared extract -> typed table -> summaries.

``run_prepare`` replaces the prepared extract as a whole (a new CSV folder with a
header and ISO dates) and writes the profile report; ``run_local_summaries`` loads the
extract into the typed summary table, refuses it when a required column has a null,
and writes the six sorted summary files. Profiles and summaries are distributed
aggregates; only their small results are collected for the JSON report.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import prepare, profiling, summaries
from ..operators.warehouse import WINDOW_END, WINDOW_START
from ..sources import files
from ..sources.tables import PREPARED_COLUMNS


PROFILE_FILE = "data_profile.json"
#: The parts of the profile report that hold figures.
REPORT_SECTIONS = ("profile", "analysis_window", "processed_year_counts", "raw_missing_counts", "category_cardinality")


def _rows(df: DataFrame) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def _by_key(df: DataFrame) -> dict:
    """A two-column result as a dictionary."""
    return {str(key): value for key, value in df.collect()}


def run_prepare(spark: SparkSession, export: DataFrame, out_dir: str) -> DataFrame:
    """Write the prepared extract and its profile report under ``out_dir``; return the extract.

    The extract is written as a new CSV version and replaces the previous one as a
    whole only once it is complete. The returned DataFrame reads the written CSV back
    with the prepared schema, so what callers see is exactly what was delivered.
    """
    prepared = prepare.prepare_extract(export)
    delivered = read_prepared_extract(spark, write_prepared(spark, prepared, out_dir))
    # The profiles read the extract several times; parse its CSV once and keep the rows
    # (spilling to disk as needed) until the report is written.
    parsed = delivered.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Extent and missing values come from one pass over the raw export.
        wide = profiling.export_figures(export)
        figures = spark.createDataFrame([wide.first()], wide.schema)
        report = {
            "profile": _rows(profiling.extent_of(figures))[0] | _rows(profiling.profile_duplicates(parsed))[0],
            "analysis_window": {
                "start": WINDOW_START.isoformat(),
                "end_exclusive": WINDOW_END.isoformat(),
                "years": ",".join(str(year) for year in range(WINDOW_START.year, WINDOW_END.year)),
            },
            "processed_year_counts": _by_key(profiling.profile_year_counts(parsed).orderBy("year")),
            "raw_missing_counts": _by_key(profiling.missingness_of(figures).orderBy(F.desc("missing_count"))),
            "category_cardinality": _by_key(profiling.profile_cardinality(parsed).orderBy("column_name")),
            "narrative_included": False,
        }
    finally:
        parsed.unpersist()
    files.write_report(spark, report, f"{out_dir}/{PROFILE_FILE}", f"{out_dir}/_work")
    return delivered


def read_profile_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The figures of the profile report under ``out_dir``, as section, key and value (text)."""
    sections = F.from_json("value", ", ".join(f"{name} map<string, string>" for name in REPORT_SECTIONS))
    report = spark.read.text(f"{out_dir}/{PROFILE_FILE}", wholetext=True).select(sections.alias("report"))
    named = F.create_map(*[x for name in REPORT_SECTIONS for x in (F.lit(name), F.col("report")[name])])
    return report.select(F.explode(named).alias("section", "figures")).select("section", F.explode("figures").alias("key", "value"))


def read_prepared_extract(spark: SparkSession, path: str) -> DataFrame:
    """The prepared extract CSV folder with its schema: text columns, two integers."""
    return (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        # Nulls are written as nothing and empty texts as "". A null value that no text has keeps them apart.
        .option("nullValue", "\u0001")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(files.PREPARED_SCHEMA)
        .csv(path)
    )


REQUIRED_COLUMNS = tuple(c for c in PREPARED_COLUMNS if c not in files.PREPARED_OPTIONAL)


def typed_summary_table(prepared: DataFrame) -> DataFrame:
    """The prepared rows as the typed summary table: '' becomes null, integers typed."""
    cols = []
    for c in PREPARED_COLUMNS:
        v = F.col(c).cast("string")
        v = F.when(v != "", v)
        cols.append((v.cast("int") if c in ("year", "has_company_response") else v).alias(c))
    return prepared.select(*cols)


def run_local_summaries(spark: SparkSession, prepared: DataFrame, out_dir: str) -> DataFrame:
    """Load the typed table and write the six summaries; no rows and no files on a null."""
    table = typed_summary_table(prepared)
    has_null = F.lit(False)
    for c in REQUIRED_COLUMNS:
        has_null = has_null | F.col(c).isNull()
    if not table.filter(has_null).isEmpty():
        return spark.createDataFrame([], table.schema)
    folder = files.write_table_version(spark, table, f"{out_dir}/complaints", f"{out_dir}/_work")
    loaded = spark.read.parquet(folder).select(*PREPARED_COLUMNS)
    export_summaries(spark, summaries.build_summaries(loaded), f"{out_dir}/summary", f"{out_dir}/_work")
    return loaded


def export_summaries(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, work_dir: str) -> None:
    """One sorted CSV file with a header per summary, each replaced whole."""
    for name, df in tables.items():
        order = summaries.sort_columns(summaries.SUMMARY_SORT[name])
        files.write_single_csv(spark, df, f"{out_dir}/{name}.csv", order, work_dir)


def write_prepared(spark: SparkSession, prepared: DataFrame, out_dir: str) -> str:
    """Replace the prepared extract under ``out_dir`` with a new CSV version; returns its folder."""
    return files.write_table_version(spark, prepared, f"{out_dir}/prepared_extract", f"{out_dir}/_work", fmt="csv")


def read_prepared(spark: SparkSession, out_dir: str) -> DataFrame:
    """The live prepared extract under ``out_dir`` as the typed summary table."""
    folder = files.current_version(spark, f"{out_dir}/prepared_extract")
    if folder is None:
        raise FileNotFoundError(f"no prepared extract under {out_dir}")
    return typed_summary_table(read_prepared_extract(spark, folder))


# Independent DuckDB statement of the typed summary table: the prepared rows with ''
# as null, or no rows at all when a required column holds a null.

_TYPED_SQL = ",\n    ".join(
    (f"CAST(NULLIF(CAST({c} AS VARCHAR), '') AS INTEGER) AS {c}" if c in ("year", "has_company_response")
     else f"NULLIF({c}, '') AS {c}")
    for c in PREPARED_COLUMNS
)

BUILD_LOCAL_SUMMARIES_SQL = prepare.SOURCE_CTES_SQL + f"""
, typed AS (
  SELECT
    {_TYPED_SQL}
  FROM prepared
)
SELECT * FROM typed
WHERE NOT EXISTS (SELECT 1 FROM typed WHERE {" OR ".join(f"{c} IS NULL" for c in REQUIRED_COLUMNS)})
"""
