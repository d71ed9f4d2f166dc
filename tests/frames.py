"""Helpers that compare a Spark result with an independent DuckDB statement."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("complaint_export", "landing_extract", "product_label_crosswalk", "state_names")

# Spark SQL type name -> DuckDB type name, for the types the jobs return.
_TYPE_MAP = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}


def duck_connection(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(table_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(table_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    con = duck_connection(table_dir)
    rel = con.sql(sql)
    schema = list(zip(rel.columns, [str(t) for t in rel.types]))
    return schema, rel.fetchall()


def _normal(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _rows(records) -> list[tuple]:
    return [tuple(_normal(v) for v in rec) for rec in records]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare(spark_df, table_dir: str, sql: str, ordered: bool = False, tol: float = 1e-9) -> None:
    """Assert that the Spark DataFrame equals the DuckDB result: names, types, rows."""
    schema, expected = run_sql(table_dir, sql)
    names = [n for n, _ in schema]
    assert spark_df.columns == names, (spark_df.columns, names)
    spark_types = [_TYPE_MAP.get(t, t) for _, t in spark_df.dtypes]
    duck_types = [t for _, t in schema]
    assert spark_types == duck_types, list(zip(names, spark_types, duck_types))
    got = _rows(spark_df.collect())
    want = _rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for g, w in zip(got, want):
        for name, a, b in zip(names, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, (name, g, w)
                if a is not None:
                    assert abs(a - b) <= tol * max(1.0, abs(b)), (name, g, w)
            else:
                assert a == b, (name, g, w)
