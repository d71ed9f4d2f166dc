"""Near-duplicate embeddings: sign hashing, exact cosine, connected components.

1. Equal vectors of a label become one class; all later work is on classes.
2. Several tables of random hyperplanes give each vector a bucket per table: the signs of
   its products with the table's planes. Similar vectors share a bucket in some table.
3. The vectors of a bucket are compared by exact cosine, as products of blocks of at most
   ``BLOCK`` vectors. A large bucket is cut into blocks and each pair of blocks is a group
   of its own, so no group grows with the data. A pair counts in the first table only in
   which it shares a bucket.
4. A group returns one row per vector: how many vectors it links with, and the smallest
   vector it reaches within the group. Components are joined from these rows.

The number of planes grows with the vectors of the label so that buckets stay small, however
many vectors other labels have. The number of tables follows from it, so that a pair at the threshold
is missed with a chance of ``MISS`` at most (pairs above it less often).

Defined results: a vector that is null, zero, or holds a null or non-finite number, and one
without a label, links with nothing. Rows that repeat an id and vector link with each other
like other equal vectors and are reported once per row.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlens.llm.components import connected_components, smallest_in_block
from complaintlens.llm.text import saved

THRESHOLD = 0.93
MISS = 0.001
BLOCK = 1024
#: Vectors that a bucket holds on average, about.
BUCKET = 256
SEED = 20_240_601


def planes_for(vectors: Column) -> Column:
    """Planes per table for a label with so many vectors."""
    return F.least(F.lit(30), F.greatest(F.lit(2), F.ceil(F.log2(vectors / BUCKET)))).cast("int")


def tables_for(planes: int, threshold: float = THRESHOLD, miss: float = MISS) -> int:
    """Tables that a pair at the threshold needs to share a bucket of one of them."""
    together = (1 - math.acos(threshold) / math.pi) ** planes
    return math.ceil(math.log(miss) / math.log(1 - together))


def unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(lists), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares of tiny and huge numbers finite
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def link_block(rows: pa.Table, threshold: float) -> pa.Table:
    """id, links, least: what each vector of one group links with and reaches, from its exact cosines."""
    rows = rows.sort_by("id")
    ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
    unit, half = unit_rows(rows["vector"]), rows["half"].to_numpy()
    table = rows["table"][0].as_py()
    signs = np.stack(rows["buckets"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1), axis=1)
    linked = unit @ unit.T >= threshold
    np.fill_diagonal(linked, False)
    if half.any():  # two blocks of a large bucket: only pairs across them
        linked &= half[:, None] != half[None, :]
    for earlier in signs[:table]:
        linked &= earlier[:, None] != earlier[None, :]
    some = np.flatnonzero(linked.any(axis=1))
    least = some[smallest_in_block(linked[np.ix_(some, some)])]
    return pa.table({"id": ids[some], "links": (linked[some] @ copies).astype(np.int64), "least": ids[least]})


def bucket_links(classes: DataFrame, threshold: float) -> DataFrame:
    """id, links, least for each class (id, label, vector, copies, planes) and group in which it links with others."""

    def add_buckets(batches):
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            sizes, planes_of = rows["vector"].combine_chunks().value_lengths().to_numpy(), rows["planes"].to_numpy()
            for size, planes in sorted(set(zip(sizes.tolist(), planes_of.tolist()))):
                same = rows.filter(pa.array((sizes == size) & (planes_of == planes))).drop_columns(["planes"])
                tables = tables_for(planes, threshold)
                normals = np.random.default_rng(SEED).standard_normal((size, tables * planes))
                signs = (unit_rows(same["vector"]) @ normals > 0).reshape(len(same), tables, planes)
                buckets = (signs * (1 << np.arange(planes))).sum(axis=2).astype(np.int32)
                lists = pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, tables, dtype=np.int32), buckets.ravel())
                yield from same.append_column("buckets", lists).to_batches()

    hashed = classes.mapInArrow(add_buckets, "id long, label int, vector array<float>, copies long, buckets array<int>")
    hashed = saved(classes.sparkSession, hashed, "hashed-vectors")
    keys = ["label", "size", "table", "bucket"]
    spread = hashed.withColumn("size", F.size("vector")).select("*", F.posexplode("buckets").alias("table", "bucket"))
    counts = spread.groupBy(keys).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    groups = (
        spread.join(counts, keys, "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
        .withColumn("half", (F.col("block") > F.col("first")))
    )
    return groups.groupBy(*keys, "first", "second").applyInArrow(
        lambda rows: link_block(rows, threshold), "id long, links long, least long"
    )


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per vector: vec_id, n_links, component_id, kept (it is the smallest id of its component)."""
    spark, vectors = vectors.sparkSession, vectors.select("vec_id", "label", "embedding")
    size = F.when(F.col("label").isNotNull(), F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.abs(x)))
    usable = vectors.where((size > 0) & (size < float("inf")))
    classes = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = saved(spark, classes.select("id", "label", F.col("embedding").alias("vector"), "copies"), "vector-classes")
    labels = saved(spark, classes.groupBy("label").agg(planes_for(F.count("*")).alias("planes")), "vector-labels")
    planned = classes.join(labels, "label").select("id", "label", "vector", "copies", "planes")
    found = saved(spark, bucket_links(planned, threshold), "vector-links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_class = (
        classes.join(links, "id", "left")
        .join(components, "id", "left")
        .select(
            "label",
            F.col("vector").alias("embedding"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(of_class, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
