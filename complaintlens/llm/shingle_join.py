"""Near-duplicate documents: an exact join of word shingles by Jaccard similarity.

Two documents link when their sets of shingles (runs of ``SHINGLE`` words) have a Jaccard
similarity of at least ``PERCENT`` %. The join finds every group of linked documents
without listing the pairs within it:

1. Documents with equal sets form a class; the rest works on one document of each class.
2. The shingles are put in one global order, rare ones first. Similar sets share one of
   their first few shingles in that order (their prefixes), so only documents that share a
   prefix shingle are compared. Counting a fixed quarter of all shingles is enough: those
   come first in the order, by frequency, and the others follow.
3. Each shingle names a pivot among its documents, the one with the most widely shared
   text. Every document is compared with its pivots by vertical partitioning: the order is
   cut into fragments, the overlap is counted in each fragment separately, and the counts
   are summed per pair. This joins copies with their original, in work that grows with the
   number of documents.
4. Documents that don't link with their pivot may still link with others around it. They
   are compared with all of these, in blocks of at most ``BLOCK`` documents, again by
   summing the overlaps of fragments. A block returns one row per document.

Defined results: a text that is null or has no words has an empty set and links with
nothing; a text shorter than a shingle counts as one. Rows that repeat an id are one document
if they agree, and otherwise are reported one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.llm.components import connected_components, smallest_in_block
from complaintlens.llm.text import broadcast_if_small, saved, words

SHINGLE = 4
PERCENT = 85
#: One of so many shingles, by hash, is counted for the global order.
COUNTED = 4
#: Fragments of the global order.
FRAGMENTS = 8
BLOCK = 512
#: Shingles whose overlaps a block counts at a time.
COLUMNS = 4096


def shingle_hashes(text: str | None, length: int = SHINGLE) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words(text)], np.uint64)
    count = min(length, len(hashes))
    if not count:
        return np.empty(0, np.int64)
    total = np.full(len(hashes) - count + 1, count, np.uint64)
    for i in range(count):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - count + 1 + i]
        total ^= total >> np.uint64(29)
    return np.unique(total.view(np.int64))


def prefix_size(size: int, percent: int = PERCENT) -> int:
    """How many first shingles of a set must be looked at to meet every similar set."""
    return size - -(-percent * size // 100) + 1


def summarize(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Per document: size and two digests of its set, and the shingles that may be in its prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, xors, firsts = [], [], [], []
            for text in batch["text"]:
                grams = shingle_hashes(text.as_py(), length)
                counted = grams % COUNTED == 0
                mixed = grams * np.int64(0x2545F4914F6CDD1D)
                sizes.append(len(grams))
                sums.append(int(grams.sum()))
                xors.append(int(np.bitwise_xor.reduce(mixed ^ (mixed >> 31))) if len(grams) else 0)
                missing = max(0, prefix_size(len(grams), percent) - int(counted.sum())) if len(grams) else 0
                firsts.append(np.concatenate([grams[counted], grams[~counted][:missing]]))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": pa.array(sizes, pa.int64()),
                    "sum": pa.array(sums, pa.int64()),
                    "xor": pa.array(xors, pa.int64()),
                    "grams": pa.array(firsts, pa.list_(pa.int64())),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, size long, sum long, xor long, grams array<long>")


def pivot_pairs(classes: DataFrame, percent: int) -> DataFrame:
    """pivot, id: which documents (id, size, grams) to compare, each around a pivot with which it shares a prefix shingle."""
    grams = classes.select("id", F.explode("grams").alias("gram")).repartition("gram")  # once, for the counts and the join
    shared = grams.groupBy("gram").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("documents"))
    shared = shared.where("low <> high").select("gram", "documents")
    counted = F.pmod("gram", F.lit(COUNTED)) == 0
    own = Window.partitionBy("id")
    # Shingles that no other document has come first; they take up places but are not listed.
    alone = F.col("counted_grams") - F.sum(counted.cast("int")).over(own)
    place = F.row_number().over(own.orderBy(~counted, "documents", "gram"))
    prefix = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    totals = classes.select("id", "size", F.size(F.filter("grams", lambda g: F.pmod(g, F.lit(COUNTED)) == 0)).alias("counted_grams"))
    listed = (
        grams.join(shared, "gram")
        .join(totals, "id")
        .withColumn("spread", F.sum("documents").over(own) / F.col("size"))
        .withColumn("place", alone + place)
        .where(~counted | (F.col("place") <= prefix))
    )
    listed = saved(classes.sparkSession, listed.select("id", "gram", "spread"), "prefixes")
    pivots = listed.groupBy("gram").agg(F.max_by("id", F.struct("spread", "id")).alias("pivot"), F.count("*").alias("n"))
    return listed.join(pivots.where("n > 1"), "gram").where("id <> pivot").select("pivot", "id").distinct()


def shingle_sets(docs: DataFrame, length: int) -> DataFrame:
    """id and all shingles of each document (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingle_hashes(text.as_py(), length) for text in batch["text"]], pa.list_(pa.int64()))
            yield pa.record_batch({"id": batch["doc_id"], "grams": sets})

    return docs.select("doc_id", "text").mapInArrow(run, "id long, grams array<long>")


def overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (pivot, id) with ``common`` and both sizes: overlaps counted by fragment, then summed."""
    cuts = F.array(*[F.lit(k) for k in range(FRAGMENTS)])

    def fragment(k):
        return F.filter("grams", lambda gram: F.pmod(F.shiftright(gram, 40), F.lit(FRAGMENTS)) == k)

    pieces = sets.select("id", F.posexplode(F.transform(cuts, fragment)).alias("fragment", "grams"))
    others = pieces.select(F.col("id").alias("pivot"), "fragment", F.col("grams").alias("pivot_grams"))
    return (
        pairs.join(pieces, "id")
        .join(others, ["pivot", "fragment"])
        .groupBy("pivot", "id")
        .agg(
            F.sum(F.size(F.array_intersect("grams", "pivot_grams"))).alias("common"),
            F.sum(F.size("grams")).alias("size"),
            F.sum(F.size("pivot_grams")).alias("pivot_size"),
        )
    )


def link_block(rows: pa.Table, percent: int) -> pa.Table:
    """a, b: each document of a block of sets with the smallest it reaches. Pairs known to be connected are left out."""
    rows = rows.sort_by("id")
    ids, settled, half = (rows[name].to_numpy() for name in ("id", "settled", "half"))
    lists = rows["grams"].combine_chunks()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    _, gram, count = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(len(ids)), sizes), np.zeros((len(ids), len(ids)), np.float32)
    shared = count[gram] > 1
    number = (np.cumsum(count > 1) - 1)[gram[shared]]
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[shared][order]
    for first in range(0, int(number[-1]) + 1 if len(number) else 0, COLUMNS):
        a, b = np.searchsorted(number, [first, first + COLUMNS])
        fragment = np.zeros((len(ids), COLUMNS), np.float32)
        fragment[owner[a:b], number[a:b] - first] = 1
        common += fragment @ fragment.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    linked &= ~(settled[:, None] & settled[None, :])
    if half.any():
        linked &= half[:, None] != half[None, :]
    np.fill_diagonal(linked, False)
    return pa.table({"a": ids, "b": ids[smallest_in_block(linked)]})


def links_around_pivots(compared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among documents around a pivot with which not all of them link."""
    counts = compared.groupBy("pivot").agg(F.count("*").alias("n"), F.min("linked").alias("all_linked"))
    counts = counts.where("n > 1 and not all_linked").select("pivot", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    groups = (
        compared.join(counts, "pivot")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
        .select("pivot", "id", "first", "second", F.col("linked").alias("settled"), (F.col("block") > F.col("first")).alias("half"))
        .join(sets, "id")
    )
    found = groups.groupBy("pivot", "first", "second").applyInArrow(lambda rows: link_block(rows, percent), "a long, b long")
    return found.where("a <> b")


def shingle_components(docs: DataFrame, length: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest id reachable by links, its own included)."""
    spark = docs.sparkSession
    summaries = saved(spark, summarize(docs, length, percent), "shingle-summaries")
    same = ["size", "sum", "xor"]
    firsts = summaries.where("size > 0").groupBy(same).agg(F.min("doc_id").alias("id"))
    firsts = saved(spark, firsts, "shingle-classes")
    members = summaries.select(F.col("doc_id").alias("id"), *same, "grams").join(firsts, ["id", *same])
    pairs = saved(spark, pivot_pairs(members.dropDuplicates(["id"]), percent), "shingle-pairs")
    ids = pairs.select("id").union(pairs.select("pivot")).distinct().withColumnRenamed("id", "doc_id")
    ids = broadcast_if_small(saved(spark, ids, "shingle-documents"))
    sets = saved(spark, shingle_sets(docs.join(ids, "doc_id", "left_semi"), length).dropDuplicates(["id"]), "shingle-sets")
    union = F.col("size") + F.col("pivot_size") - F.col("common")
    compared = overlaps(pairs, sets).select("pivot", "id", (100 * F.col("common") >= percent * union).alias("linked"))
    compared = saved(spark, compared, "shingle-links")
    near = compared.where("linked").select(F.col("pivot").alias("a"), F.col("id").alias("b"))
    components = connected_components(near.union(links_around_pivots(compared, sets, percent)))
    of_class = firsts.join(components, "id", "left").select(*same, F.coalesce("component_id", "id").alias("component_id"))
    return summaries.join(of_class, same, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of near duplicates.

    Of rows that repeat an id and text, one stays. Documents without an id all stay.
    """
    found = shingle_components(docs.where("doc_id is not null"), length, percent)
    kept = found.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows"))
    kept = saved(docs.sparkSession, kept, "kept-documents")
    single = docs.join(kept.where("rows = 1").select("doc_id"), "doc_id", "left_semi")
    repeated = docs.join(kept.where("rows > 1").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return reduce(DataFrame.union, [rows.select(columns) for rows in (single, repeated, docs.where("doc_id is null"))])
