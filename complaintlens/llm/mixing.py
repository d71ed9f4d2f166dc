"""Mixing sources to target weights with a low-discrepancy schedule of equal-token blocks.

1. Every source's documents are put in a shuffled order (by a hash of their id) and seen as
   one line of words that starts again when it ends.
2. Each source gets a target number of words by its weight, at most ``MOST_EPOCHS`` times
   its own size; what that leaves over goes to the other sources by weight.
3. The mix is a row of slots of ``block_words`` words. Slot i lies at van der Corput's point
   i, which falls into one source's stretch of the cumulated weights. Any run of slots thus
   holds the sources close to their shares.
4. The r-th slot of a source takes the r-th block of its line.

No step brings a whole source into one task: running totals are built from totals of
hash ranges, and then within each range.

Defined results: a null text has no words and is never taken; a null source comes last; an
empty table gives an empty mix. Rows that repeat an id and source count as documents of their
own in the mix, and are reported together. A null id is an id like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.llm.text import saved, unused

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MOST_EPOCHS = 2
BLOCK_WORDS = 8192
#: Rows of a hash or slot range within which running totals are built, about.
RANGE_ROWS = 4096
POINT_BITS = 40
#: Cells of the unit interval by which points meet the stretches of the sources.
CELLS = 1024


def word_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and ``size``, the number of words of the text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array([len((text or "").encode().split()) for text in batch["text"].to_pylist()], pa.int64())
            yield pa.record_batch({"doc_id": batch["doc_id"], "source": batch["source"], "size": sizes})

    return docs.select("doc_id", "source", "text").mapInArrow(count, "doc_id long, source string, size long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: its number, size and target words (one row for each source)."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(weights, (F.col("source_no") % len(WEIGHTS) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * MOST_EPOCHS)
    )
    # Sources reach their limit in the order of limit / weight. The words a unit of weight
    # gets once all that reach it are set aside is the largest such value on the way.
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    left = F.sum("source_size").over(everywhere) * MIX_SHARE - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    return (
        totals.withColumn("level", left / F.sum("weight").over(later))
        .withColumn("level", F.max("level").over(everywhere))
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")))
        .select("source", "source_no", "source_size", "target")
    )


def with_running_total(df: DataFrame, group: str, part: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """``df`` with the total of ``value`` over earlier rows of ``group``; ``part`` cuts the order into ranges."""
    df = df.withColumn("_part", part).withColumn("_value", value)
    ranges = df.groupBy(group, "_part").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(group, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = F.coalesce(F.sum("_value").over(within), F.lit(0))
    return df.join(ranges, [group, "_part"]).withColumn(name, F.col("_before") + inner).drop("_part", "_value", "_before")


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """slot, source_no, block: which block of which source each slot of the mix takes."""
    spark = targets.sparkSession
    wanted = targets.select("source_no", F.ceil(F.col("target") / block_words).alias("blocks")).where("blocks > 0")
    total = wanted.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    running = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.sum("blocks").over(running)
    stretches = (
        wanted.select("source_no", "blocks", ((upto - F.col("blocks")) / total).alias("low"), (upto / total).alias("high"))
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    )
    # Van der Corput's points: the binary digits of the slot number, mirrored at the point.
    mirrored = F.conv(F.reverse(F.lpad(F.bin("slot"), POINT_BITS, "0")), 2, 10).cast("double")
    slots = (
        spark.range(total)
        .withColumnRenamed("id", "slot")
        .withColumn("point", mirrored / 2**POINT_BITS)
        .withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(stretches, "cell")
        .where("low <= point and point < high")
    )
    part = F.floor(F.col("slot") / RANGE_ROWS)
    ranked = with_running_total(slots, "source_no", part, ["slot"], F.lit(1), "block").where("block < blocks")
    # The points miss a share by a few slots at most; the blocks left over close the mix.
    served = ranked.groupBy("source_no").agg(F.count("*").alias("served"))
    rest = (
        wanted.join(served, "source_no", "left")
        .withColumn("served", F.coalesce("served", F.lit(0)))
        .where("served < blocks")
        .select(
            (F.lit(total) + F.col("source_no")).alias("slot"),
            "source_no",
            F.explode(F.sequence("served", F.col("blocks") - 1)).alias("block"),
        )
    )
    return ranked.select("slot", "source_no", "block").unionByName(rest)


def mixed_stretches(sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: slot, doc_id, source_no, first_word and words, the stretch of the document that the slot takes."""
    placed = sizes.where("size > 0").join(targets, sizes["source"].eqNullSafe(targets["source"]))
    placed = placed.select("doc_id", "size", "source_no", "source_size", "target", F.xxhash64("doc_id").alias("order"))
    parts = sizes.count() // RANGE_ROWS + 1
    line = with_running_total(
        placed, "source_no", F.floor((F.col("order") / 2.0**64 + 0.5) * parts), ["order", "doc_id", "size"], F.col("size"), "start"
    )
    epochs = F.explode(F.sequence(F.lit(0), F.lit(MOST_EPOCHS - 1)))
    line = (
        line.withColumn("epoch", epochs)
        .withColumn("start", F.col("start") + F.col("epoch") * F.col("source_size"))
        .withColumn("end", F.least(F.col("start") + F.col("size"), F.round("target").cast("long")))
        .where("start < end")
        .withColumn(
            "block",
            F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))),
        )
    )
    first = F.greatest("start", F.col("block") * block_words)
    last = F.least("end", (F.col("block") + 1) * block_words)
    return line.join(schedule(targets, block_words), ["source_no", "block"]).select(
        "slot", "doc_id", "source_no", (first - F.col("start")).alias("first_word"), (last - first).alias("words")
    )


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: doc_id, size, source_size, target (of its source), ``taken`` (the words the mix takes of it), its source, and the first and last slot that take it."""
    spark = docs.sparkSession
    sizes = saved(spark, word_sizes(docs), "mix-sizes")
    targets = saved(spark, source_targets(sizes), "mix-targets")
    slots = mixed_stretches(sizes, targets, block_words).groupBy(F.col("doc_id").alias("of_id"), F.col("source_no").alias("of_source"))
    taken = slots.agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot"))
    own = sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("source_no") == F.col("of_source"))
    return (
        own.join(F.broadcast(targets.withColumnRenamed("source", "name")), own["source"].eqNullSafe(F.col("name")))
        .join(taken, same, "left")
        .select(
            "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
            "source", "first_slot", "last_slot",
        )
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each as often as its words are taken, to the nearest whole document.

    They are in the order of the slots that take them, so that any stretch of the result holds the sources near their shares.
    """
    slot = unused("slot", docs.columns)
    copies = F.round(F.col("taken") / F.col("size"))
    slots = F.when(copies >= 2, F.array("first_slot", "last_slot")).when(copies >= 1, F.array("first_slot"))
    mix = mix_sources(docs).where("taken > 0").select(
        F.col("doc_id").alias("of_id"), F.col("source").alias("of_source"), F.explode(slots).alias("of_slot")
    )
    same = docs["doc_id"].eqNullSafe(mix["of_id"]) & docs["source"].eqNullSafe(mix["of_source"])
    taken = docs.join(mix, same).select(*[docs[f"`{c}`"] for c in docs.columns], mix["of_slot"].alias(slot))
    return taken.repartitionByRange(slot).sortWithinPartitions(slot, "doc_id").select(docs.columns)
