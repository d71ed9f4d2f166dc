"""Choosing documents that look like a target corpus, by importance resampling of hashed n-grams.

Texts are taken apart as bytes: a table of 256 bytes makes A-Z lower-case and every separator
a space, ``bytes.split`` gives the words, and the CRC-32 of a word is the seed from which that of
the longer n-gram goes on. The n-grams of a whole batch are counted in one ``Counter``; only
counts of hash buckets leave a task, and Spark adds them up.

A bucket's gain is the logarithm of how much more frequent it is in the target than in the
documents. A document weighs the mean gain of its n-grams. With Gumbel noise added, the
highest scores are a draw without replacement in proportion to the weights.

Scores are whole numbers within a fixed range, so the documents above a score are counted by
a small table, and documents are ranked only among those of equal score. The noise spreads
even documents of one text over thousands of scores.

Defined results: a null, empty or wordless text has no features, weighs 0 and is never drawn. A
document without an id gets no noise, hence no score, and is never drawn either. Rows that repeat
an id share their noise and are drawn one by one. With no target every bucket is as rare there.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.llm.text import saved

BUCKETS = 10_000
LONGEST = 2
SHARE = 25
LEAST_WORDS = 20
SEED = 7
#: Digits, small letters and all bytes of characters beyond ASCII stay; capitals become small, the rest a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)


def feature_hashes(text: bytes | None, longest: int = LONGEST) -> tuple[int, list[int]]:
    """The number of words of a text, and the CRC-32 of each run of 1 to ``longest`` words, joined by spaces."""
    words = (text or b"").translate(WORD_BYTES).split()
    hashes = runs = list(map(crc32, words))
    spaced = [b" " + word for word in words] if longest > 1 else []
    for n in range(1, longest):
        runs = list(map(crc32, spaced[n:], runs))
        hashes = hashes + runs
    return len(words), hashes


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            found: Counter[int] = Counter()
            for text in batch["text"]:
                found.update(feature_hashes(text.as_py(), longest)[1])
            hashes = np.fromiter(found.keys(), np.int64, len(found))
            np.add.at(totals, hashes % buckets, np.fromiter(found.values(), np.int64, len(found)))
        some = np.flatnonzero(totals)
        yield pa.record_batch({"bucket": some, "n": totals[some]})

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "bucket long, n long")
    rows = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # at most one row for each bucket
    totals = np.zeros(buckets, np.int64)
    totals[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return totals


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's smoothed frequency in the target over that in the source, floored."""
    size, below, above = len(source), float(source.sum()), float(target.sum())
    ratios = (target + 1.0) * (below + size) / ((source + 1.0) * (above + size))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()], np.int64)


def importance_scores(docs: DataFrame, target: DataFrame, longest: int = LONGEST, seed: int = SEED) -> DataFrame:
    """Per document: doc_id, n_words, n_features, weight and score (weight with noise)."""
    own = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(docs, longest), bucket_counts(target, longest)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = own.value
        for batch in batches:
            words, features, weights = [], [], []
            for text in batch["text"]:
                n, hashes = feature_hashes(text.as_py(), longest)
                words.append(n)
                features.append(len(hashes))
                total = int(gain[np.fromiter(hashes, np.int64, len(hashes)) % len(gain)].sum())
                weights.append(total // max(1, len(hashes)))
            columns = {"n_words": words, "n_features": features, "weight": weights}
            yield pa.record_batch({"doc_id": batch["doc_id"]} | {k: pa.array(v, pa.int64()) for k, v in columns.items()})

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    weighed = rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    return weighed.withColumn("score", F.col("weight") + noise)


def resample(docs: DataFrame, target: DataFrame, share: int = SHARE, least_words: int = LEAST_WORDS) -> DataFrame:
    """Per document: doc_id, n_features, weight, score and ``rank`` in the draw, null if it is not drawn.

    Of the documents with at least ``least_words`` words, ``share`` % are drawn; the smaller id goes first
    among equal scores. ``target`` (text) is the corpus to come close to.
    """
    scored = saved(docs.sparkSession, importance_scores(docs, target), "importance-scores")
    fit = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    # Scores lie within some 70,000 of 0, which bounds this table whatever the number of documents.
    counts = scored.where(fit).groupBy("score").agg(F.count("*").alias("n")).orderBy(F.desc("score")).toArrow()
    number = counts["n"].to_numpy()
    before = np.cumsum(number) - number
    wanted = share * int(number.sum()) // 100
    reached = pa.table({"score": counts["score"], "before": before}).filter(pa.array(before < wanted))
    places = F.broadcast(docs.sparkSession.createDataFrame(reached).select("score", "before"))
    order = Window.partitionBy("score", "fit").orderBy("doc_id", "weight", "n_features")
    rank = F.col("before") + F.row_number().over(order)
    return (
        scored.withColumn("fit", fit)
        .join(places, "score", "left")
        .withColumn("rank", F.when(F.col("fit"), rank))
        .select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= wanted, F.col("rank")).cast("long").alias("rank"))
    )


def resampled_documents(docs: DataFrame, target: DataFrame, share: int = SHARE) -> DataFrame:
    """The documents that are drawn, with all their columns."""
    drawn = resample(docs, target, share).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
