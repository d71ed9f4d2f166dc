"""A quality classifier learned from heuristics instead of labels.

Several simple labellers vote bad or nothing on each document. None is reliable, but
where they agree or differ shows how accurate each is: expectation-maximisation estimates
for both classes how often a labeller gives each vote, and with it the probability that a
document is good. The votes of a document are one of at most 3 ** labellers patterns, so
the whole corpus is summed up in that many counts.

These probabilities then train a linear scorer over hashed words and word shapes, which
also judges texts on which the labellers say little. It is fitted on ``SAMPLE`` documents
chosen by hash; votes and scores cover all documents.

Defined results: a text that is null or has no words has nothing good in it; its probability and
score are 0. A text of very few words is judged by its
votes alone, and the less, the fewer it has. With no documents there is nothing to score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlens.llm.text import saved

ABSTAIN, BAD, GOOD = 0, 1, 2
#: Documents that the linear scorer is fitted on, at most about.
SAMPLE = 8_000
#: Hashed words and shapes.
FEATURES = 1 << 18
ROUNDS = 60
REMEMBERED = 300_000
NOT_SYMBOLS = bytes(set(range(256)) - set(b"#*$%&|<>"))
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
#: Makes every end of a sentence a full stop and all white space a space.
ENDS = bytes.maketrans(b"!?\t\n\v\f\r", b"..     ")
#: Makes every digit 0, every capital A and every other letter a.
KINDS = bytes(48 if b < 128 and chr(b).isdigit() else 65 if 65 <= b <= 90 else 97 if b >= 128 or chr(b).isalpha() else b for b in range(256))
RUN = re.compile(rb"([0Aa])\1+")
LABELLERS = 9
#: Fewer words than these are a fault, and too few to judge a text by.
LEAST_WORDS = 5
#: Stands for a word that repeats the one before it.
AGAIN = b" again"


def votes(text: str | None) -> list[int]:
    """What each labeller says of a text. Most look for one fault, and each fault has two that may notice it."""
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    if not n:
        return [ABSTAIN] * LABELLERS
    letters = len(data.translate(None, NOT_LETTERS)) / sum(map(len, words))
    marked = data.translate(ENDS)
    ends = (marked.count(b". ") + marked.endswith(b".")) / n
    lines = [line for line in data.split(b"\n") if line.strip()]
    long = n >= 30

    def fault(found: bool) -> int:
        return BAD if found else ABSTAIN

    return [
        fault(n < LEAST_WORDS),
        fault(len(data.translate(None, NOT_SYMBOLS)) > 0.1 * n),
        fault(letters < 0.9),
        fault(sum(map(bytes.isupper, words)) > 0.3 * n),
        fault(data.count(b"!!") > 0.05 * n),
        fault(long and len(set(words)) < 0.4 * n**0.85),
        fault(long and len(set(zip(words, words[1:]))) < 0.6 * n),
        fault(len(lines) > 3 and len(set(lines)) < 0.6 * len(lines)),
        fault(long and not 0.005 < ends < 0.4),
    ]


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of "good" for each pattern of votes, by expectation-maximisation.

    For each class it estimates how often a labeller gives each vote. At the start a
    document is taken as bad if any labeller votes so, which also fixes which class is which.
    """
    chance = np.where((patterns == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weights = np.stack([1 - chance, chance]) * counts
        logs = np.log(weights.sum(axis=1, keepdims=True) + 1) + np.zeros((2, len(patterns)))
        for column in patterns.T:
            given = np.stack([np.bincount(column, w, 3) + 0.1 for w in weights])
            logs += np.log(given / given.sum(axis=1, keepdims=True))[:, column]
        chance = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return chance


class Features(dict):
    """For each word, the hashed numbers of the word and of its shape, as one integer.

    Rare words come in endless variety, but have few patterns of capitals, digits and
    letters, so the shapes of these are remembered as well.
    """

    def __init__(self):
        self.shapes: dict[bytes, int] = {}

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        kinds = word.translate(KINDS)
        shape = self.shapes.get(kinds)
        if shape is None:
            if len(self.shapes) >= REMEMBERED:
                self.shapes.clear()
            shape = self.shapes[kinds] = crc32(RUN.sub(rb"\1", kinds), 1) % FEATURES
        number = self[word] = (crc32(word) % FEATURES) * FEATURES + shape
        return number

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().split()
        found = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        found[1:][found[1:] == found[:-1]] = self[AGAIN]
        return found


def fit(features: list[np.ndarray], targets: np.ndarray) -> np.ndarray:
    """Weights of a logistic scorer over the mean features of each document; the last is the intercept."""
    sizes = np.array([len(f) for f in features])
    flat = np.concatenate(features)
    both = np.concatenate([flat // FEATURES, flat % FEATURES])
    owner = np.tile(np.repeat(np.arange(len(sizes)), sizes), 2)
    weights, squares = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8)
    for _ in range(ROUNDS):
        score = np.bincount(owner, weights[both], len(sizes)) / sizes + weights[-1]
        error = 1 / (1 + np.exp(-score)) - targets
        step = np.append(np.bincount(both, (error / sizes)[owner], FEATURES), error.sum()) / len(sizes)
        squares += step**2  # steps adapt to each weight, so rare features learn as well
        weights -= 0.5 * step / np.sqrt(squares)
    return weights


def quality_scores(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Per document: doc_id, ``posterior`` by the votes, ``score`` by the text (both 0 to 1), and ``kept`` (score of 0.5 or more)."""
    spark = docs.sparkSession

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            patterns = [int("".join(map(str, votes(text.as_py()))), 3) for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "pattern": pa.array(patterns, pa.int32())})

    judged = saved(spark, docs.select("doc_id", "text").mapInArrow(judge, "doc_id long, pattern int"), "votes")
    found = judged.groupBy("pattern").count().orderBy("pattern").collect()
    patterns = np.array([[row.pattern // 3**k % 3 for k in range(LABELLERS)] for row in found], np.int64).reshape(-1, LABELLERS)
    counts = np.array([row["count"] for row in found], float)
    posterior = dict(zip([row.pattern for row in found], estimate(patterns, counts).tolist()))

    share = min(1.0, sample / max(1.0, counts.sum()))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    rows = chosen.select("text").mapInArrow(_features, "pattern int, features array<long>").toArrow()
    features = [np.asarray(f.values) for f in rows["features"] if len(f)]
    targets = np.array([posterior.get(p, 0.5) for p, f in zip(rows["pattern"].to_pylist(), rows["features"]) if len(f)])
    weights = fit(features, targets) if features else np.zeros(FEATURES + 1)
    sent = spark.sparkContext.broadcast((weights, posterior))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (weights, posterior), known = sent.value, Features()
        for batch in batches:
            by_votes, by_text = [], []
            for text in batch["text"].to_pylist():
                found = known.of(text)
                by_votes.append(posterior[int("".join(map(str, votes(text))), 3)] if len(found) else 0.0)
                if len(found) >= LEAST_WORDS:
                    logit = (weights[found // FEATURES].sum() + weights[found % FEATURES].sum()) / len(found) + weights[-1]
                    by_text.append(float(1 / (1 + np.exp(-logit))))
                else:
                    by_text.append(by_votes[-1] * len(found) / LEAST_WORDS)
            yield pa.record_batch({"doc_id": batch["doc_id"], "posterior": pa.array(by_votes, pa.float64()), "score": pa.array(by_text, pa.float64())})

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, posterior double, score double")
    return scored.withColumn("kept", F.col("score") >= 0.5)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = Features()
    for batch in batches:
        texts = batch["text"].to_pylist()
        patterns = [int("".join(map(str, votes(text))), 3) for text in texts]
        features = pa.array([known.of(text) for text in texts], pa.list_(pa.int64()))
        yield pa.record_batch({"pattern": pa.array(patterns, pa.int32()), "features": features})
