"""Importance resampling against a plain count of n-grams."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from complaintlens.llm import importance

#: Invented texts: separators of all kinds, capitals beyond ASCII, long runs.
TEXTS = [
    None, "", "... --", "The cat", "the CAT sat. The cat sat!", "Éa é_b 12-34", "日本語 text", "a\x00b\tc\x0bd",
    *[f"common words about market number {i} and the people of town {i % 7} " * (1 + i % 4) for i in range(60)],
    "same words for a draw between equal texts " * 5, "same words for a draw between equal texts " * 5,
]
TARGET = ["the people of the market", None, "Market people, people"]


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(rows):
    own = [(i, *features(text)) for i, text in rows]
    s, t = Counter(b for _, _, f in own for b in f), Counter(b for text in TARGET for b in features(text)[1])
    all_s, all_t = s.total(), t.total()

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))

    out = {}
    for i, n, found in own:
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    order = sorted((-out[i][2], i) for i, n, _ in own if n >= 20)
    for rank, (_, i) in enumerate(order[: 25 * len(order) // 100], 1):
        out[i][3] = rank
    return out


def test_scores_and_ranks_match_a_plain_count(spark):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, score string")
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in importance.resample(docs, target).collect()}
    assert got == expected(rows)
    drawn = importance.resampled_documents(docs, target)
    assert {r.doc_id for r in drawn.collect()} == {i for i, row in got.items() if row[3]} and drawn.columns == docs.columns


def test_longer_runs_chain_the_checksum():
    n, hashes = importance.feature_hashes(b"One two three", 3)
    assert (n, hashes) == (3, [crc32(f) for f in (b"one", b"two", b"three", b"one two", b"two three", b"one two three")])


def test_odd_rows(spark):
    text = "words " * 30
    rows = [(None, text), (1, text), (1, text), (2, text), (3, text), (4, text), (5, text), (6, text), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    none = spark.createDataFrame([], "text string")
    got = importance.resample(docs, none).collect()
    assert len(got) == len(rows)
    assert sorted(r["rank"] for r in got if r["rank"]) == [1]  # a quarter of seven
    assert [(r.score, r["rank"]) for r in got if r.doc_id is None] == [(None, None)]
    assert importance.resample(docs.limit(0), none).count() == 0
