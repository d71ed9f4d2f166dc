"""The language model: exact base scores, proper probabilities, and better held-out scores than the base."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from complaintlens.llm import pitman_yor


def test_spelling_probabilities_sum_to_one():
    draw = np.random.default_rng(5)
    cell = np.unique(draw.integers(0, pitman_yor.CONTEXTS * 256, 5000))
    counts = draw.integers(1, 3000, len(cell))
    model = None
    for sweep in range(3):
        model = pitman_yor.spelling_model(cell, counts, model, sweep)
        assert np.allclose(model.sum(axis=1), 1, atol=1e-4) and model.min() > 0
    at = np.argmax(counts)
    assert model.ravel()[cell[at]] > 0.5


def test_cells_spell_words():
    found, starts = pitman_yor.cells([b"ab", b"", b"xyzw"])
    assert starts.tolist() == [0, 3, 4]
    assert (found % 256).astype(np.uint8).tobytes() == b"ab  xyzw "
    assert (found // 256).tolist()[:4] == [0, 1, 2 + 32 * 1, 0]
    assert found[-1] // 256 == ord("w") % 32 + 32 * (ord("z") % 32) + 1024 * (ord("y") % 32)


def test_seating():
    n = np.array([1, 2, 50, 10**6])
    keys = np.arange(4)
    few = pitman_yor.seat(n, np.full(4, 1e-9), 0.5, keys, 1)
    many = pitman_yor.seat(n, np.full(4, 1e9), 0.5, keys, 1)
    assert few.tolist() == [1, 1, 1, 1]
    assert (many >= 0.9 * n).all() and (many <= n).all()
    # Mean tables of 20 customers at strength 3 without discount: the sum of 3 / (3 + seated).
    alike = pitman_yor.seat(np.full(20_000, 12), np.full(20_000, 3.0), 0.0, np.arange(20_000), 2)
    assert alike.mean() == pytest.approx(sum(3 / (3 + k) for k in range(12)), rel=0.02)


@pytest.mark.parametrize("frequent", [100_000, 20])
def test_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(pitman_yor, "FREQUENT", frequent)
    draw = random.Random(6)
    parts = ["th", "er", "on", "an", "re", "he", "in", "ed"]
    common = ["".join(draw.choices(parts, k=2)) for _ in range(30)]
    word = lambda: draw.choice(common) if draw.random() < 0.6 else "".join(draw.choices(parts, k=draw.randint(1, 6)))
    texts = [" ".join(word() for _ in range(draw.randint(0, 80))) for _ in range(300)]
    texts += [None, "", "\n", "É é\x0bA\x1cb", "Th ER", "z" * 3000, "the " * 30_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = {r.doc_id: r for r in pitman_yor.held_out_scores(docs).collect()}

    rows = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    held = {i for i in rows if zlib.crc32(str(i).encode()) % 10 == 0}
    counts = Counter(w for i, row in rows.items() if i not in held for w in row)
    total, kinds = sum(counts.values()), len(counts)
    assert got.keys() == rows.keys()
    for i, row in rows.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in row)
        assert (got[i].held_out, got[i].n_tokens, got[i].train_tokens) == (i in held, len(row), total)
        assert got[i].n_known == sum(counts[w] > 0 for w in row)
        assert got[i].base_score == pytest.approx(base)
        assert got[i].score < 0
    assert sum(got[i].score for i in held) > sum(got[i].base_score for i in held) + 10


@pytest.mark.parametrize("frequent", [100_000, 4])
def test_order_of_words_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(pitman_yor, "FREQUENT", frequent)
    draw = random.Random(7)
    follows = {f"w{i}": [f"w{(7 * i + k) % 40}" for k in (1, 2)] for i in range(40)}

    def text():
        row = [draw.choice(list(follows))]
        while len(row) < 40:
            row.append(draw.choice(follows[row[-1]]))
        return row

    # Texts made up for this test; the last forty have the words of the forty before in another order.
    rows = [text() for _ in range(300)]
    held = [i for i in range(1000, 4000) if zlib.crc32(str(i).encode()) % 10 == 0][:80]
    learned = [i for i in range(1000) if zlib.crc32(str(i).encode()) % 10][:300]
    ordered = [text() for _ in range(40)]
    shuffled = [draw.sample(row, len(row)) for row in ordered]
    texts = [*zip(learned, rows), *zip(held, ordered + shuffled)]
    docs = spark.createDataFrame([(i, " ".join(row)) for i, row in texts], "doc_id long, text string")
    got = {r.doc_id: r for r in pitman_yor.held_out_scores(docs).collect()}
    for a, b in zip(held[:40], held[40:]):
        assert got[a].base_score == pytest.approx(got[b].base_score)
        assert got[a].score > got[b].score + 5


def test_chances_after_any_kind_of_word_sum_to_one(spark):
    docs = spark.createDataFrame([(t,) for t in ["a b a b a c", "b a b", "c a b a", "a b"] * 5 + ["d a"]], "text string")
    counts, pairs = pitman_yor.count_words(docs).cache(), pitman_yor.count_pairs(docs).cache()
    contexts = pitman_yor.Contexts(counts, pairs)
    tables = {(r.context, r.word): r.tables for r in contexts.seated.collect()}
    customers = {r.id: r for r in contexts.customers.collect()}
    model = pitman_yor.Model(contexts.customers.selectExpr("word", "customers as n"))
    known = model.word_chances().cache()
    # What a context's own tables add, and the chance to back off times that of all words.
    every = sum(r.chance for r in known.collect()) + model.unknown_chance(known)
    sums = {i: r.fresh / (pitman_yor.STRENGTH + r.n) * every for i, r in customers.items()}
    for r in pairs.collect():
        own = (r.n - contexts.discount * tables.get((r.context, r.word), 1)) / (pitman_yor.STRENGTH + customers[r.context].n)
        assert r.n > 0 and own > 0
        sums[r.context] += own
    assert len(sums) == 5 and list(sums.values()) == pytest.approx([1] * 5)  # after each of four words and an end


def test_every_preceding_word_is_a_context_of_its_own(spark):
    words = [f"w{i}" for i in range(100)]
    # Texts made up for this test: each word is followed by the same other one throughout.
    after = {word: f"x{word}" for word in words}
    learned = [i for i in range(2000) if zlib.crc32(str(i).encode()) % 10][:1000]
    held = [i for i in range(5000, 9000) if zlib.crc32(str(i).encode()) % 10 == 0][:200]
    right, wrong = [f"{a} {b}" for a, b in after.items()], [f"{a} {after[b]}" for a, b in zip(words, words[1:] + words[:1])]
    rows = [*zip(learned, right * 10), *zip(held, right + wrong)]
    got = {r.doc_id: r.score for r in pitman_yor.held_out_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    # No word takes over what follows another one: the least of all differences is large.
    assert min(got[a] - got[b] for a, b in zip(held[:100], held[100:])) > 2


def test_no_documents(spark):
    assert pitman_yor.held_out_scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0
