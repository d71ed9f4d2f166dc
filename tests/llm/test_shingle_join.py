"""The shingle join against a comparison of all pairs."""

import random
import re

import pytest
from test_embeddings import smallest_reachable

from complaintlens.llm import shingle_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_set(text, length):
    found = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(found[i : i + length]) for i in range(max(1, len(found) - length + 1))} if found else set()


def made_up_documents(seed):
    """Random texts with copies, edited copies, chains of edits and passages that many texts share."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = draw.choices(vocabulary, k=60)
    texts = []
    for _ in range(14):
        base = draw.choices(vocabulary, k=draw.choice([5, 30, 150]))
        for _ in range(draw.choice([1, 3, 12])):
            texts.append(list(base))
            if draw.random() < 0.5:
                base = list(base)
            for _ in range(draw.randint(0, 4)):
                base[draw.randrange(len(base))] = draw.choice(vocabulary)
    texts += [passage + draw.choices(vocabulary, k=draw.randint(1, 40)) for _ in range(40)]
    shared = draw.choices(vocabulary, k=120)
    for _ in range(40):  # copies of one text, most of them edited too much to link with it
        copy = list(shared)
        for at in draw.sample(range(120), draw.randint(0, 8)):
            copy[at] = draw.choice(vocabulary)
        texts.append(copy)
    odd = [None, "", " \n", "One", "one", "one two", "ONE\x0btwo", "a b c d", "A B C D", "É é", "é É", "a\x1cb", "a b c d e"]
    rows = [" ".join(t) for t in texts] + odd + ["long " * 50_000]
    draw.shuffle(rows)
    return [(i * 7 % 1009, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize("seed, block, length, percent", [(1, 512, 4, 85), (2, 8, 4, 85), (3, 512, 5, 80), (4, 16, 3, 60)])
def test_components_against_all_pairs(spark, monkeypatch, seed, block, length, percent):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    rows = made_up_documents(seed)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, size string")
    got = {r.doc_id: r for r in shingle_join.shingle_components(docs, length, percent).collect()}
    sets = {i: brute_set(t, length) for i, t in rows}
    ids = list(sets)
    links = [
        (a, b)
        for k, a in enumerate(ids)
        for b in ids[:k]
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    least = smallest_reachable(ids, links)
    assert len(links) > 50
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), least[i]) for i in ids}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text, "x"), (3, text + " more", "y"), (9, "else", None), (10, None, None), (9, "else", None), (9, "other", None), (None, text, None), (None, text, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string")
    kept = shingle_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, text), (0, text), (3, text + " more"), (9, "else"), (9, "other"), (10, "")]
    assert shingle_join.without_near_duplicates(docs.limit(0)).count() == 0
