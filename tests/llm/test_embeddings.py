"""Connected components and near-duplicate embeddings against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from complaintlens.llm import embedding_dedup
from complaintlens.llm.components import connected_components


def smallest_reachable(ids, links):
    """Plain search for the smallest id of each component."""
    near = {i: set() for i in ids}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    least = {}
    for start in sorted(near):
        todo = [start] if start not in least else []
        while todo:
            i = todo.pop()
            if i not in least:
                least[i] = start
                todo += near[i]
    return least


@pytest.mark.parametrize("shape", ["random", "chain", "star", "none"])
def test_components(spark, shape):
    draw = random.Random(3)
    ids = draw.sample(range(10_000), 150)
    links = {
        "random": [(draw.choice(ids), draw.choice(ids)) for _ in range(110)],
        "chain": list(zip(sorted(ids), sorted(ids)[1:])),
        "star": [(max(ids), i) for i in ids],
        "none": [],
    }[shape]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = [(a, b) for a, b in links if a != b]
    expected = smallest_reachable({i for pair in linked for i in pair}, linked)
    assert got == expected


@pytest.mark.parametrize("block", [8, 1024])
def test_vectors_against_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((12, 16))
    rows = []
    for i in range(300):
        vector = centres[i % 12] + draw.standard_normal(16) * draw.choice([0.05, 0.3, 0.4])
        rows.append((i * 3, [float(x) for x in vector.astype(np.float32)], int(i % 3) if i % 50 else None))
    rows += [(2000 + i, rows[1][1], 1) for i in range(20)]  # equal vectors
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1e-30] * 16, [1e30] * 16, [1.0] * 3]
    rows += [(3000 + i, vector, 1) for i, vector in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table).collect()}

    def unit(v):
        good = v and all(x is not None and np.isfinite(x) for x in v) and any(v)
        return np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) if good else None

    units = [(i, unit(v), label) for i, v, label in rows]
    links = [
        (a, b)
        for k, (a, u, x) in enumerate(units)
        for b, v, y in units[:k]
        if u is not None and v is not None and len(u) == len(v) and x is not None and x == y and u @ v >= 0.93
    ]
    least = smallest_reachable([i for i, *_ in rows], links)
    assert len(links) > 500 and len(got) == len(rows)
    for i, *_ in rows:
        assert got[i].n_links == sum(i in pair for pair in links)
        assert (got[i].component_id, got[i].kept) == (least[i], least[i] == i)


def test_no_vectors(spark):
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_recall_over_many_buckets_and_uneven_labels(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BUCKET", 8)
    draw = np.random.default_rng(5)
    vectors = np.repeat(draw.standard_normal((1000, 24)), 3, axis=0) + 0.26 * draw.standard_normal((3000, 24))
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors.astype(np.float32))]
    rows += [(10_000 + i, rows[i][1], 1 + i // 2) for i in range(200)]  # many labels of two vectors each
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    found = np.array([got[i] for i in range(3000)])
    assert links.sum() > 1000 and (found <= links).all() and found.sum() >= 0.995 * links.sum()
    for i in range(0, 200, 2):
        assert got[10_000 + i] == got[10_001 + i] == int(unit[i] @ unit[i + 1] >= 0.93)
    planes = [r[0] for r in spark.createDataFrame([(2,), (3000,), (10**9,)], "n long").select(embedding_dedup.planes_for(F.col("n"))).collect()]
    assert planes == [2, 9, 27]
