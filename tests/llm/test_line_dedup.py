"""Line deduplication against plain edit distances over all pairs of lines."""

import random

import pytest
from test_embeddings import smallest_reachable

from complaintlens.llm import line_dedup


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(draw, line, edits):
    line = list(line)
    for _ in range(edits):
        at = draw.randrange(len(line) + 1)
        line[at : at + draw.randint(0, 1)] = draw.choice(["", "é", "x", "\U0001f600"])
    return "".join(line)


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_distance_and_keys(edits):
    draw = random.Random(edits)
    close = 0
    for _ in range(1500):
        a = "".join(draw.choices("ab", k=draw.randint(0, 14)))
        b = edited(draw, a, draw.randint(0, 5))
        near = distance(a, b) <= edits
        assert line_dedup.within_edits(line_dedup.encoded_units(a), line_dedup.encoded_units(b), edits) == near, (a, b)
        if near:
            close += 1
            assert set(line_dedup.join_keys(a, edits)) & set(line_dedup.join_keys(b, edits)), (a, b)
    assert close > 100


@pytest.mark.parametrize("seed, block", [(1, 512), (2, 8)])
def test_lines_against_all_pairs(spark, monkeypatch, seed, block):
    monkeypatch.setattr(line_dedup, "BLOCK", block)
    draw = random.Random(seed)
    pool = ["".join(draw.choices("abcdefgh ", k=draw.randint(19, 45))) for _ in range(40)]
    pool += [edited(draw, draw.choice(pool[:12]), draw.randint(1, 4)) for _ in range(120)]
    rows = [(i, "\n".join(draw.choices(pool + ["", "}", "short"], k=draw.randint(0, 7)))) for i in range(90)]
    rows += [(200, None), (201, ""), (202, pool[0] * 2000), (203, "\n\n")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, line string")
    got = {r.doc_id: r for r in line_dedup.deduplicate_lines(docs).collect()}

    lines = sorted({line for _, t in rows for line in (t or "").split("\n") if any(map(str.isalnum, line)) and len(line) < 1000})
    long = [line for line in lines if len(line) >= 20]
    links = [(a, b) for k, a in enumerate(long) for b in long[:k] if abs(len(a) - len(b)) < 3 and distance(a, b) <= 2]
    group, seen = smallest_reachable(lines, links), set()
    assert len(links) > 50
    for i, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            if line not in group or group[line] not in seen:
                kept.append(line)
            if line in group:
                seen.add(group[line])
        assert got[i].text == (None if text is None else "\n".join(kept))
        assert got[i].n_dropped == len((text or "").split("\n")) - len(kept)
        assert got[i].line == "clash"


def test_long_lines_are_compared_word_by_word(spark):
    draw = random.Random(4)
    common = [f"word{k}" for k in range(200)]
    lines, rows = [draw.choices(common, k=draw.randint(18, 75)) for _ in range(30)], []
    for line in list(lines):
        other = list(line)
        for _ in range(draw.randint(1, 4)):
            at = draw.randrange(len(other))
            other[at : at + draw.randint(0, 1)] = draw.choice([[], ["changed"]])
        lines.append(other if len(other) >= 18 else line)
    for a, b in zip(lines[:30], lines[30:]):
        near = distance(a, b) <= 2
        one, two = " ".join(a), " ".join(b)
        assert bool(set(line_dedup.join_keys(one)) & set(line_dedup.join_keys(two))) >= near
        assert line_dedup.within_edits(line_dedup.encoded_units(one), line_dedup.encoded_units(two)) == near
        rows.append((len(rows), one))
        rows.append((len(rows), two))
    got = {r.doc_id: r.n_dropped for r in line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: int(i % 2 and distance(rows[i - 1][1].split(), rows[i][1].split()) <= 2) for i in got}
    assert sum(got.values()) > 10


def test_clashing_names_and_missing_ids(spark):
    rows = [(1, "A line that stands in two documents", 5), (None, "A line that stands in two documents", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped int")
    got = {r.doc_id: (r.text, r.dropped) for r in line_dedup.deduplicate_lines(docs).collect()}
    assert got[None] == (rows[1][1], 6) and got[1][1] == 5


def test_short_lines(spark):
    rows = [(1, "你好，世界。\n}\n\nyes"), (2, "}\n你好，世界。\n\nyet\n---"), (3, "yes\n---")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_dropped) for r in line_dedup.deduplicate_lines(docs).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("}\n\nyet\n---", 1), 3: ("---", 1)}


def test_no_documents(spark):
    assert line_dedup.deduplicate_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
