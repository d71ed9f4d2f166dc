"""Alignment of two tokenizers against shared ends found one by one."""

import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from complaintlens.llm import alignment
from complaintlens.llm.text import vocabulary_file

#: Invented for the tests: odd white space, special strings, several scripts, the sign that stands for a space.
PARTS = ["word", " the", "  ", "\n", " \n ", "\t", "don't", "1234", "<|endoftext|>", "<s>", "é", "日本語", "\U0001f600", "\xa0", "x" * 50, "internationalization", " Zusammenhang", "\x00"]
TEXTS = [None, "", " ", "a", " a", "  a", "a ", "a ▁ b", "plain words " * 3000] + [
    "".join(random.Random(seed).choices(PARTS, k=seed % 40 + 1)) for seed in range(200)
]


@pytest.fixture(scope="module")
def files():
    return vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model")


def plain_groups(first, second, text):
    """Groups (lists of ids on both sides) by walking over all bytes."""
    whole = f" {text}"
    sides = []
    for side in (first, second):
        (ids,) = side.encode([whole])
        if not text or b"".join(side.tokens[i] for i in ids) != whole.encode():
            return []
        ends, at = {}, 0
        for number, i in enumerate(ids, 1):
            at += len(side.tokens[i])
            ends[at] = number
        sides.append((ids, ends))
    (a, ends_a), (b, ends_b) = sides
    groups, i0, j0 = [], 0, 0
    for end in sorted(ends_a.keys() & ends_b.keys()):
        groups.append((a[i0 : ends_a[end]], b[j0 : ends_b[end]]))
        i0, j0 = ends_a[end], ends_b[end]
    return groups


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_shared_cuts_are_all_common_ends(a, b):
    a, b = sorted(a | {61}), sorted(b | {61})
    common = sorted(set(a) & set(b))
    assert alignment.shared_cuts(a, b) == [(a.index(end) + 1, b.index(end) + 1) for end in common]


def test_statistics_match_a_plain_alignment(spark, files):
    first, second = alignment.ByteLevelTokenizer(files[0]), alignment.PieceTokenizer(files[1])
    groups = [plain_groups(first, second, text) for text in TEXTS]
    counts = Counter((a[-1], b[-1]) for row in groups for a, b in row)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    got = {r.doc_id: r for r in alignment.alignment_statistics(docs, *files).collect()}
    assert len(got) == len(TEXTS)
    for i, row in enumerate(groups):
        links = [(a[-1], b[-1]) for a, b in row]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in row)
        assert got[i].groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if row else "")
        assert (got[i].n_a, got[i].n_b) == (sum(len(a) for a, _ in row), sum(len(b) for _, b in row))
        assert got[i].n_groups == got[i].n_links == len(row)
        assert got[i].n_best == sum(counts[link] == most[link[1]] for link in links)
        assert got[i].count_sum == sum(counts[link] for link in links)


def test_little_is_held_at_once(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 50)
    aligner = alignment.Aligner(alignment.ByteLevelTokenizer(files[0]), alignment.PieceTokenizer(files[1]))
    for start in range(0, 400, 40):
        aligner.align([" ".join(f"w{i}" for i in range(start, start + 40))])
        assert len(aligner.known) <= 50
    batch = alignment.pa.record_batch({"n": list(range(1_200))})
    cut = list(alignment.few_rows(iter([batch])))
    assert max(part.num_rows for part in cut) == alignment.ROWS_AT_ONCE
    assert [n for part in cut for n in part["n"].to_pylist()] == list(range(1_200))


def test_words_that_recur_are_learned_once(files, monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 50)
    aligner, learned = alignment.Aligner(*alignment.tokenizers_for(*files)), []
    learn = aligner.learn
    monkeypatch.setattr(aligner, "learn", lambda new: (learned.extend(new), learn(new)))
    for start in range(0, 400, 40):
        aligner.align([" ".join(["the", *(f"w{i}" for i in range(start, start + 40))])])
    assert learned.count("the") == 1 and len(learned) == 401


def test_no_documents_give_no_rows(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment_statistics(docs, *files).count() == 0


def test_pieces_align_alike_by_merges_alone(files, monkeypatch):
    pair = alignment.tokenizers_for(*files)
    assert alignment.tokenizers_for(*files) is pair  # made once per process, not once per task
    draw = random.Random(3)
    parts = ["the", "ing", "é", "Ж", "12", ",", ".", "'s", " ", " ", "\n", "的", "<|endoftext|>", "Bar"]
    texts = ["".join(draw.choices(parts, k=20)) for _ in range(500)]
    assert pair[0].plain.usable
    found = alignment.Aligner(*pair).align(texts)
    monkeypatch.setattr(pair[0].plain, "usable", False)
    assert alignment.Aligner(*pair).align(texts) == found
