"""Mixing, language identification and quality rules on small made-up tables."""

import random
import re
from collections import Counter, defaultdict

import pytest

from complaintlens.llm import mixing
from complaintlens.llm.language import language_predictions
from complaintlens.llm.quality_rules import fences, quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def expected_targets(sizes):
    """Plain sharing by weight: what exceeds a source's limit is shared again among the others."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while left > 1e-6 and open_:
        total = sum(weight[s] for s in open_)
        share = {s: left * weight[s] / total for s in open_}
        left = 0
        for s in share:
            target[s] += share[s]
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                open_.discard(s)
    return target


@pytest.mark.parametrize("block", [7, 64, 8192])
def test_mix_meets_its_targets(spark, block):
    draw = random.Random(block)
    sources = ["a"] * 60 + ["b"] * 20 + ["c", "d", None, "", "é"] * 4
    rows = [(i, " ".join("w" * draw.randint(0, 90)), None, s, 0) for i, s in enumerate(sources)]
    rows += [(1000, None, None, "a", 0), (1001, "\x1c \x85x", None, "only", 0), (1002, "", None, "empty", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in mixing.mix_sources(docs, block).collect()}
    size = {i: len(WORD.findall(text or "")) for i, text, *_ in rows}
    by_source = Counter()
    for i, _, _, source, _ in rows:
        by_source[source] += size[i]
    targets, taken = expected_targets(by_source), Counter()
    assert got.keys() == size.keys()
    for i, _, _, source, _ in rows:
        row = got[i]
        assert (row["size"], row.source_size) == (size[i], by_source[source])
        assert row.target == pytest.approx(targets[source])
        assert 0 <= row.taken <= 2 * size[i]
        taken[source] += row.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    assert mixing.mix_sources(docs, block).exceptAll(docs.sparkSession.createDataFrame(list(got.values()))).count() == 0


def test_any_run_of_slots_holds_the_shares(spark):
    targets = spark.createDataFrame([(0, 5000.0), (1, 2000.0), (2, 1000.0)], "source_no int, target double")
    slots = sorted(mixing.schedule(targets, 10).collect())
    assert sorted((s.source_no, s.block) for s in slots) == [(k, b) for k, n in ((0, 500), (1, 200), (2, 100)) for b in range(n)]
    for at in range(0, 700, 50):
        run = Counter(s.source_no for s in slots[at : at + 80])
        assert abs(run[0] - 50) <= 6 and abs(run[1] - 20) <= 6


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert mixing.mix_sources(docs).count() == 0
    assert language_predictions(docs).count() == 0
    assert quality_verdicts(docs).count() == 0


def test_mixed_documents_repeat_heavy_sources(spark):
    rows = [(i, "some words here", "en", "heavy" if i < 10 else "light", 15) for i in range(20)]
    heavy = [(i, *r[1:3], "a" if i < 10 else "b", 15) for i, r in enumerate(rows)]
    mixed = mixing.mixed_documents(spark.createDataFrame(heavy, DOCS))
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    count = Counter(r.source for r in mixed.collect())
    assert count["a"] == 20 and 9 <= count["b"] <= 11


def test_languages_are_told_apart(spark):
    # Invented sentences from a few common words of each language.
    common = {
        "en": "the of and to in is that it was for with they have this from which",
        "de": "der die und das nicht ist ein eine mit auf für auch sich werden über",
        "fr": "le la les des est une dans que pour pas vous avec sur être cette",
    }
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(common[k].split(), k=30)), k, "s", 0) for i in range(240) for k in [list(common)[i % 3]]]
    odd = [(1000, None, "en", "s", 0), (1001, "", "fr", None, 0), (1002, "123 --- 456 \U0001f600", "de", "s", 0), (1003, "the " * 400_000, None, "s", 0)]
    got = {r.doc_id: r for r in language_predictions(spark.createDataFrame(rows + odd, DOCS)).collect()}
    held = [(got[i].lang_pred, k) for i, _, k, *_ in rows if got[i].held_out]
    assert len(held) > 30 and all(a == b for a, b in held)
    assert [got[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in got.values())


def brute_counts(text):
    words = WORD.findall(text or "")
    windows = defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i : i + 3])].append(i)
    repeated = {j for places in windows.values() if len(places) > 1 for i in places for j in (i, i + 1, i + 2)}
    seen, duplicates = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            duplicates += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), duplicates, len(repeated))


def test_quality_counts_and_adaptive_thresholds(spark):
    draw = random.Random(2)
    odd = [None, "", " \n\t ", "a b c a b c", "x " * 200, "a\n\na\n \n \na \n a", "# $ |\x1c<\x85>", "\U0001f600 é\x0bé\x0c é\r\n" * 3, "a a a a b a a a"]
    text = lambda mark="": " ".join(f"{draw.randint(0, 10**6):06x}{mark}" for _ in range(120))
    rows = [(i, t, None, None, 0) for i, t in enumerate(odd)]
    rows += [(100 + i, text(), "en", "plain", 0) for i in range(300)]
    rows += [(500 + i, text("|" if i % 2 else "||"), "en", "tables", 0) for i in range(300)]
    rows += [(900, text("|"), "en", "plain", 0), (901, text("|"), "en", "tables", 0), (902, text("|||||||"), "en", "tables", 0)]
    rows += [(950 + i, "".join(draw.choices("ab \n", k=400)), "de", "noise", 0) for i in range(20)]
    got = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, DOCS)).collect()}
    for i, t, *_ in rows:
        n, chars, symbols, lines, repeated = brute_counts(t)
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (n, chars, symbols, lines, repeated), t
        assert row.base_failed == (n < 50 or 100 * repeated > 50 * n)
        assert not (row.kept and row.base_failed)
    assert all(got[i].kept for i in [*range(100, 400), *range(500, 800), 901])
    assert not got[900].kept and not got[902].kept


def test_thresholds_move_little_with_one_document_more(spark):
    # Made-up sketches: a small source with ever longer words beside a large one of the same language.
    def limits(n):
        rows = [("en", "small", "word_length", 90 + i % 9, 1) for i in range(n)] + [("en", "large", "word_length", 70 + i, 100) for i in range(9)]
        found = fences(spark.createDataFrame(rows, "lang string, source string, measure string, bin long, n long"))
        return found.where("source = 'small'").select("fence.word_length.*").first()

    before, after, few, many = limits(199), limits(200), limits(1), limits(20_000)
    assert all(abs(a / b - 1) < 0.01 for a, b in zip(before, after))
    assert few.high < before.high < many.high
    # Quartiles of bins 90 to 98: 92 and 96, all but undisturbed by the large source.
    assert many.high == pytest.approx(1.02**96.5 + 3 * (1.02**96.5 - 1.02**92.5), rel=0.02)


def test_mixed_documents_follow_the_schedule(spark):
    # Made-up texts of three sources, with a missing id, an id in two sources and columns whose names clash.
    rows = [(i, f"{'word ' * 50}{i}", "abc"[i % 3], i, i) for i in range(600)]
    rows += [(None, "no id here", "a", 0, 0), (3, "the same id elsewhere", "b", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, slot int")
    sizes = {(r.doc_id, r.source): (r.size, r.taken) for r in mixing.mix_sources(docs, 64).collect()}
    assert len(sizes) == len(rows) and all(taken <= 2 * size for size, taken in sizes.values())
    assert sizes[3, "a"][0] == 51 and sizes[3, "b"][0] == 4
    assert sum(taken for _, taken in sizes.values()) == pytest.approx(1.5 * sum(size for size, _ in sizes.values()), rel=0.01)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    got = [r.source for r in mixed.collect()]
    assert len(got) == sum(round(taken / size) for size, taken in ((r.size, r.taken) for r in mixing.mix_sources(docs).collect()))
