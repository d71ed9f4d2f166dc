"""Removing lines that stand elsewhere in the corpus, word for word or with a few edits.

Equal lines meet by their hash. Lines up to ``EDITS`` edits apart meet by a segment join: a
line is cut into ``EDITS`` + 1 segments, and one of them must stand unchanged in any line
that is so close, near its old place. Each line therefore lists its segments under its own
length, and the substrings that could be segments of a line as long or a little shorter.
An edit inserts, deletes or replaces a character; in lines of ``LONG`` words or more, a whole word. What
is allowed so grows with the line: a passage with a word or two replaced is still found.

Lines that share such a key are compared around a pivot, the most frequent of them: first
each with the pivot, then those that are farther from it with all others around it, in
blocks of at most ``BLOCK`` lines. The edit distance is checked within a band of diagonals,
each held as one integer whose bits mark the places where the two lines differ.

Of each group of lines connected in this way, the first in the order of document and
position stays. Lines without a letter or digit (blank ones, brackets, rules) are structure
rather than content and always stay. Lines shorter than ``LEAST_CHARS`` go only if they are
equal, since a few edits make another line of them.

Defined results: a null text stays null; rows that repeat an id are treated as one document,
so that each keeps the same lines. A document without an id keeps all its lines. Lines are told
apart by 64-bit hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from complaintlens.llm.components import connected_components, smallest_in_block
from complaintlens.llm.text import broadcast_if_small, saved, unused

EDITS = 2
LEAST_CHARS = 20
#: Words from which on a line is compared word by word.
LONG = 18
CONTENT = re.compile(r"[^\W_]")
BLOCK = 512
#: Classes of units whose counts are compared before the lines themselves.
UNIT_CLASSES = 32


def signed(number: int) -> int:
    """A 64-bit hash as Spark's long."""
    return number - (1 << 64) if number >> 63 else number


def line_hash(line: str) -> int:
    return signed(xxh3_64_intdigest(line.encode("utf-8", "surrogatepass")))


def segments(length: int, edits: int = EDITS) -> list[tuple[int, int]]:
    """Start and end of the segments of a line of the given length, the longer ones last."""
    short, longer = divmod(length, edits + 1)
    sizes = [short + (k > edits - longer) for k in range(edits + 1)]
    return [(sum(sizes[:k]), sum(sizes[: k + 1])) for k in range(edits + 1)]


def units(line: str) -> str | list[str]:
    """What edits of a line insert, delete and replace: its words if it is long, else its characters."""
    words = line.split()
    return words if len(words) >= LONG else line


def join_keys(line: str, edits: int = EDITS) -> list[int]:
    """Hashes of the line's own segments and of what may be segments of lines up to ``edits`` shorter."""
    parts, keys = units(line), set()
    size, by_word = len(parts), isinstance(parts, list)
    for shorter in range(min(edits, size) + 1):
        for k, (start, end) in enumerate(segments(size - shorter, edits)):
            # With k edits before the segment at most, or edits - k after it, it has moved no farther.
            first = max(0, start - k, start + shorter - (edits - k))
            last = min(size - (end - start), start + k, start + shorter + (edits - k))
            seed = 2 * ((size - shorter) * (edits + 1) + k) + by_word
            for at in range(first, last + 1):
                part = parts[at : at + end - start]
                text = " ".join(part) if by_word else part
                keys.add(signed(xxh3_64_intdigest(text.encode("utf-8", "surrogatepass"), seed)))
    return sorted(keys)


def within_edits(a: np.ndarray, b: np.ndarray, edits: int = EDITS) -> bool:
    """Whether two lines (arrays of their units) are at most ``edits`` insertions, deletions and replacements apart."""
    goal = len(b) - len(a)
    if abs(goal) > edits:
        return False
    differ, ends = {}, {}
    for d in range(-edits, edits + 1):  # diagonal d pairs a[i] with b[i + d]
        first, end = max(0, -d), min(len(a), len(b) - d)
        unequal = a[first:end] != b[first + d : end + d] if end > first else np.empty(0, bool)
        bits = int.from_bytes(np.packbits(unequal, bitorder="little").tobytes(), "little") << first
        ends[d] = end
        differ[d] = bits | 1 << max(end, 0)
    reached = {0: 0}
    for used in range(edits + 1):
        for d, i in reached.items():  # slide to the next difference
            rest = differ[d] >> i
            reached[d] = i + (rest & -rest).bit_length() - 1 if rest else i
        if reached.get(goal, -1) >= len(a):
            return True
        if used == edits:
            return False
        steps: dict[int, int] = {}
        for d, i in reached.items():
            for to, at in ((d, i + 1), (d + 1, i), (d - 1, i + 1)):
                if -edits <= to <= edits and -to <= at <= ends[to]:
                    steps[to] = max(at, steps.get(to, -1))
        reached = steps
    return False


def encoded_units(line: str) -> np.ndarray:
    """The units of a line as numbers. Lines that share a key have units of the same kind."""
    parts = units(line)
    if isinstance(parts, list):
        return np.array([crc32(word.encode("utf-8", "surrogatepass")) for word in parts], np.uint32)
    return np.frombuffer(parts.encode("utf-32-le", "surrogatepass"), "<u4")


def read_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line_no and line (hash) of each line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, numbers, hashes = [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                for number, line in enumerate((text.as_py() or "").split("\n")):
                    if CONTENT.search(line):
                        ids.append(doc_id)
                        numbers.append(number)
                        hashes.append(line_hash(line))
            yield pa.record_batch(
                {"doc_id": pa.array(ids, pa.int64()), "line_no": pa.array(numbers, pa.int32()), "line": pa.array(hashes, pa.int64())}
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, line_no int, line long")


def read_keys(docs: DataFrame, edits: int) -> DataFrame:
    """key, line: the keys of each different line of a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py() or "" for text in batch["text"])
            seen = {line for text in texts for line in text.split("\n") if len(line) >= LEAST_CHARS and CONTENT.search(line)}
            keys = [join_keys(line, edits) for line in seen]
            sizes = list(map(len, keys))
            yield pa.record_batch(
                {
                    "key": pa.array(np.fromiter((key for row in keys for key in row), np.int64, sum(sizes))),
                    "line": pa.array(np.repeat(np.array(list(map(line_hash, seen)), np.int64), sizes)),
                }
            )

    return docs.select("text").mapInArrow(run, "key long, line long")


def line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """line, chars: the text of each wanted line (line, doc_id), read from one document that has it."""
    ids = saved(docs.sparkSession, wanted.select("doc_id").distinct(), "line-documents")
    some = docs.join(broadcast_if_small(ids), "doc_id", "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = {line for text in batch["text"].to_pylist() for line in (text or "").split("\n") if len(line) >= LEAST_CHARS and CONTENT.search(line)}
            yield pa.record_batch({"line": pa.array(map(line_hash, lines), pa.int64()), "chars": pa.array(lines, pa.string())})

    lines = some.select("text").mapInArrow(run, "line long, chars string")
    return lines.join(wanted.select("line"), "line", "left_semi").dropDuplicates(["line"])


def compare_pairs(pairs: DataFrame, edits: int) -> DataFrame:
    """pivot, line, linked: whether the two lines (pivot_chars, chars) are close."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch["pivot_chars"].to_pylist(), batch["chars"].to_pylist())
            linked = [within_edits(encoded_units(a), encoded_units(b), edits) for a, b in both]
            yield pa.record_batch({"pivot": batch["pivot"], "line": batch["line"], "linked": pa.array(linked, pa.bool_())})

    return pairs.mapInArrow(run, "pivot long, line long, linked boolean")


def link_block(rows: pa.Table, edits: int) -> pa.Table:
    """a, b: each line of a block with the smallest it reaches. Pairs known to be connected are left out."""
    rows = rows.sort_by("line")
    ids, settled, half = (rows[name].to_numpy() for name in ("line", "settled", "half"))
    lines = [encoded_units(line) for line in rows["chars"].to_pylist()]
    # An edit changes the counts of units by two at most.
    counts = np.stack([np.bincount(line % UNIT_CLASSES, minlength=UNIT_CLASSES) for line in lines]).astype(np.int32)
    linked = np.zeros((len(ids), len(ids)), bool)
    for i in range(len(ids) - 1):
        possible = np.abs(counts[i + 1 :] - counts[i]).sum(axis=1) <= 2 * edits
        possible &= ~(settled[i + 1 :] & settled[i])
        if half.any():
            possible &= half[i + 1 :] != half[i]
        for j in np.flatnonzero(possible) + i + 1:
            linked[i, j] = linked[j, i] = within_edits(lines[i], lines[j], edits)
    return pa.table({"a": ids, "b": ids[smallest_in_block(linked)]})


def links_around_pivots(compared: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """Links (a, b) among lines around a pivot to which not all of them are close."""
    counts = compared.groupBy("pivot").agg(F.count("*").alias("n"), F.min("linked").alias("all_linked"))
    counts = counts.where("n > 1 and not all_linked").select("pivot", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    groups = (
        compared.join(counts, "pivot")
        .withColumn("block", F.pmod(F.xxhash64("line"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
        .select("pivot", "line", "first", "second", F.col("linked").alias("settled"), (F.col("block") > F.col("first")).alias("half"))
        .join(texts, "line")
    )
    found = groups.groupBy("pivot", "first", "second").applyInArrow(lambda rows: link_block(rows, edits), "a long, b long")
    return found.where("a <> b")


def near_lines(docs: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """id, component_id: the groups of different lines (hashes) that are connected by at most ``edits`` edits each."""
    spark = docs.sparkSession
    own = Window.partitionBy("key")  # one exchange of all keys; most lines share none
    keys = read_keys(docs, edits).withColumns({"low": F.min("line").over(own), "high": F.max("line").over(own)})
    copies = lines.groupBy("line").agg(F.count("*").alias("copies"))
    keys = saved(spark, keys.where("low <> high").select("key", "line").distinct().join(copies, "line"), "line-keys")
    pivots = keys.groupBy("key").agg(F.max_by("line", F.struct("copies", "line")).alias("pivot"))
    pairs = keys.join(pivots, "key").select("pivot", "line").distinct()
    pairs = saved(spark, pairs.where("pivot <> line"), "line-pairs")
    wanted = pairs.select("line").union(pairs.select("pivot")).distinct()
    places = lines.join(wanted, "line").groupBy("line").agg(F.min("doc_id").alias("doc_id"))
    texts = saved(spark, line_texts(docs, saved(spark, places, "line-places")), "line-texts")
    pivot_texts = texts.select(F.col("line").alias("pivot"), F.col("chars").alias("pivot_chars"))
    both = pairs.join(texts, "line").join(pivot_texts, "pivot")
    compared = saved(spark, compare_pairs(both, edits), "line-links")
    near = compared.where("linked").select(F.col("pivot").alias("a"), F.col("line").alias("b"))
    return connected_components(near.union(links_around_pivots(compared, texts, edits)))


def deduplicate_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """``docs`` without the repeated lines of their texts, and with ``n_dropped``, the number of lines taken out."""
    lines = saved(docs.sparkSession, read_lines(docs), "lines")
    groups = near_lines(docs, lines, edits).withColumnRenamed("id", "line")
    placed = lines.join(groups, "line", "left").select(
        F.coalesce("component_id", "line").alias("group"), F.struct("doc_id", "line_no").alias("place")
    )
    firsts = placed.groupBy("group").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first <> last")
    gone = unused("dropped", docs.columns)
    dropped = (
        placed.join(firsts, "group")
        .where("place <> first")
        .groupBy(F.col("place.doc_id").alias("doc_id"))
        .agg(F.collect_set("place.line_no").alias(gone))
    )
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_dropped")]
    rows = docs.join(dropped, "doc_id", "left").select(*others, "text", F.col(gone).alias("n_dropped"))
    schema = rows.withColumn("n_dropped", F.lit(0).cast("long")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *rest, texts, dropped = batch.columns
            out = []
            for text, numbers in zip(texts.to_pylist(), dropped.to_pylist()):
                if numbers:
                    gone = set(numbers)
                    text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
                out.append(text)
            counts = pa.array([len(numbers or ()) for numbers in dropped.to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*rest, pa.array(out, pa.string()), counts], names=schema.names)

    return rows.mapInArrow(run, schema)
