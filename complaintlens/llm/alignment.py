"""Aligning two tokenizers' tokens of the same text.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at the same byte,
the text is cut into groups: the tokens of one group cover the same bytes and none of its
inner ends is shared. The groups are found by divide and conquer: a shared end near the middle of a
stretch is located by bisection, and both halves are treated alike; a stretch without one is a group.

A shared end also links the two tokens that end there. How often an id of one vocabulary is linked
with one of the other over the whole corpus tells which tokens stand for each other. If two tokens
end together, the shorter one is a suffix of the longer one. Both vocabularies therefore bound the number of
pairs by the characters of their tokens (some 600,000 for vocabularies of 50,000 and 32,000),
whatever the size of the corpus, and the counts can be sent to every task.

New pieces of many texts are aligned as one long stretch and remembered, since spaces are shared ends.

Defined results: a text that is null or empty, or that one tokenizer doesn't render byte for
byte, has no tokens, groups or links. Rows that repeat an id are treated one by one.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlens.llm.byte_bpe import blocks
from complaintlens.llm.piece_ids import PlainEncoder, byte_of_sign, needs_no_cutting, plain_stretches, starts_of_pieces, stretches
from complaintlens.llm.text import pieces, saved

#: Distinct pieces that a task remembers; beyond that it keeps those of the texts at hand.
REMEMBERED = 200_000
#: Documents whose links a task takes up at a time.
ROWS_AT_ONCE = 500
#: Stretches that are encoded at a time. Tokenizers return some hundred bytes for each token.
STRETCHES = 50


class ByteLevelTokenizer:
    """A byte-level tokenizer of the ``tokenizers`` library. Special strings in texts are plain text."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.encode_special_tokens = True
        signs, special = byte_of_sign(), self.tokenizer.get_added_tokens_decoder()
        self.tokens = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            self.tokens[i] = token.encode() if i in special else bytes(map(signs.__getitem__, token))
        self.plain = PlainEncoder(definition, self.tokenizer)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class PieceTokenizer:
    """A ``sentencepiece`` model, which puts a space before each text by itself."""

    def __init__(self, definition: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=definition)
        self.space = self.model.piece_to_id("▁")
        self.tokens = [
            bytes([int(self.model.id_to_piece(i)[1:-1], 16)]) if self.model.is_byte(i)
            else self.model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.model.get_piece_size())
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        # The space is not put before nothing, but it does stand at the end of a text.
        return [ids or [self.space] for ids in self.model.encode([text[1:] for text in texts], num_threads=1)]


@cache
def tokenizers_for(byte_level: bytes, piece_model: bytes) -> tuple[ByteLevelTokenizer, PieceTokenizer]:
    """One pair of tokenizers per process. What an aligner remembers goes with its task."""
    return ByteLevelTokenizer(byte_level), PieceTokenizer(piece_model)


def shared_end_near(a: list[int], b: list[int], a0: int, a1: int, b0: int, b1: int, middle: int) -> tuple[int, int] | None:
    """The shared end inside a stretch that is nearest to a[middle], itself left out, by its places in both lists."""
    for away in range(1, max(middle - a0, a1 - 2 - middle) + 1):
        for i in (middle - away, middle + away):
            if a0 <= i < a1 - 1:
                j = bisect_left(b, a[i], b0, b1 - 1)
                if b[j] == a[i]:
                    return i, j
    return None


def shared_cuts(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """All ends that two lists of ends share, in order, as the number of tokens of each up to there.

    Both lists ascend and have the same last end.
    """
    cuts, waiting = [], [(0, len(a), 0, len(b))] if a else []
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        while a1 - a0 > 1 and b1 - b0 > 1:
            if a1 - a0 == b1 - b0 and a[a0:a1] == b[b0:b1]:  # both are cut alike
                cuts.extend(zip(range(a0 + 1, a1), range(b0 + 1, b1)))
                break
            i = (a0 + a1 - 1) // 2
            j = bisect_left(b, a[i], b0, b1 - 1)
            if b[j] != a[i]:
                found = shared_end_near(a, b, a0, a1, b0, b1, i)
                if not found:
                    break
                i, j = found
            waiting.append((i + 1, a1, j + 1, b1))  # the right half waits
            a1, b1 = i + 1, j + 1
        cuts.append((a1, b1))
    return cuts


class Aligner:
    """Aligns texts by their pieces.

    A piece is known by its groups (as text), its links (little-endian 64-bit numbers of pairs of ids),
    and its numbers of tokens; by None if one tokenizer changes it.
    """

    def __init__(self, first, second):
        self.first, self.second = first, second
        self.sizes = [np.array(list(map(len, side.tokens)), np.int64) for side in (first, second)]
        self.spaced = bytearray(token.startswith(b" ") for token in first.tokens)
        self.known: dict[str, tuple[str, bytes, int, int] | None] = {}

    def learn(self, new: list[str]) -> None:
        plain = set(filter(needs_no_cutting, new)) if self.first.plain.usable else set()
        others = stretches([piece for piece in new if piece not in plain])
        for encode, runs in ((self.first.plain.encode, iter(plain_stretches(list(plain)))), (self.first.encode, others)):
            while some := list(islice(runs, STRETCHES)):
                self.learn_runs(some, encode)

    def learn_runs(self, runs: list[list[str]], encode: Callable[[list[str]], list[list[int]]]) -> None:
        texts = [" " + " ".join(run) for run in runs]
        for run, text, a, b in zip(runs, texts, encode(texts), self.second.encode(texts)):
            data = text.encode()
            same = all(
                b"".join(map(side.tokens.__getitem__, ids)) == data for side, ids in ((self.first, a), (self.second, b))
            )
            if same:
                self.known.update(zip(run, self.aligned(a, b, len(run))))
            elif len(run) == 1:
                self.known[run[0]] = None
            else:
                for piece in run:
                    self.learn([piece])

    def aligned(self, a: list[int], b: list[int], count: int) -> Iterator[tuple[str, bytes, int, int]]:
        """What is to be known of each of ``count`` pieces that were encoded as one stretch."""
        ends = [np.cumsum(sizes[ids]).tolist() for sizes, ids in zip(self.sizes, (a, b))]
        cuts = shared_cuts(*ends)
        of_a, of_b = list(map(str, a)), list(map(str, b))
        groups = [
            f"{of_a[i0]}|{of_b[j0]}" if i - i0 == j - j0 == 1 else f"{','.join(of_a[i0:i])}|{','.join(of_b[j0:j])}"
            for (i0, j0), (i, j) in zip([(0, 0), *cuts], cuts)
        ]
        ends = np.fromiter(chain((0, 0), *cuts), np.int64, 2 * len(cuts) + 2).reshape(-1, 2)
        last = ends[1:] - 1
        links = (np.array(a, "<i8")[last[:, 0]] * len(self.second.tokens) + np.array(b, "<i8")[last[:, 1]]).tobytes()
        stops = np.searchsorted(ends[:, 0], starts_of_pieces(a, self.spaced, count))
        sizes = np.diff(ends[stops], axis=0).tolist()
        stops = stops.tolist()
        for low, high, (of_first, of_second) in zip(stops, stops[1:], sizes):
            yield ";".join(groups[low:high]), links[8 * low : 8 * high], of_first, of_second

    def align(self, texts: list[str]) -> list[tuple[str, bytes, int, int]]:
        """Groups, links and both numbers of tokens of each text."""
        rows = []
        for text in texts:
            before, *rest = pieces(" " + text) if text else [""]
            rows.append([before[1:], *rest] if before else rest)
        found = set().union(*rows)
        new = found.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {piece: self.known[piece] for piece in found - new}
        self.learn(list(new))
        out = []
        for row in rows:
            found = [self.known[piece] for piece in row]
            if not found or None in found:
                out.append(("", b"", 0, 0))
                continue
            groups, links, of_a, of_b = zip(*found)
            out.append((";".join(groups), b"".join(links), sum(of_a), sum(of_b)))
        return out


def align_texts(docs: DataFrame, byte_level: bytes, piece_model: bytes) -> DataFrame:
    """Per document: doc_id, n_a, n_b, ``groups`` and ``links``.

    ``groups`` lists the ids of both sides as ``a1,a2|b1;a3|b2,b3``. ``links`` has one little-endian 64-bit number for
    each shared end: the first vocabulary's id times the size of the second vocabulary, plus the second's id.
    ``byte_level`` defines the first tokenizer (JSON of the ``tokenizers`` library), ``piece_model`` the second (a
    ``sentencepiece`` model). Both read the text with one space before it.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, piece_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*tokenizers_for(*shared.value))
        for batch in batches:
            done = 0
            for block in blocks(text.as_py() for text in batch["text"]):
                groups, links, of_a, of_b = zip(*aligner.align(block))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(done, len(block)),
                        "n_a": pa.array(of_a, pa.int64()),
                        "n_b": pa.array(of_b, pa.int64()),
                        "groups": pa.array(groups, pa.string()),
                        "links": pa.array(links, pa.binary()),
                    }
                )
                done += len(block)

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_a long, n_b long, groups string, links binary")


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut into smaller ones: the links of ten thousand long documents would take hundreds of megabytes."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def link_counts(aligned: DataFrame) -> DataFrame:
    """link, n: how often each pair of ids is linked in all of ``aligned`` (links)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            link, n = np.unique(np.frombuffer(b"".join(batch["links"].to_pylist()), "<i8"), return_counts=True)
            yield pa.record_batch({"link": link, "n": n.astype(np.int64)})

    return aligned.select("links").mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def alignment_statistics(docs: DataFrame, byte_level: bytes, piece_model: bytes) -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``count_sum`` adds up how often each link's ids are linked in all documents; ``n_best`` counts the links whose second id
    is linked with no other id more often. ``groups_sha256`` is empty for a text without tokens.
    """
    spark = docs.sparkSession
    width = len(PieceTokenizer(piece_model).tokens)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    aligned = align_texts(docs, byte_level, piece_model).select("doc_id", "n_a", "n_b", "links", digest.alias("groups_sha256"))
    aligned = saved(spark, aligned, "aligned-texts")
    counts = link_counts(aligned).toArrow().sort_by("link")  # bounded by the vocabularies, see above
    link, n = counts["link"].to_numpy(), counts["n"].to_numpy()
    most = np.zeros(width, np.int64)
    np.maximum.at(most, link % width, n)
    sent = spark.sparkContext.broadcast((link, n, n == most[link % width]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, n, best = sent.value
        for batch in few_rows(batches):
            rows = [np.searchsorted(link, np.frombuffer(row.as_py(), "<i8")) for row in batch["links"]]
            sums = {
                "n_links": list(map(len, rows)),
                "n_best": [int(best[at].sum()) for at in rows],
                "count_sum": [int(n[at].sum()) for at in rows],
            }
            kept = {name: batch[name] for name in ("doc_id", "n_a", "n_b", "groups_sha256")}
            yield pa.record_batch(kept | {name: pa.array(values, pa.int64()) for name, values in sums.items()})

    schema = "doc_id long, n_a long, n_b long, groups_sha256 string, n_links long, n_best long, count_sum long"
    # Each shared end closes one group and links one token of each side.
    found = aligned.mapInArrow(run, schema).withColumn("n_groups", F.col("n_links"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
