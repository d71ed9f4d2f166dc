"""Byte-level BPE encoding and decoding by corpus-level merge replay.

Instead of merging each word from scratch, all new words of a block of documents are laid
out side by side with an index from each possible merge to the positions where it applies.
The merges are then replayed in rank order over the whole block; each one touches only its
positions and their neighbours. A word met before keeps its ids, so every distinct word is
merged once per task.

Defined results: a null or empty text has no ids and decodes to no bytes. Any other text
decodes to its own UTF-8 bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlens.llm.text import pieces

#: How the vocabulary's texts are split before merging: contractions, then runs of letters,
#: of digits and of other signs, each with one space before it, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of the documents that are encoded together.
BLOCK_CHARS = 2_000_000
#: Distinct pieces that a task remembers; beyond that it starts afresh.
REMEMBERED = 300_000
#: Documents that are decoded together.
ROWS_AT_ONCE = 500


def read_ranks(definition: bytes) -> dict[bytes, int]:
    """Token bytes to rank from a rank file: one base64 token and its rank per line."""
    pairs = (line.split() for line in definition.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def merge_table(ranks: dict[bytes, int]) -> dict[int, int]:
    """The token that two neighbours merge into, by ``left << 32 | right``, for all that do."""
    return {
        ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    }


class MergeReplay:
    """Encodes many distinct words at once by the ranks of their merges."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.merges = merge_table(ranks)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.of_bytes = np.array([ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)], np.int64)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers.

        In every word the lowest merge comes first, and the leftmost of equal ones.
        """
        found = [self.ranks.get(word) for word in words]
        split = [word for word, whole in zip(words, found) if whole is None]
        ends = np.cumsum([len(word) for word in split], dtype=np.int64)
        merged = self._merged(np.frombuffer(b"".join(split), np.uint8), ends)
        left = np.concatenate([[0], np.cumsum(merged >= 0)])
        ids = merged[merged >= 0].astype("<u4").tobytes()
        stops = (4 * left[ends]).tolist()
        parts = iter([ids[start:stop] for start, stop in zip([0, *stops], stops)])
        return [next(parts) if whole is None else whole.to_bytes(4, "little") for whole in found]

    def _merged(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The id at each byte of the words that end at ``ends``; -1 where a merge took it up."""
        if not len(data):
            return np.zeros(0, np.int64)
        after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
        after[ends - 1] = -1
        before[ends[:-1]] = -1
        first = np.append(self.of_bytes[data[:-1].astype(np.int64) * 256 + data[1:]], -1)
        first[ends - 1] = -1
        order = np.argsort(first, kind="stable")
        order = order[np.searchsorted(first[order], 0) :]
        tokens, starts = np.unique(first[order], return_index=True)
        places = dict(zip(tokens.tolist(), (part.tolist() for part in np.split(order, starts[1:]))))
        # ``due`` is the merge that each position and its right neighbour wait for.
        ids, after, before, due = self.of_byte[data].tolist(), after.tolist(), before.tolist(), first.tolist()
        merge, queue = self.merges.get, tokens.tolist()
        while queue:
            token = heappop(queue)
            here = sorted(places.pop(token))
            for k, i in enumerate(here):
                if due[i] != token:
                    continue  # an earlier merge took one of the two
                j = after[i]
                right, left = after[j], before[i]
                ids[i], ids[j], due[i], due[j], after[i] = token, -1, -1, -1, right
                sooner = False
                if left >= 0:
                    new = due[left] = merge(ids[left] << 32 | token, -1)
                    if new >= 0:
                        if new in places:
                            places[new].append(left)
                        else:
                            places[new] = [left]
                            heappush(queue, new)
                        sooner = new < token
                if right >= 0:
                    before[right] = i
                    new = due[i] = merge(token << 32 | ids[right], -1)
                    if new >= 0:
                        if new in places:
                            places[new].append(i)
                        else:
                            places[new] = [i]
                            heappush(queue, new)
                        sooner = sooner or new < token
                if sooner:  # a lower merge has come up; the rest of these wait for it
                    if k + 1 < len(here):
                        if token not in places:
                            places[token] = []
                            heappush(queue, token)
                        places[token].extend(here[k + 1 :])
                    break
        return np.array(ids, np.int64)


class BlockEncoder:
    """Encodes blocks of texts to little-endian unsigned 32-bit ids.

    It remembers the ids of words, and of pieces of text (see ``text.pieces``) with a space before them.
    """

    def __init__(self, replay: MergeReplay):
        self.replay = replay
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def stretches(self, new: list[str]) -> list[bytes]:
        """The ids of the given stretches of text."""
        # A space and letters are one match of the pattern.
        parts = [[text] if text[:1] == " " and text[1:].isalpha() else self.split(text) for text in new]
        words = list(set().union(*parts).difference(self.words))
        self.words.update(zip(words, self.replay.encode(list(map(str.encode, words)))))
        word = self.words.__getitem__
        return [word(row[0]) if len(row) == 1 else b"".join(map(word, row)) for row in parts]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if len(self.words) > REMEMBERED:
            self.words.clear()
        rows = list(map(pieces, texts))
        firsts = self.stretches([row[0] for row in rows])
        new = list(set().union(*(row[1:] for row in rows)).difference(self.known))
        self.known.update(zip(new, self.stretches([" " + piece for piece in new])))
        known = self.known.__getitem__
        return [b"".join([first, *map(known, row[1:])]) for first, row in zip(firsts, rows)]


@cache
def replay_for(definition: bytes) -> MergeReplay:
    """One table of merges per process. Its size depends on the vocabulary alone; what an encoder remembers goes with its task."""
    return MergeReplay(read_ranks(definition))


def encoder_for(definition: bytes) -> BlockEncoder:
    return BlockEncoder(replay_for(definition))


def blocks(texts: Iterable[str], most: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """``texts`` in runs of about ``most`` characters; a longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > most:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def encode_texts(docs: DataFrame, definition: bytes, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """``docs`` with its text column replaced by ``ids_column``: the ids as little-endian unsigned 32-bit integers.

    ``definition`` is a rank file (see ``read_ranks``). Other columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_column, ids_column)]
    rows = docs.select(*others, F.coalesce(F.col(text_column), F.lit("")).alias(ids_column))
    schema = rows.withColumn(ids_column, F.col(ids_column).cast("binary")).schema

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            ids = pa.array([ids for block in blocks(texts) for ids in encoder.encode(block)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], names=batch.schema.names)

    return rows.mapInArrow(encode_batches, schema)


@cache
def tokens_by_rank(definition: bytes) -> pa.LargeBinaryArray:
    """The bytes of each rank; null for ranks that aren't given."""
    token = {rank: token for token, rank in read_ranks(definition).items()}
    return pa.array(map(token.get, range(max(token) + 1)), pa.large_binary())


def decoded(rows: pa.BinaryArray, tokens: pa.LargeBinaryArray) -> pa.BinaryArray:
    """What the ids in each row (little-endian unsigned 32-bit integers) stand for, none for null."""
    rows = [row or b"" for row in rows.to_pylist()]
    found = tokens.take(pa.array(np.frombuffer(b"".join(rows), "<u4")))
    if found.null_count:
        raise ValueError("ids without a token")
    _, starts, data = found.buffers()
    starts = np.frombuffer(starts, np.int64)[found.offset :] if len(found) else np.zeros(1, np.int64)
    # The tokens lie one after another, so a text is what lies between its first and its last.
    ends = starts[np.cumsum([0, *(len(row) // 4 for row in rows)])]
    texts = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends), data or pa.py_buffer(b"")])
    return texts.cast(pa.binary())


def decode_ids(docs: DataFrame, definition: bytes, ids_column: str = "token_ids", bytes_column: str = "decoded") -> DataFrame:
    """``docs`` with one more column, the bytes that the ids in ``ids_column`` stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (ids_column, bytes_column)]
    rows = docs.select(*others, F.col(ids_column))
    schema = rows.withColumn(bytes_column, F.col(ids_column)).schema

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokens_by_rank(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                columns = batch.slice(start, ROWS_AT_ONCE).columns
                yield pa.RecordBatch.from_arrays([*columns, decoded(columns[-1], tokens)], names=schema.names)

    return rows.mapInArrow(decode_batches, schema)


def encoding_digests(docs: DataFrame, definition: bytes) -> DataFrame:
    """Per document: number of tokens, SHA-256 of its ids and of the bytes decoded from them."""
    encoded = encode_texts(docs.select("doc_id", "text"), definition)
    return decode_ids(encoded, definition).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
