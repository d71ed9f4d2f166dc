"""Token ids in binary shards with constant-time access by document id.

Documents are put in ascending order of their ids and cut into shards. A shard is two files:

* ``.bin``: the token ids of its documents one after another and nothing else, as little-endian
  unsigned integers of two bytes (four if the vocabulary needs them), so that a data loader can map it
  into memory as it is. Every document ends with an end id.
* ``.npz``: the index. A minimal perfect hash numbers the different document ids without storing them;
  under its number, each has a fingerprint, by which an id that is not in the shard is noticed, and its
  place among the documents, whose offsets lead to the payload.

A table lists the shards that count. A task that is repeated writes new files, and only those of the attempt that
Spark accepts get into the table. Files are written through Arrow's file systems: a shared
folder, HDFS or an object store.

Defined results: a null or empty text has the end id alone. Rows that repeat an id lie side by side and are found
together. A null id counts as the smallest 64-bit integer, and is returned as null. An empty table gives no shards.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator
from functools import cache
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlens.llm.byte_bpe import blocks
from complaintlens.llm.piece_ids import PlainEncoder, needs_no_cutting, piece_ids, plain_stretches, stretches
from complaintlens.llm.text import pieces, saved
from complaintlens.storage import new_run_dir

#: Tokens after which a shard ends with the document at hand.
SHARD_TOKENS = 1 << 27
#: Distinct pieces that a task remembers; beyond that it starts afresh.
REMEMBERED = 500_000
NO_ID = -(1 << 63)
MANIFEST = "file string, first long, documents long, tokens long"


def scrambled(keys: np.ndarray, turn: int = 0) -> np.ndarray:
    """Each 64-bit key as another one, by a one-to-one function that differs from turn to turn."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers n different keys from 0 to n - 1, in about four bits a key.

    The keys are thrown into a row of twice as many cells. Those that are alone in their cell are settled and
    mark it; the others are thrown into the next row, which is shorter. A key's number is that of the marks before its own.
    """

    def __init__(self, rows: np.ndarray, marks: np.ndarray):
        self.rows, self.marks = rows, marks
        counts = np.bitwise_count(marks).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        rows, marks = [], []
        while len(keys):
            cells = 64 * (len(keys) // 32 + 1)
            at = (scrambled(keys, len(rows) + 1) % np.uint64(cells)).astype(np.int64)
            alone = np.bincount(at, minlength=cells) == 1
            rows.append(cells)
            marks.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at]]
        return cls(np.array(rows, np.int64), np.concatenate(marks) if marks else np.empty(0, "<u8"))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. A key that was not among the n gets any number, or -1."""
        found, waiting, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for turn, cells in enumerate(self.rows.tolist()):
            at = start + (scrambled(keys[waiting], turn + 1) % np.uint64(cells)).astype(np.int64)
            word, bit = self.marks[at // 64], (at % 64).astype(np.uint64)
            marked = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[waiting[marked]] = (self.before[at // 64] + below)[marked]
            waiting, start = waiting[~marked], start + cells
        return found


class ShardWriter:
    """Writes one shard; documents are added in ascending order of their keys."""

    def __init__(self, folder: str, width: int):
        self.files, path = FileSystem.from_uri(folder)
        self.name, self.width = uuid.uuid4().hex, width
        self.path = f"{path}/{self.name}"
        self.payload = self.files.open_output_stream(f"{self.path}.bin")
        self.keys, self.sizes, self.tokens = array("q"), array("q"), 0

    def add(self, key: int, ids: bytes) -> None:
        self.payload.write(ids)
        self.keys.append(key)
        self.sizes.append(len(ids) // self.width)
        self.tokens += self.sizes[-1]

    def close(self) -> dict:
        """Writes the index; returns the shard's row of the table."""
        self.payload.close()
        keys, first, copies = np.unique(np.array(self.keys, np.int64), return_index=True, return_counts=True)
        hashed = PerfectHash.of(keys)
        order = np.argsort(hashed.numbers(keys))
        index = BytesIO()
        np.savez(
            index,
            width=self.width,
            rows=hashed.rows,
            marks=hashed.marks,
            fingerprints=scrambled(keys)[order],
            first=first[order],
            copies=copies[order],
            offsets=np.append(0, np.cumsum(np.array(self.sizes, np.int64))),
        )
        with self.files.open_output_stream(f"{self.path}.npz") as out:
            out.write(index.getvalue())
        return {"file": self.name, "first": self.keys[0], "documents": len(self.keys), "tokens": self.tokens}


class Shard:
    """Reads documents of one shard by their keys."""

    def __init__(self, folder: str, name: str):
        files, path = FileSystem.from_uri(folder)
        with files.open_input_file(f"{path}/{name}.npz") as file:
            index = np.load(BytesIO(file.read()))
        self.hash = PerfectHash(index["rows"], index["marks"])
        self.fingerprints, self.first, self.copies = index["fingerprints"], index["first"], index["copies"]
        self.offsets, self.type = index["offsets"], np.dtype(f"<u{index['width']}")
        self.payload = files.open_input_file(f"{path}/{name}.bin")

    def documents(self, keys: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        """Key, offset and token ids (four bytes each) of every document that has one of the keys."""
        number = self.hash.numbers(keys)
        known = (number >= 0) & (self.fingerprints[number] == scrambled(keys))
        keys, number = keys[known], number[known]
        if not len(keys):
            return
        first, copies = self.first[number], self.copies[number]
        low, high = int(self.offsets[first.min()]), int(self.offsets[(first + copies).max()])
        data = self.payload.read_at((high - low) * self.type.itemsize, low * self.type.itemsize)
        ids = np.frombuffer(data, self.type).astype("<u4").tobytes()
        for key, start, count in zip(keys.tolist(), first.tolist(), copies.tolist()):
            for row in range(start, start + count):
                a, b = int(self.offsets[row]), int(self.offsets[row + 1])
                yield key, a, ids[4 * (a - low) : 4 * (b - low)]


class ByteLevelVocabulary:
    """A byte-level tokenizer of the ``tokenizers`` library with what is derived from it."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = bytearray(max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.spaced[i] = token.startswith("Ġ")  # how a byte-level vocabulary writes a space
        self.kind = "H" if len(self.spaced) <= 1 << 16 else "I"
        self.plain = PlainEncoder(definition, self.tokenizer)

    def tokens(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@cache
def vocabulary_for(definition: bytes) -> ByteLevelVocabulary:
    """One tokenizer per process. Its size depends on the vocabulary alone; what an encoder remembers goes with its task."""
    return ByteLevelVocabulary(definition)


class TextEncoder:
    """Token ids of whole texts as bytes, as the ``tokenizers`` library gives them without adding special tokens."""

    def __init__(self, definition: bytes):
        self.vocabulary = vocabulary_for(definition)
        self.kind = self.vocabulary.kind
        self.known: dict[str, bytes] = {}

    def learn(self, new: set[str]) -> None:
        vocabulary = self.vocabulary
        plain = set(filter(needs_no_cutting, new)) if vocabulary.plain.usable else set()
        self.known.update(piece_ids(vocabulary.plain.encode, vocabulary.spaced, plain_stretches(list(plain)), self.kind))
        self.known.update(piece_ids(vocabulary.tokens, vocabulary.spaced, list(stretches(list(new - plain))), self.kind))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        special = self.vocabulary.special
        rows = [[text] if any(s in text for s in special) else pieces(text) for text in texts]
        firsts = self.vocabulary.tokens([row.pop(0) for row in rows])
        self.learn(set().union(*rows).difference(self.known))
        known = self.known.__getitem__
        return [b"".join([array(self.kind, first).tobytes(), *map(known, row)]) for first, row in zip(firsts, rows)]


def write_shards(docs: DataFrame, definition: bytes, folder: str, end: int = 0, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encodes ``docs`` (doc_id, text) into shards in ``folder``; returns the table of shards.

    ``definition`` is the JSON of a byte-level tokenizer of the ``tokenizers`` library, ``end`` the id that ends every document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shared.value)
        ending, written, shard = array(encoder.kind, [end]).tobytes(), [], None
        for batch in batches:
            keys = iter(batch["key"].to_pylist())
            for block in blocks(text.as_py() for text in batch["text"]):
                for ids, key in zip(encoder.encode(block), keys):
                    if shard and shard.tokens >= shard_tokens and key != shard.keys[-1]:
                        written.append(shard.close())
                        shard = None
                    shard = shard or ShardWriter(folder, len(ending))
                    shard.add(key, ids + ending)
        if shard:
            written.append(shard.close())
        if written:
            yield pa.RecordBatch.from_pylist(written)

    files, path = FileSystem.from_uri(folder)
    files.create_dir(path)
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_rows = rows.repartitionByRange("key").sortWithinPartitions("key")
    return saved(docs.sparkSession, sorted_rows.mapInArrow(run, MANIFEST), "token-shards")


def read_documents(shards: DataFrame, folder: str, ids: DataFrame) -> DataFrame:
    """doc_id, ``start`` and ``token_ids`` of the documents that have one of ``ids`` (doc_id).

    ``shards`` is the table of the shards in ``folder``; ``start`` counts the tokens of all documents before. Token ids are
    little-endian unsigned 32-bit integers. Ids without a document give no row.
    """
    table = shards.toArrow().sort_by("first")  # one row for each shard
    names, first, tokens = table["file"].to_pylist(), table["first"].to_numpy(), table["tokens"].to_numpy()
    starts = np.cumsum(tokens) - tokens

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = np.searchsorted(first, batch["key"].to_numpy(), side="right") - 1
            yield pa.record_batch({"key": batch["key"], "shard": shard.astype(np.int64)})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = -1, None
        for batch in batches:
            keys, numbers = batch["key"].to_numpy(), batch["shard"].to_numpy()
            for part in np.unique(numbers).tolist():
                if part != number:
                    number, shard = part, Shard(folder, names[part])
                found = list(shard.documents(keys[numbers == part]))
                yield pa.record_batch(
                    {
                        "key": pa.array([key for key, _, _ in found], pa.int64()),
                        "start": pa.array([int(starts[part]) + start for _, start, _ in found], pa.int64()),
                        "token_ids": pa.array([ids for _, _, ids in found], pa.binary()),
                    }
                )

    keys = ids.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("key")).distinct()
    placed = keys.mapInArrow(place, "key long, shard long").where("shard >= 0")
    # A few bytes ask for a whole document here, so the number of tasks follows the tokens.
    tasks = max(ids.sparkSession.sparkContext.defaultParallelism, int(tokens.sum()) // SHARD_TOKENS)
    dealt = placed.repartition(tasks, "shard").sortWithinPartitions("shard", "key")
    found = dealt.mapInArrow(read, "key long, start long, token_ids binary")
    return found.select(F.when(F.col("key") != NO_ID, F.col("key")).alias("doc_id"), "start", "token_ids")


def stored_documents(docs: DataFrame, definition: bytes) -> DataFrame:
    """Writes ``docs`` to a new folder of shards and reads them back: doc_id, start, n_tokens, ids_crc32."""
    folder = new_run_dir(docs.sparkSession, "token-store")
    shards = write_shards(docs, definition, folder)
    return read_documents(shards, folder, docs.select("doc_id")).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )
