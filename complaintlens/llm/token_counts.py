"""Token counts of whole texts, also of texts too long to encode at once.

A long text is encoded in overlapping chunks. Where two chunks overlap, both start a
pre-token at many common positions. The tokenizer reads on from such a position without
looking back, so the left chunk is right up to it and the right chunk from it on, and the
counts are spliced there. If an overlap has no common position (one endless word, say),
it is widened until it has one or the chunk reaches the end of the text.

Texts that fit into one chunk are cut into pieces at white space (``text.pieces``), and
each distinct piece is encoded once per task.

Defined results: a null text has null bytes and tokens replaced by 0; an empty text has 0.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlens.llm.text import pieces

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 512
#: Distinct pieces that a task remembers; beyond that it starts afresh.
REMEMBERED = 600_000


class Chunk:
    """One encoded stretch of a text: token starts and pre-token starts, as positions in the text."""

    def __init__(self, tokenizer, text: str, begin: int, end: int):
        encoded = tokenizer.encode(text[begin:end], add_special_tokens=False)
        self.begin, self.end, self.tokens = begin, end, len(encoded)
        groups = np.array(encoded.word_ids, dtype=np.int64)
        self.first_token = np.flatnonzero(np.diff(groups, prepend=-1))
        starts = np.fromiter((a for a, _ in encoded.offsets), dtype=np.int64, count=self.tokens)
        self.starts = starts[self.first_token] + begin

    def token_at(self, position: int) -> int:
        """Index of the first token of the pre-token that starts at ``position``."""
        return int(self.first_token[np.searchsorted(self.starts, position)])


def spliced_count(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``, encoded ``chunk`` characters at a time."""
    # A special string that the end of a chunk cuts off is read as plain text there.
    unsure = max([1, *(len(t.content) for t in tokenizer.get_added_tokens_decoder().values())])
    total, size, settled = 0, len(text), 0
    left = Chunk(tokenizer, text, 0, min(size, chunk))
    while left.end < size:
        width = overlap
        while True:
            begin = max(settled + 1, left.end - width)
            right = Chunk(tokenizer, text, begin, min(size, begin + max(chunk, 2 * width)))
            common = np.intersect1d(left.starts[left.starts <= left.end - unsure], right.starts, assume_unique=True)
            if len(common):
                total += left.token_at(common[-1]) - left.token_at(settled)
                settled, left = int(common[-1]), right
                break
            if begin == settled + 1:  # the whole chunk has no common position: take more text at once
                left = Chunk(tokenizer, text, settled, min(size, left.end + max(chunk, left.end - settled)))
                break
            width *= 2
    return total + (left.tokens - left.token_at(settled) if left.tokens else 0)


class _PieceCounts(dict):
    """Tokens of " " + piece, encoded when first asked for."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = self[piece] = len(self.tokenizer.encode(" " + piece, add_special_tokens=False))
        return n


def text_counter(definition: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Callable[[str], int]:
    """A function that counts the tokens of one text as the tokenizer in ``definition`` does."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode())
    known = _PieceCounts(tokenizer)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def count(text: str) -> int:
        if len(text) > chunk:
            return spliced_count(tokenizer, text, chunk, overlap)
        if any(s in text for s in special):
            return len(tokenizer.encode(text, add_special_tokens=False))
        first, *rest = pieces(text)
        return len(tokenizer.encode(first, add_special_tokens=False)) + sum(map(known.__getitem__, rest))

    return count


def token_counts(
    docs: DataFrame, definition: bytes, id_column: str = "doc_id", text_column: str = "text", limit: int = 512
) -> DataFrame:
    """Per document: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``definition`` is the JSON of a byte-level tokenizer of the ``tokenizers`` library.
    Special strings within a text count as that library counts them by default.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = text_counter(shared.value)
        for batch in batches:
            counts = pa.array([count(text.as_py()) for text in batch["text"]], pa.int64())
            yield pa.record_batch({"id": batch["id"], "n_bytes": batch["n_bytes"], "n_tokens": counts})

    rows = rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count_batches, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
