"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent one- to three-letter sequences of a language, most
frequent first. A document's own list is compared with each profile: every sequence adds
the number of places it is out of place, or the most possible if the profile lacks it. The
language with the smallest sum is predicted.

A sequence of up to three characters is held as one integer (21 bits a character), so
counting and ranking are array operations.

Defined results: a text that is null or has no letter is ``und`` with score 0, and so is
every text if there is nothing to learn from. Ties go to the first language by name.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sequences in a language's profile, and those of a document that are compared with it.
PROFILE_SIZE = 400
DOCUMENT_SIZE = 300
UNKNOWN = "und"
#: Characters of a very long text that are counted at a time.
STRETCH = 1_000_000


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def sequence_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences of a text and how often each occurs; all but letters count as one space."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for at in range(0, len(text), STRETCH):
        stretch = text[max(0, at - 2) : at + STRETCH] if at else f" {text[:STRETCH]}"
        signs = np.frombuffer((stretch.lower() + " ").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        signs = np.where(_letters()[signs], signs, 32)
        signs = signs[np.append(True, (signs[1:] != 32) | (signs[:-1] != 32))]
        pairs = signs[:-1] << 21 | signs[1:]
        found.append(np.unique(np.concatenate([signs[signs != 32], pairs, pairs[:-1] << 21 | signs[2:]]), return_counts=True))
    if len(found) == 1:
        return found[0]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    values, where = np.unique(np.concatenate([v for v, _ in found]), return_inverse=True)
    return values, np.bincount(where, np.concatenate([n for _, n in found])).astype(np.int64)


def learn_profiles(texts: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Most frequent sequences per ``lang`` over all of ``texts`` (lang, text).

    Tasks send the counts of distinct sequences, never texts; only the profiles, ``size``
    integers for each language, reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[str]] = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                by_lang[lang].append(text)
            for lang, own in by_lang.items():
                values, counts = sequence_counts("\n".join(own))
                yield pa.record_batch({"lang": pa.array([lang] * len(values), pa.string()), "gram": values, "n": counts})

    known = texts.where("lang is not null and text is not null").select("lang", "text")
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = defaultdict(list)
    for row in counts.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles[row.lang].append(row.gram)
    return dict(profiles)


class Profiles:
    """Language profiles laid out for comparison with one document at a time."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.langs = sorted(profiles)
        self.grams = np.unique(np.array([g for own in profiles.values() for g in own], np.int64))
        self.ranks = np.full((len(self.langs), len(self.grams) + 1), PROFILE_SIZE, np.int64)
        for row, lang in zip(self.ranks, self.langs):
            row[np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The predicted language and 1 minus its share of the largest possible distance."""
        grams, counts = sequence_counts(text or "")
        if not self.langs or not np.any(grams > 32) or not np.any((grams < 1 << 21) & (grams > 32)):
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:DOCUMENT_SIZE]]
        at = np.searchsorted(self.grams, top)
        at = np.where(self.grams[np.minimum(at, len(self.grams) - 1)] == top, at, len(self.grams))
        known = self.ranks[:, at]
        away = np.where(known < PROFILE_SIZE, np.abs(known - np.arange(len(top))), PROFILE_SIZE).sum(axis=1)
        best = int(np.argmin(away))
        return self.langs[best], 1 - float(away[best]) / (PROFILE_SIZE * len(top))


def identify_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) for each text.

    The profiles are learned from the rows for which ``learn_from`` holds; a prediction sees
    the text alone.
    """
    profiles = docs.sparkSession.sparkContext.broadcast(learn_profiles(docs.where(learn_from)))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score", "text")]
    rows = docs.select(*others, "text")
    schema = rows.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profiles(profiles.value)
        for batch in batches:
            found = [known.identify(text.as_py()) for text in batch.column(batch.num_columns - 1)]
            more = [pa.array([lang for lang, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], names=schema.names)

    return rows.mapInArrow(identify, schema)


def language_predictions(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred, score. A quarter of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    rows = docs.select("doc_id", "lang", "text", held_out.alias("held_out"))
    return identify_languages(rows, ~F.col("held_out")).select("doc_id", "held_out", "lang_pred", "score")
