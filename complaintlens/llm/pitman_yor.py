"""Language-model scores from a hierarchical Pitman-Yor model.

A text is a row of tokens, its words and one end. Each token sits in the Chinese restaurant of
the token before it (the first in that of the end): it joins a table of its own kind or opens
a new one. Every such table is a customer of one restaurant of words that all contexts share,
where it again joins a table or opens one. A new table's word there is drawn by
spelling it byte by byte, and each byte is again a customer, in a restaurant of the three
bytes before it. Restaurants of three, two, one and no bytes of context form a tree: every
table of a restaurant is a customer of the parent that it shares with similar contexts.
Rare words thus borrow from words spelled like them. All words that the counted texts lack
are one outcome, "unknown", with the probability that a new table gets none of the known
words, so that the outcomes' probabilities sum to one.

Gibbs sampling seats all customers anew in each sweep, given the tables of the sweep before.
The restaurants of the contexts come first, with a word's share of the customers as its
chance to be on a new table. They have as many dishes as the corpus has distinct pairs of
neighbours, the restaurant of words as many as it has distinct words; Spark counts and seats both. The
spelling restaurants have a fixed number of dishes (``CONTEXTS`` contexts of bytes in 32 classes, times 256
bytes), so their tables are kept as one array.
The predictive probabilities of the last sweeps are averaged.

The log probability of a token is that of backing off from its context, plus that of its word
in the shared restaurant, plus a gain if the pair was counted. The first two are sums over
words, the third is one over pairs. Scoring looks up frequent words and pairs in each task
(at most ``FREQUENT`` of each); a document's others are joined with the counted ones. Pairs
are told apart by the 64-bit hashes of their words.

Defined results: a null text is empty and consists of its end alone. With nothing to learn
from, every token is unknown. Rows that repeat an id are scored together as one text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from complaintlens.llm.text import saved, words

END = b""  # words are never empty
CLASSES = 32
ORDER = 3
CONTEXTS = CLASSES**ORDER
BYTES = 256
SWEEPS = 4
AVERAGED = 2
#: Strength of all restaurants, and discount of the spelling restaurants.
STRENGTH = 1.0
SPELLING_DISCOUNT = 0.6
FREQUENT = 100_000
#: Distinct words that a task counts before it sends them on.
COUNTED_AT_ONCE = 500_000
#: Tokens whose pairs a task sorts at a time.
PAIRED_AT_ONCE = 2_000_000
#: Stands for a missing doc_id in arrays.
NO_ID = -(2**63)
#: Sweeps over the restaurants of the contexts.
PAIR_SWEEPS = 2


@dataclass
class Sample:
    """The state after one sweep: the spelling model (compact), and tables of the tokens."""

    spelling: tuple[np.ndarray, np.ndarray]
    tables: int


def uniform(keys: np.ndarray, turn: int) -> np.ndarray:
    """Numbers in [0, 1) that depend on the key and turn alone, so that a repeated task draws the same."""
    x = keys.astype(np.uint64) + np.uint64((turn * 0x9E3779B97F4A7C15) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x ^ (x >> np.uint64(31))).astype(np.float64) / 2.0**64


def seat(customers: np.ndarray, new_weight: np.ndarray, discount: float, keys: np.ndarray, sweep: int) -> np.ndarray:
    """Tables per dish once its customers have sat down in turn.

    A customer opens a table with weight ``new_weight`` and joins one with weight customers -
    discount * tables. From the sixteenth on they come in groups of an eighth of those seated.
    """
    tables = (customers > 0).astype(np.int64)
    active, seated, turn = np.flatnonzero(customers > 1), 1, 0
    while len(active):
        group = np.minimum(max(1, seated // 8), customers[active] - seated)
        chance = new_weight[active] / (new_weight[active] + seated - discount * tables[active])
        tables[active] += np.floor(group * chance + uniform(keys[active], 1000 * sweep + turn)).astype(np.int64)
        seated, turn = seated + max(1, seated // 8), turn + 1
        active = active[customers[active] > seated]
    return np.minimum(tables, customers)


def cells(spelled: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Context and byte (as context * 256 + byte) of every letter and end of the words, and where each word starts."""
    signs = np.frombuffer(b"   " + b"".join(word + b"   " for word in spelled), np.uint8).astype(np.int64)
    kinds = signs % CLASSES
    context = kinds[2:-1] + CLASSES * kinds[1:-2] + CLASSES**2 * kinds[:-3]
    sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
    starts = np.concatenate([[0], np.cumsum(sizes + ORDER)[:-1]]) if len(sizes) else np.empty(0, np.int64)
    used = np.ones(len(context), bool)
    for k in range(1, ORDER):  # of the three spaces after a word, the first is its end
        used[starts + sizes + k] = False
    return (context * BYTES + signs[3:])[used], starts - (ORDER - 1) * np.arange(len(sizes))


def compact(spelling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of a spelling model, and which of them each context has.

    A context that no word has reached is like its parent, so a small part of the rows is enough.
    """
    _, first, where = np.unique(spelling.view(f"V{spelling.itemsize * BYTES}").ravel(), return_index=True, return_inverse=True)
    return spelling[first], where.ravel().astype(np.int32)


def spelling_chances(found: np.ndarray, starts: np.ndarray, spelling: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Probability of each word by its spelling; ``spelling`` is compact."""
    rows, where = spelling
    chances = rows[where[found // BYTES], found % BYTES].astype(np.float64)
    return np.exp(np.add.reduceat(np.log(chances), starts)) if len(starts) else np.empty(0)


def spelling_model(customers: np.ndarray, counts: np.ndarray, last: np.ndarray | None, sweep: int) -> np.ndarray:
    """Probabilities by context and byte from the customers of the deepest restaurants (cell numbers and counts)."""
    levels, cell = [], customers
    for order in range(ORDER, -1, -1):
        context = cell // BYTES
        total = np.bincount(context, counts, CLASSES**order)
        # The chance that the parent serves the dish, as the last sweep had it; even at first.
        parent = np.full(len(cell), 1 / BYTES) if last is None else last.ravel()[cell % last.size]
        tables = seat(counts, STRENGTH * parent, SPELLING_DISCOUNT, cell, 100 + 10 * sweep + order)
        levels.append((cell, counts - SPELLING_DISCOUNT * tables, total, np.bincount(context, tables, CLASSES**order)))
        if order:
            above = context % CLASSES ** (order - 1) * BYTES + cell % BYTES
            cell, where = np.unique(above, return_inverse=True)
            counts = np.bincount(where, tables, len(cell)).astype(np.int64)
    chances = np.full((1, BYTES), 1 / BYTES)
    for cell, own, total, tables in reversed(levels):
        share = (STRENGTH + SPELLING_DISCOUNT * tables) / (STRENGTH + total)
        chances = np.tile(chances, (len(total) // len(chances), 1)) * share[:, None]
        chances.ravel()[cell] += own / (STRENGTH + total[cell // BYTES])
    return chances.astype(np.float32)


def count_words(docs: DataFrame) -> DataFrame:
    """word (bytes, END for the end of a text) and n, its tokens in all of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def sent() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})

        for batch in batches:
            for text in batch["text"]:
                found.update(words(text.as_py()))
                if len(found) > COUNTED_AT_ONCE:
                    yield sent()
                    found.clear()
            found[END] += batch.num_rows
        yield sent()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


class WordIds(dict[bytes, int]):
    """Spark's ``xxhash64`` of words, remembered for those seen of late."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > COUNTED_AT_ONCE:
            self.clear()
        number = xxh64_intdigest(word, 42)
        self[word] = number = number - (1 << 64) if number >> 63 else number
        return number


def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Context and word (ids) of the tokens of many texts at a time, and the doc_id of each if the batches have it."""
    ids = WordIds()
    rows, owners, size = [], [], 0

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word = np.concatenate(rows)  # each text ends with END, which is also the context of the next one's first token
        return np.append(ids[END], word[:-1]), word, np.repeat(np.array(owners, np.int64), list(map(len, rows)))

    for batch in batches:
        names = batch["doc_id"].fill_null(NO_ID).to_pylist() if "doc_id" in batch.schema.names else [0] * batch.num_rows
        for doc_id, text in zip(names, batch["text"]):
            row = [*words(text.as_py()), END]
            rows.append(np.fromiter(map(ids.__getitem__, row), np.int64, len(row)))
            owners.append(doc_id)
            size += len(row)
            if size > PAIRED_AT_ONCE:
                yield joined()
                rows, owners, size = [], [], 0
    if rows:
        yield joined()


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = context.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(29))) + word.astype(np.uint64)).view(np.int64)


def count_pairs(docs: DataFrame) -> DataFrame:
    """context, word (ids) and n: how often the word follows the context in all of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for context, word, _ in paired(batches):
            _, first, n = np.unique(pair_keys(context, word), return_index=True, return_counts=True)
            yield pa.record_batch({"context": context[first], "word": word[first], "n": n.astype(np.int64)})

    counted = docs.select("text").mapInArrow(run, "context long, word long, n long")
    return counted.groupBy("context", "word").agg(F.sum("n").alias("n"))


def with_words(pairs: DataFrame, known: DataFrame, least: int) -> DataFrame:
    """``pairs`` with ``chance`` of the word and ``fresh``, the weight of a new table in the context.

    ``known`` has both by id; words counted ``least`` times or more are looked up in each task.
    """
    columns = pairs.columns
    of_word = known.select(F.col("id").alias("word"), "chance", "n")
    of_context = known.select(F.col("id").alias("context"), "fresh", "n")
    often = [F.broadcast(side.where(F.col("n") >= least).drop("n")) for side in (of_word, of_context)]
    near = pairs.join(often[0], "word", "left").join(often[1], "context", "left")
    both = F.col("chance").isNotNull() & F.col("fresh").isNotNull()
    rest = near.where(~both).select(columns).join(of_word.drop("n"), "word").join(of_context.drop("n"), "context")
    return near.where(both).select(*columns, "chance", "fresh").unionByName(rest.select(*columns, "chance", "fresh"))


def least_count(counted: DataFrame) -> int:
    """The lowest power of two that at most FREQUENT rows reach with their ``n``."""
    many, least = 0, 2**62
    for row in counted.groupBy(F.floor(F.log2("n")).alias("bin")).count().orderBy(F.desc("bin")).collect():
        many += row["count"]
        if many > FREQUENT:
            break
        least = 2**row.bin
    return least


class Contexts:
    """Seats the tokens in the restaurants of their contexts.

    A pair counted once has one table, so only the others are seated. ``customers`` has word,
    id, n (tokens), ``customers`` (tables that the contexts have of it) and ``fresh`` (weight of a
    new table in its own restaurant).
    """

    def __init__(self, counts: DataFrame, pairs: DataFrame):
        spark = counts.sparkSession
        once, twice = pairs.agg(*(F.count_if(F.col("n") == k) for k in (1, 2))).first()
        self.discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
        self.counts = counts.withColumn("id", F.xxhash64("word"))
        self.pairs, self.least = pairs, least_count(counts)
        self.seated = pairs.where("n > 1").withColumn("tables", F.lit(1).cast("long"))
        self.customers = saved(spark, self.shared(), "context-tables")
        for sweep in range(PAIR_SWEEPS):
            total = self.customers.agg(F.sum("customers")).first()[0]
            chances = self.customers.withColumn("chance", F.col("customers") / F.lit(total))
            self.seated = saved(spark, self.sweep(chances, sweep), "seated-pairs")
            self.customers = saved(spark, self.shared(), "context-tables")

    def shared(self) -> DataFrame:
        """Words with their tables: as many as tokens, less those that joined a table."""
        joined = F.sum(F.col("n") - F.col("tables"))
        of_word = self.seated.groupBy(F.col("word").alias("id")).agg(joined.alias("as_word"))
        of_context = self.seated.groupBy(F.col("context").alias("id")).agg(joined.alias("as_context"))
        tables = F.col("n") - F.coalesce("as_context", F.lit(0))
        return self.counts.join(of_word, "id", "left").join(of_context, "id", "left").select(
            "word", "id", "n",
            (F.col("n") - F.coalesce("as_word", F.lit(0))).alias("customers"),
            (STRENGTH + self.discount * tables).alias("fresh"),
        )

    def sweep(self, chances: DataFrame, sweep: int) -> DataFrame:
        discount = self.discount

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                context, word, n, weight = (batch[name].to_numpy() for name in ("context", "word", "n", "weight"))
                tables = seat(n, weight, discount, pair_keys(context, word), 200 + sweep)
                yield pa.record_batch({"context": context, "word": word, "n": n, "tables": tables})

        pairs = with_words(self.seated.select("context", "word", "n"), chances, self.least)
        pairs = pairs.select("context", "word", "n", (F.col("chance") * F.col("fresh")).alias("weight"))
        return pairs.mapInArrow(run, "context long, word long, n long, tables long")

    def gain(self) -> Column:
        """What a counted pair adds to the log10 probability of backing off to its word."""
        return F.log10(1 + (F.col("n") - self.discount * F.col("tables")) / (F.col("fresh") * F.col("chance")))

    def gains(self, docs: DataFrame, known: DataFrame) -> DataFrame:
        """doc_id, gain: the gains of the pairs in ``docs``, in any number of rows for each document."""
        spark = docs.sparkSession
        columns = ["context", "word", "n", self.gain().alias("gain")]
        repeated = saved(spark, with_words(self.seated, known, self.least).select(columns), "pair-gains")
        least = least_count(repeated)
        frequent = repeated.where(F.col("n") >= least).toArrow()
        keys = pair_keys(frequent["context"].to_numpy(), frequent["word"].to_numpy())
        order = np.argsort(keys)
        sent = spark.sparkContext.broadcast((keys[order], frequent["gain"].to_numpy()[order]))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, gains = sent.value
            for context, word, doc_id in paired(batches):
                key = pair_keys(context, word)
                at = np.minimum(np.searchsorted(keys, key), max(0, len(keys) - 1))
                found = keys[at] == key if len(keys) else np.zeros(len(key), bool)
                ids, where = np.unique(doc_id[found], return_inverse=True)
                sums, rare = np.bincount(where, gains[at[found]], len(ids)) if len(ids) else np.empty(0), ~found
                own = np.append(np.zeros(rare.sum(), bool), np.ones(len(ids), bool))
                owners = np.append(doc_id[rare], ids)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(owners, mask=owners == NO_ID),
                        "context": np.append(context[rare], ids),
                        "word": np.append(word[rare], ids),
                        "sum": pa.array(np.append(np.zeros(rare.sum()), sums), mask=~own),
                    }
                )

        single = with_words(self.pairs.where("n = 1").withColumn("tables", F.lit(1)), known, self.least).select(columns)
        others = repeated.where(F.col("n") < least).unionByName(single)
        rows = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, context long, word long, sum double")
        pair = F.xxhash64("context", "word").alias("pair")
        # The sums of frequent pairs go with a pair that no text has, a different one for each document.
        own = F.when(F.col("sum").isNull(), F.xxhash64("context", "word")).otherwise(F.xxhash64("doc_id", F.lit("sum")))
        rows = rows.select("doc_id", own.alias("pair"), "sum")
        found = rows.join(others.select(pair, "gain"), "pair", "left")
        return found.groupBy("doc_id").agg(F.sum(F.coalesce("sum", "gain", F.lit(0.0))).alias("gain"))


class Model:
    """Fits the model to counted words and finds the probabilities of tokens."""

    def __init__(self, counts: DataFrame):
        self.spark = counts.sparkSession
        self.counts = counts
        once, twice = (F.count_if(F.col("n") == k) for k in (1, 2))
        self.tokens, self.kinds, once, twice = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), once, twice).first()
        self.discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
        self.samples: list[Sample] = []
        self.spelling: np.ndarray | None = None
        even = np.full((1, BYTES), 1 / BYTES, np.float32), np.zeros(CONTEXTS, np.int32)
        last = Sample(even, self.kinds)
        for sweep in range(SWEEPS):
            last = self.sweep(last, sweep)
            self.samples = [*self.samples, last][-AVERAGED:]

    def new_table(self, tables: int) -> float:
        return STRENGTH + self.discount * tables

    def sweep(self, last: Sample, sweep: int) -> Sample:
        """Seats all tokens given the last sample, then the letters of the words on the tables."""
        sent, discount, weight = self.spark.sparkContext.broadcast(last.spelling), self.discount, self.new_table(last.tables)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(CONTEXTS * BYTES, np.int64)
            all_tables = 0
            for batch in batches:
                found, starts = cells(batch["word"].to_pylist())
                chances = weight * spelling_chances(found, starts, sent.value)
                tables = seat(batch["n"].to_numpy(), chances, discount, batch["key"].to_numpy(), sweep)
                letters = np.diff(starts, append=len(found))
                cell, where = np.unique(found, return_inverse=True)
                total[cell] += np.bincount(where, np.repeat(tables, letters), len(cell)).astype(np.int64)
                all_tables += int(tables.sum())
            cell = np.flatnonzero(total)
            yield pa.record_batch({"cell": np.append(cell, -1), "n": np.append(total[cell], all_tables)})

        keyed = self.counts.withColumn("key", F.xxhash64("word"))
        table = keyed.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow().sort_by("cell")
        cell, n = table["cell"].to_numpy(), table["n"].to_numpy()
        tables = int(n[cell < 0].sum())
        sent.destroy()
        self.spelling = spelling_model(cell[cell >= 0], n[cell >= 0], self.spelling, sweep)
        return Sample(compact(self.spelling), tables)

    def word_chances(self) -> DataFrame:
        """word, n and ``chance`` of a token to be this word."""
        sent = self.spark.sparkContext.broadcast([(s.spelling, self.new_table(s.tables)) for s in self.samples])
        discount, tokens = self.discount, self.tokens

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found, starts = cells(batch["word"].to_pylist())
                n, keys = batch["n"].to_numpy(), batch["key"].to_numpy()
                new = [weight * spelling_chances(found, starts, spelling) for spelling, weight in sent.value]
                tables = [seat(n, weight, discount, keys, SWEEPS + k) for k, weight in enumerate(new)]
                fresh = np.mean(new, axis=0) / (STRENGTH + tokens)
                chance = fresh + (n - discount * np.mean(tables, axis=0)) / (STRENGTH + tokens)
                yield pa.record_batch({"word": batch["word"], "n": batch["n"], "chance": chance})

        keyed = self.counts.withColumn("key", F.xxhash64("word"))
        found = saved(self.spark, keyed.mapInArrow(run, "word binary, n long, chance double"), "word-chances")
        sent.destroy()
        return found

    def unknown_chance(self, known: DataFrame) -> float:
        """What the known words (the result of ``word_chances``) leave: a new table with none of them."""
        return max(1 - (known.agg(F.sum("chance")).first()[0] or 0.0), 0.1 / (STRENGTH + self.tokens))


def score_texts(docs: DataFrame, counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per doc_id: n_tokens, n_known, train_tokens, base_score, score, perplexity.

    ``counts`` and ``pairs`` are the words and pairs to learn from.

    ``base_score`` is the log10 probability under smoothed frequencies of the tokens, ``score``
    that under the model.
    """
    spark = docs.sparkSession
    contexts = Contexts(counts, pairs)
    model = Model(contexts.customers.select("word", F.col("customers").alias("n")))
    chances = model.word_chances()
    unknown = model.unknown_chance(chances)
    # Every token but those of unknown words is also a context, from which the next one may back off.
    backing = F.col("fresh") / (STRENGTH + F.col("n"))
    known = contexts.customers.join(chances.select("word", "chance"), "word")
    known = saved(spark, known.select("word", "id", "n", "chance", "fresh", (F.col("chance") * backing).alias("backed")), "known-words")
    tokens = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    below = tokens + 0.1 * (model.kinds + 1)
    least = contexts.least
    frequent = known.where(F.col("n") >= least).toArrow()
    sent = spark.sparkContext.broadcast([frequent[name].to_pylist() for name in ("word", "n", "backed")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, n, chances = sent.value
        place = {word: i for i, word in enumerate(names)}
        base = np.append(np.log10((np.array(n) + 0.1) / below), 0.0)
        chance = np.append(np.log10(np.array(chances)), 0.0)
        for batch in batches:
            docs_of_rare, rare, times, totals = [], [], [], []
            ids = batch["doc_id"].to_pylist()
            for doc_id, text in zip(ids, batch["text"]):
                row = [*words(text.as_py()), END]
                at = np.array([place.get(word, -1) for word in row])
                rest = Counter(row[i] for i in np.flatnonzero(at < 0))
                totals.append((len(row), int((at >= 0).sum()), float(base[at].sum()), float(chance[at].sum())))
                docs_of_rare += [doc_id] * len(rest)
                rare += rest.keys()
                times += rest.values()
            # The sums over frequent words go with a word that no text has, a different one for each document.
            own = [b"\0 %d" % (doc_id or 0) for doc_id in ids]
            sums = [[0] * len(rare) + list(column) for column in zip(*totals)] or [[]] * 4
            yield pa.record_batch(
                {
                    "doc_id": pa.array(docs_of_rare + ids, pa.int64()),
                    "word": pa.array(rare + own, pa.binary()),
                    "times": pa.array(times + [0] * len(ids), pa.int64()),
                    "n_tokens": pa.array(sums[0], pa.int64()),
                    "n_known": pa.array(sums[1], pa.int64()),
                    "base": pa.array(sums[2], pa.float64()),
                    "frequent": pa.array(sums[3], pa.float64()),
                }
            )

    schema = "doc_id long, word binary, times long, n_tokens long, n_known long, base double, frequent double"
    rows = docs.select("doc_id", "text").mapInArrow(run, schema)
    rest = known.where(F.col("n") < least).select("word", "n", "backed")
    n, chance = F.coalesce("n", F.lit(0)), F.coalesce("backed", F.lit(unknown))
    scored = rows.join(rest, "word", "left").groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(n > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        F.sum(F.col("base") + F.col("times") * F.log10((n + 0.1) / below)).alias("base_score"),
        F.sum(F.col("frequent") + F.col("times") * F.log10(chance)).alias("score"),
    )
    gains = contexts.gains(docs, known).withColumnRenamed("doc_id", "_of")
    scored = scored.join(gains, F.col("doc_id").eqNullSafe(F.col("_of"))).withColumn("score", F.col("score") + F.col("gain")).drop("gain", "_of")
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def held_out_scores(docs: DataFrame) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    counts = saved(docs.sparkSession, count_words(docs.where(~held_out)), "word-counts")
    pairs = saved(docs.sparkSession, count_pairs(docs.where(~held_out)), "pair-counts")
    scored = score_texts(docs, counts, pairs)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
