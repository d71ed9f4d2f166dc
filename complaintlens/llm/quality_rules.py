"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs reject good texts of one source and keep bad ones of another. Here each
measure of a document is compared with a fence around the middle half of its own language
and source:

    lower quartile - FENCE * spread  <=  measure  <=  upper quartile + FENCE * spread

The quartiles come from mergeable quantile sketches: counts of logarithmic bins, in which a
value is at most 2 % off. Adding the counts of two sketches gives the sketch of both, so
languages and the whole corpus get theirs from the sources'. The quartiles of a source are
drawn towards those of its language, and the language's towards the corpus's, the more the fewer
documents there are. So no verdict hangs on one document more or less. All steps are DataFrame functions.

Defined results: a null text has no words and fails; null languages and sources are groups
of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.llm.text import saved

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
#: Neighbouring bins of a sketch differ by this factor.
BIN_FACTOR = 1.02
#: Values below this share the lowest bin.
SMALLEST = 0.001
FENCE = 3.0
#: The least spread that a measure is granted, so that a very uniform source rejects nothing for small differences.
LEAST_SPREAD = {"word_length": 0.5, "symbols_per_word": 0.05, "duplicate_lines": 0.13, "repeated_words": 0.1}
#: A group of so many documents counts as much as the wider group around it.
EVEN_DOCUMENTS = 100


def word_array(text: Column) -> Column:
    """The runs of characters other than white space."""
    return F.array_remove(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")


def repeated_place(pair: Column, k: Column) -> Column:
    """The position of the k-th pair of the sorted column ``pairs`` (hash, position) if a neighbour has its hash."""
    before = (k > 0) & (F.get("pairs", k - 1)["h"] == pair["h"])
    return F.when(before | (F.get("pairs", k + 1)["h"] == pair["h"]), pair["i"])


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang, source) with its counts in place of the text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0)
    rows = docs.select(
        "doc_id",
        "lang",
        "source",
        word_array(text).alias("words"),
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    windows = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)),
    )
    rows = rows.select(
        "doc_id", "lang", "source", "word_chars", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    # Most texts repeat no window, which their number of distinct windows shows.
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    pairs = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("pairs", F.when(some, pairs)).drop("windows")
    rows = rows.withColumn("places", F.sort_array(F.array_compact(F.transform("pairs", repeated_place)))).drop("pairs")
    gaps = F.transform("places", lambda p, k: F.least(F.coalesce(F.get("places", k + 1) - p, F.lit(3)), F.lit(3)))
    covered = F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("places")


def measures() -> dict[str, Column]:
    """The measures that get adaptive thresholds, from the counts of ``with_measures``."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_lines": F.col("n_dup_lines") / lines,
        "repeated_words": F.col("n_repeat_words") / words,
    }


def sketches(counted: DataFrame) -> DataFrame:
    """lang, source, measure, bin, n: a quantile sketch of each measure per language and source."""
    pairs = F.explode(F.create_map(*[x for name, value in measures().items() for x in (F.lit(name), value)]))
    bins = F.floor(F.log(F.greatest("value", F.lit(SMALLEST))) / F.log(F.lit(BIN_FACTOR)))
    return (
        counted.select("lang", "source", pairs.alias("measure", "value"))
        .groupBy("lang", "source", "measure", bins.alias("bin"))
        .agg(F.count("*").alias("n"))
    )


LEVELS = ("of_source", "of_language", "of_corpus")


def levels() -> Column:
    """The groups whose sketches a language and source add to: their own, the language's and the whole corpus."""
    none = F.lit(None).cast("string")
    rows = [(0, F.col("lang"), F.col("source")), (1, F.col("lang"), none), (2, none, none)]
    return F.array(*[F.struct(F.lit(k).alias("level"), a.alias("lang"), b.alias("source")) for k, a, b in rows])


def drawn_towards(own: Column, wider: Column, documents: Column) -> Column:
    """``own`` moved towards ``wider``, by a share that fades as ``documents`` grow."""
    return (documents * own + EVEN_DOCUMENTS * wider) / (documents + EVEN_DOCUMENTS)


def fences(bins: DataFrame) -> DataFrame:
    """lang, source, fence: the lowest and highest value allowed for each measure."""
    grouped = bins.withColumn("group", F.explode(levels()))
    merged = grouped.groupBy("group", "measure", "bin").agg(F.sum("n").alias("n"))
    own = Window.partitionBy("group", "measure")
    ranked = merged.withColumns({"upto": F.sum("n").over(own.orderBy("bin")), "all": F.sum("n").over(own)})
    quartiles = ranked.groupBy("group", "measure").agg(
        F.struct(
            F.min(F.when(F.col("upto") >= 0.25 * F.col("all"), F.col("bin"))).alias("q1"),
            F.min(F.when(F.col("upto") >= 0.75 * F.col("all"), F.col("bin"))).alias("q3"),
            F.max("all").alias("documents"),
        ).alias("found")
    )
    at_level = [F.max(F.when(F.col("group.level") == k, F.col("found"))).alias(name) for k, name in enumerate(LEVELS)]
    members = grouped.select("lang", "source", "group").distinct()
    found = members.join(quartiles, "group").groupBy("lang", "source", "measure").agg(*at_level)

    def value(quartile: str) -> Column:
        source, language, corpus = (F.col(name)[quartile] for name in LEVELS)
        language = drawn_towards(language, corpus, F.col("of_language.documents"))
        return F.pow(F.lit(BIN_FACTOR), drawn_towards(source, language, F.col("of_source.documents")) + 0.5)

    least = F.create_map(*[F.lit(x) for pair in LEAST_SPREAD.items() for x in pair])
    reach = FENCE * F.greatest(F.col("q3") - F.col("q1"), least[F.col("measure")])
    limits = F.struct((F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high"))
    return (
        found.withColumns({"q1": value("q1"), "q3": value("q3")})
        .groupBy("lang", "source")
        .agg(F.struct(*[F.max(F.when(F.col("measure") == name, limits)).alias(name) for name in LEAST_SPREAD]).alias("fence"))
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per document: its counts, ``base_failed`` (too short or mostly repeated) and ``kept``."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = with_measures(docs).withColumn("base_failed", failed)
    counted = saved(docs.sparkSession, counted, "quality-counts")
    groups = fences(sketches(counted.where(~F.col("base_failed"))))
    groups = groups.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "fence")
    inside = [
        value.between(F.col(f"fence.{name}.low"), F.col(f"fence.{name}.high")) for name, value in measures().items()
    ]
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return counted.join(groups, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce(~F.col("base_failed") & reduce(lambda a, b: a & b, inside), F.lit(False)).alias("kept"),
    )
