"""A corpus pipeline: from documents to token ids, ready for training.

Each stage takes the documents that the one before left, written as Parquet in between:

1. ``language``: documents in no recognisable language go;
2. ``lines``: lines that stand elsewhere go, and documents of which nothing is left;
3. ``near duplicates``: one document of each group of near duplicates stays;
4. ``mix``: documents are left out or repeated so that sources reach their target weights;
5. ``encode``: texts become token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.llm import byte_bpe, language, line_dedup, mixing, shingle_join
from complaintlens.llm.text import WORD, saved, vocabulary_file


#: Texts held out from learning score 0.43 or more, those in a script that no profile has 0.07 or less.
LEAST_LANGUAGE_SCORE = 0.2


def recognised_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language that can be told; profiles are learned from all that name theirs.

    If no document with a letter names its language, there is nothing to tell by and all stay.
    """
    if docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).isEmpty():
        return docs
    found = language.identify_languages(docs, F.col("lang").isNotNull())
    told = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(told).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those that consisted of such lines only are left out."""
    left = line_dedup.deduplicate_lines(docs)
    some = (F.col("n_dropped") == 0) | F.col("text").rlike(WORD)
    return left.where(some).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return shingle_join.without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with token ids (little-endian unsigned 32-bit integers) in place of their text."""
    ids = byte_bpe.encode_texts(docs, vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    return ids.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language", recognised_languages),
    ("lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("mix", mixed_sources),
    ("encode", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
