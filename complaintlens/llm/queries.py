"""The corpus operators applied to a folder of Parquet tables.

Each function takes the session and the folder that holds ``documents.parquet``,
``embeddings.parquet`` and ``benchmark.parquet``, and returns one row per document or vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from complaintlens.llm import (
    alignment,
    byte_bpe,
    embedding_dedup,
    importance,
    language,
    line_dedup,
    mixing,
    pitman_yor,
    quality_rules,
    shingle_join,
    token_store,
    weak_labels,
)
from complaintlens.llm import token_counts as counting
from complaintlens.llm.text import vocabulary_file


def documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/documents.parquet")


def token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return counting.token_counts(documents(spark, table_dir), vocabulary_file("byte_bpe_50k.json"))


def embedding_near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings of the same label."""
    return embedding_dedup.near_duplicate_vectors(spark.read.parquet(f"{table_dir}/embeddings.parquet"))


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mixing.mix_sources(documents(spark, table_dir))


def bpe_digests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    return byte_bpe.encoding_digests(documents(spark, table_dir), vocabulary_file("byte_bpe_multi_50k.tiktoken"))


def language_predictions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Language of every document by its text, learned from three quarters of the documents."""
    return language.language_predictions(documents(spark, table_dir))


def weak_label_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality score of every document, learned without labels."""
    return weak_labels.quality_scores(documents(spark, table_dir))


def shingle_near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85 % alike."""
    return shingle_join.shingle_components(documents(spark, table_dir))


def adaptive_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts for quality rules and a verdict by thresholds of each language and source."""
    return quality_rules.quality_verdicts(documents(spark, table_dir))


def language_model_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    return pitman_yor.held_out_scores(documents(spark, table_dir))


def deduplicated_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document without the lines that stand elsewhere, and the number of lines taken out."""
    return line_dedup.deduplicate_lines(documents(spark, table_dir).select("doc_id", "text"))


def target_like_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for likeness to the benchmark texts, with all scores."""
    target = spark.read.parquet(f"{table_dir}/benchmark.parquet")
    return importance.resample(documents(spark, table_dir), target)


def tokenizer_alignment(spark: SparkSession, table_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    files = [vocabulary_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.alignment_statistics(documents(spark, table_dir), *files)


def token_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's place and checksum in binary shards of token ids, read back from them."""
    return token_store.stored_documents(documents(spark, table_dir), vocabulary_file("byte_bpe_50k.json"))
