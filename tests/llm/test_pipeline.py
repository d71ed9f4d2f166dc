"""The stages of the corpus pipeline after one another."""

import os

import corpus_pipeline


def test_stages_pass_documents_on(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        assert 0 < docs.count() <= 2 * before, name


def test_only_told_languages_stay(spark):
    # Texts made up for this test.
    english = "the people of the town went to the market and bought bread for the children"
    rows = [(1, english, "en"), (2, "the children went to the town", None), (3, "Этот текст написан другими буквами", None), (4, "12 34", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.recognised_languages(spark, docs, "").collect()} == {1, 2}
    unnamed = docs.where("lang is null")
    assert corpus_pipeline.recognised_languages(spark, unnamed, "").count() == 3


def test_whole_pipeline(spark, data_root):
    out = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert out.where("n_tokens > 0 and octet_length(token_ids) = 4 * n_tokens").count() == out.count() > 0
