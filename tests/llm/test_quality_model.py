"""The weakly labelled quality scorer on made-up votes and on labelled documents."""

import os
import random

import numpy as np

from complaintlens.llm import weak_labels
from complaintlens.llm.queries import weak_label_quality


def test_estimates_find_the_accurate_labellers():
    # Made-up votes: two labellers right in 95 % of cases, two in 60 %, all silent at times.
    draw = np.random.default_rng(7)
    truth = draw.random(20_000) < 0.7
    columns = []
    for accuracy in (0.95, 0.95, 0.6, 0.6):
        right = draw.random(len(truth)) < accuracy
        given = np.where(truth == right, weak_labels.GOOD, weak_labels.BAD)
        columns.append(np.where(draw.random(len(truth)) < 0.2, weak_labels.ABSTAIN, given))
    patterns, where, counts = np.unique(np.stack(columns, axis=1), axis=0, return_inverse=True, return_counts=True)
    chance = weak_labels.estimate(patterns, counts)[where.ravel()]
    assert ((chance > 0.5) == truth).mean() > 0.93


def test_odd_texts_have_scores(spark):
    texts = [None, "", " \n", "word", "\U0001f600 é\x00", "### " * 30_000, "Some words make a sentence. " * 20]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = weak_labels.quality_scores(docs).collect()
    assert len(got) == len(texts) and all(0 <= r.score <= 1 and 0 <= r.posterior <= 1 for r in got)
    assert weak_labels.quality_scores(docs.limit(0)).count() == 0


def test_texts_of_no_or_few_words_are_not_kept(spark):
    # Made-up sentences among empty and very short texts.
    draw = random.Random(3)
    common = "the people of town went to market and bought some bread for their children before rain came".split()
    texts = [". ".join(" ".join(draw.choices(common, k=9)).capitalize() for _ in range(6)) + "." for _ in range(200)]
    short = [None, "", " \n", "word", "Two words"] * 6
    docs = spark.createDataFrame(list(enumerate(texts + short)), "doc_id long, text string")
    kept = {r.doc_id for r in weak_labels.quality_scores(docs).collect() if r.kept}
    assert kept == set(range(200))


def test_scores_agree_with_labels_never_seen(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = weak_label_quality(spark, folder).join(labels, "doc_id").collect()
    score, good = np.array([r.score for r in rows]), np.array([r.quality == 1 for r in rows])
    ranks = np.argsort(np.argsort(score)) + 1
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    print("area under the curve", area, "kept of good and bad", (score[good] >= 0.5).mean(), (score[~good] >= 0.5).mean())
    assert area > 0.85
    assert (score[good] >= 0.5).mean() > 0.95
