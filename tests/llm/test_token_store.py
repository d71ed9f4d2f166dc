"""Shards of token ids: round trips through the files, and the perfect hash."""

import os
import random
import tempfile
from zlib import crc32

import numpy as np
import pytest

from complaintlens.llm import token_store
from complaintlens.llm.text import vocabulary_file

#: Invented for the tests: odd white space, special strings, several scripts.
PARTS = ["word", " the", "  ", "\n", " \n ", "\t", "don't", "1234", "<|endoftext|>", "<|endof", "é", "日本語", "\x1c", "\x85", "x" * 50]
TEXTS = [None, "", " ", "a", " a", "a ", "plain words " * 20_000] + [
    "".join(random.Random(seed).choices(PARTS, k=seed % 40 + 1)) for seed in range(300)
]


@pytest.fixture(scope="module")
def definition():
    return vocabulary_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected(definition):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode())
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for t in TEXTS]


@pytest.mark.parametrize("count", [0, 1, 2, 1000, 50_000])
def test_perfect_hash_numbers_every_key_once(count):
    keys = np.unique(np.random.default_rng(count).integers(-(2**63), 2**63 - 1, count))
    assert sorted(token_store.PerfectHash.of(keys).numbers(keys).tolist()) == list(range(len(keys)))


def test_documents_come_back_from_the_files(spark, definition, expected):
    ids = random.Random(1).sample(range(-1000, 10_000), len(TEXTS))
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, TEXTS)], "doc_id long, text string, start int")
    got = {r.doc_id: r for r in token_store.stored_documents(docs, definition).collect()}
    start = 0
    for i, tokens in sorted(zip(ids, expected)):
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(tokens) // 4, crc32(tokens))
        start += len(tokens) // 4


def test_small_shards_repeated_and_missing_ids(spark, definition, expected):
    ids = [None, None, 5, 5, 5, -7, 9, *range(100, 93 + len(TEXTS))]
    docs = spark.createDataFrame(list(zip(ids, TEXTS)), "doc_id long, text string")
    folder = tempfile.mkdtemp(prefix="shards-")
    shards = token_store.write_shards(docs, definition, folder, shard_tokens=50)
    assert shards.count() > 50 and shards.agg({"documents": "sum"}).first()[0] == len(TEXTS)
    assert len(os.listdir(folder)) == 2 * shards.count()
    wanted = spark.createDataFrame([(None,), (5,), (5,), (9,), (10,), (-(2**62),), (2**62,)], "doc_id long")
    found = sorted((r.doc_id is None, r.doc_id, bytes(r.token_ids)) for r in token_store.read_documents(shards, folder, wanted).collect())
    assert found == sorted((i is None, i, tokens) for i, tokens in zip(ids, expected) if i in (None, 5, 9))


def test_no_documents_give_no_shards(spark, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_store.stored_documents(docs, definition).count() == 0
