"""Token counts and byte-level BPE against the libraries that define them."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from complaintlens.llm import byte_bpe
from complaintlens.llm.text import pieces, vocabulary_file
from complaintlens.llm.token_counts import spliced_count, text_counter, token_counts

#: Invented for the tests: odd white space, special strings, contractions, several scripts.
PARTS = [
    "word", " the", "  ", "\n", " \n ", "\t", "don't", "we'll", "'", "'l", "1234", " 99", "<|endoftext|>", "<|endof",
    "text|>", "é", "ß", "日本語", "\U0001f600", " ", " ", "...", " --", "x" * 50, "\x1c", "\x85", "A", "",
]
TEXTS = ["", " ", "a", " a", "a ", "a  b", "\n\n a"] + [
    "".join(random.Random(seed).choices(PARTS, k=seed % 60 + 1)) for seed in range(400)
]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary_file("byte_bpe_50k.json").decode())


@pytest.fixture(scope="module")
def reference():
    import tiktoken

    ranks = byte_bpe.read_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_pieces_rebuild_the_text():
    assert all(" ".join(pieces(text)) == text for text in TEXTS)


def test_short_texts_count_as_the_library_counts(tokenizer):
    count = text_counter(vocabulary_file("byte_bpe_50k.json"))
    assert [count(t) for t in TEXTS] == [len(tokenizer.encode(t, add_special_tokens=False)) for t in TEXTS]


@pytest.mark.parametrize("chunk, overlap", [(40, 4), (64, 16), (200, 20)])
def test_spliced_chunks_count_as_the_whole_text(tokenizer, chunk, overlap):
    texts = TEXTS + ["x" * 1000, " " * 1000, "ab " * 500, "x" * 300 + " y" * 300, "<|endoftext|>" * 50]
    for text in texts:
        assert spliced_count(tokenizer, text, chunk, overlap) == len(tokenizer.encode(text, add_special_tokens=False))


def test_token_counts_of_a_table(spark, tokenizer):
    texts = [None, *TEXTS, "the word " * 20_000]
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    for row in token_counts(docs, vocabulary_file("byte_bpe_50k.json")).collect():
        text = texts[row.doc_id] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 512)
    assert token_counts(docs.limit(0), vocabulary_file("byte_bpe_50k.json")).count() == 0


def test_merge_replay_gives_the_reference_ids(reference):
    encoder = byte_bpe.encoder_for(vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    texts = TEXTS + ["ab" * 3000, "aaaa" * 200, "thethethe" * 30]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)


def test_lower_merges_that_come_up_later_go_first():
    # Made-up ranks under which merging "ab" makes the lower merge "abcd" possible.
    words = [b"a", b"b", b"c", b"d", b"cd", b"abcd", b"ab"]
    import tiktoken

    ranks = {w: i for i, w in enumerate(words)} | {bytes([b]): 100 + b for b in range(256) if bytes([b]) not in words}
    own = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    tests = ["abcdab", "ababcdcdab", "abab", "cdabcdab"]
    got = byte_bpe.MergeReplay(ranks).encode([t.encode() for t in tests])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [own.encode_ordinary(t) for t in tests]


def test_digests_round_trip(spark, reference):
    texts = [None, *TEXTS]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in byte_bpe.encoding_digests(docs, vocabulary_file("byte_bpe_multi_50k.tiktoken")).collect():
        text = texts[row.doc_id] or ""
        ids = reference.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_rows_of_ids_are_decoded_together(reference):
    definition = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.tokens_by_rank(definition)
    assert byte_bpe.tokens_by_rank(definition) is tokens  # made once per process, not once per task
    texts = ["", "a", "naïve words\n\n of 3 kinds", "", "的 😀 end", ""]
    rows = [None, *(np.array(reference.encode(text), "<u4").tobytes() for text in texts)]
    for part in (rows, rows[2:5], rows[:2], []):
        expected = [b"", *map(str.encode, texts)][rows.index(part[0]) if part else 0 :][: len(part)]
        assert byte_bpe.decoded(pa.array(part, pa.binary()), tokens).to_pylist() == expected
    some = pa.array(rows, pa.binary())
    assert byte_bpe.decoded(some.slice(3, 3), tokens).to_pylist() == [text.encode() for text in texts[2:5]]
