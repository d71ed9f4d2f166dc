"""Plain pieces are encoded by merges alone, with the ids that the whole tokenizer gives."""

import json
import random

import pytest

from complaintlens.llm import piece_ids
from complaintlens.llm.text import vocabulary_file


@pytest.fixture(scope="module")
def definition():
    return vocabulary_file("byte_bpe_50k.json")


def test_plain_pieces_get_the_ids_of_the_tokenizer(definition):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode())
    plain = piece_ids.PlainEncoder(definition, tokenizer)
    assert plain.usable
    draw = random.Random(5)
    parts = ["the", "ing", "É", "ß", "Ж", "ώ", "12", "3", ".", ",", "--", "_", "(", "Bar", "q"]
    pieces = ["".join(draw.choices(parts, k=draw.randint(1, 9))) for _ in range(3_000)]
    assert all(map(piece_ids.is_plain, pieces))
    texts = ["".join([" " + piece for piece in run]) for run in piece_ids.plain_stretches(pieces)]
    assert plain.encode(texts) == [found.ids for found in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_line_breaks_between_plain_pieces_need_no_cutting(definition):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode())
    plain = piece_ids.PlainEncoder(definition, tokenizer)
    draw = random.Random(6)
    parts = ["the", "ing", "É", "Ж", "12", ".", ",", "--", "Bar", "q"]
    lines = ["".join(draw.choices(parts, k=draw.randint(1, 5))) for _ in range(4_000)]
    pieces = ["\n".join(lines[i : i + 1 + i % 3]) for i in range(3_000)]
    assert all(map(piece_ids.needs_no_cutting, pieces))
    assert not any(map(piece_ids.needs_no_cutting, ["", "\n", "a\n", "\na", "a\n\nb", "a\r\nb", "a\tb", "a\n b", "it's\na", "a\n的"]))
    texts = ["".join([" " + piece for piece in run]) for run in piece_ids.plain_stretches(pieces)]
    assert plain.encode(texts) == [found.ids for found in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_contractions_white_space_and_other_scripts_are_not_plain():
    assert not any(map(piece_ids.is_plain, ["", "it's", "a b", "a\nb", "的", "x²", "é", " "]))


@pytest.mark.parametrize("change", [
    lambda d: d["model"]["vocab"].update({"e,": 50_300}),  # reaches from a word to the sign after it
    lambda d: d["model"]["vocab"].update({",Ġ": 50_300}),
    lambda d: d.update(normalizer={"type": "Lowercase"}),
    lambda d: d["pre_tokenizer"].update(add_prefix_space=True),
    lambda d: d["model"].update(ignore_merges=True),
])
def test_merges_do_not_suffice_for_other_tokenizers(definition, change):
    other = json.loads(definition)
    assert piece_ids.merges_alone_suffice(other)
    change(other)
    assert not piece_ids.merges_alone_suffice(other)
