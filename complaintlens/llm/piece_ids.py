"""Token ids of the pieces of texts (see ``text.pieces``), many new pieces at a time.

A tokenizer spends far longer on starting than on a word. New pieces are therefore joined to
long stretches, encoded together and cut apart again: in a joined stretch, exactly the first
token of each piece begins with a space. Pieces with white space inside or at their end might
be read differently there and are encoded one by one.

Before it merges bytes, a byte-level tokenizer cuts texts into words, numbers and signs, which takes longer than
the merges. If no entry of its vocabulary reaches across such a cut, the merges alone give the same ids.
``PlainEncoder`` encodes plain pieces that way, and those that a single line break joins.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import regex

#: Characters that are encoded together, about. The time for a word grows again in long stretches.
STRETCH_CHARS = 1_000
#: Where byte-level tokenizers cut texts.
_CUTS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_PART = regex.compile("[\udc80-\udcff]+")
#: Plain pieces have nothing but visible ASCII characters and Latin, Greek and Cyrillic letters. An apostrophe is not among
#: them, since contractions are cut off in their own way.
_PLAIN = "[!-&(-~À-ÖØ-öø-ʯΑ-ΡΣ-ώЀ-ҁҊ-ԯ]+"
is_plain = re.compile(_PLAIN).fullmatch
#: Plain pieces, also several with single line breaks between them: a line break before a visible character is cut off alone.
needs_no_cutting = re.compile(rf"{_PLAIN}(?:\n{_PLAIN})*").fullmatch
#: Plain pieces that are encoded together.
PLAIN_AT_ONCE = 128


def joinable(piece: str) -> bool:
    """Whether the piece is read alike alone and between other pieces."""
    return bool(piece) and " " not in piece and not piece[-1].isspace()


def stretches(pieces: list[str], most: int = STRETCH_CHARS) -> Iterator[list[str]]:
    """``pieces`` in runs to be encoded together; one that can't be joined is a run of its own."""
    run, size = [], 0
    for piece in pieces:
        if not joinable(piece):
            yield [piece]
            continue
        run.append(piece)
        size += len(piece)
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run


def starts_of_pieces(ids: list[int], spaced: bytearray, pieces: int) -> list[int]:
    """Where each piece of an encoded stretch starts, and the end of the last one.

    ``spaced`` is 1 for tokens that begin with a space.
    """
    if pieces == 1:
        return [0, len(ids)]
    starts = [at for at, token in enumerate(ids) if spaced[token]]
    if len(starts) != pieces:
        raise ValueError("the tokenizer merges across spaces")
    return [*starts, len(ids)]


def plain_stretches(pieces: list[str]) -> list[list[str]]:
    """Plain pieces in runs to be encoded together."""
    return [pieces[start : start + PLAIN_AT_ONCE] for start in range(0, len(pieces), PLAIN_AT_ONCE)]


def piece_ids(
    encode: Callable[[list[str]], list[list[int]]], spaced: bytearray, runs: list[list[str]], kind: str
) -> Iterator[tuple[str, bytes]]:
    """Each piece of ``runs`` (see ``stretches``) with the ids of " " + piece as integers of the array type ``kind``.

    ``encode`` takes texts that begin with a space.
    """
    width = array(kind).itemsize

    def cut(run: list[str], ids: list[int]) -> Iterator[tuple[str, bytes]]:
        ends = [width * start for start in starts_of_pieces(ids, spaced, len(run))]
        packed = array(kind, ids).tobytes()
        return zip(run, [packed[start:end] for start, end in pairwise(ends)])

    return chain.from_iterable(map(cut, runs, encode([" " + " ".join(run) for run in runs])))


def byte_of_sign() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: visible ones stand for themselves."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def merges_alone_suffice(definition: dict) -> bool:
    """Whether a tokenizer, given as its parsed JSON, reads plain pieces alike with and without cutting them first."""
    model, cutter, signs = definition["model"], definition.get("pre_tokenizer") or {}, byte_of_sign()
    usual = (
        definition.get("normalizer") is None
        and (cutter.get("type"), cutter.get("add_prefix_space"), cutter.get("use_regex", True)) == ("ByteLevel", False, True)
        and model.get("type") == "BPE"
        and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and all(token["special"] for token in definition.get("added_tokens") or [])
        and signs.keys() <= model["vocab"].keys()
    )
    if not usual:
        return False
    special = {token["content"] for token in definition.get("added_tokens") or []}
    for token in model["vocab"].keys() - special:
        # Bytes of a character that the entry has only in part belong to a letter.
        text = _PART.sub("é", bytes(map(signs.__getitem__, token)).decode(errors="surrogateescape"))
        if "'" not in text and len(_CUTS.findall(text)) != 1:
            return False
    return True


class PlainEncoder:
    """Encodes stretches of plain pieces by the merges of a byte-level tokenizer of the ``tokenizers`` library."""

    def __init__(self, definition: bytes, tokenizer):
        from tokenizers import Tokenizer

        self.usable = merges_alone_suffice(json.loads(definition))
        self.merges = Tokenizer(tokenizer.model)
        self.signs = {byte: sign for sign, byte in byte_of_sign().items()}

    def encode(self, texts: list[str]) -> list[list[int]]:
        signs = [text.encode().decode("latin-1").translate(self.signs) for text in texts]
        return [found.ids for found in self.merges.encode_batch_fast(signs, add_special_tokens=False)]
