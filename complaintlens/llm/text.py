"""Helpers shared by the operators on text."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.storage import new_run_dir

#: White space inside words is never cut: words are runs of other characters than these.
WORD = r"[^\x20\x09-\x0D]+"

_SPACE_BEFORE_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S) ")


def words(text: str | None) -> list[bytes]:
    """The words of a text as lower-case (A-Z only) UTF-8 bytes; none for null.

    ``bytes.split`` cuts at exactly the six characters that ``WORD`` leaves out, and
    ``bytes.lower`` changes no other letters than A-Z.
    """
    return text.encode().lower().split() if text else []


def pieces(text: str) -> list[str]:
    """``text`` cut before every space that follows a visible character.

    The space itself is left out: every piece but the first stands for " " + piece.
    Byte-level tokenizers split texts by a pattern that takes a space only as the first
    character of a match or within a run of white space, so each of these cuts is also
    a cut of theirs, and the pieces can be encoded one by one.
    """
    return _CUT.split(text) if _SPACE_BEFORE_SPACE.search(text) else text.split(" ")


def unused(name: str, columns: list[str]) -> str:
    """``name``, with underscores before it until no column is called so."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder`` (by default the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def saved(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that lost executors don't recompute it."""
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(ids: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``ids``, a saved table of single numbers, marked for broadcast if it has at most ``most`` rows (some 20 MB)."""
    return F.broadcast(ids) if ids.count() <= most else ids
