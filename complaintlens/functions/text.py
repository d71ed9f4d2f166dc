"""Column expressions that clean category text.

Two cleaning dialects exist on purpose. The preparation pass strips every kind of
surrounding white space and maps a handful of null-like tokens to ``Unknown``; the
warehouse staging pass trims only spaces and maps empty or null to ``Unknown``. Both
are pure Catalyst expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that the raw-export reader treats as missing (the pandas 2.x
# default NA tokens), matched against the exact, unstripped cell text.
SOURCE_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Category values that the preparation pass turns into 'Unknown' after stripping.
PREPARED_UNKNOWN_TOKENS = ("", "nan", "None")

# Tokens that the landing load reads as null in every column.
LANDING_NULL_TOKENS = ("", "NULL")

# Characters that Python's str.strip() removes: ASCII white space, the four
# information separators, and the Unicode space characters.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

UNKNOWN = "Unknown"


def col_of(c: Column | str) -> Column:
    """A column for a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str, tokens=SOURCE_NULL_TOKENS) -> Column:
    """Null when the cell equals one of ``tokens`` exactly, else the cell unchanged."""
    c = col_of(c)
    return F.when(~c.isin(list(tokens)), c)


def strip_whitespace(c: Column | str) -> Column:
    """Remove surrounding white space the way Python's ``str.strip()`` does."""
    return F.btrim(col_of(c), F.lit(PY_WHITESPACE))


def prepared_category(c: Column | str) -> Column:
    """Preparation rule: strip; empty, 'nan', 'None' or null become 'Unknown'."""
    s = strip_whitespace(c)
    return F.when(s.isNull() | s.isin(list(PREPARED_UNKNOWN_TOKENS)), F.lit(UNKNOWN)).otherwise(s)


def blank_to_unknown(c: Column | str) -> Column:
    """Staging rule: trim spaces; empty or null become 'Unknown'; case is kept."""
    return F.coalesce(F.nullif(F.trim(col_of(c)), F.lit("")), F.lit(UNKNOWN))


def normalize_state(c: Column | str) -> Column:
    """Staging state rule: trim, upper-case, then empty or null become 'Unknown'."""
    return F.coalesce(F.nullif(F.upper(F.trim(col_of(c))), F.lit("")), F.lit(UNKNOWN))


def normalize_yes_no(c: Column | str) -> Column:
    """Case-insensitive, trimmed Yes/No; anything else is 'Unknown'."""
    v = F.upper(F.trim(col_of(c)))
    return F.when(v == "YES", F.lit("Yes")).when(v == "NO", F.lit("No")).otherwise(F.lit(UNKNOWN))


def parse_flag(c: Column | str) -> Column:
    """1 for 1/TRUE/YES, 0 for 0/FALSE/NO (trimmed, any case), else null."""
    v = F.upper(F.trim(col_of(c)))
    return (
        F.when(v.isin("1", "TRUE", "YES"), F.lit(1))
        .when(v.isin("0", "FALSE", "NO"), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )
