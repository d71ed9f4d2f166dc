"""Parsing of complaint IDs and dates from raw text, as Catalyst expressions.

Three rules coexist because three stages of the workflow define them differently:

* staging IDs (``parse_complaint_id``): drop one trailing ``.0``, read the rest as a
  number and round half up to an integer;
* export IDs (``parse_export_id``): strip, drop one trailing ``.0``, then accept only
  1 to 18 ASCII digits;
* dates: the warehouse accepts only strict ``yyyy-MM-dd`` (``parse_strict_date``); the
  raw export also accepts an ISO time with a UTC offset and is read as a UTC day
  (``parse_export_date_utc``).

Everything is written with built-in functions and epoch arithmetic, so results do not
depend on the session time zone and never leave the JVM.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, strip_whitespace

# A plain decimal number with optional sign, fraction and exponent, in ASCII digits.
_NUMBER_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"
_EXPORT_ID_PATTERN = r"^[0-9]{1,18}$"


def parse_complaint_id(c: Column | str) -> Column:
    """Staging ID: one trailing '.0' removed, read as a number, rounded half up; else null."""
    text = F.regexp_replace(col_of(c), r"\.0$", "")
    number = F.when(text.rlike(_NUMBER_PATTERN), F.trim(text))
    return number.try_cast("decimal(38,0)").try_cast("bigint")


def parse_export_id(c: Column | str) -> Column:
    """Export ID: stripped, one trailing '.0' removed, then 1-18 ASCII digits; else null."""
    text = F.regexp_replace(strip_whitespace(c), r"\.0$", "")
    return F.when(text.rlike(_EXPORT_ID_PATTERN), text.cast("bigint"))


def parse_strict_date(c: Column | str) -> Column:
    """A real calendar day written exactly as yyyy-MM-dd, else null.

    The strict parser already rejects short fields, signs and non-ASCII digits; the
    length guard rejects extra characters, so no regular expression runs per row.
    """
    c = col_of(c)
    return F.when(F.length(c) == 10, F.try_to_date(c, "yyyy-MM-dd"))


def parse_export_date_utc(c: Column | str) -> Column:
    """The UTC calendar day of an export date, else null.

    Accepts ``yyyy-MM-dd`` (taken as UTC midnight) or ``yyyy-MM-ddThh:mm:ss±hh:mm``.
    The timestamped form is parsed strictly to an instant, and its UTC day is taken
    from epoch seconds, so a late evening time west of UTC moves to the next day and
    the session time zone plays no part.
    """
    c = col_of(c)
    n = F.length(c)
    offset_sign = F.substring(c, 20, 1)
    instant = F.when(
        (n == 25) & offset_sign.isin("+", "-"),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))
    return F.coalesce(parse_strict_date(c), utc_day)


def text_in_window(c: Column | str, start: date, end: date, slack_days: int = 0) -> Column:
    """Whether a date's text may lie in the half-open window [start, end).

    ISO dates sort as text, so the scan can skip what its statistics rule out, which it can't by a parsed
    date. The exact rule still has to follow. ``slack_days`` widens both ends, for texts
    with a time and offset, whose UTC day may be the day before or after.
    """
    slack = timedelta(days=slack_days)
    return (col_of(c) >= (start - slack).isoformat()) & (col_of(c) < (end + slack).isoformat())


def parse_month_start(c: Column | str) -> Column:
    """First day of a 'yyyy-MM' month label, or null when the label is not a real month."""
    return parse_strict_date(F.concat(col_of(c), F.lit("-01")))
