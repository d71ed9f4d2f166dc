"""Parsing expressions against plain-Python statements of the same rules, on generated text."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from complaintlens.functions import parsing, text

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

digits = st.text(alphabet="0123456789", min_size=1, max_size=20)
id_like = st.one_of(
    digits,
    digits.map(lambda s: s + ".0"),
    digits.map(lambda s: " " + s + " "),
    digits.map(lambda s: s + ".5"),
    st.sampled_from(["abc", "N/A", "#REF!", "1e9", "12.00", "-3.5", ".0", "", "x1", "\t7\n", "1.0.0"]),
    st.text(max_size=6),
)


def staging_id(v):
    if v is None:
        return None
    t = v[:-2] if v.endswith(".0") else v
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", t):
        return None
    try:
        n = int(Decimal(t.strip()).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    except InvalidOperation:
        return None
    return n if -(2**63) <= n < 2**63 and len(str(abs(n))) <= 38 else None


def export_id(v):
    if v is None:
        return None
    t = v.strip()
    t = t[:-2] if t.endswith(".0") else t
    return int(t) if re.fullmatch(r"[0-9]{1,18}", t) else None


@SETTINGS
@given(st.lists(id_like, min_size=1, max_size=40))
def test_id_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(parsing.parse_complaint_id("v").alias("a"), parsing.parse_export_id("v").alias("b")).collect()
    assert [r.a for r in got] == [staging_id(v) for v in values]
    assert [r.b for r in got] == [export_id(v) for v in values]


days = st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2035, 12, 31))
times = st.times()
offsets = st.integers(min_value=-14 * 60, max_value=14 * 60)


def render(day, time, offset, kind):
    if kind == 0:
        return day.isoformat()
    sign = "-" if offset < 0 else "+"
    hh, mm = divmod(abs(offset), 60)
    stamp = f"{day.isoformat()}T{time.strftime('%H:%M:%S')}{sign}{hh:02d}:{mm:02d}"
    if kind == 1:
        return stamp
    if kind == 2:
        return stamp[:-6]
    return stamp.replace("-", "/", 1)


def utc_day(v):
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2}):(\d{2})([+-])(\d{2}):(\d{2}))?", v)
    if not m:
        return None
    try:
        day = dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None
    if m[4] is None:
        return day
    local = dt.datetime.combine(day, dt.time(int(m[4]), int(m[5]), int(m[6])))
    offset = dt.timedelta(hours=int(m[8]), minutes=int(m[9])) * (-1 if m[7] == "-" else 1)
    return (local - offset).date()


@SETTINGS
@given(st.lists(st.tuples(days, times, offsets, st.integers(min_value=0, max_value=3)), min_size=1, max_size=40))
def test_export_dates_match_python(spark, cases):
    values = [render(*c) for c in cases]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(parsing.parse_export_date_utc("v").alias("d")).collect()]
    assert got == [utc_day(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=8), st.sampled_from(["nan", "None", " NA ", "　x "])),
                min_size=1, max_size=40))
def test_category_cleaning_matches_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.c for r in df.select(text.prepared_category("v").alias("c")).collect()]
    want = []
    for v in values:
        s = None if v is None else v.strip()
        want.append("Unknown" if s is None or s in ("", "nan", "None") else s)
    assert got == want
