"""The strict time parser against an independent Python reading of the same rule."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripscope.functions.parsing import parse_double, parse_int, parse_timestamp

LAYOUT = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
# Printable ASCII plus blanks and tabs, so both sides agree on what white space is.
ASCII = st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=126) | st.sampled_from(" \t"), max_size=20)


def python_parse(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    s = text.strip(" \t\n\r\f\v")
    if not LAYOUT.match(s):
        return None
    try:
        value = dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return value if int(s[17:19]) <= 59 else None


def _two(n: int, pad: bool) -> str:
    return f"{n:02d}" if pad else str(n)


times = st.builds(
    lambda y, mo, d, h, mi, s, sep, tsep, pad, ws: (
        ws
        + f"{y:04d}{sep}{_two(mo, pad)}{sep}{_two(d, pad)}{tsep}{_two(h, pad)}:{_two(mi, pad)}:{_two(s, pad)}"
        + ws
    ),
    st.integers(1900, 2100),
    st.integers(0, 13),
    st.integers(0, 32),
    st.integers(0, 25),
    st.integers(0, 61),
    st.integers(0, 61),
    st.sampled_from(["-", "-", "-", "/"]),
    st.sampled_from([" ", " ", " ", "T"]),
    st.sampled_from([True, True, True, False]),
    st.sampled_from(["", "", " ", "\t"]),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(times, st.none(), ASCII), min_size=50, max_size=120))
def test_time_parser_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r["t"] for r in df.select(parse_timestamp(F.col("s")).alias("t")).collect()]
    assert got == [python_parse(t) for t in texts]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(st.integers(-(2**31), 2**31 - 1).map(str), ASCII, st.none()), min_size=30))
def test_integer_parser_accepts_exactly_plain_integers(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r["v"] for r in df.select(parse_int(F.col("s")).alias("v")).collect()]
    for text, value in zip(texts, got):
        stripped = text.strip(" \t\n\r\f\v") if text is not None else None
        if stripped is not None and re.fullmatch(r"[+-]?[0-9]+", stripped) and -(2**31) <= int(stripped) < 2**31:
            assert value == int(stripped), text
        elif stripped is None or not re.fullmatch(r"[+-]?[0-9]+", stripped):
            assert value is None, text


def test_numbers_are_written_as_decimals_or_with_an_exponent(spark):
    good = {"12.5": 12.5, " 12.5\t": 12.5, "-.5": -0.5, "5.": 5.0, "+1e3": 1000.0, "1.5E-2": 0.015, "Infinity": float("inf"), "0012": 12.0}
    bad = ["12.5d", "12.5f", "12.5D ", "1F", "0x1p3", "0X10", "", " ", "-", "1,5", "1e", None]
    df = spark.createDataFrame([(t,) for t in [*good, *bad]], "s string")
    assert [r["v"] for r in df.select(parse_double(F.col("s")).alias("v")).collect()] == [*good.values(), *[None] * len(bad)]
