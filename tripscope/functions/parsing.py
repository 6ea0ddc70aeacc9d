"""Strict parsing of the text fields of a trip line.

Every parser returns null instead of failing, so a query can decide per
line whether a bad value drops, rejects or fails it. All are built-in
column expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripscope.config import TIME_FORMAT

# Exactly yyyy-MM-dd HH:mm:ss with months 01-12, days 01-31, hours 00-23,
# minutes and seconds 00-59 (so no leap second slips in), from year 0001 on.
_TIME_PATTERN = (
    r"^(?!0000)[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
)


# Characters treated as surrounding white space.
_WHITESPACE = " \t\n\r\f\u000b"


def strip(c: Column) -> Column:
    """Remove surrounding white space (blanks, tabs, line ends)."""
    return F.btrim(c, F.lit(_WHITESPACE))


def parse_int(c: Column) -> Column:
    """Text to int, or null. Accepts an optional sign; '1.0' and '1e3' are not integers.

    Spark's cast already ignores surrounding white space.
    """
    return c.try_cast("int")


def parse_double(c: Column) -> Column:
    """Text to double, or null. Accepts decimal and exponent notation, NaN and Infinity.

    Spark's cast also reads Java's literals, such as '12.5d' and '0x1p3'. These
    are not numbers here: an x or a d never is part of one, and an f only of
    Infinity. Plain searches are several times as fast as a pattern.
    """
    literal = c.contains("d") | c.contains("D") | c.contains("x") | c.contains("X")
    literal = literal | ((c.contains("f") | c.contains("F")) & ~c.rlike("(?i)inf"))
    return F.when(~literal, c.try_cast("double"))


def parse_timestamp(c: Column, *, stripped: bool = False) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' as a wall-clock TIMESTAMP_NTZ, or null.

    The value must be exactly that layout (a 'T' separator, fractions or a
    missing zero do not parse) and a real calendar date and time; anything
    else gives null, never an error. The value is read as wall-clock time,
    so a time inside a daylight-saving gap keeps its hour whatever the
    session time zone. Pass ``stripped=True`` when white space is already
    removed.
    """
    s = c if stripped else strip(c)
    fmt = F.lit(TIME_FORMAT)
    # The pattern admits only real times; days 29 to 31 also need the month
    # to have them, which only those rows pay a trial parse to check.
    short_day = F.substring(s, 9, 2) <= F.lit("28")
    valid = s.rlike(_TIME_PATTERN) & (short_day | F.try_to_timestamp(s, fmt).isNotNull())
    return F.when(valid, F.to_timestamp_ntz(s, fmt))
