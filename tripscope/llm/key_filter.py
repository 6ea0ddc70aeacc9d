"""A filter of fixed size that tells which keys may be in a table, however large the table is."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a filter (4 MB). More keys let more others pass, which costs time but changes no result.
BITS = 1 << 25


def key_filter(keys: DataFrame) -> np.ndarray:
    """The filter of the 64-bit numbers in the column ``key``; at most a row for every 64 bits reaches the driver."""
    bit = F.col("key").bitwiseAND(F.lit(BITS - 1))
    words = keys.select(F.shiftright(bit, 6).cast("int").alias("at"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bits"))
    found = words.groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(BITS // 64, np.uint64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def passes(chosen: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``keys`` the filter lets pass: all that it was made of, and a few others."""
    bit = keys & np.uint64(BITS - 1)
    return (chosen[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def may_be_in(chosen: np.ndarray) -> Callable[[str], Column]:
    """A column function that tells which 64-bit numbers of a column the filter lets pass; no other column goes to Python."""

    @F.arrow_udf("boolean")
    def apply(keys: pa.Array) -> pa.Array:
        return pa.array(passes(chosen, keys.to_numpy(zero_copy_only=False).view(np.uint64)))

    return apply
