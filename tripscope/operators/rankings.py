"""Counts per drop-off hour and the rankings built on them.

Counting is a grouped ``count`` (partial aggregation on every task before
the shuffle, so a hot hour costs one row per task). Rankings are a top-k
over the aggregated rows, planned as ``TakeOrderedAndProject`` or a
window over a handful of rows; the trips themselves are never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.config import TOP_K


def hourly_counts(trips: DataFrame) -> DataFrame:
    """Trips per drop-off hour across all dates; hours without trips have no row."""
    return trips.groupBy("dropoff_hour").agg(F.count(F.lit(1)).alias("trips"))


def by_volume(counts: DataFrame) -> DataFrame:
    """Hourly counts from least to most busy, numbered from 1 (the quietest)."""
    w = Window.orderBy(F.col("trips").asc(), F.col("dropoff_hour").asc())
    return counts.select(F.row_number().over(w).cast("int").alias("position"), "dropoff_hour", "trips")


def top_k(df: DataFrame, order: Sequence[Column], k: int, *, partition_by: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows in ``order`` (per partition key), with ``rank`` 1..k.

    ``order`` must break every tie, so the ranking is deterministic.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def peak_hours(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` busiest drop-off hours, busiest first; the earlier hour wins a tie."""
    ranked = top_k(hourly_counts(trips), [F.desc("trips"), F.asc("dropoff_hour")], k)
    return ranked.select("rank", "dropoff_hour", "trips")


def in_peak_hours(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """Trips whose drop-off hour is among the table's own ``k`` busiest hours.

    A left semi join against at most ``k`` rows, broadcast by construction,
    for any trips DataFrame. Over an hour-partitioned store, ranking first
    and filtering by the resulting literal hours prunes the other hours'
    folders instead.
    """
    top = peak_hours(trips, k).select("dropoff_hour")
    return trips.join(F.broadcast(top), "dropoff_hour", "left_semi").select(*trips.columns)
