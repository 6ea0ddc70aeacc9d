"""Runs of events in time, and lasting changes in a series of counts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bursts(events: DataFrame, time: str, totals: dict[str, str], gap_seconds: int) -> DataFrame:
    """Unbroken runs of events: starts_at, ends_at and the sum of each column of ``totals`` under its new name.

    An event belongs to the run of the event before it when it comes at most
    ``gap_seconds`` later. Events without a time are in no run.

    Runs are built within each date first. A date holds no more runs than
    gaps fit into it, whatever the number of events, so putting the runs of
    all dates in one order, to join those that pass midnight, is a small step.
    """

    def numbered(rows: DataFrame, start: str, end: str, window) -> DataFrame:
        pause = F.timestamp_diff("SECOND", F.lag(end).over(window), F.col(start))
        opens = F.coalesce((pause > gap_seconds).cast("int"), F.lit(1))
        return rows.withColumn("opens", opens).withColumn("run", F.sum("opens").over(window))

    sums = [F.sum(name).alias(name) for name in totals.values()]
    per_time = events.where(F.col(time).isNotNull()).groupBy(F.col(time).alias("at")).agg(
        *[F.sum(column).cast("long").alias(name) for column, name in totals.items()]
    )
    within = Window.partitionBy("day").orderBy("at")
    daily = numbered(per_time.withColumn("day", F.to_date("at")), "at", "at", within).groupBy("day", "run").agg(
        F.min("at").alias("starts_at"), F.max("at").alias("ends_at"), *sums
    )
    merged = numbered(daily.drop("run"), "starts_at", "ends_at", Window.orderBy("starts_at"))
    return merged.groupBy("run").agg(F.min("starts_at").alias("starts_at"), F.max("ends_at").alias("ends_at"), *sums).drop("run")


def level_periods(values: np.ndarray, shortest: int) -> list[int]:
    """Where each period of a series begins, when it is split into periods of steady level at the least cost.

    A split costs the squared differences between values and their period's
    mean, and 2 v ln(n) for each period after the first, where v is half the
    mean squared difference between neighbours. Periods have at least
    ``shortest`` values. Among splits of equal cost the one with fewest
    periods is taken; a series too short to be split is one period.
    """
    x = np.asarray(values, dtype=np.float64)
    n = len(x)
    if n < 2 * shortest:
        return [0]
    centred = x - x.mean()  # keeps the sums of squares small, and with them their rounding
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred**2)])
    penalty = np.mean(np.diff(x) ** 2) * np.log(n)

    first, last = np.arange(n + 1)[:, None], np.arange(n + 1)[None, :]
    length = last - first
    spread = squares[None, :] - squares[:, None] - (sums[None, :] - sums[:, None]) ** 2 / np.maximum(length, 1)
    spread = np.where(length >= shortest, np.maximum(spread, 0.0), np.inf)

    best, begins, costs = spread[0], [], [spread[0, n]]
    for periods in range(2, n // shortest + 1):
        both = best[:, None] + spread
        begins.append(both.argmin(axis=0))
        best = both.min(axis=0)
        costs.append(best[n] + penalty * (periods - 1))
    least = min(costs)
    periods = next(i for i, cost in enumerate(costs) if cost <= least + 1e-9 * max(1.0, least))
    found, end = [], n
    for k in range(periods - 1, -1, -1):
        end = int(begins[k][end])
        found.append(end)
    return [0, *reversed(found)]
