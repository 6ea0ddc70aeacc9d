"""How cabs arrive at the landmark over time: each takes (spark, data_dir) and returns a DataFrame.

Rides are the stored trips of each file's latest delivery. Trips that agree in
all that was stored count as one ride, since senders repeat lines.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators.bursts import bursts, level_periods
from tripscope.plans.delivery_queries import reload_latest_deliveries

# A longer pause than this between two arrivals ends a burst.
BURST_GAP_SECONDS = 300
# A level has to hold for this many counted days to be one.
SHORTEST_LEVEL = 12
YEAR = 2016


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return reload_latest_deliveries(spark, data_dir).drop("trip_id", "file_id").distinct()


def arrival_bursts(spark: SparkSession, data_dir: str, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Unbroken runs of arrivals, with their first and last arrival, rides and passengers."""
    rides = _rides(spark, data_dir).select("dropoff_ts", F.lit(1).alias("ride"), "passenger_count")
    return bursts(rides, "dropoff_ts", {"ride": "rides", "passenger_count": "passengers"}, gap_seconds)


def level_shifts(counts: DataFrame, year: int = YEAR, shortest: int = SHORTEST_LEVEL) -> DataFrame:
    """Dates on which the usual count of an hour changed lastingly, with the mean of the period before and after.

    ``counts`` has dropoff_hour, day and rides. Sundays are left out, and
    other dates of the year without a row count 0. Each hour is a series of one
    value a day, split in a task of its own (:func:`tripscope.operators.bursts.level_periods`).
    """
    dates = pd.date_range(f"{year}-01-01", f"{year}-12-31")
    dates = dates[dates.dayofweek != 6]

    def shifts(hour: pd.DataFrame) -> pd.DataFrame:
        series = hour.set_index(pd.to_datetime(hour["day"]))["rides"].reindex(dates, fill_value=0).to_numpy(dtype="float64")
        starts = level_periods(series, shortest)
        means = [float(series[a:b].mean()) for a, b in zip(starts, [*starts[1:], len(series)], strict=True)]
        return pd.DataFrame(
            {
                "dropoff_hour": hour["dropoff_hour"].iloc[0],
                "shift_date": pd.Series([dates[s].date() for s in starts[1:]], dtype="object"),
                "rides_before": means[:-1],
                "rides_after": means[1:],
            }
        )

    of_year = counts.where(F.year("day") == year).select("dropoff_hour", "day", "rides")
    return of_year.groupBy("dropoff_hour").applyInPandas(shifts, "dropoff_hour int, shift_date date, rides_before double, rides_after double")


def arrival_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting changes in the daily arrivals of each drop-off hour."""
    counts = _rides(spark, data_dir).groupBy("dropoff_hour", F.to_date("dropoff_ts").alias("day")).agg(F.count(F.lit(1)).alias("rides"))
    return level_shifts(counts)
