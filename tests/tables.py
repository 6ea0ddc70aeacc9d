"""Builders for small trip tables written by a test into its own folder.

All rows built here are made up for the tests: they imitate delivered cab
trip lines, including broken ones, but describe no real trip.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from tripscope.config import STANDARD_COLUMNS, STANDARD_HEADER

SWAPPED_HEADER = STANDARD_HEADER.replace("pickup_longitude,pickup_latitude", "pickup_latitude,pickup_longitude")


def line(**fields: str | None) -> dict:
    """A valid Monday trip ending at the landmark, with ``fields`` overriding its values."""
    base = {
        "VendorID": "1",
        "tpep_pickup_datetime": "2016-01-04 08:10:00",
        "tpep_dropoff_datetime": "2016-01-04 08:30:00",
        "passenger_count": "1",
        "trip_distance": "2.50",
        "pickup_longitude": "-73.990000",
        "pickup_latitude": "40.730000",
        "RatecodeID": "1",
        "store_and_fwd_flag": "N",
        "dropoff_longitude": "-74.013961",
        "dropoff_latitude": "40.714672",
        "payment_type": "1",
        "fare_amount": "9.50",
        "extra": "0.00",
        "mta_tax": "0.50",
        "tip_amount": "0.00",
        "tolls_amount": "0.00",
        "improvement_surcharge": "0.30",
        "total_amount": "10.30",
    }
    base.update(fields)
    return base


def write_tables(spark, files: list[tuple[int, str, str, dt.datetime]], lines: list[tuple[int, dict]]) -> str:
    """Write trip_files and trip_raw into a new folder; return the folder."""
    folder = tempfile.mkdtemp(prefix="trip-tables-")
    spark.createDataFrame(files, "file_id long, file_name string, header string, received_at timestamp").write.parquet(
        f"{folder}/trip_files.parquet"
    )
    schema = "file_id long, " + ", ".join(f"{c} string" for c in STANDARD_COLUMNS)
    rows = [(fid, *[ln[c] for c in STANDARD_COLUMNS]) for fid, ln in lines]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/trip_raw.parquet")
    return folder


def one_file(spark, lines: list[dict], header: str = STANDARD_HEADER) -> str:
    return write_tables(
        spark, [(1, "cab_trips_2016-01_b0000.csv", header, dt.datetime(2016, 2, 1))], [(1, ln) for ln in lines]
    )
