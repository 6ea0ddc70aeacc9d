"""Default parameters of the trip analyses.

These values define the standard questions: the office landmark whose
arrivals are ingested, the analysis rectangle used for rush-hour pickups,
the day filter and the size of the rankings. Every function takes them as
parameters; these are only the defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 19 column names of a standard trip CSV header, in file order.
STANDARD_COLUMNS: tuple[str, ...] = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "RatecodeID",
    "store_and_fwd_flag",
    "dropoff_longitude",
    "dropoff_latitude",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)
STANDARD_HEADER = ",".join(STANDARD_COLUMNS)

# The seven raw fields a stored trip is typed from, in the order in which a
# rejected line names its first failing field.
USED_FIELDS: tuple[str, ...] = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
)

# Time format of the trip CSV files.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Day numbers follow Spark's weekday(): Monday 0 to Sunday 6.
MONDAY_TO_SATURDAY: tuple[int, ...] = (0, 1, 2, 3, 4, 5)
MONDAY_TO_FRIDAY: tuple[int, ...] = (0, 1, 2, 3, 4)


@dataclass(frozen=True)
class Box:
    """A centre and a half-width in degrees; bounds are inclusive."""

    lon: float
    lat: float
    half_width: float


@dataclass(frozen=True)
class Rect:
    """An axis-aligned rectangle; west and south edges in, east and north out."""

    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float


# Office landmark whose drop-offs are ingested, with the box half-width.
LANDMARK = Box(lon=-74.013961, lat=40.714672, half_width=0.001)

# Default analysis region: a rectangle over the south of the city.
DEFAULT_REGION = Rect(
    min_lon=-74.0418951311803,
    min_lat=40.5695299944867,
    max_lon=-73.8330410090778,
    max_lat=40.7391279531343,
)

# Box used by the clustered-store lookup.
MIDTOWN_BOX = Rect(min_lon=-74.0, min_lat=40.74, max_lon=-73.97, max_lat=40.77)

DEFAULT_BOROUGH = "Manhattan"
TOP_K = 3

# Side of the grid cell, in degrees, that keys the trip-zone join and the
# clustered store layout.
CELL_DEG = 0.01
