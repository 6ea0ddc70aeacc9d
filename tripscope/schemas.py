"""Schemas of the raw lines, the trip store and the zone table."""

from __future__ import annotations

from pyspark.sql import types as T

from tripscope.config import STANDARD_COLUMNS

POINT = T.StructType(
    [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
)
RING = T.ArrayType(POINT)
RINGS = T.ArrayType(RING)
PARTS = T.ArrayType(RINGS)

# A delivered CSV line: every field a nullable string, named by the header.
RAW_CSV = T.StructType([T.StructField(c, T.StringType()) for c in STANDARD_COLUMNS])

# The trip_raw table: the file a line came from, then its 19 fields.
TRIP_RAW = T.StructType([T.StructField("file_id", T.LongType())] + list(RAW_CSV.fields))

TRIP_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

TRIP_COLUMNS: tuple[str, ...] = (
    "trip_id",
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "passenger_count",
    "trip_distance",
    "dropoff_hour",
    "pickup_location",
)

# A stored trip.
TRIP = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("pickup_ts", T.TimestampNTZType()),
        T.StructField("dropoff_ts", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("dropoff_hour", T.IntegerType()),
        T.StructField("pickup_location", POINT),
    ]
)

# A stored trip with the delivery it came from.
TRIP_WITH_FILE = T.StructType(list(TRIP.fields) + [T.StructField("file_id", T.LongType())])

# Columns of a rejected line in the quarantine table.
REJECT_RAW_COLUMNS: tuple[str, ...] = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
REJECT = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("reason", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in REJECT_RAW_COLUMNS]
)

# One GeoJSON document: its features, with coordinates kept as raw JSON text
# because their nesting depth depends on the geometry type.
GEOJSON_DOCUMENT = T.StructType(
    [
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [
                                    T.StructField("type", T.StringType()),
                                    T.StructField("coordinates", T.StringType()),
                                ]
                            ),
                        ),
                        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
                    ]
                )
            ),
        )
    ]
)

ZONE = T.StructType(
    [
        T.StructField("zone_name", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("feature_pos", T.IntegerType()),
        T.StructField("geometry", PARTS),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    ]
)
