"""Standard trip questions over a data folder: each takes (spark, data_dir) and returns a DataFrame.

"Stored trips" are always read from the published landmark store built
from the folder (see :mod:`tripscope.plans.workspace`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.config import (
    DEFAULT_REGION,
    MIDTOWN_BOX,
    MONDAY_TO_FRIDAY,
    TOP_K,
)
from tripscope.functions.geometry import in_rect, point, rect_vertices, within
from tripscope.functions.parsing import parse_double, parse_timestamp
from tripscope.functions.temporal import hour_of, in_hours, weekday_of
from tripscope.operators import rankings, trips as trip_ops
from tripscope.operators.joins import broadcast_if_small
from tripscope.plans import store, workspace
from tripscope.plans.ingest import landmark_ingest
from tripscope.schemas import TRIP_COLUMNS
from tripscope.session import completed_output
from tripscope.sources.tables import valid_lines, with_validity

PEAK_LOOKUP_HOURS = (7, 8, 9)
# Files received before this wall-clock time make up the reload of the replace job.
RELOAD_CUTOFF = "2016-07-01 00:00:00"
EVENING_HOURS = (17, 18, 19)
# The default analysis region as a closed ring of vertices.
DEFAULT_REGION_RING = rect_vertices(DEFAULT_REGION)


# ---------------------------------------------------------------- ingest and store


def ingest_landmark_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landmark ingest into a fresh store (with text export) and read the stored trips back."""
    root = workspace.fresh_dir(spark, "ingest")
    result = landmark_ingest(
        spark,
        workspace.raw_lines(spark, data_dir),
        workspace.delivered_files(spark, data_dir),
        root,
        export_path=f"{root}/export",
    )
    return store.read_trips_at(spark, result.load.trips_path)


def ingest_weekday_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landmark ingest with the day filter set to Monday to Friday."""
    root = workspace.fresh_dir(spark, "ingest-weekday")
    result = landmark_ingest(
        spark,
        workspace.raw_lines(spark, data_dir),
        workspace.delivered_files(spark, data_dir),
        root,
        days=MONDAY_TO_FRIDAY,
    )
    return store.read_trips_at(spark, result.load.trips_path)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table written next to the default landmark store."""
    return store.read_rejects(spark, workspace.ensure_store(spark, data_dir))


def scan_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored trips, read back with the declared schema."""
    return workspace.stored_trips(spark, data_dir)


def write_and_read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stored trips to a new table path and read them back."""
    path = workspace.fresh_dir(spark, "trip-table")
    store.write_trips(workspace.stored_trips(spark, data_dir), path)
    return store.read_trips_at(spark, path)


def reload_first_half_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every file, then reload the same store from files received before July; read the store."""
    root = workspace.fresh_dir(spark, "replace")
    raw = workspace.raw_lines(spark, data_dir)
    files = workspace.delivered_files(spark, data_dir)
    landmark_ingest(spark, raw, files, root)
    cutoff = F.lit(RELOAD_CUTOFF).cast(files.schema["received_at"].dataType)
    early = files.where(F.col("received_at") < cutoff)
    landmark_ingest(spark, raw, early, root)
    return store.read_trips(spark, root)


def hour_partitioned_lookup(spark: SparkSession, data_dir: str, hours=PEAK_LOOKUP_HOURS) -> DataFrame:
    """Stored trips in the given drop-off hours; only those hour folders are read."""
    return workspace.stored_trips(spark, data_dir).where(in_hours(F.col("dropoff_hour"), hours))


def box_clustered_lookup(spark: SparkSession, data_dir: str, box=MIDTOWN_BOX) -> DataFrame:
    """Stored trips picked up in ``box``, from a copy of the store clustered by pickup cell.

    The copy is written once for each load of the store.
    """
    root = workspace.ensure_store(spark, data_dir)
    copies = f"{root}/clustered/{store.current_load(spark, root).load_id}"
    path = completed_output(spark, copies)
    if path is None:
        path = f"{copies}/{uuid.uuid4().hex}"
        store.write_box_clustered(store.read_trips(spark, root), path)
    return store.read_trips_at(spark, path).where(in_rect(F.col("pickup_location"), box))


def rebalance(spark: SparkSession, data_dir: str, n: int = 64) -> DataFrame:
    """The stored trips spread over ``n`` partitions of similar size; rows unchanged."""
    return workspace.stored_trips(spark, data_dir).repartition(n)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored trips as comma-separated text to a new folder and read the lines back."""
    path = workspace.fresh_dir(spark, "export")
    store.export_text(workspace.stored_trips(spark, data_dir), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


# ---------------------------------------------------------------- raw-line operators


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_lines(workspace.raw_lines(spark, data_dir), workspace.delivered_files(spark, data_dir))


def file_header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: whether its header is standard, and its number of data lines."""
    files = with_validity(workspace.delivered_files(spark, data_dir))
    counts = workspace.raw_lines(spark, data_dir).groupBy("file_id").agg(F.count(F.lit(1)).alias("data_lines"))
    return files.join(counts, "file_id", "left").select(
        "file_id", "file_name", "valid", F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines")
    )


def projected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven used fields of every line of a valid file, unchanged as text."""
    return trip_ops.project_trips(_valid(spark, data_dir))


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid-file line whose seven used fields parse, typed; no landmark or day filter."""
    return trip_ops.type_trips(_valid(spark, data_dir))


def typed_lines_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed line with its trip id."""
    return trip_ops.type_trips(trip_ops.with_trip_ids(_valid(spark, data_dir)), keep=("trip_id",)).select(*TRIP_COLUMNS)


def box_filtered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid-file lines whose drop-off lies in the inclusive landmark box, copied unchanged."""
    lines = _valid(spark, data_dir)
    return trip_ops.landmark_box_filter(lines)


def day_filtered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid-file lines whose pickup time parses and falls Monday to Saturday, copied unchanged."""
    lines = _valid(spark, data_dir)
    return trip_ops.pickup_day_filter(lines)


def kept_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric fields of in-box Monday-to-Saturday lines; the query fails on a malformed value."""
    return trip_ops.strict_numeric_values(_valid(spark, data_dir))


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw times of every valid-file line with their wall-clock parse (null when unparsable)."""
    lines = _valid(spark, data_dir)
    return lines.select(
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        parse_timestamp(F.col("tpep_pickup_datetime")).alias("pickup_ts"),
        parse_timestamp(F.col("tpep_dropoff_datetime")).alias("dropoff_ts"),
    )


def dropoff_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drop-off hour, 0 to 23, of every valid-file line (null when the time does not parse)."""
    lines = _valid(spark, data_dir)
    return lines.select(
        "tpep_dropoff_datetime", hour_of(parse_timestamp(F.col("tpep_dropoff_datetime"))).alias("dropoff_hour")
    )


def pickup_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pickup day of the week, Monday 0 to Sunday 6, of every valid-file line."""
    lines = _valid(spark, data_dir)
    return lines.select(
        "tpep_pickup_datetime", weekday_of(parse_timestamp(F.col("tpep_pickup_datetime"))).alias("weekday")
    )


def pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (lon, lat) pickup point of every valid-file line; null when either ordinate does not parse."""
    lines = _valid(spark, data_dir)
    return lines.select(
        "pickup_longitude",
        "pickup_latitude",
        point(parse_double(F.col("pickup_longitude")), parse_double(F.col("pickup_latitude"))).alias(
            "pickup_location"
        ),
    )


def citywide_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed trip per drop-off hour, with no landmark or day filter."""
    return rankings.hourly_counts(trip_ops.type_trips(_valid(spark, data_dir)))


# ---------------------------------------------------------------- stored-trip analyses


def region_trips(spark: SparkSession, data_dir: str, region=DEFAULT_REGION_RING) -> DataFrame:
    """Stored trips picked up inside the constant polygon ``region`` (a closed ring of vertices)."""
    return workspace.stored_trips(spark, data_dir).where(within(F.col("pickup_location"), region))


def trips_in_listed_hours(spark: SparkSession, data_dir: str, hours=EVENING_HOURS) -> DataFrame:
    """Stored trips dropped off in the listed hours; only those hour folders are read."""
    return workspace.stored_trips(spark, data_dir).where(in_hours(F.col("dropoff_hour"), hours))


def peak_hour_trips(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Stored trips in the store's own ``k`` busiest drop-off hours.

    The hours are ranked first (at most 24 rows) and applied as literals,
    so the store scan reads only those hours' folders.
    """
    trips = workspace.stored_trips(spark, data_dir)
    return trips.where(in_hours(F.col("dropoff_hour"), peak_hour_list(trips, k)))


def peak_hour_list(trips: DataFrame, k: int = TOP_K) -> list[int]:
    """The ``k`` busiest drop-off hours as a Python list (a ranking of at most 24 rows)."""
    return [r["dropoff_hour"] for r in rankings.peak_hours(trips, k).collect()]


def rush_hour_region_pickups(
    spark: SparkSession, data_dir: str, k: int = TOP_K, region=DEFAULT_REGION_RING
) -> DataFrame:
    """Stored trips picked up in ``region`` and dropped off in one of the ``k`` busiest hours.

    Hours are ranked over all stored trips. The ranking needs only the
    hour partition values and row counts, and yields at most 24 hours, so
    it is computed first and passed to the lookup as literals: the store
    scan then reads only the top hours' folders and pushes the region's
    bounds into the Parquet reader.
    """
    trips = workspace.stored_trips(spark, data_dir)
    hours = peak_hour_list(trips, k)
    return trips.where(in_hours(F.col("dropoff_hour"), hours) & within(F.col("pickup_location"), region))


def hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips per drop-off hour; hours without trips have no row."""
    return rankings.hourly_counts(workspace.stored_trips(spark, data_dir))


def hours_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts from the quietest hour to the busiest, numbered from 1."""
    return rankings.by_volume(hour_counts(spark, data_dir))


def top_hours(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` busiest drop-off hours, busiest first, the earlier hour winning a tie."""
    return rankings.peak_hours(workspace.stored_trips(spark, data_dir), k)


def region_pickup_total(spark: SparkSession, data_dir: str, region=DEFAULT_REGION_RING) -> DataFrame:
    """The number of stored trips picked up inside ``region``."""
    return region_trips(spark, data_dir, region).agg(F.count(F.lit(1)).alias("pickups"))


def region_hour_counts(spark: SparkSession, data_dir: str, region=DEFAULT_REGION_RING) -> DataFrame:
    """Stored trips picked up inside ``region``, counted per drop-off hour."""
    return region_trips(spark, data_dir, region).groupBy("dropoff_hour").agg(F.count(F.lit(1)).alias("pickups"))


def region_top_hours(spark: SparkSession, data_dir: str, k: int = TOP_K, region=DEFAULT_REGION_RING) -> DataFrame:
    """The region's own ``k`` busiest drop-off hours, which may differ from the overall ones."""
    counts = region_hour_counts(spark, data_dir, region)
    return rankings.top_k(counts, [F.desc("pickups"), F.asc("dropoff_hour")], k).select(
        "rank", "dropoff_hour", "pickups"
    )


def weekday_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips per pickup day of the week and drop-off hour."""
    trips = workspace.stored_trips(spark, data_dir)
    return trips.groupBy(weekday_of(F.col("pickup_ts")).alias("weekday"), "dropoff_hour").agg(
        F.count(F.lit(1)).alias("trips")
    )


def vendor_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips per vendor and drop-off hour."""
    trips = workspace.stored_trips(spark, data_dir)
    return trips.groupBy("vendor_id", "dropoff_hour").agg(F.count(F.lit(1)).alias("trips"))


def daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips per wall-clock drop-off date, faulty dates kept as they are."""
    trips = workspace.stored_trips(spark, data_dir)
    return trips.groupBy(F.to_date("dropoff_ts").alias("dropoff_date")).agg(F.count(F.lit(1)).alias("trips"))


def trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips per implausible-value check; a trip may show several, none is removed."""
    trips = workspace.stored_trips(spark, data_dir)
    checks = {
        "dropoff_before_pickup": F.col("dropoff_ts") < F.col("pickup_ts"),
        "zero_duration": F.col("dropoff_ts") == F.col("pickup_ts"),
        "over_one_day": F.col("dropoff_ts") > F.col("pickup_ts") + F.expr("INTERVAL 24 HOURS"),
        "no_passengers": F.col("passenger_count") <= 0,
        "zero_distance": F.col("trip_distance") == 0,
        "pickup_at_origin": (F.col("pickup_location.lon") == 0) & (F.col("pickup_location.lat") == 0),
    }
    totals = trips.agg(*[F.count(F.when(c, 1)).alias(name) for name, c in checks.items()])
    stacked = totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("anomaly"), F.col(name).alias("trips")) for name in checks])
        ).alias("a")
    ).select("a.anomaly", "a.trips")
    return stacked.where(F.col("trips") > 0)


def off_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid monthly file, lines picked up before, in and after the month named in its file name."""
    files = with_validity(workspace.delivered_files(spark, data_dir)).where("valid")
    month = F.regexp_extract("file_name", r"([0-9]{4}-[0-9]{2})", 1)
    files = files.select("file_id", month.alias("file_month")).where(F.col("file_month") != "")
    files = files.withColumn("month_start", parse_timestamp(F.concat("file_month", F.lit("-01 00:00:00"))))
    files = files.where(F.col("month_start").isNotNull())
    lines = workspace.raw_lines(spark, data_dir).select(
        "file_id", parse_timestamp(F.col("tpep_pickup_datetime")).alias("pickup_ts")
    ).where(F.col("pickup_ts").isNotNull())
    counted = lines.join(broadcast_if_small(files), "file_id").groupBy("file_id", "file_month").agg(
        F.count(F.when(F.col("pickup_ts") < F.col("month_start"), 1)).alias("before_month"),
        F.count(
            F.when(
                (F.col("pickup_ts") >= F.col("month_start"))
                & (F.col("pickup_ts") < F.col("month_start") + F.expr("INTERVAL 1 MONTH")),
                1,
            )
        ).alias("in_month"),
        F.count(F.when(F.col("pickup_ts") >= F.col("month_start") + F.expr("INTERVAL 1 MONTH"), 1)).alias(
            "after_month"
        ),
    )
    return files.select("file_id", "file_month").join(counted, ["file_id", "file_month"], "left").select(
        "file_id",
        "file_month",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("before_month", "in_month", "after_month")],
    )


def distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of trip distance per drop-off hour.

    ``percentile_approx`` with accuracy 10 000 keeps the rank error under
    n / 10 000, well inside one percent, and is exact for small hours.
    """
    trips = workspace.stored_trips(spark, data_dir)
    return trips.groupBy("dropoff_hour").agg(
        F.percentile_approx("trip_distance", 0.5, 10000).alias("p50"),
        F.percentile_approx("trip_distance", 0.9, 10000).alias("p90"),
    )


def duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel time to the landmark per drop-off hour: approximate median and 90th percentile, in minutes.

    Durations are wall-clock differences, like the times themselves. Only
    trips that took more than no time count; ``trips`` says how many did. ``percentile_approx`` merges sketches
    from every task, so a busy hour costs no single task more than its share.
    """
    trips = workspace.stored_trips(spark, data_dir)
    minutes = F.timestamp_diff("SECOND", F.col("pickup_ts"), F.col("dropoff_ts")) / 60.0
    timed = trips.select("dropoff_hour", minutes.alias("minutes")).where("minutes > 0")
    return timed.groupBy("dropoff_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("minutes", 0.5, 10000).alias("median_minutes"),
        F.percentile_approx("minutes", 0.9, 10000).alias("p90_minutes"),
    )
