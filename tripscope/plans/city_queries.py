"""Questions about the whole city's trips and their deliveries: each takes (spark, data_dir) and returns a DataFrame.

Where a month was delivered more than once, its latest delivery counts, and
lines that a sender repeated within a file count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.config import USED_FIELDS
from tripscope.functions.geometry import point
from tripscope.functions.parsing import parse_double, parse_timestamp, strip
from tripscope.operators import spatial
from tripscope.operators import trips as trip_ops
from tripscope.operators.joins import broadcast_if_small
from tripscope.plans import workspace
from tripscope.plans.delivery_queries import latest_deliveries, line_counts, line_digest, reload_latest_deliveries
from tripscope.plans.trip_queries import typed_lines_with_ids
from tripscope.plans.zone_queries import ZONE_KEYS, zone_candidates
from tripscope.sources.tables import valid_lines

MONTH_PATTERN = r"([0-9]{4}-(?:0[1-9]|1[0-2]))"
AMOUNT_PATTERN = r"^-?[0-9]{1,12}(\.[0-9]{1,2})?$"
AMOUNTS = {"fares": "fare_amount", "tips": "tip_amount", "tolls": "tolls_amount", "total": "total_amount"}

# Rides can share a cab when they start within this many seconds and degrees of each other.
SHARE_SECONDS = 600
SHARE_DEGREES = 0.005

# Trips picked up from this time on are predicted; earlier ones are learned from.
PREDICT_FROM = "2016-11-01 00:00:00"
# The prediction where there is no trip to learn from.
UNKNOWN_DURATION = 600.0


def current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the latest delivery of each file name, without files of another layout."""
    return valid_lines(workspace.raw_lines(spark, data_dir), latest_deliveries(workspace.delivered_files(spark, data_dir)))


# ---------------------------------------------------------------- deliveries and takings


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file: days from the month's end to its arrival, its lines, and how many of them came again later.

    A line came again as often as the fullest later delivery of the same
    file name has it, at most as often as it stands in this file.
    """
    month = F.regexp_extract("file_name", MONTH_PATTERN, 1)
    files = workspace.delivered_files(spark, data_dir).withColumn("file_month", month).where("file_month != ''")
    later = Window.partitionBy("file_name", "line").orderBy(F.desc("received_at"), F.desc("file_id"))
    again = F.max("n").over(later.rowsBetween(Window.unboundedPreceding, -1))
    per_line = line_counts(workspace.raw_lines(spark, data_dir)).join(
        broadcast_if_small(files.select("file_id", "file_name", "received_at")), "file_id"
    )
    counts = per_line.withColumn("again", F.least("n", F.coalesce(again, F.lit(0)))).groupBy("file_id").agg(
        F.sum("n").alias("data_lines"), F.sum("again").alias("redelivered_lines")
    )
    month_end = F.last_day(F.to_date(F.concat("file_month", F.lit("-01"))))
    return files.join(counts, "file_id", "left").select(
        "file_id",
        "file_month",
        F.date_diff(F.to_date("received_at"), month_end).alias("days_after_month_end"),
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("redelivered_lines", F.lit(0)).cast("long").alias("redelivered_lines"),
    )


def readable_amount(name: str) -> Column:
    """The amount of money in a text field, null where it can't be read to the cent."""
    text = strip(F.col(name))
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("decimal(14,2)"))


def monthly_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takings per pickup month and payment type, exact to the cent.

    A line counts as a trip only when all four amounts can be read; others
    are counted as unreadable. Missing months and payment types are "unknown".
    """
    lines = current_lines(spark, data_dir)
    paid = F.coalesce(F.nullif(strip(F.col("payment_type")), F.lit("")), F.lit("unknown"))
    month = F.substring(parse_timestamp(F.col("tpep_pickup_datetime")).cast("string"), 1, 7)
    once = lines.select(
        "file_id",
        line_digest(lines).alias("line"),
        F.coalesce(month, F.lit("unknown")).alias("month"),
        paid.alias("payment_type"),
        *[readable_amount(field).alias(name) for name, field in AMOUNTS.items()],
    ).distinct()
    readable = F.lit(True)
    for name in AMOUNTS:
        readable = readable & F.col(name).isNotNull()
    sums = [F.coalesce(F.sum(F.when(F.col("readable"), F.col(n))), F.lit(0)).cast("decimal(28,2)").alias(n) for n in AMOUNTS]
    return once.withColumn("readable", readable).groupBy("month", "payment_type").agg(
        F.count_if("readable").alias("trips"), *sums, F.count_if(~F.col("readable")).alias("unreadable_lines")
    )


# ---------------------------------------------------------------- trips under way


def daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each date, the most trips under way at one moment, and the first such moment.

    Trips are cut at midnight. Starts and ends are summed per second before
    they are put in order, so a date has at most 86,400 rows however many
    trips it has.
    """
    lines = current_lines(spark, data_dir)
    once = lines.select("file_id", line_digest(lines).alias("line"), *USED_FIELDS).distinct()
    trips = trip_ops.type_trips(once).where("dropoff_ts > pickup_ts").select("pickup_ts", "dropoff_ts")
    last = F.to_date(F.col("dropoff_ts") - F.expr("INTERVAL 1 SECOND"))
    days = trips.withColumn("trip_date", F.explode(F.sequence(F.to_date("pickup_ts"), last)))
    midnight = F.col("trip_date").cast("timestamp_ntz")
    start = F.struct(F.greatest("pickup_ts", midnight).alias("at"), F.lit(1).alias("change"))
    end = F.struct(F.col("dropoff_ts").alias("at"), F.lit(-1).alias("change"))
    changes = days.select("trip_date", F.inline(F.array(start, end))).where(F.to_date("at") == F.col("trip_date"))
    per_second = changes.groupBy("trip_date", "at").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("trip_date").orderBy("at"))
    under_way = per_second.select("trip_date", "at", running.alias("trips"))
    best = F.max(F.struct(F.col("trips"), (-F.timestamp_diff("SECOND", F.col("trip_date").cast("timestamp_ntz"), F.col("at"))).alias("early"), "at"))
    return under_way.groupBy("trip_date").agg(best.alias("peak")).select(
        "trip_date", F.col("peak.trips").alias("peak_trips"), F.col("peak.at").alias("peak_at")
    )


def shareable_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop-off hour, the landmark rides, and those that started close to another in time and place.

    Rides are put in cells as long, wide and high as the limits. Two rides of
    one cell are partners, so only a ride that is alone in its cell looks into
    the cells around it. Each cell is then read a bounded number of times,
    and a crowded one costs no more than its rides.
    """
    trips = reload_latest_deliveries(spark, data_dir).drop("trip_id", "file_id").distinct()
    lon, lat = F.col("pickup_location.lon"), F.col("pickup_location.lat")
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("pickup_ts"))
    known = F.coalesce(~((lon == 0) & (lat == 0)) & (F.abs(lon) < float("inf")) & (F.abs(lat) < float("inf")), F.lit(False))
    rides = trips.select("dropoff_hour", known.alias("known"), lon.alias("x"), lat.alias("y"), seconds.alias("t"))
    counts = rides.groupBy("dropoff_hour").agg(F.count(F.lit(1)).alias("rides"))

    side = SHARE_DEGREES * (1 + 1e-9)  # so that rounding never puts partners two cells apart

    def cell(c: str) -> Column:  # positions beyond any map share one, so that none passes 64 bits
        return F.floor(F.greatest(F.lit(-1e15), F.least(F.lit(1e15), F.col(c) / side)))

    cells = {"cx": cell("x"), "cy": cell("y"), "ct": F.floor(F.col("t") / SHARE_SECONDS)}
    # Rides that start at the same time and place and end in the same hour are told apart by their number alone.
    placed = rides.where("known").groupBy("dropoff_hour", "x", "y", "t").agg(F.count(F.lit(1)).alias("n")).withColumns(cells)
    extent = [F.max(c) - F.min(c) for c in ("x", "y", "t")]
    within = (extent[0] <= SHARE_DEGREES) & (extent[1] <= SHARE_DEGREES) & (extent[2] <= SHARE_SECONDS)
    per_cell = placed.groupBy(*cells).agg((within & (F.sum("n") > 1)).alias("together"))
    decided = placed.join(per_cell, list(cells))
    together = decided.where("together").groupBy("dropoff_hour").agg(F.sum("n").alias("shared"))

    alone = decided.where("not together").select("dropoff_hour", "x", "y", "t", "n", *cells)
    around = alone
    for c in cells:
        around = around.withColumn(c, F.explode(F.array(*[F.col(c) + d for d in (-1, 0, 1)])))
    a, b = around.alias("a"), placed.alias("b")
    same_cell = F.lit(True)
    for c in cells:
        same_cell = same_cell & (F.col(f"a.{c}") == F.col(f"b.{c}"))
    near = (
        (F.abs(F.col("a.x") - F.col("b.x")) <= SHARE_DEGREES)
        & (F.abs(F.col("a.y") - F.col("b.y")) <= SHARE_DEGREES)
        & (F.abs(F.col("a.t") - F.col("b.t")) <= SHARE_SECONDS)
    )
    itself = (F.col("a.x") == F.col("b.x")) & (F.col("a.y") == F.col("b.y")) & (F.col("a.t") == F.col("b.t"))
    other = ~itself | (F.col("a.dropoff_hour") != F.col("b.dropoff_hour")) | (F.col("a.n") > 1)
    found = a.join(b, same_cell & near & other, "left_semi").select("dropoff_hour", "x", "y", "t", "n").distinct()
    shared = together.union(found.groupBy("dropoff_hour").agg(F.sum("n"))).groupBy("dropoff_hour").agg(F.sum("shared").alias("shared"))
    return counts.join(shared, "dropoff_hour", "left").select(
        "dropoff_hour", "rides", F.coalesce("shared", F.lit(0)).cast("long").alias("shareable_rides")
    )


# ---------------------------------------------------------------- origins, destinations and travel times


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips from each pickup zone to each drop-off zone, over the whole city.

    Both ends are looked up on the trip's own row. A trip with an end in
    overlapping zones counts for each of them, and one with an end in no zone
    is left out.
    """
    lines = valid_lines(workspace.raw_lines(spark, data_dir), workspace.delivered_files(spark, data_dir))
    ends = ("dropoff_longitude", "dropoff_latitude")
    located = trip_ops.type_trips(lines, keep=ends).select(
        "pickup_location", point(*[parse_double(F.col(c)) for c in ends]).alias("dropoff_location")
    )
    candidates = zone_candidates(spark, data_dir)
    names = F.array_distinct(F.transform("parts_hit", lambda p: p["zone_name"]))
    from_zones = spatial.with_containing_parts(located, candidates, ZONE_KEYS).select("dropoff_location", names.alias("from_zones"))
    both = spatial.with_containing_parts(
        from_zones.where(F.size("from_zones") > 0), candidates, ZONE_KEYS, point_col="dropoff_location"
    ).select("from_zones", names.alias("to_zones"))
    pairs = both.select(F.explode("from_zones").alias("pickup_zone"), "to_zones").select("pickup_zone", F.explode("to_zones").alias("dropoff_zone"))
    return pairs.groupBy("pickup_zone", "dropoff_zone").agg(F.count(F.lit(1)).alias("trips"))


def predicted_durations(spark: SparkSession, data_dir: str, since: str = PREDICT_FROM) -> DataFrame:
    """Travel times of the trips picked up from ``since`` on, predicted from those of earlier trips.

    The prediction is the median time of earlier trips of about the same
    distance in the same pickup hour, or else of that distance, or else of all
    trips. One rollup gives all three; it has some thousand rows at most.
    """
    distance = F.col("trip_distance")
    # Steps of a tenth in the logarithm, up to about 400 miles; odd distances are a step of their own.
    step = F.when((distance >= 0) & (distance < 1e9), F.least(F.floor(10 * F.log1p(distance)), F.lit(60))).otherwise(-1)
    trips = typed_lines_with_ids(spark, data_dir).select(
        "trip_id",
        "pickup_ts",
        F.timestamp_diff("SECOND", F.col("pickup_ts"), F.col("dropoff_ts")).alias("duration_s"),
        step.cast("int").alias("step"),
        F.hour("pickup_ts").alias("hour"),
    ).where("duration_s > 0")
    start = F.lit(since).cast("timestamp_ntz")
    learned = trips.where(F.col("pickup_ts") < start).rollup("step", "hour").agg(
        F.percentile_approx("duration_s", 0.5, 10000).cast("double").alias("median"), F.grouping_id().alias("level")
    )
    by_both, by_step, overall = (learned.where(F.col("level") == level).drop("level") for level in (0, 1, 3))
    return (
        trips.where(F.col("pickup_ts") >= start)
        .join(F.broadcast(by_both.withColumnRenamed("median", "first")), ["step", "hour"], "left")
        .join(F.broadcast(by_step.select("step", F.col("median").alias("second"))), "step", "left")
        .join(F.broadcast(overall.select(F.col("median").alias("third"))), F.lit(True), "left")
        .select("trip_id", "duration_s", F.coalesce("first", "second", "third", F.lit(UNKNOWN_DURATION)).alias("predicted_s"))
    )
