"""Fares and publishable counts of trips between zones: each takes (spark, data_dir) and returns a DataFrame.

Both look at the current trips: the typed lines of each file name's latest
delivery, where lines that a sender repeated count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.functions.geometry import point
from tripscope.functions.parsing import parse_double
from tripscope.operators import spatial
from tripscope.operators import trips as trip_ops
from tripscope.operators.joins import broadcast_if_small
from tripscope.plans import workspace
from tripscope.plans.city_queries import current_lines, readable_amount
from tripscope.plans.delivery_queries import line_digest
from tripscope.plans.zone_queries import ZONE_KEYS, zone_candidates
from tripscope.session import remove_folder

# Trips charged more than this many times the typical fare of their route are listed.
OVERCHARGE = 2
# No published group has fewer trips than this.
SMALLEST_GROUP = 10


def _located_trips(spark: SparkSession, data_dir: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Current trips with the zone parts at either end, ``from_parts`` and ``to_parts``, and ``extra`` columns of their lines."""
    lines = current_lines(spark, data_dir)
    ends = ["dropoff_longitude", "dropoff_latitude"]
    once = lines.withColumns({"line": line_digest(lines), **(extra or {})})
    columns = ["file_id", *(extra or {})]
    trips = trip_ops.type_trips(once, keep=["line", *columns, *ends]).select(
        "line", *columns, "pickup_ts", "dropoff_ts", "pickup_location", point(*[parse_double(F.col(c)) for c in ends]).alias("dropoff_location")
    ).dropDuplicates(["file_id", "line"])
    candidates = zone_candidates(spark, data_dir)
    found = spatial.with_containing_parts(trips, candidates, ZONE_KEYS).withColumnRenamed("parts_hit", "from_parts")
    found = spatial.with_containing_parts(found, candidates, ZONE_KEYS, point_col="dropoff_location")
    return found.withColumnRenamed("parts_hit", "to_parts").drop("line", "pickup_location", "dropoff_location")


def route_fares(spark: SparkSession, data_dir: str, overcharged: str | None = None) -> DataFrame:
    """Per pickup and drop-off zone: trips, the typical fare, and the trips charged more than twice as much.

    The typical fare is the median, of an even number the lower middle one.
    It is found from the number of trips at each fare, so a busy route costs
    as many rows as it has different fares. Trips without a readable fare
    above zero are left out, and so are those with an end in no zone.

    The overcharged trips themselves are written to the new Parquet folder
    ``overcharged`` (by default one in the work folder).
    """
    trips = _located_trips(spark, data_dir, {"fare": readable_amount("fare_amount")}).where("fare > 0")

    def names(parts: str) -> Column:
        return F.array_distinct(F.transform(parts, lambda p: p["zone_name"]))

    routes = trips.withColumn("pickup_zone", F.explode(names("from_parts"))).withColumn("dropoff_zone", F.explode(names("to_parts")))
    work = workspace.fresh_dir(spark, "route-fares")
    routes.drop("from_parts", "to_parts").write.parquet(f"{work}/trips")
    routes = spark.read.parquet(f"{work}/trips")

    route = ["pickup_zone", "dropoff_zone"]
    per_fare = routes.groupBy(*route, "fare").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*route)
    up_to = F.sum("n").over(whole.orderBy("fare"))
    middle = F.min(F.when(2 * F.col("up_to") >= F.col("trips"), F.col("fare"))).over(whole)
    counted = per_fare.withColumns({"up_to": up_to, "trips": F.sum("n").over(whole)}).withColumn("typical_fare", middle)
    above = F.col("fare") > OVERCHARGE * F.col("typical_fare")
    excess = F.sum(F.when(above, (F.col("fare") - F.col("typical_fare")) * F.col("n").cast("decimal(12,0)")))
    report = counted.groupBy(*route, "typical_fare").agg(
        F.sum("n").alias("trips"), F.coalesce(F.sum(F.when(above, F.col("n"))), F.lit(0)).cast("long").alias("overcharged_trips"),
        F.coalesce(excess, F.lit(0)).cast("decimal(28,2)").alias("overcharge"),
    )
    report.select(*route, "trips", "typical_fare", "overcharged_trips", "overcharge").write.parquet(f"{work}/routes")
    report = spark.read.parquet(f"{work}/routes")

    typical = broadcast_if_small(report.where("overcharged_trips > 0").select(*route, "typical_fare"))
    listed = routes.join(typical, route).where(above)
    listed.select("file_id", "pickup_ts", "dropoff_ts", *route, "fare", "typical_fare").write.parquet(overcharged or f"{work}/overcharged")
    remove_folder(spark, f"{work}/trips")
    return report


def publishable_counts(spark: SparkSession, data_dir: str, k: int = SMALLEST_GROUP) -> DataFrame:
    """Trip counts in groups of at least ``k``, as fine as the number of trips allows.

    Trips are grouped by month, zones and hour (level 1); those in smaller
    groups by month, boroughs and hour (level 2); and what is left by month
    and boroughs (level 3). Trips still in a small group are not published.
    An end in overlapping zones belongs to the first by name, and one in no
    zone, or without a position, is "outside".

    Trips are counted once at the finest level, and the levels are sums over
    those counts.
    """

    def area(parts: str, end: str) -> dict[str, Column]:
        first = F.array_min(F.transform(parts, lambda p: F.struct(p["zone_name"].alias("zone"), p["borough"].alias("borough"))))
        nowhere = F.size(parts) == 0
        return {
            f"{end}_zone": F.when(nowhere, "outside").otherwise(first["zone"]),
            f"{end}_borough": F.when(nowhere, "outside").otherwise(F.coalesce(first["borough"], F.lit("unknown"))),
        }

    areas = area("from_parts", "pickup") | area("to_parts", "dropoff")
    trips = _located_trips(spark, data_dir).select(
        F.date_format("pickup_ts", "yyyy-MM").alias("month"), F.date_format("pickup_ts", "HH").alias("hour"), *[c.alias(n) for n, c in areas.items()]
    )
    counts = trips.groupBy("month", "hour", *areas).agg(F.count(F.lit(1)).alias("n"))
    zones, boroughs = ["pickup_zone", "dropoff_zone"], ["pickup_borough", "dropoff_borough"]
    levels = {1: ["month", *zones, "hour"], 2: ["month", *boroughs, "hour"], 3: ["month", *boroughs]}
    at = F.col("level")
    counts = counts.withColumn("level", F.lit(None).cast("int"))
    for level, keys in levels.items():
        counts = counts.withColumn("size", F.sum(F.when(at.isNull(), F.col("n"))).over(Window.partitionBy(*keys)))
        counts = counts.withColumn("level", F.when(at.isNull() & (F.col("size") >= k), level).otherwise(at))
    return (
        counts.where(at.isNotNull())
        .groupBy(
            "level",
            F.col("month").alias("pickup_month"),
            F.when(at == 1, F.col("pickup_zone")).otherwise(F.col("pickup_borough")).alias("pickup_area"),
            F.when(at == 1, F.col("dropoff_zone")).otherwise(F.col("dropoff_borough")).alias("dropoff_area"),
            F.when(at == 3, "all").otherwise(F.col("hour")).alias("pickup_hour"),
        )
        .agg(F.sum("n").alias("trips"))
    )
