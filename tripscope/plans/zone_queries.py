"""Zone and region questions over a data folder: each takes (spark, data_dir) and returns a DataFrame.

The zone table (one zone per name) and its grid-cell index are written
once per input under the work root and read back by every later job, so
the GeoJSON text is parsed once and the join reads a small, sized table.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.config import CELL_DEG, DEFAULT_BOROUGH, TOP_K
from tripscope.functions.geometry import close_ring, within
from tripscope.operators import distance, rankings, spatial, zones
from tripscope.operators.approx import fine_cell_index, raster_pairs
from tripscope.operators.joins import broadcast_if_small
from tripscope.plans import workspace
from tripscope.schemas import ZONE
from tripscope.session import completed_output, fingerprint, work_root
from tripscope.sources.tables import read_region_vertices, read_zone_documents

# Bumped whenever the layout or meaning of a materialised zone table changes.
TABLE_VERSION = 6
ZONE_KEYS = ["zone_name", "borough"]
# How far from a boundary the approximate counts can be wrong, in degrees.
BOUNDARY_BAND = 0.001
REGION_KEYS = ["region_id", "region_name"]


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.feature_scan(read_zone_documents(spark, workspace.table_path(data_dir, "zone_documents")))


def _materialised(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """Write ``build()`` once per input fingerprint under the work root; read it back."""
    inputs = [workspace.table_path(data_dir, "zone_documents")]
    base = f"{work_root(spark)}/tripscope/{name}-v{TABLE_VERSION}/{fingerprint(spark, inputs)}"
    path = completed_output(spark, base)
    if path is None:
        path = f"{base}/{uuid.uuid4().hex}"
        build().write.parquet(path)
    return spark.read.parquet(path)


def zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone catalogue: one zone per name, later documents winning, geometry decoded."""
    return _materialised(
        spark, data_dir, "zones", lambda: zones.zone_catalogue(_features(spark, data_dir))
    ).select(*ZONE.fieldNames())


def zone_cells(spark: SparkSession, data_dir: str, cell_deg: float = CELL_DEG) -> DataFrame:
    """The grid-cell index of every zone part."""
    return _materialised(
        spark,
        data_dir,
        f"zone-cells-{cell_deg:g}",
        lambda: spatial.cell_index(spatial.parts_of(zone_table(spark, data_dir), ZONE_KEYS), ZONE_KEYS, cell_deg),
    )


def _trip_zone_pairs(spark: SparkSession, data_dir: str, trip_columns: list[str]) -> DataFrame:
    trips = workspace.stored_trips(spark, data_dir).select(*trip_columns)
    return spatial.contained_pairs(trips, zone_cells(spark, data_dir), ZONE_KEYS)


# ---------------------------------------------------------------- zone documents


def scan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per GeoJSON feature: geometry type, raw coordinates and text properties."""
    return _features(spark, data_dir)


def borough_zone_features(spark: SparkSession, data_dir: str, borough: str = DEFAULT_BOROUGH) -> DataFrame:
    """Features whose BoroName is exactly ``borough``, with their zone name."""
    return zones.borough_features(_features(spark, data_dir), borough)


def latest_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning feature of every zone name: the last in (doc_id, feature_pos) order."""
    return zones.latest_per_name(_features(spark, data_dir)).select("zone_name", "doc_id", "feature_pos")


def polygon_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polygon features decoded into rings of points, shell first."""
    return zones.polygon_features(_features(spark, data_dir))


def multipolygon_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member polygon of every MultiPolygon feature, with its rings."""
    return zones.multipolygon_members(_features(spark, data_dir))


def zone_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feature and property, the value as text."""
    return zones.feature_properties(_features(spark, data_dir))


def load_zone_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone catalogue, written once per input and read back."""
    return zone_table(spark, data_dir)


def catalogue_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features the catalogue drops, supersedes or cannot use, with the issue."""
    return zones.catalogue_issues(_features(spark, data_dir))


# ---------------------------------------------------------------- trips and zones


def trip_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (stored trip, zone, part) with the pickup inside the part."""
    return _trip_zone_pairs(spark, data_dir, ["trip_id", "pickup_location"]).select("trip_id", "zone_name", "part_no")


def _with_all_zones(counts: DataFrame, zone_list: DataFrame, value: str) -> DataFrame:
    return zone_list.join(counts, "zone_name", "left").withColumn(value, F.coalesce(F.col(value), F.lit(0)).cast("long"))


def zone_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone, summed over its parts; zones with none count 0."""
    pairs = _trip_zone_pairs(spark, data_dir, ["pickup_location"])
    counts = pairs.groupBy("zone_name").agg(F.count(F.lit(1)).alias("pickups"))
    return _with_all_zones(counts, zone_table(spark, data_dir).select("zone_name", "borough"), "pickups")


def top_zones(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` zones with most pickups over all boroughs; ties by zone name."""
    ranked = rankings.top_k(zone_pickups(spark, data_dir), [F.desc("pickups"), F.asc("zone_name")], k)
    return ranked.select("rank", "zone_name", "pickups")


def busiest_borough_zones(
    spark: SparkSession, data_dir: str, borough: str = DEFAULT_BOROUGH, k: int = TOP_K
) -> DataFrame:
    """The ``k`` zones of one borough with most pickups.

    The borough's features are selected first, then one per name is kept,
    so a zone re-issued under another borough does not count here.
    """
    tag = hashlib.sha256(borough.encode()).hexdigest()[:12]

    def catalogue_of_borough() -> DataFrame:
        feats = _features(spark, data_dir)
        return zones.zone_catalogue(zones.features_where(feats, "BoroName", borough))

    catalogue = _materialised(spark, data_dir, f"borough-zones-{tag}", catalogue_of_borough)
    index = _materialised(
        spark,
        data_dir,
        f"borough-cells-{tag}",
        lambda: spatial.cell_index(spatial.parts_of(catalogue, ZONE_KEYS), ZONE_KEYS),
    )
    trips = workspace.stored_trips(spark, data_dir).select("pickup_location")
    pairs = spatial.contained_pairs(trips, index, ZONE_KEYS)
    counts = pairs.groupBy("zone_name").agg(F.count(F.lit(1)).alias("pickups"))
    per_zone = _with_all_zones(counts, catalogue.select("zone_name"), "pickups")
    return rankings.top_k(per_zone, [F.desc("pickups"), F.asc("zone_name")], k).select("rank", "zone_name", "pickups")


def top_zones_per_borough(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` busiest zones within every borough as written; ties by zone name."""
    per_zone = zone_pickups(spark, data_dir).where(F.col("borough").isNotNull())
    ranked = rankings.top_k(per_zone, [F.desc("pickups"), F.asc("zone_name")], k, partition_by=["borough"])
    return ranked.select("borough", "rank", "zone_name", "pickups")


def zone_hour_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone and drop-off hour (trip-part pairs)."""
    pairs = _trip_zone_pairs(spark, data_dir, ["dropoff_hour", "pickup_location"])
    return pairs.groupBy("zone_name", "dropoff_hour").agg(F.count(F.lit(1)).alias("pickups"))


def zone_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's busiest drop-off hour among the stored trips picked up in it.

    Ties go to the earlier hour; zones without pickups have no row. The
    ranking runs over the per-zone hourly counts (at most 24 rows a zone).
    """
    counts = zone_hour_pickups(spark, data_dir)
    ranked = rankings.top_k(counts, [F.desc("pickups"), F.asc("dropoff_hour")], 1, partition_by=["zone_name"])
    return ranked.select("zone_name", "dropoff_hour", "pickups")


def peak_hour_zone_pickups(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Pickups per zone among trips dropped off in the overall ``k`` busiest hours.

    The top hours (at most 24 rows) are ranked first and applied as a
    partition filter, so only those hours' trips are read and joined.
    """
    trips = workspace.stored_trips(spark, data_dir)
    hours = [r["dropoff_hour"] for r in rankings.peak_hours(trips, k).collect()]
    peak = trips.where(F.col("dropoff_hour").isin(hours)).select("pickup_location")
    pairs = spatial.contained_pairs(peak, zone_cells(spark, data_dir), ZONE_KEYS)
    counts = pairs.groupBy("zone_name").agg(F.count(F.lit(1)).alias("pickups"))
    return _with_all_zones(counts, zone_table(spark, data_dir).select("zone_name"), "pickups")


def zone_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone cell index grouped into one row per cell with its candidate parts."""
    return _materialised(
        spark, data_dir, "zone-cell-candidates", lambda: spatial.cell_candidates(zone_cells(spark, data_dir), ZONE_KEYS)
    )


def _trips_with_zones(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    trips = workspace.stored_trips(spark, data_dir)
    if columns is not None:
        trips = trips.select(*columns)
    return spatial.with_containing_parts(trips, zone_candidates(spark, data_dir), ZONE_KEYS)


def unzoned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips whose pickup lies in no zone; each trip is decided on its own row, no shuffle."""
    located = _trips_with_zones(spark, data_dir)
    return located.where(F.size("parts_hit") == 0).drop("parts_hit")


def overlapping_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips inside two or more distinct zones, with their number of zones."""
    located = _trips_with_zones(spark, data_dir, ["trip_id", "pickup_location"])
    zones_hit = F.size(F.array_distinct(F.transform("parts_hit", lambda p: p["zone_name"])))
    return located.select("trip_id", zones_hit.cast("long").alias("zones")).where(F.col("zones") >= 2)


def zones_by_passengers(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` zones whose pickups carried the most passengers."""
    pairs = _trip_zone_pairs(spark, data_dir, ["passenger_count", "pickup_location"])
    sums = pairs.groupBy("zone_name").agg(F.sum("passenger_count").cast("long").alias("passengers"))
    per_zone = _with_all_zones(sums, zone_table(spark, data_dir).select("zone_name"), "passengers")
    return rankings.top_k(per_zone, [F.desc("passengers"), F.asc("zone_name")], k).select(
        "rank", "zone_name", "passengers"
    )


def borough_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored trips per borough with a pickup in one of its zones.

    Each trip lists the distinct boroughs of the zones containing it, so
    the count needs no distinct over trip ids: one partial aggregation.
    """
    located = _trips_with_zones(spark, data_dir, ["pickup_location"])
    boroughs = F.array_distinct(
        F.transform(F.filter("parts_hit", lambda p: p["borough"].isNotNull()), lambda p: p["borough"])
    )
    return located.select(F.explode(boroughs).alias("borough")).groupBy("borough").agg(F.count(F.lit(1)).alias("trips"))


def approx_zone_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone estimated from a fine raster instead of exact edge tests.

    Cells wholly inside a part count exactly. Cells an edge passes through
    are split into sub-cells less than 0.001 degrees across, each decided
    by its centre; a trip only looks up its sub-cell, so no trip runs an
    edge test. A pickup farther than 0.001 degrees from every edge is
    counted exactly; only pickups nearer an edge can be misplaced.
    """
    cells = zone_cells(spark, data_dir)
    fine = _materialised(spark, data_dir, "zone-fine-cells", lambda: fine_cell_index(cells, ZONE_KEYS))
    trips = workspace.stored_trips(spark, data_dir).select("pickup_location")
    pairs = raster_pairs(trips, cells, fine, ZONE_KEYS)
    counts = pairs.groupBy("zone_name").agg(F.count(F.lit(1)).alias("pickups"))
    return _with_all_zones(counts, zone_table(spark, data_dir).select("zone_name"), "pickups")


def boundary_pickups(spark: SparkSession, data_dir: str, within: float = BOUNDARY_BAND) -> DataFrame:
    """Per zone, the stored-trip pickups at most ``within`` degrees from its boundary, on either side.

    That is the number of pickups which :func:`approx_zone_pickups` may put
    on the wrong side. A pickup counts once for each zone part that it is near.
    """
    parts = spatial.parts_of(zone_table(spark, data_dir).select("zone_name", "geometry"), ["zone_name"])
    trips = workspace.stored_trips(spark, data_dir).select("pickup_location")
    pairs = distance.near_parts(trips, parts, ["zone_name"], within)
    counts = pairs.groupBy("zone_name").agg(F.count(F.lit(1)).alias("boundary_pickups"))
    return _with_all_zones(counts, zone_table(spark, data_dir).select("zone_name"), "boundary_pickups")


def nearest_zones_of_unzoned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored trip picked up in no zone, with the nearest zone and its distance in degrees.

    Each distinct position is looked up once. Both columns are null for a
    pickup without a finite position, and where no zone has a geometry.
    """
    work_root(spark)  # names the checkpoint folder where the session has none yet
    x, y = F.col("pickup_location.lon"), F.col("pickup_location.lat")
    trips = unzoned_trips(spark, data_dir).select("trip_id", x.alias("x"), y.alias("y"))
    finite = (F.abs("x") < float("inf")) & (F.abs("y") < float("inf"))
    parts = spatial.parts_of(zone_table(spark, data_dir).select("zone_name", "geometry"), ["zone_name"])
    found = distance.nearest_zones(trips.where(finite).select("x", "y").distinct(), distance.boundary_edges(parts, ["zone_name"]))
    return trips.join(broadcast_if_small(found), ["x", "y"], "left").select("trip_id", "zone_name", "distance_deg")


# ---------------------------------------------------------------- analysis regions


def region_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's ring from its vertex rows, in vertex order, closed once.

    Rows repeating another exactly count once. Two different rows for one
    vertex, or two names for one region, fail the query.
    """
    vertices = read_region_vertices(spark, workspace.table_path(data_dir, "region_vertices")).distinct()
    grouped = vertices.groupBy("region_id").agg(
        F.array_sort(F.collect_list(F.struct("vertex_no", "lon", "lat"))).alias("v"),
        F.count_distinct("vertex_no").alias("n_vertex"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("region_name").alias("n_names"),
        F.min("region_name").alias("region_name"),
    )
    checked = grouped.withColumn(
        "ok",
        F.when(F.col("n_vertex") != F.col("n_rows"), F.raise_error(F.lit("region has conflicting vertex rows")))
        .when(F.col("n_names") > 1, F.raise_error(F.lit("region has more than one name")))
        .otherwise(F.lit(True)),
    )
    ring = F.transform("v", lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat")))
    return checked.where("ok").select("region_id", "region_name", close_ring(ring).alias("ring"))


def region_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-trip pickups inside each named region; regions with none count 0."""
    work_root(spark)  # names the checkpoint folder where the session has none yet
    regions = region_polygons(spark, data_dir).select(*REGION_KEYS, F.array(F.array("ring")).alias("geometry"))
    index = spatial.cell_index(spatial.parts_of(regions, REGION_KEYS), REGION_KEYS).checkpoint()
    trips = workspace.stored_trips(spark, data_dir).select("pickup_location")
    pairs = spatial.contained_pairs(trips, index, REGION_KEYS)
    counts = pairs.groupBy(*REGION_KEYS).agg(F.count(F.lit(1)).alias("pickups"))
    return (
        regions.select(*REGION_KEYS)
        .join(counts, REGION_KEYS, "left")
        .select(*REGION_KEYS, F.coalesce("pickups", F.lit(0)).cast("long").alias("pickups"))
    )


def region_ring(spark: SparkSession, data_dir: str, region_id: int) -> list[tuple[float, float]]:
    """The closed ring of one analysis region, as constant vertices (one row, bounded by its vertex count)."""
    row = region_polygons(spark, data_dir).where(F.col("region_id") == region_id).select("ring").first()
    if row is None:
        raise KeyError(f"no region {region_id}")
    return [(p["lon"], p["lat"]) for p in row["ring"]]


def trips_in_region(spark: SparkSession, data_dir: str, region_id: int) -> DataFrame:
    """Stored trips picked up inside one named analysis region.

    The region's ring becomes a constant predicate: its envelope reaches the
    Parquet reader as pushed filters and the crossing test is unrolled into
    arithmetic, so the lookup needs no join.
    """
    ring = region_ring(spark, data_dir, region_id)
    return workspace.stored_trips(spark, data_dir).where(within(F.col("pickup_location"), ring))
