"""Distances from points to zone boundaries: all boundaries within reach, and the nearest one.

Every edge of a zone is listed under each grid cell that it comes within reach
of. The list of a point's cell then holds every edge that near the point, so
one equi join on the cell answers a question about distance, and no point is
compared with the edges of the whole map.

The nearest zone may lie at any distance. The search looks in small cells
first. A point whose best edge is within the reach of its list is done, since
no other edge can be nearer; the others go on to cells and a reach four times
as large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.config import CELL_DEG
from tripscope.functions.geometry import cell_of
from tripscope.operators import spatial
from tripscope.operators.joins import broadcast_if_small

EDGE = "struct<x1: double, y1: double, x2: double, y2: double>"
# Added to every reach, so that rounding never hides an edge from a cell.
_EPS = 1e-9
# Distances that differ by less are equal, as for zones that share a corner.
SAME = 1e-12
GROWTH = 4
# Cells beyond this size in degrees hold the whole map, so the last points meet all edges.
LARGEST_CELL = 400.0
SALT_BUCKETS = 32


def boundary_edges(parts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per edge, from each ring position to the next: ``keys``, part_no, x1, y1, x2, y2 with x1 <= x2."""

    def ring_edges(r: Column) -> Column:
        def edge(a: Column, b: Column) -> Column:
            first, last = F.when(a["lon"] <= b["lon"], a).otherwise(b), F.when(a["lon"] <= b["lon"], b).otherwise(a)
            return F.struct(first["lon"].alias("x1"), first["lat"].alias("y1"), last["lon"].alias("x2"), last["lat"].alias("y2"))

        n = F.size(r)
        return F.when(n > 1, F.zip_with(F.slice(r, F.lit(1), n - 1), F.slice(r, F.lit(2), n - 1), edge)).otherwise(F.array().cast(f"array<{EDGE}>"))

    return parts.select(*keys, "part_no", F.inline(F.flatten(F.transform("rings", ring_edges))))


def distance_to_edge(x: Column, y: Column, e: dict[str, Column] | Column) -> Column:
    """The planar distance from (x, y) to the nearest point of an edge."""
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    along = F.try_divide((x - e["x1"]) * dx + (y - e["y1"]) * dy, dx * dx + dy * dy)
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(along, F.lit(0.0))))
    return F.hypot(x - (e["x1"] + t * dx), y - (e["y1"] + t * dy))


def edges_by_cell(edges: DataFrame, cell_deg: float, reach: float) -> DataFrame:
    """``edges`` once for each grid cell (cx, cy) that they come within ``reach`` of.

    An edge is followed from column to column of the grid, so a long slanting
    one is listed along its way and not in its whole envelope.
    """
    d, r = F.lit(cell_deg), F.lit(reach + _EPS)
    columns = edges.withColumn("cx", F.explode(F.sequence(cell_of(F.col("x1") - r, cell_deg), cell_of(F.col("x2") + r, cell_deg))))
    # The edge's stretch within reach of the column, and how high it is at both ends.
    slope = F.try_divide(F.col("y2") - F.col("y1"), F.col("x2") - F.col("x1"))
    left, right = F.greatest("x1", F.col("cx") * d - r), F.least("x2", (F.col("cx") + 1) * d + r)

    def height(x: Column) -> Column:
        return F.col("y1") + (x - F.col("x1")) * slope

    steep = slope.isNull()
    low = F.when(steep, F.least("y1", "y2")).otherwise(F.least(height(left), height(right)))
    high = F.when(steep, F.greatest("y1", "y2")).otherwise(F.greatest(height(left), height(right)))
    return columns.withColumn("cy", F.explode(F.sequence(cell_of(low - r, cell_deg), cell_of(high + r, cell_deg))))


def near_parts(points: DataFrame, parts: DataFrame, keys: list[str], within: float, *, point_col: str = "pickup_location") -> DataFrame:
    """Rows of ``points`` paired with every part that has an edge at most ``within`` away, inside the part or outside.

    A pair comes once however many of the part's edges are near. Points
    without a finite position meet no part.
    """
    listed = edges_by_cell(boundary_edges(parts, keys), CELL_DEG, within)
    index = listed.groupBy(*keys, "part_no", "cx", "cy").agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"))
    x, y = F.col(f"{point_col}.lon"), F.col(f"{point_col}.lat")
    near = F.exists("edges", lambda e: distance_to_edge(x, y, e) <= within)
    return spatial.at_cells(points, index, point_col=point_col).where(near).select(*points.columns, *keys, "part_no")


def nearest_zones(positions: DataFrame, edges: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """The nearest zone of every position: x, y, zone_name, distance_deg.

    ``positions`` has distinct finite x and y; ``edges`` is what
    :func:`boundary_edges` gives for zones by ``zone_name``. Of zones equally
    near, the first by name counts. Without any edge there are no rows. What is
    found for each size of cell is checkpointed.
    """
    found = None
    left = positions.select("x", "y")
    edges = edges.select("zone_name", "x1", "y1", "x2", "y2").checkpoint()
    if edges.isEmpty():
        return edges.select(F.col("x1").alias("x"), F.col("y1").alias("y"), "zone_name", F.col("x1").alias("distance_deg"))
    size = cell_deg
    while True:
        everything = size > LARGEST_CELL
        if everything:
            salt = F.pmod(F.xxhash64("x", "y"), F.lit(SALT_BUCKETS)).cast("int")
            met = left.withColumn("salt", salt).join(edges.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))), "salt")
        else:
            listed = broadcast_if_small(edges_by_cell(edges, size, size))
            met = left.withColumns({"cx": cell_of(F.col("x"), size), "cy": cell_of(F.col("y"), size)}).join(listed, ["cx", "cy"])
        edge = {c: F.col(c) for c in ("x1", "y1", "x2", "y2")}
        per_zone = met.groupBy("x", "y", "zone_name").agg(F.min(distance_to_edge(F.col("x"), F.col("y"), edge)).alias("distance"))
        best = per_zone.groupBy("x", "y").agg(F.min("distance").alias("distance_deg"))
        if not everything:
            best = best.where(F.col("distance_deg") <= size - SAME)
        named = per_zone.join(best, ["x", "y"]).where(F.col("distance") <= F.col("distance_deg") + SAME)
        done = named.groupBy("x", "y").agg(F.min("zone_name").alias("zone_name"), F.min("distance_deg").alias("distance_deg")).checkpoint()
        found = done if found is None else found.union(done)
        if everything:
            return found
        left = left.join(done, ["x", "y"], "left_anti").checkpoint()
        if left.isEmpty():
            return found
        size *= GROWTH
