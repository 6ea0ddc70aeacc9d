"""Planar geometry on (lon, lat) points as Spark column expressions.

A point is ``struct<lon, lat>``; a ring is an array of points; a part
(polygon) is an array of rings, shell first, then holes; a zone geometry
is an array of parts.

Containment uses the even-odd crossing rule. Each edge is named so that
``y1 <= y2``; a point ``(x, y)`` crosses it when

    y1 <= y < y2  and  (x - x1) * (y2 - y1) < (x2 - x1) * (y - y1)

and lies in a part when its crossings over all the part's rings are odd.
Holes therefore exclude, west and south edges include, east and north
edges exclude, and neither ring direction nor starting vertex matters.
There is no division, so horizontal edges cannot raise under ANSI mode;
they never satisfy ``y1 <= y < y2`` and are dropped up front.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripscope.config import Box, Rect


def point(lon: Column, lat: Column) -> Column:
    """A point, longitude first; null when either ordinate is null."""
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat")))


def in_box(lon: Column, lat: Column, box: Box) -> Column:
    """Inclusive box of ``box.half_width`` degrees around the centre, on both axes.

    Bounds are computed in double arithmetic. Null and NaN ordinates are
    outside (NaN sorts above every number in Spark, so the upper bound
    excludes it).
    """
    return (
        lon.between(box.lon - box.half_width, box.lon + box.half_width)
        & lat.between(box.lat - box.half_width, box.lat + box.half_width)
    )


def in_rect(p: Column, rect: Rect) -> Column:
    """Half-open rectangle test: west and south edges in, east and north out.

    Plain comparisons on the point's fields, so Parquet receives them as
    pushed filters on ``pickup_location.lon`` and ``pickup_location.lat``.
    """
    return (
        (p["lon"] >= rect.min_lon)
        & (p["lon"] < rect.max_lon)
        & (p["lat"] >= rect.min_lat)
        & (p["lat"] < rect.max_lat)
    )


def rect_vertices(rect: Rect) -> list[tuple[float, float]]:
    """The closed ring of a rectangle, counter-clockwise from the south-west corner."""
    return [
        (rect.min_lon, rect.min_lat),
        (rect.max_lon, rect.min_lat),
        (rect.max_lon, rect.max_lat),
        (rect.min_lon, rect.max_lat),
        (rect.min_lon, rect.min_lat),
    ]


def within(p: Column, vertices: list[tuple[float, float]]) -> Column:
    """Whether point ``p`` lies inside the constant polygon ring ``vertices``.

    The envelope comparisons come first; they are plain comparisons on the
    point's fields, so Parquet receives them as pushed filters and skips
    distant row groups. The crossing test is unrolled into arithmetic and
    stays in whole-stage code generation.
    """
    xs = [v[0] for v in vertices]
    ys = [v[1] for v in vertices]
    x, y = p["lon"], p["lat"]
    envelope_test = (x >= min(xs)) & (x <= max(xs)) & (y >= min(ys)) & (y <= max(ys))
    return envelope_test & unrolled_inside(x, y, vertices)


def close_ring(ring: Column) -> Column:
    """Append the first vertex when the ring does not already end on it."""
    return F.when(
        (F.size(ring) > 0) & (F.element_at(ring, -1) != F.element_at(ring, 1)),
        F.concat(ring, F.array(F.element_at(ring, 1))),
    ).otherwise(ring)


def part_edges(rings: Column, *, keep_horizontal: bool = False) -> Column:
    """Edges of all rings of a part, each ordered so y1 <= y2.

    Every ring contributes the edge from each vertex to the next and from
    the last back to the first; on a closed ring that last edge has zero
    length. Horizontal (and zero-length) edges never change a crossing
    count and are dropped unless ``keep_horizontal`` asks for every edge,
    as a test of whether the boundary passes through a region needs.
    """

    def ring_edges(r: Column) -> Column:
        n = F.size(r)

        def edge(i: Column) -> Column:
            a = r[i]
            b = r[(i + 1) % n]
            up = a["lat"] <= b["lat"]
            return F.struct(
                F.when(up, a["lon"]).otherwise(b["lon"]).alias("x1"),
                F.when(up, a["lat"]).otherwise(b["lat"]).alias("y1"),
                F.when(up, b["lon"]).otherwise(a["lon"]).alias("x2"),
                F.when(up, b["lat"]).otherwise(a["lat"]).alias("y2"),
            )

        return F.when(n > 1, F.transform(F.sequence(F.lit(0), n - 1), edge)).otherwise(
            F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>")
        )

    empty = F.array().cast("array<array<struct<lon:double,lat:double>>>")
    edges = F.flatten(F.transform(F.coalesce(rings, empty), ring_edges))
    return edges if keep_horizontal else F.filter(edges, lambda e: e["y1"] < e["y2"])


def crosses(x: Column, y: Column, e: Column) -> Column:
    """The crossing condition of one edge for the point (x, y)."""
    return (
        (e["y1"] <= y)
        & (y < e["y2"])
        & ((x - e["x1"]) * (e["y2"] - e["y1"]) < (e["x2"] - e["x1"]) * (y - e["y1"]))
    )


def inside_edges(x: Column, y: Column, edges: Column) -> Column:
    """Even-odd containment of (x, y) against a part's edge array."""
    return (F.size(F.filter(edges, lambda e: crosses(x, y, e))) % 2) == 1


def unrolled_inside(x: Column, y: Column, vertices: list[tuple[float, float]]) -> Column:
    """Even-odd containment against a constant ring, unrolled into plain arithmetic.

    For a polygon with few edges this keeps the whole test inside
    whole-stage code generation, unlike an array lambda.
    """
    terms = []
    n = len(vertices)
    for i in range(n):
        (ax, ay), (bx, by) = vertices[i], vertices[(i + 1) % n]
        if ay == by:
            continue
        x1, y1, x2, y2 = (ax, ay, bx, by) if ay <= by else (bx, by, ax, ay)
        cond = (F.lit(y1) <= y) & (y < F.lit(y2)) & ((x - F.lit(x1)) * F.lit(y2 - y1) < F.lit(x2 - x1) * (y - F.lit(y1)))
        terms.append(F.when(cond, 1).otherwise(0))
    if not terms:
        return F.lit(False)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return (total % 2) == 1


def envelope(points_flat: Column) -> Column:
    """Bounding box struct(min_x, min_y, max_x, max_y) of an array of points."""
    return F.struct(
        F.array_min(F.transform(points_flat, lambda p: p["lon"])).alias("min_x"),
        F.array_min(F.transform(points_flat, lambda p: p["lat"])).alias("min_y"),
        F.array_max(F.transform(points_flat, lambda p: p["lon"])).alias("max_x"),
        F.array_max(F.transform(points_flat, lambda p: p["lat"])).alias("max_y"),
    )


def cell_of(v: Column, cell_deg: float) -> Column:
    """Grid cell index of one ordinate; null for null, NaN or infinite values."""
    return F.when(
        v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")), F.floor(v / F.lit(cell_deg))
    ).cast("long")


def _spread_bits(v: Column) -> Column:
    """Spread the low 16 bits of ``v`` so a zero bit sits between each pair."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        v = v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask).cast("long"))
    return v


def morton_key(cx: Column, cy: Column) -> Column:
    """Z-order key of a grid cell, so nearby cells sort near each other.

    The low 16 bits of each cell index are interleaved; cells 0.01 degrees
    wide repeat only every 655 degrees, far beyond any city.
    """
    mask = F.lit(0xFFFF).cast("long")
    x = cx.cast("long").bitwiseAND(mask)
    y = cy.cast("long").bitwiseAND(mask)
    return _spread_bits(x).bitwiseOR(F.shiftleft(_spread_bits(y), 1))
