"""Containment by the crossing rule, and the grid-cell join against a brute-force pairing.

The shapes are made up for the tests: three small parts on a local grid
(a concave polygon, a square with a square hole, a two-part multipolygon).
"""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripscope.functions.geometry import inside_edges, part_edges, unrolled_inside
from tripscope.operators import spatial

UNIT = 1e-3
ORIGIN = (-74.05, 40.56)


def _pt(a, b):
    return (ORIGIN[0] + UNIT * a, ORIGIN[1] + UNIT * b)


def _ring(*pts):
    ring = [_pt(a, b) for a, b in pts]
    return ring + [ring[0]]


CONCAVE = [[_ring((0, 0), (50, 0), (50, 50), (25, 20), (0, 50))]]
HOLED = [[_ring((0, 0), (50, 0), (50, 50), (0, 50)), _ring((15, 15), (15, 35), (35, 35), (35, 15))]]
MULTI = [[_ring((0, 0), (20, 0), (20, 50), (0, 50))], [_ring((30, 0), (50, 0), (50, 50))]]
SHAPES = {0: CONCAVE, 1: HOLED, 2: MULTI}

CASES = [
    (0, (25, 10), True),
    (0, (25, 40), False),
    (0, (10, 20), True),
    (1, (5, 5), True),
    (1, (25, 25), False),
    (1, (0, 25), True),
    (1, (25, 0), True),
    (1, (50, 25), False),
    (1, (25, 50), False),
    (2, (10, 25), True),
    (2, (45, 10), True),
    (2, (25, 25), False),
]


def zones_df(spark, shapes: dict):
    rows = [(f"z{k}", [[[{"lon": x, "lat": y} for x, y in ring] for ring in part] for part in geom]) for k, geom in shapes.items()]
    return spark.createDataFrame(rows, "zone_name string, geometry array<array<array<struct<lon:double,lat:double>>>>")


def points_df(spark, pts):
    rows = [(i, {"lon": x, "lat": y}) for i, (x, y) in enumerate(pts)]
    return spark.createDataFrame(rows, "pid long, pickup_location struct<lon:double,lat:double>")


def brute_pairs(zones, points):
    """Every (point, zone, part) by testing every point against every part's edges."""
    parts = spatial.parts_of(zones, ["zone_name"]).select("zone_name", "part_no", part_edges(F.col("rings")).alias("e"))
    joined = points.crossJoin(parts)
    hit = inside_edges(F.col("pickup_location.lon"), F.col("pickup_location.lat"), F.col("e"))
    return {(r["pid"], r["zone_name"], r["part_no"]) for r in joined.where(hit).collect()}


def cell_pairs(zones, points, cell_deg):
    index = spatial.cell_index(spatial.parts_of(zones, ["zone_name"]), ["zone_name"], cell_deg)
    got = spatial.contained_pairs(points, index, ["zone_name"], cell_deg=cell_deg)
    return {(r["pid"], r["zone_name"], r["part_no"]) for r in got.collect()}


@pytest.mark.parametrize("cell_deg", [0.01, 0.007, 0.003])
def test_containment_cases(spark, cell_deg):
    zones = zones_df(spark, SHAPES)
    points = points_df(spark, [_pt(*local) for _, local, _ in CASES])
    expected = {(i, f"z{shape}") for i, (shape, _, inside) in enumerate(CASES) if inside}
    by_cells = {(pid, z) for pid, z, _ in cell_pairs(zones, points, cell_deg)}
    mine = {i for i, (shape, _, _) in enumerate(CASES)}
    assert {p for p in by_cells if p[0] in mine and p[1] == f"z{CASES[p[0]][0]}"} == expected
    brute = {(pid, z) for pid, z, _ in brute_pairs(zones, points)}
    assert {p for p in brute if p[1] == f"z{CASES[p[0]][0]}"} == expected


def test_unrolled_test_agrees_with_edge_array(spark):
    ring = CONCAVE[0][0]
    pts = [_pt(a, b) for a in range(-2, 53, 3) for b in range(-2, 53, 3)]
    df = points_df(spark, pts)
    zones = zones_df(spark, {0: CONCAVE})
    e = spatial.parts_of(zones, ["zone_name"]).select(part_edges(F.col("rings")).alias("e"))
    x, y = F.col("pickup_location.lon"), F.col("pickup_location.lat")
    got = df.crossJoin(e).select(unrolled_inside(x, y, ring).alias("a"), inside_edges(x, y, F.col("e")).alias("b"))
    assert all(r["a"] == r["b"] for r in got.collect())


@settings(max_examples=8, deadline=None)
@given(
    shift=st.integers(min_value=0, max_value=4),
    reverse=st.booleans(),
    cell=st.sampled_from([0.002, 0.005, 0.01, 0.05]),
)
def test_cell_join_equals_brute_force_for_any_ring_order_and_cell(spark, shift, reverse, cell):
    ring = CONCAVE[0][0][:-1]
    ring = ring[shift:] + ring[:shift]
    if reverse:
        ring = ring[::-1]
    shapes = {0: [[ring + [ring[0]]]], 1: HOLED, 2: MULTI}
    zones = zones_df(spark, shapes)
    pts = [_pt(a, b) for a in range(-3, 56, 4) for b in range(-3, 56, 4)]
    pts += [_pt(0, 25), _pt(25, 0), _pt(50, 25), _pt(25, 50), _pt(15, 15), _pt(35, 35), (0.0, 0.0), (float("nan"), 40.6)]
    points = points_df(spark, pts)
    assert cell_pairs(zones, points, cell) == brute_pairs(zones, points)


def test_salted_shuffle_fallback_gives_the_same_pairs(spark, monkeypatch):
    zones = zones_df(spark, SHAPES)
    pts = [_pt(a, b) for a in range(-3, 56, 2) for b in range(-3, 56, 2)] + [(0.0, 0.0), (float("nan"), 40.6)]
    points = points_df(spark, pts)
    index = spatial.cell_index(spatial.parts_of(zones, ["zone_name"]), ["zone_name"], 0.005)
    candidates = spatial.cell_candidates(index, ["zone_name"])

    def per_point(df):
        return {(r["pid"], tuple(sorted((h["zone_name"], h["part_no"]) for h in r["parts_hit"]))) for r in df.collect()}

    broadcast_pairs = cell_pairs(zones, points, 0.005)
    broadcast_hits = per_point(spatial.with_containing_parts(points, candidates, ["zone_name"], cell_deg=0.005))
    monkeypatch.setattr(spatial, "BROADCAST_MAX_CELLS", 0)
    shuffled_pairs = cell_pairs(zones, points, 0.005)
    shuffled_hits = per_point(spatial.with_containing_parts(points, candidates, ["zone_name"], cell_deg=0.005))
    assert shuffled_pairs == broadcast_pairs == brute_pairs(zones, points)
    assert shuffled_hits == broadcast_hits
    assert len(shuffled_hits) == len(pts)
