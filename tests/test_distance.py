"""Pickups near zone boundaries and the nearest zones, against every distance computed in plain Python."""

from __future__ import annotations

import math
import random

import pytest

from tests.compare import spark_rows
from tripscope.operators import distance, spatial

# Squares with a hole, a sliver at a slant, one far away, two that share a corner, and one without geometry.
ZONES = {
    "holed": [[[(0, 0), (0.1, 0), (0.1, 0.1), (0, 0.1), (0, 0)], [(0.03, 0.03), (0.03, 0.07), (0.07, 0.07), (0.07, 0.03), (0.03, 0.03)]]],
    "sliver": [[[(0.2, 0), (0.9, 0.7), (0.9, 0.7001), (0.2, 0)]]],
    "far": [[[(30.0, -20.0), (31.0, -20.0), (31.0, -19.0), (30.0, -20.0)]], [[(0.15, 0.15), (0.16, 0.15), (0.15, 0.16), (0.15, 0.15)]]],
    "b": [[[(-0.1, -0.1), (-0.05, -0.05), (-0.1, -0.05), (-0.1, -0.1)]]],
    "a": [[[(-0.05, -0.05), (0, -0.05), (0, -0.02), (-0.05, -0.05)]]],
    "none": [],
}


def positions() -> list[tuple[float, float]]:
    rng = random.Random(4)
    near = [(rng.uniform(-0.2, 1.0), rng.uniform(-0.2, 0.9)) for _ in range(300)]
    edge = [(0.0, 0.05), (0.05, 0.05), (0.1, 0.1), (0.03, 0.05), (-0.05, -0.05), (-0.049, -0.052), (0.0, 0.0)]
    return near + edge + [(500.0, 3.0), (-739.9, 40.7), (1e300, 0.0), (5.0, 5.0), (29.0, -25.0)]


def segment_distance(p, a, b) -> float:
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy))) if dx or dy else 0.0
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def part_distance(p, part) -> float:
    return min(segment_distance(p, a, b) for ring in part for a, b in zip(ring, ring[1:], strict=False))


@pytest.fixture(scope="module")
def parts(spark):
    points = "array<array<array<struct<lon: double, lat: double>>>>"
    rows = [(name, [[[(float(x), float(y)) for x, y in ring] for ring in part] for part in geometry]) for name, geometry in ZONES.items()]
    return spatial.parts_of(spark.createDataFrame(rows, f"zone_name string, geometry {points}"), ["zone_name"])


@pytest.mark.parametrize("within", [0.001, 0.02])
@pytest.mark.parametrize("shuffled", [False, True])
def test_parts_with_an_edge_near_a_point(spark, parts, monkeypatch, within, shuffled):
    if shuffled:
        monkeypatch.setattr(spatial, "BROADCAST_MAX_CELLS", 0)
    points = [*positions(), (float("nan"), 0.0), (0.0, float("inf"))]
    table = spark.createDataFrame([((x, y),) for x, y in points] + [(None,)], "pickup_location struct<lon: double, lat: double>")
    got = distance.near_parts(table, parts, ["zone_name"], within)
    want = [(p, name, i) for p in positions() for name, geometry in ZONES.items() for i, part in enumerate(geometry) if part_distance(p, part) <= within]
    assert sorted(spark_rows(got).elements()) == sorted(want)


def test_nearest_zone_of_every_position(spark, parts):
    points = spark.createDataFrame(positions(), "x double, y double")
    got = {(r.x, r.y): (r.zone_name, r.distance_deg) for r in distance.nearest_zones(points, distance.boundary_edges(parts, ["zone_name"])).collect()}
    assert len(got) == len(positions())
    for p in positions():
        every = {name: min(part_distance(p, part) for part in geometry) for name, geometry in ZONES.items() if geometry}
        least = min(every.values())
        assert got[p][1] == pytest.approx(least, rel=1e-9, abs=1e-12)
        assert got[p][0] == min(name for name, d in every.items() if d <= least + 1e-12)


def test_without_zones_nothing_is_near(spark, parts):
    points = spark.createDataFrame(positions(), "x double, y double")
    assert distance.nearest_zones(points, distance.boundary_edges(parts.where("false"), ["zone_name"])).isEmpty()
