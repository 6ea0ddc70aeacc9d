"""Zone documents, zone-based counts and the approximate and model summaries."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tripscope.functions.geometry import part_edges
from tripscope.operators import spatial
from tripscope.plans import trip_queries as tq
from tripscope.plans import workspace
from tripscope.plans import zone_queries as zq


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def test_feature_scan_matches_a_plain_json_reading(spark, folder):
    docs = spark.read.parquet(workspace.table_path(folder, "zone_documents")).collect()
    expected = {}
    for d in docs:
        for pos, f in enumerate(json.loads(d["body"]).get("features") or []):
            geom = f.get("geometry")
            expected[(d["doc_id"], pos)] = (
                geom.get("type") if geom else None,
                geom.get("coordinates") if geom else None,
                {k: v for k, v in (f.get("properties") or {}).items()},
            )
    got = {(r["doc_id"], r["feature_pos"]): r for r in zq.scan_features(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, (gtype, coords, props) in expected.items():
        row = got[key]
        assert row["geometry_type"] == gtype
        assert (json.loads(row["coordinates_json"]) if row["coordinates_json"] else None) == coords
        assert set(row["properties"]) == set(props)
        for name, value in props.items():
            text = row["properties"][name]
            if isinstance(value, (dict, list)):
                assert json.loads(text) == value
            elif isinstance(value, (int, float)) and not isinstance(value, bool):
                assert float(text) == float(value)
            else:
                assert text == _text(value)


def test_catalogue_geometry_decodes_both_types_and_drops_third_ordinates(spark, folder):
    zones = {r["zone_name"]: r for r in zq.load_zone_catalogue(spark, folder).collect()}
    feats = {(r["doc_id"], r["feature_pos"]): r for r in zq.scan_features(spark, folder).collect()}
    for name, z in zones.items():
        f = feats[(z["doc_id"], z["feature_pos"])]
        coords = json.loads(f["coordinates_json"]) if f["coordinates_json"] else None
        if f["geometry_type"] == "Polygon":
            parts = [coords]
        elif f["geometry_type"] == "MultiPolygon":
            parts = coords
        else:
            parts = []
        want = [[[(p[0], p[1]) for p in ring] for ring in part] for part in parts]
        got = [[[(p["lon"], p["lat"]) for p in ring] for ring in part] for part in z["geometry"]]
        assert got == want, name


def test_unzoned_and_paired_trips_split_the_store(spark, folder):
    stored = {r["trip_id"] for r in workspace.stored_trips(spark, folder).collect()}
    paired = {r["trip_id"] for r in zq.trip_zone_pairs(spark, folder).collect()}
    unzoned = [r["trip_id"] for r in zq.unzoned_trips(spark, folder).collect()]
    assert set(unzoned) | paired == stored
    assert not set(unzoned) & paired


def test_overlapping_trips_are_those_with_two_zones(spark, folder):
    pairs = Counter()
    zones_of: dict[str, set] = {}
    for r in zq.trip_zone_pairs(spark, folder).collect():
        zones_of.setdefault(r["trip_id"], set()).add(r["zone_name"])
        pairs[r["trip_id"]] += 1
    expected = {t: len(z) for t, z in zones_of.items() if len(z) >= 2}
    got = {r["trip_id"]: r["zones"] for r in zq.overlapping_zone_trips(spark, folder).collect()}
    assert got == expected


def test_zone_hour_counts_sum_to_zone_counts(spark, folder):
    per_zone = {r["zone_name"]: r["pickups"] for r in zq.zone_pickups(spark, folder).collect()}
    per_hour = Counter()
    for r in zq.zone_hour_pickups(spark, folder).collect():
        per_hour[r["zone_name"]] += r["pickups"]
    assert {z: n for z, n in per_zone.items() if n} == dict(per_hour)


def _segment_distance(px, py, x1, y1, x2, y2):
    dx, dy = x2 - x1, y2 - y1
    if dx == 0 and dy == 0:
        return math.hypot(px - x1, py - y1)
    t = max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / (dx * dx + dy * dy)))
    return math.hypot(px - (x1 + t * dx), py - (y1 + t * dy))


def test_approximate_zone_counts_stay_within_the_boundary_band(spark, folder):
    exact = {r["zone_name"]: r["pickups"] for r in zq.zone_pickups(spark, folder).collect()}
    approx = {r["zone_name"]: r["pickups"] for r in zq.approx_zone_pickups(spark, folder).collect()}
    assert set(approx) == set(exact)
    parts = (
        spatial.parts_of(zq.zone_table(spark, folder), ["zone_name"])
        .select("zone_name", part_edges(F.col("rings"), keep_horizontal=True).alias("e"))
        .collect()
    )
    points = [
        (r["pickup_location"]["lon"], r["pickup_location"]["lat"])
        for r in workspace.stored_trips(spark, folder).select("pickup_location").collect()
    ]
    band = Counter()
    for part in parts:
        edges = [(e["x1"], e["y1"], e["x2"], e["y2"]) for e in part["e"]]
        if not edges:
            continue
        for x, y in points:
            if x is None or y is None or math.isnan(x) or math.isnan(y):
                continue
            if min(_segment_distance(x, y, *e) for e in edges) <= 1e-3:
                band[part["zone_name"]] += 1
    for zone, n in exact.items():
        assert abs(approx[zone] - n) <= band[zone], zone


def test_distance_quantiles_are_within_one_percent_of_rank(spark, folder):
    got = {r["dropoff_hour"]: (r["p50"], r["p90"]) for r in tq.distance_quantiles(spark, folder).collect()}
    by_hour: dict[int, list[float]] = {}
    for r in workspace.stored_trips(spark, folder).select("dropoff_hour", "trip_distance").collect():
        by_hour.setdefault(r["dropoff_hour"], []).append(r["trip_distance"])
    assert set(got) == set(by_hour)
    for hour, values in by_hour.items():
        values.sort()
        n = len(values)
        for q, est in zip((0.5, 0.9), got[hour]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (hour, q)


def test_geojson_files_read_like_the_document_table(spark, folder, tmp_path):
    from tripscope.operators import zones
    from tripscope.sources.tables import read_geojson_files

    docs = spark.read.parquet(workspace.table_path(folder, "zone_documents")).orderBy("doc_id").collect()
    paths = []
    for d in docs:
        p = tmp_path / f"{d['doc_id']}.geojson"
        p.write_text(d["body"])
        paths.append(str(p))
    from_files = zones.feature_scan(read_geojson_files(spark, paths))
    from_table = zq.scan_features(spark, folder)
    position = {d["doc_id"]: i for i, d in enumerate(docs)}
    want = Counter((position[r["doc_id"]], r["feature_pos"], r["geometry_type"]) for r in from_table.collect())
    got = Counter((r["doc_id"], r["feature_pos"], r["geometry_type"]) for r in from_files.collect())
    assert got == want


def test_duration_quantiles_are_within_one_percent_of_rank(spark, folder):
    got = {r["dropoff_hour"]: r for r in tq.duration_by_hour(spark, folder).collect()}
    by_hour: dict[int, list[float]] = {}
    for r in workspace.stored_trips(spark, folder).select("dropoff_hour", "pickup_ts", "dropoff_ts").collect():
        minutes = (r["dropoff_ts"] - r["pickup_ts"]).total_seconds() / 60.0
        if minutes > 0:
            by_hour.setdefault(r["dropoff_hour"], []).append(minutes)
    assert set(got) == set(by_hour)
    for hour, values in by_hour.items():
        values.sort()
        n = len(values)
        assert got[hour]["trips"] == n
        for q, est in ((0.5, got[hour]["median_minutes"]), (0.9, got[hour]["p90_minutes"])):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - est) < 1e-9]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n, (hour, q)


def test_region_lookup_agrees_with_the_cell_join(spark):
    from tests.conftest import data_root

    folder = f"{data_root()}/sf0.01"
    counts = {r["region_id"]: r["pickups"] for r in zq.region_pickups(spark, folder).collect()}
    for region_id, n in counts.items():
        assert zq.trips_in_region(spark, folder, region_id).count() == n, region_id
