"""Fares per route, publishable counts and field formats compared with plain Python over the same tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripscope.config import STANDARD_COLUMNS
from tripscope.functions.geometry import point
from tripscope.functions.parsing import parse_double
from tripscope.operators import spatial, trips
from tripscope.plans import route_queries as rq
from tripscope.plans import workspace
from tripscope.plans.delivery_queries import field_formats, latest_deliveries
from tripscope.plans.zone_queries import ZONE_KEYS, zone_cells
from tripscope.sources.tables import valid_lines


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def located(spark, folder):
    """Current trips with the set of (zone, borough) at either end, found by the join of pairs."""
    lines = valid_lines(workspace.raw_lines(spark, folder), latest_deliveries(workspace.delivered_files(spark, folder))).distinct()
    ends = ("dropoff_longitude", "dropoff_latitude")
    typed = trips.type_trips(lines, keep=("file_id", "fare_amount", *ends)).withColumn("dropoff_location", point(*[parse_double(F.col(c)) for c in ends]))
    path = workspace.fresh_dir(spark, "test-trips")
    typed.withColumn("n", F.monotonically_increasing_id()).write.parquet(path)
    typed = spark.read.parquet(path)
    at = []
    for end in ("pickup_location", "dropoff_location"):
        found = defaultdict(set)
        points = typed.select("n", F.col(end).alias("pickup_location"))
        for r in spatial.contained_pairs(points, zone_cells(spark, folder), ZONE_KEYS).collect():
            found[r["n"]].add((r["zone_name"], r["borough"]))
        at.append(found)
    return [(r, at[0][r["n"]], at[1][r["n"]]) for r in typed.collect()]


def test_fares_of_each_route(spark, folder, located):
    fares = defaultdict(list)
    for trip, start, end in located:
        text = (trip["fare_amount"] or "").strip()
        if re.fullmatch(r"-?[0-9]{1,12}(\.[0-9]{1,2})?", text) and Decimal(text) > 0:
            for a in {z for z, _ in start}:
                for b in {z for z, _ in end}:
                    fares[a, b].append((Decimal(text), trip["file_id"], trip["pickup_ts"], trip["dropoff_ts"]))
    want, listed = {}, Counter()
    for route, paid in fares.items():
        typical = sorted(paid)[(len(paid) - 1) // 2][0]
        above = [p for p in paid if p[0] > 2 * typical]
        want[route] = (len(paid), typical, len(above), sum((p[0] - typical for p in above), Decimal(0)))
        listed.update((file, t0, t1, *route, fare, typical) for fare, file, t0, t1 in above)
    path = workspace.fresh_dir(spark, "test-overcharged")
    got = {(r[0], r[1]): tuple(r[2:]) for r in rq.route_fares(spark, folder, path).collect()}
    assert want and got == want
    assert Counter(tuple(r) for r in spark.read.parquet(path).collect()) == listed


@pytest.mark.parametrize("k", [10, 3])
def test_published_groups_are_as_fine_as_allowed(spark, folder, located, k):
    def area(zones):
        zone, borough = min(zones, key=lambda z: z[0].encode()) if zones else ("outside", "outside")
        return zone, "unknown" if borough is None else borough

    left = [(t["pickup_ts"].strftime("%Y-%m"), area(a), area(b), t["pickup_ts"].strftime("%H")) for t, a, b in located]
    want = {}
    for level, part, hourly in ((1, 0, True), (2, 1, True), (3, 1, False)):
        def group(t, part=part, hourly=hourly):
            return t[0], t[1][part], t[2][part], t[3] if hourly else "all"

        sizes = Counter(map(group, left))
        want |= {(level, *g): n for g, n in sizes.items() if n >= k}
        left = [t for t in left if sizes[group(t)] < k]
    got = rq.publishable_counts(spark, folder, k).collect()
    assert want and len(got) == len(want) and {tuple(r[:5]): r[5] for r in got} == want


def test_formats_of_every_file(spark, folder):
    files = sorted(workspace.delivered_files(spark, folder).collect(), key=lambda f: (f["received_at"], f["file_id"]))
    lines = Counter()
    for r in workspace.raw_lines(spark, folder).collect():
        for c in STANDARD_COLUMNS:
            text = "null" if r[c] is None else re.sub("[A-Za-z]+", "a", re.sub("[0-9]+", "9", r[c]))
            lines[r["file_id"], c, text] += 1
    by_file = defaultdict(list)
    for (file, field, text), n in lines.items():
        by_file[file].append((field, text, n))
    seen, want = set(), set()
    for f in files:
        for field, text, n in by_file[f["file_id"]]:
            want.add((f["file_id"], field, text, n, (field, text) not in seen))
            seen.add((field, text))
    got = field_formats(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
