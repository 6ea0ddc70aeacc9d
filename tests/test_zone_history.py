"""Zone versions, totals per load, importance, bursts, level shifts and final counts against plain Python; all rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import spark_rows
from tests.tables import line, one_file
from tripscope.operators.bursts import bursts, level_periods
from tripscope.operators.importance import flow_importance
from tripscope.plans import arrival_queries


def square(name: str | None, x: float, y: float = 40.70, side: float = 0.02, parts: int = 1) -> dict:
    ring = [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]
    return {"type": "Feature", "geometry": {"type": "MultiPolygon", "coordinates": [[ring]] * parts}, "properties": {"NTAName": name, "BoroName": "B"}}


def write_zones(spark, folder: str, documents: list[tuple[int, dt.datetime, list[dict]]]) -> None:
    rows = [(i, f"{i}.json", at, json.dumps({"type": "FeatureCollection", "features": f})) for i, at, f in documents]
    spark.createDataFrame(rows, "doc_id long, file_name string, published_at timestamp_ntz, body string").write.parquet(f"{folder}/zone_documents.parquet")


@pytest.mark.parametrize("factor", [1, 1000])
def test_importance_solves_its_equations(spark, tmp_path, factor):
    flows = [("a", "a", 5), ("a", "b", 1), ("b", "c", 7), ("c", "a", 2), ("c", "sink", 2), ("lonely", "a", 1), ("x", "y", 3), ("y", "x", 1)]
    names = sorted({n for f in flows for n in f[:2]})
    n = len(names)
    moves = np.zeros((n, n))
    for a, b, w in flows:
        moves[names.index(b), names.index(a)] += w
    leaving = moves.sum(axis=0)
    moves = np.where(leaving > 0, moves / np.where(leaving > 0, leaving, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    table = spark.createDataFrame([(a, b, w * factor) for a, b, w in flows], "a string, b string, w long")
    got = {r["place"]: r["score"] for r in flow_importance(spark, table, "a", "b", "w", str(tmp_path / "run")).collect()}
    assert sorted(got) == names
    assert np.allclose([got[x] for x in names], want, rtol=2e-5, atol=0)


def test_importance_without_flows_is_empty(spark, tmp_path):
    empty = spark.createDataFrame([], "a string, b string, w long")
    assert flow_importance(spark, empty, "a", "b", "w", str(tmp_path / "run")).isEmpty()


def test_bursts_match_a_plain_loop(spark):
    draw = random.Random(5)
    start = dt.datetime(2016, 1, 4, 20)
    times = [start + dt.timedelta(seconds=draw.choice([0, 150, 300, 301]) * i) for i in range(200)] + [dt.datetime(2003, 1, 1)]
    times += [dt.datetime(2016, 3, 1, 23, 58) + dt.timedelta(minutes=5 * i) for i in range(600)]  # longer than a day
    want, last = [], None
    for t in sorted(times):
        if last is None or (t - last).total_seconds() > 300:
            want.append([t, t, 0])
        want[-1][1], last = t, t
        want[-1][2] += 1
    events = spark.createDataFrame([(t, 1) for t in times] + [(None, 1)], "t timestamp_ntz, one int")
    assert spark_rows(bursts(events, "t", {"one": "n"}, 300)) == Counter(map(tuple, want))


def test_a_repeated_ride_is_in_a_burst_once(spark):
    folder = one_file(spark, [line(passenger_count="2"), line(passenger_count="2"), line(tpep_dropoff_datetime="2016-01-04 08:35:00")])
    rows = [tuple(r) for r in arrival_queries.arrival_bursts(spark, folder).collect()]
    assert rows == [(dt.datetime(2016, 1, 4, 8, 30), dt.datetime(2016, 1, 4, 8, 35), 2, 3)]


def _cost(x, starts):
    ends = [*starts[1:], len(x)]
    noise = np.mean(np.diff(x) ** 2) / 2
    return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(starts, ends, strict=True)) + 2 * noise * np.log(len(x)) * (len(starts) - 1)


def test_levels_cost_no_more_than_any_other_split():
    rng = np.random.default_rng(3)
    for trial in range(30):
        x = np.concatenate([rng.poisson(rng.integers(1, 30), rng.integers(3, 7)) for _ in range(3)]).astype(float)
        splits = [[0, *cuts] for k in range(4) for cuts in itertools.combinations(range(3, len(x) - 2), k) if all(b - a >= 3 for a, b in itertools.pairwise([0, *cuts]))]
        splits += [[0, *cuts] for cuts in itertools.combinations(range(3, len(x) - 2), 4) if all(b - a >= 3 for a, b in itertools.pairwise([0, *cuts]))]
        found = level_periods(x, 3)
        assert all(b - a >= 3 for a, b in itertools.pairwise([*found, len(x)])), trial
        assert _cost(x, np.array(found)) <= min(_cost(x, np.array(s)) for s in splits) + 1e-9
    assert level_periods(np.full(50, 7.0), 12) == [0]
    assert level_periods(np.array([]), 12) == [0]


def test_planted_shifts_are_found_and_sundays_are_left_out(spark):
    days = [dt.date(2016, 1, 1) + dt.timedelta(i) for i in range(366)]
    shift = dt.date(2016, 6, 1)
    rows = [(8, d, 1000 if d.weekday() == 6 else (40 if d >= shift else 20) + d.day % 3) for d in days] + [(9, d, 5 + d.day % 2) for d in days] + [(8, dt.date(2015, 6, 1), 10**6)]
    found = arrival_queries.level_shifts(spark.createDataFrame(rows, "dropoff_hour int, day date, rides long")).collect()
    assert [(r["dropoff_hour"], r["shift_date"]) for r in found] == [(8, shift)]
    assert 20 < found[0]["rides_before"] < 22 and 40 < found[0]["rides_after"] < 42
