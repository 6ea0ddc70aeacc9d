"""City-wide questions compared with plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median

import pytest

from tests.tables import line, one_file, write_tables
from tripscope.config import STANDARD_COLUMNS, STANDARD_HEADER
from tripscope.plans import city_queries as cq
from tripscope.plans import delivery_queries as dq
from tripscope.plans import trip_queries as tq
from tripscope.plans import workspace


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def _files_and_lines(spark, folder):
    files = workspace.delivered_files(spark, folder).collect()
    lines = defaultdict(Counter)
    for r in workspace.raw_lines(spark, folder).collect():
        lines[r["file_id"]][tuple(r[c] for c in STANDARD_COLUMNS)] += 1
    return files, lines


def _current(files):
    last = {}
    for f in sorted(files, key=lambda f: (f["received_at"], f["file_id"])):
        last[f["file_name"]] = f
    return [f for f in last.values() if f["header"].removesuffix("\r") == STANDARD_HEADER]


def test_lag_and_later_copies_of_every_delivery(spark, folder):
    files, lines = _files_and_lines(spark, folder)
    want = set()
    for f in files:
        month = re.search(r"\d{4}-\d{2}", f["file_name"])
        if month:
            year, number = map(int, month[0].split("-"))
            end = dt.date(year + number // 12, number % 12 + 1, 1) - dt.timedelta(1)
            later = [g for g in files if g["file_name"] == f["file_name"] and (g["received_at"], g["file_id"]) > (f["received_at"], f["file_id"])]
            own = lines[f["file_id"]]
            again = sum(min(n, max((lines[g["file_id"]][x] for g in later), default=0)) for x, n in own.items())
            want.add((f["file_id"], month[0], (f["received_at"].date() - end).days, own.total(), again))
    assert {tuple(r) for r in cq.delivery_lag(spark, folder).collect()} == want


def test_takings_are_exact(spark, folder):
    files, lines = _files_and_lines(spark, folder)
    want = defaultdict(lambda: [0, Decimal(0), Decimal(0), Decimal(0), Decimal(0), 0])
    at = {c: i for i, c in enumerate(STANDARD_COLUMNS)}
    for f in _current(files):
        for x in lines[f["file_id"]]:
            time = (x[at["tpep_pickup_datetime"]] or "").strip()
            try:
                ok = len(time) == 19 and dt.datetime.strptime(time, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                ok = False
            row = want[time[:7] if ok else "unknown", (x[at["payment_type"]] or "").strip() or "unknown"]
            amounts = [(x[at[c]] or "").strip() for c in ("fare_amount", "tip_amount", "tolls_amount", "total_amount")]
            if all(re.fullmatch(r"-?[0-9]{1,12}(\.[0-9]{1,2})?", a) for a in amounts):
                row[0] += 1
                for k, a in enumerate(amounts):
                    row[k + 1] += Decimal(a)
            else:
                row[5] += 1
    assert {(r[0], r[1]): list(r[2:]) for r in cq.monthly_fares(spark, folder).collect()} == dict(want)


def test_daily_peak_of_trips_cut_at_midnight(spark):
    def trip(start, end, **other):
        return line(tpep_pickup_datetime=start, tpep_dropoff_datetime=end, **other)

    lines = [
        trip("2016-01-04 23:00:00", "2016-01-05 00:30:00"),
        trip("2016-01-04 23:10:00", "2016-01-05 00:00:00"),  # not under way on the 5th
        trip("2016-01-04 23:10:00", "2016-01-05 00:00:00"),  # repeated
        trip("2016-01-05 00:30:00", "2016-01-05 01:00:00"),  # begins as another ends
        trip("2016-01-07 10:00:00", "2016-01-07 10:00:00"),  # takes no time
        trip("2016-01-08 10:00:00", "2016-01-10 10:00:00"),
    ]
    received = dt.datetime(2016, 2, 1)
    folder = write_tables(spark, [(1, "cab_trips_2016-01_b0000.csv", STANDARD_HEADER, received)], [(1, x) for x in lines])
    got = {str(r["trip_date"]): (r["peak_trips"], str(r["peak_at"])) for r in cq.daily_peaks(spark, folder).collect()}
    assert got == {
        "2016-01-04": (2, "2016-01-04 23:10:00"),
        "2016-01-05": (1, "2016-01-05 00:00:00"),
        "2016-01-08": (1, "2016-01-08 10:00:00"),
        "2016-01-09": (1, "2016-01-09 00:00:00"),
        "2016-01-10": (1, "2016-01-10 00:00:00"),
    }


def test_shareable_rides_match_all_pairs(spark, folder):
    trips = dq.reload_latest_deliveries(spark, folder).drop("trip_id", "file_id").collect()
    rides = list({str(r): r for r in trips}.values())

    def partners(a, b):
        p, q = a["pickup_location"], b["pickup_location"]
        return (
            a is not b
            and abs((a["pickup_ts"] - b["pickup_ts"]).total_seconds()) <= 600
            and (p["lon"], p["lat"]) != (0, 0) != (q["lon"], q["lat"])
            and abs(p["lon"] - q["lon"]) <= 0.005
            and abs(p["lat"] - q["lat"]) <= 0.005
        )

    shared = Counter(a["dropoff_hour"] for a in rides if any(partners(a, b) for b in rides))
    want = {(h, n, shared[h]) for h, n in Counter(r["dropoff_hour"] for r in rides).items()}
    assert {tuple(r) for r in cq.shareable_rides(spark, folder).collect()} == want


def test_rides_of_one_cell_and_of_neighbouring_cells_share(spark):
    starts = [("08:00:00", "-73.990000"), ("08:10:00", "-73.990000"), ("09:00:00", "-73.950000"), ("09:00:00", "-73.956000"),
              ("11:01:00", "-73.950100"), ("11:02:00", "-73.950200"), ("13:00:00", "0")]
    lines = [line(tpep_pickup_datetime=f"2016-01-04 {t}", tpep_dropoff_datetime="2016-01-04 14:00:00", pickup_longitude=x,
                  **({"pickup_latitude": "0"} if x == "0" else {})) for t, x in starts]
    folder = write_tables(spark, [(1, "cab_trips_2016-01_b0000.csv", STANDARD_HEADER, dt.datetime(2016, 2, 1))], [(1, x) for x in lines])
    assert [tuple(r) for r in cq.shareable_rides(spark, folder).collect()] == [(14, 7, 4)]


def test_rides_far_off_the_map_share_too(spark):
    starts = [("08:00:00", "-739.9"), ("08:01:00", "-739.9"), ("08:02:00", "-1e300"), ("09:00:00", "NaN"), ("09:01:00", "NaN")]
    folder = one_file(spark, [line(tpep_pickup_datetime=f"2016-01-04 {t}", tpep_dropoff_datetime="2016-01-04 14:00:00", pickup_longitude=x) for t, x in starts])
    assert [tuple(r) for r in cq.shareable_rides(spark, folder).collect()] == [(14, 5, 2)]


def test_predictions_beat_the_overall_median(spark, sf001):
    rows = cq.predicted_durations(spark, sf001).collect()
    typed = tq.typed_lines(spark, sf001).select("pickup_ts", "dropoff_ts").collect()
    seconds = [((r["dropoff_ts"] - r["pickup_ts"]).total_seconds(), r["pickup_ts"] >= dt.datetime(2016, 11, 1)) for r in typed]
    assert len(rows) == sum(s > 0 and late for s, late in seconds)
    middle = median(s for s, late in seconds if s > 0 and not late)
    error = median(abs(r["predicted_s"] - r["duration_s"]) for r in rows)
    assert min(r["predicted_s"] for r in rows) > 0
    assert error <= 0.7 * median(abs(middle - r["duration_s"]) for r in rows)


def test_flows_match_a_plain_containment_test(spark, sf0001):
    from tripscope.plans.zone_queries import zone_table

    zones = [(z["zone_name"], [[[(p["lon"], p["lat"]) for p in ring] for ring in part] for part in z["geometry"]]) for z in zone_table(spark, sf0001).collect()]

    def zones_of(x, y):
        found = set()
        for name, parts in zones:
            for part in parts:
                n = 0
                for ring in part:
                    for a, b in zip(ring, ring[1:] + ring[:1], strict=True):
                        (x1, y1), (x2, y2) = sorted((a, b), key=lambda p: p[1])
                        n += y1 <= y < y2 and (x - x1) * (y2 - y1) < (x2 - x1) * (y - y1)
                if n % 2:
                    found.add(name)
        return found

    lines = [
        line(pickup_longitude=str(-74.01 + i * 0.011), dropoff_longitude=str(-73.93 - i * 0.007), dropoff_latitude="40.75") for i in range(12)
    ] + [line(dropoff_longitude="NaN"), line(pickup_longitude="0")]
    folder = write_tables(spark, [(1, "cab_trips_2016-01_b0000.csv", STANDARD_HEADER, dt.datetime(2016, 2, 1))], [(1, x) for x in lines])
    spark.read.parquet(f"{sf0001}/zone_documents.parquet").write.parquet(f"{folder}/zone_documents.parquet")
    want = Counter()
    for x in lines:
        ends = [zones_of(float(x[f"{end}_longitude"]), float(x[f"{end}_latitude"])) for end in ("pickup", "dropoff")]
        want.update((a, b) for a in ends[0] for b in ends[1])
    assert want and {(r[0], r[1]): r[2] for r in cq.zone_flows(spark, folder).collect()} == want
