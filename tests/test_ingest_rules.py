"""The ingest rules on hand-made lines: box, days, parsing, rejects and header checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.tables import SWAPPED_HEADER, line, one_file, write_tables
from tripscope.config import STANDARD_HEADER
from tripscope.functions.parsing import parse_timestamp
from tripscope.plans import store, trip_queries as tq
from tripscope.plans.ingest import landmark_ingest
from tripscope.plans.workspace import delivered_files, raw_lines


def ingest(spark, folder, **kw):
    root = f"{folder}/store"
    landmark_ingest(spark, raw_lines(spark, folder), delivered_files(spark, folder), root, **kw)
    return store.read_trips(spark, root), store.read_rejects(spark, root)


def stored_hours(spark, lines, **kw):
    trips, _ = ingest(spark, one_file(spark, lines), **kw)
    return sorted(r["dropoff_hour"] for r in trips.collect())


def test_valid_monday_trip_is_kept_with_its_hour(spark):
    assert stored_hours(spark, [line()]) == [8]


def test_saturday_kept_by_default_and_dropped_for_weekdays(spark):
    sat = line(tpep_pickup_datetime="2016-01-02 08:10:00", tpep_dropoff_datetime="2016-01-02 08:30:00")
    assert stored_hours(spark, [sat]) == [8]
    assert stored_hours(spark, [sat], days=(0, 1, 2, 3, 4)) == []


def test_pickup_day_decides_not_dropoff_day(spark):
    sat_night = line(tpep_pickup_datetime="2016-01-02 23:50:00", tpep_dropoff_datetime="2016-01-03 00:10:00")
    sun_night = line(tpep_pickup_datetime="2016-01-03 23:50:00", tpep_dropoff_datetime="2016-01-04 00:10:00")
    assert stored_hours(spark, [sat_night, sun_night]) == [0]


@pytest.mark.parametrize(
    "lon,lat,kept",
    [
        ("-74.014961", "40.714672", True),
        ("-74.012961", "40.714672", True),
        ("-74.013961", "40.713672", True),
        ("-74.013961", "40.715672", True),
        ("-74.014962", "40.714672", False),
        ("0", "40.714672", False),
        (None, "40.714672", False),
        ("x", "40.714672", False),
        ("NaN", "40.714672", False),
        (" -74.013961 ", "40.714672", True),
    ],
)
def test_landmark_box_is_inclusive_and_silent_on_bad_values(spark, lon, lat, kept):
    trips, rejects = ingest(spark, one_file(spark, [line(dropoff_longitude=lon, dropoff_latitude=lat)]))
    assert trips.count() == (1 if kept else 0)
    assert rejects.count() == 0


@pytest.mark.parametrize(
    "field,value,reason",
    [
        ("passenger_count", None, "passenger_count"),
        ("passenger_count", "x", "passenger_count"),
        ("passenger_count", "1.0", "passenger_count"),
        ("VendorID", None, "VendorID"),
        ("tpep_pickup_datetime", "x", "tpep_pickup_datetime"),
        ("tpep_pickup_datetime", "2016-01-04T08:10:00", "tpep_pickup_datetime"),
        ("tpep_dropoff_datetime", "2016-02-30 08:30:00", "tpep_dropoff_datetime"),
        ("trip_distance", "-", "trip_distance"),
        ("pickup_latitude", "", "pickup_latitude"),
    ],
)
def test_bad_used_field_is_rejected_with_first_failing_field(spark, field, value, reason):
    trips, rejects = ingest(spark, one_file(spark, [line(**{field: value})]))
    assert trips.count() == 0
    got = rejects.collect()
    assert [r["reason"] for r in got] == [reason]
    assert got[0][field] == value


def test_first_failing_field_follows_field_order(spark):
    _, rejects = ingest(spark, one_file(spark, [line(VendorID=None, passenger_count="x")]))
    assert [r["reason"] for r in rejects.collect()] == ["VendorID"]


def test_bad_pickup_outside_the_box_is_not_rejected(spark):
    trips, rejects = ingest(spark, one_file(spark, [line(tpep_pickup_datetime="x", dropoff_longitude="0")]))
    assert trips.count() == 0 and rejects.count() == 0


def test_space_padded_passenger_count_is_accepted(spark):
    trips, _ = ingest(spark, one_file(spark, [line(passenger_count=" 1")]))
    assert [r["passenger_count"] for r in trips.collect()] == [1]


def test_pickup_at_origin_is_kept(spark):
    trips, _ = ingest(spark, one_file(spark, [line(pickup_longitude="0", pickup_latitude="0")]))
    assert [tuple(r["pickup_location"]) for r in trips.collect()] == [(0.0, 0.0)]


def test_repeated_lines_stay_separate_rows_with_distinct_ids(spark):
    trips, _ = ingest(spark, one_file(spark, [line(), line(), line()]))
    ids = [r["trip_id"] for r in trips.collect()]
    assert len(ids) == 3 and len(set(ids)) == 3 and all(ids)


def test_ids_are_equal_on_a_rerun(spark):
    folder = one_file(spark, [line(), line(), line(passenger_count="2")])
    first, _ = ingest(spark, folder)
    landmark_ingest(spark, raw_lines(spark, folder), delivered_files(spark, folder), f"{folder}/again")
    second = store.read_trips(spark, f"{folder}/again")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_files_with_swapped_or_foreign_header_load_nothing(spark):
    folder = write_tables(
        spark,
        [
            (1, "a.csv", SWAPPED_HEADER, dt.datetime(2016, 2, 1)),
            (2, "b.csv", STANDARD_HEADER + "\r", dt.datetime(2016, 2, 2)),
            (3, "c.csv", STANDARD_HEADER + "\r\r", dt.datetime(2016, 2, 3)),
            (4, "d.csv", STANDARD_HEADER.lower(), dt.datetime(2016, 2, 4)),
        ],
        [(1, line()), (2, line()), (3, line()), (4, line())],
    )
    trips, _ = ingest(spark, folder)
    assert trips.count() == 1
    report = {r["file_id"]: (r["valid"], r["data_lines"]) for r in tq.file_header_report(spark, folder).collect()}
    assert report == {1: (False, 1), 2: (True, 1), 3: (False, 1), 4: (False, 1)}


def test_header_only_store_reads_empty_and_rankings_are_empty(spark):
    folder = write_tables(spark, [(1, "a.csv", STANDARD_HEADER, dt.datetime(2016, 2, 1))], [])
    trips, rejects = ingest(spark, folder)
    assert trips.count() == 0 and rejects.count() == 0
    assert trips.columns == list(store.TRIP_COLUMNS)


def test_time_in_daylight_saving_gap_keeps_its_hour(spark):
    df = spark.createDataFrame([("2016-03-13 02:30:00",)], "s string")
    for tz in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        got = df.select(F.hour(parse_timestamp(F.col("s")))).first()[0]
        assert got == 2
    spark.conf.unset("spark.sql.session.timeZone")


def test_strict_numeric_cast_fails_the_query_on_a_malformed_value(spark):
    folder = one_file(spark, [line(), line(passenger_count="1.0")])
    with pytest.raises(Exception, match="malformed passenger_count"):
        tq.kept_line_numbers(spark, folder).collect()
    with pytest.raises(Exception, match="malformed passenger_count"):
        tq.kept_line_numbers(spark, folder).count()
    outside = one_file(spark, [line(), line(passenger_count="x", dropoff_longitude="0")])
    assert tq.kept_line_numbers(spark, outside).count() == 1
    good = one_file(spark, [line(), line(passenger_count=" 2")])
    assert sorted(r["passenger_count"] for r in tq.kept_line_numbers(spark, good).collect()) == [1, 2]


def _at(day: int, hour: int) -> dict:
    return line(
        tpep_pickup_datetime=f"2016-01-{day:02d} {hour:02d}:05:00",
        tpep_dropoff_datetime=f"2016-01-{day:02d} {hour:02d}:25:00",
    )


def test_two_distinct_hours_give_two_top_rows_and_every_trip(spark):
    folder = one_file(spark, [_at(4, 8), _at(5, 8), _at(6, 17)])
    top = [(r["rank"], r["dropoff_hour"], r["trips"]) for r in tq.top_hours(spark, folder).orderBy("rank").collect()]
    assert top == [(1, 8, 2), (2, 17, 1)]
    assert tq.peak_hour_trips(spark, folder).count() == 3


def test_tied_hours_rank_the_earlier_hour_first(spark):
    folder = one_file(spark, [_at(4, 9), _at(4, 7), _at(5, 9), _at(5, 7), _at(6, 12)])
    top = [(r["dropoff_hour"], r["trips"]) for r in tq.top_hours(spark, folder, 2).orderBy("rank").collect()]
    assert top == [(7, 2), (9, 2)]
    volume = [(r["position"], r["dropoff_hour"]) for r in tq.hours_by_volume(spark, folder).orderBy("position").collect()]
    assert volume == [(1, 12), (2, 7), (3, 9)]


def test_weekday_ingest_neither_keeps_nor_rejects_saturday_lines(spark):
    saturday_bad = line(
        tpep_pickup_datetime="2016-01-02 08:10:00", tpep_dropoff_datetime="2016-01-02 08:30:00", passenger_count="x"
    )
    monday_bad = line(passenger_count="x")
    trips, rejects = ingest(spark, one_file(spark, [saturday_bad, monday_bad, line()]), days=(0, 1, 2, 3, 4))
    assert trips.count() == 1
    assert [r["tpep_pickup_datetime"] for r in rejects.collect()] == ["2016-01-04 08:10:00"]
