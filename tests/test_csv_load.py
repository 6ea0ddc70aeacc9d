"""Loading CSV files into the store, ids that depend on content, and loads that overlap. All rows are made up for the tests."""

from __future__ import annotations

import json
import shutil

from tests.compare import spark_rows
from tests.tables import SWAPPED_HEADER, line, one_file
from tripscope.config import STANDARD_COLUMNS, STANDARD_HEADER
from tripscope.operators import zones
from tripscope.plans import store, trip_queries
from tripscope.plans.ingest import csv_landmark_ingest


def _csv(path, lines, header=STANDARD_HEADER):
    path.write_text("\n".join([header, *(",".join(x[c] for c in STANDARD_COLUMNS) for x in lines)]) + "\n")


def test_copied_csv_files_load_the_same_trips_with_the_same_ids(spark, tmp_path):
    here, there = tmp_path / "here", tmp_path / "there"
    here.mkdir()
    _csv(here / "a.csv", [line(), line(), line(passenger_count="x")])
    _csv(here / "b.csv", [line(), line(VendorID="2")])
    _csv(here / "swapped.csv", [line()], SWAPPED_HEADER)
    shutil.copytree(here, there)
    names = ["a.csv", "b.csv", "swapped.csv"]
    first = csv_landmark_ingest(spark, [str(here / n) for n in names], str(tmp_path / "one"))
    second = csv_landmark_ingest(spark, [str(there / n) for n in reversed(names)], str(tmp_path / "two"), partitions=3)
    trips = store.read_trips(spark, first.store_root)
    assert trips.count() == 4 and trips.select("trip_id").distinct().count() == 4
    assert spark_rows(trips) == spark_rows(store.read_trips(spark, second.store_root))
    assert [r["reason"] for r in store.read_rejects(spark, first.store_root).collect()] == ["passenger_count"]
    refused = spark.read.parquet(first.load.refused_path).collect()
    assert [(r["file_name"].rsplit("/", 1)[-1], r["header"]) for r in refused] == [("swapped.csv", SWAPPED_HEADER)]


def test_ids_do_not_depend_on_where_the_tables_lie(spark, tmp_path):
    folder = one_file(spark, [line(), line(), line(VendorID="2")])
    shutil.copytree(folder, tmp_path / "copy")
    here, there = (trip_queries.typed_lines_with_ids(spark, str(f)) for f in (folder, tmp_path / "copy"))
    assert spark_rows(here) == spark_rows(there)
    assert here.select("trip_id").distinct().count() == 3


def test_the_load_published_last_is_current(spark, tmp_path):
    early, late = (store.Load(str(tmp_path), name) for name in ("1", "2"))
    store.publish(spark, late)
    store.publish(spark, early)
    assert store.current_load(spark, str(tmp_path)).load_id == "1"


def test_a_second_box_lookup_writes_nothing(spark, monkeypatch):
    folder = one_file(spark, [line(pickup_longitude="-73.98", pickup_latitude="40.75")])
    trip_queries.box_clustered_lookup(spark, folder)
    monkeypatch.delattr(store, "write_box_clustered")
    assert trip_queries.box_clustered_lookup(spark, folder).count() == 1


def test_property_numbers_keep_their_text(spark):
    body = r'''{"features": [{"geometry": {"type": "Polygon", "coordinates": [[[1.50, -2]]]}, "properties":
        {"a": 1.50, "b": 0.000534040202917259, "c": "x \" 7, 8.0", "d": null, "e": {"n": 2}, "f": -3e5, "g": "013", "h": true}}], "z": "9"}'''
    row = zones.feature_scan(spark.createDataFrame([(1, body)], "doc_id long, body string")).first()
    values = row["properties"]
    assert json.loads(values.pop("e")) == {"n": 2}
    assert values == {"a": "1.50", "b": "0.000534040202917259", "c": 'x " 7, 8.0', "d": None, "f": "-3e5", "g": "013", "h": "true"}
    assert json.loads(row["coordinates_json"]) == [[[1.5, -2]]]
