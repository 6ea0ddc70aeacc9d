"""Recovery of files whose columns stand in another order; all lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.tables import line, write_tables
from tripscope.config import STANDARD_COLUMNS, STANDARD_HEADER
from tripscope.plans import recovery, store, workspace
from tripscope.plans.ingest import landmark_ingest

TURNED = [*STANDARD_COLUMNS[7:], *STANDARD_COLUMNS[:7]]
OTHERS = [
    STANDARD_HEADER,
    STANDARD_HEADER + ",",
    STANDARD_HEADER.replace("extra", "Extra"),
    ",".join(TURNED[1:]),
    ",".join([*TURNED[1:], TURNED[1]]),
    ", ".join(TURNED),
    ",".join(TURNED) + "\r\r",
]


def turned(values: dict) -> dict:
    """The line as its file has it: the n-th field belongs to the n-th name of ``TURNED``."""
    return dict(zip(STANDARD_COLUMNS, [values[c] for c in TURNED], strict=True))


def test_values_are_taken_by_the_files_own_header_once(spark, tmp_path):
    headers = [",".join(TURNED), ",".join(TURNED) + "\r", *OTHERS]
    files = [(i, f"{i}.csv", h, dt.datetime(2016, 2, 1)) for i, h in enumerate(headers)]
    sent = [line(), line(), line(VendorID=None), line(dropoff_latitude="0"), line(trip_distance="7.25", passenger_count="3")]
    folder = write_tables(spark, files, [(i, turned(x)) for i in range(len(headers)) for x in sent])
    straight = write_tables(spark, [(i, n, STANDARD_HEADER, t) for i, n, _, t in files[:2]], [(i, x) for i in (0, 1) for x in sent])
    raw, delivered, root = workspace.raw_lines(spark, folder), workspace.delivered_files(spark, folder), str(tmp_path / "store")

    landmark_ingest(spark, raw, delivered, root)
    assert store.read_trips(spark, root).isEmpty()
    first = delivered.where("file_id = 0")
    assert recovery.recover_reordered(spark, raw, first, root) is not None
    assert recovery.recover_reordered(spark, raw, first, root) is None
    assert recovery.recover_reordered(spark, raw, delivered, root) is not None  # the second file alone
    assert recovery.recover_reordered(spark, raw, delivered, root) is None

    landmark_ingest(spark, workspace.raw_lines(spark, straight), workspace.delivered_files(spark, straight), str(tmp_path / "straight"))
    got, want = store.read_trips_with_file(spark, root), store.read_trips_with_file(spark, str(tmp_path / "straight"))
    assert got.count() == got.select("trip_id").distinct().count() == 6
    assert spark_rows(got.drop("trip_id")) == spark_rows(want.drop("trip_id"))
    assert got.join(want, "trip_id").isEmpty()
    assert sorted(tuple(r) for r in store.read_rejects(spark, root).select("file_id", "reason").collect()) == [(0, "VendorID"), (1, "VendorID")]


def test_recovered_trips_of_a_folder_keep_their_ids(spark):
    files = [(1, "a.csv", STANDARD_HEADER, dt.datetime(2016, 2, 1)), (2, "b.csv", ",".join(TURNED), dt.datetime(2016, 2, 2))]
    folder = write_tables(spark, files, [(1, line()), (2, turned(line()))])
    first = spark_rows(recovery.recovered_trips(spark, folder))
    assert spark_rows(recovery.recovered_trips(spark, folder)) == first and len(first) == 1
    assert recovery.recovered_trips(spark, folder).where(F.col("file_id") == 2).count() == 1
