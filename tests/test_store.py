"""The trip store over the sample tables: contents, ids, replacement, layouts and exports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.compare import duck, duck_rows, formatted_plan, spark_rows
from tests.tables import line, write_tables
from tripscope.config import MIDTOWN_BOX, STANDARD_HEADER
from tripscope.functions.geometry import in_rect
from tripscope.plans import delivery_queries as dq
from tripscope.plans import store, trip_queries as tq, trip_sql, workspace
from tripscope.plans.ingest import landmark_ingest

TYPED = ["vendor_id", "pickup_ts", "dropoff_ts", "passenger_count", "trip_distance", "dropoff_hour", "pickup_location"]
STORED_SQL_COLUMNS = (
    "SELECT vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance, dropoff_hour, "
    "struct_pack(lon := lon, lat := lat) FROM ({})"
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_stored_trips_match_duckdb_sql_and_ids_are_unique(spark, folder):
    trips = workspace.stored_trips(spark, folder)
    assert spark_rows(trips.select(*TYPED)) == duck_rows(duck(folder), STORED_SQL_COLUMNS.format(trip_sql.STORED_TRIPS))
    ids = trips.agg(F.count("trip_id").alias("n"), F.count_distinct("trip_id").alias("d"), F.count("*").alias("all"))
    r = ids.first()
    assert r["n"] == r["d"] == r["all"]


def test_rejects_and_stored_trips_never_overlap_and_cover_the_box(spark, folder):
    stored = workspace.stored_trips(spark, folder).count()
    rejected = tq.rejected_lines(spark, folder).count()
    box = tq.box_filtered_lines(spark, folder)
    from tripscope.functions.parsing import parse_timestamp
    from tripscope.functions.temporal import on_days

    ts = parse_timestamp(F.col("tpep_pickup_datetime"))
    considered = box.where(ts.isNull() | on_days(ts, range(6))).count()
    assert stored + rejected == considered


def test_weekday_ingest_is_the_default_store_without_saturdays(spark, folder):
    weekday = tq.ingest_weekday_trips(spark, folder).select(*TYPED)
    default = workspace.stored_trips(spark, folder)
    no_saturday = default.where(F.weekday(F.to_date("pickup_ts")) != 5).select(*TYPED)
    assert spark_rows(weekday) == spark_rows(no_saturday)


def test_text_export_round_trips_to_the_stored_rows(spark, folder):
    lines = tq.export_lines(spark, folder)
    parts = F.split("line", ",")
    parsed = lines.select(
        parts[0].alias("trip_id"),
        parts[1].cast("int").alias("vendor_id"),
        F.to_timestamp_ntz(parts[2], F.lit("yyyy-MM-dd HH:mm:ss")).alias("pickup_ts"),
        F.to_timestamp_ntz(parts[3], F.lit("yyyy-MM-dd HH:mm:ss")).alias("dropoff_ts"),
        parts[4].cast("int").alias("passenger_count"),
        parts[5].cast("double").alias("trip_distance"),
        parts[6].cast("int").alias("dropoff_hour"),
        F.struct(parts[7].cast("double").alias("lon"), parts[8].cast("double").alias("lat")).alias("pickup_location"),
    )
    assert spark_rows(parsed) == spark_rows(workspace.stored_trips(spark, folder))


def test_written_table_reads_back_unchanged_with_declared_types(spark, folder):
    back = tq.write_and_read_store(spark, folder)
    assert back.schema == store.TRIP
    assert spark_rows(back) == spark_rows(workspace.stored_trips(spark, folder))


def test_rebalance_keeps_rows_and_sets_partitions(spark, folder):
    out = tq.rebalance(spark, folder, 64)
    assert out.rdd.getNumPartitions() == 64
    assert spark_rows(out) == spark_rows(workspace.stored_trips(spark, folder))


def test_hour_lookup_prunes_partitions(spark, folder):
    df = tq.hour_partitioned_lookup(spark, folder)
    plan = formatted_plan(df)
    assert "dropoff_hour" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    expected = workspace.stored_trips(spark, folder).where(F.col("dropoff_hour").isin(7, 8, 9))
    assert spark_rows(df) == spark_rows(expected)


def test_box_lookup_pushes_bounds_and_matches_a_filter(spark, folder):
    df = tq.box_clustered_lookup(spark, folder)
    plan = formatted_plan(df)
    assert "GreaterThanOrEqual(pickup_location.lon,-74.0)" in plan.split("PushedFilters: [", 1)[1]
    expected = workspace.stored_trips(spark, folder).where(in_rect(F.col("pickup_location"), MIDTOWN_BOX))
    assert spark_rows(df) == spark_rows(expected)


def test_reload_replaces_and_never_appends(spark, folder):
    early = tq.reload_first_half_year(spark, folder)
    files = workspace.delivered_files(spark, folder).where(F.col("received_at") < F.lit("2016-07-01").cast("timestamp_ntz"))
    root = workspace.fresh_dir(spark, "expected")
    landmark_ingest(spark, workspace.raw_lines(spark, folder), files, root)
    assert spark_rows(early) == spark_rows(store.read_trips(spark, root))


def test_failed_load_leaves_the_previous_store_readable(spark, folder):
    root = workspace.fresh_dir(spark, "failing")
    raw = workspace.raw_lines(spark, folder)
    files = workspace.delivered_files(spark, folder)
    landmark_ingest(spark, raw, files, root)
    before = spark_rows(store.read_trips(spark, root))
    broken = raw.withColumn("VendorID", F.raise_error(F.lit("disk lost")))
    with pytest.raises(Exception, match="disk lost"):
        landmark_ingest(spark, broken, files, root)
    assert spark_rows(store.read_trips(spark, root)) == before


def test_file_reload_equals_ingest_of_latest_deliveries(spark, folder):
    got = dq.reload_latest_deliveries(spark, folder)
    files = workspace.delivered_files(spark, folder)
    latest = dq.latest_deliveries(files)
    root = workspace.fresh_dir(spark, "latest")
    landmark_ingest(spark, workspace.raw_lines(spark, folder), latest, root)
    expected = store.read_trips_with_file(spark, root)
    assert spark_rows(got) == spark_rows(expected)


def test_file_reload_replaces_only_the_redelivered_name(spark):
    moved = line(pickup_longitude="-73.95")
    folder = write_tables(
        spark,
        [
            (1, "a.csv", STANDARD_HEADER, dt.datetime(2016, 2, 1)),
            (2, "b.csv", STANDARD_HEADER, dt.datetime(2016, 2, 2)),
            (3, "a.csv", STANDARD_HEADER, dt.datetime(2016, 3, 1)),
        ],
        [(1, line()), (1, line()), (2, line()), (3, moved)],
    )
    got = dq.reload_latest_deliveries(spark, folder).collect()
    assert sorted((r["file_id"], r["pickup_location"]["lon"]) for r in got) == [(2, -73.99), (3, -73.95)]


@pytest.mark.parametrize("partitions", [1, 7, 32])
def test_classification_ignores_partitioning(spark, folder, partitions):
    from tripscope.operators.trips import classify_lines
    from tripscope.sources.tables import valid_lines

    raw = workspace.raw_lines(spark, folder)
    files = workspace.delivered_files(spark, folder)
    base = classify_lines(valid_lines(raw, files))
    spread = classify_lines(valid_lines(raw.repartition(partitions), files))
    assert spark_rows(spread) == spark_rows(base)


def test_flagship_matches_sql_on_its_trip_fields(spark, folder):
    region = (
        "lon >= -74.0418951311803 AND lon < -73.8330410090778 "
        "AND lat >= 40.5695299944867 AND lat < 40.7391279531343"
    )
    sql = f"""
    WITH s AS ({trip_sql.STORED_TRIPS}),
    top AS (SELECT dropoff_hour FROM ({trip_sql.TOP_RUSH_HOURS}))
    SELECT vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance, dropoff_hour,
      struct_pack(lon := lon, lat := lat)
    FROM s WHERE dropoff_hour IN (SELECT dropoff_hour FROM top) AND {region}
    """
    got = tq.rush_hour_region_pickups(spark, folder).select(*TYPED)
    assert spark_rows(got) == duck_rows(duck(folder), sql)


def test_peak_hour_semi_join_agrees_with_the_pruned_lookup(spark, folder):
    from tripscope.operators.rankings import in_peak_hours

    joined = in_peak_hours(workspace.stored_trips(spark, folder), 3)
    assert "LeftSemi" in formatted_plan(joined)
    assert spark_rows(joined) == spark_rows(tq.peak_hour_trips(spark, folder))


def test_clustered_layout_keeps_a_box_in_few_files(spark, folder):
    path = workspace.fresh_dir(spark, "clustered-check")
    store.write_box_clustered(workspace.stored_trips(spark, folder), path, partitions=16)
    stored = store.read_trips_at(spark, path).select("pickup_location", F.col("_metadata.file_path").alias("f"))
    all_files = stored.select("f").distinct().count()
    box_files = stored.where(in_rect(F.col("pickup_location"), MIDTOWN_BOX)).select("f").distinct().count()
    assert all_files >= 8
    assert box_files <= all_files // 2


def test_a_published_load_with_missing_data_fails_instead_of_reading_as_empty(spark, tmp_path):
    from tripscope.plans import store, workspace
    from tests.tables import line, one_file

    root = workspace.ensure_store(spark, one_file(spark, [line()]))
    load = store.current_load(spark, root)
    assert load.outputs == ("kept", "refused") and store.read_rejects(spark, root).count() == 0
    copy = store.Load(str(tmp_path), load.load_id)
    (tmp_path / "loads" / f"load={load.load_id}" / "outcome=kept").mkdir(parents=True)
    store.publish(spark, copy)
    (tmp_path / "loads" / f"load={load.load_id}" / "outcome=kept").rmdir()
    with pytest.raises(AnalysisException):
        store.read_trips(spark, str(tmp_path)).count()


def test_export_keeps_a_time_that_the_session_zone_skips(spark):
    import datetime as dt

    from tripscope.plans import store
    from tripscope.schemas import TRIP

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        skipped = dt.datetime(2016, 3, 13, 2, 30)
        values = {"trip_id": "a", "pickup_ts": skipped, "dropoff_ts": skipped}
        row = tuple(values.get(f.name) for f in TRIP.fields)
        text = store.text_lines(spark.createDataFrame([row], "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in TRIP.fields) + ">")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert text.count("2016-03-13 02:30:00") == 2
