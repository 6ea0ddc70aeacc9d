"""Every query restated in DuckDB SQL gives the same multiset of rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from tests.compare import diff, duck, duck_rows, spark_rows
from tripscope.plans import delivery_queries as dq
from tripscope.plans import trip_queries as tq
from tripscope.plans import trip_sql
from tripscope.plans import zone_queries as zq
from tripscope.plans import zone_sql

CASES = [
    (tq.hour_counts, trip_sql.TRIPS_PER_DROPOFF_HOUR),
    (tq.hours_by_volume, trip_sql.HOURS_BY_VOLUME),
    (tq.top_hours, trip_sql.TOP_RUSH_HOURS),
    (tq.region_pickup_total, trip_sql.REGION_PICKUP_COUNT),
    (tq.region_hour_counts, trip_sql.REGION_HOURLY_PICKUPS),
    (tq.region_top_hours, trip_sql.REGION_PEAK_HOURS),
    (tq.weekday_hour_counts, trip_sql.WEEKDAY_HOUR_PROFILE),
    (tq.vendor_hour_counts, trip_sql.VENDOR_HOURLY_COUNTS),
    (tq.daily_arrivals, trip_sql.DAILY_LANDMARK_ARRIVALS),
    (tq.trip_anomalies, trip_sql.STORED_TRIP_ANOMALIES),
    (tq.citywide_hour_counts, trip_sql.CITYWIDE_DROPOFF_HOURS),
    (tq.file_header_report, trip_sql.TRIP_FILE_HEADER_CHECK),
    (dq.duplicate_lines, trip_sql.RAW_DUPLICATE_LINES),
    (dq.redelivery_changes, trip_sql.REDELIVERED_FILE_CHANGES),
    (tq.off_month_counts, trip_sql.OFF_MONTH_LINES),
    (tq.projected_lines, trip_sql.TRIP_PROJECTION),
    (tq.parsed_times, trip_sql.TRIP_TIMESTAMP_PARSE),
    (tq.dropoff_hours, trip_sql.DROPOFF_HOUR_OF_TRIP),
    (tq.pickup_weekdays, trip_sql.PICKUP_WEEKDAY),
    (tq.pickup_points, trip_sql.PICKUP_POINTS),
    (tq.box_filtered_lines, trip_sql.LANDMARK_BOX_FILTER),
    (tq.day_filtered_lines, trip_sql.PICKUP_DAY_FILTER),
    (tq.typed_lines, trip_sql.TRIP_TYPING),
    (tq.rejected_lines, trip_sql.TRIP_ROW_REJECTS),
    (zq.borough_zone_features, zone_sql.BOROUGH_ZONES),
    (zq.latest_zone_features, zone_sql.LATEST_ZONE_PER_NAME),
    (zq.catalogue_check, zone_sql.ZONE_CATALOGUE_CHECK),
    (zq.zone_pickups, zone_sql.PICKUPS_PER_ZONE),
    (zq.top_zones, zone_sql.TOP_ZONES),
    (zq.busiest_borough_zones, zone_sql.BUSIEST_ZONES),
    (zq.top_zones_per_borough, zone_sql.BUSIEST_ZONES_PER_BOROUGH),
    (zq.zone_hour_pickups, zone_sql.ZONE_HOUR_PICKUPS),
    (zq.peak_hour_zone_pickups, zone_sql.PEAK_HOUR_ZONE_PICKUPS),
    (zq.zones_by_passengers, zone_sql.ZONES_BY_PASSENGERS),
    (zq.borough_pickups, zone_sql.BOROUGH_PICKUP_COUNTS),
    (zq.region_polygons, zone_sql.REGION_POLYGONS),
    (zq.region_pickups, zone_sql.PICKUPS_PER_REGION),
    (zq.zone_peak_hours, zone_sql.ZONE_PEAK_HOURS),
]


# The odd tables give one region two names and two different rows for one
# vertex; assembling that region's polygon must fail rather than guess.
FAILS_ON = {("region_polygons", "odd"), ("region_pickups", "odd")}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"] + (["sf0.1"] if os.environ.get("TEST_LARGE") else []))
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, folder, query, sql):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    if (query.__name__, folder) in FAILS_ON:
        with pytest.raises(Exception, match="region has"):
            query(spark, data_dir).collect()
        return
    got = spark_rows(query(spark, data_dir))
    want = duck_rows(duck(data_dir), sql)
    assert got == want, diff(got, want)
