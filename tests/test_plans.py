"""Physical-plan checks: queries stay in the JVM, joins are hash joins, scans are pruned."""

from __future__ import annotations

import pytest

from tests.compare import formatted_plan
from tripscope.plans import delivery_queries as dq
from tripscope.plans import trip_queries as tq
from tripscope.plans import zone_queries as zq

QUERIES = [
    tq.rush_hour_region_pickups,
    tq.hour_counts,
    tq.typed_lines,
    tq.rejected_lines,
    tq.off_month_counts,
    tq.distance_quantiles,
    zq.zone_pickups,
    zq.busiest_borough_zones,
    zq.unzoned_trips,
    zq.borough_pickups,
    zq.approx_zone_pickups,
    dq.duplicate_lines,
    dq.redelivery_changes,
]


@pytest.fixture(scope="module")
def folder():
    from tests.conftest import data_root

    return f"{data_root()}/sf0.01"


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_nested_loop(spark, folder, query):
    plan = formatted_plan(query(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "NestedLoopJoin", "CartesianProduct"):
        assert marker not in plan, marker


def test_zone_join_broadcasts_the_cell_table(spark, folder):
    plan = formatted_plan(zq.zone_pickups(spark, folder))
    assert "BroadcastHashJoin" in plan


def test_hour_count_reads_no_data_columns(spark, folder):
    plan = formatted_plan(tq.hour_counts(spark, folder))
    assert "ReadSchema: struct<>" in plan
