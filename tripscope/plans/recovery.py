"""Trips of files whose columns stand in another order than the standard one.

Ingest refuses such files, since it takes fields by their position. Here each
value is put under the name that the file's own header gives it. From there
on the rules are those of ingest, and the trips are added to the same store.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.config import LANDMARK, MONDAY_TO_SATURDAY, STANDARD_COLUMNS, Box
from tripscope.operators.joins import broadcast_if_small
from tripscope.operators.trips import classify_lines, landmark_box_filter, with_trip_ids
from tripscope.plans import store, workspace
from tripscope.plans.ingest import landmark_ingest
from tripscope.sources.tables import header_is_standard

#: What the names of such additions to a store begin with, and the ids of their trips.
RECOVERED = "reordered"


def reordered_files(files: DataFrame) -> DataFrame:
    """The files whose header has each standard name exactly once, in another order, with their names as ``columns``."""
    names = F.split(F.regexp_replace("header", r"\r\z", ""), ",", -1)
    complete = F.array_sort(names) == F.array(*[F.lit(c) for c in sorted(STANDARD_COLUMNS)])
    return files.withColumn("columns", names).where(complete & ~header_is_standard(F.col("header")))


def lines_by_header(raw: DataFrame, reordered: DataFrame) -> DataFrame:
    """The lines of ``reordered`` files with every value under its own name."""
    fields = F.array(*STANDARD_COLUMNS)
    lines = raw.select("file_id", fields.alias("fields")).join(broadcast_if_small(reordered.select("file_id", "columns")), "file_id")
    return lines.select("file_id", *[F.element_at("fields", F.array_position("columns", c).cast("int")).alias(c) for c in STANDARD_COLUMNS])


def recover_reordered(
    spark: SparkSession, raw: DataFrame, files: DataFrame, store_root: str, *, box: Box = LANDMARK, days: Iterable[int] = MONDAY_TO_SATURDAY
) -> store.Load | None:
    """Add the trips and rejected lines of reordered files to the store; files that it has already are left out.

    Returns the load that was added, or None if there was nothing to add.
    """
    had = recovered_loads(spark, store_root)
    there = store.read_trips_of_loads(spark, had).select("file_id").union(store.read_rejects_of_loads(spark, had).select("file_id")).distinct()
    reordered = reordered_files(files).join(there, "file_id", "left_anti")
    lines = with_trip_ids(landmark_box_filter(lines_by_header(raw, reordered), box), batch=RECOVERED)
    load = store.write_load(classify_lines(lines, box, tuple(days)), store_root)
    if not store.has_rows(spark, load):
        return None
    store.publish(spark, load, adds=f"{RECOVERED}-{len(had)}")
    return load


def recovered_loads(spark: SparkSession, store_root: str) -> list[store.Load]:
    """The loads of the store that recovered files added."""
    return [x for x in store.current_loads(spark, store_root) if (x.adds or "").startswith(RECOVERED)]


def recovered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored trips of the reordered files of ``data_dir``, with their ``file_id``.

    They lie in a store of their own beside the trips of standard files, which
    is filled when it is first asked for.
    """
    root = workspace.store_root(spark, data_dir, "with-reordered")
    raw, files = workspace.raw_lines(spark, data_dir), workspace.delivered_files(spark, data_dir)
    if store.current_load(spark, root) is None:
        landmark_ingest(spark, raw, files, root)
    recover_reordered(spark, raw, files, root)
    return store.read_trips_of_loads(spark, recovered_loads(spark, root))
