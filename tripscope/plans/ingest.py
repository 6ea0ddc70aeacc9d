"""The landmark ingest job: delivered trip lines to the trip store.

Lines of files with a foreign header are never loaded; in-box lines are
typed and stored or quarantined by the rules of
:func:`tripscope.operators.trips.classify_lines`; the new load replaces the
store only once it is complete.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.config import LANDMARK, MONDAY_TO_SATURDAY, Box
from tripscope.operators.trips import classify_lines, landmark_box_filter, with_trip_ids
from tripscope.plans import store
from tripscope.sources.csv_files import read_delivered_csv
from tripscope.sources.tables import valid_lines, with_validity


@dataclass(frozen=True)
class IngestResult:
    store_root: str
    load: store.Load


def landmark_ingest(
    spark: SparkSession,
    raw: DataFrame,
    files: DataFrame,
    store_root: str,
    *,
    box: Box = LANDMARK,
    days: Iterable[int] = MONDAY_TO_SATURDAY,
    export_path: str | None = None,
    partitions: int | None = None,
    ids_per_file: bool = True,
) -> IngestResult:
    """Load trips that end in ``box`` on ``days`` into the store at ``store_root``.

    ``raw`` is trip lines as read by :func:`tripscope.sources.tables.read_trip_raw`;
    ``files`` the delivered files (pass a filtered ``files`` to load only
    some of them). Writes the trips partitioned by drop-off hour, the
    rejected lines and the refused files as one new load, then publishes
    it. With ``export_path`` the stored trips are also written as text lines.
    Rerunning after a failure starts a fresh load, so the result is the same.
    ``partitions`` is how many partitions the load is spread over, by default
    the session's; for ``ids_per_file`` see :func:`tripscope.operators.trips.with_trip_ids`.
    """
    lines = with_trip_ids(landmark_box_filter(valid_lines(raw, files), box), per_file=ids_per_file)
    classified = classify_lines(lines, box, days)
    refused = with_validity(files).where(~F.col("valid")).select("file_id", "file_name", "header")
    load = store.write_load(classified, store_root, refused, partitions)
    store.publish(spark, load)
    if export_path is not None:
        store.export_text(store.read_trips_at(spark, load.trips_path), export_path)
    return IngestResult(store_root, load)


def csv_landmark_ingest(
    spark: SparkSession,
    paths: list[str],
    store_root: str,
    *,
    box: Box = LANDMARK,
    days: Iterable[int] = MONDAY_TO_SATURDAY,
    partitions: int | None = None,
) -> IngestResult:
    """Load headed trip CSV files, or folders of them, into the store at ``store_root``.

    The rules are those of :func:`landmark_ingest`. Trip ids depend on the
    lines alone, so copies of the files elsewhere, or other paths to them,
    load the same trips with the same ids.
    """
    lines, files = read_delivered_csv(spark, paths)
    return landmark_ingest(spark, lines, files, store_root, box=box, days=days, partitions=partitions, ids_per_file=False)
