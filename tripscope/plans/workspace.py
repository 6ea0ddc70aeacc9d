"""Where the standard jobs keep their materialised tables for a given input folder.

A data folder holds the tables ``trip_raw``, ``trip_files``,
``zone_documents`` and ``region_vertices`` as Parquet. The trip store and
the zone table built from them live under the session's work root, keyed
by a fingerprint of the input files, so later queries over the same input
read the published store instead of loading it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.plans import store
from tripscope.plans.ingest import landmark_ingest
from tripscope.session import fingerprint, work_root
from tripscope.sources.tables import read_trip_files, read_trip_raw


# Bumped whenever the layout of a published trip store changes, so a store
# written in an older layout is never read with the newer code.
STORE_VERSION = 5


def table_path(data_dir: str, name: str) -> str:
    """The Parquet path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered trip lines of ``data_dir``."""
    return read_trip_raw(spark, table_path(data_dir, "trip_raw"))


def delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered trip files of ``data_dir``."""
    return read_trip_files(spark, table_path(data_dir, "trip_files"))


def store_root(spark: SparkSession, data_dir: str, variant: str = "landmark") -> str:
    """Where the store built from ``data_dir``'s current trip tables lives under the work root."""
    inputs = [table_path(data_dir, "trip_raw"), table_path(data_dir, "trip_files")]
    return f"{work_root(spark)}/tripscope/stores/{variant}-v{STORE_VERSION}-{fingerprint(spark, inputs)}"


def ensure_store(spark: SparkSession, data_dir: str) -> str:
    """The root of the default landmark store for ``data_dir``, loading it when none is published."""
    root = store_root(spark, data_dir)
    if store.current_load(spark, root) is None:
        landmark_ingest(spark, raw_lines(spark, data_dir), delivered_files(spark, data_dir), root)
    return root


def stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips the default landmark ingest stores from ``data_dir``, read from the store."""
    return store.read_trips(spark, ensure_store(spark, data_dir))


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the work root."""
    import uuid

    return f"{work_root(spark)}/tripscope/{name}/{uuid.uuid4().hex}"
