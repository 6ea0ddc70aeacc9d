"""The trip store: a Parquet table partitioned by drop-off hour, replaced or added to atomically.

Layout under a store root::

    loads/load=<id>/outcome=kept/dropoff_hour=H/part-*.parquet      stored trips
    loads/load=<id>/outcome=rejected/dropoff_hour=.../part-*.parquet quarantined lines
    loads/load=<id>/refused_files/                                   files with a foreign header
    commits/<place>+<id>+<outputs>[+adds=<name>]                     empty marker per published load

One pass over the input writes both the trips and the rejected lines. A
load becomes the store only when its commit record is written, after the
data is complete, so a load that fails leaves the previous store whole and
readable, and readers never see a half-written load. Finding the current
loads is a listing of the commit folder, not a Spark job. Superseded loads stay
on disk until an operator removes them.

A load either replaces the store or adds to it. What adds has a name, such as
the batch of a stream, and is taken once under that name. The store is the
last load that replaced it and all that was added since; :func:`compact` turns
these into one load again.

Within each hour partition rows are sorted by the Z-order key of their
0.01-degree pickup cell, so the Parquet min/max statistics of
``pickup_location`` let region and box lookups skip distant row groups.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.config import CELL_DEG
from tripscope.functions.geometry import cell_of, morton_key
from tripscope.schemas import REJECT, REJECT_RAW_COLUMNS, TRIP, TRIP_COLUMNS, TRIP_WITH_FILE
from tripscope.session import create_marker, list_names, path_exists


OUTPUTS = ("kept", "rejected")
REFUSED = "refused"
_ADDS = "adds="


@dataclass(frozen=True)
class Load:
    root: str
    load_id: str
    #: What the load was published with, such as "kept"; unknown before that.
    outputs: tuple[str, ...] = ()
    #: The name of what it adds to the store; None if it replaces the store.
    adds: str | None = None
    #: Its place in the order of publishing.
    place: str = ""

    @property
    def path(self) -> str:
        return f"{self.root}/loads/load={self.load_id}"

    @property
    def trips_path(self) -> str:
        return f"{self.path}/outcome=kept"

    @property
    def rejects_path(self) -> str:
        return f"{self.path}/outcome=rejected"

    @property
    def refused_path(self) -> str:
        return f"{self.path}/refused_files"


def pickup_cell_key(df: DataFrame, cell_deg: float = CELL_DEG):
    """Z-order key of each row's pickup cell (null pickups sort first)."""
    return morton_key(
        cell_of(F.col("pickup_location.lon"), cell_deg), cell_of(F.col("pickup_location.lat"), cell_deg)
    )


def write_load(classified: DataFrame, root: str, refused_files: DataFrame | None = None, partitions: int | None = None) -> Load:
    """Write classified lines (kept and rejected) as a new, not yet published load.

    Rows are rebalanced by (outcome, hour) so adaptive execution sizes the
    output files and splits a hot hour over several tasks, then sorted by
    pickup cell within each hour.
    """
    load = Load(root, f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}")
    (
        classified.hint("rebalance", *([partitions] if partitions else []), "outcome", "dropoff_hour")
        .withColumn("_cell", pickup_cell_key(classified))
        .sortWithinPartitions("outcome", "dropoff_hour", "_cell")
        .drop("_cell")
        .write.partitionBy("outcome", "dropoff_hour")
        .parquet(load.path)
    )
    if refused_files is not None:
        refused_files.coalesce(1).write.parquet(load.refused_path)
    return load


def publish(spark: SparkSession, load: Load, adds: str | None = None) -> None:
    """Make ``load`` the store, or add it to the store under the name ``adds``, by writing its commit marker.

    The marker is an empty file named after its place in the order of
    publishing, the load, and the outputs that it wrote, so that an output
    that goes missing later is noticed. The load published last is current,
    whichever was started first.
    """
    place = max((int(x.place.split(".")[0]) for x in published_loads(spark, load.root)), default=0) + 1
    _mark(spark, load, f"{place:012d}", adds)


def _mark(spark: SparkSession, load: Load, place: str, adds: str | None = None) -> None:
    written = [o for o in OUTPUTS if path_exists(spark, f"{load.path}/outcome={o}")]
    if path_exists(spark, load.refused_path):
        written.append(REFUSED)
    name = [f"{_ADDS}{adds}"] if adds is not None else []
    create_marker(spark, f"{load.root}/commits/{'+'.join([place, load.load_id, *written, *name])}")


def _load_of(root: str, marker: str) -> Load:
    place, load_id, *rest = marker.split("+")
    adds = next((x[len(_ADDS) :] for x in rest if x.startswith(_ADDS)), None)
    return Load(root, load_id, tuple(x for x in rest if not x.startswith(_ADDS)), adds, place)


def has_rows(spark: SparkSession, load: Load) -> bool:
    """Whether a written load holds any trip or rejected line (a look at its folders, no job)."""
    return any(path_exists(spark, f"{load.path}/outcome={o}") for o in OUTPUTS)


def published_loads(spark: SparkSession, root: str) -> list[Load]:
    """The loads published under ``root``, the latest last (a file listing, no job)."""
    return [_load_of(root, n) for n in list_names(spark, f"{root}/commits") if not n.startswith((".", "_"))]


def current_load(spark: SparkSession, root: str) -> Load | None:
    """The most recently published load under ``root``, or None (a file listing, no job)."""
    loads = published_loads(spark, root)
    return loads[-1] if loads else None


def current_loads(spark: SparkSession, root: str) -> list[Load]:
    """The loads that make up the store: the last one that replaced it, and those added since. Fails if there is none."""
    loads = published_loads(spark, root)
    if not loads:
        raise FileNotFoundError(f"no trip store has been published under {root}")
    replaced = max((i for i, x in enumerate(loads) if x.adds is None), default=0)
    return loads[replaced:]


def has_taken(spark: SparkSession, root: str, adds: str) -> bool:
    """Whether something was added to the store under this name, however often the store was compacted or replaced since."""
    return any(x.adds == adds for x in published_loads(spark, root))


def compact(spark: SparkSession, root: str) -> Load:
    """Write the store's loads as one, whose files are of a good size again; trips, ids and rejected lines stay the same.

    The new load takes the place of the last one that it holds, so what is
    added while this runs still follows it.
    """
    loads = current_loads(spark, root)
    kept = _read_output(spark, loads, "kept", TRIP_WITH_FILE)
    rejected = _read_output(spark, loads, "rejected", _RAW_REJECT)
    rows = kept.withColumn("outcome", F.lit("kept")).unionByName(rejected.withColumn("outcome", F.lit("rejected")), allowMissingColumns=True)
    merged = write_load(rows, root, read_refused(spark, root))
    _mark(spark, merged, f"{loads[-1].place}.1")
    return merged


def empty_trips(spark: SparkSession) -> DataFrame:
    """A trip table with the declared schema and no rows."""
    return spark.createDataFrame([], TRIP)


def read_trips_at(spark: SparkSession, trips_path: str) -> DataFrame:
    """Read an hour-partitioned trip table with its declared schema."""
    try:
        return spark.read.schema(TRIP).parquet(trips_path).select(*TRIP_COLUMNS)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return empty_trips(spark)
        raise


_RAW_REJECT = T.StructType([*REJECT.fields[:2], *[T.StructField(f"raw_{c}", T.StringType()) for c in REJECT_RAW_COLUMNS]])
_REFUSED_FILE = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("file_name", T.StringType()), T.StructField("header", T.StringType())])


def _read_output(spark: SparkSession, loads: list[Load], output: str, schema: T.StructType) -> DataFrame:
    """What some loads of one root wrote as ``output``, in a single scan; a load without it adds no rows, and one whose data is missing fails."""
    folder = {REFUSED: "refused_files"}.get(output, f"outcome={output}")
    paths = [f"{x.path}/{folder}" for x in loads if output in x.outputs]
    if not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    if len(paths) > 1:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField("load", T.StringType())])).option("basePath", f"{loads[0].root}/loads")
    return reader.parquet(*paths).select(*schema.fieldNames())


def read_trips(spark: SparkSession, root: str) -> DataFrame:
    """The stored trips, of the load that last replaced the store and of those added since.

    A store that holds no line reads as zero rows with the same columns; one
    whose data has gone missing fails.
    """
    return _read_output(spark, current_loads(spark, root), "kept", TRIP)


def read_trips_of_loads(spark: SparkSession, loads: list[Load]) -> DataFrame:
    """Stored trips of several loads of one root (with ``file_id``) in a single scan."""
    if not loads:
        return spark.createDataFrame([], TRIP_WITH_FILE)
    wanted = {load.load_id for load in loads}
    return _read_output(spark, [x for x in published_loads(spark, loads[0].root) if x.load_id in wanted], "kept", TRIP_WITH_FILE)


def read_rejects_of_loads(spark: SparkSession, loads: list[Load]) -> DataFrame:
    """The quarantined lines of several published loads of one root."""
    return _read_output(spark, loads, "rejected", _RAW_REJECT).toDF(*REJECT.fieldNames())


def read_trips_with_file(spark: SparkSession, root: str) -> DataFrame:
    """Stored trips with the ``file_id`` of the delivery each came from."""
    return _read_output(spark, current_loads(spark, root), "kept", TRIP_WITH_FILE)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined lines of the store's loads."""
    return read_rejects_of_loads(spark, current_loads(spark, root))


def read_refused(spark: SparkSession, root: str) -> DataFrame:
    """The files that the store's loads refused for their header, each once: file_id, file_name (if known), header."""
    return _read_output(spark, current_loads(spark, root), REFUSED, _REFUSED_FILE).distinct()


def write_trips(df: DataFrame, path: str, *, by_hour: bool = True) -> None:
    """Save typed trips as a Parquet table at a new path (fails if it exists).

    With ``by_hour`` the table is partitioned by ``dropoff_hour`` so a
    lookup by hour reads only those folders.
    """
    out = df.select(*TRIP_COLUMNS)
    if by_hour:
        out.hint("rebalance", "dropoff_hour").sortWithinPartitions("dropoff_hour").write.partitionBy(
            "dropoff_hour"
        ).parquet(path)
    else:
        out.write.parquet(path)


def write_box_clustered(df: DataFrame, path: str, *, cell_deg: float = CELL_DEG, partitions: int | None = None) -> None:
    """Save trips clustered by pickup cell, so a box lookup skips distant files.

    Rows are range-partitioned on the Z-order key of their pickup cell,
    with a hash of the trip id as a tie-breaker so even a single hot cell
    spreads over several files; each file then covers a compact patch of
    the map and its min/max statistics exclude it from distant lookups.
    ``partitions`` defaults to the session's shuffle partition count.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = pickup_cell_key(df, cell_deg)
    (
        df.select(*TRIP_COLUMNS)
        .withColumn("_cell", key)
        .withColumn("_tie", F.xxhash64("trip_id"))
        .repartitionByRange(partitions, "_cell", "_tie")
        .sortWithinPartitions("_cell", "_tie")
        .drop("_cell", "_tie")
        .write.parquet(path)
    )


def export_text(trips: DataFrame, path: str) -> None:
    """Write one comma-separated line per trip to a new folder (fails if it exists).

    Fields: trip_id, vendor_id, pickup_ts, dropoff_ts, passenger_count,
    trip_distance, dropoff_hour, pickup longitude, pickup latitude; times
    as yyyy-MM-dd HH:mm:ss and doubles as text that parses back exactly.
    """
    text_lines(trips).write.text(path)


def text_lines(trips: DataFrame) -> DataFrame:
    """The export lines of ``trips`` as a one-column DataFrame ``line``."""
    return trips.select(
        F.concat_ws(
            ",",
            F.col("trip_id"),
            F.col("vendor_id").cast("string"),
            F.col("pickup_ts").cast("string"),
            F.col("dropoff_ts").cast("string"),
            F.col("passenger_count").cast("string"),
            F.col("trip_distance").cast("string"),
            F.col("dropoff_hour").cast("string"),
            F.col("pickup_location.lon").cast("string"),
            F.col("pickup_location.lat").cast("string"),
        ).alias("line")
    )
