"""Questions about delivered files: repeated lines, re-deliveries and keeping the store current.

Lines are compared by a 128-bit digest of their 19 fields (nulls equal
each other) with a grouped count, which collapses repeated lines on every
task before the shuffle, so a line repeated a million times costs one row
per task and only digests cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.config import STANDARD_COLUMNS
from tripscope.operators.joins import broadcast_if_small
from tripscope.plans import store, workspace
from tripscope.plans.ingest import landmark_ingest
from tripscope.schemas import TRIP_WITH_FILE


def line_digest(raw: DataFrame) -> Column:
    """A 128-bit digest of a line's 19 fields, as two 64-bit hashes.

    A bit mask of the null fields is hashed with the values, so lines that
    differ only in where their nulls sit never share a digest. With 128
    bits, two different lines collide with probability about n^2 / 2^129,
    below 1e-14 even for a trillion lines; grouping on the digest moves 24
    bytes per line through the shuffle instead of the whole line.
    """
    mask = F.lit(0)
    for i, c in enumerate(STANDARD_COLUMNS):
        mask = mask.bitwiseOR(F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)))
    cols = [F.col(c) for c in STANDARD_COLUMNS]
    return F.struct(F.xxhash64(mask, *cols).alias("h1"), F.xxhash64(F.lit("line"), mask, *cols).alias("h2"))


def line_counts(raw: DataFrame) -> DataFrame:
    """One row per distinct (file_id, line digest) with its number of copies ``n``."""
    return raw.select("file_id", line_digest(raw).alias("line")).groupBy("file_id", "line").agg(
        F.count(F.lit(1)).alias("n")
    )


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: data lines, distinct lines and repeated lines (zeros for header-only files)."""
    per_line = line_counts(workspace.raw_lines(spark, data_dir))
    per_file = per_line.groupBy("file_id").agg(
        F.sum("n").alias("data_lines"), F.count(F.lit(1)).alias("distinct_lines")
    )
    files = workspace.delivered_files(spark, data_dir).select("file_id")
    return files.join(per_file, "file_id", "left").select(
        "file_id",
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("distinct_lines", F.lit(0)).cast("long").alias("distinct_lines"),
        (F.coalesce("data_lines", F.lit(0)) - F.coalesce("distinct_lines", F.lit(0))).cast("long").alias(
            "repeated_lines"
        ),
    )


def field_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each delivered file writes each field: the formats that occur, their lines, and whether they are new.

    A format is the value with each run of digits as "9" and each run of
    letters A to Z as "a"; a null's is "null". It is new in the first file,
    by time of receipt, that has it in that field. Lines are counted before
    they are shuffled, so what is compared across files is one row per file,
    field and format.
    """
    lines = workspace.raw_lines(spark, data_dir)
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in STANDARD_COLUMNS])
    written = F.regexp_replace(F.regexp_replace("value", "[0-9]+", "9"), "[A-Za-z]+", "a")
    counts = (
        lines.select("file_id", F.inline(fields))
        .groupBy("file_id", "field", F.coalesce(written, F.lit("null")).alias("format"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    files = workspace.delivered_files(spark, data_dir).select("file_id", "received_at")
    first = F.min(F.struct("received_at", "file_id")).over(Window.partitionBy("field", "format"))
    return counts.join(broadcast_if_small(files), "file_id").select(
        "file_id", "field", "format", "lines", (first["file_id"] == F.col("file_id")).alias("is_new")
    )


def delivery_pairs(files: DataFrame) -> DataFrame:
    """Consecutive deliveries of each file name, ordered by (received_at, file_id)."""
    w = Window.partitionBy("file_name").orderBy("received_at", "file_id")
    return (
        files.select("file_name", "file_id", F.lag("file_id").over(w).alias("earlier_file_id"))
        .where(F.col("earlier_file_id").isNotNull())
        .select("file_name", "earlier_file_id", F.col("file_id").alias("later_file_id"))
    )


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines a later delivery added and withdrew compared with the delivery before it.

    Both deliveries' distinct-line counts are tagged with their side of the
    pair and summed per line, so no join on nullable line fields is needed.
    """
    pairs = delivery_pairs(workspace.delivered_files(spark, data_dir))
    small_pairs = broadcast_if_small(pairs)
    involved = small_pairs.select(F.col("earlier_file_id").alias("file_id")).unionByName(
        small_pairs.select(F.col("later_file_id").alias("file_id"))
    )
    raw = workspace.raw_lines(spark, data_dir).join(broadcast_if_small(involved), "file_id", "left_semi")
    per_line = line_counts(raw)
    later = per_line.join(small_pairs.withColumnRenamed("later_file_id", "file_id"), "file_id").select(
        "file_name", "earlier_file_id", F.col("file_id").alias("later_file_id"), "line", F.col("n").alias("d")
    )
    earlier = per_line.join(small_pairs.withColumnRenamed("earlier_file_id", "file_id"), "file_id").select(
        "file_name", F.col("file_id").alias("earlier_file_id"), "later_file_id", "line", (-F.col("n")).alias("d")
    )
    keys = ["file_name", "earlier_file_id", "later_file_id"]
    diffs = later.unionByName(earlier).groupBy(*keys, "line").agg(F.sum("d").alias("d"))
    totals = diffs.groupBy(*keys).agg(
        F.sum(F.when(F.col("d") > 0, F.col("d")).otherwise(0)).alias("lines_added"),
        F.sum(F.when(F.col("d") < 0, -F.col("d")).otherwise(0)).alias("lines_removed"),
    )
    return pairs.join(totals, keys, "left").select(
        *keys,
        F.coalesce("lines_added", F.lit(0)).cast("long").alias("lines_added"),
        F.coalesce("lines_removed", F.lit(0)).cast("long").alias("lines_removed"),
    )


def latest_deliveries(files: DataFrame) -> DataFrame:
    """The latest delivery of each file name, by (received_at, file_id)."""
    w = Window.partitionBy("file_name").orderBy(F.desc("received_at"), F.desc("file_id"))
    return files.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


class FileReloadStore:
    """A trip store kept per file name: a new delivery replaces only that name's trips.

    Each delivery is ingested into its own load folder; a small manifest
    table maps every file name to its latest delivery and the load holding
    it. The manifest is metadata, one row per file name.
    Publishing a delivery writes a new manifest version after the load is
    complete, so readers see either the old or the new trips of that name,
    never a mix, and other names' loads are never touched.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifest(self) -> DataFrame | None:
        latest = store.current_load(self.spark, f"{self.root}/manifest")
        if latest is None:
            return None
        return self.spark.read.parquet(f"{latest.path}/entries")

    def deliver(self, raw: DataFrame, files: DataFrame, file_ids: list[int]) -> None:
        """Ingest the deliveries ``file_ids`` (one per file name) and make them current."""
        chosen = files.where(F.col("file_id").isin(file_ids))
        # The ids are a literal list, so the Parquet reader skips row groups
        # of other deliveries by their file_id statistics.
        lines = raw.where(F.col("file_id").isin(file_ids))
        result = landmark_ingest(self.spark, lines, chosen, f"{self.root}/deliveries")
        entries = chosen.select("file_name", "file_id", F.lit(result.load.load_id).alias("load_id"))
        old = self._manifest()
        if old is not None:
            entries = old.join(entries.select("file_name"), "file_name", "left_anti").unionByName(entries)
        manifest = store.Load(f"{self.root}/manifest", result.load.load_id)
        entries.coalesce(1).write.parquet(f"{manifest.path}/entries")
        store.publish(self.spark, manifest)

    def read(self) -> DataFrame:
        """Current trips with the delivery (``file_id``) each came from, in one scan.

        Delivery ids are unique, so a trip is current exactly when its
        ``file_id`` is a current delivery in the manifest.
        """
        manifest = self._manifest()
        if manifest is None:
            return self.spark.createDataFrame([], TRIP_WITH_FILE)
        entries = manifest.select("file_id", "load_id").collect()
        current = [r["file_id"] for r in entries]
        root = f"{self.root}/deliveries"
        loads = [store.Load(root, i) for i in sorted({r["load_id"] for r in entries})]
        trips = store.read_trips_of_loads(self.spark, loads)
        return trips.where(F.col("file_id").isin(current))


def reload_latest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed the deliveries through a per-file-name store in arrival order; read the final store.

    Deliveries go in waves: the first delivery of every name, then the
    second, and so on, so each wave is one distributed ingest and every
    re-delivery replaces the trips its name already had. The result is
    what the ingest stores from the latest delivery of every name.
    """
    files = workspace.delivered_files(spark, data_dir)
    raw = workspace.raw_lines(spark, data_dir)
    w = Window.partitionBy("file_name").orderBy("received_at", "file_id")
    waves = files.select("file_id", F.row_number().over(w).alias("wave")).collect()
    by_wave: dict[int, list[int]] = {}
    for r in waves:
        by_wave.setdefault(r["wave"], []).append(r["file_id"])
    reload_store = FileReloadStore(spark, workspace.fresh_dir(spark, "file-reload"))
    for wave in sorted(by_wave):
        reload_store.deliver(raw, files, by_wave[wave])
    return reload_store.read()
