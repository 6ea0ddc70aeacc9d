"""Reading the corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.session import remove_folder, work_root

#: Whether Spark removes a query's shuffle files when it ends, and not only when it next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: For each scope that is open, the folders of the tables written in it.
_SCOPES: list[list[str]] = []


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Tables that :func:`kept` writes inside are removed at the end, but for those that are to last.

    What is returned from inside has to be a lasting table, and not to read the others.
    """
    made: list[str] = []
    _SCOPES.append(made)
    try:
        yield
    finally:
        _SCOPES.remove(made)
        for path in made:
            remove_folder(spark, path)


def kept(df: DataFrame, name: str, *, lasts: bool = False) -> DataFrame:
    """``df`` written once to a new folder in the shared work folder, and read from there.

    Later steps then neither repeat its work nor depend on the executor
    that did it, and its shuffle files go at once. The folder stays until the operator of the cluster clears
    the work folder, since results that are read later need it; inside a
    :func:`scope` it goes with that, or with the one around it if it ``lasts``.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    around = _SCOPES[: len(_SCOPES) - lasts]
    if around:
        around[-1].append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text (null for a null id)."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows for each label, chosen by a hash of ``key``."""
    order = Window.partitionBy(label).orderBy(F.xxhash64(key), key)
    return rows.withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= per_label).drop("_nth")
