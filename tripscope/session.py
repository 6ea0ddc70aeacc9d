"""Session helpers: the shared work folder and file-system metadata.

Jobs that materialise tables for later jobs (the trip store, the zone
table, streaming checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``. Only when a session has none (a local test run)
does the library pick a fresh temporary folder and set it.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder for materialised tables, from the session's checkpoint setting."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripscope-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the paths, sizes and modification times of the files under ``paths``.

    Spark lists the files and adds up their metadata, and no data is read. A
    materialised result keyed by this digest is reused only while its inputs
    are unchanged.
    """
    h = hashlib.sha256()
    there = [p for p in paths if path_exists(spark, p)]
    h.update(repr((paths, there)).encode())
    if there:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(there)
        entry = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
        total = files.agg(F.count("*"), F.sum("length"), F.bit_xor(entry), F.sum(entry.cast("decimal(38,0)"))).first()
        h.update(repr(tuple(total)).encode())
    return h.hexdigest()[:20]


def completed_output(spark: SparkSession, base: str) -> str | None:
    """A folder directly under ``base`` that a finished Spark write left (it holds ``_SUCCESS``)."""
    fs, hpath = _hadoop_path(spark, f"{base.rstrip('/')}/*/_SUCCESS")
    found = fs.globStatus(hpath)
    if not found:
        return None
    return sorted(st.getPath().getParent().toString() for st in found)[0]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``; fails if it already exists."""
    fs, hpath = _hadoop_path(spark, path)
    fs.create(hpath, False).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself, with all that is in it."""
    fs, hpath = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty when it does not exist)."""
    fs, hpath = _hadoop_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme included), as Spark reports file paths."""
    fs, hpath = _hadoop_path(spark, path)
    return fs.makeQualified(hpath).toString()
