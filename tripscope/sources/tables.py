"""Readers for the delivered trip lines, their files, zone documents and regions.

``trip_raw`` holds one row per data line of a delivered trip CSV file, with
the file's id and the 19 fields as text; ``trip_files`` holds one row per
delivered file with its verbatim header. A file is valid when its header,
less one trailing carriage return, is the standard header; lines of other
files are never loaded, because their values sit in another column order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.config import STANDARD_COLUMNS, STANDARD_HEADER
from tripscope.operators.joins import broadcast_if_small
from tripscope.session import qualified


def read_trip_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered trip lines: ``file_id`` and the 19 fields as text."""
    return spark.read.parquet(path).select("file_id", *STANDARD_COLUMNS)


def read_trip_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the delivered-file table: file_id, file_name, header, received_at."""
    return spark.read.parquet(path).select("file_id", "file_name", "header", "received_at")


def header_is_standard(header: Column) -> Column:
    """True when the header, less one trailing carriage return, is the standard one."""
    trimmed = F.when(header.endswith("\r"), header.substr(F.lit(1), F.length(header) - 1)).otherwise(header)
    return F.coalesce(trimmed == F.lit(STANDARD_HEADER), F.lit(False))


def with_validity(files: DataFrame) -> DataFrame:
    """Add ``valid``: whether the file's header is the standard column layout."""
    return files.withColumn("valid", header_is_standard(F.col("header")))


def valid_lines(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of valid files only (a left semi join on ``file_id``).

    The file list is one row per delivered file; it is broadcast only when
    its row count is checked to be small, otherwise the join shuffles.
    """
    valid = with_validity(files).where("valid").select("file_id")
    return raw.join(broadcast_if_small(valid), "file_id", "left_semi")


def read_zone_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the GeoJSON document table: doc_id, file_name, published_at, body."""
    return spark.read.parquet(path).select("doc_id", "file_name", "published_at", "body")


def read_geojson_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read GeoJSON files as zone documents: one row per file, its whole text as ``body``.

    ``doc_id`` follows the order of ``paths``, so a later file's features
    win over an earlier file's in the zone catalogue. Each file is one row
    read by one task; parallelism comes from having several files.
    """
    order = [(qualified(spark, p), i) for i, p in enumerate(paths)]
    docs = spark.read.option("wholetext", True).text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")
    )
    mapping = spark.createDataFrame(order, "path string, doc_id long")
    return docs.join(F.broadcast(mapping), "path").select(
        "doc_id",
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.lit(None).cast("timestamp").alias("published_at"),
        "body",
    )


def read_region_vertices(spark: SparkSession, path: str) -> DataFrame:
    """Read the analysis-region vertex table."""
    return spark.read.parquet(path).select("region_id", "region_name", "vertex_no", "lon", "lat")
