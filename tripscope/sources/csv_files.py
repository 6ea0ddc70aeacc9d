"""Reading delivered trip CSV files directly.

Many headed CSV files are read as one all-string table (an implicit union
all: repeated lines and repeated files stay). Before reading, each file's
first line is checked against the standard header, less one trailing
carriage return; files with another column layout are refused and named
in a side table, never bound by position into the wrong columns.

The header check opens each file and reads only its first line, in
parallel on the executors (``mapInPandas`` over the file listing), so the
data itself is scanned once, by Spark's CSV reader.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.config import STANDARD_COLUMNS
from tripscope.schemas import RAW_CSV
from tripscope.sources.tables import header_is_standard, valid_lines


# Spark maps an unquoted empty field to the null marker and a quoted empty
# field to the empty value; a marker no text contains keeps the two apart.
_NULL_MARK = "\u0000"


def _file_id() -> Column:
    """Within one load, a file is known by its path."""
    return F.xxhash64(F.col("_metadata.file_path")).alias("file_id")


def file_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per file under ``paths``: its id, path and first line.

    The reader is defined inside this function so it travels to the
    executors by value and needs nothing but pyarrow there.
    """

    def first_line(path: str) -> str | None:
        from pyarrow import fs

        uri = "file:///" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path
        if uri.startswith(("s3a://", "s3n://")):
            uri = "s3://" + uri.split("://", 1)[1]
        filesystem, inner = fs.FileSystem.from_uri(uri)
        chunk = b""
        with filesystem.open_input_stream(inner) as stream:
            while b"\n" not in chunk:
                block = stream.read(64 * 1024)
                if not block:
                    break
                chunk += block
        if not chunk:
            return None
        return chunk.split(b"\n", 1)[0].decode("utf-8", errors="replace")

    def headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas

        for pdf in batches:
            yield pandas.DataFrame({"file_id": pdf["file_id"], "path": pdf["path"], "header": [first_line(p) for p in pdf["path"]]})

    listing = spark.read.format("binaryFile").load(paths).select(_file_id(), "path")
    return listing.mapInPandas(headers, "file_id long, path string, header string")


def read_delivered_csv(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """Headed trip CSV files as delivered lines and files: (``file_id`` and the 19 fields; file_id, file_name, header).

    Every value is text; an empty field reads as null, a quoted empty field
    as an empty string. The lines are those of all the files, whatever their
    header; :func:`tripscope.sources.tables.valid_lines` leaves out those
    whose columns stand in another order. A large file is read by several tasks.
    """
    lines = (
        spark.read.schema(RAW_CSV)
        .option("header", True)
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("nullValue", _NULL_MARK)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )
    files = file_headers(spark, paths).withColumnRenamed("path", "file_name")
    return lines.select(_file_id(), *STANDARD_COLUMNS), files


def read_trip_csv(spark: SparkSession, paths: list[str], refused_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read headed trip CSV files as raw lines; return (lines, refused files).

    ``lines`` has the 19 standard columns. ``refused`` names every file whose
    header is not the standard one, with that header; with ``refused_path``
    it is also written there, as a Parquet table.
    """
    lines, files = read_delivered_csv(spark, paths)
    refused = files.where(~header_is_standard(F.col("header"))).select(F.col("file_name").alias("path"), "header")
    if refused_path is not None:
        refused.write.parquet(refused_path)
    return valid_lines(lines, files).select(*STANDARD_COLUMNS), refused
