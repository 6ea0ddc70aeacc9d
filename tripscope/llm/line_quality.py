"""Quality rules with the frequency of lines across a host's documents.

Lines that many different documents of one host share (menus, footers,
notices) are not content. They are taken out, and a document that loses
most of its words that way is rejected, as is one that fails the base
rules on length and repetition.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import tables
from tripscope.llm.text import covered, inside, mixed, range_sums, repeated, slices, split_words, stable_hashes, window_hashes

SYMBOLS = "[#*$%&|<>]"
WHITE = " \t\n\v\f\r"
DIGITS = re.compile(r"\d+")

#: A line is removed when more than MAX_DOCS different texts of its host hold it, and more than MAX_SHARE of them.
MAX_DOCS = 10
MAX_SHARE = 0.05
#: Above so many texts it is removed however many its host has.
ALWAYS_DOCS = 100
#: A document is rejected when less than this share of its words is left.
MIN_LEFT = 0.5
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

MEASURED = (
    "doc_id long, host long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "text_hash long, lines array<struct<line: long, words: int, at: int>>"
)


def _repeat_words(words) -> np.ndarray:
    """Per text, its words in windows of eight words that the text holds more than once."""
    n = len(words.codes)
    values = mixed(np.arange(1, len(words.distinct) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    starts = window_hashes(values[words.codes], REPEAT_WINDOW)
    if not len(starts):
        return np.zeros(len(words.offsets) - 1, np.int64)
    within = inside(words.offsets, REPEAT_WINDOW, len(starts))
    text = words.text_of_word()[: len(starts)].astype(np.uint64)
    marks = np.zeros(len(starts), bool)
    marks[within] = repeated(mixed(starts[within] + text[within] * np.uint64(0xD6E8FEB86659FD93)))
    return range_sums(covered(marks, REPEAT_WINDOW, n), words.offsets)


def _lines(text: str) -> tuple[int, list[str], list[int], list[int]]:
    """Lines equal to an earlier one; the normalised lines, the words of each, and their line numbers."""
    seen: set[str] = set()
    repeats, lines, sizes, at = 0, [], [], []
    for i, line in enumerate(text.split("\n")):
        if not line.strip(WHITE):
            continue
        if line in seen:
            repeats += 1
        seen.add(line)
        words = line.lower().split()
        lines.append(DIGITS.sub("0", " ".join(words)))
        sizes.append(len(words))
        at.append(i)
    return repeats, lines, sizes, at


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = batch.column("text")
        words = split_words(texts)
        found = [_lines(t or "") for t in texts.to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(x[1]) for x in found])]).astype(np.int32)
        lines = pa.array([y for x in found for y in x[1]], pa.string())
        line = pa.StructArray.from_arrays(
            [pa.array(stable_hashes(lines).view(np.int64)), *(pa.array([y for x in found for y in x[k]], pa.int32()) for k in (2, 3))],
            ["line", "words", "at"],
        )
        columns = [
            batch.column("doc_id"),
            batch.column("host"),
            words.counts,
            words.sums(pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)),
            words.sums(pc.count_substring_regex(words.distinct, SYMBOLS).to_numpy(zero_copy_only=False)),
            np.array([x[0] for x in found], np.int64),
            _repeat_words(words),
            batch.column("text_hash"),
            pa.ListArray.from_arrays(pa.array(offsets), line),
        ]
        names = [x.split()[0] for x in MEASURED.split(", ")[:9]]
        yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], names)


def line_quality(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    max_docs: int = MAX_DOCS,
    max_share: float = MAX_SHARE,
    min_left: float = MIN_LEFT,
    always_docs: int = ALWAYS_DOCS,
) -> DataFrame:
    """One row per row of ``docs``: its base measures, the verdict, and the numbers of the lines to remove.

    Lines are compared in lower case, with white space and digits made
    alike. Copies of one text count as one document of their host, so a
    text that is merely copied keeps its lines. Documents without a host
    form one host of their own. A null or empty text has no words and fails
    the base rules; repeated rows each get a row. Other columns of ``docs``
    are ignored.
    """
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.xxhash64(F.col(host)).alias("host"),
        F.xxhash64(F.col(text)).alias("text_hash"),
        F.col(text).alias("text"),
    )
    measured = tables.kept(
        rows.mapInArrow(_measure, MEASURED).withColumn("row", F.monotonically_increasing_id()), "line-quality"
    )
    lines = measured.select("row", "host", "text_hash", F.explode("lines").alias("l")).select(
        "row", "host", "text_hash", "l.line", "l.words", "l.at"
    )
    # Counting distinct texts in two steps keeps a line that half the corpus holds from meeting in one task.
    spread = lines.groupBy("host", "line", "text_hash").agg(F.lit(1).alias("one")).groupBy("host", "line").agg(F.count("*").alias("n_docs"))
    hosts = measured.groupBy("host", "text_hash").agg(F.lit(1).alias("one")).groupBy("host").agg(F.count("*").alias("host_docs"))
    frequent = (
        spread.where(F.col("n_docs") > max_docs)
        .join(hosts, "host")
        .where((F.col("n_docs") > always_docs) | (F.col("n_docs") > max_share * F.col("host_docs")))
        .select("host", "line")
    )
    removed = lines.join(frequent, ["host", "line"]).groupBy("row").agg(
        F.sum("words").alias("removed"), F.sort_array(F.collect_list("at")).alias("removed_lines")
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    n_removed = F.coalesce("removed", F.lit(0)).cast("long")
    return (
        measured.drop("lines", "text_hash", "host")
        .join(removed, "row", "left")
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            base_failed.alias("base_failed"),
            (~base_failed & (n_removed <= (1 - min_left) * F.col("n_words"))).alias("kept"),
            n_removed.alias("n_boilerplate_words"),
            F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
        )
    )


def without_lines(text: Column, removed_lines: Column) -> Column:
    """``text`` less the lines whose numbers, counted from 0, are in ``removed_lines``."""
    lines = F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains(removed_lines, i))
    return F.array_join(lines, "\n")


def documents_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The rules applied to every document of a data folder, with its source as the host."""
    return line_quality(tables.read(spark, folder, "documents"))
