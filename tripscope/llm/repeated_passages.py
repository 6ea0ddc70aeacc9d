"""Removal of passages that occurred before, found through recompression.

Rounds of recompression name pairs of neighbouring symbols, beginning with
words. Whether a pair merges depends on the pair alone, and names are hashes,
so every task cuts and names equal passages alike, whatever surrounds them.
Where a cut falls after three rounds is settled by four words on either side,
and cuts are at most eight words apart. Each window of twenty words thus
holds a cut that all its copies hold too. The lowest-named one stands for the
window, so that passages without a shared cut need no further look, and only
the windows at shared cuts are compared word for word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm import tables
from tripscope.llm.text import Words, among, covered, inside, mixed, range_sums, releasing, repeated, slices, split_words, stable_hashes, window_hashes, without_words

WINDOW = 20
ROUNDS = 3
#: Words on each side that settle a cut, and words between cuts at most.
REACH = 1 << (ROUNDS - 1)
#: Texts that are looked at together: arrays over their words take some fifteen times as much memory.
SLICE_BYTES = 2 << 20
NOTHING = hashlib.sha256(b"").hexdigest()
TOP = np.uint64(2**64 - 1)


def cuts(symbols: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Where symbols begin after the rounds of recompression; ``text`` numbers the text of each word.

    Equal neighbours are never on different sides, so a run of one word
    stays as it is, and windows inside a long run hold cuts as well.
    """
    start = np.arange(len(symbols))
    for k in range(ROUNDS):
        right = mixed(symbols + np.uint64(k + 1)) >> np.uint64(63) == 1
        merge = np.flatnonzero(~right[:-1] & right[1:] & (text[start[:-1]] == text[start[1:]]))
        symbols = symbols.copy()
        symbols[merge] = mixed(symbols[merge] * np.uint64(0x9E3779B97F4A7C15) + symbols[merge + 1])
        keep = np.ones(len(symbols), bool)
        keep[merge + 1] = False
        symbols, start = symbols[keep], start[keep]
    return start


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[: len(values) - size + width], values[size - width :]) if width < size else values


class Windows(NamedTuple):
    """Windows of twenty words within a text: where they start, in which text, and the name of the cut that stands for each.

    ``keys`` tell equal names in different texts apart, and ``recurs`` marks the windows whose text has that cut again.
    """

    starts: np.ndarray
    text: np.ndarray
    names: np.ndarray
    keys: np.ndarray
    recurs: np.ndarray


def _keys(names: np.ndarray, text: np.ndarray) -> np.ndarray:
    return mixed(names + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def windows(words: Words, hashes: np.ndarray) -> Windows:
    """The windows of all texts."""
    values, text = hashes[words.codes], words.text_of_word()
    n = len(values) - WINDOW + 1
    if n <= 0:
        empty = np.zeros(0, np.uint64)
        return Windows(empty.astype(np.int64), empty.astype(np.int64), empty, empty, empty.astype(bool))
    around = window_hashes(values, 2 * REACH)  # of the words from REACH before a cut to REACH after it
    at = cuts(values, text) - REACH
    at = at[(at >= 0) & (at < len(around))]
    named = np.full(len(around), TOP)
    named[at] = around[at]
    starts = np.flatnonzero(inside(words.offsets, WINDOW, n))
    names = _sliding(named, WINDOW - 2 * REACH + 1, np.minimum)[starts]
    keys = _keys(names, text[starts])
    return Windows(starts, text[starts], names, keys, repeated(_keys(around[at], text[at + REACH]), of=keys))


@releasing
def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's word count, digests, and the names of the cuts that stand for its windows."""
    for batch in slices(batches, most=SLICE_BYTES):
        words = split_words(batch.column("text"))
        hashes = stable_hashes(words.distinct)
        found = windows(words, hashes)
        within = np.bincount(found.text[found.recurs], minlength=batch.num_rows) > 0
        _, one = np.unique(found.keys, return_index=True)
        one.sort()  # back to the order of the texts
        names, text = found.names[one], found.text[one]
        joined = [_joined(words, i) for i in range(batch.num_rows)]
        digests = [hashlib.sha256(x) for x in joined]
        offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_hash"),
                pa.array(words.counts),
                pa.array([d.hexdigest() for d in digests]),
                pa.array(np.array([int.from_bytes(d.digest()[:8], "little", signed=True) for d in digests], np.int64)),
                pa.array(within),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(names.view(np.int64))),
            ],
            ["doc_id", "text_hash", "n_words", "sha256", "digest", "within", "names"],
        )


def _joined(words: Words, i: int, keep: np.ndarray | None = None) -> bytes:
    """The words of text i, or those to keep, with a space between."""
    codes = words.codes[words.offsets[i] : words.offsets[i + 1]]
    if keep is not None:
        codes = codes[keep[words.offsets[i] : words.offsets[i + 1]]]
    return b" ".join(words.distinct.cast(pa.binary()).take(pa.array(codes)).to_pylist())


@releasing
def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows whose cut is shared with another text or recurs in their own: text, start in it, and hash."""
    for batch in slices(batches, most=SLICE_BYTES):
        words = split_words(batch.column("text"))
        hashes = stable_hashes(words.distinct)
        seen = windows(words, hashes)
        shared = batch.column("names")
        own = np.repeat(np.arange(batch.num_rows), np.diff(shared.offsets.to_numpy()))
        wanted = np.sort(_keys(shared.flatten().to_numpy().view(np.uint64), own))
        chosen = among(seen.keys, wanted) | seen.recurs
        starts, text = seen.starts[chosen], seen.text[chosen]
        found = window_hashes(hashes[words.codes], WINDOW)[starts]
        picked = pa.array(text)
        for a in range(0, len(starts), 500_000):
            part = slice(a, a + 500_000)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found[part].view(np.int64)),
                    batch.column("doc_id").take(picked[part]),
                    batch.column("digest").take(picked[part]),
                    pa.array((starts - words.offsets[text])[part].astype(np.int32)),
                ],
                ["hash", "doc_id", "digest", "start"],
            )


@releasing
def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words of its repeated windows."""
    for batch in slices(batches, most=SLICE_BYTES):
        words = split_words(batch.column("text"))
        starts = batch.column("starts")
        at = starts.flatten().to_numpy() + np.repeat(words.offsets[:-1], np.diff(starts.offsets.to_numpy()))
        marks = np.zeros(len(words.codes), bool)
        marks[at] = True
        gone = covered(marks, WINDOW, len(words.codes))
        kept = [_joined(words, i, ~gone) for i in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("digest"),
                pa.array(range_sums(gone, words.offsets)),
                pa.array([hashlib.sha256(x).hexdigest() for x in kept]),
                without_words(batch.column("text"), words, gone),
            ],
            ["digest", "n_removed", "kept_sha256", "kept_text"],
        )


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, n_words, n_removed, kept_sha256, kept_text.

    A word is removed if a window of twenty words that covers it also starts
    earlier, in a document with a smaller id or further up in its own.
    ``kept_text`` is the text without the removed words and the white space
    after each, all else as it was. It is null where nothing is removed. Null ids
    come first. Texts that share an id come in an order of their own, and
    rows that repeat both are one document. Null and short texts lose nothing.
    """
    with tables.scope(docs.sparkSession):
        return tables.kept(_remove_repeats(docs, doc_id, text), "without-repeats", lasts=True)


def _remove_repeats(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    read = tables.kept(
        rows.select("doc_id", "text_hash", "text").mapInArrow(
            _read, "doc_id long, text_hash long, n_words long, sha256 string, digest long, within boolean, names array<long>"
        ),
        "passages-read",
    )
    long = read.where(F.col("n_words") >= WINDOW)
    # Of texts with the same words the first alone is compared; it comes before whatever the others could be copied from.
    first = long.groupBy("digest").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("within").alias("within"))
    by_name = Window.partitionBy("name")
    shared = (
        long.select("digest", F.explode("names").alias("name"))
        .withColumn("others", F.min("digest").over(by_name) != F.max("digest").over(by_name))
        .where("others")
        .groupBy("digest")
        .agg(F.collect_set("name").alias("names"))
    )
    chosen = (
        first.join(shared, "digest", "left")
        .where(F.col("within") | F.col("names").isNotNull())
        .select("digest", "first.*", F.coalesce("names", F.array().cast("array<long>")).alias("names"))
        .withColumnsRenamed({"doc_id": "first_id", "text_hash": "first_hash"})
    )
    suspects = tables.kept(
        rows.join(chosen, (F.col("text_hash") == F.col("first_hash")) & F.col("doc_id").eqNullSafe(F.col("first_id"))).select(
            "doc_id", "digest", "names", "text"
        ),
        "passages-shared",
    )
    in_order = Window.partitionBy("hash").orderBy("doc_id", "digest", "start")
    later = (
        suspects.mapInArrow(_candidates, "hash long, doc_id long, digest long, start int")
        .withColumn("nth", F.rank().over(in_order))
        .where("nth > 1")
        .groupBy("digest")
        .agg(F.collect_set("start").alias("starts"))
    )
    cut = tables.kept(
        suspects.select("digest", "text").join(later, "digest").mapInArrow(_cut_out, "digest long, n_removed long, kept_sha256 string, kept_text string"),
        "passages-cut",
    ).dropDuplicates(["digest"])
    copy = (F.col("n_words") >= WINDOW) & ~F.struct("doc_id", "text_hash").eqNullSafe(F.col("first"))
    return (
        read.select("doc_id", "text_hash", "n_words", "sha256", "digest")
        .join(first.select("digest", "first"), "digest", "left")
        .join(cut, "digest", "left")
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
            F.when(copy, F.lit(NOTHING)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
            F.when(copy, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text"),
        )
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of a data folder: word counts and a digest of the kept words."""
    return remove_repeats(tables.read(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")
