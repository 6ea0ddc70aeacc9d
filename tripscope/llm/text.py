"""Words of many texts at once, as numpy arrays over one Arrow batch.

A word is a run of characters other than the space and U+0009 to U+000D.
Distinct words are stored once; texts are arrays of codes into them.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 8 << 20
HASHED_BYTES = 1 << 18
#: What a model sees at once: its arrays take some fifty times as much memory.
MODEL_BYTES = 1 << 20


class Words(NamedTuple):
    """``codes[offsets[i]:offsets[i + 1]]`` are the words of text i, as positions in ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sums(self, per_distinct: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value given for each distinct word."""
        return range_sums(per_distinct[self.codes], self.offsets)

    def text_of_word(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values[offsets[i]:offsets[i + 1]]`` for every i."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def without_words(texts: pa.Array, words: Words, gone: np.ndarray) -> pa.Array:
    """The texts without the words marked in ``gone`` and the white space after each; all else stays as it is.

    A text that loses all its words is empty.
    """
    data, ends = characters(texts)
    own = words.text_of_word()
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    begins = ~blank
    begins[1:] &= blank[:-1]
    first = ends[:-1][np.diff(ends) > 0]
    begins[first] = ~blank[first]
    # From a word's first byte on, its own mark holds; a text's leading blanks go if all of its words do.
    mark = np.zeros(len(data), bool)
    at = np.flatnonzero(begins)
    bounds = np.append(at, len(data))
    mark[at[0] if len(at) else len(data) :] = np.repeat(gone, np.diff(bounds))
    nothing_left = np.bincount(own, ~gone, len(ends) - 1) == 0
    leading = np.where(words.counts > 0, np.append(at, len(data))[np.minimum(words.offsets[:-1], len(at))], ends[1:])
    for i in range(len(ends) - 1):
        mark[ends[i] : leading[i]] = nothing_left[i] and words.counts[i] > 0
    kept = np.concatenate([[0], np.cumsum(~mark)])[ends]
    return pa.Array.from_buffers(pa.string(), len(ends) - 1, [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(data[~mark])])


def split_words(texts: pa.Array) -> Words:
    """The words of each text; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:  # white space at the ends of a text leaves empty strings
        keep = codes != empty
        offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
        codes = codes[keep]
    return Words(encoded.dictionary, codes, offsets)


def characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts joined, and where each text begins and ends; a null text has none."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    ends = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def translated(data: np.ndarray, ends: np.ndarray, table: bytes) -> pa.Array:
    """The texts with each byte replaced by its entry in ``table``, which leaves those of other than ASCII characters as they are."""
    return pa.Array.from_buffers(pa.string(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data.tobytes().translate(table))])


def stable_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every task: the sum of its bytes, each mixed with its place."""
    if not len(strings):
        return np.zeros(0, np.uint64)
    kind = np.int64 if pa.types.is_large_string(strings.type) else np.int32
    _, offsets, data = strings.buffers()
    ends = np.frombuffer(offsets, kind)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    out = np.empty(len(strings), np.uint64)
    a = 0
    while a < len(strings):  # some strings at a time, since every byte takes several words of memory here
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + HASHED_BYTES, "right")) - 1)
        n = np.diff(ends[a : b + 1])
        place = np.arange(ends[b] - ends[a]) - np.repeat(ends[a:b] - ends[a], n)
        value = mixed(((place + 1) << 8).astype(np.uint64) + data[ends[a] : ends[b]])
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)])
        at = ends[a : b + 1] - ends[a]
        out[a:b] = mixed(total[at[1:]] - total[at[:-1]] + n.astype(np.uint64))
        a = b
    return out


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value with its bits spread over all positions."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive 64-bit values; shorter by ``size - 1`` than the input."""
    factor = np.uint64(0x9E3779B97F4A7C15)
    if len(values) < size:
        return np.zeros(0, np.uint64)
    # Windows of 1, 2, 4, ... values combine into one of the wanted size.
    out, done, power, width = None, 0, values, 1
    scale = factor
    while True:
        if size & width:
            if out is None:
                out, done = power, width
            else:
                n = len(values) - done - width + 1
                out, done = mixed(out[:n] * factor + power[done : done + n]), done + width
        if done == size:
            return out
        power = mixed(power[:-width] * scale + power[width:])
        width *= 2


def inside(offsets: np.ndarray, size: int, n: int) -> np.ndarray:
    """Of the ``n`` windows of ``size`` words over all texts joined, which lie within one text."""
    ok = np.ones(max(n, 0), bool)
    ends = offsets[1:-1]
    for k in range(1, size):
        at = ends - k
        ok[at[(at >= 0) & (at < n)]] = False
    return ok


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def repeated(values: np.ndarray, of: np.ndarray | None = None) -> np.ndarray:
    """Which values occur more than once; with ``of``, which of those occur more than once in ``values``."""
    s = np.sort(values)
    return among(values if of is None else of, np.unique(s[1:][s[1:] == s[:-1]]))


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words that begins at a marked start."""
    edge = np.zeros(n + 1, np.int64)
    at = np.flatnonzero(starts)
    edge[at] += 1
    np.subtract.at(edge, np.minimum(at + size, n), 1)
    return np.cumsum(edge[:-1]) > 0


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of one hold ``most`` bytes, or are a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)


def text_function(values: Callable[[pa.Array], pa.Array], returns: str) -> Callable[[Column], Column]:
    """A column function from one that gives a value for each text of an Arrow array.

    Only the texts go to Python and only the values come back; the other
    columns stay where they are. Spark doesn't evaluate it again for a filter.
    """

    @F.arrow_udf(returns)
    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices((pa.RecordBatch.from_arrays([texts], ["text"]) for texts in arrays), most=MODEL_BYTES):
            yield values(batch.column("text"))
        release_memory()

    return apply.asNondeterministic()


def releasing(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``task``, which goes through a partition's batches, and returns its memory to the system once it is over."""

    @functools.wraps(task)
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return apply


def release_memory() -> None:
    """Return freed memory to the system, since a Python worker outlives its task and would keep it from later ones."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc alone has it
    if trim:
        trim(0)
