"""Documents as token ids, packed into fixed-length training sequences.

Whole documents go into sequences by best-fit-decreasing: from the longest
on, each goes where it leaves the least room. A segment tree over the
capacities finds that sequence. Documents longer than a sequence are split,
and no id is lost.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import tables
from tripscope.llm.byte_bpe import PATTERN, RANK_FILE
from tripscope.llm.text import slices

LENGTH = 4096
#: Sequences in one matrix, and ids that a task gathers before it packs them.
ROWS = 64
GATHERED = 12_000_000

SCHEMA = (
    "n_rows int, ids binary, doc_ids array<long>, doc_starts array<long>, cumulative_lengths array<int>, position_resets array<int>"
)


class Capacities:
    """Open sequences by the room they have left: a segment tree over 0 to ``length``."""

    def __init__(self, length: int) -> None:
        self.base = 1 << length.bit_length()
        self.count = [0] * (2 * self.base)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) of a sequence with the least room that is still enough."""
        node = size + self.base
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.base:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.base
        self._change(room, -1)
        return room, self.open[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.base
        while node:
            self.count[node] += by
            node >>= 1


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Items for each sequence of ``length``, by best-fit-decreasing; no item may be longer than that."""
    rooms, sequences = Capacities(length), []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        found = rooms.take(size)
        if found is None:
            found = length, len(sequences)
            sequences.append([])
        sequences[found[1]].append(item)
        if found[0] > size:
            rooms.add(found[0] - size, found[1])
    return sequences


@lru_cache(maxsize=2)
def _encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _matrices(pieces: list[tuple[int | None, int, np.ndarray]], length: int, pad: int) -> Iterator[dict]:
    """Pack pieces (document, its ids before this piece, ids) and lay the sequences out as matrices."""
    sequences = best_fit(np.array([len(p[2]) for p in pieces], np.int64), length)
    for first in range(0, len(sequences), ROWS):
        rows = sequences[first : first + ROWS]
        ids = np.full((len(rows), length), pad, "<u2")
        out = {"doc_ids": [], "doc_starts": [], "position_resets": []}
        lengths = [0]
        for r, items in enumerate(rows):
            at = 0
            for doc, start, piece in (pieces[i] for i in items):
                ids[r, at : at + len(piece)] = piece
                out["doc_ids"].append(doc)
                out["doc_starts"].append(start)
                out["position_resets"].append(r * length + at)
                lengths.append(len(piece))
                at += len(piece)
        yield out | {"n_rows": len(rows), "ids": ids.tobytes(), "cumulative_lengths": np.cumsum(lengths).tolist()}


def pack(docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Matrices of up to 64 sequences of ``length`` ids each, unsigned 16-bit and little-endian, row by row.

    Every document ends with one id that no text has (one above the largest
    rank), which also fills unused places. Segment i of a matrix holds ids of
    document ``doc_ids[i]`` from its id ``doc_starts[i]`` on. It begins at
    place ``position_resets[i]`` of the matrix, where positions start from 0
    again, and has ``cumulative_lengths[i + 1] - cumulative_lengths[i]`` ids.
    Null and empty texts give the end id alone; repeated rows are packed each.
    """
    schema = pa.schema([("n_rows", pa.int32()), ("ids", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64())),
                        ("cumulative_lengths", pa.list_(pa.int32())), ("position_resets", pa.list_(pa.int32()))])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(rank_file)
        end = encoding.n_vocab
        if end > 0xFFFF:
            raise ValueError(f"{rank_file} has too many tokens for 16-bit ids")
        pieces: list[tuple[int | None, int, np.ndarray]] = []
        gathered = 0

        def packed() -> Iterator[pa.RecordBatch]:
            for matrix in _matrices(pieces, length, end):
                yield pa.RecordBatch.from_pylist([matrix], schema)

        for batch in slices(batches):
            for doc, t in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.append(encoding.encode_to_numpy(t or "", disallowed_special=()), end).astype(np.uint16)
                pieces += [(doc, a, ids[a : a + length]) for a in range(0, len(ids), length)]
                gathered += len(ids)
            if gathered > GATHERED:
                yield from packed()
                pieces, gathered = [], 0
        yield from packed()

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(apply, SCHEMA)


def documents_matrices(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as packed matrices; ``tokenizers`` is the folder of the rank file, TOKENIZER_DIR by default."""
    rank_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return pack(tables.read(spark, folder, "documents"), rank_file)
