"""Byte-level BPE over padded numpy matrices.

A split pattern cuts texts into pieces. Distinct pieces are sorted into
buckets by length, and each bucket is one matrix with a piece per row. In a
round every row merges its leftmost pair of lowest rank, found in a hashed
pair table, and closes the gap; rows without a pair leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType

from tripscope.llm import tables
from tripscope.llm.text import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
NONE = np.int32(2**31 - 1)
#: A row takes a round for each merge, so pieces of more bytes than this go through a heap instead.
LONGEST_ROW = 128
#: Pieces a worker remembers between batches.
REMEMBERED = 600_000


class PairTable:
    """Merged token by (left, right), in an open-addressing hash table of numpy arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        self.bits = max(4, int(np.ceil(np.log2(len(left) + 1))) + 3)
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, NONE, np.int32)
        key, value = left.astype(np.int64) << 32 | right, merged
        slot = self._slot(key)
        while len(key):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = key[free]  # of several keys for one slot, the last stays
            placed = self.keys[slot] == key
            self.values[slot[placed]] = value[placed]
            key, value, slot = key[~placed], value[~placed], (slot[~placed] + 1) & ((1 << self.bits) - 1)

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, or NONE."""
        key = left.astype(np.int64) << 32 | right
        slot = self._slot(key)
        held = self.keys[slot]
        out = np.where(held == key, self.values[slot], NONE)
        left_over = np.flatnonzero((held != key) & (held != -1))
        while len(left_over):
            slot[left_over] = (slot[left_over] + 1) & ((1 << self.bits) - 1)
            held = self.keys[slot[left_over]]
            same = held == key[left_over]
            out[left_over[same]] = self.values[slot[left_over[same]]]
            left_over = left_over[~same & (held != -1)]
        return out


class Codec:
    """Encoder and decoder for a table of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        pairs = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.pairs = PairTable(*np.array(pairs, np.int64).reshape(-1, 3).T)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, tuple[int, ...]] = {}
        self.written: dict[str, str] = {}
        self.decoded: dict[str, bytes] = {}

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[tuple[int, ...]]:
        """Encode pieces of 2 to ``width`` bytes as one matrix."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        column = np.arange(width)
        token = np.zeros((len(pieces), width), np.int32)
        token[column < sizes[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        rank = np.full((len(pieces), width), NONE, np.int32)  # of the pair that begins in this column
        row, at = np.nonzero(column < sizes[:, None] - 1)
        rank[row, at] = self.pairs.find(token[row, at], token[row, at + 1])
        done: list[tuple[int, ...]] = [()] * len(pieces)
        row = np.arange(len(pieces))
        while len(row):
            best = rank.argmin(1)  # the leftmost of the lowest
            lowest = rank[np.arange(len(row)), best]
            for i in np.flatnonzero(lowest == NONE):
                done[row[i]] = tuple(token[i, : sizes[i]].tolist())
            go = lowest != NONE
            row, sizes, best, lowest, token, rank = row[go], sizes[go] - 1, best[go], lowest[go], token[go], rank[go]
            if not len(row):
                break
            behind = column[None, :-1] > best[:, None]
            token[:, :-1] = np.where(behind, token[:, 1:], token[:, :-1])
            rank[:, :-1] = np.where(behind, rank[:, 1:], rank[:, :-1])
            rank[:, -1] = NONE
            i = np.arange(len(row))
            token[i, best] = lowest
            for shift in (-1, 0):  # the pairs that the new token ends and begins
                at = best + shift
                real = (at >= 0) & (at + 1 < sizes)
                rank[i[~real & (at >= 0)], at[~real & (at >= 0)]] = NONE
                rank[i[real], at[real]] = self.pairs.find(token[i[real], at[real]], token[i[real], at[real] + 1])
        return done

    def _merge_heap(self, piece: bytes) -> tuple[int, ...]:
        """Encode one long piece: a heap of pairs over a linked list of tokens."""
        token = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        ranks = self.pairs.find(np.array(token[:-1]), np.array(token[1:])).tolist()
        heap = [(r, i, token[i], token[i + 1]) for i, r in enumerate(ranks) if r != NONE]
        heapq.heapify(heap)
        while heap:
            merged, i, left, right = heapq.heappop(heap)
            j = after[i] if token[i] == left else len(token)
            if j == len(token) or token[j] != right:
                continue  # one of the two has been merged since
            token[i], token[j], after[i] = merged, -1, after[j]
            if after[j] < len(token):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(token):
                    r = self.ranks.get(self.tokens[token[a]] + self.tokens[token[b]])
                    if r is not None:
                        heapq.heappush(heap, (r, a, token[a], token[b]))
        return tuple(t for t in token if t >= 0)

    def encode_pieces(self, pieces: list[str]) -> list[tuple[int, ...]]:
        """The token ids of each piece by itself."""
        raw = [p.encode() for p in pieces]
        out = [(self.ranks[b],) if b in self.ranks else None for b in raw]
        buckets: dict[int, list[int]] = {}
        for i, ids in enumerate(out):
            if ids is None:
                size = len(raw[i])
                if size > LONGEST_ROW:
                    out[i] = self._merge_heap(raw[i])
                else:
                    buckets.setdefault(max(4, -(-size // 4) * 4), []).append(i)
        for width, members in buckets.items():
            for ids, i in zip(self._merge_rows([raw[i] for i in members], width), members, strict=True):
                out[i] = ids
        return out

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The token ids of each text."""
        pieces = [self.pattern.findall(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({p for ps in pieces for p in ps} - self.known.keys())
        self.known.update(zip(new, self.encode_pieces(new), strict=True))
        return [[i for p in ps for i in self.known[p]] for ps in pieces]

    def encode_and_decode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Each text's ids in decimal, with spaces between, and the bytes that they decode to.

        Both are those of the text's pieces in order, so each distinct piece is encoded and decoded once.
        """
        pieces = [self.pattern.findall(t) for t in texts]
        if len(self.written) > REMEMBERED:
            self.written.clear()
            self.decoded.clear()
        new = list({p for ps in pieces for p in ps} - self.written.keys())
        for p, ids in zip(new, self.encode_pieces(new), strict=True):
            self.written[p] = " ".join(map(str, ids))
            self.decoded[p] = self.decode(ids)
        written, decoded = self.written.__getitem__, self.decoded.__getitem__
        return [(" ".join(map(written, ps)).encode(), b"".join(map(decoded, ps))) for ps in pieces]

    def decode(self, ids: list[int] | tuple[int, ...]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join([self.tokens[i] for i in ids])


@lru_cache(maxsize=2)
def codec(rank_file: str) -> Codec:
    """The codec of a rank file: a line for each token, with its bytes in base64 and its rank."""
    with open(rank_file, "rb") as f:
        return Codec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)})


def encode(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``docs`` with its text replaced by ``ids``; a null text has no ids, like an empty one."""
    others = [c for c in docs.columns if c != text]
    schema = docs.select(*others).schema.add("ids", ArrayType(IntegerType()))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            ids = codec(rank_file).encode([t or "" for t in batch.column(text).to_pylist()])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(ids, pa.list_(pa.int32()))], [*others, "ids"])

    return docs.mapInArrow(apply, schema)


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with its ``ids`` replaced by ``text`` (bytes that aren't UTF-8 become U+FFFD)."""
    others = [c for c in encoded.columns if c != "ids"]
    schema = encoded.select(*others).schema.add("text", "string")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [codec(rank_file).decode(ids or []).decode(errors="replace") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string())], [*others, "text"])

    return encoded.mapInArrow(apply, schema)


def round_trip(docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode its ids again: the number of ids, and digests of the ids and the decoded bytes.

    One row per row of ``docs``. Null and empty texts have no ids, and the
    digests of nothing.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(rank_file)
        for batch in slices(batches):
            done = bpe.encode_and_decode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([ids.count(b" ") + 1 if ids else 0 for ids, _ in done], pa.int64()),
                    pa.array([hashlib.sha256(ids).hexdigest() for ids, _ in done]),
                    pa.array([hashlib.sha256(raw).hexdigest() for _, raw in done]),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.selectExpr(f"cast(`{doc_id}` as long) as doc_id", f"`{text}` as text")
    return rows.mapInArrow(apply, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def documents_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded; ``tokenizers`` is the folder of the rank file, TOKENIZER_DIR by default."""
    rank_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return round_trip(tables.read(spark, folder, "documents"), rank_file)
