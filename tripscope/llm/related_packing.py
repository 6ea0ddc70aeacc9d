"""Training sequences of related documents, put together by lexical retrieval.

Documents are packed in shards. Each shard has an inverted index, and term
statistics come from the whole corpus. A seed document opens a sequence, and
its best unused neighbours by BM25 fill the rest. What does not fit runs on
into the next sequence, whose seed it is, so no place is left empty.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripscope.llm import tables
from tripscope.llm.text import Words, release_memory, slices, split_words, stable_hashes

TOKENIZER_FILE = "word_bpe_49k.json"
LENGTH = 4096
END = 2
#: What the tokenizer's vocabulary writes after the last token of a word.
WORD_END = "</w>"
#: Terms are hashed to this many, which bounds the corpus statistics.
TERMS = 1 << 16
#: The terms with the most weight in a seed are looked up, this many of them.
QUERY_TERMS = 12
K1, B = 1.2, 0.75
#: Ids in one shard; a task that reads more packs several shards.
SHARD = 12_000_000
REMEMBERED = 400_000


class WordEncoder:
    """Token ids of texts, for tokenizers that ignore white space and case: each distinct word is encoded once.

    Punctuation that ends a word is a token run of its own, so it is cut off
    and a word is encoded once for all the marks that follow it.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def _learn(self, words: list[str]) -> None:
        """Encode some words and remember them."""
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(words) + 1))
        self._remember(words, np.array(found.ids, "<u4"), ends)

    def _learn_plain(self, words: list[str]) -> None:
        """The same for words of letters alone, whose last token shows where each ends; this needs no positions in the text."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(words):
            self._remember(words, ids, np.concatenate([[0], ends]))
        else:  # a letter became several characters in lower case, or the tokenizer marks no ends
            self._learn(words)

    def _remember(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        raw, at = ids.tobytes(), (4 * ends).tolist()
        self.known.update((w, raw[i:j]) for w, i, j in zip(words, at, at[1:], strict=False))

    def _ids(self, strings: pa.Array) -> list[bytes]:
        """The ids of each string."""
        distinct = strings.dictionary_encode()
        values = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        fresh = np.fromiter((w not in self.known for w in values), bool, len(values))
        if len(self.known) + fresh.sum() > REMEMBERED:
            self.known = {"": b""} | {w: self.known[w] for w in values if w in self.known}
        new = distinct.dictionary.filter(pa.array(fresh))
        plain = pc.match_substring_regex(new, r"^\p{L}+$")
        for learn, some in ((self._learn_plain, new.filter(plain)), (self._learn, new.filter(pc.invert(plain)))):
            for a in range(0, len(some), 2000):
                learn(some[a : a + 2000].to_numpy(zero_copy_only=False).tolist())
        per = [self.known[w] for w in values]
        return [per[k] for k in distinct.indices.to_numpy().tolist()]

    def encode(self, words: Words, end: int) -> list[np.ndarray]:
        """The ids of each text, and then ``end``."""
        # The names of special tokens count in their own case only.
        lower = pc.if_else(pc.match_substring(words.distinct, "<|"), words.distinct, pc.ascii_lower(words.distinct))
        stem = pc.ascii_rtrim(lower, characters=string.punctuation)
        # A capital I with a dot ends in a mark of its own in lower case, which would join the punctuation.
        cut = pc.and_(pc.match_substring_regex(stem, r"[^\P{L}\x{130}]$|\p{N}$"), pc.invert(pc.match_substring(lower, "<|")))
        marks = pc.if_else(cut, pc.replace_substring_regex(lower, r"^(?s:.*)[\p{L}\p{N}]", ""), "")
        per = [a + b for a, b in zip(self._ids(pc.if_else(cut, stem, lower)), self._ids(marks), strict=True)]
        sizes = np.fromiter(map(len, per), np.int64, len(per)) // 4
        starts = np.concatenate([[0], np.cumsum(sizes)])
        flat = np.frombuffer(b"".join(per), "<u4")
        n = sizes[words.codes]
        at = np.concatenate([[0], np.cumsum(n)])
        ids = flat[np.repeat(starts[words.codes] - at[:-1], n) + np.arange(at[-1])]
        return [np.append(ids[at[a] : at[b]], np.uint32(end)) for a, b in zip(words.offsets.tolist(), words.offsets[1:].tolist(), strict=False)]


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class Corpus(NamedTuple):
    """Inverse document frequency of each hashed term, and the mean number of words, over all documents."""

    idf: np.ndarray
    mean_words: float


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct terms: text, term and count."""
    term = (stable_hashes(words.distinct) % np.uint64(TERMS)).astype(np.int64)
    key, count = np.unique(words.text_of_word() * TERMS + term[words.codes], return_counts=True)
    return (key // TERMS).astype(np.int32), (key % TERMS).astype(np.int32), count.astype(np.int32)


def corpus_statistics(docs: DataFrame, text: str = "text") -> Corpus:
    """Count every document's terms; each task sends its sums, and TERMS of them reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TERMS + 2, np.int64)
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            total[:TERMS] += np.bincount(_terms(words)[1], minlength=TERMS)
            total[TERMS:] += batch.num_rows, len(words.codes)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    sums = docs.select(F.col(text).alias("text")).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(TERMS + 2)
    total[sums["term"].to_numpy()] = sums["n"].to_numpy()
    df, (n_docs, n_words) = total[:TERMS], total[TERMS:]
    return Corpus(np.log1p((n_docs - df + 0.5) / (df + 0.5)).astype(np.float32), max(n_words / max(n_docs, 1), 1.0))


class Shard:
    """An inverted index over some documents, which gives each away once."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, count: np.ndarray, n_words: np.ndarray, corpus: Corpus) -> None:
        scale = K1 * (1 - B + B * n_words / corpus.mean_words)
        weight = corpus.idf[term] * count * (K1 + 1) / (count + scale[doc])
        self.term, self.weight, self.own = term, weight, np.searchsorted(doc, np.arange(len(n_words) + 1))
        order = np.argsort(term, kind="stable")
        self.posted, self.posted_weight = doc[order], weight[order]
        self.lists = np.searchsorted(term[order], np.arange(TERMS + 1))
        self.unused = np.ones(len(n_words), bool)
        self.next = 0

    def take_next(self) -> int | None:
        """The first unused document."""
        while self.next < len(self.unused) and not self.unused[self.next]:
            self.next += 1
        if self.next == len(self.unused):
            return None
        self.unused[self.next] = False
        return self.next

    def neighbours(self, seed: int) -> list[int]:
        """Unused documents that share the seed's weightiest terms, best first; equal scores in the order of the documents."""
        own = slice(self.own[seed], self.own[seed + 1])
        terms = self.term[own][np.argsort(-self.weight[own], kind="stable")[:QUERY_TERMS]]
        at = np.concatenate([np.arange(self.lists[t], self.lists[t + 1]) for t in terms]) if len(terms) else np.zeros(0, np.int64)
        at = at[self.unused[self.posted[at]]]
        score = np.bincount(self.posted[at], self.posted_weight[at], len(self.unused))
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")].tolist()


def related_order(shard: Shard, sizes: list[int], length: int) -> Iterator[int]:
    """All documents of a shard, so that those which share a sequence are neighbours of the one that opens it."""
    room = 0
    waiting: Iterator[int] = iter(())
    while True:
        doc = next((d for d in waiting if shard.unused[d]), None)
        if doc is None:
            doc = shard.take_next()
            if doc is None:
                return
            waiting = iter(shard.neighbours(doc))
        shard.unused[doc] = False
        yield doc
        if sizes[doc] >= room:  # it runs on into a new sequence, and seeds that
            room = length - (sizes[doc] - room) % length
            waiting = iter(shard.neighbours(doc))
        else:
            room -= sizes[doc]


def sequence_lengths(total: int, length: int) -> list[int]:
    """Full sequences, and powers of two for the rest, which need no padding."""
    rest = total % length
    return [length] * (total // length) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_related(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, end: int = END) -> DataFrame:
    """One row per piece of a document: where it starts in the document's ids, its ids, and its sequence and place there.

    ``ids`` are unsigned 32-bit and little-endian. Every document ends with
    the id ``end``; a null or empty text is that id alone. Pieces fill each
    sequence from offset 0 without a gap. Sequences have ``length`` ids, but
    for the last few of a shard, whose lengths are powers of two. Repeated
    rows are packed each; other columns are ignored.
    """
    corpus = corpus_statistics(docs, text)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                        ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        docs_, ids, terms, n_words = [], [], [], []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            sizes = [len(x) for x in ids]
            shard = Shard(*(np.concatenate([t[k] for t in terms]) for k in range(3)), np.concatenate(n_words), corpus)
            lengths = iter(sequence_lengths(sum(sizes), length))
            room, offset, rows = next(lengths), 0, []
            for d in related_order(shard, sizes, length):
                start = 0
                while start < sizes[d]:
                    if offset == room:
                        room, offset, sequence = next(lengths), 0, sequence + 1
                    n = min(room - offset, sizes[d] - start)
                    rows.append((docs_[d], start, n, ids[d][start : start + n].tobytes(), sizes[d], sequence, offset))
                    start, offset = start + n, offset + n
                if len(rows) >= 2000:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                    rows = []
            sequence += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

        gathered = 0
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            doc, term, count = _terms(words)
            terms.append((doc + np.int32(len(docs_)), term, count))
            n_words.append(words.counts)
            docs_ += batch.column("doc_id").to_pylist()
            ids += encoder.encode(words, end)
            gathered += sum(map(len, ids[-batch.num_rows :]))
            if gathered >= SHARD:
                yield from packed()
                docs_, ids, terms, n_words, gathered = [], [], [], [], 0
        if docs_:
            yield from packed()
        docs_, ids, terms, n_words = [], [], [], []
        release_memory()

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(apply, PIECES)


def documents_packed(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed, with a checksum of each piece; ``tokenizers`` is the tokenizer's folder, TOKENIZER_DIR by default."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = pack_related(tables.read(spark, folder, "documents"), tokenizer)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
