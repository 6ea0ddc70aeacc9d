"""Collocations: phrases whose words stand together more often than apart.

Every phrase keeps a stripe, the counts of the words that come next after it.
Tasks build the stripes of their own texts, equal phrases' stripes are merged
word by word, and each merged stripe gives the next longer phrases, from the
empty phrase (whose stripe is the vocabulary) up. Only phrases that occur
often enough get a stripe, since no longer phrase is more frequent than its
parts. A stripe that would be too long for a task lies in parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm import tables
from tripscope.llm.key_filter import key_filter, passes
from tripscope.llm.text import characters, mixed, slices, split_words, stable_hashes, translated

LEAST = 10
LONGEST = 3
#: A phrase goes when a longer one makes up this percentage of its occurrences.
MOSTLY = 50
REPORTED = 2000
UNKNOWN = "und"
#: No part of a stripe holds much more than this fraction of all occurrences.
PARTS = 4096
SLICE_BYTES = 4 << 20
PIECE_ENDS = b".,;:!?\n\v\f\r"
#: Bytes as they are compared: A to Z in lower case, and what ends a piece as a blank.
WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else 32 if b in PIECE_ENDS else b for b in range(256))
#: 0 for the bytes of words, 1 for blanks, 2 for what ends a piece.
KINDS = np.array([2 if b in PIECE_ENDS else 1 if b in b" \t" else 0 for b in range(256)], np.uint8)


class _Pieces:
    """The words of some texts; ``joined[i]`` tells whether word i + 1 follows word i in the same piece of text."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        data, ends = characters(batch.column("text"))
        self.words = split_words(translated(data, ends, WORD_BYTES))
        self.text = self.words.text_of_word()
        kind = KINDS[data]
        begins = kind == 0
        begins[1:] &= kind[:-1] != 0
        first = ends[:-1][np.diff(ends) > 0]
        begins[first] = kind[first] == 0  # a text's first byte follows nothing
        piece = np.cumsum(kind == 2, dtype=np.int32)[begins]
        self.joined = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])
        lang = batch.column("lang").dictionary_encode()
        self.languages, self.lang = lang.dictionary, lang.indices.to_numpy().astype(np.int64)
        self.hashes = stable_hashes(self.words.distinct)

    def phrases(self, length: int) -> np.ndarray:
        """Where ``length`` words begin that lie in one piece."""
        n = len(self.words.codes) - length + 1
        whole = np.ones(max(n, 0), bool)
        for k in range(length - 1):
            whole &= self.joined[k : k + n]
        return np.flatnonzero(whole)

    def keys(self, at: np.ndarray, length: int) -> np.ndarray:
        """A hash of the language and the ``length`` words at each place."""
        out = stable_hashes(self.languages)[self.lang[self.text[at]]] if len(at) else np.zeros(0, np.uint64)
        for k in range(length):
            out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + self.hashes[self.words.codes[at + k]])
        return out

    def spelled(self, at: np.ndarray, length: int) -> pa.Array:
        """The phrase of ``length`` words at each place."""
        if not length:
            return pa.array([""] * len(at), pa.string())
        return pc.binary_join_element_wise(*[self.words.distinct.take(pa.array(self.words.codes[at + k])) for k in range(length)], " ")


def _stripes(docs: DataFrame, length: int, frequent: np.ndarray | None, long: dict[int, int]) -> DataFrame:
    """The stripes of phrases of ``length`` words, for some texts each: lang, phrase, part, next (words with a blank between) and counts.

    ``long`` has the number of parts for the phrases that need several.
    """
    keys = np.array(sorted(long), np.uint64)
    parts = np.array([long[k] for k in sorted(long)], np.uint64)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE_BYTES):
            pieces = _Pieces(batch)
            codes, size = pieces.words.codes.astype(np.int64), max(len(pieces.words.distinct), 1)
            at = pieces.phrases(length + 1)
            if frequent is not None:
                every = pieces.phrases(length)
                often = np.zeros(len(codes) + 1, bool)
                often[every] = passes(frequent, pieces.keys(every, length))
                at = at[often[at] & often[at + 1]]
            phrase = pieces.lang[pieces.text[at]]
            for k in range(length):
                phrase = np.unique(phrase * size + codes[at + k], return_inverse=True)[1]
            _, one, count = np.unique(phrase * size + codes[at + length], return_index=True, return_counts=True)
            at, phrase = at[one], phrase[one]  # each phrase with each of its next words once, together by phrase
            first = np.flatnonzero(np.diff(phrase, prepend=-1))
            owner = np.cumsum(np.diff(phrase, prepend=-1) != 0) - 1
            if not len(first):
                continue
            key = pieces.keys(at[first], length)
            found = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
            n_parts = np.where(keys[found] == key, parts[found], np.uint64(1)) if len(keys) else np.ones(len(key), np.uint64)
            part = (pieces.hashes[codes[at + length]] % n_parts[owner]).astype(np.int64)
            order = np.argsort(owner * PARTS * 2 + part, kind="stable")
            at, owner, part, count = at[order], owner[order], part[order], count[order]
            edge = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
            bounds = pa.array(np.append(edge, len(at)).astype(np.int32))
            following = pieces.words.distinct.take(pa.array(codes[at + length]))
            yield pa.RecordBatch.from_arrays(
                [
                    pieces.languages.take(pa.array(pieces.lang[pieces.text[at[edge]]])),
                    pieces.spelled(at[edge], length),
                    pa.array(part[edge].astype(np.int32)),
                    pc.binary_join(pa.ListArray.from_arrays(bounds, following), " "),
                    pa.ListArray.from_arrays(bounds, pa.array(count.astype(np.int32))),
                ],
                ["lang", "phrase", "part", "next", "counts"],
            )

    return docs.mapInArrow(build, "lang string, phrase string, part int, next string, counts array<int>")


def _merged(stripes: DataFrame) -> DataFrame:
    """Stripes of equal phrases merged word by word: lang, phrase, next, n.

    Only whole stripes are dealt out, and what follows stays in the task that gets them.
    """
    dealt = stripes.repartition("lang", "phrase", "part")
    entries = dealt.select("lang", "phrase", "part", F.inline(F.arrays_zip(F.split("next", " ").alias("next"), F.col("counts").alias("count"))))
    return entries.groupBy("lang", "phrase", "part", "next").agg(F.sum("count").alias("n")).drop("part")


def _hash_column(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` (lang, phrase of ``length`` words) with the column ``key``, as :meth:`_Pieces.keys` gives it."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = stable_hashes(batch.column("lang").cast(pa.string()))
            words = pc.split_pattern(batch.column("phrase"), " ").flatten().dictionary_encode()
            hashes = stable_hashes(words.dictionary)[words.indices.to_numpy()].reshape(-1, length) if batch.num_rows else np.zeros((0, length), np.uint64)
            for k in range(length):
                key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + hashes[:, k])
            yield pa.RecordBatch.from_arrays([batch.column("n"), pa.array(key.view(np.int64))], ["n", "key"])

    return docs.select("lang", "phrase", "n").mapInArrow(add, "n long, key long")


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """The phrases of one to ``longest`` words that occur ``least`` times in a language, and each language's number of words.

    The first table has lang, phrase, words, n; the second has lang, n. ``docs`` has lang and text.
    """
    # The empty phrase of every language has a stripe in parts; with very many languages, each is short anyway.
    everything = stable_hashes(pa.array([r.lang for r in docs.select("lang").distinct().limit(PARTS).collect()], pa.string()))
    long, frequent, found, words = {int(k): PARTS for k in everything}, None, None, None
    for length in range(longest):
        merged = _merged(_stripes(docs, length, frequent, long))
        if not length:
            vocabulary = tables.kept(merged, "vocabulary")
            words = tables.kept(vocabulary.groupBy("lang").agg(F.sum("n").alias("n")), "word-totals")
            total = words.agg(F.sum("n")).first()[0] or 0
            merged = vocabulary
        phrase = F.col("next") if not length else F.concat_ws(" ", "phrase", "next")
        level = tables.kept(merged.where(F.col("n") >= least).select("lang", phrase.alias("phrase"), F.lit(length + 1).alias("words"), "n"), "frequent-phrases")
        found = level if found is None else found.union(level)
        if length + 1 < longest:
            keys = tables.kept(_hash_column(level, length + 1), "phrase-keys")
            frequent = key_filter(keys)
            # At most PARTS phrases of a length have so large a share of all words.
            often = keys.where(F.col("n") * PARTS > total).groupBy("key").agg(F.sum("n").alias("n")).collect()
            long = {r.key & (2**64 - 1): 1 + r.n * PARTS // total for r in often}
    return found, words


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, mostly: int = MOSTLY, reported: int = REPORTED) -> DataFrame:
    """Each language's best collocations: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often the phrase of two to ``longest`` words occurs. Cut in
    two, its parts occur ``l`` and ``r`` times, and its score is a million
    times a^2 / (l r), rounded down, for the cut with the least score (the
    first of several). A phrase goes when a longer one that is frequent too
    makes up ``mostly`` percent of its occurrences. ``n`` counts the
    language's words. Equal scores go by ``a`` and then by the phrase.

    Words are parted by blanks and tabs, and phrases don't run across
    punctuation or line ends. A to Z count as lower case, null texts as
    empty, and a null language as ``und``. Repeated rows count each; other
    columns are ignored. An empty table gives no rows.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    found, totals = frequent_phrases(docs, least, longest)
    longer = found.where("words > 2")
    parted = F.split("phrase", " ")

    def some(start: int, n: Column) -> Column:
        return F.array_join(F.slice(parted, start, n), " ")

    within = F.explode(F.array(some(1, F.col("words") - 1), some(2, F.col("words") - 1)))
    extended = longer.select("lang", within.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longest_n"))

    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = found.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), cut)
    left = F.array_join(F.slice(parted, F.lit(1), F.col("k")), " ")
    right = F.array_join(F.slice(parted, F.col("k") + 1, F.col("words") - F.col("k")), " ")
    score = F.expr(
        "(cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"
    )
    scored = (
        cuts.withColumns({"left": left, "right": right})
        .join(found.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(found.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("least"))
        .select("lang", "phrase", "a", "least.l", "least.r", "least.score")
    )
    kept = scored.join(extended, ["lang", "phrase"], "left").where(F.coalesce(F.lit(100) * F.col("longest_n") < F.lit(mostly) * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= reported)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def documents_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of a data folder's documents."""
    return collocations(tables.read(spark, folder, "documents"))
