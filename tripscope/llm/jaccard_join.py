"""Exact similarity join of documents as sets of word n-grams, by Jaccard similarity.

Rare n-grams come first in every set, and a set is indexed under as many of
its first n-grams as it takes for each similar pair to meet. An index entry
knows its position in its set. Entries that come too late for the sets to
still be similar are skipped, as are pairs of sets whose answer already
follows from others: sets that are linked with the same set are in one
component, and need not be compared. Pairs that are left have sketches, which
tell most of those apart that just miss the limit. Only texts in pairs that
pass are dealt out and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm import tables
from tripscope.llm.components import component_ids, roots
from tripscope.llm.key_filter import key_filter, may_be_in
from tripscope.llm.text import among, mixed, releasing, slices, split_words, stable_hashes, window_hashes

SHINGLE = 5
MIN_PERCENT = 75
#: The most frequent n-grams that go last in every set. Their number bounds what is broadcast; it changes no result.
COMMON = 100_000
#: Rounds in which each set meets one other, before all pairs that are still open do.
ROUNDS = 2
#: Longs in the short sketches of sets, by which pairs are turned down while they are found.
SKETCH = 8
#: About as many sets are compared with one set in one task; where there are more, several tasks read that set.
PART = 256


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct n-grams of each text, hashed and sorted; a shorter text is one n-gram, and one without words has none."""
    words = split_words(pc.ascii_lower(texts))
    values = stable_hashes(words.distinct)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    grams = window_hashes(values, SHINGLE)
    out = []
    for a, b in zip(words.offsets.tolist(), words.offsets[1:].tolist(), strict=False):
        if b - a >= SHINGLE:
            s = np.sort(grams[a : b - SHINGLE + 1])
            out.append(s[np.concatenate([[True], s[1:] != s[:-1]])])
        elif b > a:
            out.append(window_hashes(np.append(values[a:b], np.uint64(b - a)), b - a + 1))
        else:
            out.append(values[:0])
    return out


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit number for a set."""
    total = mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mixed(np.array([total]))[0].view(np.int64))


@releasing
def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set, and the n-grams that several texts of the same batch have, with their number."""
    entry = pa.struct([("shingle", pa.int64()), ("n", pa.int64())])
    for batch in slices(batches):
        sets = shingle_sets(batch.column("text"))
        ids = [set_id(s) for s in sets]
        every = np.sort(np.concatenate(list(dict(zip(ids, sets, strict=True)).values())))
        edge = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else np.zeros(0, int)
        n = np.diff(np.append(edge, len(every)))
        common = [{"shingle": s, "n": k} for s, k in zip(every[edge[n > 1]].view(np.int64).tolist(), n[n > 1].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()),
             pa.array([common, *[[]] * (len(sets) - 1)], pa.list_(entry))],
            ["doc_id", "text_hash", "n_shingles", "node", "common"],
        )


def index_entries(rows: DataFrame, common: np.ndarray, counts: np.ndarray, percent: int) -> DataFrame:
    """(shingle, node, size, position) for the first n-grams of every set; ``common`` is sorted and goes last, by ``counts``."""

    @releasing
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            found: dict[int, np.ndarray] = {}
            sizes = {}
            for s in shingle_sets(batch.column("text")):
                node = set_id(s)
                if not len(s) or node in seen:
                    continue
                seen.add(node)
                last = among(s, common)
                if last.any():
                    tail = s[last]
                    s = np.concatenate([s[~last], tail[np.argsort(counts[np.searchsorted(common, tail)], kind="stable")]])
                sizes[node] = len(s)
                found[node] = s[: len(s) - -(-percent * len(s) // 100) + 1]
            if not found:
                continue
            per = np.array([len(s) for s in found.values()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(list(found.values())).view(np.int64)), pa.array(np.repeat(np.array(list(found), np.int64), per)),
                 pa.array(np.repeat(np.array(list(sizes.values()), np.int32), per)),
                 pa.array(np.concatenate([np.arange(k) for k in per]).astype(np.int32))],
                ["shingle", "node", "size", "position"],
            )

    return rows.select("text").mapInArrow(apply, "shingle long, node long, size int, position int")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets that first meet in these index entries can still be similar, by their sizes and positions."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    left = F.least(size_a - F.col(f"{a}.position"), size_b - F.col(f"{b}.position"))
    return (100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)) & ((100 + percent) * left >= percent * (size_a + size_b))


def sketches(texts: DataFrame) -> DataFrame:
    """For each node the size of its set, and its sketch: each n-gram turns over one of its ``bits``, which are as many as the n-grams at least.

    N-grams that two sets share turn over the same bits in both. So the
    sketches differ in as many bits as the sets in n-grams at most. That also
    holds for sketches folded to one length, as all are in s0, s1 and so on.
    """

    @releasing
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"))
            bits = [_bits(s) for s in sets]
            short = np.array([_folded(x, SKETCH) for x in bits]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([len(s) for s in sets], pa.int32()), pa.array([x.tobytes() for x in bits], pa.binary()),
                 *[pa.array(short[:, k]) for k in range(SKETCH)]],
                ["node", "size", "bits", *[f"s{k}" for k in range(SKETCH)]],
            )

    return texts.select("node", "text").mapInArrow(sketch, "node long, size int, bits binary, " + ", ".join(f"s{k} long" for k in range(SKETCH)))


def _bits(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set; its length is a power of two, so that a longer one folds to a shorter."""
    n = max(64 * SKETCH, 1 << len(shingles).bit_length())
    odd = np.bincount((mixed(shingles) % np.uint64(n)).astype(np.int64), minlength=n) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _folded(bits: np.ndarray, longs: int) -> np.ndarray:
    return np.bitwise_xor.reduce(bits.reshape(-1, longs), axis=0)


def still_open(pairs: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that can be similar by their whole sketches, which also tell long sets apart."""

    @F.arrow_udf("boolean")
    def alike(bits_a: pa.Array, bits_b: pa.Array, sizes: pa.Array) -> pa.Array:
        out = []
        for x, y, size in zip(bits_a.to_pylist(), bits_b.to_pylist(), sizes.to_pylist(), strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            longs = min(len(x), len(y))
            differ = int(np.bitwise_count(_folded(x, longs) ^ _folded(y, longs)).sum())
            out.append((100 + percent) * differ <= (100 - percent) * size)
        return pa.array(out, pa.bool_())

    for x in "ab":
        pairs = pairs.join(sketched.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("bits").alias(f"bits_{x}")), x)
    return pairs.where(alike("bits_a", "bits_b", F.col("size_a") + F.col("size_b"))).select("a", "b")


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether two sets can still be similar by the bits in which their sketches differ."""
    differ = F.lit(0)
    for k in range(SKETCH):
        differ = differ + F.bit_count(F.col(f"{a}.s{k}").bitwiseXOR(F.col(f"{b}.s{k}")))
    return (100 + percent) * differ <= (100 - percent) * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def texts_of(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose node is in a pair (a, b), and a few others where there are very many pairs.

    The others are left out where they lie, so a join with the pairs deals out few texts.
    """
    chosen = key_filter(pairs.select(F.explode(F.array("a", "b")).alias("key")))
    return texts.where(may_be_in(chosen)("node"))


def verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose similarity is reached; ``texts`` has a text for each node.

    Set ``a`` is read once for all the sets that it is compared with in one part, and these stream past it.
    """
    pairs = tables.kept(pairs.select("a", "b"), "pairs")
    parts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"))
    salted = pairs.join(parts, "a").select("a", F.pmod("b", "parts").alias("salt"), "b")
    first = salted.select("a", "salt").distinct().select("a", "salt", F.lit(0).alias("turn"), F.col("a").alias("b"))
    wanted = first.union(salted.select("a", "salt", F.lit(1), "b"))
    dealt = wanted.join(texts_of(pairs, texts).select(F.col("node").alias("b"), "text"), "b").select("a", "salt", "turn", "b", "text")

    @releasing
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, known = None, np.zeros(0, np.uint64)
        for batch in slices(batches):
            linked = []
            for a, turn, b, s in zip(batch["a"].to_pylist(), batch["turn"].to_pylist(), batch["b"].to_pylist(), shingle_sets(batch["text"]), strict=True):
                if not turn:
                    one, known = a, s
                    continue
                assert one == a, "a set is compared before it is read"
                both = int(among(s, known).sum())
                if 100 * both >= percent * (len(s) + len(known) - both):
                    linked.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in linked], pa.int64()) for k in (0, 1)], ["a", "b"])

    return dealt.repartition("a", "salt").sortWithinPartitions("a", "salt", "turn").mapInArrow(compare, "a long, b long")


def _open(entries: DataFrame) -> DataFrame:
    """The index entries under n-grams whose sets are in more than one part."""
    own = Window.partitionBy("shingle")
    return entries.withColumn("open", F.min("part").over(own) != F.max("part").over(own)).where("open").drop("open")


def similar_sets(docs: DataFrame, percent: int = MIN_PERCENT, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, text_hash, root.

    Words are compared with A to Z in lower case. Documents link when their
    sets of five-word n-grams have at least ``percent`` of their union in
    common, and ``component_id`` is the smallest id that links lead to. A text
    without words links with nothing and is its own component, as is each
    such row when rows repeat. ``root`` is the same for the rows of one
    component even where ids are null or shared by unlike texts, and null for
    a text without words. Other columns of ``docs`` are ignored.
    """
    with tables.scope(docs.sparkSession):
        return tables.kept(_similar_sets(docs, percent, doc_id, text), "similar-sets", lasts=True)


def _similar_sets(docs: DataFrame, percent: int, doc_id: str, text: str) -> DataFrame:
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text"))
    read = tables.kept(
        rows.mapInArrow(_describe, "doc_id long, text_hash long, n_shingles long, node long, common array<struct<shingle: long, n: long>>"), "shingle-sets"
    )
    often = read.select(F.explode("common").alias("c")).groupBy("c.shingle").agg(F.sum("c.n").alias("n")).orderBy(F.desc("n"), "shingle").limit(COMMON).toArrow()
    common = often["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(common)
    entries = index_entries(rows, common[order], often["n"].to_numpy()[order], percent)
    # Dealt out by n-gram once, for leaving out copies as well as for finding the n-grams of several sets.
    entries = _open(entries.repartition("shingle").distinct().withColumn("part", F.col("node")))
    entries = tables.kept(entries.withColumn("lists", F.count(F.lit(1)).over(Window.partitionBy("node")).cast("int")), "index")

    source = read.where("n_shingles > 0").groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    needed = entries.select("node").distinct().join(source, "node").select("node", "first.*").withColumnsRenamed({"doc_id": "first_id", "text_hash": "first_hash"})
    texts = tables.kept(
        rows.join(needed, (F.col("text_hash") == F.col("first_hash")) & F.col("doc_id").eqNullSafe(F.col("first_id"))).select("node", "text"), "set-texts"
    )

    sketched = tables.kept(sketches(texts), "sketches")

    found, left = None, entries
    for turn in range(ROUNDS + 1):
        if left.isEmpty():
            break
        if turn < ROUNDS:
            # In each list every set meets the first one; it is then compared with the one it met most often.
            # That is one with many lists, since its own n-grams are those of the group and few are changes: what links with any links mostly with it.
            order = F.struct((-F.col("lists")).alias("order"), F.xxhash64("part", F.lit(turn)).alias("then"), "node", "part", "size", "position")
            first = F.min(order).over(Window.partitionBy("shingle"))
            met = left.select(F.struct("node", "part", "size", "position").alias("y"), first.alias("x")).where("x.part != y.part").where(_may_link("x", "y", percent))
            times = met.groupBy(F.col("y.node").alias("b"), F.col("x.node").alias("a")).count()
            pairs = times.groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a"))
        else:
            left = tables.kept(left.drop("lists").join(sketched.drop("size", "bits"), "node"), "sketched-index")
            x, y = left.alias("x"), left.alias("y")
            open_pair = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.part") < F.col("y.part")) & _may_link("x", "y", percent) & _alike("x", "y", percent)
            pairs = x.join(y, open_pair).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
        links = verified(still_open(pairs, sketched, percent), texts, percent)
        found = tables.kept(roots(links if found is None else links.union(found)), "set-roots")
        if turn < ROUNDS:
            parts = entries.drop("part").join(found, "node", "left").withColumn("part", F.coalesce("root", "node")).drop("root")
            left = tables.kept(_open(parts), "open-index")

    members = read.where("n_shingles > 0").select("node", F.col("doc_id").alias("id"))
    none = read.sparkSession.createDataFrame([], "node long, root long")
    components = component_ids(members, none if found is None else found)
    return (
        read.select("doc_id", "n_shingles", "text_hash", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
        .join(components, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash", "root")
    )


def documents_similar_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The components of similar documents of a data folder."""
    return similar_sets(tables.read(spark, folder, "documents")).drop("text_hash", "root")
