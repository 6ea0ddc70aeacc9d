"""Near-duplicate embeddings by cosine, compared tile by tile in PCA order.

Vectors are scaled to length 1 and turned so that the directions in which
they vary most come first. Two tiles are compared over the leading
dimensions first. What the others can still add is at most the product of
the vectors' remaining norms, so most pairs are settled early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import tables
from tripscope.llm.components import component_ids, roots

MIN_COSINE = 0.93
TILE = 2048
#: Dimensions after which pairs are dropped that can no longer reach the threshold.
STOPS = (8, 24)
#: Rounding that a sum over turned vectors may carry; pairs this near the threshold are settled on the vectors as given.
DOUBT = 1e-9


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthonormal axes as columns, from the one with the most of the unit vectors' squared length on.

    Every task adds up its own vectors' products, so that size times size sums reach the driver.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                unit = _unit(_matrix(batch.column(0)))
                total += unit.T @ unit
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    sums = vectors.select("embedding").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(size * size)
    for row in sums.collect():
        total[row.cell] = row.value
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all pairs of rows of ``a`` and ``b`` whose cosine is at least ``threshold``."""
    unit_a, unit_b = _unit(a), _unit(b)
    x, y = unit_a @ axes, unit_b @ axes
    i = j = None
    done = 0
    for stop in (*(s for s in STOPS if s < x.shape[1]), x.shape[1]):
        rest = np.linalg.norm(x[:, stop:], axis=1), np.linalg.norm(y[:, stop:], axis=1)
        if i is None:
            product = x[:, :stop] @ y[:, :stop].T
            i, j = np.nonzero(product + rest[0][:, None] * rest[1] >= threshold - DOUBT)
            product = product[i, j]
        else:
            product = product + np.einsum("nd,nd->n", x[i, done:stop], y[j, done:stop])
            alive = product + rest[0][i] * rest[1][j] >= threshold - DOUBT
            i, j, product = i[alive], j[alive], product[alive]
        done = stop
        if not len(i):
            return i, j
    unsure = np.flatnonzero(np.abs(product - threshold) <= DOUBT)
    p, q = a[i[unsure]], b[j[unsure]]
    product[unsure] = np.einsum("nd,nd->n", p, q) / (np.linalg.norm(p, axis=1) * np.linalg.norm(q, axis=1))
    linked = product >= threshold
    return i[linked], j[linked]


def _local_roots(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The smallest position that each of ``n`` positions is connected with."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _usable(embedding: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that isn't 0."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def embedding_links(
    vectors: DataFrame, threshold: float = MIN_COSINE, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label", tile: int = TILE
) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id, kept.

    Only vectors with the same non-null label and the same number of
    components are compared. Vectors without a direction link with nothing.
    Equal vectors are compared once and count as often as they occur. A
    vector is kept when its id is the smallest in its component. Rows that
    repeat an id are vectors of their own; other columns are ignored.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("embedding"), F.col(label).alias("label"))
    rows = rows.withColumn("usable", _usable(F.col("embedding")) & F.col("label").isNotNull())
    # Two hashes of a vector together name it; the first alone numbers it as a node.
    rows = rows.withColumn("node", F.xxhash64("label", "embedding")).withColumn("check", F.xxhash64("embedding", "label"))
    distinct = tables.kept(
        rows.where("usable").groupBy("node", "check").agg(F.first("embedding").alias("embedding"), F.first("label").alias("label"), F.count("*").alias("copies")),
        "vectors",
    ).withColumn("size", F.size("embedding"))
    sizes = distinct.groupBy("size").count().orderBy(F.desc("count")).limit(1).collect()
    size = sizes[0]["size"] if sizes else 0
    axes = principal_axes(distinct.where(F.col("size") == size), size) if size else np.eye(1)

    # Linked unit vectors differ by at most this much along any axis, so only neighbouring slots of the first axis meet.
    width = float(np.sqrt(2 - 2 * threshold)) + DOUBT
    first_axis = F.array(*(F.lit(float(x)) for x in axes[:, 0]))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    along = F.aggregate(F.zip_with("embedding", first_axis, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x) / norm
    # Norms that overflow or vanish can't be placed; they, and other sizes, meet in one slot that all share: see below.
    placed = (F.col("size") == size) & (norm > 1e-100) & (norm < 1e100)
    if not distinct.where(~placed).isEmpty():
        placed = F.lit(False)
    slotted = distinct.withColumn("slot", F.when(placed, F.floor(along / width)).otherwise(0).cast("int"))
    per_slot = slotted.groupBy("label", "size", "slot").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    tiles = per_slot.groupBy("label", "size").agg(F.map_from_entries(F.collect_list(F.struct("slot", "tiles"))).alias("tiles"))
    own = F.struct(F.col("slot").alias("slot"), F.pmod("check", F.coalesce(F.element_at("tiles", F.col("slot")), F.lit(1))).cast("int").alias("tile"))

    def meetings(shift: int) -> Column:
        other = F.element_at("tiles", F.col("slot") + shift)
        others = F.when(other.isNull(), F.array().cast("array<int>")).otherwise(F.sequence(F.lit(0), other - 1))
        return F.transform(others, lambda t: F.array_sort(F.array(F.col("own"), F.struct((F.col("slot") + shift).alias("slot"), t.alias("tile")))))

    dealt = (
        slotted.join(tiles, ["label", "size"])
        .withColumn("own", own)
        .select("label", "size", "node", "embedding", "copies", "own", F.explode(F.concat(meetings(-1), meetings(0), meetings(1))).alias("pair"))
        .withColumn("left", F.col("own") == F.col("pair")[0])
        .withColumn("same", F.col("pair")[0] == F.col("pair")[1])
        .drop("own")
    )

    def compare(group: pa.Table) -> pa.Table:
        nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        data, left = _matrix(group["embedding"]), group["left"].to_numpy()
        a = np.flatnonzero(left)
        b = a if group["same"][0].as_py() else np.flatnonzero(~left)
        turn = axes if data.shape[1] == len(axes) else np.eye(data.shape[1])
        i, j = linked_pairs(data[a], data[b], turn, threshold) if len(a) and len(b) else (a[:0], b[:0])
        i, j = a[i], b[j]
        if b is a:
            i, j = i[i < j], j[i < j]
        n = np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
        root = _local_roots(i, j, len(nodes))
        some = np.flatnonzero(n)
        return pa.table({"a": nodes[some], "b": nodes[root[some]], "n": n[some].astype(np.int64)})

    found = tables.kept(dealt.groupBy("label", "size", "pair").applyInArrow(compare, "a long, b long, n long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    components = component_ids(rows.where("usable").select("node", "id"), roots(found.select("a", "b")))
    classes = distinct.select("node", "copies").join(counts, "node", "left").join(components, "node")
    component = F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("id"))
    return (
        rows.select("id", "usable", F.when(F.col("usable"), F.col("node")).alias("node"))
        .join(classes, "node", "left")
        .select(
            F.col("id").alias("vec_id"),
            F.when(F.col("usable"), F.coalesce("n", F.lit(0)) + F.col("copies") - 1).otherwise(0).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
        )
    )


def table_embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """The links between all embeddings of a data folder."""
    return embedding_links(tables.read(spark, folder, "embeddings"))
