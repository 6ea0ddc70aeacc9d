"""Point-in-polygon joins between trips and zone or region parts, keyed by a grid cell.

A spatial join with only a containment condition plans as a nested loop.
Here every part is cut into the grid cells its envelope covers, and each
trip looks up the one cell its pickup falls in, so the join is an equi
join on ``(cx, cy)``:

* cells the part's edges do not touch are wholly inside or wholly outside;
  inside cells match every trip in them with no further test, outside cells
  are dropped up front;
* cells an edge crosses keep only the edges that can change a crossing
  count inside that cell, and each matching trip runs the crossing test
  against that short list.

A point has exactly one cell, so it meets a part at most once and needs no
de-duplication. The cell table depends only on the zones; it is broadcast
after its size is checked, and otherwise joined by a shuffle on the cell
with the trip side salted, so one hot cell (a transit hub, say) spreads
over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.config import CELL_DEG
from tripscope.functions.geometry import cell_of, envelope, inside_edges, part_edges

# Margin, in degrees, by which a cell is widened before testing it against
# edge envelopes, so rounding in floor(x / cell) can never misplace a point.
_EPS = 1e-9
# A cell table is broadcast only while it stays under these bounds: at
# most a million cell rows and two million edges (each edge is four
# doubles, so about 64 MB of edges). Larger tables are joined by a salted
# shuffle on the cell instead.
BROADCAST_MAX_CELLS = 1_000_000
BROADCAST_MAX_EDGES = 2_000_000
SALT_BUCKETS = 32


def parts_of(zones: DataFrame, keys: list[str]) -> DataFrame:
    """One row per part of each zone geometry: ``keys``, part_no, rings."""
    return zones.select(*keys, F.posexplode("geometry").alias("part_no", "rings")).withColumn(
        "part_no", F.col("part_no").cast("int")
    )


def cell_index(parts: DataFrame, keys: list[str], cell_deg: float = CELL_DEG) -> DataFrame:
    """Cut parts into grid cells: ``keys``, part_no, cx, cy, inside, edges.

    ``inside`` is true for cells wholly inside the part (``edges`` empty);
    false for cells an edge passes through, which carry the edges relevant
    to points in the cell. Cells wholly outside are left out.
    """
    d = cell_deg
    # Hash-partition the parts so a large zone set explodes its cells in many
    # tasks; adaptive execution coalesces a small one back into a few.
    parts = parts.repartition(*keys, "part_no")
    with_edges = parts.select(
        *keys,
        "part_no",
        part_edges(F.col("rings")).alias("all_edges"),
        part_edges(F.col("rings"), keep_horizontal=True).alias("outline"),
        envelope(F.flatten(F.col("rings"))).alias("env"),
    ).where(F.size("all_edges") > 0)
    cells = (
        with_edges.withColumn("cx", F.explode(F.sequence(cell_of(F.col("env.min_x"), d), cell_of(F.col("env.max_x"), d))))
        .withColumn("cy", F.explode(F.sequence(cell_of(F.col("env.min_y"), d), cell_of(F.col("env.max_y"), d))))
        .withColumn("x0", F.col("cx") * F.lit(d) - _EPS)
        .withColumn("y0", F.col("cy") * F.lit(d) - _EPS)
        .withColumn("x1c", (F.col("cx") + 1) * F.lit(d) + _EPS)
        .withColumn("y1c", (F.col("cy") + 1) * F.lit(d) + _EPS)
    )

    def touches_cell(e: Column) -> Column:
        return (
            (F.greatest(e["x1"], e["x2"]) >= F.col("x0"))
            & (F.least(e["x1"], e["x2"]) <= F.col("x1c"))
            & (e["y2"] >= F.col("y0"))
            & (e["y1"] <= F.col("y1c"))
        )

    def relevant(e: Column) -> Column:
        return (e["y2"] >= F.col("y0")) & (e["y1"] <= F.col("y1c")) & (F.greatest(e["x1"], e["x2"]) >= F.col("x0"))

    cx_mid = (F.col("cx") + 0.5) * F.lit(d)
    cy_mid = (F.col("cy") + 0.5) * F.lit(d)
    classified = cells.select(
        *keys,
        "part_no",
        "cx",
        "cy",
        F.exists("outline", touches_cell).alias("boundary"),
        F.filter("all_edges", relevant).alias("cell_edges"),
    ).withColumn("centre_inside", inside_edges(cx_mid, cy_mid, F.col("cell_edges")))
    return classified.where(F.col("boundary") | F.col("centre_inside")).select(
        *keys,
        "part_no",
        "cx",
        "cy",
        (~F.col("boundary")).alias("inside"),
        F.when(F.col("boundary"), F.col("cell_edges"))
        .otherwise(F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>"))
        .alias("edges"),
    )


# Sizes of cell tables read from files, keyed by their files and by what the
# table makes of them. Written tables are never changed in place, so a size
# measured once stays right.
_MEASURED: dict[tuple[object, ...], tuple[int, int]] = {}


def _measure(table: DataFrame, rows: Column, edges: Column) -> tuple[int, int]:
    """(rows, edges) of a cell table: one aggregation, remembered for file-backed tables."""
    files = table.inputFiles()
    key = (table.semanticHash(), *sorted(files))
    if files and key in _MEASURED:
        return _MEASURED[key]
    stats = table.agg(rows.alias("rows"), edges.alias("edges")).first()
    size = (int(stats["rows"] or 0), int(stats["edges"] or 0))
    if files:
        _MEASURED[key] = size
    return size


def _sized_for_broadcast(index: DataFrame) -> bool:
    cells, edges = _measure(index, F.count(F.lit(1)), F.sum(F.size("edges")))
    return cells <= BROADCAST_MAX_CELLS and edges <= BROADCAST_MAX_EDGES


def contained_pairs(
    points: DataFrame,
    index: DataFrame,
    keys: list[str],
    *,
    cell_deg: float = CELL_DEG,
    point_col: str = "pickup_location",
) -> DataFrame:
    """Rows of ``points`` paired with every indexed part containing their point.

    Returns the point columns plus ``keys`` and ``part_no``. Points with a
    null or non-finite ordinate meet no part.
    """
    joined = at_cells(points, index, cell_deg=cell_deg, point_col=point_col)
    hit = F.col("inside") | inside_edges(F.col(f"{point_col}.lon"), F.col(f"{point_col}.lat"), F.col("edges"))
    return joined.where(hit).select(*points.columns, *keys, "part_no")


def at_cells(points: DataFrame, index: DataFrame, *, cell_deg: float = CELL_DEG, point_col: str = "pickup_location") -> DataFrame:
    """Rows of ``points`` with every row of ``index`` (cx, cy, edges and others) for the cell that their point is in.

    The index is broadcast after a size check, and otherwise joined with the
    points salted, so that a hot cell spreads over many tasks.
    """
    x, y = F.col(f"{point_col}.lon"), F.col(f"{point_col}.lat")
    located = points.withColumn("cx", cell_of(x, cell_deg)).withColumn("cy", cell_of(y, cell_deg)).where(
        F.col("cx").isNotNull() & F.col("cy").isNotNull()
    )
    if _sized_for_broadcast(index):
        return located.join(F.broadcast(index), ["cx", "cy"])
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in points.columns]), F.lit(SALT_BUCKETS)).cast("int")
    salted_index = index.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
    return located.withColumn("salt", salt).join(salted_index, ["cx", "cy", "salt"]).drop("salt")



def cell_candidates(index: DataFrame, keys: list[str]) -> DataFrame:
    """Group a cell index into one row per cell with the array of its candidate parts.

    A cell holds only the parts whose envelope covers it, so each array is
    short and its size does not grow with the trips.
    """
    return index.groupBy("cx", "cy").agg(
        F.collect_list(F.struct(*keys, "part_no", "inside", "edges")).alias("candidates")
    )


def with_containing_parts(
    points: DataFrame,
    candidates: DataFrame,
    keys: list[str],
    *,
    cell_deg: float = CELL_DEG,
    point_col: str = "pickup_location",
) -> DataFrame:
    """``points`` with ``parts_hit``: the parts (``keys``, part_no) containing each point.

    Every point keeps exactly one row (an empty array when it is in no
    part), so per-point questions such as "in no zone" or "in two zones"
    need no shuffle: the candidate table is joined by a left join on the
    point's cell, broadcast after a size check, salted otherwise.
    """
    x = F.col(f"{point_col}.lon")
    y = F.col(f"{point_col}.lat")
    located = points.withColumn("cx", cell_of(x, cell_deg)).withColumn("cy", cell_of(y, cell_deg))
    edges_per_cell = F.aggregate("candidates", F.lit(0), lambda acc, p: acc + F.size(p["edges"]))
    parts, edges = _measure(candidates, F.sum(F.size("candidates")), F.sum(edges_per_cell))
    if parts <= BROADCAST_MAX_CELLS and edges <= BROADCAST_MAX_EDGES:
        joined = located.join(F.broadcast(candidates), ["cx", "cy"], "left")
    else:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in points.columns]), F.lit(SALT_BUCKETS)).cast("int")
        salted = candidates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
        joined = located.withColumn("salt", salt).join(salted, ["cx", "cy", "salt"], "left").drop("salt")
    empty = F.array().cast(candidates.schema["candidates"].dataType)
    hits = F.filter(F.coalesce(F.col("candidates"), empty), lambda p: p["inside"] | inside_edges(x, y, p["edges"]))
    found = F.transform(hits, lambda p: F.struct(*[p[k].alias(k) for k in keys], p["part_no"].alias("part_no")))
    return joined.select(*points.columns, found.alias("parts_hit"))
