"""Raster approximation of point-in-zone counts.

Cells wholly inside a part are exact. Each cell an edge passes through is
split into ``SUBDIVISIONS`` x ``SUBDIVISIONS`` sub-cells whose diagonal is
under 0.001 degrees, and each sub-cell is decided once by its centre. A
sub-cell that no edge crosses has one status throughout, so a pickup
farther than one diagonal from every edge is always decided exactly;
only pickups near an edge can land on the wrong side. Trips then need
only equi-join lookups, never an edge test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.config import CELL_DEG
from tripscope.functions.geometry import cell_of, inside_edges
from tripscope.operators.joins import broadcast_if_small

# 0.01-degree cells split 15 ways give sub-cells 0.000667 degrees wide,
# whose diagonal (0.000943) stays under the 0.001-degree error band.
SUBDIVISIONS = 15


def fine_cell_index(cells: DataFrame, keys: list[str], cell_deg: float = CELL_DEG) -> DataFrame:
    """Inside sub-cells of every boundary cell: ``keys``, part_no, cx, cy, fx, fy."""
    f = cell_deg / SUBDIVISIONS
    # Spread boundary cells before each becomes SUBDIVISIONS^2 sub-cells.
    boundary = cells.where(~F.col("inside")).repartition("cx", "cy")
    steps = F.sequence(F.lit(0), F.lit(SUBDIVISIONS - 1))
    sub = boundary.withColumn("fx", F.explode(steps)).withColumn("fy", F.explode(steps))
    cx = F.col("cx") * F.lit(cell_deg) + (F.col("fx") + 0.5) * F.lit(f)
    cy = F.col("cy") * F.lit(cell_deg) + (F.col("fy") + 0.5) * F.lit(f)
    return sub.where(inside_edges(cx, cy, F.col("edges"))).select(*keys, "part_no", "cx", "cy", "fx", "fy")


def _sub_index(v: F.Column, c: F.Column, cell_deg: float) -> F.Column:
    f = cell_deg / SUBDIVISIONS
    raw = F.floor((v - c * F.lit(cell_deg)) / F.lit(f)).cast("int")
    return F.least(F.greatest(raw, F.lit(0)), F.lit(SUBDIVISIONS - 1))


def raster_pairs(
    points: DataFrame,
    cells: DataFrame,
    fine: DataFrame,
    keys: list[str],
    *,
    cell_deg: float = CELL_DEG,
    point_col: str = "pickup_location",
) -> DataFrame:
    """Rows of ``points`` paired with the parts the raster places them in."""
    x = F.col(f"{point_col}.lon")
    y = F.col(f"{point_col}.lat")
    located = (
        points.withColumn("cx", cell_of(x, cell_deg))
        .withColumn("cy", cell_of(y, cell_deg))
        .where(F.col("cx").isNotNull() & F.col("cy").isNotNull())
    )
    inside = cells.where("inside").select(*keys, "part_no", "cx", "cy")
    whole = located.join(broadcast_if_small(inside), ["cx", "cy"])
    refined = located.withColumn("fx", _sub_index(x, F.col("cx"), cell_deg)).withColumn(
        "fy", _sub_index(y, F.col("cy"), cell_deg)
    )
    partial = refined.join(broadcast_if_small(fine), ["cx", "cy", "fx", "fy"])
    cols = [*points.columns, *keys, "part_no"]
    return whole.select(*cols).unionByName(partial.select(*cols))
