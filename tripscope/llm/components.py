"""Connected components of links between 64-bit node numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm import tables


def roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); nodes that are connected have the same root.

    In a round each node points to its smallest neighbour, pointers are
    followed to their ends, and the links between the ends go to the next
    round. That at least halves the nodes of a component each time. Tables
    between steps are written to the shared work folder.
    """
    links = tables.kept(links.where("a != b").distinct(), "links")
    found = None
    while not links.isEmpty():
        ends = links.union(links.select("b", "a"))
        parent = tables.kept(
            ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).withColumn("root", F.least("node", "root")), "parents"
        )
        moved = True
        while moved:
            onward = parent.select(F.col("node").alias("root"), F.col("root").alias("next"))
            parent = tables.kept(
                parent.join(onward, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "parents"
            )
            moved = not parent.where("moved").isEmpty()
            parent = parent.drop("moved")
        if found is None:
            found = parent
        else:
            onward = parent.select(F.col("node").alias("root"), F.col("root").alias("next"))
            found = found.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        a, b = (parent.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
        links = tables.kept(
            links.join(a, "a").join(b, "b").where("root_a != root_b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(),
            "links",
        )
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) if found is None else found


def component_ids(members: DataFrame, found: DataFrame) -> DataFrame:
    """(node, component_id, root): the smallest id of all members whose nodes are connected, and the node that stands for them.

    ``members`` has a row (node, id) for each thing that a node stands for,
    and ``found`` is what ``roots`` returns.
    """
    least = members.groupBy("node").agg(F.min("id").alias("least"))
    linked = tables.kept(found.join(least, "node"), "linked")
    smallest = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    joined = linked.join(smallest, "root").select("node", "component_id", "root")
    return least.join(joined, "node", "left").select(
        "node", F.coalesce("component_id", "least").alias("component_id"), F.coalesce("root", "node").alias("root")
    )
