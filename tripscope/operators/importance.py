"""Scores of places by the flows between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.session import remove_folder

# The share of moves that follow a flow; the others go to any place.
FOLLOW = 0.85
# Steps that are planned together, between two written tables.
STEPS_PER_TABLE = 4


def flow_importance(
    spark: SparkSession, flows: DataFrame, source: str, target: str, weight: str, folder: str, *, precision: float = 1e-5
) -> DataFrame:
    """How often someone who keeps moving along the flows is at each place: place, score; scores sum to 1.

    Each move follows a flow from the present place, in proportion to
    ``weight``, or with a chance of 0.15 goes to any place; places that nothing
    leaves are also left for any place. Every score is within ``precision`` of
    the exact one, relative to it. ``folder`` is a new folder for the links and
    scores; outdated scores in it are removed.

    What places without a way out give to all others only scales every score by
    the same factor, so it is left out until the scores are divided by their
    sum. A step is then one join and one sum over the links.
    """
    per_pair = flows.groupBy(F.col(source).alias("place"), F.col(target).alias("to")).agg(F.sum(weight).cast("double").alias("w")).where("w > 0")
    per_pair.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    leaving = pairs.groupBy("place").agg(F.sum("w").alias("leaving"))
    places = pairs.select("place").union(pairs.select("to")).distinct()
    # A link of no weight from each place to itself keeps places that nothing reaches.
    stays = places.select("place", F.col("place").alias("to"), F.lit(0.0).alias("share"))
    pairs.join(leaving, "place").select("place", "to", (F.col("w") / F.col("leaving")).alias("share")).union(stays).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    places.select("place", F.lit(1 / (1 - FOLLOW)).alias("score")).write.parquet(f"{folder}/scores-0")
    scores, table = spark.read.parquet(f"{folder}/scores-0"), 0
    while True:
        before = after = scores
        for _ in range(STEPS_PER_TABLE):
            before = after
            arriving = F.sum(F.col("score") * F.col("share"))
            after = links.join(before, "place").groupBy(F.col("to").alias("place")).agg((1 + FOLLOW * arriving).alias("score"))
        change = after.join(before.withColumnRenamed("score", "previous"), "place")
        change.write.parquet(f"{folder}/scores-{table + 1}")
        remove_folder(spark, f"{folder}/scores-{table}")
        table += 1
        written = spark.read.parquet(f"{folder}/scores-{table}")
        scores = written.select("place", "score")
        # No score is below 1, and all that is still to come adds up to less than this, so it bounds every relative error.
        moved = written.agg(F.sum(F.abs(F.col("score") - F.col("previous")))).first()[0] or 0.0
        if moved * FOLLOW / (1 - FOLLOW) <= precision / 2:
            break
    total = scores.agg(F.sum("score").alias("total"))
    return scores.join(F.broadcast(total)).select("place", (F.col("score") / F.col("total")).alias("score"))

