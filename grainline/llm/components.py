"""Connected components of a graph held as an edge table.

Alternates two steps until nothing changes: every node links its larger
neighbours to the smallest node it knows, then does so with its smaller ones.
Both keep components intact and turn each into a star around its smallest
node in a number of rounds that grows with the logarithm of its size. Edges
never leave the executors; each round is checkpointed, so a lost executor
costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainline.session import shared_dir


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node ``u`` to the smallest of them and ``u``."""
    forth = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    if larger:
        forth = forth.unionByName(forth.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = forth.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = forth.join(smallest, "u")
    if larger:
        return joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
    links = joined.select(F.col("v").alias("a"), F.col("m").alias("b"))
    return links.unionByName(smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))).where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node
    of ``edges`` (``a``, ``b``: long) that is not the smallest of its component.
    Loops and repeated edges make no difference; rows with a null are ignored."""
    shared_dir(edges.sparkSession)
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = stars.checkpoint()
    seen = None
    while True:
        state = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        stars = _stars(_stars(stars, larger=True), larger=False).checkpoint()
