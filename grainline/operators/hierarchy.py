"""Resolve a self-referencing hierarchy to any depth by pointer jumping.

Each row starts as the chain from a node to itself and points at its parent.
At every step a chain is extended by the chain of the node it points to, so
chain lengths double and ``log2(depth)`` join steps resolve every node, with
no cap on depth. A chain that reaches a parent id absent from the table is
broken; one that grows beyond the number of nodes must revisit a node, so it
is a cycle. Both resolve to nulls. Each step is checkpointed to the shared
folder, which keeps the plan short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainline.session import shared_dir

OPEN, ROOTED, BROKEN, CYCLE = "open", "rooted", "broken", "cycle"


def resolve_paths(nodes: DataFrame, key: str, parent: str, name: str,
                  separator: str = " > ") -> DataFrame:
    """Return (key, root_id, depth, path) for every row of ``nodes``.

    ``path`` joins the names from the root down to the node; all three are
    null for nodes whose chain is broken or cyclic.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    state = nodes.select(
        F.col(key).alias("node"),
        F.col(key).alias("top"),
        F.col(name).cast("string").alias("path"),
        F.lit(1).cast("long").alias("length"),
        F.col(parent).alias("next"),
        F.when(F.col(parent).isNull(), F.lit(ROOTED)).otherwise(F.lit(OPEN)).alias("status"),
    ).checkpoint()
    total = state.count()
    while state.where(F.col("status") == OPEN).limit(1).count():
        link = state.select(
            F.col("node").alias("j_node"), F.col("top").alias("j_top"),
            F.col("path").alias("j_path"), F.col("length").alias("j_length"),
            F.col("next").alias("j_next"), F.col("status").alias("j_status"))
        opened = state.where(F.col("status") == OPEN).join(
            link, F.col("next") == F.col("j_node"), "left")
        length = F.col("j_length") + F.col("length")
        stepped = opened.select(
            "node",
            F.coalesce("j_top", "top").alias("top"),
            F.when(F.col("j_node").isNull(), F.col("path"))
             .otherwise(F.concat_ws(separator, "j_path", "path")).alias("path"),
            F.when(F.col("j_node").isNull(), F.col("length")).otherwise(length).alias("length"),
            F.col("j_next").alias("next"),
            F.when(F.col("j_node").isNull(), F.lit(BROKEN))
             .when((F.col("j_status") == OPEN) & (length > total), F.lit(CYCLE))
             .otherwise(F.col("j_status")).alias("status"),
        )
        state = state.where(F.col("status") != OPEN).unionByName(stepped).checkpoint()
    ok = F.col("status") == ROOTED
    return state.select(
        F.col("node").alias(key),
        F.when(ok, F.col("top")).alias("root_id"),
        F.when(ok, F.col("length").cast("int")).alias("depth"),
        F.when(ok, F.col("path")).alias("path"),
    )
