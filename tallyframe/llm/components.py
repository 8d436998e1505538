"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import materialise


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link every node's larger (or not larger) neighbours to the smallest node
    next to it. The smallest is a pre-aggregated minimum joined back, so a node
    with very many links is split like any skewed join key."""
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = edges.unionByName(back) if large else edges.select(F.greatest("a", "b").alias("a"),
                                                              F.least("a", "b").alias("b"))
    low = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    joined = near.join(low, "a")
    if large:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return out.where("a <> b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in the links ``(a, b)`` of longs;
    a component is named by its smallest node. Each round is written to the
    shared folder; the number of rounds grows with the logarithm of the longest
    chain. No links give no rows."""
    edges = materialise(edges.where("a <> b").select("a", "b"), "links")
    seen = None
    while True:
        edges = materialise(_star(_star(edges, True), False), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
