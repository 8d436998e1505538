"""Ranking of the nodes of a weighted graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import shared_dir

#: Rounds between two stored states, and the largest relative change over them to
#: end with.
ROUNDS, CHANGE = 6, 3e-4


def destinations(steps: DataFrame, source: str, target: str, weight: str, follow: float = 0.85) -> DataFrame:
    """``(source, score)``: the chance to be at each node of the graph ``steps``
    after following steps by their weight, with a new start from any node with a
    chance of ``1 - follow`` or where no step leads on. Scores add up to 1; no steps
    give no rows.

    Every node sends its score along its steps by a join and a sum, and gets a
    constant beside. New starts from nodes without steps reach all nodes alike, so
    dividing by the total at the end accounts for them. States are stored every few
    rounds, until none changes by more than ``CHANGE``."""
    shared_dir(steps.sparkSession)
    edges = steps.select(F.col(source).alias("p"), F.col(target).alias("q"), F.col(weight).alias("n")).checkpoint()
    leaving = edges.groupBy("p").agg(F.sum("n").alias("total"))
    edges = edges.join(leaving, "p").select("p", "q", (F.col("n") / F.col("total") * follow).alias("share")).checkpoint()
    constant = edges.select(F.explode(F.array("p", "q")).alias("node")).distinct().withColumn("score", F.lit(1.0)).checkpoint()
    state = constant
    while True:
        before = state.withColumnRenamed("score", "before")
        for _ in range(ROUNDS):
            sent = edges.join(state.withColumnRenamed("node", "p"), "p").select(
                F.col("q").alias("node"), (F.col("score") * F.col("share")).alias("score"))
            state = constant.unionByName(sent).groupBy("node").agg(F.sum("score").alias("score"))
        state = state.checkpoint()
        change = state.join(before, "node").agg(F.max(F.abs(F.col("score") / F.col("before") - 1))).first()[0]
        if change is None or change < CHANGE:
            total = state.agg(F.sum("score")).scalar()
            return state.select(F.col("node").alias(source), (F.col("score") / total).alias("score"))
