"""Sorting, global positions and top-k.

Positions over a whole sorted table are assigned without moving the table to
one task: the table is range-sorted, materialised once with ``checkpoint()``,
and each partition's rows are numbered from that partition's offset, which
comes from a table of per-partition counts (one row per partition, so its
broadcast is bounded by the partition count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.common import to_col
from tallyframe.session import shared_dir

_PID = "__pid"
_IDX = "__idx"
_TIE = "__tie"
#: Consecutive positions of one group that one task handles together.
BLOCK = 100_000


def _order(cols) -> list[Column]:
    return [to_col(c) for c in cols]


def sorted_materialised(df: DataFrame, order_by) -> DataFrame:
    """``df`` range-sorted by ``order_by`` and checkpointed, so later reads see
    the same partitions in the same order. Rows tied on every key are
    interchangeable, so a seeded random last key spreads a large group of
    copies over several range partitions instead of one task."""
    shared_dir(df.sparkSession)
    staged = df.withColumn(_TIE, F.rand(17))
    return staged.orderBy(*_order(order_by), F.col(_TIE)).drop(_TIE).checkpoint(eager=True)


def number_sorted(staged: DataFrame, pos_col: str = "pos") -> DataFrame:
    """1-based global positions of an already sorted, materialised frame."""
    indexed = (staged.withColumn(_PID, F.spark_partition_id())
               .withColumn(_IDX, F.monotonically_increasing_id()
                           - F.col(_PID).cast("bigint") * F.lit(1 << 33)))
    counts = indexed.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return (indexed.join(F.broadcast(offsets), _PID)
            .withColumn(pos_col, F.col("__offset") + F.col(_IDX) + F.lit(1))
            .drop(_PID, _IDX, "__offset"))


def with_position(df: DataFrame, order_by, pos_col: str = "pos",
                  partition_by: list[str] | None = None) -> DataFrame:
    """Add ``pos``: the 1-based place of each row in ``order_by`` order, counted
    within each ``partition_by`` group when given (NULL keys form a group)."""
    groups = list(partition_by or [])
    staged = sorted_materialised(df, [F.col(g) for g in groups] + _order(order_by))
    return number_within_groups(number_sorted(staged, pos_col), groups, pos_col)


def number_within_groups(numbered: DataFrame, groups: list[str], pos_col: str = "pos") -> DataFrame:
    """Turn global positions of a frame sorted by ``groups`` first into
    positions within each group. Rows meet their group's start by blocks of
    positions, so a large group is spread over many tasks."""
    if not groups:
        return numbered
    names = [f"__g{i}" for i in range(len(groups))]
    block = F.floor(F.col(pos_col) / BLOCK)
    starts = (numbered.groupBy(*[F.col(g).alias(n) for g, n in zip(groups, names)], block.alias("__block"))
              .agg(F.min(pos_col).alias("__start"))
              .withColumn("__start", F.min("__start").over(Window.partitionBy(*names))))
    cond = block == F.col("__block")
    for g, n in zip(groups, names):
        cond = cond & F.col(g).eqNullSafe(F.col(n))
    return (numbered.join(starts, cond).withColumn(pos_col, F.col(pos_col) - F.col("__start") + F.lit(1))
            .drop("__start", "__block", *names))


def top_k(df: DataFrame, order_by, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order with ``rank`` 1..k. Each task
    keeps its own first ``k`` rows before a single small merge."""
    head = df.orderBy(*_order(order_by)).limit(k)
    w = Window.orderBy(*_order(order_by))
    return head.withColumn(rank_col, F.row_number().over(w))


def top_k_per_group(df: DataFrame, group_by: list[str], order_by, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with ``rank`` 1..k; Spark limits each
    group inside every task before the shuffle."""
    w = Window.partitionBy(*group_by).orderBy(*_order(order_by))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k_distinct_scores(df: DataFrame, label: str, score: str, k: int = 2,
                          rank_col: str = "rank") -> DataFrame:
    """The ``k`` greatest distinct values of ``score``, each with the greatest
    ``label`` carrying it, highest first. Repeated labels are not summed."""
    best = df.groupBy(score).agg(F.max(label).alias(label))
    return top_k(best, [F.col(score).desc()], k, rank_col).select(rank_col, label, score)


def order_by_count(df: DataFrame, count_col: str = "n") -> DataFrame:
    """Sort by ``count_col`` descending, ties by the other columns ascending."""
    others = [F.col(c).asc() for c in df.columns if c != count_col]
    return df.orderBy(F.col(count_col).desc(), *others)


def order_by_keys(df: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """Sort on several keys, each with its own direction (``asc``/``desc``)."""
    cols = [F.col(c).desc() if d == "desc" else F.col(c).asc() for c, d in keys]
    return df.orderBy(*cols)


def limit_rows(df: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` in ``order_by`` order when given."""
    if order_by:
        return df.orderBy(*_order(order_by)).limit(n)
    return df.limit(n)
