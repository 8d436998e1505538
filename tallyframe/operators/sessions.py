"""Sessions and steps in users' histories.

Sessions are runs of one user's events with gaps of at most ``gap_seconds``. All
events of a user in one slot of that length belong together, so each task first
reduces its events to one row per user and slot. What is then put in order for a
user is bounded by the time that the log covers, however many events there are.

Steps from one event to the next need every event. They are range-sorted by
(user, time) over many partitions and materialised once; each row is compared with
the row before it, taking the row before a partition's first row from a table with
one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.ranking import sorted_materialised

_PID = "__pid"


def with_previous(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` range-sorted by the columns ``order``, with ``__prev``: their values
    in the row before (NULL for the first row), and ``__pid``/``__ord``, the
    row's partition and place in it."""
    indexed = (sorted_materialised(df, order).withColumn(_PID, F.spark_partition_id())
               .withColumn("__ord", F.monotonically_increasing_id()))
    row = F.struct(*order)
    in_part = Window.partitionBy(_PID).orderBy("__ord")
    last = indexed.groupBy(_PID).agg(F.max_by(row, "__ord").alias("__last"))
    carry = last.select(_PID, F.lag("__last").over(Window.orderBy(_PID)).alias("__carry"))
    return (indexed.withColumn("__prev", F.lag(row).over(in_part)).join(F.broadcast(carry), _PID)
            .withColumn("__prev", F.coalesce("__prev", "__carry")).drop("__carry"))


def seconds_since_previous(ts_col: str) -> Column:
    """Seconds from the row before to this one, after :func:`with_previous`."""
    return F.unix_seconds(F.col(ts_col)) - F.unix_seconds(F.col("__prev")[ts_col])


def next_steps(df: DataFrame, user_col: str, ts_col: str, value_col: str, gap_seconds: int = 1800) -> DataFrame:
    """``(value_col, next_<value_col>, n, users)``: how often a user's event with
    one value is followed by one with another within ``gap_seconds``, and for how
    many users. Events are in the order of time, then value. All columns must be
    non-NULL."""
    rows = with_previous(df.select(user_col, ts_col, value_col), [user_col, ts_col, value_col])
    before = F.col("__prev")
    steps = rows.where((before[user_col] == F.col(user_col)) & (seconds_since_previous(ts_col) <= gap_seconds)
                       & (before[value_col] != F.col(value_col)))
    pair = [value_col, f"next_{value_col}"]
    per_user = steps.select(before[value_col].alias(pair[0]), F.col(value_col).alias(pair[1]),
                            F.col(user_col).alias("__user")).groupBy(*pair, "__user").count()
    return per_user.groupBy(*pair).agg(F.sum("count").alias("n"), F.count("*").alias("users"))


def session_parts(df: DataFrame, user_col: str, ts_col: str, gap_seconds: int = 1800) -> DataFrame:
    """``user_col, first_time, last_time, n`` of each user's events per slot of
    ``gap_seconds``, which :func:`joined_sessions` puts together."""
    slot = F.floor(F.unix_seconds(F.col(ts_col)) / gap_seconds).alias("__slot")
    return df.where(F.col(user_col).isNotNull() & F.col(ts_col).isNotNull()).groupBy(user_col, slot).agg(
        F.min(ts_col).alias("first_time"), F.max(ts_col).alias("last_time"), F.count(F.lit(1)).alias("n")).drop("__slot")


def joined_sessions(parts: DataFrame, user_col: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions from parts of sessions, which may overlap: parts of one user at
    most ``gap_seconds`` apart are one session. Sessions can be joined with later
    parts again."""
    order = Window.partitionBy(user_col).orderBy("first_time", "last_time")
    reach = F.max("last_time").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_seconds("first_time") - F.unix_seconds(reach) > gap_seconds, F.lit(True))
    return (parts.withColumn("__new", apart.cast("int")).withColumn("__session", F.sum("__new").over(order))
            .groupBy(user_col, "__session").agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
                                                F.sum("n").alias("n")).drop("__session"))


def sessions(df: DataFrame, user_col: str, ts_col: str, gap_seconds: int = 1800) -> DataFrame:
    """One row per session: user, first and last time, and number of events.
    Events of one user belong to one session while each follows the previous
    one by at most ``gap_seconds``."""
    found = joined_sessions(session_parts(df, user_col, ts_col, gap_seconds), user_col, gap_seconds)
    return found.select(user_col, F.col("first_time").alias("session_start"), F.col("last_time").alias("session_end"),
                        F.col("n").alias("searches"))
