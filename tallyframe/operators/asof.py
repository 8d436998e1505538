"""Values as of a given time: for each event, the last version before it.

Versions and events are sorted together over many partitions, and each partition
is read once in either direction. What a partition's first rows need from the
partitions before or after comes from a table with one row per partition. No key
is gathered in one task, however many versions it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.ranking import sorted_materialised


def as_of(events: DataFrame, versions: DataFrame, keys: list[str], ts: str, order: str, values: list[str]) -> DataFrame:
    """``events`` with ``old_<name>`` for ``ts`` and each of ``values``, taken from
    the version with the same ``keys`` that was last at the event's ``ts`` (the
    greatest ``ts`` not after it, then the greatest ``order``), all NULL if there
    is none; and ``late``, whether a version with a greater ``ts`` exists. Keys are
    compared exactly and must not be NULL."""
    row, key = F.struct(*events.columns), F.struct(*keys)
    both = versions.select(*keys, ts, order, F.struct(*keys, ts, *values).alias("__version")).unionByName(
        events.select(*keys, ts, order, row.alias("__event")), allowMissingColumns=True)
    is_event = F.col("__event").isNotNull()
    rows = (sorted_materialised(both.withColumn("__side", is_event), [*keys, ts, "__side", order])
            .withColumn("__pid", F.spark_partition_id()).withColumn("__ord", F.monotonically_increasing_id()))
    place = F.when(~is_event, F.col("__ord"))
    ends = rows.groupBy("__pid").agg(F.max_by("__version", place).alias("last"), F.min_by(key, place).alias("first"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(F.desc("__pid")).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("__pid", F.last("last", True).over(before).alias("__earlier"),
                          F.last("first", True).over(after).alias("__later"))
    up, down = Window.partitionBy("__pid").orderBy("__ord"), Window.partitionBy("__pid").orderBy(F.desc("__ord"))
    found = (rows.withColumn("__old", F.last("__version", True).over(up))
             .withColumn("__next", F.last(F.when(~is_event, key), True).over(down)).where(is_event)
             .join(F.broadcast(carried), "__pid").withColumn("__old", F.coalesce("__old", "__earlier"))
             .withColumn("__next", F.coalesce("__next", "__later")))
    same = F.struct(*[F.col("__old")[k].alias(k) for k in keys]) == key
    return found.select("__event.*", *[F.when(same, F.col("__old")[c]).alias(f"old_{c}") for c in (ts, *values)],
                        F.coalesce(F.col("__next") == key, F.lit(False)).alias("late"))
