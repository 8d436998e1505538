"""Who searched on which days, and the search log in a form that can be shared."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.times import parse_log_time, utc_date
from tallyframe.plans.search_log import search_log
from tallyframe.session import fresh_dir, shared_dir

#: Registers of a day's summary, as a power of two: 16 KB at most, and a standard
#: error below 1 %.
LG_K = 14


def add_daily_users(log: DataFrame, store: str) -> None:
    """Add one summary of the users of each UTC day in ``log`` to the folder
    ``store``. Days that are stored already are not read, and adding rows again
    changes nothing, as summaries of one day are merged when read."""
    days = log.where("username IS NOT NULL").select("username", utc_date(parse_log_time("time")).alias("day"))
    (days.where("day IS NOT NULL").groupBy("day").agg(F.hll_sketch_agg("username", LG_K).alias("users"))
     .coalesce(1).write.mode("append").parquet(store))


def users_between_days(spark: SparkSession, store: str) -> DataFrame:
    """``from_day, to_day, est_users`` for all pairs of stored days, from the
    summaries alone. Summaries of 1, 2, 4, ... days in a row are merged first; the
    longest two that fit cover any range together, as users in both count once."""
    shared_dir(spark)
    stored = spark.read.schema("day date, users binary").parquet(store)
    daily = (stored.groupBy("day").agg(F.hll_union_agg("users").alias("users"))
             .withColumn("at", F.row_number().over(Window.orderBy("day")))).checkpoint()
    count = daily.count()
    level = daily.select("at", "users")
    spans = level.withColumn("length", F.lit(1))
    length = 1
    while 2 * length <= count:
        after = level.select((F.col("at") - length).alias("at"), F.col("users").alias("more"))
        level = level.join(after, "at").select("at", F.hll_union("users", "more").alias("users")).checkpoint()
        length *= 2
        spans = spans.unionByName(level.withColumn("length", F.lit(length)))
    days = daily.select("at", "day")
    last = days.select(F.col("at").alias("end"), F.col("day").alias("to_day"))
    days_covered = F.col("end") - F.col("at") + 1
    ranges = (days.withColumnRenamed("day", "from_day").withColumn("end", F.explode(F.sequence("at", F.lit(max(count, 1)))))
              .join(last, "end").withColumn("length", F.expr(f"1 << int(floor(log2(end - at + 1)))"))
              .withColumn("second", F.col("end") - F.col("length") + 1))
    other = spans.select(F.col("at").alias("second"), "length", F.col("users").alias("more"))
    return ranges.join(spans, ["at", "length"]).join(other, ["second", "length"]).select(
        "from_day", "to_day", F.hll_sketch_estimate(F.hll_union("users", "more")).cast("double").alias("est_users"))


def active_users_any_days_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """How many different users searched in any range of days. With ``store``, the
    log's days are added to the summaries that the folder has."""
    store = store or fresh_dir(spark, "daily_users")
    add_daily_users(search_log(spark, base), store)
    return users_between_days(spark, store)


def keyed_digest(text: Column, key: bytes) -> Column:
    """The HMAC-SHA-256 of a text as hex: without the key it can be neither undone
    nor tested against a guess."""
    padded = key.ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in padded)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def search_log_release_job(spark: SparkSession, base: str, users: int = 5, key: bytes | None = None) -> DataFrame:
    """The log's searches with a pseudonym for the user, without queries that fewer
    than ``users`` different users made. ``key`` (at most 64 bytes) makes the
    pseudonyms; by default each run draws its own and forgets it, so two releases
    can't be linked."""
    log = search_log(spark, base).where("username IS NOT NULL AND query IS NOT NULL")
    common = (log.select("query", "username").distinct().groupBy("query").agg(F.count(F.lit(1)).alias("users"))
              .where(F.col("users") >= users).select("query"))
    return log.join(common, "query", "left_semi").select(
        keyed_digest(F.col("username"), key or secrets.token_bytes(32)).alias("pseudonym"), "time", "query")
