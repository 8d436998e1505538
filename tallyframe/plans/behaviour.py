"""How users search, come back and change their queries, and what is held about
each of them, over the search logs and the JSON feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.json import with_fields, with_string_fields
from tallyframe.functions.times import parse_log_time, utc_date
from tallyframe.operators.relational import cogroup_parts
from tallyframe.operators.graph import destinations
from tallyframe.operators.sessions import next_steps
from tallyframe.plans import feed
from tallyframe.plans.search_log import _log_time_sql, search_log, search_log2


def query_refinements_job(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Which query follows which within half an hour, how often and for how many
    users. Searching the same again is no step."""
    log = (search_log(spark, base).where("username IS NOT NULL AND query IS NOT NULL")
           .withColumn("time", parse_log_time("time")).where("time IS NOT NULL"))
    return next_steps(log, "username", "time", "query", gap_minutes * 60)


def query_spelling_groups(spark: SparkSession, base: str) -> DataFrame:
    """Queries that differ only in case, spacing or double quotes, with their
    number of searches and spellings and the most frequent spelling."""
    exact = search_log(spark, base).where("query IS NOT NULL").groupBy("query").agg(F.count("*").alias("n"))
    bare = F.lower(F.regexp_replace("query", '"', ""))
    form = F.trim(F.regexp_replace(bare, r"[ \t\n\r\f]+", " "))
    return exact.groupBy(form.alias("form")).agg(
        F.sum("n").alias("n"), F.count("*").alias("spellings"),
        F.min_by("query", F.struct(-F.col("n"), "query")).alias("main_query"))


def user_retention_by_day(spark: SparkSession, base: str) -> DataFrame:
    """For the users first seen on each day, how many search on each later day.
    A user's log shrinks to its set of days before it is moved."""
    days = (search_log(spark, base).where("username IS NOT NULL")
            .select("username", utc_date(parse_log_time("time")).alias("day")).where("day IS NOT NULL")
            .groupBy("username").agg(F.collect_set("day").alias("days")))
    users = (days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
             .groupBy("first_day", "day").agg(F.count("*").alias("users")))
    cohort = F.max(F.when(F.col("day") == F.col("first_day"), F.col("users"))).over(Window.partitionBy("first_day"))
    return users.withColumn("cohort", cohort).withColumn("share", F.col("users") / F.col("cohort"))


def log_match_job(spark: SparkSession, base: str, seconds: int = 600) -> DataFrame:
    """The searches that one user made in both logs at most ten minutes apart.
    Times fall into slots of that length, and a search meets those of the other log
    in its own slot and the two beside it, so a busy user is spread over slots."""
    def timed(log: DataFrame, prefix: str) -> DataFrame:
        return (log.select("username", *[F.col(c).alias(prefix + c) for c in log.columns if c != "username"],
                           F.unix_seconds(parse_log_time("time")).alias(prefix + "at"))
                .where(F.col("username").isNotNull() & F.col(prefix + "at").isNotNull()))

    left, right = timed(search_log(spark, base), "l_"), timed(search_log2(spark, base), "r_")
    slot = F.floor(F.col("r_at") / seconds)
    near = right.withColumn("slot", F.explode(F.array(slot - 1, slot, slot + 1)))
    apart = F.col("r_at") - F.col("l_at")
    return (left.withColumn("slot", F.floor(F.col("l_at") / seconds)).join(near, ["username", "slot"])
            .where(F.abs(apart) <= seconds)
            .select("username", "l_time", "l_query", "r_time", "r_keyword", apart.alias("seconds")))


def query_destinations_job(spark: SparkSession, base: str) -> DataFrame:
    """How much users' searches tend to lead to each query: the share of time that
    a reader spends there who follows the logged changes of query from step to
    step, and starts anew from any query with a chance of 15 % or where none leads on."""
    return destinations(query_refinements_job(spark, base), "query", "next_query", "n")


def user_data_export_job(spark: SparkSession, base: str, part_size: int = 1000) -> DataFrame:
    """Everything held about each user, in parts of at most ``part_size`` records
    of each input, so no row grows with the busiest user."""
    lines = with_fields(feed.feed_lines(spark, base).select("path", "line_no", "line"))
    named = lines.where(F.try_element_at("fields", F.lit("user")).isNotNull())
    owned = with_string_fields(named, {"user": "username"}, "line")
    inputs = {"log": search_log(spark, base), "log2": search_log2(spark, base), "feed": owned.select(
        "username", "path", "line_no", "line")}
    named = {name: (rows.where("username IS NOT NULL"), "username") for name, rows in inputs.items()}
    return cogroup_parts(named, "username", part_size, with_key=False)


# Reference SQL (DuckDB) for the jobs above.

_TIMED_SQL = f"SELECT username, query, {_log_time_sql('time')} AS ts FROM search_log WHERE username IS NOT NULL"

QUERY_REFINEMENTS_JOB_SQL = f"""
WITH t AS (SELECT * FROM ({_TIMED_SQL}) WHERE ts IS NOT NULL AND query IS NOT NULL),
p AS (SELECT username, lag(query) OVER w AS query, query AS next_query, epoch(ts) - epoch(lag(ts) OVER w) AS gap
      FROM t WINDOW w AS (PARTITION BY username ORDER BY ts, query))
SELECT query, next_query, count(*) AS n, count(DISTINCT username) AS users
FROM p WHERE gap <= 1800 AND query <> next_query GROUP BY query, next_query
"""

LOG_MATCH_JOB_SQL = f"""
WITH l AS (SELECT *, {_log_time_sql('time')} AS ts FROM search_log),
r AS (SELECT *, {_log_time_sql('time')} AS ts FROM search_log2)
SELECT l.username, l.time AS l_time, l.query AS l_query, r.time AS r_time, r.keyword AS r_keyword,
       CAST(epoch(r.ts) - epoch(l.ts) AS BIGINT) AS seconds
FROM l JOIN r ON l.username = r.username AND abs(epoch(r.ts) - epoch(l.ts)) <= 600
"""

QUERY_SPELLING_GROUPS_SQL = r"""
WITH q AS (SELECT query, count(*) AS n FROM search_log WHERE query IS NOT NULL GROUP BY query)
SELECT trim(regexp_replace(lower(replace(query, '"', '')), '[ \t\n\r\f]+', ' ', 'g'), ' ') AS form,
       sum(n) AS n, count(*) AS spellings, first(query ORDER BY n DESC, query) AS main_query
FROM q GROUP BY form
"""

USER_RETENTION_BY_DAY_SQL = f"""
WITH a AS (SELECT DISTINCT username, CAST(ts AS DATE) AS day FROM ({_TIMED_SQL}) WHERE ts IS NOT NULL),
f AS (SELECT username, min(day) AS first_day FROM a GROUP BY username),
c AS (SELECT first_day, count(*) AS cohort FROM f GROUP BY first_day)
SELECT first_day, day, count(*) AS users, cohort, count(*) / cohort AS share
FROM a JOIN f USING (username) JOIN c USING (first_day) GROUP BY first_day, day, cohort
"""


def _part_sql(fields: str, order: str, source: str) -> str:
    return f"""SELECT username, part, list({fields} ORDER BY pos) AS bag FROM (
      SELECT *, (pos - 1) // 1000 + 1 AS part FROM (
        SELECT *, row_number() OVER (PARTITION BY username ORDER BY {order}) AS pos
        FROM {source} WHERE username IS NOT NULL)) GROUP BY username, part"""


_OWNED_SQL = """(SELECT path, line_no, line, CASE WHEN type = 'VARCHAR' THEN value ->> '$' END AS username
                 FROM ok JOIN members USING (path, line_no) WHERE key = 'user')"""

USER_DATA_EXPORT_JOB_SQL = f"""
WITH {feed._MEMBERS_SQL},
a AS ({_part_sql("{'time': time, 'query': query}", "time NULLS FIRST, query NULLS FIRST", "search_log")}),
b AS ({_part_sql("{'time': time, 'keyword': keyword}", "time NULLS FIRST, keyword NULLS FIRST", "search_log2")}),
c AS ({_part_sql("{'path': path, 'line_no': line_no, 'line': line}", "path, line_no", _OWNED_SQL)})
SELECT username, part, coalesce(a.bag, []) AS log, coalesce(b.bag, []) AS log2, coalesce(c.bag, []) AS feed
FROM a FULL JOIN b USING (username, part) FULL JOIN c USING (username, part)
"""
