"""Search-log analysis over ``search_log (username, time, query)`` and
``search_log2 (username, time, keyword)``: cleaning, per-user and per-query
counts, bags, joins of the two logs, ordering, validation, phrase popularity
and sketch-based estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.times import log_hour, parse_log_time, truncate_to_hour
from tallyframe.operators import relational as rel
from tallyframe.operators.ranking import limit_rows, top_k_per_group, with_position
from tallyframe.operators.sessions import sessions
from tallyframe.operators.sketches import approx_distinct_by, approx_quantiles
from tallyframe.operators.text import phrase_popularity as popular_phrases
from tallyframe.operators.text import term_counts
from tallyframe.session import fresh_dir
from tallyframe.sources.sinks import write_delimited
from tallyframe.sources.tables import load_table
from tallyframe.sources.text import read_delimited

USERNAME_TEXT = r"^[0-9A-F]{16}\z"


def search_log(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "search_log").select("username", "time", "query")


def search_log2(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "search_log2").select("username", "time", "keyword")


def clean_queries(spark: SparkSession, base: str) -> DataFrame:
    """Rows that have a query, unchanged."""
    return rel.filter_not_null(search_log(spark, base), "query")


def user_query_pairs(spark: SparkSession, base: str) -> DataFrame:
    """User and query of every row with a query, repeats kept."""
    return rel.project(clean_queries(spark, base), "username", "query")


def user_query_bags(spark: SparkSession, base: str) -> DataFrame:
    """One row per user (NULL users form one group) with the bag of that
    user's (username, query) pairs, ordered by query then username."""
    return rel.group_bag(user_query_pairs(spark, base), "username", "bag",
                         fields=["username", "query"], order=["query", "username"])


def flatten_user_bags(spark: SparkSession, base: str) -> DataFrame:
    """The user bags flattened back to one row per element beside its group
    key: the pairs themselves, so nothing is grouped or moved."""
    return user_query_pairs(spark, base).select(F.col("username").alias("group_username"), "username", "query")


def searches_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Searches with a query per user; the NULL user reports 0."""
    return rel.count_by_key(clean_queries(spark, base), "username")


def query_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each exact non-NULL query string."""
    return rel.frequency(search_log(spark, base), "query")


def query_frequency_ranked(spark: SparkSession, base: str) -> DataFrame:
    """Query frequencies with their place from most to least frequent."""
    freq = query_frequency(spark, base)
    return with_position(freq, [F.col("n").desc(), F.col("query").asc()]).select("pos", "query", "n")


def distinct_log_rows(spark: SparkSession, base: str) -> DataFrame:
    """Whole-row duplicates removed from the unfiltered log."""
    return rel.distinct_rows(search_log(spark, base))


def _join(spark: SparkSession, base: str, how: str, split_hot: bool = True) -> DataFrame:
    left = rel.prefixed(search_log(spark, base), "l_")
    right = rel.prefixed(search_log2(spark, base), "r_")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) if split_hot else None
    return rel.join_on_key(left, right, "l_username", "r_username", how, parts=parts)


def log_join_inner(spark: SparkSession, base: str) -> DataFrame:
    """Many-to-many inner join of the two logs on username."""
    return _join(spark, base, "inner")


def log_join_left(spark: SparkSession, base: str) -> DataFrame:
    """Left outer join of the two logs on username."""
    return _join(spark, base, "left")


def log_join_right(spark: SparkSession, base: str) -> DataFrame:
    """Right outer join of the two logs on username."""
    return _join(spark, base, "right")


def log_join_full(spark: SparkSession, base: str) -> DataFrame:
    """Full outer join of the two logs on username."""
    return _join(spark, base, "full")


def log_join_left_first10(spark: SparkSession, base: str) -> DataFrame:
    """Any ten rows of the left outer join. The limit reaches the left input,
    so only a few left rows are joined and no hot key needs splitting."""
    return limit_rows(_join(spark, base, "left", split_hot=False), 10)


def log_cogroup(spark: SparkSession, base: str) -> DataFrame:
    """One row per username with a bag of rows from each log."""
    return rel.cogroup(search_log(spark, base), search_log2(spark, base), "username")


def user_query_bag_parts(spark: SparkSession, base: str, part_size: int = 1000) -> DataFrame:
    """The bags of :func:`user_query_bags` in parts of at most ``part_size`` pairs,
    numbered from 1 for each user."""
    bags = rel.group_bag(user_query_pairs(spark, base), "username", "bag", fields=["username", "query"],
                         order=["query", "username"], chunk_size=part_size)
    return bags.select("username", (F.col("chunk") + 1).alias("part"), "bag")


def log_cogroup_parts(spark: SparkSession, base: str, part_size: int = 1000) -> DataFrame:
    """The bags of :func:`log_cogroup` in parts of at most ``part_size`` rows of
    each log."""
    logs = {"left": (search_log(spark, base), "username"), "right": (search_log2(spark, base), "username")}
    return rel.cogroup_parts(logs, "username", part_size)


def log_sorted_by_user_desc_time(spark: SparkSession, base: str) -> DataFrame:
    """Rows with a query, by username descending, then time and query."""
    order = [F.col("username").desc_nulls_last(), F.col("time").asc_nulls_first(),
             F.col("query").asc_nulls_first()]
    return with_position(clean_queries(spark, base), order).select("pos", "username", "time", "query")


def log_user_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Per user: rows in each log and the size of their join."""
    n1 = search_log(spark, base).where(F.col("username").isNotNull()).groupBy("username").agg(
        F.count(F.lit(1)).alias("n1"))
    n2 = search_log2(spark, base).where(F.col("username").isNotNull()).groupBy("username").agg(
        F.count(F.lit(1)).alias("n2"))
    both = n1.join(n2, "username", "full").fillna(0, ["n1", "n2"])
    return both.select("username", "n1", "n2", (F.col("n1") * F.col("n2")).alias("pairs"))


def distinct_queries_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-NULL queries per non-NULL user."""
    log = search_log(spark, base).where(F.col("username").isNotNull())
    return log.groupBy("username").agg(F.count_distinct("query").alias("distinct_queries"))


def user_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per user: rows, rows without a query, distinct queries and the first
    and last usable search time."""
    log = search_log(spark, base).where(F.col("username").isNotNull()).withColumn("__t", parse_log_time("time"))
    return log.groupBy("username").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("query").isNull(), F.lit(1))).alias("empty_searches"),
        F.count_distinct("query").alias("distinct_queries"),
        F.min("__t").alias("first_seen"), F.max("__t").alias("last_seen"))


def query_term_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each query term and the distinct users using it."""
    return term_counts(search_log(spark, base), "query", "username", "term")


def top_queries_per_hour(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The five most frequent exact queries of each hour of the day."""
    log = clean_queries(spark, base).withColumn("hour", log_hour("time")).where(F.col("hour").isNotNull())
    counts = log.groupBy("hour", "query").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(counts, ["hour"], [F.col("n").desc(), F.col("query").asc()], k)
    return top.select(F.col("hour").cast("int"), F.col("rank").cast("int"), "query", "n")


def validated_log(log: DataFrame) -> DataFrame:
    """Add ``reason``: 'username' for a user id that is not sixteen upper-case
    hex digits, else 'time' for an unusable time, else NULL."""
    bad_user = F.coalesce(~F.col("username").rlike(USERNAME_TEXT), F.lit(True))
    bad_time = parse_log_time("time").isNull()
    return log.withColumn("reason", F.when(bad_user, F.lit("username")).when(bad_time, F.lit("time")))


def log_field_validation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Check every row of the log. One pass writes good rows to
    ``<out>/rows/part=validated`` and bad ones with their reason to
    ``part=quarantine``; ``<out>/report`` then holds the number of good and of bad
    rows. Returns the quarantine."""
    out = out or fresh_dir(spark, "log_field_validation")
    part = F.when(F.col("reason").isNull(), "validated").otherwise("quarantine").alias("part")
    checked = validated_log(search_log(spark, base)).select("*", part)
    checked.write.partitionBy("part").parquet(f"{out}/rows")
    stored = spark.read.schema(checked.schema).parquet(f"{out}/rows")
    stored.agg(F.count_if(F.col("reason").isNull()).alias("good"), F.count("reason").alias("bad")).write.parquet(f"{out}/report")
    return stored.where("part = 'quarantine'").drop("part")


def phrase_popularity(spark: SparkSession, base: str) -> DataFrame:
    """One- and two-word phrases unusually popular at some hour of the day."""
    log = (search_log(spark, base).where(F.col("username").isNotNull() & F.col("query").isNotNull())
           .withColumn("hour", log_hour("time")).where(F.col("hour").isNotNull()))
    return popular_phrases(log, "username", "hour", "query")


def approx_distinct_users_per_query(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct users per exact query (HLL sketch, lg_k 14)."""
    log = search_log(spark, base).where(F.col("username").isNotNull() & F.col("query").isNotNull())
    return approx_distinct_by(log, ["query"], "username", lg_k=14, est_col="est_users")


def approx_distinct_users_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct users and exact rows per calendar hour."""
    log = (search_log(spark, base).where(F.col("username").isNotNull())
           .withColumn("hour_start", truncate_to_hour(parse_log_time("time")))
           .where(F.col("hour_start").isNotNull()))
    return approx_distinct_by(log, ["hour_start"], "username", lg_k=16, est_col="est_users",
                              rows=F.count(F.lit(1)))


def approx_user_search_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of searches per user; p = 1.0 is the exact maximum."""
    per_user = (search_log(spark, base).where(F.col("username").isNotNull())
                .groupBy("username").agg(F.count(F.lit(1)).alias("n")))
    return approx_quantiles(per_user, "n", [0.5, 0.9, 0.99, 0.999, 1.0], accuracy=10_000)


def user_sessions(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Per user, search sessions: runs of usable search times in which each
    search follows the previous one by at most ``gap_minutes``; with the
    session's first and last time and its number of searches. Works on whole
    histories without gathering any user in one task."""
    log = (search_log(spark, base).where(F.col("username").isNotNull())
           .select("username", parse_log_time("time").alias("ts")).where(F.col("ts").isNotNull()))
    return sessions(log, "username", "ts", gap_minutes * 60)


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

CLEAN_QUERIES_SQL = "SELECT username, time, query FROM search_log WHERE query IS NOT NULL"

USER_QUERY_PAIRS_SQL = "SELECT username, query FROM search_log WHERE query IS NOT NULL"

USER_QUERY_BAGS_SQL = """
SELECT username, list({'username': username, 'query': query} ORDER BY query, username) AS bag
FROM search_log WHERE query IS NOT NULL GROUP BY username
"""

FLATTEN_USER_BAGS_SQL = """
SELECT username AS group_username, username, query FROM search_log WHERE query IS NOT NULL
"""

SEARCHES_PER_USER_SQL = """
SELECT username, count(username) AS n FROM search_log WHERE query IS NOT NULL GROUP BY username
"""

QUERY_FREQUENCY_SQL = "SELECT query, count(*) AS n FROM search_log WHERE query IS NOT NULL GROUP BY query"

QUERY_FREQUENCY_RANKED_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, query ASC) AS pos, query, n
FROM (SELECT query, count(*) AS n FROM search_log WHERE query IS NOT NULL GROUP BY query)
"""

DISTINCT_LOG_ROWS_SQL = "SELECT DISTINCT username, time, query FROM search_log"

_JOIN_SQL = """
SELECT l.username AS l_username, l.time AS l_time, l.query AS l_query,
       r.username AS r_username, r.time AS r_time, r.keyword AS r_keyword
FROM search_log l {how} JOIN search_log2 r ON l.username = r.username
"""
LOG_JOIN_INNER_SQL = _JOIN_SQL.format(how="INNER")
LOG_JOIN_LEFT_SQL = _JOIN_SQL.format(how="LEFT")
LOG_JOIN_RIGHT_SQL = _JOIN_SQL.format(how="RIGHT")
LOG_JOIN_FULL_SQL = _JOIN_SQL.format(how="FULL")

LOG_COGROUP_SQL = """
WITH l AS (
  SELECT username AS k, username IS NULL AS null_key,
         list({'username': username, 'time': time, 'query': query}
              ORDER BY username NULLS FIRST, time NULLS FIRST, query NULLS FIRST) AS bag
  FROM search_log GROUP BY 1, 2),
r AS (
  SELECT username AS k, username IS NULL AS null_key,
         list({'username': username, 'time': time, 'keyword': keyword}
              ORDER BY username NULLS FIRST, time NULLS FIRST, keyword NULLS FIRST) AS bag
  FROM search_log2 GROUP BY 1, 2)
SELECT coalesce(l.k, r.k) AS username,
       coalesce(l.bag, CAST([] AS STRUCT(username VARCHAR, time VARCHAR, query VARCHAR)[])) AS "left",
       coalesce(r.bag, CAST([] AS STRUCT(username VARCHAR, time VARCHAR, keyword VARCHAR)[])) AS "right"
FROM l FULL JOIN r ON l.k = r.k
"""

USER_QUERY_BAG_PARTS_SQL = """
SELECT username, (pos - 1) // 1000 + 1 AS part, list({'username': username, 'query': query} ORDER BY pos) AS bag
FROM (SELECT username, query, row_number() OVER (PARTITION BY username ORDER BY query) AS pos
      FROM search_log WHERE query IS NOT NULL)
GROUP BY username, part
"""

LOG_COGROUP_PARTS_SQL = """
WITH l AS (
  SELECT username, (pos - 1) // 1000 + 1 AS part, list({'username': username, 'time': time, 'query': query} ORDER BY pos) AS bag
  FROM (SELECT *, row_number() OVER (PARTITION BY username ORDER BY time NULLS FIRST, query NULLS FIRST) AS pos
        FROM search_log) GROUP BY username, part),
r AS (
  SELECT username, (pos - 1) // 1000 + 1 AS part, list({'username': username, 'time': time, 'keyword': keyword} ORDER BY pos) AS bag
  FROM (SELECT *, row_number() OVER (PARTITION BY username ORDER BY time NULLS FIRST, keyword NULLS FIRST) AS pos
        FROM search_log2) GROUP BY username, part)
SELECT username, part, coalesce(l.bag, CAST([] AS STRUCT(username VARCHAR, time VARCHAR, query VARCHAR)[])) AS "left",
       coalesce(r.bag, CAST([] AS STRUCT(username VARCHAR, time VARCHAR, keyword VARCHAR)[])) AS "right"
FROM l FULL JOIN r USING (username, part)
"""

LOG_SORTED_BY_USER_DESC_TIME_SQL = """
SELECT row_number() OVER (ORDER BY username DESC NULLS LAST, time ASC NULLS FIRST, query ASC NULLS FIRST) AS pos,
       username, time, query
FROM search_log WHERE query IS NOT NULL
"""

LOG_USER_OVERLAP_SQL = """
WITH a AS (SELECT username, count(*) AS n1 FROM search_log WHERE username IS NOT NULL GROUP BY username),
     b AS (SELECT username, count(*) AS n2 FROM search_log2 WHERE username IS NOT NULL GROUP BY username)
SELECT coalesce(a.username, b.username) AS username, coalesce(n1, 0) AS n1, coalesce(n2, 0) AS n2,
       coalesce(n1, 0) * coalesce(n2, 0) AS pairs
FROM a FULL JOIN b ON a.username = b.username
"""

DISTINCT_QUERIES_PER_USER_SQL = """
SELECT username, count(DISTINCT query) AS distinct_queries
FROM search_log WHERE username IS NOT NULL GROUP BY username
"""

# A usable log time: twelve digits naming a real date-time, year 2000 + yy.
_LOG_TIME_SQL = """
CASE WHEN regexp_full_match({c}, '[0-9]{{12}}')
     THEN try_strptime('20' || {c}, '%Y%m%d%H%M%S') END
"""


def _log_time_sql(column: str) -> str:
    return _LOG_TIME_SQL.format(c=column).strip()


USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT username, count(*) AS n, count(*) FILTER (WHERE query IS NULL) AS empty_searches,
       count(DISTINCT query) AS distinct_queries,
       min({_log_time_sql('time')}) AS first_seen, max({_log_time_sql('time')}) AS last_seen
FROM search_log WHERE username IS NOT NULL GROUP BY username
"""

QUERY_TERM_COUNTS_SQL = r"""
WITH t AS (SELECT username, unnest(regexp_extract_all(query, '[^ \t\n\r\f]+')) AS term
           FROM search_log WHERE query IS NOT NULL)
SELECT term, count(*) AS n, count(DISTINCT username) AS users FROM t GROUP BY term
"""

TOP_QUERIES_PER_HOUR_SQL = f"""
WITH c AS (
  SELECT CAST(hour({_log_time_sql('time')}) AS INTEGER) AS hour, query, count(*) AS n
  FROM search_log WHERE query IS NOT NULL AND {_log_time_sql('time')} IS NOT NULL GROUP BY 1, 2),
r AS (SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY n DESC, query ASC) AS INTEGER) AS rank,
             query, n FROM c)
SELECT hour, rank, query, n FROM r WHERE rank <= 5
"""

LOG_FIELD_VALIDATION_SQL = f"""
SELECT username, time, query,
       CASE WHEN username IS NULL OR NOT regexp_full_match(username, '[0-9A-F]{{16}}') THEN 'username'
            ELSE 'time' END AS reason
FROM search_log
WHERE username IS NULL OR NOT regexp_full_match(username, '[0-9A-F]{{16}}')
   OR {_log_time_sql('time')} IS NULL
"""

PHRASE_POPULARITY_SQL = rf"""
WITH rows AS (
  SELECT username, CAST(hour({_log_time_sql('time')}) AS INTEGER) AS hour,
         regexp_extract_all(lower(query), '[^ \t\n\r\f]+') AS t
  FROM search_log
  WHERE username IS NOT NULL AND query IS NOT NULL AND {_log_time_sql('time')} IS NOT NULL),
phrases AS (
  SELECT username, hour, unnest(t) AS ngram FROM rows
  UNION ALL
  SELECT username, hour, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS ngram
  FROM rows WHERE len(t) > 1),
counts AS (SELECT hour, ngram, count(DISTINCT username) AS n FROM phrases GROUP BY hour, ngram),
stats AS (SELECT hour, ngram, n, avg(n) OVER (PARTITION BY ngram) AS mean,
                 stddev_pop(n) OVER (PARTITION BY ngram) AS sd FROM counts)
SELECT hour, ngram, round((n - mean) / sd, 6) AS score, n, round(mean, 6) AS mean
FROM stats WHERE sd > 0
"""


def delimited_log_round_trip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the log as tab-separated text into a new folder and load it back
    with the fields username, time, query. A field holding a tab or a line
    break cannot be written as one field and fails the job."""
    log = search_log(spark, base)
    names = ["username", "time", "query"]
    out = out or fresh_dir(spark, "delimited_log_round_trip")
    write_delimited(log.select(*names), out)
    return read_delimited(spark, out, names)


DELIMITED_LOG_ROUND_TRIP_SQL = """
SELECT nullif(username, '') AS username, nullif(time, '') AS time, nullif(query, '') AS query FROM search_log
"""

USER_SESSIONS_SQL = f"""
WITH t AS (SELECT username, {_log_time_sql('time')} AS ts FROM search_log
           WHERE username IS NOT NULL AND {_log_time_sql('time')} IS NOT NULL),
f AS (SELECT username, ts,
             CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS new
      FROM t WINDOW w AS (PARTITION BY username ORDER BY ts)),
s AS (SELECT username, ts, sum(new) OVER (PARTITION BY username ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT username, min(ts) AS session_start, max(ts) AS session_end, count(*) AS searches
FROM s GROUP BY username, sid
"""
