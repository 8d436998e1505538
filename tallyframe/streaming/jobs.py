"""Streaming forms of the counting, deduplication, record and cell jobs.

Counting jobs add each micro-batch's counts to :class:`RunningCounts`, so late
rows revise their window or key whenever they arrive. :func:`current_counts`
reads the counts between batches. Deduplication keeps the seen rows in Spark's state store and appends
each new row once through the exactly-once file sink. Cell writes are stored by
batch and merged when read, and at intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, MapType, StringType, StructField, StructType, TimestampType

from tallyframe.functions.json import fields_as_text, with_fields
from tallyframe.functions.times import log_hour, parse_log_time, truncate_to_hour
from tallyframe.operators import cells as cl
from tallyframe.operators import text as tx
from tallyframe.operators.ranking import top_k_per_group
from tallyframe.operators.records import keyword_counts
from tallyframe.operators.sessions import joined_sessions, session_parts
from tallyframe.plans import feed
from tallyframe.plans.cells import CELLS_COLUMN_COUNTS_SQL, CELLS_PUT_JOB_SQL
from tallyframe.plans.corpus import WORD_COUNT_JOB_SQL
from tallyframe.plans.feed import KEYWORD_MOOD_JOB_SQL
from tallyframe.plans.search_log import DISTINCT_LOG_ROWS_SQL, TOP_QUERIES_PER_HOUR_SQL, USER_SESSIONS_SQL, _log_time_sql
from tallyframe.session import fresh_dir
from tallyframe.sources.tables import load_table
from tallyframe.streaming.sinks import FoldedLog, RunningCounts, RunningTable, run_available, stream_table
from tallyframe.tables import SnapshotTable


def _state(spark: SparkSession, state_dir: str | None, name: str) -> str:
    return (state_dir or fresh_dir(spark, name)).rstrip("/")


WORD = [StructField("word", StringType())]
USER = [StructField("username", StringType())]
LABEL = [StructField("label", StringType())]
HOUR = [StructField("hour", IntegerType()), StructField("query", StringType())]
WINDOW = [StructField("window_start", TimestampType()), StructField("query", StringType())]
SESSIONS = StructType([*USER, StructField("first_time", TimestampType()), StructField("last_time", TimestampType()),
                       StructField("n", LongType())])
CELLS = StructType([*(StructField(c, StringType()) for c in cl.CELL), StructField("ts", LongType()),
                    StructField("seq", LongType()), StructField("value", StringType())])


def current_counts(spark: SparkSession, state_dir: str, keys: list[StructField]) -> DataFrame:
    """The counts that a counting job has in ``state_dir`` after its last batch;
    ``keys`` is the job's ``WORD``, ``USER``, ``LABEL``, ``HOUR`` or ``WINDOW``."""
    return RunningCounts(spark, f"{state_dir.rstrip('/')}/counts", keys).read()


def _counting_job(spark: SparkSession, base: str, table: str, state: str, keys: list[StructField],
                  partial, max_files_per_trigger: int | None, publish=None) -> DataFrame:
    counts = RunningCounts(spark, f"{state}/counts", keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts.add(partial(batch), batch_id)
        if publish:
            publish(counts.read())

    run_available(stream_table(spark, base, table, max_files_per_trigger), handle, f"{state}/checkpoint")
    return counts.read()


def stream_word_count(spark: SparkSession, base: str, state_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Running token counts over arriving corpus lines."""
    state = _state(spark, state_dir, "stream_word_count")
    return _counting_job(spark, base, "corpus_lines", state, WORD,
                         lambda b: tx.word_count(b.select("line")), max_files_per_trigger)


def stream_searches_per_user(spark: SparkSession, base: str, state_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of searches with a query per non-NULL user."""
    state = _state(spark, state_dir, "stream_searches_per_user")

    def partial(b: DataFrame) -> DataFrame:
        rows = b.where(F.col("query").isNotNull() & F.col("username").isNotNull())
        return rows.groupBy("username").agg(F.count(F.lit(1)).alias("n"))

    return _counting_job(spark, base, "search_log", state, USER,
                         partial, max_files_per_trigger)


def stream_hourly_query_counts(spark: SparkSession, base: str, state_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Searches per query in hourly event-time windows; a late row adds to
    its window whenever it arrives."""
    state = _state(spark, state_dir, "stream_hourly_query_counts")

    def partial(b: DataFrame) -> DataFrame:
        rows = (b.where(F.col("query").isNotNull())
                .withColumn("window_start", truncate_to_hour(parse_log_time("time")))
                .where(F.col("window_start").isNotNull()))
        return rows.groupBy("window_start", "query").agg(F.count(F.lit(1)).alias("n"))

    return _counting_job(spark, base, "search_log", state, WINDOW, partial, max_files_per_trigger)


def stream_top_queries_per_hour(spark: SparkSession, base: str, state_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """The five most frequent exact queries of each hour of the day. After each
    batch the ranking is published as the next snapshot of ``<state>/top``, so
    late rows revise their hour."""
    state = _state(spark, state_dir, "stream_top_queries_per_hour")
    top = SnapshotTable(spark, f"{state}/top")

    def partial(b: DataFrame) -> DataFrame:
        rows = b.where("query IS NOT NULL").withColumn("hour", log_hour("time")).where("hour IS NOT NULL")
        return rows.groupBy("hour", "query").agg(F.count(F.lit(1)).alias("n"))

    def ranked(counts: DataFrame) -> DataFrame:
        first = top_k_per_group(counts, ["hour"], [F.col("n").desc(), F.col("query").asc()], 5)
        return first.select("hour", "rank", "query", "n")

    counts = _counting_job(spark, base, "search_log", state, HOUR, partial, max_files_per_trigger,
                           publish=lambda current: top.publish(ranked(current).coalesce(1)))
    return top.read() if top.exists() else ranked(counts)


_QUARANTINE = StructType([StructField("path", StringType()), StructField("line_no", LongType()),
                          StructField("line", StringType())])


def _parsed(batch: DataFrame) -> DataFrame:
    """The batch with ``fields`` (NULL for lines that are not JSON objects),
    parsed once and kept for the outputs derived from it."""
    return with_fields(batch.select("path", "line_no", "line"), "line", "fields").persist()


def _quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("fields").isNull()).select("path", "line_no", "line")


def _records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("fields").isNotNull()).withColumns(
        {"record": fields_as_text("fields"), "source": F.col("line")})


def stream_keyword_mood_counts(spark: SparkSession, base: str, state_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Running happy/sad counts of arriving feed lines; lines that are not
    JSON objects go to ``<state>/quarantine``."""
    state = _state(spark, state_dir, "stream_keyword_mood_counts")
    counts = RunningCounts(spark, f"{state}/counts", LABEL)
    quarantine = FoldedLog(spark, f"{state}/quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _parsed(batch)
        try:
            counts.add(keyword_counts(_records(parsed).select("record")), batch_id)
            quarantine.write(_quarantined(parsed), batch_id)
        finally:
            parsed.unpersist()

    run_available(stream_table(spark, base, "keyword_feed", max_files_per_trigger), handle,
                  f"{state}/checkpoint")
    return counts.read()


def stream_feed_records(spark: SparkSession, base: str, state_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving feed lines as record rows, each line at most once; lines that
    are not JSON objects go to ``<state>/quarantine``."""
    state = _state(spark, state_dir, "stream_feed_records")
    records = FoldedLog(spark, f"{state}/records")
    quarantine = FoldedLog(spark, f"{state}/quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _parsed(batch)
        try:
            records.write(feed.records_table(_records(parsed)), batch_id)
            quarantine.write(_quarantined(parsed), batch_id)
        finally:
            parsed.unpersist()

    run_available(stream_table(spark, base, "keyword_feed", max_files_per_trigger), handle,
                  f"{state}/checkpoint")
    schema = StructType([StructField("path", StringType()), StructField("line_no", LongType()),
                         StructField("record", MapType(StringType(), StringType())),
                         StructField("keyword", StringType())])
    return records.read(schema)


def stream_log_dedup(spark: SparkSession, base: str, state_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Each distinct log row appended once, at its first arrival. Seen rows
    live in the state store; the file sink's log makes appends exactly once."""
    state = _state(spark, state_dir, "stream_log_dedup")
    rows = stream_table(spark, base, "search_log", max_files_per_trigger).select("username", "time", "query")
    out = f"{state}/rows"
    query = (rows.dropDuplicates(["username", "time", "query"]).writeStream
             .format("parquet").option("path", out).option("checkpointLocation", f"{state}/checkpoint")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out)


def _cells(spark: SparkSession, state: str) -> RunningTable:
    return RunningTable(spark, f"{state}/cells", CELLS, cl.newest_versions)


def current_cells(spark: SparkSession, state_dir: str) -> DataFrame:
    """The cell table that :func:`stream_cells_upsert` has in ``state_dir`` after
    its last batch."""
    return _cells(spark, state_dir.rstrip("/")).read()


def stream_cells_upsert(spark: SparkSession, base: str, state_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Start from the newest versions of ``cell_versions`` and merge each
    arriving batch of ``cell_updates``. A batch stores only the cells that it
    writes; replaying it changes nothing."""
    state = _state(spark, state_dir, "stream_cells_upsert")
    table = _cells(spark, state)
    table.start(cl.newest_versions(load_table(spark, base, "cell_versions").select(*cl.COLUMNS)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.add(cl.newest_versions(batch.select(*cl.COLUMNS)), batch_id)

    run_available(stream_table(spark, base, "cell_updates", max_files_per_trigger), handle,
                  f"{state}/checkpoint")
    return table.read()


def _column_counts(spark: SparkSession, state: str) -> RunningTable:
    names = ["row_keys", "versions", "empty_values"]
    schema = StructType([*(StructField(c, StringType()) for c in ("family", "qualifier")),
                         *(StructField(c, LongType()) for c in names)])
    return RunningTable(spark, f"{state}/column-counts", schema, lambda rows: rows.groupBy("family", "qualifier").agg(
        *(F.sum(c).alias(c) for c in names)))


def current_column_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The counts that :func:`stream_cells_column_counts` has in ``state_dir`` after
    its last batch."""
    return _column_counts(spark, state_dir.rstrip("/")).read()


def stream_cells_column_counts(spark: SparkSession, base: str, state_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Per column of the cell table: rows having it, versions, and rows whose newest
    value is empty, kept current as writes arrive. A batch looks up the cells that it
    writes and stores by how much each count rises or falls; nothing is counted
    again. The change is stored before the cells and only once for each batch, so a
    replayed batch can't be compared with a table that holds it already."""
    state = _state(spark, state_dir, "stream_cells_column_counts")
    table, counts = _cells(spark, state), _column_counts(spark, state)
    stored = load_table(spark, base, "cell_versions").select(*cl.COLUMNS)
    table.start(cl.newest_versions(stored))
    counts.start(cl.column_counts(stored))

    def handle(batch: DataFrame, batch_id: int) -> None:
        writes = batch.select(*cl.COLUMNS)
        if not counts.has(batch_id):
            counts.add(cl.column_count_changes(table.read(), writes), batch_id)
        table.add(cl.newest_versions(writes), batch_id)

    run_available(stream_table(spark, base, "cell_updates", max_files_per_trigger), handle, f"{state}/checkpoint")
    return counts.read()


def _sessions(spark: SparkSession, state: str) -> RunningTable:
    return RunningTable(spark, f"{state}/sessions", SESSIONS, lambda parts: joined_sessions(parts, "username"))


def current_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    """The sessions that :func:`stream_user_sessions` has in ``state_dir`` after its
    last batch."""
    return _sessions(spark, state_dir.rstrip("/")).read()


def stream_user_sessions(spark: SparkSession, base: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's search sessions, split at gaps of more than 30 minutes. A batch
    stores the parts of sessions that its rows make up; parts are joined when read,
    so a late row extends a session or closes the gap between two."""
    state = _state(spark, state_dir, "stream_user_sessions")
    table = _sessions(spark, state)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.add(session_parts(batch.withColumn("ts", parse_log_time("time")), "username", "ts"), batch_id)

    run_available(stream_table(spark, base, "search_log", max_files_per_trigger), handle, f"{state}/checkpoint")
    return table.read()


# Reference SQL: once every row has arrived, each stream equals its batch job.
STREAM_WORD_COUNT_SQL = WORD_COUNT_JOB_SQL
STREAM_KEYWORD_MOOD_COUNTS_SQL = KEYWORD_MOOD_JOB_SQL
STREAM_TOP_QUERIES_PER_HOUR_SQL = TOP_QUERIES_PER_HOUR_SQL
STREAM_LOG_DEDUP_SQL = DISTINCT_LOG_ROWS_SQL
STREAM_CELLS_UPSERT_SQL = CELLS_PUT_JOB_SQL
STREAM_CELLS_COLUMN_COUNTS_SQL = CELLS_COLUMN_COUNTS_SQL.replace(
    "FROM cell_versions", "FROM (SELECT * FROM cell_versions UNION ALL SELECT * FROM cell_updates)")
STREAM_USER_SESSIONS_SQL = f"""
SELECT username, session_start AS first_time, session_end AS last_time, searches AS n FROM ({USER_SESSIONS_SQL})
"""
STREAM_SEARCHES_PER_USER_SQL = """
SELECT username, count(*) AS n FROM search_log
WHERE query IS NOT NULL AND username IS NOT NULL GROUP BY username
"""

STREAM_HOURLY_QUERY_COUNTS_SQL = f"""
SELECT date_trunc('hour', {_log_time_sql('time')}) AS window_start, query, count(*) AS n
FROM search_log WHERE query IS NOT NULL AND {_log_time_sql('time')} IS NOT NULL
GROUP BY 1, 2
"""
