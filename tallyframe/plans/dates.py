"""Date jobs over ``date_inputs (request_id, start_text, end_text, epoch_s,
epoch_ms, at)``: formatting instants and epochs, parsing date text with a
quarantine of invalid text, and signed day spans. All in UTC."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.times import day_span, epoch_to_instant, format_instant, parse_date_text as parse_text
from tallyframe.operators.dates import stamp_run_time
from tallyframe.session import fresh_dir
from tallyframe.sources.tables import load_table


def date_inputs(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "date_inputs")


def format_times(spark: SparkSession, base: str) -> DataFrame:
    """``at`` as date-time, minute and date text."""
    d = date_inputs(spark, base)
    return d.select("request_id", format_instant("at", "datetime").alias("datetime"),
                    format_instant("at", "minute").alias("minute"), format_instant("at", "date").alias("day"))


def format_epochs(spark: SparkSession, base: str) -> DataFrame:
    """Epoch seconds as date-time and date text, epoch milliseconds as
    date-time text (fractions dropped toward the earlier second)."""
    d = date_inputs(spark, base)
    s = epoch_to_instant("epoch_s", "s")
    ms = epoch_to_instant("epoch_ms", "ms")
    return d.select("request_id", format_instant(s, "datetime").alias("s_datetime"),
                    format_instant(s, "date").alias("s_date"), format_instant(ms, "datetime").alias("ms_datetime"))


def parsed_dates(d: DataFrame) -> DataFrame:
    return d.select("request_id", "start_text", "end_text",
                    parse_text("start_text").alias("start_ts"), parse_text("end_text").alias("end_ts"))


def date_quarantine(parsed: DataFrame) -> DataFrame:
    """``request_id, column, text`` of every non-NULL text that is not a date."""
    bad = F.array(
        F.when(F.col("start_text").isNotNull() & F.col("start_ts").isNull(),
               F.struct(F.lit("start_text").alias("column"), F.col("start_text").alias("text"))),
        F.when(F.col("end_text").isNotNull() & F.col("end_ts").isNull(),
               F.struct(F.lit("end_text").alias("column"), F.col("end_text").alias("text"))))
    return parsed.select("request_id", F.inline(F.filter(bad, lambda x: x.isNotNull())))


def parse_date_text(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Date text as midnight UTC timestamps; invalid text gives NULL and is
    written to the ``quarantine`` folder (a new folder under the shared folder
    by default)."""
    parsed = parsed_dates(date_inputs(spark, base))
    date_quarantine(parsed).write.mode("errorifexists").parquet(quarantine or fresh_dir(spark, "date_quarantine"))
    return parsed.select("request_id", "start_ts", "end_ts")


def day_spans(spark: SparkSession, base: str) -> DataFrame:
    """Signed calendar days from ``start_text`` to ``end_text``."""
    d = date_inputs(spark, base)
    return d.select("request_id", day_span("start_text", "end_text").alias("days"))


def stamped(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """``df`` with the run's time (now, or ``at``) as ``datetime``, ``minute``,
    ``day`` and ``time`` text in UTC, the same in every row."""
    at = at or datetime.now(timezone.utc)
    for style, name in {"datetime": "datetime", "minute": "minute", "date": "day", "time": "time"}.items():
        df = stamp_run_time(df, style, at, name)
    return df


FORMAT_TIMES_SQL = """
SELECT request_id, strftime(timezone('UTC', "at"), '%Y-%m-%d %H:%M:%S') AS datetime,
       strftime(timezone('UTC', "at"), '%Y-%m-%d-%H:%M') AS minute, strftime(timezone('UTC', "at"), '%Y-%m-%d') AS day
FROM date_inputs
"""

FORMAT_EPOCHS_SQL = """
SELECT request_id,
       strftime(make_timestamp(epoch_s * 1000000), '%Y-%m-%d %H:%M:%S') AS s_datetime,
       strftime(make_timestamp(epoch_s * 1000000), '%Y-%m-%d') AS s_date,
       strftime(make_timestamp(CAST(floor(epoch_ms / 1000) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS ms_datetime
FROM date_inputs
"""

_DATE_SQL = """
CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
     THEN try_strptime({c}, '%Y-%m-%d') END
"""

PARSE_DATE_TEXT_SQL = f"""
SELECT request_id, CAST({_DATE_SQL.format(c='start_text')} AS TIMESTAMPTZ) AS start_ts,
       CAST({_DATE_SQL.format(c='end_text')} AS TIMESTAMPTZ) AS end_ts
FROM date_inputs
"""

DAY_SPANS_SQL = f"""
SELECT request_id, CAST(datediff('day', CAST({_DATE_SQL.format(c='start_text')} AS DATE),
                                 CAST({_DATE_SQL.format(c='end_text')} AS DATE)) AS INTEGER) AS days
FROM date_inputs
"""
