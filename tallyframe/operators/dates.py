"""Date columns: formatting instants and epochs, parsing date text, day spans
and run-time stamps, all in UTC."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.times import day_span, epoch_to_instant, format_instant, parse_date_text


def format_times(df: DataFrame, col: str, style: str = "datetime", out: str | None = None) -> DataFrame:
    """Add ``col`` formatted with a style: ``datetime`` (yyyy-MM-dd HH:mm:ss),
    ``minute`` (yyyy-MM-dd-HH:mm), ``date`` (yyyy-MM-dd) or ``time`` (HH:mm:ss)."""
    return df.withColumn(out or f"{col}_{style}", format_instant(col, style))


def format_epochs(df: DataFrame, col: str, unit: str = "s", style: str = "datetime",
                  out: str | None = None) -> DataFrame:
    """Add epoch seconds (``unit='s'``) or milliseconds (``'ms'``) as text."""
    return df.withColumn(out or f"{col}_{style}", format_instant(epoch_to_instant(col, unit), style))


def parse_dates(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Add ``yyyy-M-d`` text as midnight UTC; NULL for invalid text."""
    return df.withColumn(out or f"{col}_ts", parse_date_text(col))


def day_spans(df: DataFrame, start: str, end: str, out: str = "days") -> DataFrame:
    """Add the signed calendar days from ``start`` to ``end`` date text."""
    return df.withColumn(out, day_span(start, end))


def stamp_run_time(df: DataFrame, style: str = "datetime", at: datetime | None = None,
                   out: str = "run_time") -> DataFrame:
    """Add the run's time (now, or ``at``) formatted with a style."""
    instant = F.lit(at.astimezone(timezone.utc)) if at else F.current_timestamp()
    return df.withColumn(out, format_instant(instant, style))
