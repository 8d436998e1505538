"""Jobs over word-count output lines ``word_scores (path, line_no, line)``,
each line ``word<TAB>count``: top counts, top lines and merged totals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.fields import field, int_field
from tallyframe.operators.ranking import top_k, top_k_distinct_scores
from tallyframe.plans.jobs import new_run
from tallyframe.sources.sinks import write_delimited
from tallyframe.sources.tables import job_lines


def scored_words(spark: SparkSession, base: str | None, files: str | None = None) -> DataFrame:
    """``word`` and ``count`` of every line; a count that is not a 32-bit
    integer fails the job."""
    lines = job_lines(spark, base, "word_scores", files)
    line = F.col("line")
    return lines.select(field(line, "\t", 0).alias("word"), int_field(line, "\t", 1, what="count").alias("count"))


def top_two_counts_job(spark: SparkSession, base: str | None, out: str | None = None, base_out: str | None = None,
                       at: datetime | None = None, files: str | None = None, k: int = 2) -> DataFrame:
    """The two greatest distinct counts, each with its greatest word, written
    as ``word<TAB>count`` lines in rank order into a new run folder."""
    best = top_k_distinct_scores(scored_words(spark, base, files), "word", "count", k).select(
        F.col("rank").cast("int"), "word", "count")
    out = out or new_run(spark, "top_two_counts_job", at, base_out)
    write_delimited(best.orderBy("rank").coalesce(1).select("word", "count"), out)
    return best


def top_k_words(spark: SparkSession, base: str, k: int = 2) -> DataFrame:
    """The k lines with the highest counts, ties by word descending."""
    ranked = top_k(scored_words(spark, base), [F.col("count").desc(), F.col("word").desc()], k)
    return ranked.select(F.col("rank").cast("int"), "word", "count")


def word_scores_merge(spark: SparkSession, base: str) -> DataFrame:
    """One total (64-bit) and line count per word over all lines."""
    return scored_words(spark, base).groupBy("word").agg(
        F.sum(F.col("count").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("lines"))


_PARSED_SQL = """
SELECT split_part(line, chr(9), 1) AS word, CAST(trim(split_part(line, chr(9), 2)) AS INTEGER) AS count
FROM word_scores
"""

TOP_TWO_COUNTS_JOB_SQL = f"""
WITH p AS ({_PARSED_SQL}), b AS (SELECT count, max(word) AS word FROM p GROUP BY count)
SELECT CAST(row_number() OVER (ORDER BY count DESC) AS INTEGER) AS rank, word, count
FROM b ORDER BY count DESC LIMIT 2
"""

TOP_K_WORDS_SQL = f"""
WITH p AS ({_PARSED_SQL})
SELECT CAST(row_number() OVER (ORDER BY count DESC, word DESC) AS INTEGER) AS rank, word, count
FROM p ORDER BY count DESC, word DESC LIMIT 2
"""

WORD_SCORES_MERGE_SQL = f"""
WITH p AS ({_PARSED_SQL})
SELECT word, sum(CAST(count AS BIGINT)) AS total, count(*) AS lines FROM p GROUP BY word
"""
