"""Jobs over pipe-delimited records ``ledger_lines (path, line_no, line)``,
each line ``record_id|status|score|note…``: sorting by the score, export into
ten modulo buckets, and bucket counts."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.fields import int_field, mod_bucket
from tallyframe.operators.ranking import number_sorted, number_within_groups, sorted_materialised
from tallyframe.plans.jobs import new_run
from tallyframe.session import fresh_dir
from tallyframe.sources.tables import job_lines, load_table


def scored_lines(spark: SparkSession, base: str | None, files: str | None = None) -> DataFrame:
    """Each line with ``score``, its third field; a missing or non-integer
    third field fails the job."""
    lines = job_lines(spark, base, "ledger_lines", files)
    return lines.withColumn("score", int_field(F.col("line"), "|", 2, what="score"))


def ledger_sort_job(spark: SparkSession, base: str | None, out: str | None = None, base_out: str | None = None,
                    at: datetime | None = None, files: str | None = None) -> DataFrame:
    """Every line unchanged, in ascending order of its score (ties by line),
    written as text in that order; returns the lines with their place."""
    staged = sorted_materialised(scored_lines(spark, base, files), [F.col("score"), F.col("line")])
    out = out or new_run(spark, "ledger_sort_job", at, base_out)
    staged.select("line").write.mode("errorifexists").text(out)
    return number_sorted(staged).select("pos", "line", "score")


def ledger_bucket_export_job(spark: SparkSession, base: str | None, out: str | None = None, base_out: str | None = None,
                             at: datetime | None = None, files: str | None = None, n: int = 10) -> DataFrame:
    """Every line written unchanged into the folder ``bucket=<score mod 10>``,
    sorted by score then line within it; returns lines with their place in
    their bucket."""
    lines = scored_lines(spark, base, files).withColumn("bucket", mod_bucket("score", n))
    staged = sorted_materialised(lines, [F.col("bucket"), F.col("score"), F.col("line")])
    out = out or new_run(spark, "ledger_bucket_export_job", at, base_out)
    staged.select("bucket", "line").write.mode("errorifexists").partitionBy("bucket").text(out)
    numbered = number_within_groups(number_sorted(staged), ["bucket"])
    return numbered.select("bucket", "pos", "line", "score")


def ledger_table_job(spark: SparkSession, base: str, out: str | None = None, rows_per_file: int = 1_000_000) -> DataFrame:
    """All lines as a typed table that filters on ``record_id`` or on ``score`` read
    a small part of. Record ids are cut into strips, and each strip by score into as
    many files, so a file holds a narrow range of both and Parquet's statistics rule
    most files out for either. A line without an integer third field fails the job."""
    parts = F.split("line", r"\|", 4)
    typed = load_table(spark, base, "ledger_lines").select(
        "path", "line_no", F.get(parts, 0).alias("record_id"), F.get(parts, 1).alias("status"),
        int_field(F.col("line"), "|", 2, what="score").alias("score"), F.get(parts, 3).alias("note"))
    strips = max(4, math.ceil(math.sqrt(typed.count() / rows_per_file)))
    out = out or fresh_dir(spark, "ledger_table_job")
    (typed.repartitionByRange(strips, "record_id").withColumn("strip", F.spark_partition_id())
     .repartitionByRange(strips * strips, "strip", "score", "record_id").sortWithinPartitions("score", "record_id").drop("strip")
     .write.parquet(out))
    return spark.read.schema(typed.schema).parquet(out)


def ledger_bucket_counts(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Per bucket: lines, distinct lines and the score range."""
    lines = scored_lines(spark, base).withColumn("bucket", mod_bucket("score", n))
    return lines.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("line").alias("distinct_lines"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"))


_SCORED_SQL = """
SELECT line, CAST(trim(split_part(line, '|', 3), ' ') AS INTEGER) AS score FROM ledger_lines
"""

LEDGER_SORT_JOB_SQL = f"""
WITH s AS ({_SCORED_SQL})
SELECT row_number() OVER (ORDER BY score, line) AS pos, line, score FROM s
"""

LEDGER_BUCKET_EXPORT_JOB_SQL = f"""
WITH s AS (SELECT line, score, CAST(((score % 10) + 10) % 10 AS INTEGER) AS bucket FROM ({_SCORED_SQL}))
SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY score, line) AS pos, line, score FROM s
"""

LEDGER_BUCKET_COUNTS_SQL = f"""
WITH s AS (SELECT line, score, CAST(((score % 10) + 10) % 10 AS INTEGER) AS bucket FROM ({_SCORED_SQL}))
SELECT bucket, count(*) AS lines, count(DISTINCT line) AS distinct_lines,
       min(score) AS min_score, max(score) AS max_score
FROM s GROUP BY bucket
"""

LEDGER_TABLE_JOB_SQL = r"""
SELECT path, line_no, split_part(line, '|', 1) AS record_id, split_part(line, '|', 2) AS status,
       CAST(trim(split_part(line, '|', 3)) AS INTEGER) AS score,
       CASE WHEN len(line) - len(replace(line, '|', '')) >= 3
            THEN regexp_extract(line, '^[^|]*\|[^|]*\|[^|]*\|(.*)$', 1, 's') END AS note
FROM ledger_lines
"""
