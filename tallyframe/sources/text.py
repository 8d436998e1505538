"""Text sources: plain lines, positional delimited fields and JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyframe.functions.json import fields_as_text, with_fields


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder of text files: ``line``.
    Compressed files are read whole; plain files are split across tasks."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``path, line_no, line`` of text files. Large plain files are read in
    several parts; a part's first line number follows from the number of lines in
    the parts before it."""
    rows = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("__part"),
        F.monotonically_increasing_id().alias("__at"), F.col("value").alias("line"))
    parts = rows.groupBy("path", "__part").agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("path").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    begin = parts.select("path", "__part", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    return rows.join(begin, ["path", "__part"]).select(
        "path", (F.col("__before") + F.col("__at") - F.col("__first") + 1).alias("line_no"), "line")


def split_fields(line: Column, names: list[str], sep: str = "\t") -> list[Column]:
    """Positional fields of ``line`` split at every ``sep``: an empty or
    missing field is NULL and fields past ``names`` are dropped. No quoting
    and no trimming."""
    parts = F.split(line, _literal_pattern(sep), -1)
    return [F.nullif(F.get(parts, i), F.lit("")).alias(name) for i, name in enumerate(names)]


def _literal_pattern(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def delimited_lines(lines: DataFrame, names: list[str], sep: str = "\t",
                    line_col: str = "line") -> DataFrame:
    """Fields of an existing ``line`` column, as :func:`split_fields`."""
    return lines.select(*split_fields(F.col(line_col), names, sep))


def read_delimited(spark: SparkSession, path: str, names, sep: str = "\t") -> DataFrame:
    """Load delimited text with an explicit field list. ``names`` is a list of
    field names (all strings) or a schema (``StructType`` or DDL text), whose
    typed fields are converted with ``try_cast`` (NULL when not convertible)."""
    if isinstance(names, (list, tuple)):
        return delimited_lines(read_lines(spark, path), list(names), sep)
    schema = names if isinstance(names, StructType) else StructType.fromDDL(names)
    raw = delimited_lines(read_lines(spark, path), [f.name for f in schema.fields], sep)
    return raw.select(*[F.col(f.name) if isinstance(f.dataType, StringType)
                        else F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def json_records(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Parse lines into ``fields`` (map of top-level keys to text, NULL for JSON
    null) and ``record`` (the same with ''), beside the line itself as
    ``source``; lines that are not exactly one JSON object are dropped."""
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    parsed = with_fields(lines.select(*keep, F.col(line_col).alias("source")), "source", "fields")
    parsed = parsed.where(F.col("fields").isNotNull())
    return parsed.withColumn("record", fields_as_text("fields"))


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines files, plain or compressed, as one ``record`` map per object."""
    return json_records(read_lines(spark, path), keep=[]).select("record")
