"""Import of raw tab-separated search logs into a typed table stored by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.times import parse_log_time, utc_date
from tallyframe.sources.text import split_fields

NAMES = ["username", "time", "query"]
SEARCHES = "username string, searched_at timestamp, query string, day date"
REJECTS = "username string, time string, query string"


def _append(rows: DataFrame, path: str, by: list[str]) -> None:
    """Append the rows of files that ``path`` doesn't have yet, each once."""
    (rows.writeStream.format("parquet").partitionBy(*by).option("checkpointLocation", f"{path}-progress")
     .trigger(availableNow=True).start(path).awaitTermination())


def import_search_log(spark: SparkSession, files: str, table_dir: str) -> DataFrame:
    """Import all text files of the folder ``files`` (lines of username, time,
    query) and return the stored searches, ``username, searched_at, query, day``,
    which lie in one folder per UTC day. Empty fields are NULL.

    Rows without a usable time go to the rejects (:func:`rejected_searches`), and
    a line with more than three fields fails the import. Progress is kept beside
    the tables: files already imported are passed over, new ones are added."""
    line, extra = F.col("value"), F.raise_error(F.concat(F.lit("more than three fields: "), "value"))
    whole = F.when(F.size(F.split(line, "\t", -1)) > len(NAMES), extra).otherwise(line)
    rows = spark.readStream.text(files).select(*split_fields(whole, NAMES)).withColumn(
        "searched_at", parse_log_time("time"))
    _append(rows.where("searched_at IS NOT NULL").select("username", "searched_at", "query",
                                                         utc_date("searched_at").alias("day")),
            f"{table_dir}/searches", ["day"])
    _append(rows.where("searched_at IS NULL").select(*NAMES), f"{table_dir}/rejects", [])
    return spark.read.schema(SEARCHES).parquet(f"{table_dir}/searches")


def rejected_searches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Imported rows without a usable time, as they came."""
    return spark.read.schema(REJECTS).parquet(f"{table_dir}/rejects")
