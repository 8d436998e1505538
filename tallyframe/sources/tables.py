"""Loading the tables a job works on, from Parquet or from text files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyframe.sources.text import numbered_lines, read_delimited, read_lines

_CELLS = "row_key string, family string, qualifier string, ts bigint, seq bigint, value string"
#: Fields of the tables whose text files are tab-separated.
TEXT_FIELDS = {
    "search_log": "username string, time string, query string",
    "search_log2": "username string, time string, keyword string",
    "cell_versions": _CELLS,
    "cell_updates": _CELLS,
    "date_inputs": "request_id bigint, start_text string, end_text string, epoch_s bigint, epoch_ms bigint, at timestamp",
}
#: Tables that hold the lines of text files as they are.
LINE_TABLES = ("corpus_lines", "keyword_feed", "word_scores", "ledger_lines")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str | Mapping[str, str], name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``. Instead of a folder, ``base_dir`` can
    map names of tables to their text files, plain or compressed."""
    if not isinstance(base_dir, Mapping):
        return spark.read.parquet(table_path(base_dir, name))
    if name not in base_dir:
        raise ValueError(f"the job also reads the table {name}: name its text files")
    if name in LINE_TABLES:
        return numbered_lines(spark, base_dir[name])
    rows = read_delimited(spark, base_dir[name], TEXT_FIELDS[name])
    # a cell can hold an empty value, but has no NULL
    return rows.fillna("", ["value"]) if TEXT_FIELDS[name] == _CELLS else rows


def job_lines(spark: SparkSession, base: str | Mapping[str, str] | None, name: str, files: str | None = None) -> DataFrame:
    """The ``line`` column a job works on: of the text files in ``files`` if
    given, else of the table ``name`` in ``base``."""
    return read_lines(spark, files) if files else load_table(spark, base, name).select("line")
