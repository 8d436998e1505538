"""Text-corpus jobs over ``corpus_lines (path, line_no, line)``: token counts,
distinct tokens, per-file statistics, repeated lines and estimates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import text as tx
from tallyframe.operators.ranking import top_k
from tallyframe.plans.jobs import new_run
from tallyframe.session import fresh_dir
from tallyframe.sources.sinks import write_delimited
from tallyframe.sources.tables import job_lines, load_table
from tallyframe.sources.text import read_delimited


def corpus_lines(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "corpus_lines")


def word_count_then_top_k(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ten most common whitespace tokens, ties by token descending."""
    counts = tx.word_count(corpus_lines(spark, base).select("line"))
    ranked = top_k(counts, [F.col("n").desc(), F.col("word").desc()], k)
    return ranked.select(F.col("rank").cast("int"), "word", "n")


def word_count_files(lines: DataFrame, out: str) -> None:
    """Count tokens of ``lines`` and write ``word<TAB>n`` lines into ``out``."""
    write_delimited(tx.word_count(lines), out)


def word_count_job(spark: SparkSession, base: str | None, out: str | None = None, base_out: str | None = None,
                   at: datetime | None = None, files: str | None = None) -> DataFrame:
    """Count every token of the corpus and write the counts as tab-separated
    text into a new run folder; returns the counts read back from it."""
    out = out or new_run(spark, "word_count_job", at, base_out)
    word_count_files(job_lines(spark, base, "corpus_lines", files), out)
    back = read_delimited(spark, out, ["word", "n"])
    return back.select("word", F.col("n").cast("bigint"))


def distinct_tokens_job(spark: SparkSession, base: str | None, out: str | None = None, base_out: str | None = None,
                        at: datetime | None = None, files: str | None = None) -> DataFrame:
    """Distinct single-space tokens, the empty token included, written one per
    line into a new run folder; returns the tokens read back from it."""
    out = out or new_run(spark, "distinct_tokens_job", at, base_out)
    tokens = tx.distinct_tokens(job_lines(spark, base, "corpus_lines", files))
    tokens.write.mode("errorifexists").text(out)
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("token"))


def word_index_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Which files hold each word, how often, and how telling it is for the file:
    its count times the logarithm of all files per file with the word. The index
    is stored in a new folder in the order of words, so :func:`indexed_word`
    reads only a small part of it."""
    lines = corpus_lines(spark, base).select("path", "line")
    counts = fresh_dir(spark, "word_index_counts")
    tx.tokens(lines, keep=["path"]).groupBy("word", "path").agg(F.count("*").alias("n")).write.parquet(counts)
    found = spark.read.parquet(counts)
    index = tx.word_weights(found, lines.select("path").distinct().count())
    out = out or fresh_dir(spark, "word_index_job")
    index.repartitionByRange("word", "path").sortWithinPartitions("word", "path").write.parquet(out)
    return spark.read.parquet(out)


def indexed_word(index: DataFrame, word: str) -> DataFrame:
    """The files of one word, the most telling first. The stored ranges of words
    let Spark skip the other parts of the index."""
    return index.where(F.col("word") == word).orderBy(F.col("weight").desc(), "path")


def corpus_file_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per file: lines, blank lines, tokens, characters and last line number."""
    return tx.file_stats(corpus_lines(spark, base))


def corpus_duplicate_lines(spark: SparkSession, base: str) -> DataFrame:
    """Non-blank lines that occur in two or more files."""
    return tx.duplicate_lines(corpus_lines(spark, base).select("path", "line"))


def approx_distinct_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct tokens (HLL sketch, lg_k 18) and the exact total."""
    toks = tx.tokens(corpus_lines(spark, base).select("line"))
    sketch = F.hll_sketch_agg("word", 18)
    return toks.agg(F.hll_sketch_estimate(sketch).cast("double").alias("est_distinct"),
                    F.count(F.lit(1)).alias("total"))


def approx_top_words(spark: SparkSession, base: str, share: float = 0.001) -> DataFrame:
    """Tokens making up at least ``share`` of all tokens, with their counts.
    Counts are combined inside each task before the shuffle, so the exchange
    carries one row per distinct token and task. The total is a scalar
    subquery over the same counts, evaluated once."""
    counts = tx.word_count(corpus_lines(spark, base).select("line"))
    total = counts.agg(F.sum("n")).scalar()
    heavy = counts.where(F.col("n") >= total * F.lit(share))
    return heavy.select("word", F.col("n").cast("double").alias("est_n"))


_TOKENS_SQL = r"unnest(regexp_extract_all(line, '[^ \t\n\r\f]+'))"

WORD_COUNT_THEN_TOP_K_SQL = f"""
WITH c AS (SELECT w AS word, count(*) AS n FROM (SELECT {_TOKENS_SQL} AS w FROM corpus_lines) GROUP BY w)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word DESC) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word DESC LIMIT 10
"""

WORD_COUNT_JOB_SQL = f"""
SELECT w AS word, count(*) AS n FROM (SELECT {_TOKENS_SQL} AS w FROM corpus_lines) GROUP BY w
"""

DISTINCT_TOKENS_JOB_SQL = r"""
SELECT DISTINCT token FROM (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS token
  FROM corpus_lines)
"""

CORPUS_FILE_STATS_SQL = r"""
SELECT path, count(*) AS lines,
       count(*) FILTER (WHERE regexp_full_match(line, '[ \t\f\x0B\xA0]*')) AS blank_lines,
       sum(len(regexp_extract_all(line, '[^ \t\n\r\f]+'))) AS tokens,
       sum(length(line)) AS chars, max(line_no) AS max_line_no
FROM corpus_lines GROUP BY path
"""

CORPUS_DUPLICATE_LINES_SQL = r"""
SELECT line, count(DISTINCT path) AS files, count(*) AS n
FROM corpus_lines WHERE NOT regexp_full_match(line, '[ \t\f\x0B\xA0]*')
GROUP BY line HAVING count(DISTINCT path) >= 2
"""

WORD_INDEX_JOB_SQL = r"""
WITH t AS (SELECT path, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines),
c AS (SELECT word, path, count(*) AS n FROM t GROUP BY word, path),
f AS (SELECT word, count(*) AS files FROM c GROUP BY word)
SELECT word, path, n, files, n * ln((SELECT count(DISTINCT path) FROM corpus_lines) / files) AS weight
FROM c JOIN f USING (word)
"""
