"""Token statistics over lines of text: counts, distinct tokens, per-file
figures, repeated lines, query terms and popular phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.common import with_computed
from tallyframe.functions.text import adjacent_pairs, is_blank, tokenize_space, tokenize_whitespace


def tokens(df: DataFrame, col: str = "line", token_col: str = "word", keep: list[str] | None = None) -> DataFrame:
    """One row per whitespace token of ``col``, beside the ``keep`` columns."""
    keep = keep or []
    return df.select(*keep, F.explode(tokenize_whitespace(col)).alias(token_col))


def word_count(df: DataFrame, col: str = "line", word_col: str = "word", n_col: str = "n") -> DataFrame:
    """Occurrences of each whitespace token; counts are summed inside each task
    before the shuffle."""
    return tokens(df, col, word_col).groupBy(word_col).agg(F.count(F.lit(1)).alias(n_col))


def word_weights(counts: DataFrame, total_files: int) -> DataFrame:
    """Add ``files``, the number of rows of each ``word``, and ``weight``, ``n``
    times the logarithm of ``total_files`` / ``files``, to ``(word, path, n)``."""
    files = counts.groupBy("word").agg(F.count("*").alias("files"))
    return counts.join(files, "word").select(
        "word", "path", "n", "files", (F.col("n") * F.log(F.lit(total_files) / F.col("files"))).alias("weight"))


def distinct_tokens(df: DataFrame, col: str = "line", token_col: str = "token") -> DataFrame:
    """Distinct single-space-separated tokens, the empty token included."""
    return df.select(F.explode(tokenize_space(col)).alias(token_col)).distinct()


def token_total(df: DataFrame, col: str = "line") -> DataFrame:
    """One row: the total number of whitespace tokens."""
    return df.agg(F.coalesce(F.sum(F.size(tokenize_whitespace(col))), F.lit(0)).cast("bigint").alias("total"))


def file_stats(df: DataFrame, path_col: str = "path", line_col: str = "line",
               line_no_col: str = "line_no") -> DataFrame:
    """Per file: lines, blank lines, tokens, characters (code points) and the
    greatest line number."""
    line = F.col(line_col)
    return df.groupBy(path_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_blank(line), F.lit(1))).alias("blank_lines"),
        F.sum(F.size(tokenize_whitespace(line))).cast("bigint").alias("tokens"),
        F.sum(F.length(line)).cast("bigint").alias("chars"),
        F.max(line_no_col).cast("bigint").alias("max_line_no"))


def duplicate_lines(df: DataFrame, path_col: str = "path", line_col: str = "line",
                    min_files: int = 2) -> DataFrame:
    """Non-blank lines found in at least ``min_files`` distinct files, with
    their file count and total occurrences."""
    per_file = (df.where(~is_blank(line_col))
                .groupBy(line_col, path_col).agg(F.count(F.lit(1)).alias("__n")))
    return (per_file.groupBy(line_col)
            .agg(F.count(F.lit(1)).alias("files"), F.sum("__n").cast("bigint").alias("n"))
            .where(F.col("files") >= min_files))


def term_counts(df: DataFrame, text_col: str = "query", user_col: str = "username",
                term_col: str = "term") -> DataFrame:
    """Occurrences of each whitespace term over non-NULL texts, and the number
    of distinct non-NULL users whose texts contain it."""
    per_user = (df.where(F.col(text_col).isNotNull())
                .select(user_col, F.explode(tokenize_whitespace(text_col)).alias(term_col))
                .groupBy(term_col, user_col).agg(F.count(F.lit(1)).alias("__n")))
    return per_user.groupBy(term_col).agg(F.sum("__n").cast("bigint").alias("n"),
                                          F.count(user_col).alias("users"))


def phrase_popularity(df: DataFrame, user_col: str, hour_col: str, text_col: str,
                      digits: int = 6) -> DataFrame:
    """One- and two-word phrases that are unusually popular at some hour.

    ``n`` is the number of distinct users who searched the phrase in that hour;
    ``mean`` and the population deviation of ``n`` are taken over the hours in
    which the phrase occurs, and ``score = (n - mean) / sd``. Phrases whose
    deviation is zero are dropped."""
    staged = with_computed(df.select(F.col(user_col), F.col(hour_col).alias("hour"), F.col(text_col)),
                           __toks=tokenize_whitespace(F.lower(F.col(text_col))))
    toks = F.col("__toks")
    phrases = F.array_union(F.array_distinct(toks), adjacent_pairs(toks))
    per_user = staged.select(F.col(user_col), "hour", F.explode(phrases).alias("ngram")).distinct()
    counts = per_user.groupBy("hour", "ngram").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("ngram")
    stats = (counts.withColumn("__mean", F.avg("n").over(w))
             .withColumn("__sd", F.stddev_pop("n").over(w)))
    return (stats.where(F.col("__sd") > 0)
            .select(F.col("hour").cast("int"), "ngram",
                    F.round((F.col("n") - F.col("__mean")) / F.col("__sd"), digits).alias("score"),
                    F.col("n").cast("bigint"), F.round("__mean", digits).alias("mean")))
