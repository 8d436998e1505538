"""Benchmark passages inside training documents, by winnowed word runs.

Texts are read as words; every run of ``GRAM`` words has a hash, and of each
``SPAN - GRAM + 1`` runs in a row only the smallest hash is kept. A passage of
``SPAN`` words that two texts share therefore has a kept hash in common, at the
same place in it. Texts with a common hash are then compared window by window,
word for word. Benchmark items shorter than that are
one window of their own length. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import materialise, small_side

SPAN = 13
GRAM = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str) -> Column:
    """The words of a text column: letters A-Z lowered, digits and everything
    beyond ASCII; null has none."""
    low = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(low, r"[\x00-/:-`{-\x7F]+"), "")


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator. The optimizer doesn't copy it into the
    expressions that use it, so it is computed once per row."""
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def _hashes(length: int) -> Column:
    """Hashes of all runs of ``length`` words in the column ``words``."""
    run = ", ".join(f"words[i + {j}]" for j in range(length))
    return F.expr(f"if(size(words) < {length}, array(), "
                  f"transform(sequence(0, size(words) - {length}), i -> xxhash64({run})))").cast("array<bigint>")


def _marked(texts: DataFrame, short: list[int]) -> DataFrame:
    """``texts`` with ``marks`` in place of ``words``: the smallest hash of each
    window's runs of ``GRAM`` words and, for items shorter than a window, the
    hashes of all runs of their lengths. Runs of four are hashed as pairs of
    pairs, and minima of ten are taken from minima of five, which costs half as
    much as reading every word of every run."""
    others = _once(texts, "others", F.concat(F.array().cast("array<bigint>"), *[_hashes(n) for n in short]))
    pairs = _once(others.withColumn("n", F.size("words")), "pairs", F.expr(
        "transform(words, (w, i) -> xxhash64(w, get(words, i + 1)))")).drop("words")
    runs = _once(pairs, "runs", F.expr(
        "slice(transform(pairs, (p, i) -> xxhash64(p, get(pairs, i + 2))), 1, greatest(0, n - 3))")).drop("pairs")
    fives = _once(runs, "fives", F.expr(
        "transform(runs, (h, i) -> least(h, get(runs, i + 1), get(runs, i + 2), get(runs, i + 3), get(runs, i + 4)))"
    )).drop("runs")
    least = F.expr(f"slice(transform(fives, (h, i) -> least(h, get(fives, i + 5))), 1, greatest(0, n - {SPAN - 1}))")
    return _once(fives, "marks", F.array_distinct(F.concat(least, "others"))).drop("fives", "others", "n")


def _windows(length: int) -> Column:
    """Every run of ``length`` words as ``(start, stop, window)``, the window as text."""
    return F.expr(f"if(size(words) < {length}, array(), transform(sequence(0, size(words) - {length}), i -> "
                  f"named_struct('start', i, 'stop', i + {length}, 'window', array_join(slice(words, i + 1, {length}), ' '))))"
                  ).cast("array<struct<start:int,stop:int,window:string>>")


def contaminated(docs: DataFrame, items: DataFrame, share: int = 20) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_words``; ``n_hit``, its
    words inside a window of ``items`` (``item_id``, ``text``); ``item_ids``, the
    items with such windows, sorted as strings; and ``contaminated``, whether at
    least one word in ``share`` is hit.

    Null texts have no words. Repeated rows each keep theirs, repeated items
    count once, items without words or id match nothing. Other columns are
    ignored, and an empty table on either side gives no hits."""
    known = _once(items.where("item_id is not null").select(F.col("item_id").cast("string"), "text"), "words",
                  words("text")).where("size(words) > 0").select("item_id", "words")
    length = F.least(F.size("words"), F.lit(SPAN))
    known = materialise(known.withColumn("length", length), "items")
    lengths = [r.length for r in known.select("length").distinct().collect()]
    short = sorted(n for n in lengths if n < SPAN)
    windows = materialise(known.select("item_id", F.explode(F.flatten(F.array(
        *[F.when(F.col("length") == n, _windows(n)).otherwise(F.array()) for n in lengths or [SPAN]]))).alias("w"))
        .select("item_id", "w.window").distinct(), "windows")
    marks = materialise(_marked(known, short).select(F.explode("marks").alias("mark")).distinct(), "marks")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.xxhash64(F.col("doc_id").cast("string"), F.col("text")).alias("key"),
                        F.monotonically_increasing_id().alias("row"))
    split = _once(texts, "words", words("text")).drop("text").withColumn("n_words", F.size("words").cast("long"))
    found = (_marked(split, short).select("row", "key", "doc_id", "n_words", F.explode_outer("marks").alias("mark"))
             .join(small_side(marks).withColumn("both", F.lit(1)), "mark", "left"))
    rows = materialise(found.groupBy("row", "key", "doc_id", "n_words").agg(F.max("both").alias("both")), "marked")

    touched = texts.select("key", "text").join(small_side(rows.where("both = 1").select("key").distinct()), "key")
    near = _once(touched, "words", words("text")).select(
        "key", F.explode(F.concat(*[_windows(n) for n in lengths or [SPAN]])).alias("w")).select("key", "w.*")
    hits = near.join(small_side(windows), "window").groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    covered = F.expr("aggregate(spans, named_struct('n', 0L, 'upto', 0), (a, s) -> named_struct("
                     "'n', a.n + greatest(0, s.stop - greatest(a.upto, s.start)), 'upto', greatest(a.upto, s.stop)), a -> a.n)")
    hits = materialise(hits.select("key", covered.alias("n_hit"), "item_ids"), "hits")
    return (rows.join(small_side(hits), "key", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))))
