"""Cleaning a document corpus and packing it for training, stage by stage.

Each stage takes the documents that the one before kept and returns a table with
the same columns; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import contamination, packing, passages, quality, similarity
from tallyframe.llm.storage import materialise, small_side
from tallyframe.sources.tables import load_table


def _set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as ``others``, so that no column
    of the input can clash with one that a stage adds."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    never_empty = F.lit(0).alias("doc_id")  # a struct needs a field, and no other column has this name
    return docs.select("doc_id", "text", F.struct(never_empty, *others).alias("others"))


def _restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in columns])


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts. It learns from all
    labels of the folder's ``labels`` table that belong to ``docs``; without any,
    all stay. Null and blank texts are judged as one empty passage, long ones whole."""
    model = quality.learn(docs, load_table(spark, sf_dir, "labels"), F.lit(True))
    if not model["learned"]:
        return docs
    scored = quality.with_quality(_set_aside(docs), model)
    return _restored(scored.where(F.col("score") >= quality.THRESHOLD), docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, the same only for rows with equal id and text:
    ids may be missing, or repeated for other texts."""
    return _set_aside(docs).withColumn("row_key", F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the lowest id, or
    any if none has one. Rows without words stay."""
    keyed = _keyed(docs)
    groups = similarity.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text")).where("n_shingles > 0")
    rows = materialise(groups.groupBy(F.col("doc_id").alias("row_key"), "component_id").agg(F.count("*").alias("n"))
                       .join(keyed.select("row_key", "doc_id").distinct(), "row_key"), "rows")
    kept = (rows.groupBy("component_id").agg(F.sum("n").alias("size"), F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")).where("size > 1"))
    copies = materialise(rows.join(small_side(materialise(kept, "kept")), "component_id")
                         .select("row_key", (F.col("row_key") == F.col("first.row_key")).alias("keep"), "n")
                         .where("not keep or n > 1"), "copies")
    single = keyed.join(small_side(copies.select("row_key")), "row_key", "left_anti")
    repeated = keyed.join(small_side(copies.where("keep").select("row_key")), "row_key", "left_semi")
    return _restored(single.unionByName(repeated.dropDuplicates(["row_key"])), docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents have. Documents that consist of
    nothing else go; ``n_chars``, if there is one, follows the text. Null texts and
    missing ids stay, and texts of any length are cut whole."""
    cut = passages.without_repeats(_set_aside(docs)).where("n_removed = 0 or trim(text) <> ''")
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("others.n_chars"))
        cut = cut.withColumn("others", F.col("others").withField("n_chars", length))
    return _restored(cut, docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text. Null and
    blank texts stay, as do rows without an id that are clean."""
    keyed = _keyed(docs)
    found = contamination.contaminated(keyed.select(F.col("row_key").alias("doc_id"), "text"), load_table(spark, sf_dir, "benchmark"))
    bad = materialise(found.where("contaminated").select(F.col("doc_id").alias("row_key")).distinct(), "contaminated")
    return _restored(keyed.join(small_side(bad), "row_key", "left_anti"), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences. Null texts are
    empty; only documents longer than a sequence are cut."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; each result is written as
    Parquet under the shared work folder and read again by the next stage."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
