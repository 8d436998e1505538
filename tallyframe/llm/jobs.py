"""The corpus jobs over a folder of tables."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import (clustering, contamination, fingerprints, html, neighbours, ordering, packing, passages, quality,
                            similarity, toxicity, whitening)
from tallyframe.llm.storage import materialise
from tallyframe.session import fresh_dir
from tallyframe.sources.tables import load_table


def _remainder(n: int) -> Column:
    """A fixed split of documents into ``n`` parts."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % n, F.lit(-1))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality scores of all documents; a quarter of the labels is held out."""
    docs = load_table(spark, base, "documents").select("doc_id", "text")
    model = quality.learn(docs, load_table(spark, base, "labels"), _remainder(4) != 2)
    return quality.with_quality(docs, model).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents, and how they follow an edit."""
    return fingerprints.edit_report(load_table(spark, base, "documents"))


def training_order(spark: SparkSession, base: str) -> DataFrame:
    """All documents as token records in shuffled order, in a new folder of
    shards under the shared work folder; returns each document's place."""
    return ordering.write_training_order(load_table(spark, base, "documents"), fresh_dir(spark, "training-order"), 2024)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the passages that earlier ones have."""
    return passages.without_repeats(load_table(spark, base, "documents").select("doc_id", "text"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity scores of all documents; a fifth of the labels is held out."""
    docs = load_table(spark, base, "documents").select("doc_id", "text", "lang")
    model, thresholds = toxicity.learn(docs, load_table(spark, base, "labels"), _remainder(5) != 0)
    return toxicity.with_toxicity(docs, model, thresholds).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "toxic")


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    found = contamination.contaminated(load_table(spark, base, "documents"), load_table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return html.main_texts(load_table(spark, base, "pages"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into token sequences."""
    return packing.packed_documents(load_table(spark, base, "documents"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return similarity.near_duplicates(load_table(spark, base, "documents"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings along their 32 strongest components, at equal spread."""
    return whitening.whitened(load_table(spark, base, "embeddings"))


def near_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Groups of nearly equal embeddings with the same label; one of each is kept."""
    return neighbours.near_vectors(load_table(spark, base, "embeddings")).withColumn("kept", F.expr("vec_id = component_id"))


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings in 40 clusters after five rounds, with the clusters' sums of
    squared distances and digests of their centroids."""
    found, centres = clustering.clusters(load_table(spark, base, "embeddings"), k=40, rounds=5, size=64, seed=2)
    found = materialise(found, "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [(c, inertia.get(c, 0), sum(inertia.values()), sha256(",".join(map(str, centre)).encode()).hexdigest())
               for c, centre in enumerate(centres.tolist())]
    about = spark.createDataFrame(digests, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])
