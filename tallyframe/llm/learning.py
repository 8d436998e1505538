"""What the text classifiers share: labelled documents, gradient steps, and models
that many tasks learn together."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Pieces in which the parameters of a shared model are merged.
PARTS = 64


def known_labels(labels: DataFrame, label: str, usable: Column) -> DataFrame:
    """``doc_id`` and its label ``y``. ``usable`` selects the label rows to learn
    from; ids with two different labels or a null are left out."""
    return (labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
            .groupBy("doc_id").agg(F.min(label).alias("y"), F.max(label).alias("high")).where("y = high").drop("high"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int):
    """At most ``per_class`` labelled documents of each class as a pandas frame
    (``doc_id, text, lang, y``) in a fixed pseudo-random order. ``usable``
    selects the label rows to learn from; ids with two different labels or a
    null are left out."""
    known = known_labels(labels, label, usable)
    order = F.xxhash64("doc_id")
    picked = known.where("y = 1").orderBy(order, "doc_id").limit(per_class).unionByName(
        known.where("y = 0").orderBy(order, "doc_id").limit(per_class))
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string").alias("lang")
    rows = docs.select("doc_id", "text", lang).join(F.broadcast(picked), "doc_id").toPandas()
    rows["key"] = [hash_order(i) for i in rows["doc_id"]]
    return rows.sort_values(["key", "doc_id"]).drop(columns="key").reset_index(drop=True)


def hash_order(i: int) -> int:
    """A fixed scrambled order of ids."""
    return int(i) * 0x9E3779B97F4A7C15 % (1 << 64)


def learn_together(rows: DataFrame, learners: int, model: np.ndarray, seen: np.ndarray, improve) -> tuple[np.ndarray, np.ndarray]:
    """One round of learning from all of ``rows`` (``learner, doc_id, text, y``),
    with a task for each of the ``learners``, numbered from 0.
    Each learner's documents improve a copy of ``model`` by themselves:
    ``improve(model, seen, texts, y, learner)`` returns the new parameters and their
    new sums of squared gradients, both flat. The copies are merged in proportion to
    what each has added to the sums, so a word that few learners saw keeps what they
    learned about it. Spark adds the copies up; only the merged model is fetched."""
    def learned(group):
        group = group.sort_values(["doc_id", "text"])
        learner = int(group["learner"].iloc[0])
        new, new_seen = improve(model, seen, list(group["text"]), group["y"].to_numpy(dtype=np.float32), learner)
        parts = zip(np.array_split(new - model, PARTS), np.array_split(new_seen - seen, PARTS))
        return pd.DataFrame([(i, learner, move.tobytes(), weight.tobytes()) for i, (move, weight) in enumerate(parts)],
                            columns=["part", "learner", "move", "weight"])

    def merged(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                move, weight = (np.frombuffer(row[c], np.float32).astype(float) for c in ("move", "weight"))
                sums[row["part"]] = sums.get(row["part"], 0) + np.stack([weight, weight * move, weight * weight])
        for part, (weight, move, square) in sums.items():
            total = np.maximum(weight, 1e-30)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "move": [(move / total).tobytes()],
                                              "weight": [(square / total).tobytes()]})

    copies = rows.repartitionById(learners, F.col("learner")).groupBy("learner").applyInPandas(learned, "part int, learner int, move binary, weight binary")
    found = (copies.repartition("part").sortWithinPartitions("part", "learner")
             .mapInArrow(merged, "part int, move binary, weight binary").orderBy("part").collect())
    if not found:
        return model, seen
    move, weight = (np.concatenate([np.frombuffer(r[c]) for r in found]) for c in ("move", "weight"))
    return (model + move).astype(np.float32), (seen + weight).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Adam steps on a dictionary of parameter arrays."""

    def __init__(self, params: dict[str, np.ndarray], rate: float):
        self.params, self.rate, self.t = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.t += 1
        for k, g in grads.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            up = self.mean[k] / (1 - 0.9 ** self.t)
            self.params[k] -= self.rate * up / (np.sqrt(self.square[k] / (1 - 0.999 ** self.t)) + 1e-8)
