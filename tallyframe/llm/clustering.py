"""Clusters of vectors around centroids, in exact whole-number arithmetic.

Each round gives every vector its nearest centroid. Most distances are never
computed: by Ptolemy's inequality, for any two pivots p and q,

    |x c| * |p q| >= | |x p| * |c q| - |x q| * |c p| |

so the stored distances of a vector to a few fixed pivots bound its distance to
any centroid from below. Bounds are rounded down, and centroids that they can't
rule out are compared exactly.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import materialise
from tallyframe.llm.vectors import finite, steps, summed

#: A component x becomes the whole number floor(SCALE * x).
SCALE = 256
PIVOTS = 8


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of ``x`` to one vector, or row by row."""
    apart = x - y
    return np.einsum("ij,ij->i", apart, apart)


def pivot_bounds(away: np.ndarray, centre_away: np.ndarray, between: np.ndarray) -> np.ndarray:
    """Lower bounds of the distances between vectors and centroids, from the
    distances of both to the pivots and those between pivots. They never exceed
    the true distance."""
    low = np.zeros((len(away), len(centre_away)))
    for p, q in combinations(range(len(between)), 2):
        if between[p, q] > 0:
            one, two = np.outer(away[:, p], centre_away[:, q]), np.outer(away[:, q], centre_away[:, p])
            np.maximum(low, (np.abs(one - two) - 1e-14 * (one + two)) / between[p, q], out=low)
    return low * (1 - 1e-14)


def nearest(x: np.ndarray, away: np.ndarray, centres: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector, the first of equally near ones, and
    the squared distance."""
    centre_away = np.sqrt(np.stack([_squares(centres, p) for p in pivots], axis=1))
    between = np.sqrt(np.stack([_squares(pivots, p) for p in pivots]))
    low = pivot_bounds(away, centre_away, between)
    guess = low.argmin(axis=1)
    known = _squares(x, centres[guess])
    found = np.full(low.shape, np.iinfo(np.int64).max)
    for c in range(len(centres)):
        rows = np.flatnonzero(low[:, c] <= np.sqrt(known) * (1 + 1e-14))
        found[rows, c] = _squares(x[rows], centres[c])
    label = found.argmin(axis=1)
    return label, found[np.arange(len(x)), label]


def _digits(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int32).reshape(len(column), -1).astype(np.int64)


def clusters(vectors: DataFrame, k: int, rounds: int, size: int, seed: int = 0) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` for the vectors of ``vectors`` (``vec_id``,
    ``embedding``) with exactly ``size`` finite components, and the final
    centroids, one row each. ``distance`` is the squared distance between whole
    numbers, see ``SCALE``.

    The first centroids are the ``k`` vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``. Each round moves every centroid to the floor of its
    vectors' mean; one without vectors stays. Other vectors get no row; repeated
    rows each count and keep their row; fewer than ``k`` vectors give as many
    clusters, none give no rows. Other columns are ignored. Components beyond
    262,144 fail the job, as distances would overflow."""
    kept = vectors.where(finite() & (F.size("embedding") == size)).select("vec_id", "embedding")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(draw.asc_nulls_last(), "embedding").limit(k).toArrow().combine_chunks()
    if not first.num_rows:
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, size), int)
    centres = steps(first.column("embedding").combine_chunks(), SCALE)
    pivots = centres[:PIVOTS]

    def measured(batches):
        for batch in batches:
            x = steps(batch.column("embedding"), SCALE)
            away = np.sqrt(np.stack([_squares(x, p) for p in pivots], axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([r.tobytes() for r in x.astype(np.int32)], pa.binary()),
                 pa.array([r.tobytes() for r in away], pa.binary())], ["vec_id", "x", "away"])

    id_type = kept.schema["vec_id"].dataType.simpleString()
    stored = materialise(kept.mapInArrow(measured, f"vec_id {id_type}, x binary, away binary"), "vectors")

    def assigned(batch, centres):
        x = _digits(batch.column("x"))
        away = np.frombuffer(b"".join(batch.column("away").to_pylist())).reshape(len(x), -1)
        return x, *nearest(x, away, centres, pivots)

    for _ in range(rounds):
        def totals(batch, centres=centres):
            x, label, _ = assigned(batch, centres)
            out = np.zeros((len(centres), size + 1), np.int64)
            for c in np.unique(label):
                mine = x[label == c]
                out[c] = [*mine.sum(axis=0), len(mine)]
            return out

        sums = summed(stored, totals, len(centres) * (size + 1), "long").reshape(len(centres), -1)
        count = sums[:, size:]
        centres = np.where(count > 0, sums[:, :size] // np.maximum(count, 1), centres)

    def rows(batches):
        for batch in batches:
            if batch.num_rows:
                _, label, distance = assigned(batch, centres)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(label.astype(np.int32)), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    return stored.mapInArrow(rows, f"vec_id {id_type}, cluster int, distance long"), centres
