"""Whitened principal components of vectors by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix A, which is never held in one
place. One pass adds up A'A; the Cholesky factor R of it, with a small shift that
keeps it positive definite, turns A into the better conditioned A/R by a
triangular solve for each row. Repeated passes make the columns orthonormal to
rounding error, and the product of their factors is the R of A = QR. Its singular
values and vectors are those of A, without squaring the condition number as a
decomposition of A'A would.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.vectors import finite, steps, summed

#: A component c becomes the whole number floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
PASSES = 3


def _solved(y: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """Rows times the inverse of each factor in turn."""
    for r in factors:
        y = np.linalg.solve(r.T, y.T).T
    return y


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor of ``gram``, shifted until there is one."""
    unit = np.eye(len(gram)) * max(np.trace(gram), 1e-300)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * unit).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, 1e-16)


def whitened(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row for each vector of ``vectors`` (``vec_id``, ``embedding``) and
    component: ``vec_id, component, n, deviation, whitened, explained,
    identity_error``. Components are the directions of largest variance, numbered
    from 1. ``whitened`` is the centred vector along the component, divided by
    the standard deviation; ``explained`` the component's share of the variance;
    ``deviation`` the exact sum of squares of ``n * x - sum``; ``identity_error``
    the largest entry of the whitened covariance less the identity, as measured.

    Null vectors and those with null or non-finite components get no rows, nor
    do those of another length than most have. Directions without variance are
    no components, so equal vectors give no rows. Repeated rows each count.
    Other columns are ignored. A deviation beyond 64 bits fails the job."""
    kept = vectors.where(finite() & (F.size("embedding") > 0)).select("vec_id", "embedding")
    sizes = kept.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = sizes or (1, 0)
    kept = kept.where(F.size("embedding") == size)
    total = summed(kept, lambda b: steps(b.column("embedding"), SCALE).sum(axis=0), size, "long") + n * OFFSET

    def moved(column: pa.Array) -> np.ndarray:
        return n * (steps(column, SCALE) + OFFSET) - total

    def gram(factors: list[np.ndarray]) -> np.ndarray:
        def part(batch):
            y = _solved(moved(batch.column("embedding")) / n, factors)
            return y.T @ y
        return summed(kept, part, size * size, "double").reshape(size, size)

    factors, r = [], np.eye(size)
    for nth in range(PASSES if n else 0):
        own = gram(factors)
        if not nth:
            variance = np.trace(own)
        factors.append(_factor(own, 1e-14 if not nth else 0))
        r = factors[-1] @ r
    if not n or not variance:
        factors, r, variance = [], np.zeros((size, size)), 1.0
    _, spread, axes = np.linalg.svd(r)
    share = spread ** 2 / variance
    count = min(components, int((share > 1e-13).sum()))
    turn = axes[:count].T * (np.sqrt(n) / spread[:count])

    def covariance(batch):
        y = (moved(batch.column("embedding")) / n) @ turn
        return y.T @ y / n

    error = np.abs(summed(kept, covariance, count * count, "double").reshape(count, count) - np.eye(count)).max() if count else 0.0

    def rows(batches):
        for batch in batches:
            if batch.num_rows:
                far = moved(batch.column("embedding"))
                if (far.astype(float) ** 2).sum(axis=1).max() >= 2.0 ** 63:
                    raise OverflowError("the sum of squared deviations does not fit into 64 bits")
                flat = pa.array(((far / n) @ turn).ravel())
                ends = pa.array(np.arange(len(far) + 1, dtype=np.int32) * count)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array((far * far).sum(axis=1)),
                                                  pa.ListArray.from_arrays(ends, flat)], ["vec_id", "deviation", "whitened"])

    id_type = kept.schema["vec_id"].dataType.simpleString()
    found = kept.mapInArrow(rows, f"vec_id {id_type}, deviation long, whitened array<double>")
    shares = F.array(*[F.lit(float(s)) for s in share[:max(count, 1)]])
    return (found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(int(n)).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error")))
