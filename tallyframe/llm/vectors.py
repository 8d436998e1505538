"""What the operators on embeddings share: checking vectors, reading them as
matrices, and sums over all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(column: str = "embedding") -> Column:
    """Whether a vector is there and holds only finite components."""
    return F.coalesce(F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length, none null, as the rows of a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def steps(column: pa.Array, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component as whole numbers."""
    scaled = np.floor(matrix(column) * scale)
    if scaled.size and np.abs(scaled).max() >= 1 << 26:
        raise OverflowError(f"a component is too large for exact sums of squares: limit {(1 << 26) / scale}")
    return scaled.astype(np.int64)


def summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum over all batches of ``rows`` of the ``size`` numbers of type
    ``kind`` ('long' or 'double') that ``part`` gives for each. Tasks send their
    own sums, which Spark adds up by place."""
    dtype = np.int64 if kind == "long" else np.float64

    def partial(batches: Iterable[pa.RecordBatch]):
        total = np.zeros(size, dtype)
        for batch in batches:
            if batch.num_rows:
                total += part(batch).ravel()
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int64)), pa.array(total[place])], ["place", "value"])

    out = np.zeros(size, dtype)
    for place, value in rows.mapInArrow(partial, f"place long, value {kind}").groupBy("place").agg(F.sum("value")).collect():
        out[place] = value
    return out
