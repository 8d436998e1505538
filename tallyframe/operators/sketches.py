"""Approximate distinct counts and quantiles with mergeable sketches.

HLL sketches are built inside each task and merged after the shuffle, so a hot
group costs one small sketch per task. Small groups stay in the sketch's exact
list mode; ``lg_k`` sets the accuracy of large ones (relative standard error
about ``1.04 / sqrt(2**lg_k)``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group_by: list[str], item: str, lg_k: int = 14,
                       est_col: str = "est", **extra) -> DataFrame:
    """Estimated distinct non-NULL ``item`` values per group, plus any
    ``name=aggregate`` columns computed in the same pass."""
    sketch = F.hll_sketch_agg(F.col(item), lg_k)
    extras = [agg.alias(name) for name, agg in extra.items()]
    return (df.groupBy(*group_by).agg(sketch.alias("__sk"), *extras)
            .select(*group_by, F.hll_sketch_estimate("__sk").cast("double").alias(est_col), *extra))


def approx_distinct(df: DataFrame, item: str, lg_k: int = 16, est_col: str = "est") -> DataFrame:
    """One row: estimated distinct non-NULL values of ``item``."""
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(item), lg_k)).cast("double").alias(est_col))


def approx_quantiles(df: DataFrame, col: str, probabilities: list[float], accuracy: int = 10_000,
                     p_col: str = "p", value_col: str = "value") -> DataFrame:
    """Approximate quantiles of ``col`` (rank error at most 1/accuracy) as one
    row per probability; probability 1.0 gives the exact maximum."""
    inner = [p for p in probabilities if p < 1.0]
    aggs = [F.max(col).alias("__max")]
    if inner:
        aggs.append(F.percentile_approx(col, inner, accuracy).alias("__q"))
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(float(p)).alias(p_col), F.get(F.col("__q"), i).alias(value_col))
               for i, p in enumerate(inner)]
    if any(p >= 1.0 for p in probabilities):
        entries.append(F.struct(F.lit(1.0).alias(p_col), F.col("__max").alias(value_col)))
    return row.select(F.inline(F.array(*entries)))
