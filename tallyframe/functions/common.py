"""Shared helpers for column arguments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_col(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def with_computed(df, **exprs: Column):
    """Add columns computed exactly once per row.

    The expressions are evaluated inside a generator, so the optimizer cannot
    copy them into later filters or lambda bodies; later references read the
    stored value. Use it for costly expressions (parsers, regex tokenizers)
    that are referenced more than once."""
    packed = F.struct(*[expr.alias(name) for name, expr in exprs.items()])
    return df.select("*", F.inline(F.array(packed)))
