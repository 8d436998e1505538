"""Typed fields of delimited lines, failing the job on bad input by default."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.sources.text import _literal_pattern


def field(line: Column, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) ``sep``-separated field, NULL when missing."""
    return F.get(F.split(line, _literal_pattern(sep), -1), index)


def int_field(line: Column, sep: str, index: int, on_error: str = "fail", what: str = "field") -> Column:
    """A 32-bit integer field, spaces around it ignored. ``on_error='fail'``
    stops the job on a missing or non-integer field; ``'null'`` gives NULL."""
    text = field(line, sep, index)
    value = F.trim(text).try_cast("int")
    if on_error == "null":
        return value
    message = F.concat(F.lit(f"{what} is not a 32-bit integer in line: "), F.coalesce(line, F.lit("NULL")))
    return F.when(value.isNull(), F.raise_error(message)).otherwise(value)


def extract_fields(df: DataFrame, col: str, sep: str, fields: dict[str, tuple[int, str]],
                   on_error: str = "fail") -> DataFrame:
    """Add fields by position: ``name -> (index, 'string' | 'int')``."""
    line = F.col(col)
    out = df
    for name, (index, kind) in fields.items():
        mode = "null" if on_error == "drop" else on_error
        expr = int_field(line, sep, index, mode, name) if kind == "int" else field(line, sep, index)
        out = out.withColumn(name, expr)
    if on_error == "drop":
        out = out.dropna(subset=[n for n, (_, k) in fields.items() if k == "int"])
    return out


def mod_bucket(col, n: int = 10) -> Column:
    """Non-negative remainder of ``col`` divided by ``n``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(c, F.lit(n)).cast("int")


def sort_by_field(df: DataFrame, col: str = "line", sep: str = "|", index: int = 2,
                  key_col: str = "score") -> DataFrame:
    """Every row unchanged, duplicates kept, in ascending numeric order of the
    ``index``-th field of ``col`` (ties by ``col``); a bad field fails the job."""
    keyed = df.withColumn(key_col, int_field(F.col(col), sep, index, what=key_col))
    return keyed.orderBy(F.col(key_col), F.col(col))
