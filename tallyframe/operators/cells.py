"""Versioned cell tables: a long table of cells ``row_key, family, qualifier,
ts, seq, value``. A cell's newest version has the greatest ``ts`` and, among
equal ``ts``, the greatest ``seq`` (the later write).

Reads and writes are bulk operations: a batch of writes is a DataFrame, a
lookup is a join with a DataFrame of keys, and a scan is a filter that reaches
the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.ranking import with_position

CELL = ["row_key", "family", "qualifier"]
COLUMNS = ["row_key", "family", "qualifier", "ts", "seq", "value"]


def newest_versions(cells: DataFrame, with_counts: bool = False) -> DataFrame:
    """One row per cell holding its newest version. Versions are reduced inside
    each task before the shuffle, so a busy row costs one row per cell and task."""
    best = F.max(F.struct("ts", "seq", "value")).alias("__v")
    aggs = [best] + ([F.count(F.lit(1)).alias("versions")] if with_counts else [])
    out = cells.groupBy(*CELL).agg(*aggs)
    cols = [*CELL, F.col("__v.ts").alias("ts"), F.col("__v.seq").alias("seq"), F.col("__v.value").alias("value")]
    return out.select(*cols, *(["versions"] if with_counts else []))


def unpivot_updates(wide: DataFrame, row_key: str, family: str, ts: int, seq_col: str,
                    value_cols: list[str] | None = None) -> DataFrame:
    """Turn a wide batch (one row per row key, one column per qualifier) into
    cell writes under one explicit timestamp. ``seq_col`` holds the write order,
    which decides between writes at the same timestamp, also across batches."""
    value_cols = value_cols or [c for c in wide.columns if c not in (row_key, seq_col)]
    long = wide.unpivot([row_key, seq_col], value_cols, "qualifier", "value").where(F.col("value").isNotNull())
    long = long.select(F.col(row_key).alias("row_key"), F.lit(family).alias("family"), "qualifier",
                       F.lit(ts).cast("bigint").alias("ts"),
                       F.col(seq_col).cast("bigint").alias("seq"),
                       F.col("value").cast("string"))
    return long


def cells_put(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a batch of writes and keep each cell's newest version."""
    return newest_versions(cells.select(*COLUMNS).unionByName(updates.select(*COLUMNS)))


def cell_changes(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """What ``updates`` change in ``cells``: per written cell ``change`` ('added',
    'changed' or 'same'), ``old_value``, ``new_value`` and the number of
    ``writes``."""
    version = F.struct("ts", "seq", "value")
    both = cells.select(*CELL, version.alias("old"), version.alias("any"), F.lit(0).alias("write")).unionByName(
        updates.select(*CELL, version.alias("any"), F.lit(1).alias("write")), allowMissingColumns=True)
    newest = both.groupBy(*CELL).agg(F.max("old").alias("old"), F.max("any").alias("new"),
                                     F.sum("write").alias("writes")).where("writes > 0")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("old.value").eqNullSafe(F.col("new.value")), "same")
              .otherwise("changed"))
    return newest.select(*CELL, change.alias("change"), F.col("old.value").alias("old_value"),
                         F.col("new.value").alias("new_value"), "writes")


def _column_filter(columns: list[tuple[str, str]]):
    cond = None
    for family, qualifier in columns:
        c = (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier))
        cond = c if cond is None else cond | c
    return cond


def cells_get(cells: DataFrame, keys: DataFrame, family: str = "n", qualifier: str = "1",
              key_col: str = "row_key") -> DataFrame:
    """The newest value of one column for each distinct lookup key; NULL when
    the row or its cell is absent."""
    newest = newest_versions(cells.where(_column_filter([(family, qualifier)])))
    wanted = keys.select(F.col(key_col).alias("row_key")).distinct()
    return wanted.join(newest.select("row_key", "value"), "row_key", "left")


def cells_scan(cells: DataFrame, columns: list[tuple[str, str]], start: str | None = None,
               stop: str | None = None, with_pos: bool = True) -> DataFrame:
    """Newest versions of the named ``(family, qualifier)`` columns, rows in
    byte order of the key, optionally within ``start <= row_key < stop``.
    Spark compares strings as UTF-8 bytes, so ``'10'`` sorts before ``'2'``."""
    cond = _column_filter(columns)
    if start is not None:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col("row_key") < F.lit(stop))
    newest = newest_versions(cells.where(cond))
    if not with_pos:
        return newest.orderBy(*CELL)
    return with_position(newest, [F.col(c) for c in CELL])


def version_history(cells: DataFrame, version_col: str = "version") -> DataFrame:
    """Every version with its 1-based rank in its cell, newest first. Ranks
    are global positions within each cell, so a cell with very many versions is
    spread over several tasks rather than one window partition."""
    ordered = with_position(cells.select(*COLUMNS), [F.col("ts").desc(), F.col("seq").desc()],
                            pos_col=version_col, partition_by=CELL)
    return ordered.withColumn(version_col, F.col(version_col).cast("int"))


def row_maps(cells: DataFrame) -> DataFrame:
    """One row per row key: a map from ``family:qualifier`` to the newest value
    of each of its cells, and the number of entries."""
    newest = newest_versions(cells)
    entry = F.struct(F.concat_ws(":", "family", "qualifier").alias("k"), F.col("value").alias("v"))
    grouped = newest.groupBy("row_key").agg(F.array_sort(F.collect_list(entry)).alias("__e"))
    return grouped.select("row_key", F.map_from_entries("__e").alias("cells"),
                          F.size("__e").alias("n_cells"))


def column_counts(cells: DataFrame) -> DataFrame:
    """Per column: rows having it, versions stored, and rows whose newest
    value is the empty string."""
    newest = newest_versions(cells, with_counts=True)
    return newest.groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias("row_keys"),
        F.sum("versions").cast("bigint").alias("versions"),
        F.count(F.when(F.col("value") == F.lit(""), F.lit(1))).alias("empty_values"))


def column_count_changes(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """By how much a batch of writes changes the :func:`column_counts` of a table,
    whose newest versions are ``cells``. A count of empty values can fall. Only
    written cells are looked up."""
    written = updates.select(*[F.col(c).alias(f"__{c}") for c in CELL]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in CELL]
    changes = cell_changes(cells.join(written, same, "left_semi"), updates)
    return changes.groupBy("family", "qualifier").agg(
        F.count_if(F.col("change") == "added").alias("row_keys"), F.sum("writes").alias("versions"),
        (F.count_if(F.col("new_value") == "") - F.count_if(F.col("old_value") == "")).alias("empty_values"))
