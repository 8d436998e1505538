"""Filters, projections, bags, counts, duplicates and joins of relations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.ranking import with_position

#: Shares of a join for each task. Several even out where hashing puts them.
SHARES = 16


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is not NULL (the empty string is kept)."""
    return df.where(F.col(col).isNotNull())


def project(df: DataFrame, *cols: str, **aliases: str) -> DataFrame:
    """Select ``cols`` and ``new_name=old_name`` pairs, keeping duplicates."""
    return df.select(*[F.col(c) for c in cols], *[F.col(old).alias(new) for new, old in aliases.items()])


def count_by_key(df: DataFrame, key: str, n_col: str = "n") -> DataFrame:
    """Rows per key, counting only rows whose key is not NULL, so the NULL
    group reports 0."""
    return df.groupBy(key).agg(F.count(key).alias(n_col))


def frequency(df: DataFrame, col: str, n_col: str = "n") -> DataFrame:
    """Occurrences of each non-NULL value of ``col``."""
    return filter_not_null(df, col).groupBy(col).agg(F.count(F.lit(1)).alias(n_col))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplicates removed; NULL equals NULL."""
    return df.distinct()


def _multiplicities(df: DataFrame, keys: list[str], element: Column) -> DataFrame:
    return df.groupBy(*keys, element.alias("__el")).agg(F.count(F.lit(1)).alias("__m"))


def _expand(col: Column) -> Column:
    return F.flatten(F.transform(col, lambda x: F.array_repeat(x["__el"], x["__m"].cast("int"))))


def group_bag(df: DataFrame, key: str, bag_col: str = "bag", fields: list[str] | None = None,
              order: list[str] | None = None, chunk_size: int | None = None) -> DataFrame:
    """One row per key (NULL keys form one group) with a bag of its rows,
    repeats kept, elements sorted by ``order`` fields then the rest. Equal
    elements are counted before the shuffle, so each group ships one entry per
    distinct element.

    With ``chunk_size``, each key's sorted bag is cut into consecutive chunks
    of at most that many elements, one row ``(key, chunk, bag)`` per chunk
    (chunk 0 first), so no row grows with the largest group. Element places
    come from :func:`tallyframe.operators.ranking.with_position`, which spreads
    a large group over many tasks."""
    fields = fields or df.columns
    order = order or fields
    sort_fields = order + [f for f in fields if f not in order]
    if chunk_size:
        return _chunked_bags(df, key, bag_col, fields, sort_fields, chunk_size)
    element = F.struct(*[F.col(f) for f in sort_fields])
    counted = _multiplicities(df, [key], element)
    grouped = counted.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col("__el"), F.col("__m")))).alias("__bag"))
    reshaped = F.transform(_expand(F.col("__bag")),
                           lambda e: F.struct(*[e[f].alias(f) for f in fields]))
    return grouped.select(key, reshaped.alias(bag_col))


def _chunked_bags(df: DataFrame, key: str, bag_col: str, fields: list[str], sort_fields: list[str],
                  chunk_size: int) -> DataFrame:
    keyed = df.select(F.col(key).alias("__key"), *[F.col(f) for f in fields])
    placed = with_position(keyed, [F.col(f) for f in sort_fields], "__pos", partition_by=["__key"])
    element = F.struct(*[F.col(f) for f in sort_fields])
    chunks = (placed.withColumn("__chunk", ((F.col("__pos") - 1) / F.lit(chunk_size)).cast("bigint"))
              .groupBy("__key", "__chunk").agg(F.sort_array(F.collect_list(element)).alias("__bag")))
    reshaped = F.transform(F.col("__bag"), lambda e: F.struct(*[e[f].alias(f) for f in fields]))
    return chunks.select(F.col("__key").alias(key), F.col("__chunk").alias("chunk"), reshaped.alias(bag_col))


def flatten_bag(df: DataFrame, bag_col: str = "bag", key_alias: dict[str, str] | None = None) -> DataFrame:
    """One row per bag element beside the other columns; an empty bag gives
    no row."""
    key_alias = key_alias or {}
    others = [F.col(c).alias(key_alias.get(c, c)) for c in df.columns if c != bag_col]
    return df.select(*others, F.inline(bag_col))


def expand_counts(df: DataFrame, n_col: str, chunk: int = 4096) -> DataFrame:
    """Repeat each row ``n_col`` times, in chunks so that no single row ever
    holds a huge array."""
    n = F.col(n_col)
    chunks = F.sequence(F.lit(0), ((n - F.lit(1)) / F.lit(chunk)).cast("bigint"))
    staged = df.where(n > 0).withColumn("__chunk", F.explode(chunks))
    size = F.least(F.lit(chunk).cast("bigint"), n - F.col("__chunk") * F.lit(chunk))
    return (staged.withColumn("__rep", F.explode(F.array_repeat(F.lit(1), size.cast("int"))))
            .drop("__chunk", "__rep", n_col))


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def _null_padded(df: DataFrame, other_cols: list[tuple[str, str]], order: list[str]) -> DataFrame:
    pads = {name: F.lit(None).cast(dtype) for name, dtype in other_cols}
    return df.select(*[pads.get(c, F.col(c)).alias(c) for c in order])


def hot_keys(df: DataFrame, key: str, parts: int, other: DataFrame | None = None, other_key: str | None = None) -> DataFrame:
    """Keys with more than an even share of the non-NULL rows of ``df`` over
    ``parts`` tasks, so fewer than ``parts``, each with the number ``salts`` of
    even shares that it fills. With ``other``, shares are of the rows that a left
    join with it on ``other_key`` gives."""
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__hk")).agg(
        F.count(F.lit(1)).alias("__hn"))
    if other is not None:
        matches = other.groupBy(F.col(other_key).alias("__ok")).agg(F.count(F.lit(1)).cast("double").alias("__on"))
        counts = counts.join(matches, F.col("__hk") == F.col("__ok"), "left").select(
            "__hk", (F.col("__hn") * F.coalesce("__on", F.lit(1.0))).alias("__hn"))
    share = F.col("__hn") * F.lit(parts) / counts.agg(F.sum("__hn")).scalar()
    return counts.select("__hk", F.ceil(share).cast("int").alias("salts")).where("salts > 1")


def _salted_equi_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str,
                      hot: DataFrame) -> DataFrame:
    hot = F.broadcast(hot)
    one = F.coalesce("salts", F.lit(1))
    lh = (left.join(hot, left[left_key] == hot["__hk"], "left")
          .withColumn("__salt", F.floor(F.rand(29) * one).cast("int")).select(*left.columns, "__salt"))
    rh = (right.join(hot, right[right_key] == hot["__hk"], "left")
          .withColumn("__salt", F.explode(F.sequence(F.lit(0), one - 1))).select(*right.columns, "__salt"))
    cond = (lh[left_key] == rh[right_key]) & (lh["__salt"] == rh["__salt"])
    return lh.join(rh, cond, how).drop(lh["__salt"]).drop(rh["__salt"])


def join_on_key(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                how: str = "inner", parts: int | None = None) -> DataFrame:
    """Equi-join keeping both key columns; NULL keys never match.

    With ``parts``, the number of tasks to spread the join over, the joined rows are
    thought of as ``SHARES`` even shares for each task. Every key with more than one
    share is split into as many salts as it fills shares: its left rows are dealt to
    them and its right rows are repeated once per salt. A key with few rows on the
    left can thus be split too, if it has many matches. The hot keys are fewer than
    the shares and are broadcast.

    Right and full joins are built as the inner (or left) join plus the
    unmatched right rows, found with an anti join against the distinct left
    keys, so the hot left side is always the preserved side that adaptive
    execution can split as well."""
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    base_how = "inner" if how in ("inner", "right") else "left"
    if parts:
        matched = _salted_equi_join(left, right, left_key, right_key, base_how,
                                    hot_keys(left, left_key, SHARES * parts, right, right_key))
    else:
        matched = left.join(right, left[left_key] == right[right_key], base_how)
    matched = matched.select(*left.columns, *right.columns)
    if how in ("inner", "left"):
        return matched
    left_keys = left.select(F.col(left_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    unmatched = right.join(left_keys, right[right_key] == left_keys["__k"], "left_anti")
    padded = _null_padded(unmatched, [(f.name, f.dataType.simpleString()) for f in left.schema.fields],
                          left.columns + right.columns)
    return matched.unionByName(padded)


def cogroup(left: DataFrame, right: DataFrame, key: str, left_bag: str = "left",
            right_bag: str = "right", right_key: str | None = None) -> DataFrame:
    """:func:`cogroup_all` of two inputs."""
    return cogroup_all({left_bag: (left, key), right_bag: (right, right_key or key)}, key)


def cogroup_all(inputs: dict[str, tuple[DataFrame, str]], key: str) -> DataFrame:
    """One row per key with a bag of rows from each input (repeats kept,
    elements sorted by their fields). ``inputs`` maps each bag's name to the
    input and its key column. An input without rows gives an empty bag. NULL
    keys of different inputs stay in separate rows."""
    sides, elements = None, [f"__el{i}" for i in range(len(inputs))]
    for i, (df, column) in enumerate(inputs.values()):
        rows = df.select(F.col(column).alias("__key"), F.lit(i).alias("__side"), F.struct(*df.columns).alias(elements[i]))
        sides = rows if sides is None else sides.unionByName(rows, allowMissingColumns=True)
    null_tag = F.when(F.col("__key").isNull(), F.col("__side"))
    counted = (sides.withColumn("__tag", null_tag).groupBy("__key", "__tag", "__side", *elements)
               .agg(F.count(F.lit(1)).alias("__m")))
    grouped = counted.groupBy("__key", "__tag").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("__side") == i, F.struct(F.col(el).alias("__el"), F.col("__m"))))).alias(el)
        for i, el in enumerate(elements)])
    return grouped.select(F.col("__key").alias(key), *[_expand(F.col(el)).alias(bag) for el, bag in zip(elements, inputs)])


def cogroup_parts(inputs: dict[str, tuple[DataFrame, str]], key: str, part_size: int = 1000,
                  with_key: bool = True) -> DataFrame:
    """:func:`cogroup_all` in parts of at most ``part_size`` rows of each input:
    one row per key and part (1 first), so no row grows with the largest group.
    Elements of a key's parts, read in order, are those of its whole bags; without
    ``with_key`` they leave the key out."""
    parts = None
    for bag, (df, column) in inputs.items():
        fields = [c for c in df.columns if with_key or c != column]
        bags = group_bag(df, column, bag, fields, fields, part_size).withColumnRenamed(column, key)
        parts = bags if parts is None else parts.join(bags, [key, "chunk"], "full")
    return parts.select(key, (F.col("chunk") + 1).alias("part"),
                        *[F.coalesce(bag, F.array().cast(parts.schema[bag].dataType)).alias(bag) for bag in inputs])


def join_inner(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    return join_on_key(left, right, left_key, right_key, "inner")


def join_left(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    return join_on_key(left, right, left_key, right_key, "left")


def join_right(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    return join_on_key(left, right, left_key, right_key, "right")


def join_full(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    return join_on_key(left, right, left_key, right_key, "full")
