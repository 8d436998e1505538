"""Groups of nearly equal vectors under one label, by binary codes.

A vector is turned by random rotations and only the signs are kept. Each such code
stores its inner product with the vector it stands for; divided by that, a code is
an unbiased stand-in for the vector. Codes of independent rotations have
independent errors, so their product estimates a cosine without bias, and its
spread is known. Only vectors whose estimate comes within ``SPREADS`` of the limit
are compared exactly.

Code bits also say whom to compare: vectors that agree in all bits of one of
several keys. Similar vectors agree in most bits, so the number of keys is set to
miss at most one pair in ``1 / MISS`` that just reaches the limit, fewer of those
beyond it. Vectors that may be similar form groups, and each vector is moved once
to its group, where all cosines are computed in double precision. Links are
counted there and only those that tie a group together are kept, so a dense group
costs rows in proportion to its size.
"""

from __future__ import annotations

from functools import lru_cache
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.components import connected
from tallyframe.llm.hashing import mix
from tallyframe.llm.storage import materialise
from tallyframe.llm.vectors import finite, matrix

#: Rotations per vector, half of them for each of two independent stand-ins.
ROTATIONS = 4
#: How many standard errors an estimate may be off.
SPREADS = 5
MISS = 2e-4
#: Vectors expected under one key, and the most that one task compares with each other.
UNDER_KEY, BLOCK = 16, 2000
#: Up to this many vectors under a key are compared pair by pair.
_FEW = 8


@lru_cache(maxsize=4)
def _rotations(width: int) -> np.ndarray:
    """Random rotations of ``width`` dimensions."""
    return np.stack([np.linalg.qr(np.random.default_rng(i).normal(size=(width, width)))[0] for i in range(ROTATIONS)])


def codes(x: np.ndarray, width: int) -> np.ndarray:
    """A row of bytes per unit vector, padded to ``width`` components: the signs
    under each rotation, then the inner product of each code with its vector."""
    turned = np.einsum("nd,rde->nre", np.pad(x, ((0, 0), (0, width - x.shape[1]))), _rotations(width), optimize=True)
    factor = np.abs(turned).sum(axis=2) / np.sqrt(width)
    return np.concatenate([np.packbits(turned > 0, axis=2).reshape(len(x), -1),
                           np.ascontiguousarray(factor, dtype=np.float32).view(np.uint8)], axis=1)


def _bytes(column) -> np.ndarray:
    """Values of one length as the rows of a table of bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(len(column), -1)


def _signs(code: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(code[:, :-4 * ROTATIONS]), axis=1)


class Coded:
    """Two independent unbiased stand-ins for each coded vector, and the mean
    square of their errors."""

    def __init__(self, code: np.ndarray):
        factor = np.ascontiguousarray(code[:, -4 * ROTATIONS:]).view(np.float32)
        sign = _signs(code).reshape(len(code), ROTATIONS, -1) * np.float32(2) - 1
        sign /= np.sqrt(np.float32(sign.shape[2])) * factor[:, :, None]
        back, half = _rotations(sign.shape[2]).astype(np.float32), ROTATIONS // 2
        self.one, self.two = (sum(sign[:, r] @ back[r].T for r in range(at, at + half)) / half for at in (0, half))
        self.off = (1 / factor ** 2 - 1).mean(axis=1) / half

    def may_reach(self, limit: float, x=slice(None), y=None) -> np.ndarray:
        """Whether cosines may reach ``limit``: between vectors ``x`` and ``y``
        side by side, or without ``y`` between all of ``x``."""
        if y is None:
            near, off, away = (self.one[x] @ self.two[x].T + self.two[x] @ self.one[x].T) / 2, self.off[x][:, None], self.off[x]
        else:
            near = (np.einsum("nd,nd->n", self.one[x], self.two[y]) + np.einsum("nd,nd->n", self.two[x], self.one[y])) / 2
            off, away = self.off[x], self.off[y]
        return near >= limit - SPREADS * np.sqrt(((off + away) * (1 - limit ** 2) + off * away) / 2 / (self.one.shape[1] - 1))


def key_scheme(limit: float, vectors: int) -> tuple[int, int]:
    """Bits per key, so that about ``UNDER_KEY`` of so many unrelated vectors
    share one, and the number of keys that ``MISS`` needs."""
    bits = max(4, ceil(log2(max(2, vectors / UNDER_KEY))))
    agree = (1 - acos(limit) / pi) ** bits
    return bits, ceil(log(MISS) / log(1 - agree)) if agree < 1 else 1


def code_keys(code: np.ndarray, bits: int, count: int) -> np.ndarray:
    """A row of ``count`` keys per code, each a hash of ``bits`` of its signs."""
    sign, out = _signs(code), []
    for nth in range(count):
        chosen = np.packbits(sign[:, np.random.default_rng(nth).permutation(sign.shape[1])[:bits]], axis=1)
        key = np.full(len(code), nth, np.uint64)
        for at in range(chosen.shape[1]):
            key = mix((key << np.uint64(8)) + chosen[:, at])
        out.append(key.view(np.int64))
    return np.stack(out, axis=1)


def _first_linked(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row that links reach."""
    first = np.arange(len(near))
    while True:
        low = np.minimum(first, np.where(near, first, len(near)).min(axis=1))
        low = low[low]
        if (low == first).all():
            return first
        first = low


def _in_cells(rows: DataFrame, keys: list[str], compare, schema: str) -> DataFrame:
    """The results of ``compare`` over tables of ``rows`` (with ``node``) in which
    those with equal ``keys`` stand together. It gets the table, where each such
    run begins, its size, and whether two rows are to be compared: a key with many
    rows is split into blocks, and every two blocks meet in a task."""
    large = materialise(rows.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1"), "large")
    cells = (rows.join(large, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
             .withColumn("side", F.pmod(F.xxhash64("node"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select(*rows.columns, F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side"))
    cut = [*keys, "i", "j"]

    def runs(table):
        change = np.any([np.diff(np.asarray(table.column(c))) != 0 for c in cut], axis=0)
        return np.concatenate([[0], np.flatnonzero(change) + 1])

    def compared(table, begin):
        i, j, side = (np.asarray(table.column(c)) for c in ("i", "j", "side"))
        return compare(table, begin, np.diff(np.append(begin, len(table))), np.where(i == j, np.arange(len(i)), -1 - side))

    def whole_runs(batches):
        held = None
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                table = table if held is None else pa.concat_tables([held, table])
                begin = runs(table)
                if len(begin) > 1:
                    yield from compared(table.slice(0, begin[-1]), begin[:-1])
                held = table.slice(begin[-1])
        if held is not None:
            yield from compared(held, runs(held))

    return cells.repartition(*cut).sortWithinPartitions(*cut).mapInArrow(whole_runs, schema)


def _candidates(coded: DataFrame, limit: float) -> DataFrame:
    """Links ``(a, b)`` that tie together all vectors under one key whose
    estimates may reach the limit."""
    bits, count = key_scheme(limit, coded.count())

    @F.arrow_udf("array<long>")
    def keyed(code: pa.Array) -> pa.Array:
        found = code_keys(_bytes(code), bits, count)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * count, found.ravel())

    def compare(table, begin, size, group):
        node, coded = np.asarray(table.column("node")), Coded(_bytes(table.column("code")))
        run, few = np.repeat(np.arange(len(begin)), size), np.repeat(size <= _FEW, size)
        a, b = [], []
        for lag in range(1, min(_FEW, len(node))):
            x = np.flatnonzero((run[lag:] == run[:-lag]) & few[lag:])
            x = x[coded.may_reach(limit, x, x + lag)]
            a.append(node[x])
            b.append(node[x + lag])
        for start, length in zip(begin[size > _FEW], size[size > _FEW]):
            part = slice(start, start + length)
            near = coded.may_reach(limit, part) & np.not_equal.outer(group[part], group[part])
            a.append(node[part][_first_linked(near)])
            b.append(node[part])
        a, b = np.concatenate([*a, node[:0]]), np.concatenate([*b, node[:0]])
        yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    rows = coded.select("kind", "node", "code", F.explode(keyed("code")).alias("key"))
    return _in_cells(rows, ["kind", "key"], compare, "a long, b long").distinct()


def _unit(column) -> np.ndarray:
    x = matrix(column)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _exact_links(members: DataFrame, limit: float) -> DataFrame:
    """``(a, b, links)`` per vector ``a`` and cell: one that it is tied to, itself
    if none, and the number of rows that it is linked to there."""
    def compare(table, begin, size, group):
        node, copies = np.asarray(table.column("node")), np.asarray(table.column("copies"))
        out = []
        for start, length in zip(begin, size):
            part = slice(start, start + length)
            x = _unit(table.column("embedding").slice(start, length).combine_chunks())
            near = (x @ x.T >= limit) & np.not_equal.outer(group[part], group[part])
            out.append((node[part], node[part][_first_linked(near)], near @ copies[part]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["a", "b", "links"])

    return _in_cells(members, ["component"], compare, "a long, b long, links long")


def near_vectors(vectors: DataFrame, limit: float = 0.98) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): ``vec_id``,
    ``n_links``, the number of other rows with the same label and a cosine of at
    least ``limit``, and ``component_id``, the smallest ``vec_id`` that links reach.

    Vectors that are null or zero or hold null or non-finite components are linked
    with nothing, nor are those without a label. Only vectors of one length are
    compared. Repeated rows and ids each keep their row and count as links.
    Other columns are ignored. Equal vectors are known by a 64-bit hash."""
    usable = finite() & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    full = rows.where(usable).select("vec_id", F.xxhash64("label", "embedding").alias("node"),
                                     F.xxhash64("label", F.size("embedding")).alias("kind"), "embedding")
    width = max(64, -(-(full.agg(F.max(F.size("embedding"))).first()[0] or 0) // 8) * 8)

    def coded(batches):
        for batch in batches:
            sizes, out = batch.column("embedding").value_lengths().to_numpy(), np.empty(batch.num_rows, dtype=object)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                out[at] = [r.tobytes() for r in codes(_unit(batch.column("embedding").take(pa.array(at))), width)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("kind"), pa.array(out, pa.binary())],
                                             ["node", "kind", "code"])

    distinct = materialise(
        full.select("node", "kind", "embedding").mapInArrow(coded, "node long, kind long, code binary")
        .groupBy("node").agg(F.min(F.struct("kind", "code")).alias("x"), F.count("*").alias("copies"))
        .select("node", "x.kind", "x.code", "copies"), "codes")
    groups = materialise(connected(_candidates(distinct, limit)), "groups")
    members = materialise(full.select("node", "embedding").join(groups, "node").groupBy("node", "component")
                          .agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies")), "members")
    found = materialise(_exact_links(members, limit), "links")
    placed = (distinct.select("node", "copies")
              .join(found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
              .join(connected(found.select("a", "b")), "node", "left")
              .select("node", F.coalesce("component", "node").alias("component"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")).where("n_links > 0"))
    linked = materialise(full.select("vec_id", "node").join(materialise(placed, "places"), "node", "left")
                         .select("vec_id", "component", "n_links"), "vectors")
    lowest = linked.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    result = linked.join(materialise(lowest, "components"), "component", "left").unionByName(
        rows.where(~usable).select("vec_id"), allowMissingColumns=True)
    return result.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id"))
