"""Exact similarity join of documents on the Jaccard similarity of their
five-word shingles, by partition-and-enumerate signatures.

Two sets with a similarity of at least ``t`` differ in a bounded number ``k`` of
elements. The domain of shingles is cut into groups of a few parts each, more
groups than ``k`` differences can spoil, so some group has at most one of them;
leaving out each of its parts in turn, one remainder is equal in both sets. The
hashes of these remainders are the signatures: similar sets always share one.
``k`` follows from the sizes, so signatures are made for bands of set sizes.

Some groups are spare, so similar documents are sure to share several. A very
common signature (a line that many documents repeat, or an empty remainder) is
therefore used only for documents in which as many groups are common as two
similar ones may share. Boilerplate then costs next to nothing, and no link is
lost.

Links are found without listing the pairs of a group. First each document is
compared with the first one under each of its signatures, which joins most of a
group. Documents that are still apart from others under a signature are compared
with a few other ones of it, again and again until that joins nothing more. Only
what remains apart then is compared pair by pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyframe.llm.components import connected
from tallyframe.llm.hashing import mix, shingles
from tallyframe.llm.storage import materialise, small_side

#: From this many documents on, a signature is common.
COMMON = 64
#: Documents under one signature that one task compares with as many others.
BLOCK = 2000
#: Documents under a signature that those still apart are compared with at a time.
LEADERS = 4
#: Pairs that a task collects before it sends them on.
_PAIRS = 50_000
_CHUNK = 500
_GROUP_BITS, _BAND_BITS = 17, 7


def _parity(members: np.ndarray) -> bytes:
    """One bit per class of shingles: whether their number is odd. Sets that
    differ in d elements differ in at most d bits."""
    bits = 1 << max(9, int(2 * len(members) - 1).bit_length())
    return np.packbits(np.bincount(members & np.uint32(bits - 1), minlength=bits).astype(np.uint8) & 1).tobytes()


def _fold(parity: bytes, size: int) -> np.ndarray:
    """The parity bits for a smaller number of classes."""
    words = np.frombuffer(parity, dtype=np.uint64)
    return np.bitwise_xor.reduce(words.reshape(-1, size // 8), axis=0)


def shingle_sets(docs: DataFrame, words: int = 5) -> DataFrame:
    """``(node, doc_id, n, digest, brief, parity, members)``: per document its
    number of distinct shingles, their parity bits in short and in full, and
    their 32-bit hashes, sorted. Two different
    shingles of a pair of documents share a hash about once in a million pairs;
    ``n`` is counted on 64 bits."""
    def sets(batches):
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                full = shingles(text.as_py(), words)
                members = np.unique((full >> np.uint64(32)).astype(np.uint32))
                digest = mix(np.array([mix(full).sum(dtype=np.uint64)]))[0].astype(np.int64)
                parity = _parity(members) if len(full) else b""
                rows.append((len(full), int(digest), _fold(parity, 64).tobytes() if len(full) else b"", parity, members.tobytes()))
            n, digest, brief, parity, members = zip(*rows) if rows else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(digest, pa.int64()),
                 *(pa.array(x, pa.binary()) for x in (brief, parity, members))],
                ["node", "doc_id", "n", "digest", "brief", "parity", "members"])

    rows = docs.select(F.monotonically_increasing_id().alias("node"), F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(sets, "node long, doc_id long, n long, digest long, brief binary, parity binary, members binary")


def bands(percent: int) -> list[int]:
    """Largest set size of each band; each is about 1 / t times the one before."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, tops[-1] * 100 // percent))
    return tops


def scheme(top: int, percent: int) -> tuple[int, int, int]:
    """For sets whose smaller one has at most ``top`` elements: the number of
    groups, of parts in each, and of groups that similar sets are sure to share."""
    differ = (top + top * 100 // percent) * (100 - percent) // (100 + percent)
    if differ == 0:
        return 1, 1, 1
    needed = differ // 2 + 1
    if top < 64:
        return needed, 4, 1
    return needed + needed // 4, 2, needed // 4 + 1


def signatures(members: np.ndarray, percent: int, tops: list[int]) -> np.ndarray:
    """Signatures of one set, each with its band and group in the low bits. The
    set plays the smaller part in its own band, and the larger part in the bands
    below that hold sizes similar to its own."""
    size, out = len(members), []
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(mix(members.astype(np.uint64) + np.uint64(1)), out=sums[1:])
    first = int(np.searchsorted(tops, -(-size * percent // 100)))
    for band in range(first, int(np.searchsorted(tops, size)) + 1):
        groups, parts, _ = scheme(tops[band], percent)
        n = groups * parts
        cuts = np.searchsorted(members, ((np.arange(n + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(n)))
        part = np.diff(sums[cuts]).reshape(-1, parts)
        rest = part if parts == 1 else part.sum(axis=1, dtype=np.uint64)[:, None] - part
        unit = np.arange(n, dtype=np.uint64)
        place = np.uint64(band << _GROUP_BITS) | (unit // np.uint64(parts) & np.uint64((1 << _GROUP_BITS) - 1))
        low = np.uint64(_GROUP_BITS + _BAND_BITS)
        out.append(mix(rest.ravel() + mix(unit + np.uint64(1))) >> low << low | place)
    return np.concatenate(out).view(np.int64)


def _signature_rows(sets: DataFrame, percent: int) -> DataFrame:
    tops = bands(percent)

    def rows(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, _CHUNK):
                part = batch.slice(at, _CHUNK)
                found = [signatures(np.frombuffer(m.as_py(), dtype=np.uint32), percent, tops)
                         for m in part.column("members")]
                node = np.repeat(part.column("node").to_numpy(), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(node)],
                                                 ["signature", "node"])

    return sets.select("node", "members").mapInArrow(rows, "signature long, node long")


def _shared_signatures(sets: DataFrame, percent: int) -> DataFrame:
    """``(signature, node)`` of signatures that several documents have, without
    the common ones of documents that don't depend on them."""
    under = Window.partitionBy("signature")
    shared = materialise(_signature_rows(sets, percent).withColumn("size", F.count("*").over(under))
                         .where("size > 1"), "signatures")
    rare = shared.where(F.col("size") < COMMON).select("signature", "node")
    common = shared.where(F.col("size") >= COMMON).select(
        "signature", "node", F.expr(f"shiftright(signature, {_GROUP_BITS}) & {(1 << _BAND_BITS) - 1}").alias("band"))
    sure = []
    for top in bands(percent):
        groups, _, count = scheme(top, percent)
        folded = -(-groups >> _GROUP_BITS)
        sure.append(str(-(-count // max(1, folded))))
    sure = F.split(F.lit(",".join(sure)), ",").cast("array<bigint>")
    group = F.expr(f"signature & {(1 << _GROUP_BITS) - 1}")
    depend = (common.groupBy("node", "band").agg(F.count_distinct(group).alias("groups"))
              .where(F.col("groups") >= F.get(sure, F.col("band").cast("int"))).select("node", "band"))
    return materialise(rare.unionByName(common.join(depend, ["node", "band"]).select("signature", "node")), "signatures")


def _filtered(pairs: DataFrame, test) -> DataFrame:
    """The pairs ``(a, b)`` whose columns ``n_a, n_b, x_a, x_b`` pass ``test``."""
    def rows(batches):
        for batch in batches:
            sizes, sets = [batch.column(c).to_pylist() for c in ("n_a", "n_b")], [batch.column(c) for c in ("x_a", "x_b")]
            passed = pa.array([test(n, m, x.as_buffer(), y.as_buffer()) for n, m, x, y in zip(*sizes, *sets)], pa.bool_())
            yield batch.select(["a", "b"]).filter(passed)

    return pairs.select("a", "b", "n_a", "n_b", "x_a", "x_b").mapInArrow(rows, "a long, b long")


def _with_sets(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"),
                                       F.col(column).alias(f"x_{side}")), side)
    return pairs


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose sets are similar. Parity bits rule
    most others out before whole sets are compared."""
    def near(n, m, x, y):
        size = min(len(x), len(y))
        apart = int(np.bitwise_count(_fold(x, size) ^ _fold(y, size)).sum())
        return apart * (100 + percent) <= (n + m) * (100 - percent) and min(n, m) * 100 >= max(n, m) * percent

    def linked(n, m, x, y):
        both = np.concatenate([np.frombuffer(x, dtype=np.uint32), np.frombuffer(y, dtype=np.uint32)])
        both.sort(kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= percent * (n + m - common)

    left = materialise(_filtered(_with_sets(pairs, sets, "parity"), near), "pairs")
    nodes = left.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return _filtered(_with_sets(left, sets.join(small_side(nodes), "node", "left_semi"), "members"), linked)


def _apart(shared: DataFrame, found: DataFrame) -> DataFrame:
    """``(signature, node, component)`` under signatures whose documents are in
    different components so far."""
    placed = shared.join(found, "node", "left").select("signature", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return materialise(placed.join(mixed.select("signature"), "signature"), "apart")


def _joined_by_leaders(apart: DataFrame, sets: DataFrame, turn: int, percent: int) -> DataFrame:
    """Links between documents and a few others under each of their signatures,
    which change from turn to turn."""
    place = F.struct("node", "component")
    leaders = apart.groupBy("signature").agg(*[
        F.min_by(place, F.xxhash64("node", F.lit(turn * LEADERS + i))).alias(f"lead{i}") for i in range(LEADERS)])
    leaders = leaders.select("signature", F.explode(F.array_distinct(F.array(*leaders.columns[1:]))).alias("lead"))
    pairs = apart.join(leaders, "signature").where(F.col("component") != F.col("lead.component"))
    pairs = pairs.select(F.least("node", "lead.node").alias("a"), F.greatest("node", "lead.node").alias("b")).distinct()
    return materialise(similar_pairs(pairs, sets, percent), "links")


def _still_apart(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a signature, are in different components so far, and
    whose parity bits (folded to 512) don't rule a link out. A signature with
    very many documents is compared in blocks, each pair of blocks by itself."""
    mixed = apart.withColumn("blocks", F.ceil(F.count("*").over(Window.partitionBy("signature")) / BLOCK))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cells = (mixed.withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("signature", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     "block", "node", "component")
             .join(sets.select("node", "n", "brief"), "node"))

    def pairs(cell, rows):
        *columns, parity = zip(*rows)
        node, block, component, n = (np.array(x) for x in columns)
        parity = np.frombuffer(b"".join(parity), dtype=np.uint64).reshape(len(node), -1)
        later = np.arange(len(node))
        for at in range(len(node)):
            ok = (component != component[at]) & (n * 100 >= n[at] * percent) & (n[at] * 100 >= n * percent)
            ok &= later > at if cell[1] == cell[2] else block != block[at]
            ok &= node > node[at] if cell[1] != cell[2] else True
            ok = np.flatnonzero(ok)
            if len(ok):
                apart = np.bitwise_count(parity[ok] ^ parity[at]).sum(axis=1)
                ok = ok[apart * (100 + percent) <= (n[ok] + n[at]) * (100 - percent)]
                yield np.minimum(node[at], node[ok]), np.maximum(node[at], node[ok])

    def compare(batches):
        cell, rows, held, count = None, [], [], 0

        def sent():
            a, b = (np.concatenate(side) for side in zip(*held))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        def compared():
            nonlocal count
            for found in pairs(cell, rows) if len(rows) > 1 else ():
                held.append(found)
                count += len(found[0])
                if count > _PAIRS:
                    yield sent()
                    count = 0

        for batch in batches:
            for sig, i, j, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (sig, i, j) != cell:
                    yield from compared()
                    cell, rows = (sig, i, j), []
                rows.append(row)
        yield from compared()
        if held:
            yield sent()

    return (cells.select("signature", "i", "j", "node", "block", "component", "n", "brief")
            .repartition("signature", "i", "j").sortWithinPartitions("signature", "i", "j")
            .mapInArrow(compare, "a long, b long").distinct())


def _as_links(found: DataFrame) -> DataFrame:
    return found.select(F.col("node").alias("a"), F.col("component").alias("b"))


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links reach. Two documents are
    linked if their sets of ``words``-word shingles have a Jaccard similarity of
    at least ``percent`` / 100.

    Letters A-Z are lowered and words stand between ASCII white space. A text of
    fewer words is one shingle; null and blank texts have none and are linked
    with nothing. Repeated rows and repeated ids each keep their row; a row whose
    component has no id gets null. Other columns are ignored."""
    sets = materialise(shingle_sets(docs, words), "shingles")
    full = sets.where("n > 0")
    first = materialise(full.groupBy("digest", "n").agg(F.min("node").alias("first"), F.count("*").alias("copies")),
                        "copies")
    copied = full.join(first.where("copies > 1"), ["digest", "n"]).where("node <> first").select("node")
    single = full.join(small_side(materialise(copied, "copies")), "node", "left_anti")
    shared = _shared_signatures(single, percent)
    lead = shared.groupBy("signature").agg(F.min("node").alias("a"))
    stars = shared.join(lead, "signature").where("node > a").select("a", F.col("node").alias("b")).distinct()
    links = materialise(similar_pairs(stars, sets, percent), "links")
    found = materialise(connected(links), "components")
    turn, apart = 0, _apart(shared, found)
    while not (links := _joined_by_leaders(apart, sets, turn, percent)).isEmpty():
        found = materialise(connected(_as_links(found).unionByName(links)), "components")
        turn, apart = turn + 1, _apart(apart.select("signature", "node"), found)
    rest = similar_pairs(_still_apart(apart, sets, percent), sets, percent)
    found = connected(_as_links(found).unionByName(rest))
    label = first.join(found.withColumnRenamed("node", "first"), "first", "left").select(
        "digest", "n", F.coalesce("component", "first").alias("component"))
    rows = materialise(sets.select("node", "doc_id", "n", "digest").join(label, ["digest", "n"], "left")
                       .select("doc_id", "n", F.coalesce("component", "node").alias("component")), "components")
    lowest = materialise(rows.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("size"))
                         .where("size > 1"), "components")
    return rows.join(small_side(lowest), "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("size") > 1, F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))
