"""Packing of tokenized documents into as few fixed-length sequences as possible.

Pieces are dealt to partitions and packed by best-fit decreasing. A lower bound
from dual-feasible functions then certifies each partition's number of
sequences. As many of its emptiest sequences as the bound leaves open, and the
one that rounding leaves open, give up their pieces; these meet those of other
partitions and are packed again, in ever fewer partitions until one is left.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import materialise
from tallyframe.llm.tokens import Encoder, vocabulary

LENGTH = 1024
END = 2
#: Pieces that one task packs at a time.
PARTITION = 50_000


def pieces(docs: DataFrame, length: int = LENGTH, end: int = END, path: str | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids and the
    id ``end``, cut into pieces of ``length`` if longer, of which the first takes
    what is over. The vocabulary's special token in a text is one id."""
    path = vocabulary(path)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches):
        encode, last = Encoder(path, special=True), struct.pack("<I", end)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memoryview(encode(text.as_py()) + last)
                size = len(ids) // 4
                stops = range((size - 1) % length + 1, size + 1, length)
                start = 0
                for i, stop in enumerate(stops):
                    out.append((doc_id, i, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start = stop
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] or
                                             [pa.array([], pa.int64())] * 5, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece long, start long, length long, ids_crc32 long").withColumn(
        "piece", F.col("piece").cast("int"))


def lower_bound(lengths: np.ndarray, room: int) -> float:
    """Sequences that the pieces need at least, not rounded up. Every function
    tried maps lengths so that what fits into one sequence never exceeds 1."""
    if not len(lengths):
        return 0.0
    count = np.bincount(lengths, minlength=room + 1).astype(float)
    size = np.arange(room + 1)
    best = float((count * size).sum() / room)
    for t in range(1, room // 2 + 1):  # pieces over room - t go with none of t or more
        best = max(best, count[room - t + 1:].sum() + (count[t:room - t + 1] * size[t:room - t + 1]).sum() / room)
    for k in range(1, 30):
        scaled = (k + 1) * size
        best = max(best, float((count * np.where(scaled % room == 0, size / room, scaled // room / k)).sum()))
    return best


def best_fit(lengths: np.ndarray, room: int) -> np.ndarray:
    """The sequence of each piece by best-fit decreasing: longest pieces first,
    each into the fullest sequence that still takes it."""
    free: list[list[int]] = [[] for _ in range(room + 1)]
    mask, used, out = 0, 0, np.zeros(len(lengths), dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        need = int(lengths[i])
        fits = mask >> need
        if fits:
            left = need + (fits & -fits).bit_length() - 1
            chosen = free[left].pop()
            if not free[left]:
                mask ^= 1 << left
        else:
            left, chosen, used = room, used, used + 1
        out[i] = chosen
        left -= need
        free[left].append(chosen)
        mask |= 1 << left
    return out


def _packer(room: int, last: bool):
    """Assign sequences to one partition's pieces. ``open`` marks the pieces of
    sequences to pack again, of which the last round has none."""
    def work(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        lengths = rows["length"].to_numpy()
        chosen = best_fit(lengths, room)
        filled = np.bincount(chosen, weights=lengths)
        spare = int(np.ceil(len(filled) - lower_bound(lengths, room) - 1e-9))
        again = np.zeros(len(filled), dtype=bool)
        if not last and spare > 0:
            again[np.argsort(filled, kind="stable")[:2 * spare]] = True
        rows = rows.assign(bin=chosen, open=again[chosen]).sort_values(["bin", "id"], kind="stable")
        rows["offset"] = rows.groupby("bin")["length"].cumsum() - rows["length"]
        return rows[["id", "part", "length", "bin", "offset", "open"]]

    return work


def pack(found: DataFrame, room: int = LENGTH) -> DataFrame:
    """``found`` (any columns and ``length``, 1 to ``room``) with ``sequence_id``
    and ``offset``: its place in a sequence of ``room`` tokens. Offsets are
    gapless from 0. An empty table stays empty."""
    found = materialise(found.withColumn("id", F.monotonically_increasing_id()), "pieces")
    whole = found.where(F.col("length") == room).select(
        "id", (-1 - F.col("id")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest, done, turn = found.where(F.col("length") < room).select("id", "length"), [whole], 1
    while True:
        parts = max(1, -(-rest.count() // PARTITION))
        last = parts == 1
        packed = materialise(
            rest.withColumn("part", F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(parts))).groupBy("part").applyInPandas(
                _packer(room, last), "id long, part long, length long, bin long, offset long, open boolean"), "sequences")
        number = F.lit(turn << 56) + F.col("part") * (1 << 24) + F.col("bin")
        done.append(packed.where("not open").select("id", number.alias("sequence_id"), "offset"))
        if last:
            break
        rest, turn = packed.where("open").select("id", "length"), turn + 1
    places = done[0]
    for more in done[1:]:
        places = places.unionByName(more)
    return found.join(places, "id").drop("id")


def packed_documents(docs: DataFrame, room: int = LENGTH, end: int = END, path: str | None = None) -> DataFrame:
    """All documents (``doc_id``, ``text``) cut into pieces and packed. A null
    text is an empty one, which is the id ``end`` alone; repeated rows each keep
    their pieces; other columns are ignored."""
    return pack(pieces(docs, room, end, path), room)
