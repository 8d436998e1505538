"""Token sequences written to disk in training order.

Documents are tokenized once and cut into sequences of a fixed number of ids,
which are stored. A keyed permutation of 0 .. n - 1 gives every sequence its
global slot: a Feistel network over the next larger power of four, applied again
to numbers that fall outside (cycle walking). No table of slots is kept: the key
and n say where any sequence lies. Shards hold ranges of slots in order, with
records of one size, so a reader streams them and resumes at any slot by plain
arithmetic.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.hashing import mix
from tallyframe.llm.storage import materialise
from tallyframe.llm.tokens import Encoder, vocabulary

#: Ids per sequence; sequences per shard.
LENGTH, SHARD = 1024, 8192
#: Bytes per record: ids fit into 16 bits, and a line end closes a record.
STRIDE = 2 * LENGTH + 1
END = 50256
ROUNDS = 6
#: Tasks that write shards, at most; each writes a range of them.
WRITERS = 20_000
#: Sequences that serve as the dictionary when others are compressed.
KNOWN = 64


def permuted(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slots of ``numbers`` under the permutation of 0 .. n - 1 for ``key``."""
    half = np.uint64(max(1, -(-(n - 1).bit_length() // 2)))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(ROUNDS, dtype=np.uint64) + mix(np.array([key], dtype=np.int64).view(np.uint64)))
    out = numbers.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        out[outside] = left << half | right
        outside = outside[out[outside] >= np.uint64(n)]
    return out.astype(np.int64)


def _sequences(batches, encode):
    """``(ids, doc_ids)`` of the sequences of one partition. Documents follow
    each other, each closed by ``END``; the last sequence is filled up with it."""
    end = np.array([END], dtype="<u2").tobytes()
    held, docs = bytearray(), []
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            held += np.frombuffer(encode(text.as_py()), dtype="<u4").astype("<u2").tobytes() + end
            docs.append(doc_id)
            whole = len(held) // (2 * LENGTH) * 2 * LENGTH
            for at in range(0, whole, 2 * LENGTH):
                yield bytes(held[at:at + 2 * LENGTH]), docs
                docs = [doc_id] if len(held) > at + 2 * LENGTH else []
            del held[:whole]
    if held:
        yield bytes(held) + end * (LENGTH - len(held) // 2), docs


def _dictionary(known: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_training_order(docs: DataFrame, folder: str, key: int, path: str | None = None) -> DataFrame:
    """Write all documents (``doc_id``, ``text``) into the new folder ``folder``,
    a subfolder ``shard=<number>`` with one file per shard, and return the index:
    ``slot, shard, position`` (the record's first byte) and ``doc_ids``.

    A record is ``LENGTH`` 16-bit little-endian ids and a line end. The order
    depends on the key and on how the input is split. Null texts are empty, which
    is one ``END``; an empty table writes no shard; repeated rows are all written."""
    path = vocabulary(path)

    def cut(batches):
        part, found = TaskContext.get().partitionId(), _sequences(batches, Encoder(path))
        nth = 0
        while some := list(islice(found, 1000)):
            ids, doc_ids = zip(*some)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(some), pa.int64()), pa.array(range(nth, nth + len(some)), pa.int64()),
                 pa.array(ids, pa.binary()), pa.array(doc_ids, pa.list_(pa.int64()))], ["part", "nth", "ids", "doc_ids"])
            nth += len(some)

    stored = materialise(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "part long, nth long, ids binary, doc_ids array<long>"), "sequences", compression="zstd")
    begins, total = {}, 0
    for part, size in sorted(stored.groupBy("part").count().collect()):
        begins[part], total = total, total + size
    known = b"".join(row.ids for row in stored.select("ids").head(KNOWN))

    def place(part: pd.Series, nth: pd.Series) -> pd.Series:
        return pd.Series(permuted(part.map(begins).to_numpy(dtype=np.int64) + nth.to_numpy(), total, key))

    def packed(ids: pd.Series) -> pd.Series:
        return ids.map(zstandard.ZstdCompressor(level=3, dict_data=_dictionary(known)).compress)

    def unpacked(ids: pd.Series) -> pd.Series:
        return ids.map(zstandard.ZstdDecompressor(dict_data=_dictionary(known)).decompress)

    slot, shard = F.pandas_udf(place, "long")("part", "nth").alias("slot"), F.floor(F.col("slot") / SHARD).alias("shard")
    shards = max(1, -(-total // SHARD))
    writers = min(shards, WRITERS)
    (stored.select(slot, F.pandas_udf(packed, "binary")("ids").alias("ids")).select(shard, "slot", "ids")
     .repartitionById(writers, F.floor(F.col("shard") * writers / shards).cast("int"))
     .select("shard", "slot", F.pandas_udf(unpacked, "binary")("ids").cast("string").alias("value"))
     .sortWithinPartitions("shard", "slot").select("shard", "value").write.partitionBy("shard").text(folder))
    return stored.select(slot, "doc_ids").select("slot", shard, (F.col("slot") % SHARD * STRIDE).alias("position"), "doc_ids")
