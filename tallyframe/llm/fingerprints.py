"""Document fingerprints that estimate how much of one text is in another.

A fingerprint keeps every hash of a text's 24-byte runs that falls below a fixed
fraction of the hash range. Which hashes are kept doesn't depend on the text's
length, so the fingerprint of a union is the union of the fingerprints, and a
short text can be sought in a very long one. A digest of the whole text comes
first, which decides for texts too short to keep any hash.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyframe.llm.hashing import byte_runs
from tallyframe.llm.storage import compressed, expanded

RUN_BYTES = 24
#: One run in so many is kept.
SCALE = 16


def fingerprint(text: str | None) -> str:
    """16 hex digits of the whole text's SHA-256, a colon, and the kept hashes
    in ascending order, 8 hex digits each. Null counts as empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    found = byte_runs(raw, RUN_BYTES)
    kept = np.unique((found[found < np.uint64((1 << 64) // SCALE)] * np.uint64(SCALE) >> np.uint64(32)).astype(">u4"))
    return f"{hashlib.sha256(raw).hexdigest()[:16]}:{kept.tobytes().hex()}"


def _hashes(mark: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(mark.partition(":")[2]), dtype=">u4")


def _common(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))


def likeness(a: str, b: str) -> float:
    """Estimated share of the two texts' runs that both have, 0 to 1."""
    if a == b:
        return 1.0
    x, y = _hashes(a), _hashes(b)
    both = _common(x, y)
    return both / max(1, len(x) + len(y) - both)


def containment(a: str, b: str) -> float:
    """Estimated share of the first text's runs that the second has, 0 to 1."""
    if a == b:
        return 1.0
    x = _hashes(a)
    return _common(x, _hashes(b)) / max(1, len(x))


def merged(marks: list[str]) -> str:
    """The kept hashes of all texts together, after an empty digest."""
    found = np.unique(np.concatenate([_hashes(m) for m in marks])) if marks else np.zeros(0)
    return ":" + found.astype(">u4").tobytes().hex()


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, both compressed: the text of the
    next row in ascending order of ``doc_id`` (nulls first, ties in a fixed
    order); the last row gets the first one's.

    Ids are cut into ranges at values that occur, so the row a range lacks is
    known beforehand and is sent to it as well. Texts are shuffled once."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 100 * ranges).alias("cuts"), F.min("doc_id").alias("low"),
                     F.count_if(F.col("doc_id").isNull()).alias("nulls")).first()
    cuts = sorted({c for c in found.cuts or [] if c > found.low or found.nulls})
    step = max(1, math.isqrt(len(cuts)))

    def longs(values):
        return F.filter(F.split(F.lit(",".join(map(str, values))), ",").cast("array<string>"),
                        lambda v: v != "").cast("array<bigint>")

    coarse = F.size(F.filter(longs(cuts[::step]), lambda c: c <= F.col("doc_id")))
    fine = F.size(F.filter(F.slice(longs(cuts), F.greatest(F.lit(1), (F.col("coarse") - 1) * step + 1), step),
                           lambda c: c <= F.col("doc_id")))
    place = compressed(docs).withColumn("coarse", coarse).withColumn(
        "place", F.when(F.col("coarse") > 0, (F.col("coarse") - 1) * step + fine).otherwise(0))
    lowest = None if found.nulls else found.low
    copies = F.array(
        F.struct(F.col("place").alias("range"), F.lit(0).alias("copy")),
        F.when(F.col("doc_id") == F.get(longs(cuts), F.col("place") - 1),
               F.struct((F.col("place") - 1).alias("range"), F.lit(1).alias("copy"))),
        F.when(F.col("doc_id").eqNullSafe(F.lit(lowest).cast("long")),
               F.struct(F.lit(len(cuts)).alias("range"), F.lit(2).alias("copy"))))
    dealt = place.select("doc_id", "text", F.inline(F.filter(copies, lambda c: c.isNotNull())))
    order = Window.partitionBy("range").orderBy("copy", F.asc_nulls_first("doc_id"), "text")
    return (dealt.withColumn("next_text", F.lead("text").over(order))
            .where("copy = 0").select("doc_id", "text", "next_text"))


def edit_report(docs: DataFrame) -> DataFrame:
    """How fingerprints follow an edit: per document its fingerprint and that of
    an edited text, whose last half is replaced by as much of the next
    document's beginning, with the likeness of the document's fingerprint to the
    edited text's and to the next document's. Null texts count as empty; an
    empty table gives no rows; repeated rows each keep theirs."""
    def report(batches):
        for batch in batches:
            out = []
            for doc_id, text, after in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "next_text"))):
                text, after = expanded(text), expanded(after)
                half = len(text) // 2
                edited = text[:len(text) - half] + after[:half]
                own, changed, other = fingerprint(text), fingerprint(edited), fingerprint(after)
                out.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), own, changed,
                            likeness(own, changed), likeness(own, other), containment(own, changed),
                            containment(own, other)))
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], schema=arrow)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
             "in_edited", "in_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()] + [pa.float64()] * 4
    arrow = pa.schema(list(zip(names, kinds)))
    return with_next(docs).mapInArrow(
        report, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                "near_edited double, near_next double, in_edited double, in_next double")
