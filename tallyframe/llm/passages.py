"""Removal of passages that earlier documents already have.

Texts are cut into sentences and lines. The digest of each such unit is grouped
over all documents, and the first occurrence (lowest ``doc_id``, then position)
stays. Later copies go where they make up a passage: neighbouring repeated units
of at least ``MIN_WORDS`` words together. Short formulas, such as a licence line,
stay everywhere, and so does the part of a sentence that a passage begins or ends in.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyframe.llm.storage import materialise

MIN_WORDS = 25

#: What closes a sentence or a line; it belongs to the unit that it closes.
_END = re.compile(r"[.!?]+\s+|[。！？]+\s*|\n+")


def units(text: str):
    """``(start, end, words, digest)`` of each sentence or line with words. White
    space is evened out and letters are lowered before hashing."""
    at = 0
    for end in [*(m.end() for m in _END.finditer(text)), len(text)]:
        words = text[at:end].lower().split()
        if words:
            yield at, end, len(words), blake2b(" ".join(words).encode("utf-8", "surrogatepass"), digest_size=16).digest()
        at = end


def _unit_rows(batches):
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            rows = [(node, doc_id, nth, *unit) for node, doc_id, text in zip(*(part.column(c).to_pylist() for c in ("node", "doc_id", "text")))
                    for nth, unit in enumerate(units(text or ""))]
            if rows:
                names = ["node", "doc_id", "nth", "start", "end", "words", "digest"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "digest" else pa.int64())
                                                  for n, c in zip(names, zip(*rows))], names)


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given stretches, each from its start to its end."""
    at, kept = 0, []
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return "".join([*kept, text[at:]])


def _cut_spans(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    found = [None if s is None else sorted((x["start"], x["end"]) for x in s) for s in spans]
    return pd.DataFrame({"text": [None if s is None else _cut(t, s) for t, s in zip(text, found)],
                         "removed": [s and [{"start": a, "length": b - a} for a, b in s] for s in found]})


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and two new columns:
    ``removed``, an array of ``(start, length)`` in code points of the original
    text, and ``n_removed``, the code points removed in all.

    Ranks are by ``doc_id`` (nulls last), then by position. Rows that agree in
    ``doc_id`` and ``text`` are one document and are treated alike. Null texts
    stay null, rows without repeated passages keep their text as it is, and a
    document that is nothing but repeats is left with an empty text. Columns of
    ``docs`` named ``removed`` or ``n_removed`` are replaced, others are kept."""
    columns = [c for c in docs.columns if c not in ("removed", "n_removed")]
    node = F.xxhash64(F.col("doc_id").cast("string"), F.col("text"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", node.alias("node"))
    found = materialise(rows.select("node", "doc_id", "text").mapInArrow(
        _unit_rows, "node long, doc_id long, nth long, start long, end long, words long, digest binary"), "units")
    rank = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)), F.col("node"), F.col("nth"))
    again = found.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = found.join(materialise(again.select("digest", "first"), "repeats"), "digest").where(rank != F.col("first"))
    later = later.select("node", "nth", "start", "end", "words").distinct()
    run = F.col("nth") - F.row_number().over(Window.partitionBy("node").orderBy("nth"))
    passages = (later.withColumn("run", run).groupBy("node", "run")
                .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"))
                .where(F.col("words") >= min_words))
    spans = materialise(passages.groupBy("node").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "passages")
    cutter = F.pandas_udf(_cut_spans, "text string, removed array<struct<start:long,length:long>>")
    cut = (docs.select(F.struct(*columns).alias("row"), "text", node.alias("node"))
           .join(spans, "node", "left").withColumn("cut", cutter("text", "spans")))
    return cut.select(
        *[F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.col("cut.text")).alias(c) if c == "text"
          else F.col("row")[c].alias(c) for c in columns],
        F.coalesce("cut.removed", F.array().cast("array<struct<start:bigint,length:bigint>>")).alias("removed"),
        F.coalesce(F.aggregate("cut.removed", F.lit(0).cast("long"), lambda n, x: n + x.length), F.lit(0))
        .cast("long").alias("n_removed"))
