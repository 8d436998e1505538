"""Intermediate tables of long jobs, kept where every executor can read them."""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tallyframe.session import fresh_dir


def materialise(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it
    back. This cuts the lineage, so a lost executor costs a re-read and not the
    work before it, and gives Spark the table's true size for join planning.
    ``compression`` is a codec of Parquet's, the session's by default."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, limit: int = 64 << 20) -> DataFrame:
    """``df``, all of fixed-width columns, marked for broadcast if its counted rows
    take at most ``limit`` bytes. Otherwise Spark chooses the join."""
    def width(kind) -> int:
        return 8 + sum(width(f.dataType) for f in kind) if isinstance(kind, StructType) else 8

    return F.broadcast(df) if df.count() * (16 + width(df.schema)) <= limit else df


def compressed(df: DataFrame, column: str = "text") -> DataFrame:
    """``df`` with a text column as compressed bytes (null stays null), for
    texts that have to be shuffled: they take half as much disk and network."""
    names = df.columns

    def rows(batches):
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            packed = [None if t is None else pack(t.encode("utf-8", "surrogatepass"))
                      for t in batch.column(column).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(packed, pa.binary()) if c == column else batch.column(c) for c in names], names)

    schema = StructType([StructField(f.name, BinaryType() if f.name == column else f.dataType) for f in df.schema])
    return df.mapInArrow(rows, schema)


def expanded(packed: bytes | None) -> str:
    """The text of a value of ``compressed``; empty for null."""
    return zstandard.ZstdDecompressor().decompress(packed).decode("utf-8", "surrogatepass") if packed else ""
