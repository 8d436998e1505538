"""Streaming sources and idempotent batch sinks.

``BatchLog`` stores what each micro-batch produced under ``batch=<id>``, each
write in a fresh attempt folder. A batch replayed after a restart has the same
id and the same input files, so every committed attempt of a batch holds the
same rows; readers take exactly one committed attempt per batch id, so nothing
is counted twice and nothing is overwritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyframe import fs
from tallyframe.sources.tables import table_path


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<base>/<name>.parquet`` (one file or a folder of files) as a
    stream of new files."""
    path = table_path(base, name)
    schema: StructType = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base.rstrip("/"))


def run_available(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handle_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


class BatchLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("errorifexists").parquet(fs.new_attempt(f"{self.path}/batch={batch_id}"))

    def batches(self) -> list[int]:
        names = fs.list_names(self.spark, self.path)
        return sorted(int(n.removeprefix("batch=")) for n in names if n.startswith("batch="))

    def committed(self, after: int = -1) -> list[str]:
        """One committed attempt of each batch later than ``after``."""
        attempts = [fs.committed_attempt(self.spark, f"{self.path}/batch={i}") for i in self.batches() if i > after]
        return [a for a in attempts if a is not None]

    def read(self, schema: StructType) -> DataFrame:
        paths = self.committed()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


class FoldedLog(BatchLog):
    """A growing table of the rows of all batches. The folders of every ``fold``
    batches are copied into one, ``fold`` of those into one again, and so on. So
    a read opens few folders however many batches there were, and a row is copied
    once for each level."""

    def __init__(self, spark: SparkSession, path: str, fold: int = 16):
        super().__init__(spark, path)
        self.fold = fold

    def write(self, df: DataFrame, batch_id: int) -> None:
        super().write(df, batch_id)
        size = self.fold
        while (batch_id + 1) % size == 0:
            first = batch_id + 1 - size
            rows = self.spark.read.schema(df.schema).parquet(*self.committed(after=first - 1))
            rows.write.parquet(fs.new_attempt(f"{self.path}/batches={first}-{batch_id}"))
            size *= self.fold

    def committed(self, after: int = -1) -> list[str]:
        """One committed attempt of each of the largest runs of batches later than
        ``after``."""
        spans = [(i, i, f"batch={i}") for i in self.batches()]
        for name in fs.list_names(self.spark, self.path):
            if name.startswith("batches="):
                first, last = map(int, name.removeprefix("batches=").split("-"))
                spans.append((first, last, name))
        found = []
        for first, last, name in sorted(spans, key=lambda span: (span[0], -span[1])):
            attempt = fs.committed_attempt(self.spark, f"{self.path}/{name}") if first > after else None
            if attempt:
                found.append(attempt)
                after = last
        return found


class RunningTable:
    """A table that every batch adds rows to and ``merge`` reduces to its current
    state; merging twice must change nothing. A batch stores its own rows only,
    and every ``merge_every`` batches all are merged into one stored table, so
    neither a batch nor a read costs more the more batches there were. Any
    process can read the current table from ``path`` between batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame],
                 merge_every: int = 16):
        self.schema, self.merge, self.merge_every = schema, merge, merge_every
        self.added = BatchLog(spark, f"{path}/added")
        self.merged = BatchLog(spark, f"{path}/merged")

    def start(self, rows: DataFrame) -> None:
        """Store the rows that the table has before the first batch, once."""
        if not self.paths():
            self.merged.write(rows, -1)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        self.added.write(rows, batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            self.merged.write(self.read(), batch_id)

    def has(self, batch_id: int) -> bool:
        """Whether the rows of a batch are stored."""
        return fs.committed_attempt(self.added.spark, f"{self.added.path}/batch={batch_id}") is not None

    def paths(self) -> list[str]:
        for last in reversed(self.merged.batches()):
            whole = fs.committed_attempt(self.merged.spark, f"{self.merged.path}/batch={last}")
            if whole:
                return [whole, *self.added.committed(after=last)]
        return self.added.committed()

    def read(self) -> DataFrame:
        paths, spark = self.paths(), self.added.spark
        return self.merge(spark.read.schema(self.schema).parquet(*paths) if paths else
                          spark.createDataFrame([], self.schema))


class RunningCounts(RunningTable):
    """Counts per key over all batches so far: ``keys`` and ``n``."""

    def __init__(self, spark: SparkSession, path: str, keys: list[StructField], merge_every: int = 16):
        names = [k.name for k in keys]
        super().__init__(spark, path, StructType([*keys, StructField("n", LongType())]),
                         lambda rows: rows.groupBy(*names).agg(F.sum("n").alias("n")), merge_every)
