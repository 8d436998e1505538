"""Snapshot tables and round-by-round merges.

A snapshot table is a folder of snapshots plus a ``_commits`` folder. A new
snapshot is written in full by Spark into a folder of its own (its
``_SUCCESS`` marker appears only when every task committed) and then published
by creating the commit file ``_commits/<n>`` that names it, so readers see the
old table or the new one, never a partial write. Nothing is overwritten or
deleted: a publish that stopped half-way leaves an unnamed folder behind, and
re-running it writes a new one from the same inputs and gives the same table.
Round-by-round merges store each round in a fresh attempt folder and resume
after the last round with a committed attempt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe import fs


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def current_version(self) -> int | None:
        names = [n for n in fs.list_names(self.spark, self._commits()) if n.isdigit()]
        return max(int(n) for n in names) if names else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def current_path(self) -> str:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no published snapshot in {self.path}")
        folder = fs.read_text(self.spark, f"{self._commits()}/{version:010d}").strip()
        return f"{self.path}/{folder}"

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.current_path())

    def publish(self, df: DataFrame, sort_by: list[str] | None = None) -> int:
        """Write ``df`` as the next snapshot and make it current. With
        ``sort_by``, files hold key ranges sorted by those columns, so filters
        on the leading key skip files and row groups by their statistics."""
        version = (self.current_version() or 0) + 1
        target = fs.new_attempt(f"{self.path}/v={version}")
        if sort_by:
            df = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        df.write.mode("errorifexists").parquet(target)
        fs.write_text(self.spark, f"{self._commits()}/{version:010d}", target[len(self.path) + 1:] + "\n")
        return version


def seq_batches(updates: DataFrame, batches: int, state_dir: str, seq_col: str = "seq",
                accuracy: int = 100_000) -> list[DataFrame]:
    """Cut ``updates`` into ``batches`` consecutive ``seq`` ranges holding
    nearly equal numbers of rows, using approximate quantiles of ``seq``. The
    bounds are stored in ``state_dir`` and used again by a run that resumes, as
    they would vary with the way rows are spread over tasks."""
    probs, path = [i / batches for i in range(1, batches)], f"{state_dir.rstrip('/')}/bounds-{batches}"
    known = fs.read_text(updates.sparkSession, path)
    if known is None:
        found = updates.agg(F.percentile_approx(seq_col, probs, accuracy).alias("q")).first()["q"] if probs else []
        known = ",".join(map(str, found or []))
        fs.write_text(updates.sparkSession, path, known)
    bounds = [int(b) for b in known.split(",") if b]
    edges = [None, *sorted(set(bounds or [])), None]
    out = []
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(seq_col) > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(seq_col) <= F.lit(hi))
        out.append(updates.where(cond))
    while len(out) < batches:
        out.append(updates.limit(0))
    return out


def apply_in_rounds(spark: SparkSession, state_dir: str, start: DataFrame, batches: list[DataFrame],
                    merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Round 0 stores ``start``; round i stores ``merge(round i-1, batch i)``.
    Rounds already stored (a committed attempt exists) are skipped, so a
    stopped run resumes after the last completed round."""
    state_dir = state_dir.rstrip("/")

    def stored(i: int) -> str | None:
        return fs.committed_attempt(spark, f"{state_dir}/round={i}")

    def store(i: int, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(fs.new_attempt(f"{state_dir}/round={i}"))

    if stored(0) is None:
        store(0, start)
    for i, batch in enumerate(batches, start=1):
        if stored(i) is None:
            store(i, merge(spark.read.parquet(stored(i - 1)), batch))
    return spark.read.parquet(stored(len(batches)))
