"""Jobs over the versioned cell table ``cell_versions`` and the later batch of
writes ``cell_updates`` (both ``row_key, family, qualifier, ts, seq, value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import cells as cl
from tallyframe.operators.asof import as_of
from tallyframe.plans.jobs import job_base
from tallyframe.sources.tables import load_table
from tallyframe.tables import SnapshotTable, apply_in_rounds, seq_batches


def cell_versions(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "cell_versions").select(*cl.COLUMNS)


def cell_updates(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "cell_updates").select(*cl.COLUMNS)


def cells_scan_job(spark: SparkSession, base: str) -> DataFrame:
    """Newest value of column n:1 for every row that has it, in key order."""
    return cl.cells_scan(cell_versions(spark, base), [("n", "1")]).select(
        "pos", *cl.COLUMNS)


def cells_scan_range(spark: SparkSession, base: str, start: str = "1", stop: str = "2") -> DataFrame:
    """Column n:1 for row keys in ``[start, stop)`` in byte order."""
    return cl.cells_scan(cell_versions(spark, base), [("n", "1")], start, stop).select(
        "pos", "row_key", "ts", "seq", "value")


def cells_scan_columns(spark: SparkSession, base: str) -> DataFrame:
    """Newest versions of columns n:1, n:click and d:5, in key order."""
    cols = [("n", "1"), ("n", "click"), ("d", "5")]
    return cl.cells_scan(cell_versions(spark, base), cols).select("pos", *cl.COLUMNS)


def cells_get_job(spark: SparkSession, base: str) -> DataFrame:
    """For each distinct row key of the update batch, the newest n:1 value of
    the stored table, NULL when absent."""
    return cl.cells_get(cell_versions(spark, base), cell_updates(spark, base), "n", "1")


def cells_put_job(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Merge the update batch into the table and publish the merged table as
    the table's next snapshot; returns the published snapshot."""
    table = SnapshotTable(spark, table_dir or job_base(spark, "cells_put_job"))
    current = table.read() if table.exists() else cell_versions(spark, base)
    table.publish(cl.cells_put(current, cell_updates(spark, base)), sort_by=cl.CELL)
    return table.read()


def cells_apply_batches(spark: SparkSession, base: str, state_dir: str | None = None,
                        batches: int = 8) -> DataFrame:
    """Merge the updates in eight consecutive ``seq`` ranges, one round per
    range, storing each round's table so a stopped run resumes after the last
    completed round."""
    updates = cell_updates(spark, base)
    start = cl.newest_versions(cell_versions(spark, base))
    state_dir = state_dir or job_base(spark, "cells_apply_batches")
    return apply_in_rounds(spark, state_dir, start, seq_batches(updates, batches, state_dir), cl.cells_put)


def cells_change_report(spark: SparkSession, base: str) -> DataFrame:
    """Which cells the update batch adds, changes or leaves the same."""
    return cl.cell_changes(cell_versions(spark, base), cell_updates(spark, base))


def cells_write_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Each write of the batch with the value that its cell had in the table at
    the write's own time, and whether the table already had a later version."""
    return as_of(cell_updates(spark, base), cell_versions(spark, base), cl.CELL, "ts", "seq", ["value"])


def cells_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every cell after the batch, ranked newest first."""
    both = cell_versions(spark, base).unionByName(cell_updates(spark, base))
    return cl.version_history(both).select(*cl.COLUMNS, "version")


def cells_row_maps(spark: SparkSession, base: str) -> DataFrame:
    """One map per row key from ``family:qualifier`` to its newest value."""
    return cl.row_maps(cell_versions(spark, base))


def cells_column_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per column: rows having it, versions, rows whose newest value is ''."""
    return cl.column_counts(cell_versions(spark, base))


_NEWEST_SQL = """
SELECT row_key, family, qualifier, ts, seq, value FROM ({src})
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, seq DESC) = 1
"""


def _newest_sql(src: str) -> str:
    return _NEWEST_SQL.format(src=src)


CELLS_SCAN_JOB_SQL = f"""
WITH n AS ({_newest_sql("SELECT * FROM cell_versions WHERE family = 'n' AND qualifier = '1'")})
SELECT row_number() OVER (ORDER BY row_key) AS pos, row_key, family, qualifier, ts, seq, value FROM n
"""

CELLS_SCAN_RANGE_SQL = f"""
WITH n AS ({_newest_sql("SELECT * FROM cell_versions WHERE family = 'n' AND qualifier = '1' AND row_key >= '1' AND row_key < '2'")})
SELECT row_number() OVER (ORDER BY row_key) AS pos, row_key, ts, seq, value FROM n
"""

CELLS_SCAN_COLUMNS_SQL = f"""
WITH n AS ({_newest_sql("SELECT * FROM cell_versions WHERE (family, qualifier) IN (('n', '1'), ('n', 'click'), ('d', '5'))")})
SELECT row_number() OVER (ORDER BY row_key, family, qualifier) AS pos, row_key, family, qualifier, ts, seq, value
FROM n
"""

CELLS_GET_JOB_SQL = f"""
WITH n AS ({_newest_sql("SELECT * FROM cell_versions WHERE family = 'n' AND qualifier = '1'")}),
k AS (SELECT DISTINCT row_key FROM cell_updates)
SELECT k.row_key, n.value FROM k LEFT JOIN n ON k.row_key = n.row_key
"""

CELLS_PUT_JOB_SQL = _newest_sql("SELECT * FROM cell_versions UNION ALL SELECT * FROM cell_updates")

CELLS_APPLY_BATCHES_SQL = CELLS_PUT_JOB_SQL

CELLS_VERSION_HISTORY_SQL = """
SELECT row_key, family, qualifier, ts, seq, value,
       CAST(row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS INTEGER) AS version
FROM (SELECT * FROM cell_versions UNION ALL SELECT * FROM cell_updates)
"""

CELLS_WRITE_AUDIT_JOB_SQL = """
SELECT u.*, max_by(v.ts, (v.ts, v.seq)) FILTER (WHERE v.ts <= u.ts) AS old_ts,
       max_by(v.value, (v.ts, v.seq)) FILTER (WHERE v.ts <= u.ts) AS old_value, coalesce(bool_or(v.ts > u.ts), false) AS late
FROM cell_updates u LEFT JOIN cell_versions v USING (row_key, family, qualifier) GROUP BY ALL
"""

CELLS_ROW_MAPS_SQL = f"""
WITH n AS ({_newest_sql("SELECT * FROM cell_versions")})
SELECT row_key, map_from_entries(list({{'k': family || ':' || qualifier, 'v': value}}
                                        ORDER BY family || ':' || qualifier)) AS cells,
       CAST(count(*) AS INTEGER) AS n_cells
FROM n GROUP BY row_key
"""

CELLS_COLUMN_COUNTS_SQL = """
WITH v AS (SELECT family, qualifier, row_key, count(*) AS versions,
                  arg_max(value, (ts, seq)) AS newest
           FROM cell_versions GROUP BY family, qualifier, row_key)
SELECT family, qualifier, count(*) AS row_keys, sum(versions) AS versions,
       count(*) FILTER (WHERE newest = '') AS empty_values
FROM v GROUP BY family, qualifier
"""

CELLS_CHANGE_REPORT_SQL = f"""
WITH old AS ({_newest_sql("SELECT * FROM cell_versions")}),
new AS ({CELLS_PUT_JOB_SQL}),
w AS (SELECT row_key, family, qualifier, count(*) AS writes FROM cell_updates GROUP BY ALL)
SELECT w.row_key, w.family, w.qualifier,
       CASE WHEN old.seq IS NULL THEN 'added' WHEN old.value IS DISTINCT FROM new.value THEN 'changed'
            ELSE 'same' END AS change, old.value AS old_value, new.value AS new_value, writes
FROM w JOIN new USING (row_key, family, qualifier) LEFT JOIN old USING (row_key, family, qualifier)
"""
