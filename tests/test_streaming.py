"""Streaming jobs: several micro-batches, a restart in the middle, and the
final result equal to the batch job over the whole table."""

import os
import shutil

import pytest

from tallyframe.operators.cells import column_count_changes, column_counts, newest_versions
from tallyframe.plans import cells, search_log
from tallyframe.streaming import jobs
from tallyframe.streaming.log_import import import_search_log, rejected_searches
from tallyframe.streaming.sinks import FoldedLog, RunningCounts, RunningTable
from tests.helpers import assert_same_rows, rows_of_spark


def split_table(spark, source_base, name, folder, parts=4):
    """Write the table as ``parts`` files and return their paths in order."""
    out = os.path.join(folder, "all", f"{name}.parquet")
    spark.read.parquet(f"{source_base}/{name}.parquet").repartition(parts).write.parquet(out)
    return sorted(os.path.join(out, f) for f in os.listdir(out) if f.startswith("part-"))


def arrive(files, base, name):
    target = os.path.join(base, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(f, target)


def test_hourly_counts_take_late_rows(spark, data_root, scratch):
    source = f"{data_root}/odd"
    files = split_table(spark, source, "search_log", scratch)
    base = os.path.join(scratch, "arrivals")
    state = os.path.join(scratch, "state")
    arrive(files[2:], base, "search_log")
    jobs.stream_hourly_query_counts(spark, base, state_dir=state, max_files_per_trigger=1)
    arrive(files[:2], base, "search_log")
    final = jobs.stream_hourly_query_counts(spark, base, state_dir=state)
    everything = jobs.stream_hourly_query_counts(spark, source, state_dir=os.path.join(scratch, "whole"))
    assert_same_rows(rows_of_spark(final), rows_of_spark(everything))


def test_cells_upsert_stream_equals_put(spark, data_root, scratch):
    source = f"{data_root}/odd"
    base = os.path.join(scratch, "arrivals")
    arrive([], base, "cell_updates")
    shutil.copy(f"{source}/cell_versions.parquet", os.path.join(base, "cell_versions.parquet"))
    files = split_table(spark, source, "cell_updates", scratch, parts=3)
    state = os.path.join(scratch, "state")
    arrive(files[:1], base, "cell_updates")
    jobs.stream_cells_upsert(spark, base, state_dir=state)
    arrive(files[1:], base, "cell_updates")
    final = jobs.stream_cells_upsert(spark, base, state_dir=state, max_files_per_trigger=1)
    expected = cells.cells_put_job(spark, source, table_dir=os.path.join(scratch, "put"))
    assert_same_rows(rows_of_spark(jobs.current_cells(spark, state)), rows_of_spark(expected))
    assert_same_rows(rows_of_spark(final), rows_of_spark(expected))


def test_column_counts_stay_right_after_a_stop(spark, data_root, scratch, monkeypatch):
    source, base, state = f"{data_root}/odd", os.path.join(scratch, "arrivals"), os.path.join(scratch, "state")
    files = split_table(spark, source, "cell_updates", scratch, parts=3)
    arrive(files[:1], base, "cell_updates")
    shutil.copy(f"{source}/cell_versions.parquet", os.path.join(base, "cell_versions.parquet"))
    add = RunningTable.add

    def stopped(self, rows, batch_id):
        add(self, rows, batch_id)
        if self.added.path.endswith("cells/added"):
            raise RuntimeError("stopped before the batch was committed")

    with monkeypatch.context() as patched:
        patched.setattr(RunningTable, "add", stopped)
        with pytest.raises(Exception, match="stopped before"):
            jobs.stream_cells_column_counts(spark, base, state_dir=state)
    jobs.stream_cells_column_counts(spark, base, state_dir=state)
    arrive(files[1:], base, "cell_updates")
    jobs.stream_cells_column_counts(spark, base, state_dir=state, max_files_per_trigger=1)
    both = cells.cell_versions(spark, source).unionByName(cells.cell_updates(spark, source))
    assert_same_rows(rows_of_spark(jobs.current_column_counts(spark, state)), rows_of_spark(column_counts(both)))


def test_column_counts_fall_when_an_empty_value_is_replaced(spark):
    def rows(*writes):
        return spark.createDataFrame([(key, None, "q", ts, ts, v) for key, ts, v in writes], jobs.CELLS)

    changes = column_count_changes(rows(("a", 5, ""), ("b", 5, "x"), ("c", 5, "")),
                                   rows(("a", 6, "y"), ("b", 4, ""), ("c", 7, ""), ("d", 1, "z"), ("d", 1, "z")))
    assert [tuple(r) for r in changes.collect()] == [(None, "q", 1, 5, -1)]


def test_records_of_many_batches_lie_in_few_folders(spark, scratch):
    log = FoldedLog(spark, f"{scratch}/log", fold=2)
    for batch_id in (0, 1, 1, 2, 3, 4, 5, 6):
        log.write(spark.createDataFrame([(batch_id,)], "n int").coalesce(1), batch_id)
    names = [path.split("/")[-2] for path in log.committed()]
    assert names == ["batches=0-3", "batches=4-5", "batch=6"]
    assert sorted(r.n for r in log.read(spark.createDataFrame([], "n int").schema).collect()) == list(range(7))


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    counts = RunningCounts(spark, scratch, jobs.WORD, merge_every=2)
    df = spark.createDataFrame([("a", 2)], "word string, n bigint")
    for batch in (0, 0, 1, 1, 2):
        counts.add(df, batch)
    assert [tuple(r) for r in counts.read().collect()] == [("a", 6)]


def test_counts_are_read_from_few_folders(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "word string, n bigint").coalesce(1)
    counts = RunningCounts(spark, f"{scratch}/counts", jobs.WORD, merge_every=4)
    for batch in range(11):
        counts.add(df, batch)
    assert len(counts.paths()) == 4
    assert [tuple(r) for r in jobs.current_counts(spark, scratch, jobs.WORD).collect()] == [("a", 11)]


def test_log_import_takes_each_file_once(spark, scratch):
    write = lambda rows, name: spark.createDataFrame(rows, "value string").coalesce(1).write.text(f"{scratch}/raw/{name}")
    # Made-up log lines for this test.
    write([("A\t260302000001\tred shoes",), ("\t260303000000\t",), ("B\t260399000000\tx",)], "day=1")
    first = import_search_log(spark, f"{scratch}/raw/*", f"{scratch}/table")
    again = import_search_log(spark, f"{scratch}/raw/*", f"{scratch}/table")
    assert rows_of_spark(first) == rows_of_spark(again) and first.count() == 2
    write([("C\t260302000001\tblue shoes",)], "day=2")
    more = import_search_log(spark, f"{scratch}/raw/*", f"{scratch}/table")
    assert more.where("day = DATE'2026-03-02'").count() == 2 and more.count() == 3
    assert [r.username for r in rejected_searches(spark, f"{scratch}/table").collect()] == ["B"]


def test_cells_are_merged_at_intervals(spark, scratch):
    def rows(*cells):
        return spark.createDataFrame([("r", "n", q, ts, seq, v) for q, ts, seq, v in cells], jobs.CELLS)

    table = RunningTable(spark, f"{scratch}/cells", jobs.CELLS, newest_versions, merge_every=2)
    table.start(rows(("1", 5, 0, "a"), ("2", 5, 0, "b")))
    table.start(rows(("9", 9, 9, "not stored again")))
    for batch_id, cell in [(0, ("1", 5, 1, "c")), (1, ("2", 4, 7, "late")), (1, ("2", 4, 7, "late")), (2, ("3", 1, 0, "d"))]:
        table.add(rows(cell), batch_id)
    assert sorted((r.qualifier, r.value) for r in table.read().collect()) == [("1", "c"), ("2", "b"), ("3", "d")]
    assert len(table.paths()) == 2
