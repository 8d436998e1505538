"""Sources, sinks and the files that jobs write."""

import gzip
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tallyframe.__main__ import main
from tallyframe.plans import cells, corpus, ledger, search_log, word_scores
from tallyframe.plans.cells import cells_apply_batches, cells_put_job
from tallyframe.sources.text import read_delimited, read_json_lines, read_lines


def text_lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out.extend(fh.read().split("\n")[:-1])
    return out


def test_read_delimited_fields(spark, scratch):
    path = os.path.join(scratch, "log.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('u\t01\t"x y"\nu\t02\t\nu\t04\nu\t05\ta\tb\n\n')
    rows = [tuple(r) for r in read_delimited(spark, path, ["username", "time", "query"]).collect()]
    assert rows == [("u", "01", '"x y"'), ("u", "02", None), ("u", "04", None), ("u", "05", "a"), (None, None, None)]


def test_read_delimited_typed_fields(spark, scratch):
    path = os.path.join(scratch, "typed.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("w\t12\nx\tnope\ny\n")
    rows = [tuple(r) for r in read_delimited(spark, path, "word string, count int").collect()]
    assert rows == [("w", 12), ("x", None), ("y", None)]


def test_read_json_lines_plain_and_gzip(spark, scratch):
    # Made-up feed lines for the test.
    lines = ['{"keyword":"happy","n":null}', "{bad", "", '{"k":"1","k":"2"}']
    with open(os.path.join(scratch, "a.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    with gzip.open(os.path.join(scratch, "b.jsonl.gz"), "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    records = [r.record for r in read_json_lines(spark, scratch).collect()]
    assert sorted(map(str, records)) == sorted(map(str, [{"keyword": "happy", "n": ""}, {"k": "2"}] * 2))
    assert read_lines(spark, scratch).count() == 8


def test_word_count_job_writes_counts(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    out = os.path.join(scratch, "wc")
    got = corpus.word_count_job(spark, base, out=out)
    written = text_lines(out)
    assert len(written) == got.count()
    assert sum(int(x.rsplit("\t", 1)[1]) for x in written) == got.agg(F.sum("n")).first()[0]


def test_ledger_sort_job_writes_in_order(spark, data_root, scratch):
    base = f"{data_root}/odd"
    out = os.path.join(scratch, "sorted")
    got = ledger.ledger_sort_job(spark, base, out=out).orderBy("pos").collect()
    written = text_lines(out)
    assert written == [r.line for r in got]
    scores = [r.score for r in got]
    assert scores == sorted(scores) and [r.pos for r in got] == list(range(1, len(got) + 1))


def test_ledger_bucket_export_job_layout(spark, data_root, scratch):
    base = f"{data_root}/odd"
    out = os.path.join(scratch, "export")
    got = ledger.ledger_bucket_export_job(spark, base, out=out).collect()
    for bucket in {r.bucket for r in got}:
        expected = [r.line for r in sorted((r for r in got if r.bucket == bucket), key=lambda r: r.pos)]
        assert text_lines(os.path.join(out, f"bucket={bucket}")) == expected


def test_top_two_counts_job_file_order(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    out = os.path.join(scratch, "top2")
    got = word_scores.top_two_counts_job(spark, base, out=out).orderBy("rank").collect()
    assert text_lines(out) == [f"{r.word}\t{r['count']}" for r in got]


def test_cells_put_job_rerun_gives_same_table(spark, data_root, scratch):
    base = f"{data_root}/odd"
    table = os.path.join(scratch, "cells")
    first = sorted(tuple(r) for r in cells_put_job(spark, base, table_dir=table).collect())
    again = sorted(tuple(r) for r in cells_put_job(spark, base, table_dir=table).collect())
    assert first == again
    from tallyframe.tables import SnapshotTable
    assert SnapshotTable(spark, table).current_version() == 2


def test_cells_apply_batches_resumes(spark, data_root, scratch):
    from tallyframe.operators.cells import cells_put, newest_versions
    from tallyframe.plans.cells import cell_updates, cell_versions
    from tallyframe.tables import apply_in_rounds, seq_batches
    base = f"{data_root}/odd"
    state = os.path.join(scratch, "rounds")
    start = newest_versions(cell_versions(spark, base))
    updates = cell_updates(spark, base)
    batches = seq_batches(updates, 8, state)
    # A run that stopped after round 3, then the full run resuming from round 4.
    apply_in_rounds(spark, state, start, batches[:3], cells_put)
    batches = seq_batches(updates.where("seq % 3 = 0").unionByName(updates.where("seq % 3 <> 0")), 8, state)
    resumed = sorted(tuple(r) for r in apply_in_rounds(spark, state, start, batches, cells_put).collect())
    rounds = sorted(n for n in os.listdir(state) if n.startswith("round="))
    assert rounds == [f"round={i}" for i in range(9)]
    assert all(len([a for a in os.listdir(os.path.join(state, r)) if a.startswith("attempt-")]) == 1 for r in rounds)
    full = sorted(tuple(r) for r in cells_apply_batches(spark, base, state_dir=os.path.join(scratch, "fresh")).collect())
    assert resumed == full
    assert sorted(tuple(r) for r in cells_put_job(spark, base, table_dir=os.path.join(scratch, "t")).collect()) == full


def test_log_validation_writes_both_tables(spark, data_root, scratch):
    base = f"{data_root}/odd"
    out = os.path.join(scratch, "validation")
    bad = search_log.log_field_validation(spark, base, out)
    counts = spark.read.parquet(os.path.join(out, "report")).first()
    good = spark.read.parquet(os.path.join(out, "rows", "part=validated")).drop("reason")
    log = search_log.search_log(spark, base)
    assert good.columns == ["username", "time", "query"] and "reason" in bad.columns
    assert (good.count(), bad.count()) == (counts["good"], counts["bad"])
    assert good.unionByName(bad.drop("reason")).exceptAll(log).count() == 0
    assert counts["good"] + counts["bad"] == log.count()


def test_date_quarantine_lists_invalid_text(spark, data_root, scratch):
    from tallyframe.plans import dates
    base = f"{data_root}/odd"
    out = os.path.join(scratch, "q")
    parsed = dates.parse_date_text(spark, base, quarantine=out).collect()
    quarantined = {(r.request_id, r.column) for r in spark.read.parquet(out).collect()}
    inputs = {r.request_id: r for r in dates.date_inputs(spark, base).collect()}
    expected = set()
    for r in parsed:
        for col, ts in (("start_text", r.start_ts), ("end_text", r.end_ts)):
            if getattr(inputs[r.request_id], col) is not None and ts is None:
                expected.add((r.request_id, col))
    assert quarantined == expected and expected


def test_first_ten_join_rows_are_a_sub_multiset(spark, data_root):
    from collections import Counter
    base = f"{data_root}/odd"
    ten = Counter(tuple(r) for r in search_log.log_join_left_first10(spark, base).collect())
    full = Counter(tuple(r) for r in search_log.log_join_left(spark, base).collect())
    assert sum(ten.values()) == 10 and not (ten - full)


def test_jobs_of_several_tables_from_text_files(spark, scratch):
    # Made-up log lines and cells for this test.
    texts = {"log": "A\t260302000001\tred shoes\nA\t260302000009\t\nB\t260302000002\thats\textra\n",
             "log2": "A\t260302000003\tblue\n", "cells": "r\tn\t1\t5\t0\t\nr\tn\t2\t5\t1\tv\n"}
    for name, text in texts.items():
        with gzip.open(os.path.join(scratch, f"{name}.gz"), "wt") as fh:
            fh.write(text)
    logs = {"search_log": f"{scratch}/log.gz", "search_log2": f"{scratch}/log2.gz", "cell_versions": f"{scratch}/cells.gz"}
    assert {tuple(r) for r in search_log.clean_queries(spark, logs).collect()} == {
        ("A", "260302000001", "red shoes"), ("B", "260302000002", "hats")}
    assert search_log.log_join_inner(spark, logs).count() == 2
    assert {tuple(r) for r in cells.cells_column_counts(spark, logs).collect()} == {("n", "1", 1, 1, 1), ("n", "2", 1, 1, 0)}
    with pytest.raises(ValueError, match="cell_updates"):
        cells.cells_put_job(spark, logs)
    given = [arg for table in ("search_log", "search_log2") for arg in ("--files", f"{table}={logs[table]}")]
    assert main(["log_join_left", *given, "--out", f"{scratch}/joined"]) == 0
    assert spark.read.parquet(f"{scratch}/joined").count() == 3
    with pytest.raises(SystemExit):
        main(["word_count_job", "--files", "a.txt", "--files", "b.txt"])


def test_catalog_and_command_line(spark, data_root, scratch, capsys):
    from tallyframe.plans.catalog import jobs
    names = jobs()
    assert {"word_count_then_top_k", "log_join_full", "stream_log_dedup", "user_sessions", "cells_put_job"} <= set(names)
    assert "search_log" not in names
    out = os.path.join(scratch, "top")
    assert main(["word_count_then_top_k", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
    words, runs = os.path.join(scratch, "words.txt"), os.path.join(scratch, "runs")
    with open(words, "w") as fh:
        fh.write("a b a\n")
    assert main(["word_count_job", "--files", words, "--runs", runs]) == 0 and len(os.listdir(runs)) == 1
    assert main(["--list"]) == 0 and "phrase_popularity" in capsys.readouterr().out
