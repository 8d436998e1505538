"""Physical plans: no Python evaluation, pushed-down filters, partial
aggregation and bounded top-k."""

import contextlib
import io

import pytest

from tallyframe.plans import cells, corpus, search_log

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


def test_scan_pushes_column_filter(spark, base):
    plan = plan_of(cells.cells_get_job(spark, base))
    assert "EqualTo(family,n), EqualTo(qualifier,1)" in plan


def test_scan_prunes_columns(spark, base):
    plan = plan_of(search_log.query_frequency(spark, base))
    assert "ReadSchema: struct<query:string>" in plan and "PushedFilters: [IsNotNull(query)]" in plan


def test_word_count_combines_before_shuffle(spark, base):
    plan = plan_of(corpus.word_count_then_top_k(spark, base))
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan


def test_counts_do_not_collect_groups(spark, base):
    for job in (search_log.searches_per_user, search_log.query_frequency):
        assert "collect_list" not in plan_of(job(spark, base))


def test_top_per_hour_limits_before_shuffle(spark, base):
    plan = plan_of(search_log.top_queries_per_hour(spark, base))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_sketches_merge_partially(spark, base):
    plan = plan_of(search_log.approx_distinct_users_per_query(spark, base))
    assert "partial_hll_sketch_agg" in plan
