"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans import audience, behaviour, cells, corpus, dates, feed, ledger, report, search_log, word_scores
from tallyframe.streaming import jobs as streaming

_MODULES = [search_log, behaviour, audience, report, corpus, feed, word_scores, ledger, cells, dates, streaming]
_HELPERS = {"search_log", "search_log2", "corpus_lines", "feed_lines", "feed_records", "scored_words",
            "scored_lines", "cell_versions", "cell_updates", "date_inputs", "records_table",
            "search_log_report"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public functions of the job modules that take (spark, base, ...)."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in _HELPERS or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[name] = fn
    return dict(sorted(found.items()))
