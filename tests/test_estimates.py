"""Sketch-based jobs against exact answers computed by brute force."""

import json
import math
from collections import Counter, defaultdict

import pytest

from tallyframe.plans import corpus, search_log


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def log_rows(spark, base):
    return [tuple(r) for r in search_log.search_log(spark, base).collect()]


def test_distinct_users_per_query(spark, base, log_rows):
    exact = defaultdict(set)
    for user, _, query in log_rows:
        if user is not None and query is not None:
            exact[query].add(user)
    got = {r.query: r.est_users for r in search_log.approx_distinct_users_per_query(spark, base).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[q] - len(u)) / len(u) for q, u in exact.items()]
    assert max(errors) <= 0.05 and sum(errors) / len(errors) <= 0.02


def test_distinct_users_per_hour(spark, base, log_rows):
    out = search_log.approx_distinct_users_per_hour(spark, base).collect()
    exact_users, exact_rows = defaultdict(set), Counter()
    times = {r.hour_start for r in out}
    assert len(times) == len(out)
    for user, t, _ in log_rows:
        if user is not None and t is not None and len(t) == 12 and t.isdigit():
            key = (t[:8])
            exact_users[key].add(user)
            exact_rows[key] += 1
    got = {r.hour_start.strftime("%y%m%d%H"): r for r in out}
    assert set(got) == set(exact_users)
    for key, users in exact_users.items():
        assert abs(got[key].est_users - len(users)) <= 0.02 * len(users)
        assert got[key].rows == exact_rows[key]


def test_search_quantiles(spark, base, log_rows):
    counts = sorted(Counter(u for u, _, _ in log_rows if u is not None).values())
    n = len(counts)
    got = {r.p: r.value for r in search_log.approx_user_search_quantiles(spark, base).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 0.999, 1.0}
    for p, v in got.items():
        below = sum(1 for c in counts if c < v)
        at_most = sum(1 for c in counts if c <= v)
        assert below <= (p + 0.005) * n and at_most >= (p - 0.005) * n
    assert got[1.0] == counts[-1]


def whitespace_tokens(line):
    import re
    return re.findall(r"[^ \t\n\r\f]+", line)


def test_distinct_tokens_and_top_words(spark, base):
    lines = [r.line for r in corpus.corpus_lines(spark, base).select("line").collect()]
    counts = Counter(t for line in lines for t in whitespace_tokens(line))
    total = sum(counts.values())
    row = corpus.approx_distinct_tokens(spark, base).first()
    assert row.total == total and abs(row.est_distinct - len(counts)) <= 0.02 * len(counts)
    top = {r.word: r.est_n for r in corpus.approx_top_words(spark, base).collect()}
    must = {w for w, c in counts.items() if c >= 0.001 * total}
    may = {w for w, c in counts.items() if c >= 0.0008 * total}
    assert must <= set(top) <= may
    assert all(abs(top[w] - counts[w]) <= 0.01 * counts[w] for w in top)


def strict_object(line):
    def no_constants(name):
        raise ValueError(name)
    try:
        pairs_holder = []
        value = json.loads(line, parse_constant=no_constants,
                           object_pairs_hook=lambda pairs: pairs_holder.append(pairs) or dict(pairs))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None
