"""Users over days, shared logs, values as of a time, and graph ranks against
plain Python."""

import hashlib
import hmac
from collections import defaultdict

import pytest

from tallyframe.operators.asof import as_of
from tallyframe.operators.graph import destinations
from tallyframe.plans import audience
from tallyframe.plans.search_log import search_log


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_users_of_any_days(spark, data_root, scratch, scale):
    base, store = f"{data_root}/{scale}", f"{scratch}/days"
    found = audience.active_users_any_days_job(spark, base, store).collect()
    users = defaultdict(set)
    for r in search_log(spark, base).where("username IS NOT NULL").selectExpr("username", "substr(time, 1, 6) AS day",
                                                                             "length(time) = 12 AS ok").distinct().collect():
        if r.ok:
            users[r.day].add(r.username)
    days = sorted(users)
    assert len(found) == len(days) * (len(days) + 1) // 2
    for r in found:
        low, high = r.from_day.strftime("%y%m%d"), r.to_day.strftime("%y%m%d")
        exact = len(set().union(*[users[d] for d in days if low <= d <= high]))
        assert abs(r.est_users - exact) <= 0.05 * exact
    # the same rows again change nothing
    assert sorted(audience.active_users_any_days_job(spark, base, store).collect()) == sorted(found)


def test_released_log_hides_users_and_rare_queries(spark, data_root):
    base, key = f"{data_root}/odd", b"made up for this test"
    makers = defaultdict(set)
    log = [r for r in search_log(spark, base).collect() if r.username is not None and r.query is not None]
    for r in log:
        makers[r.query].add(r.username)
    expected = [(hmac.new(key, r.username.encode(), hashlib.sha256).hexdigest(), r.time or "", r.query)
                for r in log if len(makers[r.query]) >= 5]
    got = [(r.pseudonym, r.time or "", r.query) for r in audience.search_log_release_job(spark, base, key=key).collect()]
    assert sorted(got) == sorted(expected) and got
    first, second = (audience.search_log_release_job(spark, base).agg({"pseudonym": "min"}).first()[0] for _ in range(2))
    assert first != second


def test_values_as_of_a_time_across_partitions(spark):
    versions = [(k, t, 10 * t + s, f"{k}{t}{s}") for k in "ab" for t in range(0, 60, 3) for s in range(2)]
    events = [(k, t, 1000 + t, "new") for k in "abc" for t in range(-2, 62)]
    columns = "cell string, ts long, seq long, value string"
    found = as_of(spark.createDataFrame(events, columns), spark.createDataFrame(versions, columns), ["cell"], "ts", "seq", ["value"])
    expected = []
    for k, t, seq, value in events:
        old = max(((v[1], v[2], v[3]) for v in versions if v[0] == k and v[1] <= t), default=(None, None, None))
        expected.append((k, t, seq, value, old[0], old[2], any(v[0] == k and v[1] > t for v in versions)))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    empty = as_of(spark.createDataFrame(events, columns), spark.createDataFrame([], columns), ["cell"], "ts", "seq", ["value"])
    assert empty.where("old_ts IS NULL AND NOT late").count() == len(events)


def test_destinations_solve_their_equation(spark):
    steps = [("a", "b", 3), ("b", "a", 1), ("b", "c", 2), ("d", "c", 1), ("e", "f", 1), ("f", "e", 5), ("a", "g", 1)]
    found = {r.p: r.score for r in destinations(spark.createDataFrame(steps, "p string, q string, n long"), "p", "q", "n").collect()}
    nodes = sorted({x for s in steps for x in s[:2]})
    total = {p: sum(n for a, _, n in steps if a == p) for p in nodes}
    score = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(500):
        ends = sum(score[x] for x in nodes if not total[x])
        score = {q: 0.15 / len(nodes) + 0.85 * (ends / len(nodes) + sum(score[a] * n / total[a] for a, b, n in steps if b == q))
                 for q in nodes}
    assert found == pytest.approx(score, rel=1e-3) and sum(found.values()) == pytest.approx(1)
    assert destinations(spark.createDataFrame([], "p string, q string, n long"), "p", "q", "n").count() == 0
