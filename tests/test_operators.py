"""Operators on small frames built here, including NULLs and repeats."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import cells as cl
from tallyframe.operators import relational as rel
from tallyframe.operators import text as tx
from tallyframe.operators.fields import extract_fields, int_field, mod_bucket
from tallyframe.operators.ranking import top_k, top_k_distinct_scores, with_position


def test_word_count_keeps_case_and_punctuation(spark):
    df = spark.createDataFrame([("The the the. the",), ("",), ("   ",)], "line string")
    got = {r.word: r.n for r in tx.word_count(df).collect()}
    assert got == {"The": 1, "the": 2, "the.": 1}


def test_word_count_total_law(spark):
    lines = ["a b  c", "a\ta", "", "b\x0bc"]
    df = spark.createDataFrame([(x,) for x in lines], "line string").repartition(3)
    counts = tx.word_count(df)
    total = tx.token_total(df).first()["total"]
    assert counts.agg(F.sum("n")).first()[0] == total == 6


def test_distinct_tokens_include_empty(spark):
    df = spark.createDataFrame([("a  b",), ("a",), ("  ",)], "line string")
    assert sorted(r.token for r in tx.distinct_tokens(df).collect()) == ["", "a", "b"]


def test_count_by_key_null_group_counts_zero(spark):
    df = spark.createDataFrame([("u", "x"), (None, "y"), (None, "z")], "username string, query string")
    assert {r.username: r.n for r in rel.count_by_key(df, "username").collect()} == {"u": 1, None: 0}


def join_inputs(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "l_k string, l_v int")
    right = spark.createDataFrame([("a", 10), ("a", 20), ("c", 30), (None, 40)], "r_k string, r_v int")
    return left, right


@pytest.mark.parametrize("how,count", [("inner", 4), ("left", 6), ("right", 6), ("full", 8)])
def test_join_counts(spark, how, count):
    left, right = join_inputs(spark)
    out = rel.join_on_key(left, right, "l_k", "r_k", how)
    assert out.columns == ["l_k", "l_v", "r_k", "r_v"]
    assert out.count() == count
    assert out.where(F.col("l_k").isNull() & F.col("r_k").isNull() & F.col("l_v").isNotNull()
                     & F.col("r_v").isNotNull()).count() == 0


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_salted_join_equals_plain_join(spark, how):
    left_rows = [("hot", i) for i in range(500)] + [("a", 1), ("b", 2), (None, 3)] + [("hot", 7)] * 50
    right_rows = [("hot", 10), ("hot", 11), ("a", 12), ("c", 13), (None, 14)]
    left = spark.createDataFrame(left_rows, "l_k string, l_v int").repartition(3)
    right = spark.createDataFrame(right_rows, "r_k string, r_v int")
    plain = Counter(tuple(r) for r in rel.join_on_key(left, right, "l_k", "r_k", how).collect())
    salted = rel.join_on_key(left, right, "l_k", "r_k", how, parts=8)
    assert salted.columns == ["l_k", "l_v", "r_k", "r_v"]
    assert Counter(tuple(r) for r in salted.collect()) == plain
    assert [tuple(r) for r in rel.hot_keys(left, "l_k", 8).collect()] == [("hot", 8)]


def test_salts_follow_the_share_of_a_key(spark):
    rows = [("half",)] * 500 + [("small",)] * 20 + [(str(i),) for i in range(480)]
    salts = dict(tuple(r) for r in rel.hot_keys(spark.createDataFrame(rows, "k string"), "k", 100).collect())
    assert salts == {"half": 50, "small": 2}


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_keys_with_many_matches_are_split(spark, how):
    left_rows = [("few", i) for i in range(20)] + [(str(i), i) for i in range(480)]
    right_rows = [("few", i) for i in range(100)] + [("other", 1), (None, 2)]
    left = spark.createDataFrame(left_rows, "l_k string, l_v int")
    right = spark.createDataFrame(right_rows, "r_k string, r_v int")
    assert rel.hot_keys(left, "l_k", 8).count() == 0
    assert [tuple(r) for r in rel.hot_keys(left, "l_k", 8, right, "r_k").collect()] == [("few", 7)]
    plain = Counter(tuple(r) for r in rel.join_on_key(left, right, "l_k", "r_k", how).collect())
    joined = rel.join_on_key(left, right, "l_k", "r_k", how, parts=8)
    assert Counter(tuple(r) for r in joined.collect()) == plain


def test_right_join_rows(spark):
    left, right = join_inputs(spark)
    rows = Counter(tuple(r) for r in rel.join_on_key(left, right, "l_k", "r_k", "right").collect())
    assert rows[(None, None, "c", 30)] == 1 and rows[(None, None, None, 40)] == 1
    assert rows[("a", 1, "a", 10)] == 1


def test_group_bag_and_flatten_round_trip(spark):
    df = spark.createDataFrame([("u", "b"), ("u", "a"), ("u", "a"), (None, "z"), (None, "y")],
                               "username string, query string")
    bags = rel.group_bag(df, "username", "bag", fields=["username", "query"], order=["query", "username"])
    got = {r.username: [tuple(e) for e in r.bag] for r in bags.collect()}
    assert got == {"u": [("u", "a"), ("u", "a"), ("u", "b")], None: [(None, "y"), (None, "z")]}
    flat = rel.flatten_bag(bags, "bag", {"username": "group_username"})
    assert Counter((r.username, r.query) for r in flat.collect()) == Counter(tuple(r) for r in df.collect())


def test_expand_counts(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 10001)], "k string, n bigint")
    got = Counter(r.k for r in rel.expand_counts(df, "n", chunk=4096).collect())
    assert got == {"a": 3, "c": 10001}


def test_cogroup_null_keys_stay_apart(spark):
    left = spark.createDataFrame([("u", "1"), (None, "2"), (None, "3")], "username string, time string")
    right = spark.createDataFrame([("w", "k"), (None, "j")], "username string, keyword string")
    rows = rel.cogroup(left, right, "username").collect()
    sizes = Counter((r.username, len(r.left), len(r.right)) for r in rows)
    assert sizes == Counter({("u", 1, 0): 1, ("w", 0, 1): 1, (None, 2, 0): 1, (None, 0, 1): 1})


def test_cogroup_of_three_inputs(spark):
    a = spark.createDataFrame([("u", 2), ("u", 1), ("u", 1), (None, 9)], "k string, x int")
    b = spark.createDataFrame([("v", "p")], "name string, y string")
    c = spark.createDataFrame([("u", 1.5), (None, 2.5)], "k string, z double")
    rows = rel.cogroup_all({"a": (a, "k"), "b": (b, "name"), "c": (c, "k")}, "k").collect()
    got = Counter((r.k, tuple(e.x for e in r.a), tuple(e.y for e in r.b), tuple(e.z for e in r.c)) for r in rows)
    assert got == Counter([("u", (1, 1, 2), (), (1.5,)), ("v", (), ("p",), ()), (None, (9,), (), ()), (None, (), (), (2.5,))])


SCORES = [("a", 5), ("b", 9), ("c", 9), ("d", 7), ("e", 7)]


def test_top_k_distinct_scores(spark):
    df = spark.createDataFrame(SCORES, "word string, count int")
    assert [(r.word, r["count"]) for r in top_k_distinct_scores(df, "word", "count", 2).orderBy("rank").collect()] \
        == [("c", 9), ("e", 7)]
    same = spark.createDataFrame([("a", i) for i in range(1, 6)], "word string, count int")
    assert [r["count"] for r in top_k_distinct_scores(same, "word", "count", 2).orderBy("rank").collect()] == [5, 4]


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame(SCORES, "word string, count int")
    got = top_k(df, [F.col("count").desc(), F.col("word").desc()], 2).orderBy("rank").collect()
    assert [(r.rank, r.word) for r in got] == [(1, "c"), (2, "b")]


def test_sort_and_buckets(spark):
    lines = [f"{i}|s|{v}|n" for i, v in enumerate([13, 3, 20, 3, -7])]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    scored = df.withColumn("score", int_field(F.col("line"), "|", 2))
    ordered = with_position(scored, [F.col("score"), F.col("line")]).orderBy("pos").collect()
    assert [r.score for r in ordered] == [-7, 3, 3, 13, 20] and [r.pos for r in ordered] == [1, 2, 3, 4, 5]
    buckets = scored.withColumn("bucket", mod_bucket("score")).collect()
    assert sorted(r.score for r in buckets if r.bucket == 3) == [-7, 3, 3, 13]
    assert [r.score for r in buckets if r.bucket == 0] == [20]


def test_bad_integer_field_fails_the_job(spark):
    df = spark.createDataFrame([("1|a| 5 |x",), ("2|b",)], "line string")
    with pytest.raises(Exception, match="not a 32-bit integer"):
        df.select(int_field(F.col("line"), "|", 2)).collect()
    kept = extract_fields(df, "line", "|", {"score": (2, "int")}, on_error="drop")
    assert [r.score for r in kept.collect()] == [5]


def test_with_position_many_partitions(spark):
    rows = [(i % 7, f"x{i % 13}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, s string, i int").repartition(9)
    pos = with_position(df, [F.col("s").desc(), F.col("i")]).collect()
    expected = sorted(sorted(rows, key=lambda r: r[2]), key=lambda r: r[1], reverse=True)
    assert [r.i for r in sorted(pos, key=lambda r: r.pos)] == [r[2] for r in expected]
    grouped = with_position(df, [F.col("i")], partition_by=["g"]).collect()
    for r in grouped:
        assert r.pos == sum(1 for x in rows if x[0] == r.g and x[2] <= r.i)


def cells_frame(spark, rows):
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, ts bigint, seq bigint, value string")


def test_newest_version_ties_on_ts_use_seq(spark):
    cells = cells_frame(spark, [("r", "n", "q", 1, 3, "a"), ("r", "n", "q", 2, 1, "b"), ("r", "n", "q", 2, 2, "c")])
    assert [r.value for r in cl.newest_versions(cells).collect()] == ["c"]


def test_cells_put_idempotent_and_late_write_loses(spark):
    base = cells_frame(spark, [("r", "n", "q", 5, 1, "old")])
    late = cells_frame(spark, [("r", "n", "q", 4, 9, "late"), ("s", "n", "q", 1, 10, "new")])
    once = cl.cells_put(base, late)
    twice = cl.cells_put(once, late)
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())
    assert {r.row_key: r.value for r in once.collect()} == {"r": "old", "s": "new"}


def test_scan_range_is_byte_ordered(spark):
    cells = cells_frame(spark, [(str(i), "n", "1", 1, i, f"v{i}") for i in range(12)])
    got = cl.cells_scan(cells, [("n", "1")], "1", "2").orderBy("pos").collect()
    assert [r.row_key for r in got] == ["1", "10", "11"] and [r.pos for r in got] == [1, 2, 3]


def test_cells_get_absent_is_null(spark):
    cells = cells_frame(spark, [("1", "n", "1", 1, 1, "data : 1"), ("2", "n", "2", 1, 2, "x")])
    keys = spark.createDataFrame([("1",), ("2",), ("9",), ("1",)], "row_key string")
    assert {r.row_key: r.value for r in cl.cells_get(cells, keys).collect()} == {"1": "data : 1", "2": None, "9": None}


def test_unpivot_updates(spark):
    wide = spark.createDataFrame([("1", 1, "a", None), ("2", 2, "b", "c")],
                                 "row_key string, at long, q1 string, q2 string")
    long = cl.unpivot_updates(wide, "row_key", "n", 7, "at")
    assert sorted((r.row_key, r.qualifier, r.value, r.ts) for r in long.collect()) == [
        ("1", "q1", "a", 7), ("2", "q1", "b", 7), ("2", "q2", "c", 7)]


def test_version_history_ranks(spark):
    cells = cells_frame(spark, [("r", "n", "q", 1, 1, "a"), ("r", "n", "q", 2, 2, "b"), ("r", "n", "q", 2, 3, "c"),
                                ("s", "n", "q", 1, 4, "d")])
    got = {r.seq: r.version for r in cl.version_history(cells).collect()}
    assert got == {3: 1, 2: 2, 1: 3, 4: 1}


def test_phrase_popularity_drops_flat_phrases(spark):
    rows = [("u1", 1, "A b"), ("u2", 1, "a"), ("u3", 1, "a"), ("u1", 2, "a"), ("u1", 3, "c")]
    df = spark.createDataFrame(rows, "username string, hour int, query string")
    got = {(r.hour, r.ngram): (r.n, r.mean, r.score) for r in tx.phrase_popularity(df, "username", "hour", "query").collect()}
    assert set(got) == {(1, "a"), (2, "a")}
    assert got[(1, "a")] == (3, 2.0, 1.0) and got[(2, "a")] == (1, 2.0, -1.0)


def test_date_operators(spark):
    import datetime as dt
    from tallyframe.operators import dates
    df = spark.createDataFrame([(1700000000, "2024-02-28", "2024-3-1")], "s bigint, a string, b string")
    at = dt.datetime(2026, 3, 2, 4, 5, 6, tzinfo=dt.timezone.utc)
    row = (df.transform(lambda d: dates.format_epochs(d, "s", "s", "minute", "m"))
           .transform(lambda d: dates.parse_dates(d, "a", "a_ts"))
           .transform(lambda d: dates.day_spans(d, "a", "b"))
           .transform(lambda d: dates.stamp_run_time(d, "time", at, "t"))
           .transform(lambda d: dates.format_times(d, "a_ts", "date", "a_day"))).first()
    assert (row.m, row.days, row.t, row.a_day) == ("2023-11-14-22:13", 2, "04:05:06", "2024-02-28")


def test_sort_by_field_and_order_by_count(spark):
    from tallyframe.operators.fields import sort_by_field
    from tallyframe.operators.ranking import order_by_count
    df = spark.createDataFrame([(f"{i}|s|{v}",) for i, v in enumerate([13, 3, 20, 3, -7])], "line string")
    assert [r.score for r in sort_by_field(df).collect()] == [-7, 3, 3, 13, 20]
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "query string, n bigint")
    assert [r.query for r in order_by_count(counts).collect()] == ["c", "a", "b"]


def test_with_position_spreads_copies(spark):
    rows = [("same",)] * 3000 + [("other",)] * 10
    df = spark.createDataFrame(rows, "line string").repartition(4)
    got = with_position(df, [F.col("line")]).collect()
    assert sorted(r.pos for r in got) == list(range(1, 3011))
    assert all(r.line == "other" for r in got if r.pos <= 10)


def test_sessions_across_partitions_match_brute_force(spark):
    import datetime as dt
    import random
    from tallyframe.operators.sessions import sessions
    rnd = random.Random(5)
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows, t = [], {}
    for i in range(3000):
        user = "hot" if i % 3 else rnd.choice(["a", "b", "c"])
        t[user] = t.get(user, 0) + rnd.choice([0, 60, 600, 1800, 1801, 7200])
        rows.append((user, start + dt.timedelta(seconds=t[user])))
    rows.append(("a", start))
    df = spark.createDataFrame(rnd.sample(rows, len(rows)), "username string, ts timestamp").repartition(5)
    expected = Counter()
    for user in {u for u, _ in rows}:
        times = sorted(x for u, x in rows if u == user)
        first = prev = times[0]
        count = 1
        for x in times[1:]:
            if (x - prev).total_seconds() > 1800:
                expected[(user, first, prev, count)] += 1
                first, count = x, 0
            prev, count = x, count + 1
        expected[(user, first, prev, count)] += 1
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = Counter((r.username, r.session_start.replace(tzinfo=dt.timezone.utc),
                       r.session_end.replace(tzinfo=dt.timezone.utc), r.searches)
                      for r in sessions(df, "username", "ts", 1800).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert got == expected


def test_chunked_bags_concatenate_to_the_whole_bag(spark):
    rows = [("hot", f"q{i % 37}") for i in range(1000)] + [("a", "x"), (None, "z"), (None, "y")]
    df = spark.createDataFrame(rows, "username string, query string").repartition(4)
    whole = {r.username: [tuple(e) for e in r.bag] for r in
             rel.group_bag(df, "username", "bag", fields=["username", "query"], order=["query", "username"]).collect()}
    chunked = rel.group_bag(df, "username", "bag", fields=["username", "query"], order=["query", "username"],
                            chunk_size=100).collect()
    assert max(len(r.bag) for r in chunked) <= 100
    joined = {}
    for r in sorted(chunked, key=lambda r: (r.username is None, r.username or "", r.chunk)):
        joined.setdefault(r.username, []).extend(tuple(e) for e in r.bag)
    assert joined == whole
    assert sorted(r.chunk for r in chunked if r.username == "hot") == list(range(10))
