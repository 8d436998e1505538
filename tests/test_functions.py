"""Column functions: tokenizers, strict JSON objects, log times and dates."""

import datetime as dt

from pyspark.sql import functions as F
from tallyframe.functions.text import adjacent_pairs, is_blank, tokenize_space, tokenize_whitespace
from tallyframe.functions.times import day_span, format_instant, log_hour, parse_date_text, parse_log_time


def one_col(spark, values, name="v", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_whitespace_tokens(spark):
    df = one_col(spark, ["a  b", "a\tb", "a\x0bb\x0cc", "", "x\xa0y z\r\nw"])
    got = [r[0] for r in df.select(tokenize_whitespace("v")).collect()]
    assert got == [["a", "b"], ["a", "b"], ["a\x0bb", "c"], [], ["x\xa0y", "z", "w"]]


def test_space_tokens(spark):
    df = one_col(spark, ["a  b", " a", "a  ", "", "   ", "a\tb"])
    got = [r[0] for r in df.select(tokenize_space("v")).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a"], [""], [], ["a\tb"]]


def test_blank_lines(spark):
    df = one_col(spark, ["", " \t", "\x0c\x0b\xa0", " a ", " "])
    assert [r[0] for r in df.select(is_blank("v")).collect()] == [True, True, True, False, False]


def test_adjacent_pairs(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a"],), ([],)], "t array<string>")
    got = [r[0] for r in df.select(adjacent_pairs("t")).collect()]
    assert got == [["a b", "b c"], [], []]


def test_log_time(spark):
    df = one_col(spark, ["260302001913", "260230001913", "261302001913", "260302241913",
                         "260302001960", " 60302001913", "2603020019130", None, "99123123595"])
    rows = df.select(parse_log_time("v").alias("t"), log_hour("v").alias("h")).collect()
    assert rows[0].t == dt.datetime(2026, 3, 2, 0, 19, 13) and rows[0].h == 0
    assert all(r.t is None and r.h is None for r in rows[1:])


def test_log_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = one_col(spark, ["260308103000"])
        got = df.select(F.unix_seconds(parse_log_time("v"))).first()[0]
        assert got == int(dt.datetime(2026, 3, 8, 10, 30, tzinfo=dt.timezone.utc).timestamp())
        text = df.select(format_instant(parse_log_time("v"), "datetime")).first()[0]
        assert text == "2026-03-08 10:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_epoch_formats(spark):
    df = spark.createDataFrame([(1700000000, -1), (None, None), (-86401, 999)], "s bigint, ms bigint")
    rows = df.select(format_instant(F.timestamp_seconds("s"), "datetime").alias("a"),
                     format_instant(F.timestamp_seconds("s"), "date").alias("b"),
                     format_instant(F.timestamp_millis("ms"), "datetime").alias("c"),
                     format_instant(F.timestamp_seconds("s"), "minute").alias("d")).collect()
    assert tuple(rows[0]) == ("2023-11-14 22:13:20", "2023-11-14", "1969-12-31 23:59:59", "2023-11-14-22:13")
    assert tuple(rows[1]) == (None, None, None, None)
    assert tuple(rows[2]) == ("1969-12-30 23:59:59", "1969-12-30", "1970-01-01 00:00:00", "1969-12-30-23:59")


def test_dates(spark):
    df = spark.createDataFrame([("2016-6-5", "2016-06-07"), ("2016-02-30", "2016-1-1"), ("2024-02-28", "2024-03-01"),
                                ("2024-03-01", "2024-02-28"), (" 2016-1-1", "2016-1-1"), ("2016/1/1", None),
                                ("2021-04-31", "2016-13-01"), ("1968-12-31", "1968-12-31")], "a string, b string")
    rows = df.select(F.unix_seconds(parse_date_text("a")).alias("ts"), day_span("a", "b").alias("d")).collect()
    assert rows[0].ts == int(dt.datetime(2016, 6, 5, tzinfo=dt.timezone.utc).timestamp()) and rows[0].d == 2
    assert rows[1].ts is None and rows[1].d is None
    assert rows[2].d == 2 and rows[3].d == -2
    assert rows[4].ts is None and rows[5].d is None and rows[6].ts is None
    assert rows[7].d == 0 and rows[7].ts == -366 * 86400


def test_patterns_anchor_at_the_very_end(spark):
    df = one_col(spark, [" \n", "  \n ", "260302001913\n", "2016-1-1\n", " \t\n"])
    rows = df.select(tokenize_space("v").alias("s"), parse_log_time("v").alias("t"),
                     parse_date_text("v").alias("d"), is_blank("v").alias("b")).collect()
    assert rows[0].s == ["", "\n"] and rows[1].s == ["", "", "\n"]
    assert rows[2].t is None and rows[3].d is None
    assert [r.b for r in rows] == [False, False, False, False, False]


def test_hour_truncation_ignores_session_zone(spark):
    from tallyframe.functions.times import truncate_to_hour
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = one_col(spark, ["260302001913"])
        got = df.select(F.unix_seconds(truncate_to_hour(parse_log_time("v")))).first()[0]
        assert got == int(dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_formatting_across_daylight_saving_change(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        at = dt.datetime(2034, 3, 12, 2, 59, 53, 900000, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(at,), (None,)], "at timestamp")
        rows = df.select(*[format_instant("at", s).alias(s) for s in ["datetime", "minute", "date", "time"]]).collect()
        assert tuple(rows[0]) == ("2034-03-12 02:59:53", "2034-03-12-02:59", "2034-03-12", "02:59:53")
        assert tuple(rows[1]) == (None, None, None, None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
