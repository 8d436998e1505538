"""Generated inputs: tokenizers and the strict JSON rule against plain Python
definitions, and laws of the counting and bag operators. Many generated lines
go into one DataFrame per example, so each example is one Spark job."""

import json
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tallyframe.functions.text import tokenize_space, tokenize_whitespace
from tallyframe.operators import relational as rel
from tallyframe.operators import text as tx

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
ALPHABET = st.sampled_from([" ", " ", "\t", "\n", "\r", "\x0b", "\x0c", "\xa0", "a", "B", "é", "中", "\U0001F600", ".", "\""])
LINES = st.lists(st.text(ALPHABET, max_size=12), min_size=20, max_size=60)


def java_space_split(s):
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(LINES)
def test_tokenizers_match_definitions(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = df.select("line", tokenize_whitespace("line").alias("w"), tokenize_space("line").alias("s")).collect()
    for r in rows:
        assert r.w == re.findall(r"[^ \t\n\r\f]+", r.line)
        assert r.s == java_space_split(r.line)


@SETTINGS
@given(LINES)
def test_word_count_law_and_partition_independence(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    one = {r.word: r.n for r in tx.word_count(df.coalesce(1)).collect()}
    many = {r.word: r.n for r in tx.word_count(df.repartition(5)).collect()}
    assert one == many == Counter(t for x in lines for t in re.findall(r"[^ \t\n\r\f]+", x))


KEYS = st.sampled_from(["keyword", "user", "id", "a", "K"])
VALUES = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                   st.text(st.sampled_from(["h", "a", "p", "y", " ", "\"", "\\", "é", "\n"]), max_size=6),
                   st.lists(st.integers(0, 3), max_size=2), st.dictionaries(st.just("x"), st.integers(0, 3), max_size=1))


@st.composite
def json_line(draw):
    pairs = draw(st.lists(st.tuples(KEYS, VALUES), max_size=4))
    body = "{" + ",".join(f"{json.dumps(k)}:{json.dumps(v)}" for k, v in pairs) + "}"
    # Made-up damage for the test: truncation, trailing text, wrapping, quotes.
    damage = draw(st.sampled_from(["none", "none", "pad", "cut", "tail", "array", "single", "comma"]))
    if damage == "pad":
        body = " \t" + body + "  "
    elif damage == "cut" and len(body) > 1:
        body = body[: draw(st.integers(1, len(body) - 1))]
    elif damage == "tail":
        body = body + draw(st.sampled_from([" x", "}", "{}", "]", ",1", "] {}"]))
    elif damage == "array":
        body = "[" + body + "]"
    elif damage == "single":
        body = body.replace('"', "'")
    elif damage == "comma" and pairs:
        body = body[:-1] + ",}"
    return body


def python_object(line):
    def refuse(name):
        raise ValueError(name)
    try:
        value = json.loads(line, parse_constant=refuse)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["u", "v", None]), st.sampled_from(["x", "y", "", None])),
                min_size=1, max_size=40))
def test_bags_round_trip(spark, pairs):
    df = spark.createDataFrame(pairs, "username string, query string")
    bags = rel.group_bag(df, "username", "bag", fields=["username", "query"], order=["query", "username"])
    flat = rel.flatten_bag(bags, "bag", {"username": "group_username"})
    assert Counter((r.username, r.query) for r in flat.collect()) == Counter(pairs)
    sizes = {r.username: len(r.bag) for r in bags.collect()}
    assert sizes == Counter(u for u, _ in pairs)
