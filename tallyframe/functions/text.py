"""Tokenizers and line predicates as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.common import to_col

# Token characters for whitespace tokenizing: anything except space, tab,
# line feed, carriage return and form feed. Vertical tab and no-break space
# are ordinary characters.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"

# Characters that make a line blank when it holds nothing else: space, tab,
# form feed, vertical tab and no-break space.
BLANK_LINE = "^[ \\t\\f\\x0B\\x{00A0}]*\\z"


def tokenize_whitespace(col) -> Column:
    """Maximal runs of non-separator characters; never yields empty tokens."""
    return F.regexp_extract_all(to_col(col), F.lit(WHITESPACE_TOKEN), 0)


def tokenize_space(col) -> Column:
    """Split at each single space, keeping leading and inner empty tokens and
    dropping trailing ones. An empty line gives one empty token and a line of
    spaces gives none."""
    c = to_col(col)
    trimmed = F.regexp_replace(c, " +\\z", "")
    return (F.when(c == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def is_blank(col) -> Column:
    """True for empty lines and lines of blank characters only."""
    return to_col(col).rlike(BLANK_LINE)


def adjacent_pairs(tokens) -> Column:
    """Each pair of neighbouring tokens joined by one space."""
    t = to_col(tokens)
    tail = F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0)))
    return F.transform(tail, lambda b, i: F.concat(F.get(t, i), F.lit(" "), b))
