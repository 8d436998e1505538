"""Log times, calendar-date text, epochs and formatting, all in UTC whatever
the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.common import to_col

# The four text patterns of the date helpers: date-time, minute, date, time.
STYLES = {
    "datetime": "yyyy-MM-dd HH:mm:ss",
    "minute": "yyyy-MM-dd-HH:mm",
    "date": "yyyy-MM-dd",
    "time": "HH:mm:ss",
}

DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
LOG_TIME_TEXT = r"^[0-9]{12}\z"


def _digits(c: Column, start: int, length: int = 2) -> Column:
    return F.substring(c, start, length).cast("int")


def parse_log_time(col) -> Column:
    """``yyMMddHHmmss`` text (year 2000+yy) as a UTC instant; NULL when the text
    is not twelve digits naming a real date-time."""
    c = to_col(col)
    sec = _digits(c, 11)
    ts = F.try_make_timestamp(_digits(c, 1) + F.lit(2000), _digits(c, 3), _digits(c, 5),
                              _digits(c, 7), _digits(c, 9), sec, F.lit("UTC"))
    return F.when(c.rlike(LOG_TIME_TEXT) & (sec < 60), ts)


def log_hour(col) -> Column:
    """Hour of day (0-23) of a usable log time, NULL otherwise."""
    c = to_col(col)
    return F.when(parse_log_time(c).isNotNull(), _digits(c, 7))


def _utc_parts(col) -> tuple[Column, Column]:
    """(UTC calendar date, whole seconds since that midnight) of an instant,
    computed from epoch microseconds so no time zone rule is involved."""
    micros = F.unix_micros(to_col(col))
    day = F.floor(micros / F.lit(86_400_000_000))
    seconds = F.floor((micros - day * F.lit(86_400_000_000)) / F.lit(1_000_000)).cast("int")
    return F.date_from_unix_date(day.cast("int")), seconds


def utc_date(col) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return _utc_parts(col)[0]


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def format_instant(col, style: str) -> Column:
    """Format an instant in UTC with one of :data:`STYLES`, whatever the session
    zone; fractions of a second are dropped."""
    if style not in STYLES:
        raise ValueError(f"unknown style {style!r}")
    date, seconds = _utc_parts(col)
    day_text = F.date_format(date, "yyyy-MM-dd")
    hh, mm, ss = _two(F.floor(seconds / 3600)), _two(F.floor(seconds / 60) % 60), _two(seconds % 60)
    text = {
        "datetime": F.concat(day_text, F.lit(" "), hh, F.lit(":"), mm, F.lit(":"), ss),
        "minute": F.concat(day_text, F.lit("-"), hh, F.lit(":"), mm),
        "date": day_text,
        "time": F.concat(hh, F.lit(":"), mm, F.lit(":"), ss),
    }[style]
    return F.when(to_col(col).isNotNull(), text)


def epoch_to_instant(col, unit: str = "s") -> Column:
    c = to_col(col)
    if unit == "s":
        return F.timestamp_seconds(c)
    if unit == "ms":
        return F.timestamp_millis(c)
    raise ValueError(f"unknown epoch unit {unit!r}")


def parse_date_text(col) -> Column:
    """``yyyy-M-d`` text (one- or two-digit month and day, a real date) as
    midnight UTC; NULL for NULL or invalid text."""
    d = parse_date(col)
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * F.lit(86_400))


def parse_date(col) -> Column:
    c = to_col(col)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-M-d"))


def day_span(start, end) -> Column:
    """Signed calendar days from the start date text to the end date text."""
    return F.datediff(parse_date(end), parse_date(start))


def truncate_to_hour(col) -> Column:
    """The instant truncated to the whole UTC hour, whatever the session zone."""
    seconds = F.unix_seconds(to_col(col))
    return F.timestamp_seconds(F.floor(seconds / F.lit(3600)) * F.lit(3600))
