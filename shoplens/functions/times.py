"""Time parsing and bucketing. Action times are ``yyyy-MM-dd HH:mm:ss`` text in
UTC wall time; anything else (null, ISO ``...T...Z`` forms) does not parse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ACTION_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DAY_FORMAT = "yyyy-MM-dd"
DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_action_time(text: Column | str) -> Column:
    """Timestamp of text of exactly the form ``yyyy-MM-dd HH:mm:ss``, else null."""
    text = _col(text)
    return F.when(text.rlike(ACTION_TIME_SHAPE), F.try_to_timestamp(text, F.lit(ACTION_TIME_FORMAT)))


def parse_day(text: Column | str) -> Column:
    """Date of text of exactly the form ``yyyy-MM-dd``, else null."""
    text = _col(text)
    return F.when(text.rlike(DAY_SHAPE), F.try_to_date(text, DAY_FORMAT))


def duration_ms(start: Column | str, end: Column | str) -> Column:
    """Milliseconds from ``start`` to ``end``."""
    return F.unix_millis(_col(end)) - F.unix_millis(_col(start))


def hour_bucket(ts: Column | str) -> Column:
    """The clock hour holding ``ts``."""
    return F.date_trunc("hour", _col(ts))


def minute_bucket(ts: Column | str) -> Column:
    """The minute holding ``ts``."""
    return F.date_trunc("minute", _col(ts))


def format_minute(ts: Column | str) -> Column:
    """``HH:mm`` label of a minute (24-hour clock)."""
    return F.date_format(_col(ts), "HH:mm")
