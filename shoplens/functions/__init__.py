"""Column expressions used across the jobs. All are built-in Spark functions
except keyword normalisation, which needs Unicode NFKC (a pandas UDF)."""

from shoplens.functions.ids import absent_to_null, has_ids, split_ids
from shoplens.functions.jsonfmt import ordered_json_object
from shoplens.functions.numbers import percent
from shoplens.functions.times import (
    ACTION_TIME_FORMAT,
    duration_ms,
    format_minute,
    hour_bucket,
    minute_bucket,
    parse_action_time,
    parse_day,
)

__all__ = [
    "ACTION_TIME_FORMAT",
    "absent_to_null",
    "duration_ms",
    "format_minute",
    "has_ids",
    "hour_bucket",
    "minute_bucket",
    "ordered_json_object",
    "parse_action_time",
    "parse_day",
    "percent",
    "split_ids",
]
