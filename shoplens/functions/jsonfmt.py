"""Compact JSON objects for serving views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_json_object(entries: Column) -> Column:
    """Render an array of ``struct(key string, value)`` as one JSON object,
    members in array order and no spaces, e.g. ``{"1":4,"2":1}``.

    Keys must be distinct; a repeated key is an error.
    """
    return F.to_json(F.map_from_entries(entries))


def composite_key(*cols: Column | str, sep: str = ":") -> Column:
    """Text key such as ``day:area:city:ad`` for key-value sinks that need a
    single string key. Reports keep separate key columns; build this only
    when writing to such a sink."""
    return F.concat_ws(sep, *[F.col(c) if isinstance(c, str) else c for c in cols])


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is one JSON object with nothing but white space around
    it. Spark's own parsers stop at the closing brace, whatever follows."""
    braced = text.rlike(r"(?s)\A\s*\{.*\}\s*\z")
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(braced & alone, F.lit(False))
