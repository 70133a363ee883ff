"""Comma-separated id lists and absent ids.

The log stores category and product lists as text such as ``1,2,3``; dirty
rows carry ``1,2,`` or ``1, 2``. Elements are trimmed and anything that is not
an integer is dropped; order and repeats are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_ids(text: Column | str) -> Column:
    """``array<bigint>`` of the integer elements of a comma list; null stays null."""
    parts = F.transform(F.split(_col(text), ",", -1), lambda x: F.trim(x).try_cast("bigint"))
    return F.filter(parts, lambda x: x.isNotNull())


def has_ids(ids: Column) -> Column:
    """True when an id array holds at least one element (false for null)."""
    return F.coalesce(F.size(ids) > 0, F.lit(False))


def absent_to_null(ids: Column | str) -> Column:
    """The log writes "no click" as -1; turn it into null."""
    return F.nullif(_col(ids), F.lit(-1))
