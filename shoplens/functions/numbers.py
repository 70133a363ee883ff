"""Percentages as the reports print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(part: Column | str, total: Column | str) -> Column:
    """``floor(part / total * 1000 + 0.5) / 10`` in doubles: one decimal, halves up.

    1 of 16 gives 6.3. A zero total gives 0.0 rather than a division error.
    """
    part, total = _col(part), _col(total)
    return F.when(total > 0, F.floor(part / total * 1000 + 0.5) / 10).otherwise(F.lit(0.0))


def percent_text(pct: Column | str) -> Column:
    """A percentage with exactly one decimal, e.g. ``41.2``."""
    return F.format_string("%.1f", _col(pct))
