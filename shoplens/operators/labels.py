"""Generic helpers over any report: label counts and ordered previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_label(df: DataFrame, label: str | Column, name: str = "count") -> DataFrame:
    """Occurrences of each value of ``label`` (one aggregation with map-side
    partial counts; the distributed form of a label-keyed counter)."""
    col = F.col(label) if isinstance(label, str) else label.alias("label")
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def preview(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows of a table or report in a stated order, planned as
    a distributed top-n rather than a full sort."""
    return df.orderBy(*order_by).limit(n)
