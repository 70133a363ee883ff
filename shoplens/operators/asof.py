"""As-of joins: the latest mark at or before each event of the same key.

A mark is a struct whose first field is its time; of several marks the greatest
struct counts. Keys are cut into hours, so that one key with a large share of
all rows is spread over many window partitions: within an hour a window carries
the latest mark forward, and an hour's first events take the last mark of an
earlier hour, found among one row an hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.times import hour_bucket


def latest_before(events: DataFrame, marks: DataFrame, keys: Sequence[str], at: str = "at") -> DataFrame:
    """``events`` with the latest of ``marks`` as ``mark``, null where there is none.

    ``events`` has the key columns and the time ``at``, ``marks`` the key
    columns and ``mark``. A mark at an event's own time counts as before it.
    Every event gives one row; null keys have no marks.
    """
    time = marks.schema["mark"].dataType.fields[0].name
    mark_time = F.col(f"mark.{time}")
    given = marks.select(*keys, "mark").where(mark_time.isNotNull())
    for key in keys:
        given = given.where(F.col(key).isNotNull())
    given = given.withColumn("_hour", hour_bucket(mark_time))
    payload = F.struct(*[F.col(c) for c in events.columns])
    asked = events.select(*keys, F.col(at).alias("_at"), hour_bucket(at).alias("_hour"), payload.alias("_event"))
    both = asked.unionByName(
        given.select(*keys, "_hour", mark_time.alias("_at"), F.col("mark")), allowMissingColumns=True
    )

    # Marks sort before events of the same time, and among themselves by the whole struct.
    in_hour = Window.partitionBy(*keys, "_hour").orderBy("_at", F.col("_event").isNotNull(), "mark")
    carried = both.withColumn("mark", F.last("mark", ignorenulls=True).over(in_hour)).where("_event is not null")

    hours = given.groupBy(*keys, "_hour").agg(F.max("mark").alias("_last")).unionByName(
        asked.select(*keys, "_hour").distinct(), allowMissingColumns=True
    )
    hours = hours.groupBy(*keys, "_hour").agg(F.max("_last").alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.withColumn("_before", F.last("_last", ignorenulls=True).over(earlier)).where("_before is not null")
    found = carried.join(before.select(*keys, "_hour", "_before"), [*keys, "_hour"], "left")
    return found.select("_event.*", F.coalesce("mark", "_before").alias("mark"))
