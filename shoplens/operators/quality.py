"""Data quality checks on the raw action log and the user dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.times import parse_action_time
from shoplens.sources.tables import USER_INFO, USER_VISIT_ACTION

ACTION_COLUMNS = [f.name for f in USER_VISIT_ACTION.fields]
USER_COLUMNS = [f.name for f in USER_INFO.fields]


def action_quality_report(actions: DataFrame, users: DataFrame, cities: DataFrame) -> DataFrame:
    """Per partition day (the ``date`` text as given): rows, bad times,
    repeated rows, late rows, unknown users and unknown cities.

    Rows are flagged against the two dimensions (semi-join style left joins on
    distinct ids) and counted per day where they are read. Repeats are sought
    among rows whose hash occurs again, so that only these are grouped whole.
    """
    known_users = users.select("user_id").distinct().withColumn("_known_user", F.lit(True))
    known_cities = cities.select("city_id").distinct().withColumn("_known_city", F.lit(True))
    ts = parse_action_time("action_time")
    flagged = (
        actions.join(known_users, "user_id", "left")
        .join(known_cities, "city_id", "left")
        .select(
            "date",
            ts.isNull().alias("_bad_time"),
            (ts.isNotNull() & (F.substring("action_time", 1, 10) != F.col("date"))).alias("_late"),
            F.col("_known_user").isNull().alias("_unknown_user"),
            F.col("_known_city").isNull().alias("_unknown_city"),
        )
    )
    days = flagged.groupBy("date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if("_bad_time").alias("bad_time_count"),
        F.count_if("_late").alias("late_row_count"),
        F.count_if("_unknown_user").alias("unknown_user_count"),
        F.count_if("_unknown_city").alias("unknown_city_count"),
    )
    repeats = repeated_rows(actions).groupBy("date").agg(F.sum("repeats").alias("_repeats"))
    return days.join(repeats, days["date"].eqNullSafe(repeats["date"]), "left").select(
        days["date"],
        "row_count",
        "bad_time_count",
        F.coalesce("_repeats", F.lit(0)).alias("repeated_row_count"),
        "late_row_count",
        "unknown_user_count",
        "unknown_city_count",
    )


def repeated_rows(actions: DataFrame) -> DataFrame:
    """Rows that occur more than once, each once, with ``repeats``: how often they occur again."""
    hashed = actions.select(*ACTION_COLUMNS, F.xxhash64(*ACTION_COLUMNS).alias("_hash"))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    rows = hashed.join(again, "_hash", "left_semi").groupBy(*ACTION_COLUMNS)
    return rows.agg((F.count(F.lit(1)) - 1).alias("repeats")).where("repeats > 0")


def duplicate_users(users: DataFrame) -> DataFrame:
    """User ids listed more than once: rows, distinct versions, distinct ages."""
    versions = users.groupBy(*USER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("user_id")
        .agg(
            F.sum("_n").alias("row_count"),
            F.count(F.lit(1)).alias("version_count"),
            F.array_sort(F.collect_set("age")).alias("ages"),
        )
        .where(F.col("row_count") > 1)
    )


# Reference SQL (DuckDB) stating what the quality reports return.
DUPLICATE_USERS_SQL = """
WITH v AS (
  SELECT user_id, username, name, age, professional, gender, count(*) AS n FROM user_info GROUP BY ALL
)
SELECT user_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS version_count,
       coalesce(list_sort(list_distinct(list(age) FILTER (WHERE age IS NOT NULL))), []) AS ages
FROM v GROUP BY user_id HAVING sum(n) > 1
"""

ACTION_QUALITY_REPORT_SQL = """
WITH f AS (
  SELECT a.*,
    NOT coalesce(regexp_full_match(a.action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND try_strptime(a.action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS bad_time,
    a.user_id NOT IN (SELECT user_id FROM user_info WHERE user_id IS NOT NULL) AS unknown_user,
    a.city_id IS NULL OR a.city_id NOT IN (SELECT city_id FROM city_info WHERE city_id IS NOT NULL) AS unknown_city
  FROM user_visit_action a
),
d AS (SELECT date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM user_visit_action) GROUP BY date)
SELECT f.date, count(*) AS row_count,
  count(*) FILTER (WHERE bad_time) AS bad_time_count,
  count(*) - any_value(d.distinct_rows) AS repeated_row_count,
  count(*) FILTER (WHERE NOT bad_time AND substr(action_time, 1, 10) <> f.date) AS late_row_count,
  count(*) FILTER (WHERE unknown_user) AS unknown_user_count,
  count(*) FILTER (WHERE unknown_city) AS unknown_city_count
FROM f JOIN d ON d.date = f.date
GROUP BY f.date
"""
