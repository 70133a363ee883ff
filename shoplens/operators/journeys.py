"""How users go on over time: from clicking to paying, and from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.actions import ACTIONS_WITH_KIND_SQL, VALID_ACTIONS_SQL


def category_purchase_funnel(classified: DataFrame) -> DataFrame:
    """Per clicked category the users who clicked it, then ordered it and then paid for it.

    A step counts if it happens at or after the user's earliest preceding step,
    in whatever session. Each step is reduced to one row per user and category
    before the next one is compared with it.
    """
    steps = classified.select("user_id", "kind", F.col("action_ts").alias("at"), F.explode("category_ids").alias("category_id"))
    keys = ["user_id", "category_id"]

    def first(kind: str, after: DataFrame | None = None) -> DataFrame:
        rows = steps.where(F.col("kind") == kind)
        if after is not None:
            rows = rows.join(after.withColumnRenamed("at", "_from"), keys).where(F.col("at") >= F.col("_from"))
        return rows.groupBy(*keys).agg(F.min("at").alias("at"))

    clicked = first("click")
    ordered = first("order", clicked)
    paid = first("pay", ordered)

    def users(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("category_id").agg(F.count(F.lit(1)).alias(name))

    counts = users(clicked, "click_users").join(users(ordered, "order_users"), "category_id", "left")
    counts = counts.join(users(paid, "pay_users"), "category_id", "left").na.fill(0, ["order_users", "pay_users"])
    return counts.withColumn("conversion_rate", F.col("pay_users") / F.col("click_users"))


def user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many are active again each number of days later.

    Actions are reduced to distinct days of users first, so nobody has more rows
    than there are days.
    """
    days = actions.select("user_id", F.to_date("action_ts").alias("day")).distinct()
    since = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    later = F.datediff("day", "first_day").alias("day_number")
    active = since.groupBy("first_day", later).agg(F.count(F.lit(1)).alias("active_users"))
    # Everyone is active on their first day, so day 0 has the whole cohort.
    cohorts = active.where("day_number = 0").select("first_day", F.col("active_users").alias("cohort_size"))
    return active.join(cohorts, "first_day").select(
        "first_day",
        "day_number",
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention_rate"),
    )


# Reference SQL (DuckDB).
CATEGORY_PURCHASE_FUNNEL_SQL = f"""
WITH s AS (SELECT user_id, kind, action_ts AS t, unnest(category_ids) AS category_id FROM ({ACTIONS_WITH_KIND_SQL}) k),
c AS (SELECT user_id, category_id, min(t) AS t FROM s WHERE kind = 'click' GROUP BY ALL),
o AS (SELECT user_id, category_id, min(s.t) AS t FROM s JOIN c USING (user_id, category_id)
      WHERE kind = 'order' AND s.t >= c.t GROUP BY ALL),
p AS (SELECT DISTINCT user_id, category_id FROM s JOIN o USING (user_id, category_id) WHERE kind = 'pay' AND s.t >= o.t)
SELECT category_id, count(*) AS click_users, count(o.t) AS order_users, count(p.user_id) AS pay_users,
       count(p.user_id) / count(*) AS conversion_rate
FROM c LEFT JOIN o USING (user_id, category_id) LEFT JOIN p USING (user_id, category_id)
GROUP BY category_id
"""

USER_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, CAST(action_ts AS DATE) AS day FROM ({VALID_ACTIONS_SQL}) a),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id),
n AS (SELECT first_day, count(*) AS cohort_size FROM f GROUP BY first_day)
SELECT first_day, CAST(date_diff('day', first_day, day) AS INTEGER) AS day_number, any_value(cohort_size) AS cohort_size,
       count(*) AS active_users, count(*) / any_value(cohort_size) AS retention_rate
FROM d JOIN f USING (user_id) JOIN n USING (first_day)
GROUP BY 1, 2
"""
