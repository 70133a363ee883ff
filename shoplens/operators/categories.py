"""Category popularity: counts by kind, top categories and their top sessions.

Counting explodes each classified action's category list, then aggregates
with map-side partial aggregation, so the shuffle carries one row per map
partition and category rather than one per action. Rankings use
``row_number`` with a literal limit, which Spark turns into a per-partition
top-k before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.actions import ACTIONS_WITH_KIND_SQL, CLASSIFIED_ACTIONS_SQL

TOP_K = 10


def category_counts(classified: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``category_id, click_count, order_count, pay_count``; every list
    element counts once for its action's kind, repeats included."""
    k = F.col("kind")
    return (
        classified.select(*keys, "kind", F.explode("category_ids").alias("category_id"))
        .groupBy(*keys, "category_id")
        .agg(
            F.count_if(k == "click").alias("click_count"),
            F.count_if(k == "order").alias("order_count"),
            F.count_if(k == "pay").alias("pay_count"),
        )
    )


def rank_categories(counts: DataFrame, k: int = TOP_K, keys: Sequence[str] = ()) -> DataFrame:
    """The ``k`` leading categories by clicks, orders, payments (all
    descending), then id; adds ``rank``."""
    w = Window.partitionBy(*keys).orderBy(
        F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")
    )
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def category_session_clicks(classified: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Clicks per category and session (session ids compared as exact text)."""
    clicks = classified.where(F.col("kind") == "click")
    return (
        clicks.select(*keys, F.get("category_ids", 0).alias("category_id"), "session_id")
        .groupBy(*keys, "category_id", "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def top_sessions_per_category(
    session_clicks: DataFrame,
    top: DataFrame,
    k: int = TOP_K,
    keys: Sequence[str] = (),
) -> DataFrame:
    """For each top category, the ``k`` sessions with most clicks in it, ties
    by session id. ``top`` holds at most ``k`` categories per key group, so it
    is broadcast: otherwise all sessions of a category would meet in one task."""
    wanted = top.select(*keys, "category_id")
    in_top = session_clicks.join(F.broadcast(wanted), [*keys, "category_id"], "left_semi")
    w = Window.partitionBy(*keys, "category_id").orderBy(F.desc("click_count"), F.asc("session_id"))
    return in_top.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def approx_distinct_users_per_category(classified: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact clicks and HyperLogLog++ distinct clickers per category."""
    clicks = classified.where(F.col("kind") == "click")
    return (
        clicks.select(F.get("category_ids", 0).alias("category_id"), "user_id")
        .groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("click_count"),
            F.approx_count_distinct("user_id", rsd).alias("approx_user_count"),
        )
    )


def category_top10_by_age_band(classified: DataFrame, users: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top categories per ten-year age band of the acting user."""
    banded = classified.join(
        users.where(F.col("age").isNotNull()).select(
            "user_id", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band")
        ),
        "user_id",
        "inner",
    )
    counts = category_counts(banded, keys=["age_band"])
    return rank_categories(counts, k, keys=["age_band"]).withColumn("rank", F.col("rank").cast("int"))


# Reference SQL (DuckDB) stating what the category reports return.

CATEGORY_ACTION_COUNTS_SQL = f"""
WITH e AS (SELECT kind, unnest(category_ids) AS category_id FROM ({CLASSIFIED_ACTIONS_SQL}) c)
SELECT category_id,
  count(*) FILTER (WHERE kind = 'click') AS click_count,
  count(*) FILTER (WHERE kind = 'order') AS order_count,
  count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM e GROUP BY category_id
"""

TOP_CATEGORIES_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (
      ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank
  FROM ({CATEGORY_ACTION_COUNTS_SQL}) c
) WHERE rank <= 10
"""

CATEGORY_SESSION_CLICKS_SQL = f"""
SELECT category_ids[1] AS category_id, session_id, count(*) AS click_count
FROM ({CLASSIFIED_ACTIONS_SQL}) c WHERE kind = 'click'
GROUP BY 1, 2
"""

TOP_SESSIONS_PER_CATEGORY_SQL = f"""
SELECT category_id, session_id, click_count, rank FROM (
  SELECT s.*, CAST(row_number() OVER (
      PARTITION BY s.category_id ORDER BY s.click_count DESC, s.session_id) AS INTEGER) AS rank
  FROM ({CATEGORY_SESSION_CLICKS_SQL}) s
  WHERE s.category_id IN (SELECT category_id FROM ({TOP_CATEGORIES_SQL}) t)
) WHERE rank <= 10
"""

CATEGORY_TOP10_BY_AGE_BAND_SQL = f"""
WITH b AS (
  SELECT k.kind, k.category_ids, CAST(floor(u.age / 10.0) * 10 AS INTEGER) AS age_band
  FROM ({ACTIONS_WITH_KIND_SQL}) k JOIN user_info u ON u.user_id = k.user_id
  WHERE k.kind IS NOT NULL AND u.age IS NOT NULL
),
e AS (SELECT age_band, kind, unnest(category_ids) AS category_id FROM b),
c AS (
  SELECT age_band, category_id,
    count(*) FILTER (WHERE kind = 'click') AS click_count,
    count(*) FILTER (WHERE kind = 'order') AS order_count,
    count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM e GROUP BY 1, 2
)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY age_band
      ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank
  FROM c
) WHERE rank <= 10
"""
