"""Session reports. A session is all actions sharing one ``session_id``.

Per-session aggregates are hash aggregations with map-side partial
aggregation, so a large session never has to be held in one place except
where its output itself is one value (the ordered lists of
``session_details``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.ids import split_ids
from shoplens.functions.numbers import percent
from shoplens.functions.times import duration_ms
from shoplens.operators.actions import ACTIONS_WITH_KIND_SQL, VALID_ACTIONS_SQL, with_kind

MAX_VISIT_MS = 10_000
MAX_STEPS = 5


def session_metrics(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``session_id, start_time, end_time, visit_length_ms, step_length`` per
    session (and per ``keys``). ``actions`` carry the parsed ``action_ts``."""
    return (
        actions.groupBy(*keys, "session_id")
        .agg(
            F.min("action_ts").alias("start_time"),
            F.max("action_ts").alias("end_time"),
            F.count(F.lit(1)).alias("step_length"),
        )
        .select(
            *keys,
            "session_id",
            "start_time",
            "end_time",
            duration_ms("start_time", "end_time").alias("visit_length_ms"),
            "step_length",
        )
    )


def session_stats(
    sessions: DataFrame,
    keys: Sequence[str] = (),
    max_ms: int = MAX_VISIT_MS,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Session count and the shares up to / over ``max_ms`` and ``max_steps``.

    All four counters come out of one aggregation pass. Without ``keys`` the
    result is one row, also for no sessions (count 0, shares 0.0).
    """
    agg = sessions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("session_count"),
        F.count_if(F.col("visit_length_ms") <= max_ms).alias("_v_le"),
        F.count_if(F.col("visit_length_ms") > max_ms).alias("_v_gt"),
        F.count_if(F.col("step_length") <= max_steps).alias("_s_le"),
        F.count_if(F.col("step_length") > max_steps).alias("_s_gt"),
    )
    n = F.col("session_count")
    return agg.select(
        *keys,
        "session_count",
        percent("_v_le", n).alias("visit_le_10s_pct"),
        percent("_v_gt", n).alias("visit_gt_10s_pct"),
        percent("_s_le", n).alias("step_le_5_pct"),
        percent("_s_gt", n).alias("step_gt_5_pct"),
    )


def daily_session_stats(sessions: DataFrame) -> DataFrame:
    """``session_stats`` per UTC start day of the session."""
    return session_stats(sessions.withColumn("day", F.to_date("start_time")), keys=["day"])


def long_session_count(sessions: DataFrame, min_ms: int = MAX_VISIT_MS) -> DataFrame:
    """All sessions and those longer than ``min_ms``."""
    return sessions.agg(
        F.count(F.lit(1)).alias("session_count"),
        F.count_if(F.col("visit_length_ms") > min_ms).alias("long_session_count"),
    )


def session_step_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions per step length."""
    return sessions.groupBy("step_length").agg(F.count(F.lit(1)).alias("session_count"))


def session_duration_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact session count and approximate p50, p90 and p99 of visit length.

    ``percentile_approx`` keeps a bounded sketch per partition and returns an
    observed value whose rank is within ``n / accuracy`` of the exact one.
    """
    q = F.percentile_approx("visit_length_ms", [0.5, 0.9, 0.99], accuracy)
    agg = sessions.agg(F.count(F.lit(1)).alias("session_count"), q.alias("_q"))
    return agg.select(
        "session_count",
        F.get("_q", 0).cast("bigint").alias("p50_visit_ms"),
        F.get("_q", 1).cast("bigint").alias("p90_visit_ms"),
        F.get("_q", 2).cast("bigint").alias("p99_visit_ms"),
    )


def _ordered_join(items: Column) -> Column:
    """Join ``struct(time, value)`` items with ',' by time, ties by value."""
    return F.coalesce(
        F.concat_ws(",", F.transform(F.array_sort(items), lambda s: s["v"].cast("string"))),
        F.lit(""),
    )


def session_details(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per session: timing, steps and four ordered lists (keywords; clicked,
    ordered and paid products), each joined with ',' by action time, ties by
    value (ids numerically). The four checks are independent of each other.

    One aggregation: each list is collected as ``(time, value)`` pairs and
    sorted once per session, so no window or second shuffle is needed.
    """
    ts = F.col("action_ts")
    kw = F.when(F.col("search_keyword").isNotNull(), F.struct(ts.alias("t"), F.col("search_keyword").alias("v")))
    click_pid = F.col("click_product_id")
    click = F.when(click_pid.isNotNull() & (click_pid != -1), F.struct(ts.alias("t"), click_pid.alias("v")))

    def pairs(text: str) -> Column:
        return F.transform(split_ids(text), lambda x: F.struct(ts.alias("t"), x.alias("v")))

    agg = actions.groupBy(*keys, "session_id").agg(
        F.min(ts).alias("start_time"),
        F.max(ts).alias("_end"),
        F.count(F.lit(1)).alias("step_length"),
        F.collect_list(kw).alias("_kw"),
        F.collect_list(click).alias("_click"),
        F.flatten(F.collect_list(pairs("order_product_ids"))).alias("_order"),
        F.flatten(F.collect_list(pairs("pay_product_ids"))).alias("_pay"),
    )
    return agg.select(
        *keys,
        "session_id",
        "start_time",
        "step_length",
        duration_ms("start_time", "_end").alias("visit_length_ms"),
        _ordered_join(F.col("_kw")).alias("search_keywords"),
        _ordered_join(F.col("_click")).alias("click_product_ids"),
        _ordered_join(F.col("_order")).alias("order_product_ids"),
        _ordered_join(F.col("_pay")).alias("pay_product_ids"),
    )


def user_activity_summary(actions: DataFrame) -> DataFrame:
    """Per user: sessions, actions by kind, first and last action time."""
    k = F.col("kind")
    return (
        with_kind(actions, search_kind=True)
        .groupBy("user_id")
        .agg(
            F.count_distinct("session_id").alias("session_count"),
            F.count(F.lit(1)).alias("action_count"),
            F.count_if(k == "click").alias("click_count"),
            F.count_if(k == "order").alias("order_count"),
            F.count_if(k == "pay").alias("pay_count"),
            F.count_if(k == "search").alias("search_count"),
            F.min("action_ts").alias("first_action_time"),
            F.max("action_ts").alias("last_action_time"),
        )
    )


# Reference SQL (DuckDB) stating what the session reports return.

SESSION_METRICS_SQL = f"""
SELECT session_id, min(action_ts) AS start_time, max(action_ts) AS end_time,
       epoch_ms(max(action_ts)) - epoch_ms(min(action_ts)) AS visit_length_ms,
       count(*) AS step_length
FROM ({VALID_ACTIONS_SQL}) a
GROUP BY session_id
"""


def _shares_sql(group: str) -> str:
    keys = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    return f"""
WITH s AS ({SESSION_METRICS_SQL}),
c AS (
  SELECT {keys}count(*) AS n,
    count(*) FILTER (WHERE visit_length_ms <= 10000) AS v_le,
    count(*) FILTER (WHERE visit_length_ms > 10000) AS v_gt,
    count(*) FILTER (WHERE step_length <= 5) AS s_le,
    count(*) FILTER (WHERE step_length > 5) AS s_gt
  FROM (SELECT *, CAST(start_time AS DATE) AS day FROM s) s {by}
)
SELECT {keys}n AS session_count,
  CASE WHEN n > 0 THEN floor(v_le / n * 1000 + 0.5) / 10 ELSE 0.0 END AS visit_le_10s_pct,
  CASE WHEN n > 0 THEN floor(v_gt / n * 1000 + 0.5) / 10 ELSE 0.0 END AS visit_gt_10s_pct,
  CASE WHEN n > 0 THEN floor(s_le / n * 1000 + 0.5) / 10 ELSE 0.0 END AS step_le_5_pct,
  CASE WHEN n > 0 THEN floor(s_gt / n * 1000 + 0.5) / 10 ELSE 0.0 END AS step_gt_5_pct
FROM c
"""


SESSION_STATS_SQL = _shares_sql("")
DAILY_SESSION_STATS_SQL = _shares_sql("day")

LONG_SESSION_COUNT_SQL = f"""
SELECT count(*) AS session_count, count(*) FILTER (WHERE visit_length_ms > 10000) AS long_session_count
FROM ({SESSION_METRICS_SQL}) s
"""

SESSION_STEP_HISTOGRAM_SQL = f"""
SELECT step_length, count(*) AS session_count FROM ({SESSION_METRICS_SQL}) s GROUP BY step_length
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH k AS (
  SELECT *, coalesce(kind, CASE WHEN search_keyword IS NOT NULL THEN 'search' ELSE 'none' END) AS k
  FROM ({ACTIONS_WITH_KIND_SQL}) x
)
SELECT user_id, count(DISTINCT session_id) AS session_count, count(*) AS action_count,
  count(*) FILTER (WHERE k = 'click') AS click_count,
  count(*) FILTER (WHERE k = 'order') AS order_count,
  count(*) FILTER (WHERE k = 'pay') AS pay_count,
  count(*) FILTER (WHERE k = 'search') AS search_count,
  min(action_ts) AS first_action_time, max(action_ts) AS last_action_time
FROM k GROUP BY user_id
"""


def session_page_depth(actions: DataFrame) -> DataFrame:
    """Per session: distinct pages visited, the landing page (page of the
    earliest action) and the exit page (page of the latest action), ties in
    time broken by the smaller page id first."""
    order = F.struct(F.col("action_ts"), F.col("page_id"))
    return actions.groupBy("session_id").agg(
        F.count_distinct("page_id").alias("distinct_pages"),
        F.min_by("page_id", order).alias("landing_page"),
        F.max_by("page_id", order).alias("exit_page"),
        F.count(F.lit(1)).alias("step_length"),
    )

SESSION_PAGE_DEPTH_SQL = f"""
SELECT session_id, count(DISTINCT page_id) AS distinct_pages,
       arg_min(page_id, (action_ts, page_id)) AS landing_page,
       arg_max(page_id, (action_ts, page_id)) AS exit_page,
       count(*) AS step_length
FROM ({VALID_ACTIONS_SQL}) a GROUP BY session_id
"""
