"""The five batch reports of a task run, each computed for many tasks at once.

Every report takes ``kept``: the output of ``filter_actions`` (one row per
task and kept action, with ``task_id`` and the parsed ``action_ts``), so a
run filters the action log once and all reports share it. ``task_id`` is a
grouping key throughout; no report loops over tasks on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.actions import classify_actions
from shoplens.operators.categories import (
    TOP_K,
    category_counts,
    category_session_clicks,
    rank_categories,
    top_sessions_per_category,
)
from shoplens.operators.pageflow import task_page_conversion
from shoplens.operators.sampling import DEFAULT_SEED, SAMPLE_SIZE, sample_sessions
from shoplens.operators.sessions import session_details, session_metrics, session_stats
from shoplens.session import spread

KEYS = ["task_id"]
ROWS_PER_TASK = 200_000


def session_stat_report(kept: DataFrame, tasks: DataFrame, task_params: DataFrame) -> DataFrame:
    """Per valid task: session count and the four duration and step shares;
    a task without sessions gets count 0 and shares 0.0."""
    stats = session_stats(session_metrics(kept, KEYS), KEYS)
    params = task_params.select("task_id", "task_param")
    out = tasks.select("task_id").join(params, "task_id", "inner").join(stats, "task_id", "left")
    pct = ["visit_le_10s_pct", "visit_gt_10s_pct", "step_le_5_pct", "step_gt_5_pct"]
    return out.select(
        "task_id",
        "task_param",
        F.coalesce("session_count", F.lit(0)).cast("bigint").alias("session_count"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in pct],
    )


def session_sample_report(kept: DataFrame, n: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per task, about ``n`` sessions drawn in proportion to their start hour,
    with their details. Session ids are drawn first; the ordered lists are
    built only for the drawn sessions. Rounding draws at most ``2 * n`` ids per
    task, so they are broadcast and no other session's actions move."""
    drawn = sample_sessions(session_metrics(kept, KEYS), n, seed, KEYS).select("task_id", "session_id")
    chosen = kept.join(F.broadcast(drawn), ["task_id", "session_id"], "left_semi")
    details = session_details(chosen, KEYS)
    return details.select(
        "task_id",
        "session_id",
        "start_time",
        "step_length",
        "visit_length_ms",
        "search_keywords",
        "click_product_ids",
        "order_product_ids",
        "pay_product_ids",
    )


def _top(kept: DataFrame, k: int = TOP_K) -> DataFrame:
    return rank_categories(category_counts(classify_actions(kept), KEYS), k, KEYS)


def category_top10_report(kept: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per task, the ``k`` categories with most clicks, then orders, then payments."""
    return _top(kept, k).select("task_id", "category_id", "click_count", "order_count", "pay_count")


def category_top10_session_report(kept: DataFrame, k: int = TOP_K, by_session: bool = False) -> DataFrame:
    """Per task and top category, the ``k`` sessions that clicked it most.
    Clicks are spread by session first, unless ``kept`` is stored ``by_session``."""
    classified = classify_actions(kept)
    top = rank_categories(category_counts(classified, KEYS), k, KEYS)
    clicks = classified.where(F.col("kind") == "click").select(*KEYS, "session_id", "kind", "category_ids")
    if not by_session:
        clicks = spread(clicks, ROWS_PER_TASK, *KEYS, "session_id")
    return top_sessions_per_category(category_session_clicks(clicks, KEYS), top, k, KEYS).select(
        "task_id", "category_id", "session_id", "click_count"
    )


def page_conversion_report(kept: DataFrame, tasks: DataFrame, by_session: bool = False) -> DataFrame:
    """Per task, the single-hop conversion rate of each pair of its flow.
    Actions are spread first, unless ``kept`` is stored ``by_session``."""
    return task_page_conversion(kept, tasks, by_session)
