"""Page flow: hops between consecutive actions of a session and single-hop
conversion rates along a target flow of pages.

Hops form before any page filter, so pages 1, 9, 2 hold no hop 1 to 2. Rates
are independent per hop, not a cumulative funnel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.actions import VALID_ACTIONS_SQL
from shoplens.session import spread

DEFAULT_FLOW = (1, 2, 3, 4, 5, 6, 7)


HOP_BUCKET_SECONDS = 3600
ROWS_PER_TASK = 500_000


def page_hops(
    actions: DataFrame,
    keys: Sequence[str] = (),
    bucket_seconds: int = HOP_BUCKET_SECONDS,
    rows_per_task: int | None = None,
) -> DataFrame:
    """``session_id, from_page, to_page, from_ts`` for each action and the next one of its
    session, ordered by time, ties by page. ``n`` actions give ``n - 1`` hops.

    A session is cut into time buckets, so that one very long session (a
    crawler) is spread over many window partitions instead of one task.
    Hops inside a bucket come from ``lead`` over (session, bucket); the hop
    from a bucket's last action to the next bucket's first action comes from
    these two alone. With ``rows_per_task``, stored or cached ``actions`` are
    spread over tasks of about that size.
    """
    bucket = F.floor(F.unix_seconds("action_ts") / bucket_seconds)
    a = actions.select(*keys, "session_id", "action_ts", "page_id", bucket.alias("_b"))
    if rows_per_task:
        a = spread(a, rows_per_task, *keys, "session_id", "_b")
    w = Window.partitionBy(*keys, "session_id", "_b").orderBy("action_ts", "page_id")
    a = a.select(
        "*",
        F.lead("page_id").over(w).alias("to_page"),
        (F.row_number().over(w) == 1).alias("_first"),
        F.lead("action_ts").over(w).isNull().alias("_last"),
    )
    hop = [*keys, "session_id", F.col("page_id").alias("from_page"), "to_page", F.col("action_ts").alias("from_ts")]
    inside = a.where(F.col("to_page").isNotNull()).select(*hop)
    w = Window.partitionBy(*keys, "session_id").orderBy("_b", "_last")
    ends = a.where(F.col("_first") | F.col("_last")).withColumns(
        {"to_page": F.lead("page_id").over(w), "_next": F.lead("_b").over(w)}
    )
    across = ends.where(F.col("_last") & F.col("_next").isNotNull()).select(*hop)
    return inside.unionByName(across)


def page_transition_counts(hops: DataFrame) -> DataFrame:
    return hops.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("hop_count"))


def flow_pairs(flow: Sequence[int]) -> list[tuple[int, int]]:
    """Distinct consecutive pairs of a flow, in flow order."""
    seen: list[tuple[int, int]] = []
    for a, b in zip(flow[:-1], flow[1:]):
        if (a, b) not in seen:
            seen.append((a, b))
    return seen


def _pair_filter(flow: Sequence[int]) -> Column:
    cond = F.lit(False)
    for a, b in flow_pairs(flow):
        cond = cond | ((F.col("from_page") == a) & (F.col("to_page") == b))
    return cond


def flow_page_views(actions: DataFrame, flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    """Actions of any kind on each flow page but the last."""
    pages = sorted(set(flow[:-1]))
    return (
        actions.where(F.col("page_id").isin(pages))
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("page_views"))
    )


def flow_hop_counts(hops: DataFrame, flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    """Occurrences of each consecutive hop of the flow, all ``n - 1`` pairs."""
    return hops.where(_pair_filter(flow)).groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("hop_count")
    )


def page_conversion(actions: DataFrame, hops: DataFrame, flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    """``hop_count / page_views`` of the from-page for each flow pair with a hop.

    Both inputs aggregate to at most one row per flow page before the join.
    """
    views = flow_page_views(actions, flow).withColumnRenamed("page_id", "from_page")
    counts = flow_hop_counts(hops, flow)
    return counts.join(views, "from_page", "inner").select(
        "from_page",
        "to_page",
        "hop_count",
        "page_views",
        (F.col("hop_count") / F.col("page_views")).alias("conversion_rate"),
    )


def daily_page_conversion(actions: DataFrame, hops: DataFrame, flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    """Conversion per UTC day: a hop belongs to its from-action's day, a view
    to its action's day."""
    pages = sorted(set(flow[:-1]))
    views = (
        actions.where(F.col("page_id").isin(pages))
        .groupBy(F.to_date("action_ts").alias("day"), F.col("page_id").alias("from_page"))
        .agg(F.count(F.lit(1)).alias("page_views"))
    )
    counts = (
        hops.where(_pair_filter(flow))
        .groupBy(F.to_date("from_ts").alias("day"), "from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("hop_count"))
    )
    return counts.join(views, ["day", "from_page"], "inner").select(
        "day",
        "from_page",
        "to_page",
        "hop_count",
        "page_views",
        (F.col("hop_count") / F.col("page_views")).alias("conversion_rate"),
    )


def task_flow_pairs(tasks: DataFrame) -> DataFrame:
    """``task_id, from_page, to_page``: distinct consecutive pairs of each
    task's ``page_flow``."""
    flow = F.col("page_flow")
    n = F.size(flow) - 1
    pairs = F.arrays_zip(F.slice(flow, 1, n).alias("a"), F.slice(flow, 2, n).alias("b"))
    return (
        tasks.select("task_id", F.explode(pairs).alias("p"))
        .select("task_id", F.col("p.a").alias("from_page"), F.col("p.b").alias("to_page"))
        .distinct()
    )


def task_page_conversion(kept: DataFrame, tasks: DataFrame, by_session: bool = False) -> DataFrame:
    """Per task, the conversion rate of each consecutive pair of its flow.

    The pair list is at most one row per flow step and task, so it is
    broadcast; hops and views are pre-aggregated per task before joining.
    Actions stored ``by_session`` are not spread again.
    """
    pairs = task_flow_pairs(tasks)
    hops = page_hops(kept, keys=["task_id"], rows_per_task=None if by_session else ROWS_PER_TASK)
    counts = (
        hops.join(pairs, ["task_id", "from_page", "to_page"], "left_semi")
        .groupBy("task_id", "from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("hop_count"))
    )
    from_pages = pairs.select("task_id", F.col("from_page").alias("page_id")).distinct()
    views = (
        kept.join(from_pages, ["task_id", "page_id"], "left_semi")
        .groupBy("task_id", F.col("page_id").alias("from_page"))
        .agg(F.count(F.lit(1)).alias("page_views"))
    )
    return counts.join(views, ["task_id", "from_page"], "inner").select(
        "task_id",
        "from_page",
        "to_page",
        "hop_count",
        "page_views",
        (F.col("hop_count") / F.col("page_views")).alias("conversion_rate"),
    )


# Reference SQL (DuckDB) stating what the page-flow reports return, flow 1..7.

PAGE_HOPS_SQL = f"""
SELECT * FROM (
  SELECT page_id AS from_page,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_ts, page_id) AS to_page
  FROM ({VALID_ACTIONS_SQL}) a
) WHERE to_page IS NOT NULL
"""

PAGE_TRANSITION_COUNTS_SQL = f"""
SELECT from_page, to_page, count(*) AS hop_count FROM ({PAGE_HOPS_SQL}) h GROUP BY 1, 2
"""

FLOW_PAGE_VIEWS_SQL = f"""
SELECT page_id, count(*) AS page_views FROM ({VALID_ACTIONS_SQL}) a
WHERE page_id IN (1, 2, 3, 4, 5, 6) GROUP BY page_id
"""

FLOW_HOP_COUNTS_SQL = f"""
SELECT from_page, to_page, count(*) AS hop_count FROM ({PAGE_HOPS_SQL}) h
WHERE (from_page, to_page) IN ((1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7))
GROUP BY 1, 2
"""

PAGE_CONVERSION_SQL = f"""
SELECT h.from_page, h.to_page, h.hop_count, v.page_views, h.hop_count / v.page_views AS conversion_rate
FROM ({FLOW_HOP_COUNTS_SQL}) h JOIN ({FLOW_PAGE_VIEWS_SQL}) v ON v.page_id = h.from_page
"""

DAILY_PAGE_CONVERSION_SQL = f"""
WITH a AS ({VALID_ACTIONS_SQL}),
h AS (
  SELECT * FROM (
    SELECT CAST(action_ts AS DATE) AS day, page_id AS from_page,
           lead(page_id) OVER (PARTITION BY session_id ORDER BY action_ts, page_id) AS to_page
    FROM a
  ) WHERE to_page IS NOT NULL
),
c AS (
  SELECT day, from_page, to_page, count(*) AS hop_count FROM h
  WHERE (from_page, to_page) IN ((1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7))
  GROUP BY 1, 2, 3
),
v AS (
  SELECT CAST(action_ts AS DATE) AS day, page_id AS from_page, count(*) AS page_views FROM a
  WHERE page_id IN (1, 2, 3, 4, 5, 6) GROUP BY 1, 2
)
SELECT c.day, c.from_page, c.to_page, c.hop_count, v.page_views, c.hop_count / v.page_views AS conversion_rate
FROM c JOIN v ON v.day = c.day AND v.from_page = c.from_page
"""
