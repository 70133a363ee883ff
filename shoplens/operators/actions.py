"""Actions: valid log rows, their kind, and the per-task action filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.ids import has_ids, split_ids
from shoplens.functions.times import parse_action_time, parse_day
from shoplens.operators.labels import count_by_label
from shoplens.sources.tables import USER_VISIT_ACTION

ACTION_COLUMNS = [f.name for f in USER_VISIT_ACTION.fields]

def valid_actions(raw: DataFrame) -> DataFrame:
    """Rows whose ``action_time`` is exactly ``yyyy-MM-dd HH:mm:ss``, with the
    parsed time as ``action_ts``. Repeated rows count again."""
    return raw.withColumn("action_ts", parse_action_time("action_time")).where(
        F.col("action_ts").isNotNull()
    )


def is_click():
    return F.col("click_category_id").isNotNull() & (F.col("click_category_id") != -1)


def with_kind(actions: DataFrame, search_kind: bool = False) -> DataFrame:
    """Add ``kind`` and ``category_ids``, first match winning: click, order, pay.

    With ``search_kind`` the remaining actions are ``search`` when they carry
    a keyword and ``none`` otherwise; without it they get a null kind.
    """
    order_ids = split_ids("order_category_ids")
    pay_ids = split_ids("pay_category_ids")
    kind = (
        F.when(is_click(), F.lit("click"))
        .when(has_ids(order_ids), F.lit("order"))
        .when(has_ids(pay_ids), F.lit("pay"))
    )
    if search_kind:
        kind = kind.when(F.col("search_keyword").isNotNull(), F.lit("search")).otherwise(F.lit("none"))
    categories = (
        F.when(is_click(), F.array(F.col("click_category_id")))
        .when(has_ids(order_ids), order_ids)
        .when(has_ids(pay_ids), pay_ids)
    )
    return actions.withColumns({"kind": kind, "category_ids": categories})


def classify_actions(actions: DataFrame) -> DataFrame:
    """Classified actions only (click, order or pay), other rows dropped."""
    return with_kind(actions).where(F.col("kind").isNotNull())


def action_kind_counts(actions: DataFrame) -> DataFrame:
    """``kind, action_count`` over click, order, pay, search and none."""
    return count_by_label(with_kind(actions, search_kind=True), "kind", "action_count")


def with_task_ids(
    actions: DataFrame, users: DataFrame, tasks: DataFrame, session_parts: int | None = None
) -> DataFrame:
    """Every action that some valid task wants, once, with these tasks as ``task_ids``.

    ``actions`` are valid actions, ``tasks`` the output of ``valid_tasks``. The
    tasks of each day of the log are listed first, so the log meets them by
    equal day. The user join is an inner equi-join, so actions of unknown users
    go and a user listed twice doubles its actions. A task without date bounds
    also keeps actions whose ``date`` doesn't parse.

    With ``session_parts`` the rows are dealt over so many partitions by
    session, before the lists of tasks make them wide.
    """
    day = parse_day("date")
    span = actions.select(F.struct(F.min(day).alias("first"), F.max(day).alias("last"))).scalar()
    first = F.greatest(F.date_add("start_date", 1), F.col("span.first"))
    last = F.least(F.date_sub("end_date", 1), F.col("span.last"))
    unbounded = F.col("start_date").isNull() & F.col("end_date").isNull()
    no_days = F.array().cast("array<date>")
    days = F.concat(
        F.when(first <= last, F.sequence(first, last)).otherwise(no_days),
        F.when(unbounded, F.array(F.lit(None).cast("date"))).otherwise(no_days),
    )
    wanted = tasks.withColumn("span", span).select(
        F.explode(days).alias("_day"), F.struct("task_id", "start_age", "end_age").alias("_task")
    )
    wanted = wanted.groupBy("_day").agg(F.collect_list("_task").alias("_tasks"))

    on_day = F.col("_date").eqNullSafe(F.col("_day"))
    dated = actions.withColumn("_date", day).join(wanted.select("_day"), on_day, "left_semi")
    aged = dated.join(users.select("user_id", "age"), "user_id", "inner")
    if session_parts:
        aged = aged.repartition(session_parts, "session_id")

    def takes(task):
        age = F.col("age")
        return (task["start_age"].isNull() | (age > task["start_age"])) & (task["end_age"].isNull() | (age < task["end_age"]))

    task_ids = F.transform(F.filter("_tasks", takes), lambda task: task["task_id"])
    matched = aged.join(wanted, on_day, "inner").withColumn("task_ids", task_ids)
    extra = [c for c in actions.columns if c not in ACTION_COLUMNS]
    return matched.where(F.size("task_ids") > 0).select("task_ids", *ACTION_COLUMNS, *extra)


def per_task(actions: DataFrame) -> DataFrame:
    """One row per action and task of its ``task_ids``, with ``task_id`` in their place."""
    return actions.select(F.explode("task_ids").alias("task_id"), *[c for c in actions.columns if c != "task_ids"])


def filter_actions(actions: DataFrame, users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per valid task, the actions inside its exclusive date range by users in
    its exclusive age range; ``task_id`` is prepended. See ``with_task_ids``."""
    return per_task(with_task_ids(actions, users, tasks))


# Reference SQL (DuckDB) stating what the action reports return.
ACTION_TIME_CHECK_SQL = (
    "regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL"
)

VALID_ACTIONS_SQL = f"""
SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_ts
FROM user_visit_action
WHERE {ACTION_TIME_CHECK_SQL}
"""

ACTIONS_WITH_KIND_SQL = f"""
WITH a AS ({VALID_ACTIONS_SQL}),
l AS (
  SELECT *,
    list_filter(list_transform(string_split(order_category_ids, ','), lambda x: TRY_CAST(trim(x) AS BIGINT)),
                lambda x: x IS NOT NULL) AS o_ids,
    list_filter(list_transform(string_split(pay_category_ids, ','), lambda x: TRY_CAST(trim(x) AS BIGINT)),
                lambda x: x IS NOT NULL) AS p_ids,
    click_category_id IS NOT NULL AND click_category_id <> -1 AS is_click
  FROM a
)
SELECT *,
  CASE WHEN is_click THEN 'click' WHEN len(o_ids) > 0 THEN 'order' WHEN len(p_ids) > 0 THEN 'pay' END AS kind,
  CASE WHEN is_click THEN [click_category_id] WHEN len(o_ids) > 0 THEN o_ids WHEN len(p_ids) > 0 THEN p_ids END
    AS category_ids
FROM l
"""

CLASSIFIED_ACTIONS_SQL = f"""
SELECT session_id, user_id, page_id, action_ts AS action_time, kind, category_ids
FROM ({ACTIONS_WITH_KIND_SQL}) k
WHERE kind IS NOT NULL
"""

ACTION_KIND_COUNTS_SQL = f"""
SELECT coalesce(kind, CASE WHEN search_keyword IS NOT NULL THEN 'search' ELSE 'none' END) AS kind,
       count(*) AS action_count
FROM ({ACTIONS_WITH_KIND_SQL}) k
GROUP BY 1
"""
