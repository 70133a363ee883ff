"""Ingest of the raw user action log into a typed, date-partitioned table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shoplens.functions.ids import absent_to_null, split_ids
from shoplens.functions.times import parse_action_time, parse_day
from shoplens.sources.sinks import replace_table

TYPED_ACTION_COLUMNS = [
    "date",
    "user_id",
    "session_id",
    "page_id",
    "action_time",
    "search_keyword",
    "click_category_id",
    "click_product_id",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
    "city_id",
]


def _typed_columns(raw: DataFrame) -> list:
    return [
        parse_day("date").alias("date"),
        F.col("user_id"),
        F.col("session_id"),
        F.col("page_id"),
        parse_action_time("action_time").alias("action_time"),
        F.col("search_keyword"),
        absent_to_null("click_category_id").alias("click_category_id"),
        absent_to_null("click_product_id").alias("click_product_id"),
        split_ids("order_category_ids").alias("order_category_ids"),
        split_ids("order_product_ids").alias("order_product_ids"),
        split_ids("pay_category_ids").alias("pay_category_ids"),
        split_ids("pay_product_ids").alias("pay_product_ids"),
        F.col("city_id"),
    ]


def _parses(raw: DataFrame):
    return parse_day("date").isNotNull() & parse_action_time("action_time").isNotNull()


def typed_actions(raw: DataFrame) -> DataFrame:
    """Rows whose day and time parse, bound to typed columns.

    ``-1`` click ids become null and id lists become ``array<bigint>``; text is
    kept as given. Repeated rows stay repeated.
    """
    return raw.where(_parses(raw)).select(*_typed_columns(raw))


def quarantined_actions(raw: DataFrame) -> DataFrame:
    """Rows whose day or time does not parse, unchanged."""
    return raw.where(~F.coalesce(_parses(raw), F.lit(False)))


@dataclass(frozen=True)
class LoadCounts:
    read: int
    kept: int
    quarantined: int


def load_user_actions(raw: DataFrame, folder: str, name: str = "user_actions") -> LoadCounts:
    """Replace the action table ``name``, partitioned by date, and ``name``_quarantine.

    The tables' files lie under ``folder``. Rows are gathered by date in tasks of
    even size before they are written, so that none has to sort a large part of
    the log by date and each date gets few files. Both writes are single scans of the
    input; counts are collected as observed metrics of those scans instead of
    extra count jobs, and recorded in the table ``name``_loads.
    """
    flag = F.coalesce(_parses(raw), F.lit(False))
    tagged = raw.withColumn("_ok", flag)
    kept_obs = Observation("kept")
    kept = tagged.where("_ok").select(*_typed_columns(raw)).observe(kept_obs, F.count(F.lit(1)).alias("n"))
    replace_table(kept.hint("rebalance", "date"), f"{folder}/{name}", ["date"], name)
    bad_obs = Observation("quarantined")
    bad = tagged.where(~F.col("_ok")).drop("_ok").observe(bad_obs, F.count(F.lit(1)).alias("n"))
    replace_table(bad, f"{folder}/{name}_quarantine", name=f"{name}_quarantine")
    n_kept = kept_obs.get["n"]
    n_bad = bad_obs.get["n"]
    counts = [(n_kept + n_bad, n_kept, n_bad)]
    schema = "rows_read bigint, rows_kept bigint, rows_quarantined bigint"
    replace_table(raw.sparkSession.createDataFrame(counts, schema), f"{folder}/{name}_loads", name=f"{name}_loads")
    return LoadCounts(*counts[0])


# Reference SQL (DuckDB): the typed rows of the action ingest.
def _ids_sql(column: str) -> str:
    return (
        f"list_filter(list_transform(string_split({column}, ','), lambda x: TRY_CAST(trim(x) AS BIGINT)), "
        f"lambda x: x IS NOT NULL) AS {column}"
    )


TYPED_ACTIONS_SQL = f"""
SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, user_id, session_id, page_id,
       try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_time, search_keyword,
       nullif(click_category_id, -1) AS click_category_id, nullif(click_product_id, -1) AS click_product_id,
       {_ids_sql('order_category_ids')}, {_ids_sql('order_product_ids')},
       {_ids_sql('pay_category_ids')}, {_ids_sql('pay_product_ids')}, city_id
FROM user_visit_action
WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
  AND regexp_full_match(action_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""
