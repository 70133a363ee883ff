"""The batch entry point: every valid task's five reports in one run.

Task parameters are validated in Spark, the action log is filtered once for
all tasks, and that shared set is written as a table so that the five reports
read it instead of re-scanning and re-joining the log; a written table also
cuts the lineage, so a lost executor does not send the reports back to the raw
log. The table holds every action once, with the list of tasks that want it,
in buckets by session: the log is shuffled by session a single time, and no
report moves its actions again. Reports are appended to their tables stamped
with the task id.
"""

from __future__ import annotations

import uuid
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.actions import per_task, valid_actions, with_task_ids
from shoplens.plans import reports as RP
from shoplens.session import use_utc
from shoplens.sources import sinks
from shoplens.sources.tables import read_table
from shoplens.sources.tasks import valid_tasks

REPORT_TABLES = (
    "session_stat_info",
    "random_session_info",
    "category_top10",
    "top10",
    "page_conversion",
)


ROWS_PER_BUCKET = 100_000


def shared_action_set(spark: SparkSession, base_dir: str, path: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Write the filtered action set of all valid tasks to ``path`` as table
    ``name`` and return ``(tasks, kept)`` with ``kept``, one row per task and
    action, read back from it. More actions make more buckets, not larger ones."""
    use_utc(spark)
    tasks = valid_tasks(read_table(spark, base_dir, "task_params"))
    log = read_table(spark, base_dir, "user_visit_action")
    buckets = max(1, ceil(log.count() / ROWS_PER_BUCKET))
    shared = with_task_ids(valid_actions(log), read_table(spark, base_dir, "user_info"), tasks, buckets)
    sinks.replace_table(shared, path, name=name, buckets=(buckets, "session_id"))
    return tasks, per_task(spark.table(name))


def offline_reports(
    kept: DataFrame, tasks: DataFrame, task_params: DataFrame
) -> dict[str, DataFrame]:
    """The five reports by table name; ``kept`` comes from ``shared_action_set``."""
    return {
        "session_stat_info": RP.session_stat_report(kept, tasks, task_params),
        "random_session_info": RP.session_sample_report(kept),
        "category_top10": RP.category_top10_report(kept),
        "top10": RP.category_top10_session_report(kept, by_session=True),
        "page_conversion": RP.page_conversion_report(kept, tasks, by_session=True),
    }


def run_offline_tasks(spark: SparkSession, base_dir: str, out_dir: str, jdbc_url: str | None = None) -> DataFrame:
    """Write the five report tables under ``out_dir`` (and, given a JDBC
    URL, append them to the database as well). Returns
    ``report, row_count`` per table."""
    name = f"kept_actions_{uuid.uuid4().hex}"
    try:
        tasks, kept = shared_action_set(spark, base_dir, f"{out_dir}/kept_actions", name)
        reports = offline_reports(kept, tasks, read_table(spark, base_dir, "task_params"))
        rows = []
        for report, df in reports.items():
            path = f"{out_dir}/{report}"
            sinks.append_table(df, path)
            if jdbc_url:
                sinks.jdbc_append(spark.read.parquet(path), jdbc_url, report)
            rows.append((report, spark.read.parquet(path).count()))
    finally:
        # The files stay; only this run's name for them goes.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.createDataFrame(rows, "report string, row_count bigint")
