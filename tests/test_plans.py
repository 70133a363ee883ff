"""Plan shape: batch reports stay in the JVM, rankings cut groups before the
shuffle, scans read only the columns a report needs, and results do not
depend on how the data is partitioned."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from shoplens import session
from shoplens.operators.actions import ACTION_COLUMNS, valid_actions
from shoplens.plans import batch as B
from shoplens.plans import reports
from shoplens.plans.offline import offline_reports, shared_action_set
from shoplens.sources.tables import read_table
from shoplens.sources.tasks import valid_tasks

from tests.helpers import rows

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

JVM_ONLY = [
    B.session_stats,
    B.session_details,
    B.top_categories,
    B.top_sessions_per_category,
    B.page_conversion,
    B.drop_blacklisted,
    B.top_ads_json,
    B.sliding_ad_clicks,
    B.city_click_shares,
    B.action_quality_report,
    B.product_extend_flatten,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_batch_plans_run_no_python(spark, small, job):
    plan = _plan(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_keyword_normaliser_sees_distinct_keywords_only(spark, small):
    plan = _plan(B.search_keyword_counts(spark, small))
    assert "ArrowEvalPython" in plan
    python_at = plan.index("ArrowEvalPython")
    assert "HashAggregate" in plan[python_at:]


@pytest.mark.parametrize("job", [B.drop_blacklisted, B.sample_sessions, B.top_sessions_per_category])
def test_rankings_limit_groups_before_the_shuffle(spark, small, job):
    plan = _plan(job(spark, small))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, small):
    df = B.session_stats(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "session_id" in scan and "action_time" in scan
    assert "search_keyword" not in scan and "city_id" not in scan


@pytest.mark.parametrize(
    "job", [B.page_transition_counts, B.drop_blacklisted, B.category_top10_report, B.sliding_ad_clicks]
)
def test_results_do_not_depend_on_partitioning(spark, odd, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(job(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = rows(job(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


def test_task_filter_compares_no_action_with_every_task(spark, small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = _plan(B.filter_actions(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_task_filter_equals_a_walk(spark, odd):
    log = valid_actions(read_table(spark, odd, "user_visit_action")).select(*ACTION_COLUMNS).collect()
    ages = defaultdict(list)
    for u in read_table(spark, odd, "user_info").collect():
        ages[u.user_id].append(u.age)
    tasks = valid_tasks(read_table(spark, odd, "task_params")).collect()
    expected = Counter()
    for r in log:
        try:
            day = dt.date.fromisoformat(r.date) if re.fullmatch(r"\d{4}-\d\d-\d\d", r.date or "") else None
        except ValueError:
            day = None
        for t in tasks:
            dates = [(t.start_date, 1), (t.end_date, -1)]
            if all(bound is None or day is not None and (day - bound).days * way > 0 for bound, way in dates):
                for age in ages[r.user_id]:
                    bounds = [(t.start_age, 1), (t.end_age, -1)]
                    if all(b is None or age is not None and (age - b) * way > 0 for b, way in bounds):
                        expected[(t.task_id, *r)] += 1
    assert Counter(map(tuple, B.filter_actions(spark, odd).collect())) == expected


def test_offline_reports_shuffle_no_actions_by_session(spark, small, scratch):
    tasks, kept = shared_action_set(spark, small, f"{scratch}/kept", "kept_of_plan_test")
    assert rows(kept.select("task_id", *ACTION_COLUMNS)) == rows(B.filter_actions(spark, small))
    for report in offline_reports(kept, tasks, read_table(spark, small, "task_params")).values():
        dealt_by = re.findall(r"Exchange hashpartitioning\((.*?)\)", _plan(report))
        assert dealt_by and not any("session_id" in columns for columns in dealt_by)
    spark.sql("DROP TABLE kept_of_plan_test")


def test_drawn_sessions_are_broadcast(spark, small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = _plan(reports.session_sample_report(B.filter_actions(spark, small).transform(valid_actions)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.search(r"BroadcastHashJoin \[task_id#\d+, session_id#\d+\].*LeftSemi", plan)


def test_session_clicks_are_counted_in_tasks_of_bounded_size(spark, small, monkeypatch):
    want = rows(B.category_top10_session_report(spark, small))
    dealt = []

    def spread(df, rows_per_task, *columns):
        dealt.append(session.spread(df, 500, *columns))
        return dealt[-1]

    monkeypatch.setattr(reports, "spread", spread)
    assert rows(B.category_top10_session_report(spark, small)) == want
    assert dealt[0].rdd.getNumPartitions() == -(-dealt[0].count() // 500) > 2
