"""Hand-built action log with one boundary case per row, run through the
per-task batch reports. Expected values are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.operators import actions as A
from shoplens.operators import categories as C
from shoplens.operators import pageflow as P
from shoplens.operators import sessions as SE
from shoplens.plans import batch as B
from shoplens.plans import reports as RP
from shoplens.plans.offline import run_offline_tasks
from shoplens.sources.tables import read_table
from shoplens.sources.tasks import valid_tasks

from tests.helpers import rows, write_tables

TASK = "00000000-0000-0000-0000-000000000001"
PARAM = (
    '{"startDate": "2018-11-25", "endDate": "2018-11-27", "startAge": 20, '
    '"endAge": "50", "targetPageFlow": "1,2,3,4"}'
)


def act(day, user, session, page, time, click=-1, orders=None, pays=None, keyword=None, product=-1, city=1):
    return (day, user, session, page, f"{day} {time}" if time else None, keyword, click, product, orders,
            orders, pays, pays, city)


# (action id in comments) user 9 does not exist; user 3 is exactly startAge.
ACTIONS = [
    act("2018-11-26", 1, "s1", 1, "10:00:00", keyword="lamp"),          # 1 no category
    act("2018-11-26", 1, "s1", 2, "10:00:02", click=1, product=11),     # 2
    act("2018-11-26", 1, "s1", 3, "10:00:04", click=1, product=12),     # 3
    act("2018-11-26", 1, "s1", 4, "10:00:06", orders="1,2"),            # 4 last hop of the flow
    act("2018-11-26", 1, "s1", 1, "10:00:10", pays="2"),                # 5 exactly 10 s and 5 steps
    act("2018-11-26", 2, "s_2", 1, "10:59:55", click=2, product=21),    # 6 underscore in the id
    act("2018-11-26", 2, "s_2", 2, "10:59:55", click=2, product=22),    # 7 same second
    act("2018-11-26", 2, "s_2", 2, "10:59:58", click=3, orders="9"),    # 8 click outranks order
    act("2018-11-26", 2, "s_2", 3, "11:00:00", click=1, product=13),    # 9 crosses the hour
    act("2018-11-26", 2, "s_2", 5, "11:00:03", orders="2,3,"),          # 10 off-flow page, trailing comma
    act("2018-11-26", 2, "s_2", 4, "11:00:06", pays=" 4"),              # 11 11 s and 6 steps
    act("2018-11-26", 1, "s3", 1, "23:59:59", click=2, product=23),     # 12
    act("2018-11-27", 1, "s3", 2, "00:00:20", click=3, product=31),     # 13 on endDate: dropped
    act("2018-11-26", 3, "s4", 1, "12:00:00", click=5, product=51),     # 14 age equals startAge
    act("2018-11-26", 9, "s5", 1, "12:00:00", click=5, product=52),     # 15 unknown user
]

USERS = [
    (1, "u1", "Ann", 25, "teacher", "female"),
    (2, "u2", "Bo", 35, "doctor", "male"),
    (3, "u3", "Cy", 20, "lawyer", "male"),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    created = dt.datetime(2018, 11, 28)
    return write_tables(
        spark,
        folder,
        user_visit_action=ACTIONS,
        user_info=USERS,
        task_params=[(TASK, created, PARAM), ("bad", created, "{startDate: 2018-11-25")],
    )


@pytest.fixture(scope="module")
def kept(spark, shop):
    tasks = valid_tasks(read_table(spark, shop, "task_params"))
    actions = A.valid_actions(read_table(spark, shop, "user_visit_action"))
    return tasks, A.filter_actions(actions, read_table(spark, shop, "user_info"), tasks)


def test_filter_keeps_bounded_actions_only(kept):
    _, k = kept
    got = rows(k.select("session_id", "action_time"))
    assert len(got) == 12
    assert ("s3", "2018-11-27 00:00:20") not in got
    assert {r[0] for r in got} == {"s1", "s_2", "s3"}


def test_session_metrics_and_shares(kept):
    _, k = kept
    metrics = SE.session_metrics(k, ["task_id"])
    assert rows(metrics.select("session_id", "step_length", "visit_length_ms")) == [
        ("s1", 5, 10000),
        ("s3", 1, 0),
        ("s_2", 6, 11000),
    ]
    stats = SE.session_stats(metrics, ["task_id"]).collect()[0]
    assert stats.session_count == 3
    assert (stats.visit_le_10s_pct, stats.visit_gt_10s_pct) == (66.7, 33.3)
    assert (stats.step_le_5_pct, stats.step_gt_5_pct) == (66.7, 33.3)


def test_session_stat_report_has_every_valid_task(spark, kept, shop):
    tasks, k = kept
    report = RP.session_stat_report(k, tasks, read_table(spark, shop, "task_params"))
    got = report.collect()
    assert [r.task_id for r in got] == [TASK]
    assert got[0].task_param == PARAM


def test_top_categories_order(kept):
    _, k = kept
    top = RP.category_top10_report(k)
    assert [(r.category_id, r.click_count, r.order_count, r.pay_count) for r in top.orderBy("click_count", "order_count", "pay_count", ascending=False).collect()] == [
        (2, 3, 2, 1),
        (1, 3, 1, 0),
        (3, 1, 1, 0),
        (4, 0, 0, 1),
    ]


def test_top_sessions_per_category(kept):
    _, k = kept
    got = rows(RP.category_top10_session_report(k).select("category_id", "session_id", "click_count"))
    assert got == [(1, "s1", 2), (1, "s_2", 1), (2, "s3", 1), (2, "s_2", 2), (3, "s_2", 1)]


def test_page_conversion_reports_every_hop(kept):
    tasks, k = kept
    got = rows(RP.page_conversion_report(k, tasks).select("from_page", "to_page", "hop_count", "page_views"))
    assert got == [(1, 2, 2, 4), (2, 3, 2, 3), (3, 4, 1, 2)]


def test_sample_returns_each_session_once(kept):
    _, k = kept
    got = RP.session_sample_report(k).collect()
    assert sorted(r.session_id for r in got) == ["s1", "s3", "s_2"]
    s2 = [r for r in got if r.session_id == "s_2"][0]
    assert s2.click_product_ids == "21,22,13"
    s1 = [r for r in got if r.session_id == "s1"][0]
    assert (s1.search_keywords, s1.order_product_ids, s1.pay_product_ids) == ("lamp", "1,2", "2")


def test_hops_form_before_the_flow_filter(spark, shop):
    actions = A.valid_actions(read_table(spark, shop, "user_visit_action"))
    hops = rows(P.page_hops(actions).where("session_id = 's_2'").select("from_page", "to_page"))
    assert hops == [(1, 2), (2, 2), (2, 3), (3, 5), (5, 4)]


def test_classification_precedence(spark, shop):
    classified = A.classify_actions(A.valid_actions(read_table(spark, shop, "user_visit_action")))
    kinds = rows(classified.groupBy("kind").count())
    assert kinds == [("click", 10), ("order", 2), ("pay", 2)]
    counts = {r.category_id: r for r in C.category_counts(classified).collect()}
    assert counts[2].order_count == 2
    assert 9 not in counts


def test_offline_run_writes_five_tables(spark, shop, scratch):
    summary = {r.report: r.row_count for r in run_offline_tasks(spark, shop, scratch).collect()}
    assert summary == {
        "session_stat_info": 1,
        "random_session_info": 3,
        "category_top10": 4,
        "top10": 5,
        "page_conversion": 3,
    }


def test_offline_run_stores_each_action_once_for_all_tasks(spark, tmp_path):
    created = dt.datetime(2018, 11, 28)
    params = [(f"task-{i}", created, '{"targetPageFlow": "1,2"}') for i in range(3)]
    shop = write_tables(spark, str(tmp_path / "shop"), user_visit_action=ACTIONS, user_info=USERS, task_params=params)
    out = str(tmp_path / "out")
    for runs in (1, 2):  # a second run replaces the stored actions and adds to the reports
        summary = {r.report: r.row_count for r in run_offline_tasks(spark, shop, out).collect()}
        assert summary["session_stat_info"] == summary["page_conversion"] == 3 * runs
        stored = spark.read.parquet(f"{out}/kept_actions")
        assert stored.count() == len(ACTIONS) - 1  # all but the unknown user's
        assert {tuple(sorted(r.task_ids)) for r in stored.collect()} == {("task-0", "task-1", "task-2")}
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("kept_actions")]


def test_registered_job_matches_operator(spark, shop):
    assert rows(B.page_conversion_report(spark, shop).select("from_page", "to_page", "hop_count")) == [
        (1, 2, 2),
        (2, 3, 2),
        (3, 4, 1),
    ]
