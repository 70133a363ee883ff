"""Tables that are replaced from run to run, and product documents of odd shapes."""

from __future__ import annotations

import json

from shoplens.operators.quality import repeated_rows
from shoplens.plans import batch
from shoplens.sources.tables import USER_VISIT_ACTION
from tests.helpers import write_tables


def log_row(user, time="2026-04-06 10:00:00"):
    return ("2026-04-06", user, f"s{user}", 1, time, None, -1, -1, None, None, None, None, 1)


def test_a_second_load_replaces_the_first(spark, scratch):
    first = write_tables(spark, f"{scratch}/1", user_visit_action=[log_row(1), log_row(2), log_row(3, "soon")])
    second = write_tables(spark, f"{scratch}/2", user_visit_action=[log_row(4), log_row(5, None), log_row(6, "?")])
    assert batch.load_user_actions(spark, first).count() == 2
    assert [r.user_id for r in batch.load_user_actions(spark, second).collect()] == [4]
    assert [r.user_id for r in spark.table("user_actions").collect()] == [4]
    assert sorted(r.user_id for r in spark.table("user_actions_quarantine").collect()) == [5, 6]
    assert tuple(spark.table("user_actions_loads").first()) == (3, 1, 2)


def test_each_date_is_gathered_before_it_is_written(spark, scratch):
    folder = write_tables(spark, scratch, user_visit_action=[])
    days = [(f"2026-04-0{1 + i % 5}", *log_row(i)[1:]) for i in range(400)]
    spark.createDataFrame(days, USER_VISIT_ACTION).repartition(8).write.mode("overwrite").parquet(f"{folder}/user_visit_action.parquet")
    loaded = batch.load_user_actions(spark, folder)
    assert loaded.count() == 400 and len(loaded.inputFiles()) == 5


def test_only_rows_that_may_repeat_are_grouped_whole(spark, scratch):
    log = [log_row(1)] * 3 + [log_row(2, None)] * 2 + [log_row(3), log_row(4, "2026-04-05 10:00:00")]
    repeated = repeated_rows(spark.createDataFrame(log, USER_VISIT_ACTION))
    assert sorted((r.user_id, r.repeats) for r in repeated.collect()) == [(1, 2), (2, 1)]
    folder = write_tables(spark, scratch, user_visit_action=log, user_info=[(1, "a", "a", 30, "p", "f")], city_info=[(1, "c", "east")])
    report = batch.action_quality_report(spark, folder)
    assert tuple(report.first()) == ("2026-04-06", 7, 2, 3, 1, 4, 0)
    plan = report._jdf.queryExecution().optimizedPlan().toString().splitlines()
    whole = [i for i, line in enumerate(plan) if "Aggregate [" in line and "search_keyword" in line]
    assert whole and all("Join LeftSemi" in "".join(plan[i + 1:i + 3]) for i in whole)


def nested(depth: int) -> str:
    return '{"name":' * depth + "1" + "}" * depth


def members(value, path=""):
    """Path and value of everything below a parsed document."""
    items = value.items() if isinstance(value, dict) else enumerate(value) if isinstance(value, list) else ()
    for key, inner in items:
        at = f"{path}[{key}]" if isinstance(value, list) else f"{path}.{key}" if path else key
        yield at, key, inner
        yield from members(inner, at)


def as_text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value, separators=(",", ":"), sort_keys=True)


def test_deep_quoted_and_repeated_members(spark, scratch):
    documents = {
        1: nested(120),
        2: '{"brand":"a","name":"x","brand":"b"}',
        3: "{'brand': 'c', 'seller': {'name': 'Z', 'tags': [{'name': null}, {'name': [1, 2]}]}}",
        4: '{"name": {"name": {}}, "list": []}',
        5: '{"brand": "cut',
        6: None,
    }
    folder = write_tables(spark, scratch, product_info=[(i, f"p{i}", d) for i, d in documents.items()])
    parsed = {i: json.loads(d.replace("'", '"')) for i, d in documents.items() if i < 5}
    every = [(i, *m) for i, d in parsed.items() for m in members(d)]

    found = {tuple(r) for r in batch.product_extend_find_key(spark, folder).collect()}
    assert found == {(i, path, as_text(v)) for i, path, key, v in every if key == "name"}
    leaves = {tuple(r) for r in batch.product_extend_flatten(spark, folder).collect()}
    assert leaves == {(i, path, as_text(v)) for i, path, _, v in every if not (isinstance(v, (dict, list)) and v)}
    brands = {r.product_id: (r.parsed, r.brand) for r in batch.product_extend_parse(spark, folder).collect()}
    assert brands == {1: (True, None), 2: (True, "b"), 3: (True, "c"), 4: (True, None), 5: (False, None), 6: (False, None)}


def test_product_rows_as_documents(spark, scratch):
    products = [(1, "lamp \"x\"", '{"a": 1}'), (2, None, None)]
    folder = write_tables(spark, scratch, product_info=products)
    got = {r.product_id: json.loads(r.doc) for r in batch.product_info_json(spark, folder).collect()}
    assert got == {i: {"product_id": i, "product_name": n, "extend_info": e} for i, n, e in products}
