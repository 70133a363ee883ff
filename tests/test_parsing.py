"""Parsers and column functions on small made-up inputs, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplens.functions.ids import split_ids
from shoplens.functions.numbers import percent
from shoplens.functions.text import normalise_keyword_text
from shoplens.functions.times import parse_action_time
from shoplens.sources.adlog import encode_ad_log, parse_ad_log
from shoplens.sources.tables import AD_LOG, TASK_PARAMS
from shoplens.sources.tasks import validate_tasks


def test_split_ids_drops_junk_and_keeps_repeats(spark):
    df = spark.createDataFrame([("1,2,",), ("3, 3 ,x,4",), (None,), ("",)], "s string")
    got = [r.ids for r in df.select(split_ids("s").alias("ids")).collect()]
    assert got == [[1, 2], [3, 3, 4], None, []]


def test_percent_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 16), (2, 3), (0, 0)], "p long, t long")
    assert [r.x for r in df.select(percent("p", "t").alias("x")).collect()] == [6.3, 66.7, 0.0]


def test_action_time_must_have_exact_form(spark):
    df = spark.createDataFrame([("2026-04-07 23:07:17",), ("2026-04-07T23:07:17Z",), (None,), ("2026-02-30 00:00:00",)], "t string")
    got = [r.ts for r in df.select(parse_action_time("t").alias("ts")).collect()]
    assert got[0] == dt.datetime(2026, 4, 7, 23, 7, 17)
    assert got[1:] == [None, None, None]


def test_keyword_normalisation():
    assert normalise_keyword_text("  Air   FRYER ") == "air fryer"
    assert normalise_keyword_text("ｓｍａｒｔ ｗａｔｃｈ") == "smart watch"
    out = normalise_keyword_text("Café　Grinder")
    assert out == "café grinder" and normalise_keyword_text(out) == out


def test_ad_log_parsing_rules(spark):
    arrival = dt.datetime(2026, 4, 6)
    lines = [
        "1775434409587 east Pellham 637 246",
        "1775434409587 east Pellham 637 246",  # redelivered copy of the same record
        "1775458502701  east Weyburne 771 13",
        "1775448241435 east Port Ellery 427 47",
        "1775560236476 south Quillan 75 51 promo",
        "x1775568467877 northeast Kessring 606 22",
        "1775507317194 south Marisol",
        "",
    ]
    records = [(i if i != 1 else 0, 0, "t", arrival, v) for i, v in enumerate(lines)]
    clicks, rejects = parse_ad_log(spark.createDataFrame(records, AD_LOG))
    got = {r.kafka_offset: r for r in clicks.collect()}
    assert sorted(got) == [0, 4]
    assert got[4].city == "Quillan" and got[4].ad_id == 51
    assert got[0].day == dt.date(2026, 4, 6)
    assert sorted(r.kafka_offset for r in rejects.collect()) == [2, 3, 5, 6, 7]


def test_encode_round_trips(spark):
    arrival = dt.datetime(2026, 4, 6)
    raw = spark.createDataFrame([(1, 2, "t", arrival, "1775560236476 south Quillan 75 51 promo")], AD_LOG)
    clicks, _ = parse_ad_log(raw)
    lines = encode_ad_log(clicks)
    assert lines.collect()[0].value == "1775560236476 south Quillan 75 51"
    again, _ = parse_ad_log(lines.select(F.lit(1).cast("bigint").alias("kafka_offset"), F.lit(2).alias("kafka_partition"),
                                         F.lit("t").alias("topic"), F.lit(arrival).alias("arrival_time"), "value"))
    assert [tuple(r)[2:] for r in again.collect()] == [tuple(r)[2:] for r in clicks.collect()]


def test_task_validation(spark):
    at = dt.datetime(2026, 4, 21)
    params = [
        ("a", '{"startDate": "2026-04-07", "endDate": "2026-04-19", "startAge": "15", "endAge": "55", "targetPageFlow": "1,2,3"}'),
        ("b", '{"startDate": "2026-04-10", "endDate": "", "startAge": 20, "endAge": null, "targetPageFlow": " 5, 6 ,7 "}'),
        ("c", "{startDate: 2026-04-07, targetPageFlow: 1,2"),
        ("d", '{"startAge": 18, "targetPageFlow": "3"}'),
        ("e", '{"startDate": "2026-04-06"}'),
        ("f", '{"startAge": 60, "endAge": 20, "targetPageFlow": "1,2", "note": "x"}'),
        ("g", "{'startAge': 1, 'targetPageFlow': '1,2'}"),
        ("h", '{"startAge": "twenty", "targetPageFlow": "1,2"}'),
    ]
    df = spark.createDataFrame([(t, at, p) for t, p in params], TASK_PARAMS)
    got = {r.task_id: r for r in validate_tasks(df).collect()}
    assert {t for t, r in got.items() if r.is_valid} == {"a", "b", "f"}
    assert got["a"].start_date == dt.date(2026, 4, 7) and got["a"].end_age == 55
    assert got["b"].end_date is None and got["b"].start_age == 20 and got["b"].page_flow == [5, 6, 7]
    assert got["f"].start_age == 60 and got["f"].end_age == 20
    assert got["c"].page_flow is None and got["c"].start_date is None


def test_labels_preview_and_keys(spark):
    from shoplens.functions.jsonfmt import composite_key
    from shoplens.operators.labels import count_by_label, preview

    df = spark.createDataFrame([("a", 3), ("b", 1), ("a", 2)], "k string, v long")
    assert sorted(map(tuple, count_by_label(df, "k").collect())) == [("a", 2), ("b", 1)]
    assert [r.v for r in preview(df, 2, ["v"]).collect()] == [1, 2]
    assert df.select(composite_key("k", "v").alias("x")).first().x == "a:3"


def test_json_object_stands_alone(spark):
    from shoplens.functions.jsonfmt import is_json_object

    # Made-up documents, some deliberately broken.
    good = ['{"a": 1}', " {'a': {'b': []}}\n", "{}"]
    bad = ['{"a": 1} junk', '{"a": 1}, {"b": 2}', '{"a": ', "[1]", "", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in df.select(is_json_object(F.col("t"))).collect()] == [True] * 3 + [False] * 6
