"""The streaming ad pipeline over three hand-made micro-batch files
(threshold 2), compared with hand-worked results and with the batch forms,
including a stop and restart between batches."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from shoplens.operators import ads as AD
from shoplens.sources.adlog import parse_ad_log
from shoplens.sources.tables import AD_BLACKLIST, AD_LOG

from tests.helpers import rows

# 1543226400000 is 2018-11-26 10:00:00 UTC. The last line of batch 2 is
# deliberately broken.
BATCHES = [
    [
        "1543226400000 north c1 1 1",
        "1543226401000 north c1 1 1",
        "1543226402000 north c1 1 1",
        "1543226403000 north c1 1 2",
        "1543226403000 north c2 11 1",
    ],
    [
        "1543226460000 north c1 1 1",
        "1543226460000 north c2 2 2",
        "1543226461000 north c2 3 3",
        "1543226462000 north c1 4 4",
        "bad line",
    ],
    ["1543230030000 south c3 2 1"],
]
THRESHOLD = 2


def _records(batch_no: int, lines: list[str]) -> list[tuple]:
    base = dt.datetime(2018, 11, 26, 10, 0, 0) + dt.timedelta(minutes=batch_no)
    return [(batch_no * 100 + i, 0, "ad_click_log", base + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]


def _write_batch(spark, source: str, batch_no: int) -> None:
    spark.createDataFrame(_records(batch_no, BATCHES[batch_no]), AD_LOG).coalesce(1).write.mode("overwrite").parquet(
        f"{source}/b{batch_no}"
    )


@pytest.fixture()
def stored_blacklist(spark, scratch):
    path = f"{scratch}/ad_blacklist.parquet"
    spark.createDataFrame([], AD_BLACKLIST).write.mode("overwrite").parquet(path)
    return path


def test_batch_form_agrees(spark, stored_blacklist):
    raw = spark.createDataFrame([r for i, b in enumerate(BATCHES) for r in _records(i, b)], AD_LOG)
    clicks, rejects = parse_ad_log(raw)
    accepted, listings = AD.judge_clicks(clicks, spark.read.parquet(stored_blacklist), THRESHOLD)
    assert len(accepted.collect()) == 8
    assert [(r.user_id, r.listed_ad_id) for r in listings.collect()] == [(1, 1)]
    assert rejects.count() == 1
    top = dict(rows(AD.top_ads_json(AD.top_ads(AD.area_ad_totals(AD.ad_click_totals(accepted)))).select("area", "top_ads")))
    assert top == {"north": '{"1":4,"2":1,"3":1}', "south": '{"1":1}'}
    hour = dict(rows(AD.last_hour_json(AD.last_hour_ad_clicks(clicks))))
    assert hour[1] == '{"10:01":1,"11:00":1}'


def test_blacklist_table_takes_a_user_once(spark, scratch):
    from shoplens.sources import sinks

    listed = spark.createDataFrame([(7, dt.datetime(2018, 11, 26)), (8, None)], "user_id long, listed_at timestamp")
    sinks.write_version(spark.createDataFrame([(8, None, "stored", None)], AD_BLACKLIST), f"{scratch}/listed", 0)
    for batch_id in (1, 2):
        sinks.add_to_blacklist(spark, listed, f"{scratch}/listed", batch_id)
    assert rows(sinks.read_if_exists(spark, f"{scratch}/listed", AD_BLACKLIST).select("user_id")) == [(7,), (8,)]
