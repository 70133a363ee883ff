"""Reports on what leads to sales and who comes back, against walks over all rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from shoplens.functions.text import normalise_keyword_text
from shoplens.operators import baskets, journeys, recommendations
from shoplens.operators.actions import classify_actions, valid_actions
from shoplens.operators.asof import latest_before
from shoplens.plans import batch
from shoplens.sources.tables import USER_VISIT_ACTION, read_table
from tests.helpers import rows, write_tables

START = dt.datetime(2026, 4, 6, 22)


def action(user, second, session="s", keyword=None, click=None, order=None, pay=None):
    """A made-up log row; ``click``, ``order`` and ``pay`` are a category and product id or list."""
    time = START + dt.timedelta(seconds=second)
    return (str(time.date()), user, session, 1, str(time), keyword, click or -1, click or -1, order, order, pay, pay, 1)


def test_latest_mark_equals_a_walk(spark):
    rng = random.Random(3)
    marks = [(rng.choice([1, 1, 1, 2, 3, None]), START + dt.timedelta(seconds=rng.randrange(0, 20_000, 50)), rng.randrange(9)) for _ in range(400)]
    events = [(rng.choice([1, 1, 2, 3, 4, None]), START + dt.timedelta(seconds=rng.randrange(0, 40_000, 50)), i) for i in range(600)]
    m = spark.createDataFrame(marks, "k long, t timestamp, x long").selectExpr("k", "struct(t, x) AS mark")
    e = spark.createDataFrame(events, "k long, at timestamp, id long")
    got = {r.id: r.mark and tuple(r.mark) for r in latest_before(e, m, ["k"]).collect()}
    for k, at, i in events:
        assert got[i] == max(((t, x) for key, t, x in marks if k is not None and key == k and t <= at), default=None)
    assert len(got) == len(events)


def test_a_heavy_user_is_spread_by_hour(spark):
    e = spark.createDataFrame([(1, START, 1)], "k long, at timestamp, id long")
    m = e.selectExpr("k", "struct(at AS t) AS mark")
    plan = latest_before(e, m, ["k"])._jdf.queryExecution().optimizedPlan().toString()
    partitions = [re.findall(r"windowspecdefinition\((.*?) (?:ASC|DESC)", line)[0] for line in plan.splitlines() if "Window [" in line]
    # Partition and first order column: the window over a whole key reads one row an hour.
    assert sorted(re.sub(r"#\d+L?", "", p) for p in partitions) == ["k, _hour", "k, _hour, _at"]


def click_through(log: list[tuple]) -> dict[str, tuple[int, int]]:
    searches = [(r[2], r[4], r[5], i) for i, r in enumerate(log) if r[5] is not None]
    led = set()
    for r in log:
        if r[6] is not None and r[6] != -1:
            before = [s for s in searches if s[0] == r[2] and s[1] <= r[4]]
            latest = max((s[1] for s in before), default=None)
            led |= {s[3] for s in before if s[1] == latest}
    out = defaultdict(lambda: [0, 0])
    for *_, keyword, i in searches:
        if name := normalise_keyword_text(keyword):
            out[name][0] += 1
            out[name][1] += i in led
    return {k: tuple(v) for k, v in out.items()}


def test_search_click_through_equals_a_walk(spark, scratch, small):
    rng = random.Random(8)
    log = [
        action(1, rng.randrange(0, 9000, 60), session=f"s{rng.randrange(4)}", keyword=rng.choice(["Red Shoe", " red  shoe", "ＲＥＤ shoe", "hat", "  "]))
        if rng.random() < 0.5 else action(1, rng.randrange(0, 9000, 60), session=f"s{rng.randrange(5)}", click=3)
        for _ in range(300)
    ]
    log += log[:20]
    made = batch.search_click_through(spark, write_tables(spark, scratch, user_visit_action=log))
    assert {r.keyword: (r.search_count, r.clicked_count) for r in made.collect()} == click_through(log)

    stored = read_table(spark, small, "user_visit_action")
    kept = [tuple(r) for r in valid_actions(stored).select(*USER_VISIT_ACTION.fieldNames()).collect()]
    got = batch.search_click_through(spark, small).collect()
    assert {r.keyword: (r.search_count, r.clicked_count) for r in got} == click_through(kept)
    counts = {(r.keyword, r.search_count) for r in batch.search_keyword_counts(spark, small).collect()}
    assert {(r.keyword, r.search_count) for r in got} == counts


def test_funnel_steps_count_in_order(spark):
    log = [
        action(1, 10, click=5), action(1, 10, "other", order="5,6"), action(1, 9, pay="5"), action(1, 99_999, pay="5"),
        action(2, 50, click=5), action(2, 40, order="5"), action(2, 60, pay="5"),
        action(3, 5, order="6"), action(3, 6, pay="6"), action(4, 1, click=7),
    ]

    def funnel(log):
        actions = valid_actions(spark.createDataFrame(log, USER_VISIT_ACTION))
        return rows(journeys.category_purchase_funnel(classify_actions(actions)))

    assert funnel(log) == [(5, 2, 1, 1, 0.5), (7, 1, 0, 0, 0.0)]
    assert funnel(log * 3) == funnel(log)


def test_pairs_of_very_large_orders(spark):
    rng = random.Random(2)
    orders = [sorted(rng.sample(range(4000), k)) for k in (3000, 129, 128, 65, 64, 2, 1)] + [[1, 2]] * 5
    log = [action(1, i, order=",".join(map(str, [*o, o[0]]))) for i, o in enumerate(orders)]
    got = baskets.pair_counts(baskets.order_sets(valid_actions(spark.createDataFrame(log, USER_VISIT_ACTION))))
    expected = Counter(pair for o in orders for pair in combinations(o, 2))
    found = got.toPandas()
    assert dict(zip(zip(found["a"], found["b"]), found["pair_count"])) == expected


def test_retention_laws(spark, small):
    actions = valid_actions(read_table(spark, small, "user_visit_action"))
    got = journeys.user_retention(actions).collect()
    first = [r for r in got if r.day_number == 0]
    assert {r.first_day for r in first} == {r.first_day for r in got} and all(r.retention_rate == 1 for r in first)
    assert sum(r.cohort_size for r in first) == actions.select("user_id").distinct().count()
    assert {tuple(r) for r in journeys.user_retention(actions.unionByName(actions)).collect()} == {tuple(r) for r in got}


def test_recommendations_beat_the_most_popular_products(spark):
    """Made-up users each like one of eight groups of products, besides some that all like."""
    rng, log, later = random.Random(6), [], {}
    for user in range(600):
        taste = [*range(100 + user % 8 * 20, 120 + user % 8 * 20), *range(12)]
        picks = rng.choices(taste, weights=[4] * 20 + [2] * 12, k=50)
        log += [action(user, i * 600, f"{user}-{i // 5}", click=p + 1) for i, p in enumerate(picks[:40])]
        later[user] = {p + 1 for p in picks[40:]}
    actions = valid_actions(spark.createDataFrame(log, USER_VISIT_ACTION))
    products = spark.createDataFrame([(i, f"p{i}") for i in range(1, 400)], "product_id long, product_name string")
    shown = defaultdict(list)
    for r in recommendations.product_recommendations(actions, products).orderBy("user_id", "rank").collect():
        shown[r.user_id].append(r.product_id)
    popular = [p for p, _ in Counter(r[7] for r in log).most_common(10)]
    hits = sum(len(later[u] & set(shown[u])) for u in later)
    assert all(len(set(s)) == 10 for s in shown.values()) and len(shown) == 600
    assert hits > 1.2 * sum(len(later[u] & set(popular)) for u in later)


def test_only_links_that_can_change_recommendations_are_followed(spark, monkeypatch):
    """Made-up sessions hold a few products that all like and a long tail of rare ones."""
    rng, log = random.Random(4), []
    for session in range(500):
        picks = [*rng.choices(range(1, 16), k=4), *rng.choices(range(100, 900), k=3)]
        log += [action(session % 120, session * 60 + i, f"s{session}", click=p) for i, p in enumerate(picks)]
    actions = valid_actions(spark.createDataFrame(log, USER_VISIT_ACTION))
    products = spark.createDataFrame([(i, f"p{i}") for i in range(1, 900)], "product_id long, product_name string")
    follow, counts = recommendations.reaching_links, []

    def counted(links, popularity, least):
        kept = follow(links, popularity, least)
        counts.append((kept.count(), links.count()))
        return kept

    monkeypatch.setattr(recommendations, "reaching_links", counted)
    got = rows(recommendations.product_recommendations(actions, products))
    monkeypatch.setattr(recommendations, "reaching_links", lambda links, *_: links)
    assert got == rows(recommendations.product_recommendations(actions, products))
    assert counts[0][0] < counts[0][1] / 10
