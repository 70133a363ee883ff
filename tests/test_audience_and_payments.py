"""Payments of orders, audience, ad reach, popular flows and the payment forecast, against walks over all rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from shoplens import session
from shoplens.operators import audience, payments, popular_flows
from shoplens.operators.actions import valid_actions, with_kind
from shoplens.operators.forecast import payment_forecast
from shoplens.plans import batch
from shoplens.sources.tables import USER_VISIT_ACTION, read_table
from tests.test_sales_reports import START, action


def ids(text):
    parts = [p.strip() for p in (text or "").split(",")]
    return {int(p) for p in parts if p.lstrip("-").isdigit()}


def settled(log):
    """Walks each user's orders and payments in order of time."""
    events = []
    for r in set(log):
        events += [(r[4], 0, r[1], p) for p in ids(r[9])] + [(r[4], 1, r[1], p) for p in ids(r[11])]
    waiting, out = defaultdict(list), []
    for at, is_payment, user, product in sorted(events, key=lambda e: e[:2]):
        queue = waiting[user, product]
        if not is_payment:
            queue.append(at)
        elif queue:
            out.append((user, product, queue.pop(0), at))
    return Counter(out + [(*key, at, None) for key, queue in waiting.items() for at in queue])


def test_order_payments_equal_a_walk(spark, small, odd):
    rng, log = random.Random(12), []
    for _ in range(1500):
        user, at = rng.choice([1, 1, 1, 2, None]), rng.randrange(0, 40_000, 100)
        products = ",".join(str(rng.randrange(1, 5)) for _ in range(rng.randint(1, 3)))
        order, pay = (products, None) if rng.random() < 0.5 else (None, products + ", x,")
        log.append(action(user, at, order=order, pay=pay) if rng.random() < 0.95 else action(user, at, order=products, pay=products))
    frames = [spark.createDataFrame(log + log[:50], USER_VISIT_ACTION)]
    frames += [read_table(spark, folder, "user_visit_action") for folder in (small, odd)]
    for made in frames:
        rows = [tuple(r) for r in valid_actions(made).select(*USER_VISIT_ACTION.fieldNames()).collect()]
        got = payments.order_payments(valid_actions(made)).collect()
        assert Counter((r.user_id, r.product_id, str(r.ordered_at), r.paid_at and str(r.paid_at)) for r in got) == settled(rows)


def test_ad_reach_plan_equals_greedy_choice(spark, small, odd):
    rng = random.Random(5)
    made = [(rng.randrange(90), int(rng.paretovariate(0.7)) % 30) for _ in range(500)]
    stored = [(r.user_id, r.ad_id) for folder in (small, odd) for r in batch.drop_blacklisted(spark, folder).collect()]
    for clicks in (made, stored, [(1, 7), (1, 8), (2, 7)], []):
        reach = defaultdict(set)
        for user, ad in clicks:
            reach[ad].add(user)
        want, reached = [], set()
        while len(want) < 10 and any(users - reached for users in reach.values()):
            ad = min(reach, key=lambda a: (-len(reach[a] - reached), a))
            added = len(reach[ad] - reached)
            reached |= reach[ad]
            want.append((len(want) + 1, ad, len(reach[ad]), added, len(reached), len(reached) / len({u for u, _ in clicks})))
        got = audience.ad_reach_plan(spark.createDataFrame(clicks, "user_id long, ad_id long"))
        assert sorted(map(tuple, got.collect())) == want


def popular(log):
    sessions, walked = defaultdict(list), defaultdict(set)
    for r in log:
        sessions[r[2]].append((r[4], r[3]))
    for session, steps in sessions.items():
        pages = [p for _, p in sorted(steps)]
        for a in range(len(pages)):
            for b in range(a + 2, min(len(pages), a + 30) + 1):
                walked[",".join(map(str, pages[a:b]))].add(session)
    n = len(sessions)
    return {(f, f.count(",") + 1, len(s), len(s) / n) for f, s in walked.items() if len(s) >= 2 and len(s) * 100 >= n}


def test_popular_page_flows_equal_a_count_of_all_runs(spark, small):
    rng, log = random.Random(4), []
    for s in range(150):
        pages = [rng.choice([1, 2, 3, 9]) for _ in range(rng.randint(1, 8))] + [5, 6, 7, 5, 6, 7] * (s % 40 == 0)
        log += [(*action(1, 900 * i, f"s{s}")[:3], p, *action(1, 900 * i)[4:]) for i, p in enumerate(pages)]
    stored = read_table(spark, small, "user_visit_action")
    for made in (spark.createDataFrame(log, USER_VISIT_ACTION), stored.where("user_id % 5 = 1")):
        actions = valid_actions(made)
        rows = [tuple(r) for r in actions.select(*USER_VISIT_ACTION.fieldNames()).collect()]
        assert set(map(tuple, popular_flows.popular_page_flows(actions).collect())) == popular(rows)
    assert popular_flows.popular_page_flows(valid_actions(stored.limit(0))).count() == 0


def test_unlisted_people_and_places_are_unknown(spark):
    log = [action(1, 5, "a", click=3), action(1, 6, "a", pay="2"), action(9, 5, "b", click=3)]
    log[1] = (*log[1][:10], "2", "2", 77)
    users = spark.createDataFrame([(1, " Nurse\t", "Female"), (1, "nurse", None)], "user_id long, professional string, gender string")
    cities = spark.createDataFrame([(1, "North")], "city_id long, area string")
    got = audience.audience_report(with_kind(valid_actions(spark.createDataFrame(log, USER_VISIT_ACTION))), users, cities)
    found = {tuple(r)[1:4]: tuple(r)[4:] for r in got.where("day is null").collect()}
    assert found[None, None, None] == (2, 2, 1)
    assert found["unknown", None, None] == (1, 1, 1) and found["North", None, None] == (2, 2, 0)
    assert found[None, "nurse", "female"] == found[None, "nurse", "unknown"] == (1, 1, 1)


def test_audience_is_counted_in_tasks_of_bounded_size(spark, small, monkeypatch):
    want = sorted(map(str, batch.audience_report(spark, small).collect()))
    dealt = []

    def spread(df, rows_per_task, *columns):
        dealt.append(session.spread(df, 500, *columns))
        return dealt[-1]

    monkeypatch.setattr(audience, "spread", spread)
    assert sorted(map(str, batch.audience_report(spark, small).collect())) == want
    assert dealt[0].rdd.getNumPartitions() == -(-dealt[0].count() // 500) > 2


def test_page_flows_go_on_over_blocks_and_hours(spark):
    """Two sessions walk the same 150 pages, the last ten of them an hour later."""
    log = [(*action(1, i + 3600 * (i >= 140), s)[:3], i, *action(1, i + 3600 * (i >= 140))[4:]) for s in "ab" for i in range(150)]
    actions = valid_actions(spark.createDataFrame(log, USER_VISIT_ACTION))
    blocks = popular_flows.page_blocks(actions).collect()
    assert sorted((r.block, len(r.pages), r.more) for r in blocks) == sorted([(1, 64, True), (2, 64, True), (3, 12, True), (4, 10, False)] * 2)
    runs = popular_flows._longer(spark.createDataFrame([(r.session, r.block, str(r.pages[-1]), [], r.more) for r in blocks], "session long, block int, flow string, after array<long>, more boolean"), spark.createDataFrame(blocks))
    assert sorted(r.flow for r in runs.collect()) == sorted(["63,64", "127,128", "139,140"] * 2)


def test_forecast_beats_one_probability_for_all(spark, data_root):
    actions = with_kind(valid_actions(read_table(spark, str(data_root / "sf0.1"), "user_visit_action")))
    for moment in (dt.datetime(2026, 4, 14, 12), dt.datetime(2026, 4, 16, 20)):
        before = actions.where(actions.action_ts <= moment)
        as_of = before.agg({"action_ts": "max"}).first()[0]
        after = actions.where((actions.action_ts > as_of) & (actions.action_ts <= as_of + dt.timedelta(days=3)) & (actions.kind == "pay"))
        paid = {r.user_id for r in after.select("user_id").distinct().collect()}
        got = payment_forecast(before).collect()
        assert len(got) == before.select("user_id").distinct().count() and {r.as_of for r in got} == {as_of}
        share = sum(r.user_id in paid for r in got) / len(got)
        error = sum((r.pay_probability - (r.user_id in paid)) ** 2 for r in got) / len(got)
        assert error < 0.97 * share * (1 - share)


def test_forecast_of_a_short_log(spark):
    log = [action(1, 5, click=3), action(2, 5, pay="3"), action(None, 9)]
    got = payment_forecast(with_kind(valid_actions(spark.createDataFrame(log, USER_VISIT_ACTION)))).collect()
    assert {r.user_id for r in got} == {1, 2, None} and all(0 < r.pay_probability < 1 for r in got)
    assert {r.as_of for r in got} == {START + dt.timedelta(seconds=9)}
    assert payment_forecast(with_kind(valid_actions(spark.createDataFrame([], USER_VISIT_ACTION)))).count() == 0
