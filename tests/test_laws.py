"""Reports without reference SQL, checked against brute-force Python over the
small table set and the odd copy, or against the laws they must keep."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest

from shoplens.functions.text import normalise_keyword_text
from shoplens.plans import batch as B
from shoplens.sources.tables import read_table

from tests.helpers import rows


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _actions(spark, folder):
    df = B._actions(spark, folder)
    return [r.asDict() for r in df.collect()]


def _ids(text):
    if text is None:
        return []
    out = []
    for part in text.split(","):
        part = part.strip()
        try:
            out.append(int(part))
        except ValueError:
            pass
    return out


def test_session_details_brute_force(spark, folder):
    by = defaultdict(list)
    for a in _actions(spark, folder):
        by[a["session_id"]].append(a)

    def joined(items):
        return ",".join(str(v) for _, v in sorted(items))

    expected = []
    for sid, acts in by.items():
        ts = [a["action_ts"] for a in acts]
        expected.append((
            sid,
            min(ts).replace(tzinfo=None),
            len(acts),
            int((max(ts) - min(ts)).total_seconds() * 1000),
            joined((a["action_ts"], a["search_keyword"]) for a in acts if a["search_keyword"] is not None),
            joined((a["action_ts"], a["click_product_id"]) for a in acts if a["click_product_id"] not in (None, -1)),
            joined((a["action_ts"], i) for a in acts for i in _ids(a["order_product_ids"])),
            joined((a["action_ts"], i) for a in acts for i in _ids(a["pay_product_ids"])),
        ))
    assert rows(B.session_details(spark, folder)) == sorted(expected, key=repr)


def test_sample_draws_exactly_each_quota(spark, folder):
    quotas = {r.hour_start: r.quota for r in B.hourly_session_quota(spark, folder).collect()}
    sessions = {r.session_id: r for r in B.session_metrics(spark, folder).collect()}
    total = len(sessions)
    per_hour = Counter(s.start_time.replace(minute=0, second=0) for s in sessions.values())
    for hour, h in per_hour.items():
        assert quotas[hour] == min(h, math.floor(h * 1000 / total + 0.5))
    drawn = B.sample_sessions(spark, folder).collect()
    assert len({r.session_id for r in drawn}) == len(drawn)
    assert Counter(r.hour_start for r in drawn) == Counter({h: q for h, q in quotas.items() if q})
    again = B.sample_sessions(spark, folder).collect()
    assert sorted(r.session_id for r in again) == sorted(r.session_id for r in drawn)


def test_exact_sample_size(spark, folder):
    n = B.session_metrics(spark, folder).count()
    drawn = [r.session_id for r in B.sample_sessions_exact(spark, folder).collect()]
    assert len(drawn) == len(set(drawn)) == min(1000, n)


def test_search_keywords_brute_force(spark, folder):
    counts, sessions = Counter(), defaultdict(set)
    for a in _actions(spark, folder):
        if a["search_keyword"] is None:
            continue
        k = normalise_keyword_text(a["search_keyword"])
        if k:
            counts[k] += 1
            sessions[k].add(a["session_id"])
    expected = sorted(((k, n, len(sessions[k])) for k, n in counts.items()), key=repr)
    assert rows(B.search_keyword_counts(spark, folder)) == expected


def test_approximate_counts_stay_within_bounds(spark, folder):
    clicks = B._classified(spark, folder).where("kind = 'click'").collect()
    users = defaultdict(set)
    for c in clicks:
        users[c.category_ids[0]].add(c.user_id)
    for r in B.approx_distinct_users_per_category(spark, folder).collect():
        true = len(users[r.category_id])
        assert abs(r.approx_user_count - true) <= max(5, 0.05 * true)
    accepted = B.drop_blacklisted(spark, folder).collect()
    reach = defaultdict(set)
    for c in accepted:
        reach[(c.day, c.ad_id)].add(c.user_id)
    for r in B.approx_ad_reach(spark, folder).collect():
        true = len(reach[(r.day, r.ad_id)])
        assert abs(r.approx_user_count - true) <= max(5, 0.05 * true)


def test_quantiles_are_near_ranks(spark, folder):
    lengths = sorted(r.visit_length_ms for r in B.session_metrics(spark, folder).collect())
    n = len(lengths)
    got = B.session_duration_quantiles(spark, folder).collect()[0]
    assert got.session_count == n
    for q, v in ((0.5, got.p50_visit_ms), (0.9, got.p90_visit_ms), (0.99, got.p99_visit_ms)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
        assert any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_counts_sum_to_their_inputs(spark, folder):
    actions = _actions(spark, folder)
    assert sum(r.action_count for r in B.action_kind_counts(spark, folder).collect()) == len(actions)
    n_sessions = len({a["session_id"] for a in actions})
    assert sum(r.hop_count for r in B.page_transition_counts(spark, folder).collect()) == len(actions) - n_sessions
    accepted = B.drop_blacklisted(spark, folder).count()
    assert sum(r.click_count for r in B.ad_click_totals(spark, folder).collect()) == accepted
    for r in B.ad_click_filter_summary(spark, folder).collect():
        assert r.row_count == r.redelivered_count + r.rejected_count + r.accepted_count + r.blacklisted_count
    clicks = B._clicks(spark, folder).count()
    assert sum(r.click_count for r in B.ad_minute_clicks(spark, folder).collect()) == clicks
    for r in B.page_conversion(spark, folder).collect():
        assert 0 < r.conversion_rate <= 1 or r.from_page == r.to_page


def test_blacklist_brute_force(spark, folder):
    clicks = sorted(B._clicks(spark, folder).collect(), key=lambda c: (c.click_time, c.kafka_partition, c.kafka_offset))
    stored = {r.user_id for r in read_table(spark, folder, "ad_blacklist").collect() if r.user_id is not None}
    listed, counts, kept = set(stored), Counter(), []
    for c in clicks:
        if c.user_id in listed:
            continue
        kept.append((c.kafka_partition, c.kafka_offset))
        counts[(c.user_id, c.day, c.ad_id)] += 1
        if counts[(c.user_id, c.day, c.ad_id)] > 100:
            listed.add(c.user_id)
    got = sorted((r.kafka_partition, r.kafka_offset) for r in B.drop_blacklisted(spark, folder).collect())
    assert got == sorted(kept)


def test_city_shares_brute_force(spark, folder):
    cities = {r.city_id: r for r in read_table(spark, folder, "city_info").collect()}
    per = defaultdict(Counter)
    for a in _actions(spark, folder):
        click = a["click_category_id"] not in (None, -1)
        if click and a["city_id"] in cities:
            city = cities[a["city_id"]]
            per[city.area][city.city_name] += 1
    expected = []
    for area, cnt in per.items():
        total = sum(cnt.values())
        items = sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0].encode()))
        remark = ", ".join(f"{name} {math.floor(n / total * 1000 + 0.5) / 10:.1f}%" for name, n in items)
        expected.append((area, total, remark))
    assert rows(B.city_click_shares(spark, folder)) == sorted(expected, key=repr)


def _walk(node, path=""):
    if isinstance(node, dict) and node:
        for k, v in node.items():
            yield from _walk(v, f"{path}.{k}" if path else k)
    elif isinstance(node, list) and node:
        for i, v in enumerate(node):
            yield from _walk(v, f"{path}[{i}]")
    else:
        yield path, node


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else repr(v)
    return json.dumps(v, separators=(",", ":"))


def test_json_flatten_matches_a_python_walk(spark, folder):
    docs = {r.product_id: r.extend_info for r in read_table(spark, folder, "product_info").collect()}
    parsed = {r.product_id: r.parsed for r in B.product_extend_parse(spark, folder).collect()}
    expected = []
    for pid, text in docs.items():
        if not parsed[pid]:
            continue
        try:
            doc = json.loads(text)
        except json.JSONDecodeError:
            continue
        expected.extend((pid, p, _text(v)) for p, v in _walk(doc))
    got = rows(B.product_extend_flatten(spark, folder))
    strict = {pid for pid, text in docs.items() if parsed[pid] and text and '"' in text and "'" not in text}
    assert [g for g in got if g[0] in strict] == sorted([e for e in expected if e[0] in strict], key=repr)


def test_sliding_windows_sum_to_window_counts(spark, small):
    clicks = [(r.ad_id, int(r.click_time.timestamp() * 1000)) for r in B._clicks(spark, small).collect()]
    got = B.sliding_ad_clicks(spark, small)
    sample = got.groupBy("window_start", "ad_id").sum("click_count").orderBy("window_start", "ad_id").limit(50).collect()
    for r in sample:
        w = int(r.window_start.timestamp() * 1000)
        true = sum(1 for a, t in clicks if a == r.ad_id and w <= t < w + 3_600_000)
        assert r["sum(click_count)"] == true
    per_click_windows = got.agg({"click_count": "sum"}).collect()[0][0]
    assert per_click_windows == 180 * len(clicks)


def test_session_page_depth_brute_force(spark, folder):
    by = defaultdict(list)
    for a in _actions(spark, folder):
        by[a["session_id"]].append((a["action_ts"], a["page_id"]))
    expected = sorted(
        ((sid, len({p for _, p in acts}), min(acts)[1], max(acts)[1], len(acts)) for sid, acts in by.items()), key=repr
    )
    assert rows(B.session_page_depth(spark, folder)) == expected


def test_hourly_click_curve_sums_to_accepted(spark, folder):
    accepted = B.drop_blacklisted(spark, folder).collect()
    curve = B.hourly_ad_click_curve(spark, folder).collect()
    assert sum(r.click_count for r in curve) == len(accepted)
    want = Counter((c.click_time.hour, c.area) for c in accepted)
    assert {(r.hour_of_day, r.area): r.click_count for r in curve} == dict(want)


def test_page_hops_do_not_depend_on_bucket_width(spark, folder):
    from shoplens.operators import pageflow as P

    actions = B._actions(spark, folder)
    wide = rows(P.page_transition_counts(P.page_hops(actions)))
    assert rows(P.page_transition_counts(P.page_hops(actions, bucket_seconds=1))) == wide
    assert rows(P.page_transition_counts(P.page_hops(actions, bucket_seconds=60))) == wide
    spread = P.page_hops(actions.cache(), bucket_seconds=60, rows_per_task=100)
    assert spread.rdd.getNumPartitions() > actions.count() // 100
    assert rows(P.page_transition_counts(spread)) == wide
    actions.unpersist()


def _strict_docs(spark, folder):
    out = {}
    for r in read_table(spark, folder, "product_info").collect():
        try:
            out[r.product_id] = json.loads(r.extend_info) if r.extend_info is not None else None
        except json.JSONDecodeError:
            out[r.product_id] = "broken" if r.extend_info and "'" not in r.extend_info else "other"
    return out


def test_product_documents_brute_force(spark, folder):
    docs = _strict_docs(spark, folder)
    parsed = {r.product_id: r for r in B.product_extend_parse(spark, folder).collect()}
    paths = {r.product_id: r.seller_name for r in B.product_extend_path(spark, folder).collect()}
    variants = defaultdict(list)
    for r in B.product_variants_explode(spark, folder).collect():
        variants[r.product_id].append((r.pos, r.sku, r.variant_name, r.stock))
    for pid, doc in docs.items():
        row = parsed[pid]
        if doc is None or doc == "broken":
            assert not row.parsed and row.brand is None and paths[pid] is None and pid not in variants
            continue
        if not isinstance(doc, dict):
            continue
        assert row.parsed
        assert row.brand == doc.get("brand") and row.source == doc.get("source")
        attrs = doc.get("attrs") or {}
        assert row.color == attrs.get("color") and row.weight_g == attrs.get("weight_g")
        assert row.tags == doc.get("tags")
        seller = doc.get("seller") or {}
        assert paths[pid] == seller.get("name")
        want = [(i, v.get("sku"), v.get("name"), v.get("stock")) for i, v in enumerate(doc.get("variants") or [])]
        assert sorted(variants.get(pid, [])) == want
