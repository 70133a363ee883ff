"""URL parts and rules by hand-made cases, model scores by brute force."""

from __future__ import annotations

import math
from collections import defaultdict

from shoplens.llm import url_filter as U

URLS = [
    ("http://A.Example.com/en/1?x#y", "a.example.com", "/en/1", "example.com/en/", "block"),
    ("https://www.example.com/en/?q", "www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("https://m.www.example.com/en/x", "m.www.example.com", "/en/x", "www.example.com/en/", "allow"),
    ("https://example.com/fr/x", "example.com", "/fr/x", "com/", "allow"),
    ("ftp://b.net/es/ü://z#a?b", "b.net", "/es/ü://z", "net/es/", "block"),
    ("http://b.net/fr/", "b.net", "/fr/", "net/fr/", "block"),
    ("http://xcom/", "xcom", "/", None, None),
    ("http://b.com", "b.com", "", None, None),
    ("http://b.org#/en/", "b.org", "", None, None),
    ("b.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(URLS)] * 2, "page_id long, url string")
    got = sorted(U.judge_urls(pages).collect(), key=lambda r: r.page_id)
    assert len(got) == 2 * len(URLS)
    for r in got:
        _, host, path, rule, verdict = URLS[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block") and r.score is not None


def _model(sites):
    seen = defaultdict(lambda: defaultdict(int))
    for s in sites:
        s = U.START * U.ORDER + s + U.END
        for i in range(U.ORDER, len(s)):
            for k in range(U.ORDER + 1):
                seen[s[i - k : i]][s[i]] += 1

    def p(context, c):
        below = p(context[1:], c) if context else 1 / 256
        after = dict(seen[context])
        return (after.get(c, 0) + len(after) * below) / (sum(after.values()) + len(after)) if after else below

    return lambda s: [p((U.START * U.ORDER + s + U.END)[i - U.ORDER : i], (s + U.END)[i - U.ORDER]) for i in range(U.ORDER, len(s) + U.ORDER + 1)]


def test_scores_equal_brute_force(spark):
    allow, block = ["a.com/x", "a.com/yy", "b.com/x"], ["bad.net/es/1", "bad.net/es/22"]
    open_ = ["bad.org/1", "a.org/x", "", "ü"]
    known = [(s, "allow", 1) for s in allow] + [(s, "block", 1) for s in block]
    known = spark.createDataFrame(known, "site string, verdict string, n long")
    sites = spark.createDataFrame([(s,) for s in open_], "site string")
    got = {r.site: r.score for r in U.score_sites(sites, U.gram_ratios(known, sites)).collect()}
    pa, pb = _model(allow), _model(block)
    for s in open_:
        want = sum(math.log(a / b) for a, b in zip(pa(s), pb(s), strict=True)) / (len(s) + 1)
        assert abs(got[s] - want) < 1e-9


def test_one_group_or_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/"), (2, "http://b.org/")], "page_id long, url string")
    assert U.judge_urls(pages).count() == 2
    assert U.judge_urls(pages.limit(0)).count() == 0
