"""Page texts against the articles that made-up sites were built from."""

from __future__ import annotations

import html
import random
import time

from shoplens.llm import page_text

SITES = {
    "a.example": '<html><head><title>{t}</title></head><body><nav><a href="/">Home</a> <a href="/x">News</a></nav>'
    '<div class="ad">{x}</div><article><h1>{t}</h1>{b}</article><footer>&copy; {x}</footer>',
    "b.example": '<body><div id="menu"><ul><li><a href="/{x}">{x}</a></li></ul></div><div class="wrap"><h1>{t}</h1>{b}</div>'
    "<p>All rights reserved.</p><div class='comments'><p>{x}</p></div><script>var a='<p>no</p>';</script></body>",
}


def _page(rng, site):
    words = lambda n: " ".join("".join(rng.choices("abcdeé&<ß", k=rng.randint(1, 7))) for _ in range(n))
    blocks = [words(rng.randint(3, 30)) for _ in range(rng.randint(2, 6))]
    body = "".join(f"<p>{html.escape(b).replace(' ', rng.choice([' ', chr(10) + ' ']))}</p>" for b in blocks[1:])
    return SITES[site].format(t=html.escape(blocks[0]), b=body, x=html.escape(words(4))), "\n".join(blocks)


def test_articles_come_back_whole(spark):
    rng, rows, want = random.Random(6), [], {}
    for i in range(150):
        site = rng.choice(sorted(SITES))
        source, want[i] = _page(rng, site)
        rows.append((i, f"http://{site}/{i}", source, 1))
    rows += [(900, None, None, 1), (901, "http://a.example/", "", 1), (902, "x", "just <b>text</b> &amp; more < 5", 1), (902, "x", "<", 1)]
    want |= {900: "", 901: ""}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = page_text.extract_text(pages).collect()
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert {r.page_id: r.text for r in got if r.page_id in want} == want
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_template_needs_one_order():
    a, b, c = map(page_text.Path().child, "abc")
    pages = [[a, b, c], [a, c, b], [a, b, c]]
    assert page_text.template_of(pages) == set()
    assert page_text.template_of(pages[::2] * 2) == {a, b, c}


def test_layout_names_around_the_article_do_not_hide_it():
    article = "<h1>Title</h1><p>Some text.</p>"
    aside = '<div class="sidebar"><p>Other</p></div>'
    for page in (
        f'<html class="no-share"><head></head><body class="home has-sidebar menu"><article>{article}</article>{aside}</body></html>',
        f'<body><div id="content" class="with-sidebar">{article}{aside}</div></body>',
        f'<body><div class="sidebar-right"><main class="header-fixed">{article}{aside}</main></div></body>',
        f'<body><article id="post-7" class="post tag-cookies">{article}</article>{aside}</body>',
        f"<html><head><meta charset=utf-8><title>t</title><body><article>{article}</article>{aside}</body></html>",
        f"<head><title>t</title>{article}{aside}",
    ):
        assert page_text.extract_group([page]) == ["Title\nSome text."], page


def test_comments_below_the_main_part_stay_out():
    page = '<main><article><p>Text</p></article><div id="comments"><article class="comment"><p>Reply</p></article></div></main>'
    assert page_text.extract_group([page]) == ["Text"]
    assert page_text.extract_group(['<p>Text</p><div class="sidebar-content"><p>Other</p></div>']) == ["Text"]


def test_texts_repeated_in_every_article_of_a_site_stay_out():
    notice, links = "<p>Read us every day.</p>", '<ul><li><a href="/{i}">More {i}</a></li></ul>'
    page = '<article><h1><a href="/{i}">Title {i}</a></h1><p>Story {i}.</p>' + notice + "<p>End of {i}.</p>" + links + "</article>"
    sources = [page.format(i=i) for i in range(6)]
    want = [f"Title {i}\nStory {i}.\nEnd of {i}." for i in range(6)]
    assert page_text.extract_group(sources) == want
    other = ["<article><p>Read us every day.</p><p>A quote.</p></article>"]
    assert page_text.extract_group(sources + other, ["a"] * 6 + ["b"]) == [*want, "Read us every day.\nA quote."]


def test_copies_of_an_article_keep_their_text():
    page = "<article><h1>Title</h1><p>First part.</p><p>Second part {i}.</p><p>Third part.</p></article>"
    for sources in ([page.format(i=0)] * 5, [page.format(i=i) for i in range(5)]):
        assert all(text.startswith("Title\nFirst part.") for text in page_text.extract_group(sources))


def test_small_sites_are_judged_whole(spark):
    page = "<article><p>Story {i}.</p><p>Read us every day.</p><p>End of {i}.</p></article>"
    rows = [(i, f"http://s{i % 40}.example/{i}", page.format(i=i)) for i in range(200)]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i}.\nEnd of {i}." for i in range(200)}


def test_headings_and_items_that_recipes_share_stay():
    page = (
        "<article><h1>Cake {i}</h1><h2>Ingredients</h2><ul><li>Salt<li>{i} eggs</ul><table><tr><th>Time<td>1 hour</table>"
        "<h2>Method</h2><p>Bake {i}.</p><p>Read us every day.</p></article>"
    )
    want = [f"Cake {i}\nIngredients\nSalt\n{i} eggs\nTime\n1 hour\nMethod\nBake {i}." for i in range(6)]
    assert page_text.extract_group([page.format(i=i) for i in range(6)]) == want


def test_large_pages_of_unclosed_tags_take_seconds():
    for part in ("<li>item", "<tr><td>cell", "<div>part", "<p>text<dt>word<dd>sense", "<option>", '<a title="', "<a ", "<!", "<b x='", "</p"):
        page = "<article><p>Start</p>" + part * (1_000_000 // len(part))
        began = time.monotonic()
        text, = page_text.extract_group([page])
        assert text.startswith("Start") and time.monotonic() - began < 30, part


def test_quotes_in_bare_values_do_not_hide_text():
    assert page_text.extract_group(["<article><p class=it's>One</p><p title=\"a > b\">It's two</p></article>"]) == ["One\nIt's two"]
