"""Main text of web pages by deducing each site's page template.

Pages of one host are read together, in groups of bounded size. A tag is known
by its name, attributes and the tags around it. Tags that occur equally often
on every page of the group form an equivalence class; the classes whose
members keep one order on all pages nest into the group's template, and what
lies between template tags are its slots. A slot is judged once for the whole
group: by the tags it lies in, by how much of it is links, and by whether its
text differs between pages. The slots of the article are extracted, without
the texts that most pages of the site repeat.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.frames import read_corpus
from shoplens.llm.url_filter import split_url

GROUP_PAGES = 64
POOLED_BELOW = 8

# A quote opens a value only behind an equals sign; what is left open at the end runs to the end.
ATTRIBUTES = r"(?:=\s*\"[^\"]*(?:\"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+"
TOKENS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title)(?![^\s/>]){ATTRIBUTES}(?:>|\Z).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|(?:[^<]|<(?![a-zA-Z!?/]))++|<",
    re.S | re.I,
)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
# What an element has or lacks, as in "has-sidebar", does not say what it is.
STATE = re.compile(r"(?<![^\s#_-])(?:has|with|without|no)[_-]\S*", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
OUTSIDE = frozenset("nav header footer aside form button select dialog menu head iframe textarea".split())
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s#_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|header|menu|nav\w*|notice|"
    r"popup|promo\w*|related|replies|share|sidebar|signup|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.I,
)
ARTICLE = re.compile(r"^(?:article|main)\b|[\s#_-](?:article|main|content|post|entry)(?:$|[\s_-])", re.I)
MAIN = re.compile(r"^main\b|#(?:main|content|main[_-]?content)(?:$|\s)", re.I)
CONTAINER = re.compile(r"^article\b|#(?:article|post|entry)[\d_-]*(?:$|\s)", re.I)
HEADING = re.compile(r"h[1-6]\b")
IN_HEAD = frozenset("base link meta".split())
CELLS, ROWS = {"td", "th", "p"}, {"tr", "td", "th", "p"}
SECTIONS = {"thead", "tbody", "tfoot", *ROWS}
# Elements that end when the named one begins, as their own end tags may be left out.
ENDED_BY = {
    "p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"},
    "td": CELLS, "th": CELLS, "tr": ROWS, "thead": SECTIONS, "tbody": SECTIONS, "tfoot": SECTIONS,
}
NOTICE_TAGS = frozenset("p div section".split())


@dataclass(eq=False)
class Path:
    """The tags around something, as the last of them and the path to it.

    Equal paths are one object, so a page takes memory by its tags however
    deep they nest. ``outside`` tells whether a tag sets what is in it apart
    from the article. Tags around the page's main part hold the whole layout
    and do not count. Of the names of the article's own container only whole
    ones do, as parts such as those of "tag-cookies" tell its topic or style.
    """

    tag: str = ""
    above: Path | None = None
    name: str = ""
    main: bool = False
    own: bool = False
    outside: bool = False
    article: bool = False
    below: dict[str, Path] = field(default_factory=dict)

    def child(self, tag: str) -> Path:
        if (path := self.below.get(tag)) is None:
            name, *names = tag.split(" ")
            path = self.below[tag] = Path(tag, self, name, article=self.article or bool(ARTICLE.search(tag)))
            if self.main or not MAIN.search(tag):
                own = not self.own and bool(CONTAINER.search(tag))
                named = any(map(OUTSIDE_NAMES.fullmatch if own else OUTSIDE_NAMES.search, names))
                path.main, path.own = self.main, self.own or own
                path.outside = self.outside or name in OUTSIDE or named
            else:
                path.main = True
        return path

    def within(self, paths: set[Path]) -> bool:
        """Whether one of ``paths`` leads here."""
        path = self.above
        while path is not None and path not in paths:
            path = path.above
        return path is not None


@dataclass
class Block:
    """Text between two block tags: the slot it fills, the open tags, and its links' share."""

    path: Path
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    slot: tuple = ()

    @cached_property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def _tag(name: str, attributes: str) -> str:
    """A tag's name with its classes and, marked by #, its id and role; html and body describe the page, not a part."""
    if name in ("html", "body"):
        return name
    named = " ".join("#" * (key.lower() != "class") + value.strip("\"' ") for key, value in NAMED.findall(attributes))
    return " ".join([name, *STATE.sub("", named).split()])


def read_page(source: str, root: Path) -> tuple[list[Path], list[tuple[int, Block]]]:
    """Block tags of a page, each with the tags around it, and its texts with the number of tags before each."""
    tags: list[Path] = []
    blocks: list[tuple[int, Block]] = []
    path, open_tags = root, Counter()
    links, block = 0, Block(root)

    def end_last() -> None:
        nonlocal path
        open_tags[path.name] -= 1
        path = path.above

    for token in TOKENS.finditer(source):
        name = token[3]
        if name is None:
            if token[1] is None and not token[0].startswith(("<!", "<?", "</")):
                if path.name == "head" and not token[0].isspace():
                    end_last()
                    block.path = path
                block.parts.append(token[0])
                block.linked += len(token[0]) * (links > 0)
            continue
        name = name.lower()
        if name in INLINE:
            links = max(0, links + (-1 if token[2] else 1)) if name == "a" else links
            continue
        if block.parts:
            blocks.append((len(tags), block))
        if token[2]:
            while open_tags[name] and path.name != name:
                end_last()
            if open_tags[name]:
                end_last()
            tags.append(path.child(f"/{name}"))
        else:
            if path.name == "head" and name not in IN_HEAD:
                end_last()
            while path.name in ENDED_BY.get(name, ()):
                end_last()
            inner = path.child(_tag(name, token[4]))
            tags.append(inner)
            if name not in VOID and not token[4].endswith("/"):
                path = inner
                open_tags[name] += 1
        links, block = 0, Block(path)
    if block.parts:
        blocks.append((len(tags), block))
    return tags, [(at, b) for at, b in blocks if b.text]


def template_of(pages: Iterable[list[Path]]) -> set[Path]:
    """Tags of the group's template: those in valid equivalence classes.

    Tags with the same number of occurrences on every page share a class. A
    class is valid if its tags come in the same order on all pages, and nested
    if it occurs once on a page or repeats inside a class that does.
    """
    pages = list(pages)
    vectors: dict[Path, list[int]] = defaultdict(lambda: [0] * len(pages))
    for i, tags in enumerate(pages):
        for tag, n in Counter(tags).items():
            vectors[tag][i] = n
    classes = defaultdict(set)
    for tag, vector in vectors.items():
        if 2 * sum(n > 0 for n in vector) > len(pages):
            classes[tuple(vector)].add(tag)
    template: set[Path] = set()
    for vector, members in sorted(classes.items(), key=lambda c: (max(c[0]), -len(c[1]))):
        orders = {tuple(dict.fromkeys(t for t in tags if t in members)) for tags, n in zip(pages, vector, strict=True) if n}
        nested = max(vector) == 1 or all(tag.within(template) for tag in members)
        if len(orders) == 1 and nested:
            template |= members
    return template


def repeated_notices(pages: list[list[Block]]) -> set[str]:
    """Paragraphs that most pages of a site have, and at least three; copies of a page count once.

    Headings, list items, table cells and labels are no notices: articles of one
    kind share them, as recipes do "Ingredients".
    """
    distinct = {tuple(b.text for b in page): page for page in pages}.values()
    counts = Counter(text for page in distinct for text in {b.text for b in page if b.path.name in NOTICE_TAGS})
    return {text for text, n in counts.items() if n > 2 and 2 * n > len(distinct)}


def _without_notices(page: list[Block], notices: set[str]) -> list[str]:
    """A page's texts without notices; all of them if most paragraphs are repeated, as it is then a near copy of others."""
    paragraphs = [b.text for b in page if b.path.name in NOTICE_TAGS]
    own = [text for text in paragraphs if text not in notices]
    if 2 * len(own) < len(paragraphs) and 2 * sum(map(len, own)) < sum(map(len, paragraphs)):
        notices = set()
    return [b.text for b in page if b.path.name not in NOTICE_TAGS or b.text not in notices]


def extract_group(sources: list[str], sites: list[str] | None = None) -> list[str]:
    """Main text of each page of a group that shares a template; the pages are of one site unless ``sites`` names theirs."""
    root = Path()
    pages = [read_page(source, root) for source in sources]
    template = template_of(tags for tags, _ in pages)
    slots: dict[tuple[Path, Path], list[tuple[int, Block]]] = defaultdict(list)
    for i, (tags, blocks) in enumerate(pages):
        last, at = root, 0
        for before, block in blocks:
            for tag in tags[at:before]:
                last = tag if tag in template else last
            at = before
            block.slot = (last, block.path)
            slots[block.slot].append((i, block))
    with_article = {i for (_, path), found in slots.items() if path.article and not path.outside for i, _ in found}
    kept = set()
    for slot, found in slots.items():
        path = slot[1]
        if path.outside:
            continue
        size = sum(len(b.text) for _, b in found)
        linked = sum(b.linked for _, b in found)
        on, texts = {i for i, _ in found}, {b.text for _, b in found}
        fixed = not path.article and len(on) > 2 and len(texts) <= len(found) / len(on)
        # An article's headline often links to the article itself.
        headline = path.article and HEADING.match(path.name)
        if not fixed and (headline or 2 * linked <= size):
            kept.add(slot)
    by_site = defaultdict(list)
    sites = sites or [""] * len(pages)
    chosen = [
        [b for _, b in blocks if b.slot in kept and (i not in with_article or b.path.article)]
        for i, (_, blocks) in enumerate(pages)
    ]
    for site, page in zip(sites, chosen, strict=True):
        by_site[site].append(page)
    notices = {site: repeated_notices(found) for site, found in by_site.items()}
    return ["\n".join(_without_notices(page, notices[site])) for site, page in zip(sites, chosen, strict=True)]


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars.

    The pages of a host with more than ``GROUP_PAGES`` are dealt to groups of
    about that size by a hash of the page. Other hosts share groups, each host
    whole in one, where those with few pages also share a template. Only the
    names of the large hosts go to every task, so pages move once. Null and
    empty pages give an empty text.
    """
    slim = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    slim = slim.withColumn("host", split_url(F.col("url"))[0])
    sizes = slim.groupBy("host").agg(F.count("*").alias("n"))
    large = sizes.filter(F.col("n") > GROUP_PAGES).select("host", F.ceil(F.col("n") / GROUP_PAGES).alias("groups"))
    others = sizes.filter(F.col("n") <= GROUP_PAGES).agg(F.ceil(F.sum("n") / GROUP_PAGES).alias("shared"))
    placed = slim.join(F.broadcast(large), "host", "left").crossJoin(F.broadcast(others))
    alone = F.col("groups").isNotNull()
    pool = F.when(alone, F.col("host")).otherwise("").alias("pool")
    of_page = F.pmod(F.xxhash64("page_id", "url", "html"), F.col("groups"))
    group = F.when(alone, of_page).otherwise(F.pmod(F.xxhash64("host"), F.col("shared"))).alias("group")

    def extract(rows: pd.DataFrame) -> pd.DataFrame:
        host = rows["host"]
        few = host.map(host.value_counts()) < POOLED_BELOW
        texts = pd.Series("", rows.index, dtype=object)
        for _, part in rows.groupby(host.mask(few, "")):
            texts[part.index] = extract_group(part["html"].tolist(), part["host"].tolist())
        return rows[["page_id", "url"]].assign(text=texts, n_chars=texts.map(len))

    types = dict(pages.dtypes)
    schema = f"page_id {types['page_id']}, url string, text string, n_chars long"
    return placed.select("page_id", "url", "html", "host", pool, group).groupBy("pool", "group").applyInPandas(extract, schema)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_text(read_corpus(spark, base_dir, "pages"))
