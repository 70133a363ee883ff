"""URL filter: site rules first, then a ratio of two character models.

Variable-order Markov models of accepted and of rejected URLs are counted from
the URLs that a rule settles. Each context is smoothed with the next shorter
one by the number of different characters seen after it (Witten-Bell). Other
URLs are judged by the mean log-likelihood ratio per character against a
threshold between the two known groups' scores.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.frames import read_corpus, stored

RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
ORDER = 4
SALTS = 16
START, END = "\x02", "\x03"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path without query and fragment.

    Both are empty for a null URL or one without ``://``.
    """
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)\A.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    return (
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1),
    )


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        site, _, start = text.partition("/")
        fits = ((host == site) | F.endswith(host, F.lit(f".{site}"))) & F.startswith(path, F.lit(f"/{start}"))
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def _grams(urls: DataFrame, *keep: str) -> DataFrame:
    """Every character of ``site`` and its end mark, each with the characters before it."""
    padded = urls.select(*keep, F.concat(F.lit(START * ORDER), F.translate("site", START + END, "??"), F.lit(END)).alias("s"))
    at = F.explode(F.sequence(F.lit(1), F.length("s") - ORDER)).alias("at")
    return padded.select(*keep, "s", at).select(*keep, F.substring(F.col("s"), F.col("at"), F.lit(ORDER + 1)).alias("gram"))


def gram_ratios(known: DataFrame, wanted: DataFrame) -> DataFrame:
    """Log-likelihood ratio, accepted to rejected, of each gram: gram, ratio.

    ``known`` has site, verdict and n, the number of such URLs; grams of
    ``wanted`` (site) that it lacks get the smoothed value.
    """
    allow, block = ((F.col("verdict") == v).cast("long") * F.col("n") for v in ("allow", "block"))
    counted = _grams(known.select("site", allow.alias("a"), block.alias("b")), "a", "b")
    counted = counted.unionByName(_grams(wanted.select("site", F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")), "a", "b"))
    full = stored(counted.groupBy("gram").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    shorter = None
    for size in range(1, ORDER + 2):
        last = F.substring(F.col("gram"), F.lit(-size), F.lit(size)).alias("gram")
        grams = full.groupBy(last).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        context = Window.partitionBy(F.substring("gram", 1, size - 1))
        if shorter is None:
            grams = grams.withColumns({"below_a": F.lit(1 / 256), "below_b": F.lit(1 / 256)})
        else:
            below = shorter.select(F.col("gram").alias("suffix"), F.col("p_a").alias("below_a"), F.col("p_b").alias("below_b"))
            grams = grams.join(below, F.substring(F.col("gram"), F.lit(2), F.lit(size - 1)) == F.col("suffix"))
        for c in ("a", "b"):
            seen, kinds = F.sum(c).over(context), F.sum((F.col(c) > 0).cast("long")).over(context)
            smoothed = (F.col(c) + kinds * F.col(f"below_{c}")) / (seen + kinds)
            grams = grams.withColumn(f"p_{c}", F.when(seen > 0, smoothed).otherwise(F.col(f"below_{c}")))
        shorter = grams.select("gram", "p_a", "p_b")
    return shorter.select("gram", (F.log("p_a") - F.log("p_b")).alias("ratio"))


def score_sites(sites: DataFrame, ratios: DataFrame) -> DataFrame:
    """Mean ratio per character of each distinct ``site``.

    Common grams occur in nearly every URL, so each gram's ratio is joined
    from ``SALTS`` copies.
    """
    salted = ratios.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    grams = _grams(sites.select("site"), "site").withColumn("salt", F.pmod(F.xxhash64("site"), F.lit(SALTS)).cast("int"))
    return grams.join(salted, ["gram", "salt"]).groupBy("site").agg(F.avg("ratio").alias("score"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Host, path, rule, verdict and score of every page's URL.

    A rule's verdict holds; other URLs are allowed if their score reaches the
    threshold: the point between both known groups' mean scores that lies as
    many standard deviations from either, or 0 if a group is missing. URLs
    that differ only in query or fragment get the same verdict; null URLs are
    judged as an empty one. ``score`` is null where a rule decides.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    parts = stored(parts.withColumns({"rule": rule, "says": verdict, "site": F.concat("host", "path")}))
    sites = stored(parts.groupBy("site", F.col("says").alias("verdict")).agg(F.count("*").alias("n")))
    known, open_ = sites.filter("verdict is not null"), sites.filter("verdict is null")
    scores = stored(score_sites(sites, gram_ratios(known, open_)))
    levels = known.join(scores, "site").groupBy("verdict").agg(F.avg("score").alias("m"), F.stddev_pop("score").alias("sd"))
    at = {r["verdict"]: (r["m"], r["sd"] + 1e-9) for r in levels.collect()}
    threshold = 0.0
    if len(at) == 2:
        (a, sa), (b, sb) = at["allow"], at["block"]
        threshold = (a * sb + b * sa) / (sa + sb)
    judged = open_.join(scores, "site").select(F.col("site").alias("scored"), "score")
    joined = parts.join(judged, F.col("rule").isNull() & (F.col("site") == F.col("scored")), "left")
    model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return joined.select("page_id", "host", "path", "rule", F.coalesce("says", model).alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each stored page's URL is allowed or blocked."""
    return judge_urls(read_corpus(spark, base_dir, "pages"))
