"""Words that are spelling variants of one another, found by pivotal grams.

Two words one edit apart share nearly all their bigrams, at nearly the same
places. Of each word the three rarest bigrams form its prefix, and two of them
that don't overlap, rarest together, are its pivots. One edit can spoil one
pivot only, so of two such words the one whose prefix ends in the rarer gram has
a pivot in the other's prefix. The edit lies behind this pivot or before it, so
the pivot stands at the same place counted from the start or from the end, and
all letters on that side agree. Pivots are joined to prefixes by gram, place,
side and word length; the edit distance is checked inside the join, so that only
true pairs leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.frames import read_corpus, stored

RUNS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 5
LEAST_COUNT = 3
PREFIX = 3
PIVOTS = 2


def text_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: every run of Latin letters in ``text``, with A-Z lower-cased; null has none."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(RUNS), F.lit(0)))
    return docs.select("doc_id", runs.alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def word_counts(words: DataFrame) -> DataFrame:
    """``word, n`` of every word with enough characters and occurrences."""
    counts = words.filter(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= LEAST_COUNT)


def pivots(costs: list[int]) -> tuple[int, ...]:
    """The places of the cheapest ``PIVOTS`` grams that don't overlap.

    ``costs`` has the cost of the gram at each place, or None where it may not
    be taken. ``best[k]`` is the cheapest choice of k grams among the places
    seen so far; a gram joins the choices made two places before it.
    """
    start = [(0, ()), *[None] * PIVOTS]
    before, best = start, start
    for at, cost in enumerate(costs):
        now = list(best)
        for k in range(1, PIVOTS + 1):
            if cost is not None and before[k - 1] is not None:
                taken = (before[k - 1][0] + cost, (*before[k - 1][1], at))
                now[k] = taken if now[k] is None else min(now[k], taken)
        before, best = best, now
    return best[PIVOTS][1]


def gram_signatures(words: DataFrame) -> DataFrame:
    """``word, place, pivot, last, letters`` for the prefix grams of every word.

    ``last`` is the rank of the prefix's most common gram, and ``letters`` has a
    bit for each letter of the word.
    Grams are ranked by the number of words that hold them, once for each
    place. The ranks go to every task: Latin letters form some thousand
    bigrams at most, whatever the number of words.
    """
    places = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select(F.explode(F.transform(places, lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    counts = {r.gram: r["count"] for r in grams.groupBy("gram").count().toLocalIterator()}
    order = sorted(counts, key=lambda g: (counts[g], g))
    shared = words.sparkSession.sparkContext.broadcast(({g: i for i, g in enumerate(order)}, counts))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks, frequency = shared.value
        for batch in batches:
            out = []
            for word in batch["word"]:
                held = [ranks[word[i : i + 2]] for i in range(len(word) - 1)]
                last = sorted(held)[PREFIX - 1]
                costs = [frequency[word[i : i + 2]] if r <= last else None for i, r in enumerate(held)]
                chosen = pivots(costs)
                letters = sum(1 << bit for bit in {ord(c) % 63 for c in word})
                out += [(word, i, i in chosen, last, letters) for i, cost in enumerate(costs) if cost is not None]
            yield pd.DataFrame(out, columns=["word", "place", "pivot", "last", "letters"])

    return words.select("word").mapInPandas(sign, "word string, place int, pivot boolean, last int, letters long")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``: every two words one inserted, deleted or replaced character apart, both ways.

    ``words`` has distinct words of at least ``LEAST_LENGTH`` characters.
    """
    start = F.xxhash64(F.lit("start"), F.substring("word", F.lit(1), F.col("place") + 2))
    end = F.xxhash64(F.lit("end"), F.substring("word", F.col("place") + 1, F.length("word")))
    signed = gram_signatures(words).select("word", "pivot", "last", "letters", F.explode(F.array(start, end)).alias("side"))
    signed = stored(signed.withColumn("size", F.length("word")))
    sizes = F.explode(F.sequence(F.col("size") - 1, F.col("size") + 1)).alias("size")
    probes = signed.filter("pivot").select("word", "side", F.col("last").alias("rarer"), F.col("letters").alias("own"), sizes)
    held = signed.select(F.col("word").alias("near"), "side", "size", "last", "letters")
    # One edit adds or takes two letters at most, which is much faster to tell than the distance.
    likely = (F.col("rarer") <= F.col("last")) & (F.bit_count(F.col("own").bitwiseXOR(F.col("letters"))) <= 2)
    one_edit = likely & (F.levenshtein("word", "near", 1) == 1)
    same = [probes[c] == held[c] for c in ("side", "size")]
    pairs = probes.join(held, [*same, one_edit]).select("word", "near")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def spelling_forms(counts: DataFrame) -> DataFrame:
    """The common form of every word, and the root that forms lead to.

    ``counts`` has distinct words and their number ``n``. A word's form is its
    near word with the largest n (the first by code points of equal ones) if
    that is at least twice the word's own n. Columns: word, n, n_near, form,
    form_n, root; a word without a form is its own root.
    """
    counts = stored(counts.select("word", "n"))
    near = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    first = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("first")
    found = near.groupBy("word").agg(F.count("*").alias("n_near"), first)
    enough = -F.col("first.less") >= 2 * F.col("n")
    formed = stored(
        counts.join(found, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(enough, F.col("first.near")).alias("form"),
            F.when(enough, -F.col("first.less")).alias("form_n"),
        )
    )
    roots = _roots(formed.filter("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(links: DataFrame) -> DataFrame:
    """``word, root`` with every root followed to its end.

    Each pass doubles the steps taken. Counts double along the way, so a chain
    has some dozen steps at most and ends after a few passes.
    """
    links = stored(links)
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(links.join(further, "root", "left").select("word", "root", "next"))
        if joined.filter("next is not null").isEmpty():
            return links
        links = joined.select("word", F.coalesce("next", "root").alias("root"))


def document_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants among the words of all stored documents."""
    return spelling_forms(word_counts(text_words(read_corpus(spark, base_dir, "documents"))))
