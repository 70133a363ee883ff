"""Mixing sources to target weights by pivotal dependent rounding.

A source's target gives each of its documents the same expected number of
copies. The fraction above a whole number is rounded by pairs: words move at
random from one document's fraction to the other's until one of them is 0 or
1, so the pair's expected words never change. Documents are paired within
small groups; what is left open in each group meets in the next round, as in a
reduction tree, until one document of each source remains. The words taken
from a source therefore miss its target by at most one document.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.frames import fresh_name, read_corpus, stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
FAN_IN = 200
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """Words to take from each source: source, source_size, n_docs, target.

    Sources by code point, null last, take ``weights`` in turn and share
    ``share`` of all words; a target above ``most`` times the source's size
    stops there and the excess is shared again by weight. Going from the
    source that reaches its limit first, the first one that doesn't reach it
    sets the words per weight of all that follow.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    weighed = weighed.withColumn("most", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    every = Window.partitionBy(F.lit(0))
    left_over = F.sum("source_size").over(every) * share - F.sum("most").over(order) + F.col("most")
    left_weight = F.sum("weight").over(every) - F.sum("weight").over(order) + F.col("weight")
    rated = weighed.withColumn("rate", left_over / left_weight).withColumn("turn", F.row_number().over(order))
    open_ = F.col("rate") * F.col("weight") < F.col("most")
    rate = F.min_by(F.when(open_, F.col("rate")), F.when(open_, F.col("turn"))).over(every)
    target = F.least(F.col("most"), F.coalesce(rate * F.col("weight"), F.col("most")))
    return rated.select("source", "source_size", "n_docs", target.alias("target"))


def _pair(state: Column, unit: Column) -> Column:
    """One step of a group's rounding: the open document meets the next one."""
    a, b = state["open"], unit
    ratio = b["words"] / a["words"]
    up, down = b["p"] * ratio, (1 - b["p"]) * ratio  # what b can give to a, and take from it
    rise, fall = F.least(1 - a["p"], up), F.least(a["p"], down)
    draw = F.pmod(F.xxhash64(a["id"], a["text_hash"], b["id"], b["text_hash"]), F.lit(1 << 40)) / float(1 << 40)
    rises = draw * (rise + fall) < fall
    settled = (a["p"] <= 0) | (a["p"] >= 1)
    a_stops = settled | F.when(rises, 1 - a["p"] <= up).otherwise(a["p"] <= down)
    new_a = F.when(settled, a["p"]).when(rises, a["p"] + rise).otherwise(a["p"] - fall)
    new_b = F.when(settled, b["p"]).when(rises, b["p"] - rise / ratio).otherwise(b["p"] + fall / ratio)
    new_a, new_b = (F.greatest(F.lit(0.0), F.least(F.lit(1.0), p)) for p in (new_a, new_b))
    first, second = a.withField("p", new_a), b.withField("p", new_b)
    done = F.when(a_stops, first.withField("p", F.round(new_a))).otherwise(second.withField("p", F.round(new_b)))
    return F.struct(
        F.when(a_stops, second).otherwise(first).alias("open"), F.concat(state["done"], F.array(done)).alias("done")
    )


def round_fractions(units: DataFrame) -> DataFrame:
    """``units`` (source, groups, unit) with each ``unit.p`` rounded to 0 or 1.

    ``groups`` is how many groups the source's units are dealt to at first;
    ``unit`` has id, text_hash, words, p and what else should be kept. Every
    round leaves one open unit in a group and has ``FAN_IN`` times fewer groups.
    """
    settled, level = [], 0
    while True:
        group = F.pmod(F.xxhash64("unit.id", "unit.text_hash", F.lit(level)), F.col("groups"))
        grouped = units.groupBy("source", "groups", group.alias("group")).agg(
            F.array_sort(F.collect_list("unit")).alias("members")
        )
        start = F.struct(F.col("members")[0].alias("open"), F.slice("members", 1, 0).alias("done"))
        folded = F.aggregate(F.slice("members", 2, F.greatest(F.size("members") - 1, F.lit(0))), start, _pair)
        state = stored(grouped.select("source", "groups", folded.alias("state")))
        settled.append(state.select("source", F.explode("state.done").alias("unit")))
        last = state.filter("groups = 1").select("source", F.col("state.open").alias("unit"))
        draw = F.pmod(F.xxhash64("unit.id", "unit.text_hash"), F.lit(1 << 40)) / float(1 << 40)
        settled.append(last.withColumn("unit", F.col("unit").withField("p", (draw < F.col("unit.p")).cast("double"))))
        units = state.filter("groups > 1").select(
            "source", F.ceil(F.col("groups") / FAN_IN).alias("groups"), F.col("state.open").alias("unit")
        )
        level += 1
        if units.isEmpty():
            return reduce(DataFrame.unionByName, settled)


def mix(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES
) -> DataFrame:
    """How often the mix takes each document, by words.

    Columns: source, doc_id, text_hash, n_rows, size, source_size, target, copies.
    Rows that repeat a source, id and text are one unit of ``n_rows`` rows,
    taken equally often. A document without words is taken no time; a null
    text has none. Reruns over the same rows agree.
    """
    counted = docs.select(
        "source",
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    rows = stored(counted.groupBy("source", "doc_id", "text_hash", "size").agg(F.count("*").alias("n_rows")))
    sizes = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "of")
    placed = rows.join(targets, F.col("source").eqNullSafe(F.col("of")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = placed.withColumn("whole", F.floor(expected)).withColumn("p", expected - F.floor(expected))
    kept = ("size", "n_rows", "source_size", "target", "whole")
    unit = F.struct(
        F.coalesce("doc_id", F.lit(-1)).alias("id"),
        "text_hash",
        (F.col("size") * F.col("n_rows")).cast("double").alias("words"),
        "p",
        "doc_id",
        *kept,
    )
    groups = F.ceil(F.col("n_docs") / FAN_IN).alias("groups")
    has_fraction = (F.col("size") > 0) & (F.col("p") > 0)
    rounded = round_fractions(placed.filter(has_fraction).select("source", groups, unit.alias("unit")))
    whole = placed.filter(~has_fraction).withColumn("p", F.lit(0.0))
    whole = whole.withColumn("whole", F.when(F.col("size") > 0, F.col("whole")).otherwise(0))
    columns = ["source", "doc_id", "text_hash", *kept, "p"]
    every = rounded.select("source", "unit.*").select(columns).unionByName(whole.select(columns))
    return every.withColumn("copies", (F.col("whole") + F.col("p")).cast("int")).drop("whole", "p")


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: each document as often as it is taken, numbered by ``copy``.

    If ``docs`` has a column of that name, the number's name gets underscores.
    The join is by sort and merge at every size, as half of all texts take part.
    """
    picks = mix(docs, **how).filter("copies > 0").select(F.struct("source", "doc_id", "text_hash").alias("picked"), "copies")
    packed = docs.select(
        F.struct(*docs.columns).alias("r"), F.struct("source", "doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    )
    joined = packed.join(picks.hint("merge"), F.col("key").eqNullSafe(F.col("picked")))
    number = F.explode(F.sequence(F.lit(1), "copies")).alias("number")
    return joined.select("r", number).select("r.*", F.col("number").alias(fresh_name(docs, "copy")))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken from each stored document by the standard mix."""
    mixed = mix(read_corpus(spark, base_dir, "documents"))
    each = F.explode(F.array_repeat(F.lit(0), F.col("n_rows").cast("int")))
    taken = (F.col("copies") * F.col("size")).cast("long").alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, each.alias("row")).drop("row")
