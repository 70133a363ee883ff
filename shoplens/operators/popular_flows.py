"""Page flows that many sessions walk, of any length."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.times import hour_bucket
from shoplens.session import stored

LEAST_PERCENT = 1
LEAST_SESSIONS = 2
BLOCK = 64


def page_blocks(actions: DataFrame, size: int = BLOCK) -> DataFrame:
    """``session, block, pages, more``: the pages of each session by time, ties by page, at most ``size`` a row.

    Blocks of a session are numbered from 1; ``more`` is true if another one
    follows. Actions are ordered within hours, and hours by their blocks, so
    that a very long session is spread over many tasks. ``session`` is a number
    that holds for one run. Actions without a session_id form one session.
    """
    session = F.coalesce(F.concat(F.lit("s"), "session_id"), F.lit("")).alias("session")
    rows = actions.select(session, hour_bucket("action_ts").alias("hour"), "action_ts", "page_id")
    in_hour = F.row_number().over(Window.partitionBy("session", "hour").orderBy("action_ts", "page_id"))
    rows = rows.withColumn("place", in_hour).withColumn("part", F.floor((F.col("place") - 1) / size))
    placed = F.sort_array(F.collect_list(F.struct("place", "page_id")))
    blocks = rows.groupBy("session", "hour", "part").agg(F.transform(placed, lambda x: x["page_id"]).alias("pages"))
    blocks = blocks.repartition("session").withColumn("number", F.monotonically_increasing_id())
    in_session = Window.partitionBy("session").orderBy("hour", "part")
    return blocks.select(
        F.min("number").over(Window.partitionBy("session")).alias("session"),
        F.row_number().over(in_session).alias("block"),
        "pages",
        F.lead("part").over(in_session).isNotNull().alias("more"),
    )


def _longer(runs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each run with the page after it, if there is one; only runs that end with their block look for the next."""
    following = blocks.where("block > 1").select("session", "block", F.col("pages").alias("after"), "more")
    ended = runs.where((F.size("after") == 0) & F.col("more")).select("session", (F.col("block") + 1).alias("block"), "flow")
    runs = runs.where(F.size("after") > 0).unionByName(ended.join(following, ["session", "block"]))
    page = F.get("after", F.lit(0))
    flow = F.concat_ws(",", "flow", page.cast("string")).alias("flow")
    return runs.where(page.isNotNull()).select("session", "block", flow, F.slice("after", 2, BLOCK).alias("after"), "more")


def popular_page_flows(actions: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Runs of two or more pages that at least ``least_percent`` of all sessions walk, and two at least.

    Columns: page_flow (page ids joined by commas), page_count, session_count,
    session_share. A page missing in the log belongs to no flow.

    A flow is popular only if both flows without its first and its last page
    are. So popular flows grow page by page, and only places where one starts
    are looked at again; each carries the pages after it, so that the log is
    not joined with itself. One length has at most 100 / ``least_percent``
    popular flows for each action of an average session, few enough to broadcast.
    """
    blocks = stored(page_blocks(actions))
    sessions = blocks.where("block = 1").count()
    places = F.transform(
        F.sequence(F.lit(1), F.size("pages")),
        lambda i: F.struct(F.get("pages", i - 1).cast("string").alias("flow"), F.slice("pages", i + 1, BLOCK).alias("after")),
    )
    runs = blocks.select("session", "block", F.explode(places).alias("run"), "more")
    runs = runs.select("session", "block", "run.*", "more").where("flow is not null")
    found, length = [], 1
    while True:
        walked = runs.select("flow", "session").distinct().groupBy("flow").agg(F.count(F.lit(1)).alias("session_count"))
        enough = (F.col("session_count") >= LEAST_SESSIONS) & (F.col("session_count") * 100 >= least_percent * sessions)
        popular = stored(walked.where(enough).withColumn("page_count", F.lit(length)))
        if length > 1:
            found.append(popular)
        if length > 1 and popular.isEmpty():
            break
        flows = F.broadcast(popular.select("flow"))
        longer = _longer(runs.join(flows, "flow", "left_semi"), blocks)
        longer = longer.withColumn("rest", F.regexp_replace("flow", "^[^,]*,", ""))
        runs = stored(longer.join(flows.withColumnRenamed("flow", "rest"), "rest", "left_semi").drop("rest"))
        length += 1
    share = (F.col("session_count") / F.lit(sessions)).alias("session_share")
    return reduce(DataFrame.unionByName, found).select(F.col("flow").alias("page_flow"), "page_count", "session_count", share)
