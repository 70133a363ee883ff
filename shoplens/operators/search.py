"""Search keywords: how often they are used and how often a click follows,
with case, width and spacing differences merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import normalise_keyword
from shoplens.operators.actions import is_click
from shoplens.operators.asof import latest_before


def normalised_keywords(searches: DataFrame) -> DataFrame:
    """``search_keyword, keyword`` for each distinct raw keyword that is not empty
    when normalised, so the Python normaliser sees each of them once."""
    return (
        searches.select("search_keyword")
        .distinct()
        .withColumn("keyword", normalise_keyword("search_keyword"))
        .where(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
    )


def search_keyword_counts(actions: DataFrame) -> DataFrame:
    """``keyword, search_count, session_count`` per normalised keyword.

    Searches are first counted per raw keyword and session (map-side
    partial aggregation); normalised keywords are then joined and rolled up.
    """
    searches = actions.where(F.col("search_keyword").isNotNull())
    per_session = searches.groupBy("search_keyword", "session_id").agg(F.count(F.lit(1)).alias("_n"))
    merged = per_session.join(normalised_keywords(searches), "search_keyword", "inner").groupBy("keyword", "session_id").agg(
        F.sum("_n").alias("_n")
    )
    return merged.groupBy("keyword").agg(
        F.sum("_n").alias("search_count"), F.count(F.lit(1)).alias("session_count")
    )


def search_click_through(actions: DataFrame) -> DataFrame:
    """Per normalised keyword its searches, those that led to a click, and their share.

    A click belongs to the latest search of its session at or before it, and to
    all searches of that second. So searches and clicks are reduced to their
    seconds before they meet; which seconds were clicked is joined back to the
    searches, counted per raw keyword.
    """
    searches = actions.where(F.col("search_keyword").isNotNull())
    seconds = searches.groupBy("session_id", "action_ts", "search_keyword").agg(F.count(F.lit(1)).alias("n"))
    marks = searches.select("session_id", F.struct("action_ts").alias("mark")).distinct()
    clicks = actions.where(is_click()).select("session_id", F.col("action_ts").alias("at")).distinct()
    clicked = (
        latest_before(clicks, marks, ["session_id"])
        .where(F.col("mark").isNotNull())
        .select("session_id", F.col("mark.action_ts").alias("action_ts"), F.lit(True).alias("clicked"))
        .distinct()
    )
    counts = (
        seconds.join(clicked, ["session_id", "action_ts"], "left")
        .groupBy("search_keyword")
        .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("clicked"), F.col("n")).otherwise(0)).alias("led"))
    )
    totals = counts.join(normalised_keywords(searches), "search_keyword").groupBy("keyword")
    return totals.agg(
        F.sum("n").alias("search_count"),
        F.sum("led").alias("clicked_count"),
        (F.sum("led") / F.sum("n")).alias("click_rate"),
    )
