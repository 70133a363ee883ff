"""Products to show each user next, learned from what people look at and buy together.

Every click, order and payment shows interest in a product. Two products are
linked if far more sessions show interest in both than chance would give. A
product's score for a user is its share of sessions, averaged over sessions like
those that held the products of the user's history. Only linked and generally
popular products are scored, never every product for every user; where history
tells nothing, the popular ones remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.ids import split_ids
from shoplens.functions.times import hour_bucket
from shoplens.operators.actions import is_click
from shoplens.operators.baskets import pair_counts
from shoplens.session import stored

TOP_PRODUCTS = 10
LINKS = 50
LEAST_DEVIATIONS = 4.0
PRIOR_SESSIONS = 1.0
ROUNDING = 1e-9


def product_interest(actions: DataFrame) -> DataFrame:
    """``user_id, session_id, hour, product_id``, once however often interest was shown."""
    clicked = F.when(is_click() & (F.col("click_product_id") != -1), F.array("click_product_id"))
    lists = [clicked, split_ids("order_product_ids"), split_ids("pay_product_ids")]
    products = F.concat(*[F.coalesce(c, F.array().cast("array<bigint>")) for c in lists])
    hour = hour_bucket("action_ts").alias("hour")
    return actions.select("user_id", "session_id", hour, F.explode(products).alias("product_id")).distinct()


def product_links(interest: DataFrame, links: int = LINKS) -> tuple[DataFrame, DataFrame]:
    """``(popularity, links)``: product_id and ``popular``; product_id, linked_id and ``affinity``.

    ``affinity`` is by what share a session with one product is likelier than
    others to hold the other.

    What a session shows interest in within an hour counts together, so that a
    crawler's endless session is no single set. A pair is linked if it occurs
    ``LEAST_DEVIATIONS`` standard deviations more often than two independent
    products would; each product keeps its ``links`` strongest ones.
    """
    sets = interest.groupBy("session_id", "hour").agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    sets = sets.groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    sizes = interest.groupBy("product_id").agg(F.count(F.lit(1)).alias("size"))
    total = F.broadcast(interest.select("session_id", "hour").distinct().agg(F.count(F.lit(1)).alias("total")))
    sizes = sizes.join(total)
    popularity = sizes.select("product_id", (F.col("size") / F.col("total")).alias("popular"))
    both = pair_counts(sets).join(sizes.withColumnsRenamed({"product_id": "a", "size": "size_a"}), "a").join(
        sizes.select(F.col("product_id").alias("b"), F.col("size").alias("size_b")), "b"
    )
    chance = F.col("size_a") * F.col("size_b") / F.col("total")
    far = (F.col("pair_count") - chance) / F.sqrt(chance) >= LEAST_DEVIATIONS
    affinity = ((F.col("pair_count") + PRIOR_SESSIONS) / (chance + PRIOR_SESSIONS) - 1).alias("affinity")
    found = both.where(far).select("a", "b", affinity)
    found = found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b"), "affinity"))
    order = Window.partitionBy("a").orderBy(F.desc("affinity"), "b")
    strongest = found.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= links)
    return popularity, strongest.select(F.col("a").alias("product_id"), F.col("b").alias("linked_id"), "affinity")


def reaching_links(links: DataFrame, popularity: DataFrame, least: DataFrame) -> DataFrame:
    """The links to products that some user's history can raise to a score of ``least``.

    A user's affinity to a product is an average over the history, so it never
    exceeds the strongest link to that product. Where even that link leaves a
    product below ``least``, none of its links can change what anyone is shown.
    """
    most = links.groupBy("linked_id").agg(F.max("affinity").alias("most"))
    reached = most.join(popularity, F.col("linked_id") == F.col("product_id")).join(F.broadcast(least))
    reached = reached.where(F.col("popular") * (1 + F.col("most")) * (1 + ROUNDING) >= F.col("least"))
    return links.join(reached.select("linked_id"), "linked_id", "left_semi")


def product_recommendations(actions: DataFrame, products: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The ``k`` best products of the product table for every user with an action.

    Columns: user_id, product_id, product_name, score, rank; ties by product id.
    Everyone can be shown the ``k`` most popular products, so only links that can
    lift a product to the last of these are followed from users' histories.
    """
    interest = stored(product_interest(actions))
    popularity, links = map(stored, product_links(interest))
    known = popularity.join(products.select("product_id", "product_name"), "product_id")
    # The k most popular products are one row, whatever the size of the table.
    top = known.orderBy(F.desc("popular"), "product_id").limit(k)
    least = top.agg(F.when(F.count(F.lit(1)) == k, F.min("popular")).otherwise(0.0).alias("least"))
    top = top.agg(F.collect_list("product_id").alias("top"))
    users = actions.select("user_id").distinct().join(F.broadcast(top))
    general = users.select("user_id", F.explode("top").alias("product_id"), F.lit(0.0).alias("affinity"))
    history = interest.select("user_id", "product_id").distinct()
    sizes = history.groupBy("user_id").agg(F.count(F.lit(1)).alias("size"))
    links = reaching_links(links, popularity, least)
    linked = history.join(links, "product_id").groupBy("user_id", F.col("linked_id").alias("product_id"))
    linked = linked.agg(F.sum("affinity").alias("affinity")).join(sizes, "user_id")
    linked = linked.select("user_id", "product_id", (F.col("affinity") / F.col("size")).alias("affinity"))
    raised = general.unionByName(linked).groupBy("user_id", "product_id").agg(F.sum("affinity").alias("affinity"))
    scored = raised.join(known, "product_id").withColumn("score", F.col("popular") * (1 + F.col("affinity")))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("user_id", "product_id", "product_name", "score", "rank")
