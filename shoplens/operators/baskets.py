"""Products that belong together, counted over sets such as orders.

A set of k products has k(k-1)/2 pairs. Equal sets are counted first and paired
once. Sets larger than ``SLICE`` are cut into slices, and every two slices are
paired in a task of their own, so that an order with thousands of products is
counted exactly and no task holds all of its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.ids import split_ids
from shoplens.operators.actions import VALID_ACTIONS_SQL

SLICE = 64
TOP_OTHERS = 10


def order_sets(actions: DataFrame) -> DataFrame:
    """``items, n``: the distinct products of each order, and how many orders have just these."""
    items = F.array_sort(F.array_distinct(split_ids("order_product_ids")))
    return actions.select(items.alias("items")).where(F.size("items") > 0).groupBy("items").agg(F.count(F.lit(1)).alias("n"))


def pair_counts(sets: DataFrame, size: int = SLICE) -> DataFrame:
    """``a, b, pair_count`` for every two items a < b that occur in a set together.

    ``sets`` has ``items``, a sorted array of distinct ids, and ``n``, the number
    of times the set counts.
    """
    small = sets.where(F.size("items") <= size).select(F.col("items").alias("x"), F.col("items").alias("y"), "n")
    last = F.floor((F.size("items") - 1) / F.lit(size)).cast("int")
    large = sets.where(F.size("items") > size).select("items", "n", F.explode(F.sequence(F.lit(0), last)).alias("i"))
    large = large.select("items", "n", "i", F.explode(F.sequence(F.col("i"), last)).alias("j"))
    part = [F.slice("items", F.col(c) * size + 1, F.lit(size)).alias(name) for c, name in (("i", "x"), ("j", "y"))]
    large = large.select(*part, "n").repartition(F.xxhash64("x", "y"))
    pairs = small.unionByName(large).select("n", "y", F.explode("x").alias("a")).select("n", "a", F.explode("y").alias("b"))
    return pairs.where("a < b").groupBy("a", "b").agg(F.sum("n").alias("pair_count"))


def products_ordered_together(actions: DataFrame, k: int = TOP_OTHERS) -> DataFrame:
    """For each product the ``k`` others most often in the same order, ties by id."""
    sets = order_sets(actions)
    orders = sets.select(F.explode("items").alias("product_id"), "n").groupBy("product_id").agg(F.sum("n").alias("order_count"))
    both_ways = F.explode(F.array(F.struct(F.col("a").alias("p"), F.col("b").alias("q")), F.struct(F.col("b").alias("p"), F.col("a").alias("q"))))
    pairs = pair_counts(sets).select("pair_count", both_ways.alias("s")).select(
        F.col("s.p").alias("product_id"), F.col("s.q").alias("other_product_id"), "pair_count"
    )
    order = Window.partitionBy("product_id").orderBy(F.desc("pair_count"), "other_product_id")
    top = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(orders, "product_id").select(
        "product_id",
        "other_product_id",
        "pair_count",
        "order_count",
        (F.col("pair_count") / F.col("order_count")).alias("order_share"),
        "rank",
    )


# Reference SQL (DuckDB).
PRODUCTS_ORDERED_TOGETHER_SQL = f"""
WITH o AS (
  SELECT row_number() OVER () AS id,
         unnest(list_distinct(list_filter(list_transform(string_split(order_product_ids, ','),
           lambda x: TRY_CAST(trim(x) AS BIGINT)), lambda x: x IS NOT NULL))) AS p
  FROM ({VALID_ACTIONS_SQL}) a
),
c AS (SELECT x.p, y.p AS q, count(*) AS n FROM o x JOIN o y ON x.id = y.id AND x.p <> y.p GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY p ORDER BY n DESC, q) AS INTEGER) AS rank FROM c),
t AS (SELECT p, count(*) AS orders FROM o GROUP BY p)
SELECT p AS product_id, q AS other_product_id, n AS pair_count, orders AS order_count, n / orders AS order_share, rank
FROM r JOIN t USING (p) WHERE rank <= 10
"""
