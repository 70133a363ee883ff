"""Regional views of clicks: city shares per area, the top products per area,
category clicks per area and the most-clicked products overall.

Clicks are matched to cities and products with equi-joins on the dimension
ids; the planner broadcasts a dimension whose measured size is small and
shuffles otherwise. Click counts are aggregated before any join with a
dimension wherever the grouping allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numbers import percent, percent_text
from shoplens.operators.actions import ACTIONS_WITH_KIND_SQL

TOP_PRODUCTS_PER_AREA = 3
TOP_PRODUCTS = 10


def _clicks(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "click").withColumn(
        "category_id", F.get("category_ids", 0)
    )


def clicks_with_area(classified: DataFrame, cities: DataFrame) -> DataFrame:
    """Clicks with ``city_name`` and ``area``; null or unknown cities dropped."""
    return _clicks(classified).join(cities.select("city_id", "city_name", "area"), "city_id", "inner")


def city_remark(city_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys`` group: total clicks and ``'city pct%'`` items joined by
    ``', '``, by city clicks descending, then name."""
    total = F.sum("n").over(Window.partitionBy(*keys))
    with_total = city_counts.withColumn("_total", total)
    item = F.concat(F.col("city_name"), F.lit(" "), percent_text(percent("n", "_total")), F.lit("%"))
    rows = with_total.select(*keys, "_total", F.struct((-F.col("n")).alias("o"), F.col("city_name").alias("c"), item.alias("i")).alias("s"))
    agg = rows.groupBy(*keys).agg(F.max("_total").alias("click_count"), F.collect_list("s").alias("_items"))
    remark: Column = F.concat_ws(", ", F.transform(F.array_sort("_items"), lambda s: s["i"]))
    return agg.select(*keys, "click_count", remark.alias("city_remark"))


def city_click_shares(classified: DataFrame, cities: DataFrame) -> DataFrame:
    """Per area: clicks and each city's share of them as text."""
    per_city = clicks_with_area(classified, cities).groupBy("area", "city_name").agg(F.count(F.lit(1)).alias("n"))
    return city_remark(per_city, ["area"])


def area_top_products(
    classified: DataFrame, cities: DataFrame, products: DataFrame, k: int = TOP_PRODUCTS_PER_AREA
) -> DataFrame:
    """Per area, the ``k`` most-clicked products with names and city shares."""
    clicks = clicks_with_area(classified, cities).where(
        F.col("click_product_id").isNotNull() & (F.col("click_product_id") != -1)
    )
    per_city = clicks.groupBy("area", F.col("click_product_id").alias("product_id"), "city_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_product = per_city.groupBy("area", "product_id").agg(F.sum("n").alias("click_count"))
    w = Window.partitionBy("area").orderBy(F.desc("click_count"), F.asc("product_id"))
    top = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    remarks = city_remark(
        per_city.join(top.select("area", "product_id"), ["area", "product_id"], "left_semi"),
        ["area", "product_id"],
    ).drop("click_count")
    names = products.select("product_id", "product_name")
    return (
        top.join(remarks, ["area", "product_id"], "inner")
        .join(names, "product_id", "left")
        .select(
            "area",
            F.col("rank").cast("int").alias("rank"),
            "product_id",
            "product_name",
            "click_count",
            "city_remark",
        )
    )


def area_category_clicks(classified: DataFrame, cities: DataFrame) -> DataFrame:
    """Clicks and distinct clickers per area and category."""
    return (
        clicks_with_area(classified, cities)
        .groupBy("area", "category_id")
        .agg(F.count(F.lit(1)).alias("click_count"), F.count_distinct("user_id").alias("user_count"))
    )


def top_clicked_products(classified: DataFrame, products: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The ``k`` most-clicked products with names and distinct sessions."""
    clicks = _clicks(classified).where(F.col("click_product_id").isNotNull() & (F.col("click_product_id") != -1))
    per = clicks.groupBy(F.col("click_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("click_count"), F.count_distinct("session_id").alias("session_count")
    )
    w = Window.orderBy(F.desc("click_count"), F.asc("product_id"))
    top = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(products.select("product_id", "product_name"), "product_id", "left").select(
        "product_id", "product_name", "click_count", "session_count", F.col("rank").cast("int").alias("rank")
    )


# Reference SQL (DuckDB) stating what the regional reports return.
CLICKS_WITH_AREA_SQL = f"""
SELECT k.*, ci.city_name, ci.area, k.category_ids[1] AS category_id
FROM ({ACTIONS_WITH_KIND_SQL}) k JOIN city_info ci ON ci.city_id = k.city_id
WHERE k.kind = 'click'
"""

CITY_CLICK_SHARES_SQL = f"""
WITH c AS (SELECT area, city_name, count(*) AS n FROM ({CLICKS_WITH_AREA_SQL}) k GROUP BY 1, 2),
t AS (SELECT *, sum(n) OVER (PARTITION BY area) AS total FROM c)
SELECT area, CAST(any_value(total) AS BIGINT) AS click_count,
  string_agg(city_name || ' ' || printf('%.1f', floor(n / total * 1000 + 0.5) / 10) || '%', ', '
             ORDER BY n DESC, city_name) AS city_remark
FROM t GROUP BY area
"""

AREA_CATEGORY_CLICKS_SQL = f"""
SELECT area, category_id, count(*) AS click_count, count(DISTINCT user_id) AS user_count
FROM ({CLICKS_WITH_AREA_SQL}) k GROUP BY 1, 2
"""

AREA_TOP_PRODUCTS_SQL = f"""
WITH pc AS (
  SELECT area, click_product_id AS product_id, city_name, count(*) AS n
  FROM ({CLICKS_WITH_AREA_SQL}) k
  WHERE click_product_id IS NOT NULL AND click_product_id <> -1
  GROUP BY 1, 2, 3
),
p AS (SELECT area, product_id, sum(n) AS click_count FROM pc GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id) AS rank FROM p),
rem AS (
  SELECT pc.area, pc.product_id,
    string_agg(pc.city_name || ' ' || printf('%.1f', floor(pc.n / r.click_count * 1000 + 0.5) / 10) || '%', ', '
               ORDER BY pc.n DESC, pc.city_name) AS city_remark
  FROM pc JOIN r ON r.area = pc.area AND r.product_id = pc.product_id
  WHERE r.rank <= 3 GROUP BY 1, 2
)
SELECT r.area, CAST(r.rank AS INTEGER) AS rank, r.product_id, pi.product_name,
       CAST(r.click_count AS BIGINT) AS click_count, rem.city_remark
FROM r JOIN rem ON rem.area = r.area AND rem.product_id = r.product_id
LEFT JOIN product_info pi ON pi.product_id = r.product_id
WHERE r.rank <= 3
"""

TOP_CLICKED_PRODUCTS_SQL = f"""
WITH p AS (
  SELECT click_product_id AS product_id, count(*) AS click_count, count(DISTINCT session_id) AS session_count
  FROM ({ACTIONS_WITH_KIND_SQL}) k
  WHERE kind = 'click' AND click_product_id IS NOT NULL AND click_product_id <> -1
  GROUP BY 1
),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY click_count DESC, product_id) AS INTEGER) AS rank FROM p)
SELECT r.product_id, pi.product_name, r.click_count, r.session_count, r.rank
FROM r LEFT JOIN product_info pi ON pi.product_id = r.product_id
WHERE r.rank <= 10
"""
