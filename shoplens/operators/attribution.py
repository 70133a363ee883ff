"""Which ads lead to sales: payments credited to the last ad clicked before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.actions import ACTIONS_WITH_KIND_SQL
from shoplens.operators.ads import ACCEPTED_CLICKS_SQL
from shoplens.operators.asof import latest_before
from shoplens.sources.adlog import CLICK_ORDER


def ad_payment_attribution(accepted: DataFrame, classified: DataFrame) -> DataFrame:
    """Per ad its accepted clicks, those that earned payments, the payments and their payers.

    A payment counts for the last accepted click of the same user at or before
    it, however long before. Payments of one user and second are counted
    before they meet clicks, and everything is summed per ad and user before
    it is summed per ad.
    """
    payments = (
        classified.where(F.col("kind") == "pay")
        .groupBy("user_id", F.col("action_ts").alias("at"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    click = F.struct(*CLICK_ORDER, "ad_id")
    credited = latest_before(payments, accepted.select("user_id", click.alias("mark")), ["user_id"])
    per_click = credited.where(F.col("mark").isNotNull()).groupBy("user_id", "mark").agg(F.sum("n").alias("n"))
    earned = per_click.groupBy("user_id", F.col("mark.ad_id").alias("ad_id")).agg(
        F.count(F.lit(1)).alias("paying"), F.sum("n").alias("payments")
    )
    clicked = accepted.groupBy("user_id", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    per_user = clicked.join(earned, ["user_id", "ad_id"], "left")
    paying_clicks = F.coalesce(F.sum("paying"), F.lit(0))
    return per_user.groupBy("ad_id").agg(
        F.sum("clicks").alias("click_count"),
        paying_clicks.alias("paying_click_count"),
        F.coalesce(F.sum("payments"), F.lit(0)).alias("payment_count"),
        F.count("payments").alias("payer_count"),
        (paying_clicks / F.sum("clicks")).alias("conversion_rate"),
    )


# Reference SQL (DuckDB): every payment looks through all earlier clicks of its user.
AD_PAYMENT_ATTRIBUTION_SQL = f"""
WITH c AS ({ACCEPTED_CLICKS_SQL}),
p AS (SELECT row_number() OVER () AS payment, user_id, action_ts FROM ({ACTIONS_WITH_KIND_SQL}) k WHERE kind = 'pay'),
credit AS (
  SELECT payment, p.user_id,
         arg_max((c.kafka_partition, c.kafka_offset), (c.click_time, c.kafka_partition, c.kafka_offset)) AS record,
         arg_max(c.ad_id, (c.click_time, c.kafka_partition, c.kafka_offset)) AS ad_id
  FROM p JOIN c ON c.user_id = p.user_id AND c.click_time <= p.action_ts
  GROUP BY ALL
),
earned AS (
  SELECT ad_id, count(DISTINCT record) AS paying, count(*) AS payments, count(DISTINCT user_id) AS payers
  FROM credit GROUP BY ad_id
)
SELECT c.ad_id, count(*) AS click_count, coalesce(any_value(paying), 0) AS paying_click_count,
       coalesce(any_value(payments), 0) AS payment_count, coalesce(any_value(payers), 0) AS payer_count,
       coalesce(any_value(paying), 0) / count(*) AS conversion_rate
FROM c LEFT JOIN earned e ON e.ad_id = c.ad_id
GROUP BY c.ad_id
"""
