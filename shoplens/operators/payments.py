"""Which orders get paid: every ordered product matched to its payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.ids import has_ids, split_ids
from shoplens.functions.times import hour_bucket


def order_payments(actions: DataFrame) -> DataFrame:
    """Each product of an order with the payment that settles it: user_id, product_id, ordered_at, paid_at.

    A payment settles the user's earliest open order of the product, or nothing
    if none is open; ``paid_at`` is null while an order is open. Repeated rows
    are one action.

    Orders and payments of a user and product form a queue. Its length and the
    payments that found it empty follow from running sums, so the n-th order
    meets the n-th payment that settled something without a walk over the rows.
    Sums run within hours first and then over one row an hour, so that a heavy
    user is spread over many tasks.
    """
    ordered, paid = split_ids("order_product_ids"), split_ids("pay_product_ids")
    rows = actions.where(has_ids(ordered) | has_ids(paid)).distinct()

    def listed(ids: Column, step: int) -> DataFrame:
        product = F.explode(F.array_distinct(ids)).alias("product_id")
        return rows.select("user_id", product, F.col("action_ts").alias("at"), F.lit(step).alias("step"))

    events = listed(ordered, 1).unionByName(listed(paid, -1)).withColumn("hour", hour_bucket("at"))
    queue, is_order = ["user_id", "product_id"], F.col("step") == 1
    in_hour = Window.partitionBy(*queue, "hour").orderBy("at", F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    walked = events.withColumns({"open": F.sum("step").over(in_hour), "orders": F.count_if(is_order).over(in_hour)})
    walked = walked.withColumn("low", F.min("open").over(in_hour))

    earlier = Window.partitionBy(*queue).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = walked.groupBy(*queue, "hour").agg(
        F.sum("step").alias("open"), F.count_if(is_order).alias("orders"), F.min("low").alias("low")
    )
    hours = hours.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("open", "orders")})
    low_before = F.coalesce(F.min(F.col("open_before") + F.col("low")).over(earlier), F.lit(0))
    hours = hours.select(*[F.col(c).alias(f"_{c}") for c in (*queue, "hour")], "open_before", "orders_before", low_before.alias("low_before"))

    same = F.col("user_id").eqNullSafe(F.col("_user_id")) & (F.col("product_id") == F.col("_product_id")) & (F.col("hour") == F.col("_hour"))
    orders = F.col("orders_before") + F.col("orders")
    payments = orders - F.col("open_before") - F.col("open")
    wasted = -F.least(F.lit(0), F.col("low_before"), F.col("open_before") + F.col("low"))
    numbered = walked.join(hours, same).withColumn("number", F.when(is_order, orders).otherwise(payments - wasted))
    # A payment that settles nothing repeats the number of the one before it.
    pairs = numbered.groupBy(*queue, "number").agg(
        F.min(F.when(is_order, F.col("at"))).alias("ordered_at"), F.min(F.when(~is_order, F.col("at"))).alias("paid_at")
    )
    return pairs.where("ordered_at is not null").select(*queue, "ordered_at", "paid_at")
