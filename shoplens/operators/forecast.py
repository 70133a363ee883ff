"""How likely each user is to pay soon, learned from what users did before."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import stored

AHEAD_DAYS = 3
CUTOFFS = 5
HABITS = ["visits", "active_days", "payments", "last_visits"]
PRIOR_DAYS = 7.0
RIDGE = 1e-3


def user_examples(actions: DataFrame, ahead: int = AHEAD_DAYS, cutoffs: int = CUTOFFS) -> DataFrame:
    """What each user did before several moments, and whether they paid in the ``ahead`` days after.

    Columns: user_id, back (days from the moment to the end of the log; 0 is
    the end itself), paid and the ``HABITS`` as logarithms of daily rates.
    ``actions`` carry ``age``, their whole days before the end, and ``kind``.
    Rates count as if everyone had ``PRIOR_DAYS`` days of average behaviour
    before the log, so that short and long logs give like figures.
    """
    is_pay = F.coalesce(F.col("kind") == "pay", F.lit(False)).cast("int")
    visits = actions.groupBy("user_id", "age", "session_id").agg(F.sum(is_pay).alias("pays"))
    days = visits.groupBy("user_id", "age").agg(F.count(F.lit(1)).alias("visits"), F.sum("pays").alias("pays"))
    moments = F.array(F.lit(0), *[F.lit(ahead + i) for i in range(cutoffs)])
    seen = days.withColumn("back", F.explode(moments))
    before, after = F.col("age") >= F.col("back"), F.col("age").between(F.col("back") - ahead, F.col("back") - 1)

    def total(value, when):
        return F.sum(F.when(when, value).otherwise(0))

    users = seen.groupBy("user_id", "back").agg(
        total(F.col("visits"), before).alias("visits"),
        total(F.lit(1), before).alias("active_days"),
        total(F.col("pays"), before).alias("payments"),
        total(F.col("visits"), F.col("age").between(F.col("back"), F.col("back") + ahead - 1)).alias("last_visits"),
        F.max((after & (F.col("pays") > 0)).cast("double")).alias("paid"),
    )
    users = stored(users.where("visits > 0"))
    span = actions.agg(F.max("age")).first()[0] or 0
    usual = users.where("back = 0").agg(*[F.avg(c).alias(c) for c in HABITS]).first()
    length = {c: F.lit(ahead) if c == "last_visits" else span + 1 - F.col("back") for c in HABITS}
    usual_rate = {c: (usual[c] or 0) / (ahead if c == "last_visits" else span + 1) for c in HABITS}
    rates = {c: F.log((F.col(c) + PRIOR_DAYS * usual_rate[c] + 1e-3) / (length[c] + PRIOR_DAYS)) for c in HABITS}
    return users.withColumns(rates)


def payment_forecast(classified: DataFrame) -> DataFrame:
    """``user_id, as_of, pay_probability``: will the user pay within three days of the log's end?

    ``classified`` are all actions with their ``kind``, null for other ones. A
    logistic regression learns from what users had done by several earlier
    moments and who paid in the three days after each. A log too short for
    that, or one in which nobody or everybody paid, gives everyone the share
    that paid, as if one more had and one more hadn't.
    """
    as_of = classified.agg(F.max("action_ts")).first()[0]
    end = F.lit(as_of).cast("timestamp")
    age = F.floor((F.unix_seconds(end) - F.unix_seconds("action_ts")) / 86400)
    examples = user_examples(classified.withColumn("age", age))
    past, now = examples.where("back > 0"), examples.where("back = 0")
    n, paid = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("paid"), F.lit(0.0))).first()
    if 0 < paid < n:
        rows = VectorAssembler(inputCols=HABITS, outputCol="habits").transform(past)
        model = LogisticRegression(featuresCol="habits", labelCol="paid", regParam=RIDGE).fit(rows)
        odds = sum((F.col(c) * float(w) for c, w in zip(HABITS, model.coefficients, strict=True)), F.lit(model.intercept))
        probability = 1 / (1 + F.exp(-odds))
    else:
        probability = F.lit((paid + 1) / (n + 2))
    return now.select("user_id", end.alias("as_of"), probability.alias("pay_probability"))
