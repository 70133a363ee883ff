"""Who visits and who buys, and which ads together reach most users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.actions import ACTIONS_WITH_KIND_SQL
from shoplens.session import spread, stored

GROUPS = ["day", "area", "professional", "gender"]
UNKNOWN = "unknown"
PLANNED_ADS = 10
#: Each of these rows counts in up to 16 subtotals, which one task holds together.
ROWS_PER_TASK = 25_000


def _named(value: Column) -> Column:
    return F.coalesce(F.nullif(value, F.lit("")), F.lit(UNKNOWN))


def _cleaned(name: str) -> Column:
    return _named(F.lower(F.regexp_replace(name, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")))


def audience_report(actions: DataFrame, users: DataFrame, cities: DataFrame) -> DataFrame:
    """Sessions, users and buyers by day, area, profession and gender, with all subtotals.

    ``actions`` carry their ``kind``. In a subtotal, null in a column means all
    its values together; unlisted cities and users, and empty values, are
    ``unknown``. A user listed with several professions or genders counts under each.

    Sessions and users are made distinct before subtotals are formed. Each task
    then has all rows of some ids, counts them in every subtotal and passes on
    only these counts, so no group meets in one task.
    """
    profiles = users.select("user_id", _cleaned("professional").alias("professional"), _cleaned("gender").alias("gender")).distinct()
    areas = cities.select("city_id", _named(F.col("area")).alias("area")).distinct()
    pays = F.coalesce(F.col("kind") == "pay", F.lit(False)).cast("int")
    seen = actions.groupBy(F.to_date("action_ts").alias("day"), "city_id", "user_id", "session_id").agg(F.max(pays).alias("pays"))
    seen = seen.join(areas, "city_id", "left").join(profiles, "user_id", "left").na.fill(UNKNOWN, GROUPS[1:])

    who = F.explode(
        F.array(
            F.struct(F.lit("user").alias("what"), F.col("user_id").cast("string").alias("id"), "pays"),
            F.struct(F.lit("session").alias("what"), F.col("session_id").alias("id"), F.lit(0).alias("pays")),
        )
    )
    counted = seen.select(*GROUPS, who.alias("who")).select(*GROUPS, "who.*")
    counted = stored(counted.groupBy(*GROUPS, "what", "id").agg(F.max("pays").alias("pays")))
    subtotals = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(GROUPS) - 1))).alias("subtotal")
    rows = spread(counted, ROWS_PER_TASK, "what", "id").select("*", subtotals)
    kept = [F.when(F.col("subtotal").bitwiseAND(1 << n) == 0, F.col(c)).alias(c) for n, c in enumerate(GROUPS)]
    once = rows.select(*kept, "what", "id", "pays").groupBy(*GROUPS, "what", "id").agg(F.max("pays").alias("pays"))
    return once.groupBy(*GROUPS).agg(
        F.count(F.when(F.col("what") == "session", F.col("id"))).alias("session_count"),
        F.count(F.when(F.col("what") == "user", F.col("id"))).alias("user_count"),
        F.count(F.when(F.col("pays") == 1, F.col("id"))).alias("buyer_count"),
    )


def ad_reach_plan(accepted: DataFrame, k: int = PLANNED_ADS) -> DataFrame:
    """Up to ``k`` ads, each adding the most users that those before it don't reach; ties by ad_id.

    Every user becomes one row with the ads they clicked. Each choice reads
    these rows once, without moving them, and brings back only the best ad.
    """
    reached = stored(accepted.groupBy("user_id").agg(F.collect_set("ad_id").alias("ads")))
    everyone, total, ads, steps = reached.count(), 0, [], []
    while len(ads) < k:
        left = reached.where(~F.arrays_overlap("ads", F.array(*map(F.lit, ads)))) if ads else reached
        counts = left.select(F.explode("ads").alias("ad_id")).groupBy("ad_id").agg(F.count(F.lit(1)).alias("added"))
        best = counts.orderBy(F.desc("added"), "ad_id").first()
        if best is None:
            break
        ads.append(best.ad_id)
        total += best.added
        steps.append((len(ads), best.ad_id, best.added, total, total / everyone))
    plan = accepted.sparkSession.createDataFrame(
        steps, "rank int, ad_id bigint, added_users bigint, total_users bigint, reach_share double"
    )
    users = reached.select(F.explode("ads").alias("ad_id")).where(F.col("ad_id").isin(ads))
    users = users.groupBy("ad_id").agg(F.count(F.lit(1)).alias("user_count"))
    return plan.join(users, "ad_id").select("rank", "ad_id", "user_count", "added_users", "total_users", "reach_share")


# Reference SQL (DuckDB): distinct counts over every combination of the four columns.
AUDIENCE_REPORT_SQL = f"""
WITH u AS (
  SELECT DISTINCT user_id, coalesce(nullif(lower(trim(professional)), ''), 'unknown') AS professional,
         coalesce(nullif(lower(trim(gender)), ''), 'unknown') AS gender FROM user_info
),
c AS (SELECT DISTINCT city_id, coalesce(nullif(area, ''), 'unknown') AS area FROM city_info),
a AS (
  SELECT CAST(action_ts AS DATE) AS day, coalesce(area, 'unknown') AS area, coalesce(professional, 'unknown') AS professional,
         coalesce(gender, 'unknown') AS gender, session_id, user_id, kind
  FROM ({ACTIONS_WITH_KIND_SQL}) k LEFT JOIN c USING (city_id) LEFT JOIN u USING (user_id)
)
SELECT day, area, professional, gender, count(DISTINCT session_id) AS session_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT user_id) FILTER (WHERE kind = 'pay') AS buyer_count
FROM a GROUP BY CUBE (day, area, professional, gender)
"""
