"""Session sampling: proportional by start hour, or a plain exact sample.

Draws rank sessions by a seeded 64-bit hash of their id, so a fixed seed
gives the same draw again and every set of the quota's size is equally likely
for a random seed. Each rank filter carries a literal upper bound (the
sample size), which lets Spark cut every group to that many rows on the map
side before the shuffle (``WindowGroupLimit``): an hour holding a third of
all sessions still ships at most ``n`` rows per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.times import hour_bucket
from shoplens.operators.sessions import SESSION_METRICS_SQL

SAMPLE_SIZE = 1000
DEFAULT_SEED = 20181126


def draw_key(seed: int):
    """Pseudo-random but reproducible order of sessions."""
    return F.xxhash64(F.lit(seed), F.col("session_id"))


def hourly_quota(sessions: DataFrame, n: int = SAMPLE_SIZE, keys: Sequence[str] = ()) -> DataFrame:
    """Sessions per start hour and the hour's share of an ``n``-session sample:
    ``min(h, floor(h * n / T + 0.5))``. Quotas can be 0 and need not sum to n."""
    hours = sessions.groupBy(*keys, hour_bucket("start_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("session_count")
    )
    if keys:
        total = F.sum("session_count").over(Window.partitionBy(*keys))
    else:
        total = sessions.select(F.count(F.lit(1))).scalar()
    h = F.col("session_count")
    quota = F.least(h, F.floor(h * F.lit(float(n)) / total + 0.5))
    return hours.select(*keys, "hour_start", "session_count", quota.cast("bigint").alias("quota"))


def sample_sessions(
    sessions: DataFrame,
    n: int = SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Exactly each hour's quota of sessions, uniformly without replacement.

    Returns the session rows with ``hour_start``; rows per hour equal the quota.
    """
    quotas = hourly_quota(sessions, n, keys).select(*keys, "hour_start", "quota")
    s = sessions.withColumn("hour_start", hour_bucket("start_time"))
    w = Window.partitionBy(*keys, "hour_start").orderBy(draw_key(seed), F.col("session_id"))
    ranked = s.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    return (
        ranked.join(quotas, [*keys, "hour_start"], "inner")
        .where(F.col("_rank") <= F.col("quota"))
        .drop("_rank", "quota")
    )


def sample_exact(df: DataFrame, n: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` sessions, uniformly without replacement.

    Planned as a distributed top-n (``TakeOrderedAndProject``): each partition
    keeps its ``n`` smallest draw keys, then one small merge.
    """
    return df.orderBy(draw_key(seed), F.col("session_id")).limit(n)


# Reference SQL (DuckDB): sessions per start hour and each hour's quota of 1000.
HOURLY_SESSION_QUOTA_SQL = f"""
WITH s AS ({SESSION_METRICS_SQL}),
h AS (SELECT date_trunc('hour', start_time) AS hour_start, count(*) AS session_count FROM s GROUP BY 1),
t AS (SELECT count(*) AS total FROM s)
SELECT hour_start, session_count,
       CAST(least(session_count, floor(session_count * 1000.0 / total + 0.5)) AS BIGINT) AS quota
FROM h, t
"""
