"""Ad-click reports over parsed clicks: the fraud blacklist, running totals,
top ads per area, and the last hour of clicks per minute.

The blacklist rule is sequential (a user is listed on the click that makes
one of their day-and-ad counts pass the threshold, and everything after it
is dropped), but it reduces to windows: before a user is listed every click
of theirs is accepted, so the crossing click is simply the earliest click,
in click order, that is the ``threshold + 1``-th of its (user, day, ad). The
per-group rank carries a literal limit, so Spark keeps at most
``threshold + 1`` rows per group and map partition before the shuffle; a
user who clicks one ad millions of times never lands in one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.jsonfmt import ordered_json_object
from shoplens.functions.times import format_minute, minute_bucket
from shoplens.sources.adlog import (
    CLICK_ORDER,
    PARSED_CLICKS_SQL,
    clicks_from_records,
    distinct_records,
    rejects_from_records,
)

THRESHOLD = 100
TOP_ADS = 3
WINDOW_MS = 60 * 60 * 1000
SLIDE_MS = 20 * 1000


def listed_user_ids(blacklist: DataFrame) -> DataFrame:
    """Distinct user ids of a stored blacklist (a user may be listed twice)."""
    return blacklist.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def drop_listed_users(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks of users not on the stored blacklist, whatever the click time."""
    return clicks.join(listed_user_ids(blacklist), "user_id", "left_anti").select(*clicks.columns)


def _order_key(prefix: str = "") -> Column:
    return F.struct(*[F.col(prefix + c).alias(c) for c in CLICK_ORDER])


def blacklist_crossings(open_clicks: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Per user that gets listed: ``user_id, listed_day, listed_ad_id,
    listed_at`` and ``_cut``, the click-order key of the crossing click."""
    w = Window.partitionBy("user_id", "day", "ad_id").orderBy(*CLICK_ORDER)
    ranked = open_clicks.select("user_id", "day", "ad_id", *CLICK_ORDER).withColumn(
        "_n", F.row_number().over(w)
    )
    crossing = ranked.where(F.col("_n") <= threshold + 1).where(F.col("_n") == threshold + 1)
    first = crossing.groupBy("user_id").agg(
        F.min(F.struct(*[F.col(c) for c in CLICK_ORDER], F.col("day"), F.col("ad_id"))).alias("c")
    )
    return first.select(
        "user_id",
        F.col("c.day").alias("listed_day"),
        F.col("c.ad_id").alias("listed_ad_id"),
        F.col("c.click_time").alias("listed_at"),
        F.struct(*[F.col("c." + k).alias(k) for k in CLICK_ORDER]).alias("_cut"),
    )


def judge_clicks(
    clicks: DataFrame, blacklist: DataFrame, threshold: int = THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """``(accepted, listings)`` under the feedback blacklist.

    Users on the stored blacklist are listed from the start. Any other user's
    clicks are accepted up to and including their crossing click; later ones
    are dropped on every ad and day. Accepted clicks are never retracted.
    """
    open_clicks = drop_listed_users(clicks, blacklist)
    listings = blacklist_crossings(open_clicks, threshold)
    cut = listings.select("user_id", "_cut")
    accepted = (
        open_clicks.join(cut, "user_id", "left")
        .where(F.col("_cut").isNull() | (_order_key() <= F.col("_cut")))
        .select(*clicks.columns)
    )
    return accepted, listings.drop("_cut")


def blacklist_users_inclusive(clicks: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Users with at least ``threshold`` clicks on one ad in one day, over
    all clicks, with their largest daily ad count."""
    per = clicks.groupBy("user_id", "day", "ad_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per.groupBy("user_id")
        .agg(F.max("n").alias("max_daily_ad_clicks"))
        .where(F.col("max_daily_ad_clicks") >= threshold)
    )


def user_ad_daily_clicks(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("day", "ad_id", "user_id").agg(F.count(F.lit(1)).alias("click_count"))


def ad_click_totals(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("day", "area", "city", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def area_ad_totals(totals: DataFrame) -> DataFrame:
    """City totals summed per day, area and ad."""
    return totals.groupBy("day", "area", "ad_id").agg(F.sum("click_count").alias("click_count"))


def top_ads(totals: DataFrame, keys: Sequence[str] = ("day", "area"), k: int = TOP_ADS) -> DataFrame:
    """The ``k`` most-clicked ads per ``keys``, ties by ad id; adds ``rank``."""
    w = Window.partitionBy(*keys).orderBy(F.desc("click_count"), F.asc("ad_id"))
    return totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def top_ads_json(top: DataFrame, keys: Sequence[str] = ("day", "area")) -> DataFrame:
    """One JSON object per group: ad id to clicks, in rank order."""
    items = F.array_sort(F.collect_list(F.struct("rank", "ad_id", "click_count")))
    entries = F.transform(items, lambda s: F.struct(s["ad_id"].cast("string"), s["click_count"]))
    return top.groupBy(*keys).agg(ordered_json_object(entries).alias("top_ads"))


def ad_minute_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per ad and event minute over the whole history."""
    return clicks.groupBy("ad_id", minute_bucket("click_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("click_count")
    )


def last_hour_as_of(clicks: DataFrame, slide_ms: int = SLIDE_MS) -> Column:
    """End of the slide interval (aligned to the epoch) holding the latest
    click, in epoch milliseconds, as a scalar subquery."""
    latest = F.col("_latest")
    as_of = clicks.select(F.max(F.unix_millis("click_time")).alias("_latest")).select(
        (latest - F.pmod(latest, F.lit(slide_ms)) + slide_ms).alias("as_of")
    )
    return as_of.scalar()


def last_hour_ad_clicks(
    clicks: DataFrame,
    as_of_ms: Column | int | None = None,
    length_ms: int = WINDOW_MS,
    slide_ms: int = SLIDE_MS,
) -> DataFrame:
    """Clicks per ad and minute with ``as_of - length <= click_time < as_of``."""
    if as_of_ms is None:
        as_of = last_hour_as_of(clicks, slide_ms)
    elif isinstance(as_of_ms, int):
        as_of = F.lit(as_of_ms)
    else:
        as_of = as_of_ms
    ms = F.unix_millis("click_time")
    recent = clicks.where((ms >= as_of - length_ms) & (ms < as_of))
    return ad_minute_clicks(recent)


def last_hour_json(minute_counts: DataFrame) -> DataFrame:
    """Per ad, ``{"HH:mm":count,...}`` ordered by the minute as a timestamp,
    so 23:59 comes before 00:00 across midnight."""
    items = F.array_sort(F.collect_list(F.struct("minute", "click_count")))
    entries = F.transform(items, lambda s: F.struct(format_minute(s["minute"]), s["click_count"]))
    return minute_counts.groupBy("ad_id").agg(ordered_json_object(entries).alias("minute_counts"))


def ad_panes(clicks: DataFrame, slide: str = "20 seconds") -> DataFrame:
    """Clicks per ad in tumbling slide-length panes (``pane_start``)."""
    return clicks.groupBy("ad_id", F.window("click_time", slide).alias("w")).agg(
        F.count(F.lit(1)).alias("click_count")
    ).select("ad_id", F.col("w.start").alias("pane_start"), "click_count")


def sliding_ad_clicks(clicks: DataFrame, length_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Per sliding window ``[w, w + length)`` (``w`` a multiple of the slide
    since the epoch), ad and minute: the clicks in both.

    One aggregation counts each (ad, minute) in its slide-length panes
    (three 20-second sub-counts). Each minute row is then expanded, without
    another shuffle, into the windows that overlap it; a window's count for
    the minute is the sum of the panes it covers, and windows covering only
    empty panes are dropped. Every output row is produced exactly once.
    """
    panes_per_minute = 60_000 // slide_ms
    ms = F.unix_millis("click_time")
    minute_ms = ms - F.pmod(ms, F.lit(60_000))
    pane_no = F.floor(F.pmod(ms, F.lit(60_000)) / slide_ms)
    per_minute = clicks.groupBy("ad_id", minute_ms.alias("_m")).agg(
        *[F.count_if(pane_no == j).alias(f"_c{j}") for j in range(panes_per_minute)]
    )
    first = F.col("_m") - length_ms + slide_ms
    last = F.col("_m") + (panes_per_minute - 1) * slide_ms
    expanded = per_minute.select(
        "ad_id", "_m", *[f"_c{j}" for j in range(panes_per_minute)],
        F.explode(F.sequence(first, last, F.lit(slide_ms))).alias("_w"),
    )
    w = F.col("_w")
    count = F.lit(0)
    for j in range(panes_per_minute):
        pane = F.col("_m") + j * slide_ms
        covered = (w <= pane) & (w > pane - length_ms)
        count = count + F.when(covered, F.col(f"_c{j}")).otherwise(F.lit(0))
    return expanded.select(
        F.timestamp_millis("_w").alias("window_start"),
        F.timestamp_millis(w + length_ms).alias("window_end"),
        "ad_id",
        F.timestamp_millis("_m").alias("minute"),
        count.alias("click_count"),
    ).where(F.col("click_count") > 0)


def ad_daily_rollup(accepted: DataFrame) -> DataFrame:
    """Per day and ad: clicks, distinct users, distinct (area, city) pairs."""
    return accepted.groupBy("day", "ad_id").agg(
        F.count(F.lit(1)).alias("click_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("area", "city").alias("city_count"),
    )


def approx_ad_reach(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day and ad: exact clicks and HyperLogLog++ distinct users."""
    return accepted.groupBy("day", "ad_id").agg(
        F.count(F.lit(1)).alias("click_count"),
        F.approx_count_distinct("user_id", rsd).alias("approx_user_count"),
    )


def late_click_profile(raw: DataFrame) -> DataFrame:
    """Per click day: clicks, those over one hour and one day late, and the
    largest delay between click and arrival."""
    clicks = clicks_from_records(distinct_records(raw), extra=["arrival_time"])
    delay = F.col("delay_ms")
    with_delay = clicks.withColumn("delay_ms", F.unix_millis("arrival_time") - F.unix_millis("click_time"))
    return with_delay.groupBy("day").agg(
        F.count(F.lit(1)).alias("click_count"),
        F.count_if(delay > 3_600_000).alias("late_1h_count"),
        F.count_if(delay > 86_400_000).alias("late_1d_count"),
        F.max(delay).alias("max_delay_ms"),
    )


def ad_click_filter_summary(raw: DataFrame, blacklist: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Per UTC arrival day: rows received, redelivered, rejected, accepted and
    dropped for blacklisted users; the four parts sum to the rows.

    Every part is an aggregate to one row per day before the joins.
    """
    day = F.to_date("arrival_time")
    records = distinct_records(raw).withColumn("arrival_day", day)
    clicks = clicks_from_records(records, extra=["arrival_day"])
    accepted, _ = judge_clicks(clicks, blacklist, threshold)

    def per_day(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("arrival_day").agg(F.count(F.lit(1)).alias(name))

    received = raw.groupBy(day.alias("arrival_day")).agg(F.count(F.lit(1)).alias("row_count"))
    rejected = rejects_from_records(records).groupBy(day.alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("rejected_count")
    )
    parts = [per_day(records, "_records"), rejected, per_day(clicks, "_valid"), per_day(accepted, "accepted_count")]
    out = received
    for part in parts:
        out = out.join(part, "arrival_day", "left")
    zero = F.lit(0)
    return out.select(
        "arrival_day",
        "row_count",
        (F.col("row_count") - F.coalesce("_records", zero)).alias("redelivered_count"),
        F.coalesce("rejected_count", zero).alias("rejected_count"),
        F.coalesce("accepted_count", zero).alias("accepted_count"),
        (F.coalesce("_valid", zero) - F.coalesce("accepted_count", zero)).alias("blacklisted_count"),
    )


__all__ = [
    "THRESHOLD",
    "ad_click_filter_summary",
    "ad_click_totals",
    "ad_daily_rollup",
    "ad_minute_clicks",
    "ad_panes",
    "approx_ad_reach",
    "area_ad_totals",
    "blacklist_crossings",
    "blacklist_users_inclusive",
    "drop_listed_users",
    "judge_clicks",
    "last_hour_ad_clicks",
    "last_hour_as_of",
    "last_hour_json",
    "late_click_profile",
    "listed_user_ids",
    "rejects_from_records",
    "sliding_ad_clicks",
    "top_ads",
    "top_ads_json",
    "user_ad_daily_clicks",
]


# Reference SQL (DuckDB) stating what the ad reports return (threshold 100).
CLICKS_OF_UNLISTED_USERS_SQL = f"""
SELECT * FROM ({PARSED_CLICKS_SQL}) c
WHERE user_id NOT IN (SELECT user_id FROM ad_blacklist WHERE user_id IS NOT NULL)
"""

CROSSING_CLICKS_SQL = f"""
WITH o AS ({CLICKS_OF_UNLISTED_USERS_SQL}),
n AS (
  SELECT *, row_number() OVER (
      PARTITION BY user_id, day, ad_id ORDER BY click_time, kafka_partition, kafka_offset) AS rn
  FROM o
),
x AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY click_time, kafka_partition, kafka_offset) AS first
  FROM n WHERE rn = 101
)
SELECT user_id, day, ad_id, click_time, kafka_partition, kafka_offset FROM x WHERE first = 1
"""

ACCEPTED_CLICKS_SQL = f"""
SELECT o.* FROM ({CLICKS_OF_UNLISTED_USERS_SQL}) o
LEFT JOIN ({CROSSING_CLICKS_SQL}) x ON x.user_id = o.user_id
WHERE x.user_id IS NULL
   OR o.click_time < x.click_time
   OR (o.click_time = x.click_time AND (o.kafka_partition < x.kafka_partition
       OR (o.kafka_partition = x.kafka_partition AND o.kafka_offset <= x.kafka_offset)))
"""

NEWLY_LISTED_USERS_SQL = f"""
SELECT user_id, day AS listed_day, ad_id AS listed_ad_id, click_time AS listed_at FROM ({CROSSING_CLICKS_SQL}) x
"""

INCLUSIVE_LISTED_USERS_SQL = f"""
SELECT user_id, max(n) AS max_daily_ad_clicks FROM (
  SELECT user_id, day, ad_id, count(*) AS n FROM ({PARSED_CLICKS_SQL}) c GROUP BY 1, 2, 3
) GROUP BY user_id HAVING max(n) >= 100
"""

USER_AD_DAILY_CLICKS_SQL = f"""
SELECT day, ad_id, user_id, count(*) AS click_count FROM ({ACCEPTED_CLICKS_SQL}) a GROUP BY 1, 2, 3
"""

AD_CLICK_TOTALS_SQL = f"""
SELECT day, area, city, ad_id, count(*) AS click_count FROM ({ACCEPTED_CLICKS_SQL}) a GROUP BY 1, 2, 3, 4
"""

AREA_AD_TOTALS_SQL = f"""
SELECT day, area, ad_id, CAST(sum(click_count) AS BIGINT) AS click_count FROM ({AD_CLICK_TOTALS_SQL}) t
GROUP BY 1, 2, 3
"""

TOP_ADS_PER_AREA_SQL = f"""
SELECT day, area, ad_id, click_count, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day, area ORDER BY click_count DESC, ad_id) AS INTEGER) AS rank
  FROM ({AREA_AD_TOTALS_SQL}) t
) WHERE rank <= 3
"""

AD_MINUTE_CLICKS_SQL = f"""
SELECT ad_id, date_trunc('minute', click_time) AS minute, count(*) AS click_count
FROM ({PARSED_CLICKS_SQL}) c GROUP BY 1, 2
"""

LAST_HOUR_AD_CLICKS_SQL = f"""
WITH c AS ({PARSED_CLICKS_SQL}),
m AS (SELECT max(epoch_ms(click_time)) AS latest FROM c),
a AS (SELECT latest - (((latest % 20000) + 20000) % 20000) + 20000 AS as_of FROM m)
SELECT ad_id, date_trunc('minute', click_time) AS minute, count(*) AS click_count
FROM c, a
WHERE epoch_ms(click_time) >= as_of - 3600000 AND epoch_ms(click_time) < as_of
GROUP BY 1, 2
"""


def hourly_ad_click_curve(accepted: DataFrame) -> DataFrame:
    """Accepted clicks per UTC hour of day (0-23) and area over all days, and
    the number of distinct days contributing, to size stream triggers and
    lateness limits."""
    return accepted.groupBy(F.hour("click_time").alias("hour_of_day"), "area").agg(
        F.count(F.lit(1)).alias("click_count"),
        F.count_distinct("day").alias("day_count"),
    )

LATE_CLICK_PROFILE_SQL = f"""
WITH c AS ({PARSED_CLICKS_SQL}),
r AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, arrival_time FROM ad_log),
d AS (
  SELECT c.day, epoch_ms(r.arrival_time) - epoch_ms(c.click_time) AS delay_ms
  FROM c JOIN r ON r.kafka_partition = c.kafka_partition AND r.kafka_offset = c.kafka_offset
)
SELECT day, count(*) AS click_count,
  count(*) FILTER (WHERE delay_ms > 3600000) AS late_1h_count,
  count(*) FILTER (WHERE delay_ms > 86400000) AS late_1d_count,
  max(delay_ms) AS max_delay_ms
FROM d GROUP BY day
"""

AD_DAILY_ROLLUP_SQL = f"""
SELECT day, ad_id, count(*) AS click_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT [area, city]) AS city_count
FROM ({ACCEPTED_CLICKS_SQL}) a GROUP BY 1, 2
"""

TOP_ADS_PER_CITY_SQL = f"""
SELECT day, area, city, ad_id, click_count, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day, area, city ORDER BY click_count DESC, ad_id) AS INTEGER) AS rank
  FROM ({AD_CLICK_TOTALS_SQL}) t
) WHERE rank <= 3
"""

TOP_ADS_JSON_SQL = f"""
SELECT day, area,
  '{{' || string_agg('"' || CAST(ad_id AS VARCHAR) || '":' || CAST(click_count AS VARCHAR), ',' ORDER BY rank) || '}}'
    AS top_ads
FROM ({TOP_ADS_PER_AREA_SQL}) t GROUP BY day, area
"""

LAST_HOUR_JSON_SQL = f"""
SELECT ad_id,
  '{{' || string_agg('"' || strftime(minute, '%H:%M') || '":' || CAST(click_count AS VARCHAR), ',' ORDER BY minute)
    || '}}' AS minute_counts
FROM ({LAST_HOUR_AD_CLICKS_SQL}) m GROUP BY ad_id
"""

HOURLY_AD_CLICK_CURVE_SQL = f"""
SELECT CAST(hour(click_time) AS INTEGER) AS hour_of_day, area, count(*) AS click_count,
       count(DISTINCT day) AS day_count
FROM ({ACCEPTED_CLICKS_SQL}) a GROUP BY 1, 2
"""

AD_CLICK_FILTER_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM ad_log),
c AS ({PARSED_CLICKS_SQL}),
a AS ({ACCEPTED_CLICKS_SQL}),
s AS (
  SELECT CAST(timezone('UTC', r.arrival_time) AS DATE) AS arrival_day,
         c.kafka_offset IS NOT NULL AS valid, a.kafka_offset IS NOT NULL AS accepted
  FROM r
  LEFT JOIN c ON c.kafka_partition = r.kafka_partition AND c.kafka_offset = r.kafka_offset
  LEFT JOIN a ON a.kafka_partition = r.kafka_partition AND a.kafka_offset = r.kafka_offset
),
n AS (
  SELECT CAST(timezone('UTC', arrival_time) AS DATE) AS arrival_day, count(*) AS row_count FROM ad_log GROUP BY 1
)
SELECT n.arrival_day, n.row_count, n.row_count - count(*) AS redelivered_count,
  count(*) FILTER (WHERE NOT valid) AS rejected_count,
  count(*) FILTER (WHERE accepted) AS accepted_count,
  count(*) FILTER (WHERE valid AND NOT accepted) AS blacklisted_count
FROM n JOIN s ON s.arrival_day = n.arrival_day
GROUP BY n.arrival_day, n.row_count
"""
