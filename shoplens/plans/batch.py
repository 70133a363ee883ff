"""Batch jobs: one function per report, each ``(spark, base_dir) -> DataFrame``.

Defaults are the shop's standard parameters: flow 1..7, sample size 1000,
blacklist threshold 100, top 10 categories and top 3 ads.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import actions as A
from shoplens.operators import ads as AD
from shoplens.operators import attribution as AT
from shoplens.operators import audience as AU
from shoplens.operators import baskets as B
from shoplens.operators import categories as C
from shoplens.operators import forecast as FO
from shoplens.operators import journeys as JO
from shoplens.operators import jsondocs as J
from shoplens.operators import pageflow as P
from shoplens.operators import payments as PA
from shoplens.operators import popular_flows as PF
from shoplens.operators import quality as Q
from shoplens.operators import recommendations as RC
from shoplens.operators import regions as R
from shoplens.operators import sampling as S
from shoplens.operators import search as K
from shoplens.operators import sessions as SE
from shoplens.plans import reports as RP
from shoplens.session import use_utc, work_dir
from shoplens.sources import actions as SA
from shoplens.sources import adlog as L
from shoplens.sources import sinks
from shoplens.sources import tasks as T
from shoplens.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, name)


def _actions(spark, base_dir):
    return A.valid_actions(_t(spark, base_dir, "user_visit_action"))


def _sessions(spark, base_dir):
    return SE.session_metrics(_actions(spark, base_dir))


def _classified(spark, base_dir):
    return A.classify_actions(_actions(spark, base_dir))


def _clicks(spark, base_dir):
    clicks, _ = L.parse_ad_log(_t(spark, base_dir, "ad_log"))
    return clicks


def _judged(spark, base_dir, threshold=AD.THRESHOLD):
    return AD.judge_clicks(_clicks(spark, base_dir), _t(spark, base_dir, "ad_blacklist"), threshold)


def _accepted(spark, base_dir):
    return _judged(spark, base_dir)[0]


# ---- click log ---------------------------------------------------------


def parse_ad_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed clicks, one per distinct record; rejects go to a rejects table."""
    clicks, rejects = L.parse_ad_log(_t(spark, base_dir, "ad_log"))
    sinks.replace_table(rejects, work_dir(spark, "ad_log_rejects", fresh=True))
    return clicks


def encode_ad_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical log lines, also published to a click-topic folder."""
    lines = L.encode_ad_log(_clicks(spark, base_dir))
    L.write_ad_log(lines, work_dir(spark, "ad_topic", fresh=True))
    return lines


def drop_listed_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return AD.drop_listed_users(_clicks(spark, base_dir), _t(spark, base_dir, "ad_blacklist"))


def drop_blacklisted(spark: SparkSession, base_dir: str) -> DataFrame:
    return _accepted(spark, base_dir)


def blacklist_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users newly listed by the feedback rule; those that a copy of the
    stored blacklist table lacks are added to it."""
    _, listings = _judged(spark, base_dir)
    table = work_dir(spark, "ad_blacklist", fresh=True)
    sinks.write_version(_t(spark, base_dir, "ad_blacklist"), table, 0)
    sinks.add_to_blacklist(spark, listings, table, 1)
    return listings


def blacklist_users_inclusive(spark: SparkSession, base_dir: str) -> DataFrame:
    return AD.blacklist_users_inclusive(_clicks(spark, base_dir))


def user_ad_daily_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return AD.user_ad_daily_clicks(_accepted(spark, base_dir))


def ad_click_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return AD.ad_click_totals(_accepted(spark, base_dir))


def area_ad_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return AD.area_ad_totals(AD.ad_click_totals(_accepted(spark, base_dir)))


def top_ads_per_area(spark: SparkSession, base_dir: str) -> DataFrame:
    totals = AD.area_ad_totals(AD.ad_click_totals(_accepted(spark, base_dir)))
    return AD.top_ads(totals, ("day", "area")).select("day", "area", "ad_id", "click_count", "rank")


def top_ads_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    totals = AD.ad_click_totals(_accepted(spark, base_dir))
    return AD.top_ads(totals, ("day", "area", "city")).select("day", "area", "city", "ad_id", "click_count", "rank")


def top_ads_json(spark: SparkSession, base_dir: str) -> DataFrame:
    totals = AD.area_ad_totals(AD.ad_click_totals(_accepted(spark, base_dir)))
    return AD.top_ads_json(AD.top_ads(totals, ("day", "area")))


def last_hour_ad_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return AD.last_hour_ad_clicks(_clicks(spark, base_dir))


def last_hour_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return AD.last_hour_json(AD.last_hour_ad_clicks(_clicks(spark, base_dir)))


def sliding_ad_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return AD.sliding_ad_clicks(_clicks(spark, base_dir))


def ad_minute_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return AD.ad_minute_clicks(_clicks(spark, base_dir))


def ad_click_filter_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return AD.ad_click_filter_summary(_t(spark, base_dir, "ad_log"), _t(spark, base_dir, "ad_blacklist"))


def ad_daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return AD.ad_daily_rollup(_accepted(spark, base_dir))


def approx_ad_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return AD.approx_ad_reach(_accepted(spark, base_dir))


def hourly_ad_click_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return AD.hourly_ad_click_curve(_accepted(spark, base_dir))


def late_click_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return AD.late_click_profile(_t(spark, base_dir, "ad_log"))


# ---- tasks and the per-task reports -------------------------------------


def task_parameter_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.validate_tasks(_t(spark, base_dir, "task_params"))


def _kept(spark, base_dir):
    tasks = T.valid_tasks(_t(spark, base_dir, "task_params"))
    kept = A.filter_actions(_actions(spark, base_dir), _t(spark, base_dir, "user_info"), tasks)
    return tasks, kept


def _shared_kept(spark, base_dir, *columns):
    """The filtered action set of all valid tasks, with the columns that a
    report needs, persisted (memory, then disk) so that its several passes do
    not redo the scan and joins; a lost block is recomputed from its lineage.
    Released once the report is written."""
    tasks, kept = _kept(spark, base_dir)
    return tasks, kept.select("task_id", "session_id", *columns).persist(StorageLevel.MEMORY_AND_DISK)


def filter_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    _, kept = _kept(spark, base_dir)
    return kept.select("task_id", *A.ACTION_COLUMNS)


def _written_report(spark, df: DataFrame, name: str, release: DataFrame | None = None) -> DataFrame:
    """Append a report to its table (a fresh one per call) and read it back."""
    path = work_dir(spark, "reports", name, fresh=True)
    sinks.append_table(df, path)
    if release is not None:
        release.unpersist()
    return spark.read.schema(df.schema).parquet(path)


def session_stat_report(spark: SparkSession, base_dir: str) -> DataFrame:
    tasks, kept = _kept(spark, base_dir)
    report = RP.session_stat_report(kept, tasks, _t(spark, base_dir, "task_params"))
    return _written_report(spark, report, "session_stat_info")


def session_sample_report(spark: SparkSession, base_dir: str) -> DataFrame:
    lists = ["search_keyword", "click_product_id", "order_product_ids", "pay_product_ids"]
    _, kept = _shared_kept(spark, base_dir, "action_ts", *lists)
    return _written_report(spark, RP.session_sample_report(kept), "random_session_info", release=kept)


def category_top10_report(spark: SparkSession, base_dir: str) -> DataFrame:
    _, kept = _kept(spark, base_dir)
    return _written_report(spark, RP.category_top10_report(kept), "category_top10")


def category_top10_session_report(spark: SparkSession, base_dir: str) -> DataFrame:
    _, kept = _shared_kept(spark, base_dir, "click_category_id", "order_category_ids", "pay_category_ids")
    return _written_report(spark, RP.category_top10_session_report(kept), "top10", release=kept)


def page_conversion_report(spark: SparkSession, base_dir: str) -> DataFrame:
    tasks, kept = _shared_kept(spark, base_dir, "action_ts", "page_id")
    return _written_report(spark, RP.page_conversion_report(kept, tasks), "page_conversion", release=kept)


def load_user_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the typed, date-partitioned table ``user_actions``, its
    quarantine and its load counts, then read the typed table back."""
    SA.load_user_actions(_t(spark, base_dir, "user_visit_action"), work_dir(spark, "tables"))
    return spark.table("user_actions").select(*SA.TYPED_ACTION_COLUMNS)


def offline_task_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all five reports for every valid task; returns one row per
    written report table with its row count."""
    from shoplens.plans.offline import run_offline_tasks

    return run_offline_tasks(spark, base_dir, work_dir(spark, "offline", fresh=True))


# ---- actions, sessions, categories, pages --------------------------------


def classify_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _classified(spark, base_dir).select(
        "session_id", "user_id", "page_id", F.col("action_ts").alias("action_time"), "kind", "category_ids"
    )


def action_kind_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.action_kind_counts(_actions(spark, base_dir))


def category_action_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.category_counts(_classified(spark, base_dir))


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    top = C.rank_categories(C.category_counts(_classified(spark, base_dir)))
    return top.select("category_id", "click_count", "order_count", "pay_count", F.col("rank").cast("int"))


def category_session_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.category_session_clicks(_classified(spark, base_dir))


def top_sessions_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    classified = _classified(spark, base_dir)
    top = C.rank_categories(C.category_counts(classified))
    out = C.top_sessions_per_category(C.category_session_clicks(classified), top)
    return out.select("category_id", "session_id", "click_count", F.col("rank").cast("int"))


def category_top10_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    out = C.category_top10_by_age_band(_classified(spark, base_dir), _t(spark, base_dir, "user_info"))
    return out.select("age_band", "category_id", "click_count", "order_count", "pay_count", "rank")


def approx_distinct_users_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.approx_distinct_users_per_category(_classified(spark, base_dir))


def _hops(spark, base_dir):
    return P.page_hops(_actions(spark, base_dir))


def page_transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.page_transition_counts(_hops(spark, base_dir))


def flow_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.flow_page_views(_actions(spark, base_dir))


def flow_hop_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.flow_hop_counts(_hops(spark, base_dir))


def page_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    actions = _actions(spark, base_dir)
    return P.page_conversion(actions, P.page_hops(actions))


def daily_page_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    actions = _actions(spark, base_dir)
    return P.daily_page_conversion(actions, P.page_hops(actions))


def session_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sessions(spark, base_dir)


def session_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return SE.session_stats(_sessions(spark, base_dir))


def daily_session_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return SE.daily_session_stats(_sessions(spark, base_dir))


def long_session_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return SE.long_session_count(_sessions(spark, base_dir))


def session_step_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return SE.session_step_histogram(_sessions(spark, base_dir))


def session_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return SE.session_duration_quantiles(_sessions(spark, base_dir))


def session_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return SE.session_details(_actions(spark, base_dir))


def session_page_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    return SE.session_page_depth(_actions(spark, base_dir))


def user_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return SE.user_activity_summary(_actions(spark, base_dir))


def hourly_session_quota(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.hourly_quota(_sessions(spark, base_dir))


def sample_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    drawn = S.sample_sessions(_sessions(spark, base_dir))
    return drawn.select("session_id", "hour_start", "start_time", "step_length", "visit_length_ms")


def sample_sessions_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.sample_exact(_sessions(spark, base_dir)).select("session_id", "start_time", "step_length")


def search_keyword_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.search_keyword_counts(_actions(spark, base_dir))


def search_click_through(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.search_click_through(_actions(spark, base_dir))


# ---- what leads to sales, and who comes back ------------------------------


def ad_payment_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return AT.ad_payment_attribution(_accepted(spark, base_dir), _classified(spark, base_dir))


def category_purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return JO.category_purchase_funnel(_classified(spark, base_dir))


def products_ordered_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.products_ordered_together(_actions(spark, base_dir))


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return RC.product_recommendations(_actions(spark, base_dir), _t(spark, base_dir, "product_info"))


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return JO.user_retention(_actions(spark, base_dir))


def order_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return PA.order_payments(_actions(spark, base_dir))


def payment_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return FO.payment_forecast(A.with_kind(_actions(spark, base_dir)))


def audience_report(spark: SparkSession, base_dir: str) -> DataFrame:
    actions = A.with_kind(_actions(spark, base_dir))
    return AU.audience_report(actions, _t(spark, base_dir, "user_info"), _t(spark, base_dir, "city_info"))


def ad_reach_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return AU.ad_reach_plan(_accepted(spark, base_dir))


def popular_page_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return PF.popular_page_flows(_actions(spark, base_dir))


# ---- regions and dimensions -------------------------------------------


def city_click_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.city_click_shares(_classified(spark, base_dir), _t(spark, base_dir, "city_info"))


def area_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.area_top_products(
        _classified(spark, base_dir), _t(spark, base_dir, "city_info"), _t(spark, base_dir, "product_info")
    )


def area_category_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.area_category_clicks(_classified(spark, base_dir), _t(spark, base_dir, "city_info"))


def top_clicked_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_clicked_products(_classified(spark, base_dir), _t(spark, base_dir, "product_info"))


def action_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.action_quality_report(
        _t(spark, base_dir, "user_visit_action"), _t(spark, base_dir, "user_info"), _t(spark, base_dir, "city_info")
    )


def duplicate_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.duplicate_users(_t(spark, base_dir, "user_info"))


def product_extend_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.product_extend_parse(_t(spark, base_dir, "product_info"))


def product_variants_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.product_variants_explode(_t(spark, base_dir, "product_info"))


def product_info_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.product_info_json(_t(spark, base_dir, "product_info"))


def product_extend_path(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.product_extend_path(_t(spark, base_dir, "product_info"))


def product_extend_find_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.product_extend_find_key(spark, _t(spark, base_dir, "product_info"))


def product_extend_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.product_extend_flatten(spark, _t(spark, base_dir, "product_info"))
