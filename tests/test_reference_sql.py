"""Every report that has reference SQL, compared with it on the small table
set and on the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import duckdb
import pytest

from shoplens.operators import actions as A
from shoplens.operators import ads as AD
from shoplens.operators import attribution as AT
from shoplens.operators import audience as AU
from shoplens.operators import baskets as BA
from shoplens.operators import categories as C
from shoplens.operators import journeys as JO
from shoplens.operators import pageflow as P
from shoplens.operators import quality as Q
from shoplens.operators import regions as R
from shoplens.operators import sampling as S
from shoplens.operators import sessions as SE
from shoplens.plans import batch as B
from shoplens.sources import actions as SA
from shoplens.sources import adlog as L

from tests.helpers import duck_rows, rows

TABLES = ["user_visit_action", "user_info", "product_info", "city_info", "ad_log", "ad_blacklist", "task_params"]

CASES = [
    (B.parse_ad_log, L.PARSED_CLICKS_SQL),
    (B.drop_listed_users, AD.CLICKS_OF_UNLISTED_USERS_SQL),
    (B.drop_blacklisted, AD.ACCEPTED_CLICKS_SQL),
    (B.user_ad_daily_clicks, AD.USER_AD_DAILY_CLICKS_SQL),
    (B.blacklist_users, AD.NEWLY_LISTED_USERS_SQL),
    (B.blacklist_users_inclusive, AD.INCLUSIVE_LISTED_USERS_SQL),
    (B.ad_click_totals, AD.AD_CLICK_TOTALS_SQL),
    (B.area_ad_totals, AD.AREA_AD_TOTALS_SQL),
    (B.top_ads_per_area, AD.TOP_ADS_PER_AREA_SQL),
    (B.ad_minute_clicks, AD.AD_MINUTE_CLICKS_SQL),
    (B.last_hour_ad_clicks, AD.LAST_HOUR_AD_CLICKS_SQL),
    (B.classify_actions, A.CLASSIFIED_ACTIONS_SQL),
    (B.action_kind_counts, A.ACTION_KIND_COUNTS_SQL),
    (B.category_action_counts, C.CATEGORY_ACTION_COUNTS_SQL),
    (B.top_categories, C.TOP_CATEGORIES_SQL),
    (B.category_session_clicks, C.CATEGORY_SESSION_CLICKS_SQL),
    (B.top_sessions_per_category, C.TOP_SESSIONS_PER_CATEGORY_SQL),
    (B.page_transition_counts, P.PAGE_TRANSITION_COUNTS_SQL),
    (B.flow_page_views, P.FLOW_PAGE_VIEWS_SQL),
    (B.flow_hop_counts, P.FLOW_HOP_COUNTS_SQL),
    (B.page_conversion, P.PAGE_CONVERSION_SQL),
    (B.session_metrics, SE.SESSION_METRICS_SQL),
    (B.session_stats, SE.SESSION_STATS_SQL),
    (B.long_session_count, SE.LONG_SESSION_COUNT_SQL),
    (B.session_step_histogram, SE.SESSION_STEP_HISTOGRAM_SQL),
    (B.daily_session_stats, SE.DAILY_SESSION_STATS_SQL),
    (B.user_activity_summary, SE.USER_ACTIVITY_SUMMARY_SQL),
    (B.duplicate_users, Q.DUPLICATE_USERS_SQL),
    (B.action_quality_report, Q.ACTION_QUALITY_REPORT_SQL),
    (B.late_click_profile, AD.LATE_CLICK_PROFILE_SQL),
    (B.ad_daily_rollup, AD.AD_DAILY_ROLLUP_SQL),
    (B.top_ads_per_city, AD.TOP_ADS_PER_CITY_SQL),
    (B.top_ads_json, AD.TOP_ADS_JSON_SQL),
    (B.last_hour_json, AD.LAST_HOUR_JSON_SQL),
    (B.hourly_ad_click_curve, AD.HOURLY_AD_CLICK_CURVE_SQL),
    (B.city_click_shares, R.CITY_CLICK_SHARES_SQL),
    (B.area_category_clicks, R.AREA_CATEGORY_CLICKS_SQL),
    (B.area_top_products, R.AREA_TOP_PRODUCTS_SQL),
    (B.top_clicked_products, R.TOP_CLICKED_PRODUCTS_SQL),
    (B.category_top10_by_age_band, C.CATEGORY_TOP10_BY_AGE_BAND_SQL),
    (B.hourly_session_quota, S.HOURLY_SESSION_QUOTA_SQL),
    (B.session_page_depth, SE.SESSION_PAGE_DEPTH_SQL),
    (B.load_user_actions, SA.TYPED_ACTIONS_SQL),
    (B.daily_page_conversion, P.DAILY_PAGE_CONVERSION_SQL),
    (B.ad_click_filter_summary, AD.AD_CLICK_FILTER_SUMMARY_SQL),
    (B.ad_payment_attribution, AT.AD_PAYMENT_ATTRIBUTION_SQL),
    (B.category_purchase_funnel, JO.CATEGORY_PURCHASE_FUNNEL_SQL),
    (B.products_ordered_together, BA.PRODUCTS_ORDERED_TOGETHER_SQL),
    (B.user_retention, JO.USER_RETENTION_SQL),
    (B.audience_report, AU.AUDIENCE_REPORT_SQL),
]


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    con = _duck(folder)
    expected = duck_rows(con, sql)
    df = job(spark, folder)
    assert df.columns == [d[0] for d in con.execute(sql).description]
    assert rows(df) == expected
