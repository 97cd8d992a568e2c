"""Every batch job against plain SQL stating the same result, run by DuckDB
over the raw tables: the sf0.01 tables and the small copy with nulls,
replays and repeated keys."""

from __future__ import annotations

import pytest

from shoplens.plans import ads, behaviors, insights, items, logins, marketing, orders, pages, reports, traffic
from tests.compare import assert_same
from tests.conftest import duck, sf_dir

CASES = [
    (insights.category_conversion, insights.CATEGORY_CONVERSION_SQL),
    (insights.suspicious_users, insights.SUSPICIOUS_USERS_SQL),
    (items.item_view_counts, items.ITEM_VIEW_COUNTS_SQL),
    (items.hot_items, items.HOT_ITEMS_SQL),
    (items.hot_items_sql, items.HOT_ITEMS_SQL),
    (items.hot_items_from_view, items.HOT_ITEMS_SQL),
    (behaviors.behavior_ingest, behaviors.BEHAVIOR_INGEST_SQL),
    (behaviors.behavior_rejects, behaviors.BEHAVIOR_REJECTS_SQL),
    (behaviors.behavior_topic_export, behaviors.BEHAVIOR_TOPIC_EXPORT_SQL),
    (logins.login_ingest, logins.LOGIN_INGEST_SQL),
    (logins.login_fail_pairs, logins.LOGIN_FAIL_PAIRS_SQL),
    (logins.login_fail_pairs_by_arrival, logins.LOGIN_FAIL_PAIRS_BY_ARRIVAL_SQL),
    (logins.login_fail_three_in_5s, logins.LOGIN_FAIL_THREE_IN_5S_SQL),
    (logins.login_fail_two_in_2s, logins.LOGIN_FAIL_TWO_IN_2S_SQL),
    (logins.login_alerts, logins.LOGIN_ALERTS_SQL),
    (marketing.marketing_ingest, marketing.MARKETING_INGEST_SQL),
    (marketing.marketing_by_channel, marketing.MARKETING_BY_CHANNEL_SQL),
    (marketing.marketing_total, marketing.MARKETING_TOTAL_SQL),
    (ads.ad_clicks_ingest, ads.AD_CLICKS_INGEST_SQL),
    (ads.capped_ad_clicks, ads.CAPPED_AD_CLICKS_SQL),
    (ads.capped_ad_clicks_by_arrival, ads.CAPPED_AD_CLICKS_BY_ARRIVAL_SQL),
    (ads.click_blacklist, ads.CLICK_BLACKLIST_SQL),
    (ads.ad_clicks_by_province, ads.AD_CLICKS_BY_PROVINCE_SQL),
    (orders.order_ingest, orders.ORDER_INGEST_SQL),
    (orders.receipt_ingest, orders.RECEIPT_INGEST_SQL),
    (orders.payment_events, orders.PAYMENT_EVENTS_SQL),
    (orders.order_pay_timeout, orders.ORDER_PAY_TIMEOUT_SQL),
    (orders.order_status, orders.ORDER_STATUS_SQL),
    (orders.tx_interval_join, orders.TX_INTERVAL_JOIN_SQL),
    (orders.tx_reconcile_by_id, orders.TX_RECONCILE_BY_ID_SQL),
    (pages.access_log_parse, pages.ACCESS_LOG_PARSE_SQL),
    (pages.access_log_rejects, pages.ACCESS_LOG_REJECTS_SQL),
    (pages.url_request_counts, pages.URL_REQUEST_COUNTS_SQL),
    (pages.page_counts_revised, pages.PAGE_COUNTS_REVISED_SQL),
    (pages.hot_pages, pages.HOT_PAGES_SQL),
    (pages.late_page_requests, pages.LATE_PAGE_REQUESTS_SQL),
    (reports.site_visits, reports.SITE_VISITS_SQL),
    (reports.ad_attribution, reports.AD_ATTRIBUTION_SQL),
    (reports.feed_quality_report, reports.FEED_QUALITY_REPORT_SQL),
    (traffic.page_views_hourly, traffic.PAGE_VIEWS_HOURLY_SQL),
    (traffic.page_views_hourly_salted, traffic.PAGE_VIEWS_HOURLY_SQL),
    (traffic.unique_visitors_hourly, traffic.UNIQUE_VISITORS_HOURLY_SQL),
    (traffic.visitor_slots, traffic.VISITOR_SLOTS_SQL),
    (traffic.bitmap_visitors_hourly, traffic.BITMAP_VISITORS_HOURLY_SQL),
    (traffic.running_visitors, traffic.RUNNING_VISITORS_SQL),
    (traffic.traffic_hourly_summary, traffic.TRAFFIC_HOURLY_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, test_data_dir, scale, job, sql):
    data_dir = sf_dir(test_data_dir, scale)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
