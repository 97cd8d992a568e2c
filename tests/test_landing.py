"""Jobs over landed feeds give the same results as over the raw feeds."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from shoplens.plans import ads, behaviors, items, logins, marketing, orders, pages, traffic
from shoplens.plans.landing import land_feeds
from tests.conftest import sf_dir

JOBS = [behaviors.behavior_rejects, behaviors.behavior_topic_export, pages.access_log_rejects,
        pages.access_log_parse, items.hot_items, traffic.traffic_hourly_summary, pages.hot_pages,
        pages.late_page_requests, marketing.marketing_by_channel, ads.ad_clicks_by_province,
        logins.login_alerts, logins.login_fail_bursts, orders.order_status,
        orders.tx_reconcile, orders.order_payment_audit, orders.order_pay_timeout]


@pytest.fixture(scope="module")
def landed(spark, test_data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="landed-"), "shop")
    land_feeds(spark, sf_dir(test_data_dir, "odd"), out)
    return out


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_from_landed_feeds(spark, test_data_dir, landed, job):
    raw = Counter(tuple(r) for r in job(spark, sf_dir(test_data_dir, "odd")).collect())
    assert Counter(tuple(r) for r in job(spark, landed).collect()) == raw


def test_landed_plan_has_no_replay_shuffle(spark, test_data_dir, landed):
    def plan(data_dir):
        return items.item_view_counts(spark, data_dir)._jdf.queryExecution() \
            .executedPlan().toString()
    assert "hashpartitioning(seq" in plan(sf_dir(test_data_dir, "odd"))
    assert "hashpartitioning(seq" not in plan(landed)


def test_a_day_is_written_by_several_tasks(spark, test_data_dir, tmp_path):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        land_feeds(spark, sf_dir(test_data_dir, "odd"), str(tmp_path), ["login_events"])
    finally:
        spark.conf.set(setting, "true")
    files = [name for _, _, names in os.walk(tmp_path / "login_events.parquet") for name in names
             if name.endswith(".parquet")]
    days = len(list((tmp_path / "login_events.parquet").glob("day=*")))
    assert len(files) > days


def test_missing_column_is_an_error(spark, tmp_path):
    spark.range(3).withColumnRenamed("id", "seq").write.parquet(str(tmp_path / "login_events.parquet"))
    with pytest.raises(ValueError, match="has no column"):
        logins.login_ingest(spark, str(tmp_path))
