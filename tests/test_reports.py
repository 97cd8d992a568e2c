"""The daily report against SQL and a plain walk, typed lines against plain Python, and
merged visitor sketches against exact counts."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.plans import ads, logins, orders, pages, reports, text_feeds, traffic
from shoplens.plans.items import PAGE_VIEWS_CTE
from shoplens.plans.marketing import MARKETING_CTE
from tests import brute
from tests.conftest import duck, sf_dir


def by_day(con, sql, ts="ts"):
    return dict(con.execute(f"SELECT CAST({ts} AS DATE) AS d, count(*) FROM ({sql}) GROUP BY d").fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_report_adds_up(spark, test_data_dir, scale):
    data_dir = sf_dir(test_data_dir, scale)
    con = duck(data_dir)
    clicks, passed = by_day(con, ads.AD_CLICKS_INGEST_SQL), by_day(con, ads.CAPPED_AD_CLICKS_SQL)
    status = f"SELECT *, coalesce(create_ts, pay_ts) AS ts FROM ({orders.ORDER_STATUS_SQL})"
    pays = con.execute(orders.ORDERS_CTE + "SELECT seq, tx_id, order_id, epoch_s FROM pay").fetchall()
    receipts = con.execute(orders.ORDERS_CTE + "SELECT seq, tx_id, pay_channel, epoch_s FROM rc").fetchall()
    left = Counter((r[0], (r[5] if r[5] is not None else r[6]) // 86400) for r in brute.reconcile(pays, receipts))
    views = PAGE_VIEWS_CTE + "SELECT make_timestamp(epoch_s * 1000000) AS ts, user_id FROM v"
    expected = {
        "page_views": by_day(con, views),
        "visitors": by_day(con, f"SELECT DISTINCT CAST(ts AS DATE) AS ts, user_id FROM ({views})"),
        "requests": by_day(con, pages.ACCESS_LOG_CTE + "SELECT ts FROM r"),
        "marketing_events": by_day(con, MARKETING_CTE + "SELECT make_timestamp(epoch_ms * 1000) AS ts FROM v "
                                                        "WHERE behavior IS DISTINCT FROM 'UNINSTALL'"),
        "ad_clicks": passed, "blocked_clicks": {d: n - passed.get(d, 0) for d, n in clicks.items()},
        "login_alerts": by_day(con, logins.LOGIN_ALERTS_SQL, "last_ts"),
        **{name: by_day(con, f"{status} WHERE status = '{value}'") for name, value in
           [("paid", "paid"), ("paid_late", "paid_late"), ("timeouts", "timeout"), ("paid_without_order", "paid_without_order")]},
    }
    rows = reports.shop_daily_report(spark, data_dir).collect()
    for name, figures in expected.items():
        assert {r.day: r[name] for r in rows if r[name]} == {d: n for d, n in figures.items() if n}, name
    for name, status in [("unmatched_payments", "unmatched_payment"), ("unmatched_receipts", "unmatched_receipt")]:
        assert {(status, r.day.toordinal() - 719163): r[name] for r in rows if r[name]} == {k: n for k, n in left.items() if k[0] == status}
    assert all(any(r[1:]) for r in rows) and len({r.day for r in rows}) == len(rows)


# Made-up lines, good and malformed.
LINES = [("login_events", 1, "7,10.0.0.1,fail,100"), ("login_events", 2, "-7,, fail,0"), ("login_events", 3, ",x,fail,100"),
         ("login_events", 4, "7,x,fail"), ("login_events", 5, "7,x,fail,100,"), ("login_events", 6, "7.0,x,fail,100"),
         ("login_events", 7, "+7,x,fail,100"), ("login_events", 8, "7,x,fail,253402300800"), ("login_events", 9, "9223372036854775808,x,fail,1"),
         ("login_events", 1, "7,10.0.0.1,fail,100"), ("login_events", 10, "7,x,fail,100\n"), ("login_events", 11, None), ("login_events", 12, ""),
         ("behavior_log", 1, "1,2,3,pv,5"), ("behavior_log", 2, "1,2,2147483648,pv,5"), ("behavior_log", 3, "1, 2,3,pv,5"),
         ("receipt_events", 4, ",,5"), ("order_events", 5, "5,pay,t1,-1"), ("ad_clicks", 6, "1,2,north,,5"), ("unknown", 7, "1"), (None, 8, "1")]


def plain(feed, line):
    """The typed fields of a line, or None."""
    layout = text_feeds.LAYOUTS.get(feed)
    parts = (line or "").split(",")
    if line is None or layout is None or len(parts) != len(layout.fields):
        return None
    out = {}
    for field, part in zip(layout.fields, parts, strict=True):
        bits = {"bigint": 63, "int": 31}.get(field.dataType.simpleString())
        if bits and not (re.fullmatch("-?[0-9]+", part) and -2**bits <= int(part) < 2**bits):
            return None
        out[field.name] = int(part) if bits else part
    return out if 0 <= out["epoch_s"] <= 253402300799 else None


def test_lines_become_events_or_are_set_aside(spark, tmp_path):
    lines = spark.createDataFrame(LINES, "feed string, seq long, line string")
    good = {(f, s): plain(f, x) for f, s, x in LINES if plain(f, x)}
    rows = text_feeds.all_events(lines).withColumn("epoch_s", F.unix_seconds("ts")).collect()
    assert {(r.feed, r.seq): {k: r[k] for k in good[r.feed, r.seq]} for r in rows} == good and len(rows) == len(good)
    aside = [(r.feed, r.seq) for r in text_feeds.malformed_lines(lines).collect()]
    assert len(aside) == len(set(aside)) and set(aside) == {(f, s) for f, s, _ in LINES} - set(good)
    for _ in range(2):
        text_feeds.land_text_feeds(lines, str(tmp_path))
        assert spark.read.parquet(f"{tmp_path}/login_events.parquet").count() == 2
        assert spark.read.parquet(f"{tmp_path}/malformed/login_events.parquet").count() == 10


def test_merged_sketches_stay_near_the_exact_counts(spark, test_data_dir):
    data_dir = sf_dir(test_data_dir, "sf0.01")
    got = {(r.period, r.period_start): r.uv for r in traffic.visitors_by_period(spark, data_dir).collect()}
    exact = duck(data_dir).execute(PAGE_VIEWS_CTE + """
        SELECT p, date_trunc(p, make_timestamp(epoch_s * 1000000)) AS s, count(DISTINCT user_id)
        FROM v, (VALUES ('hour'), ('day'), ('week')) x(p) GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    off = [abs(got[p, s] - n) / max(n, 20) for p, s, n in exact]
    assert max(off) <= 0.05
