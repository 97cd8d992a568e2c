"""Boundary cases on small rows written here: window edges, inclusive and
strict time bounds, ties, resets and one-to-one matching."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions.hashing import visitor_slot
from shoplens.functions.reports import ITEM_LINE, ranking_report
from shoplens.operators import clicks, logins, orders, payments
from shoplens.operators.access_log import access_log_rejects, parse_access_log
from shoplens.operators.filters import drop_static, drop_uninstalls
from shoplens.operators.lateness import late_rows, with_max_earlier
from shoplens.operators.ranking import top_n
from shoplens.operators.windows import sliding_count
from shoplens.plans.pages import revised_counts


def ts(seconds: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def secs(value: dt.datetime) -> int:
    return int((value - dt.datetime(1970, 1, 1)).total_seconds())


def frame(spark, schema: str, rows):
    """A DataFrame whose `t` column (epoch seconds) becomes the `ts` timestamp."""
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("ts", F.timestamp_seconds("t")).drop("t")


def logins_of(spark, rows):
    """rows: (seq, t, state) for user 7."""
    return frame(spark, "seq long, t long, login_state string",
                 rows).withColumn("user_id", F.lit(7).cast("long"))


@pytest.mark.parametrize("form", ["expand", "change_points"])
def test_one_view_lies_in_twelve_windows(spark, form):
    views = frame(spark, "item_id long, t long", [(1, 3600)])
    got = sliding_count(views, ["item_id"], "ts", "1 hour", "5 minutes", form=form).collect()
    assert sorted(secs(r.window_end) for r in got) == list(range(3900, 7201, 300))
    assert all(r.cnt == 1 for r in got)


def test_window_forms_agree_on_overlapping_rows(spark):
    rows = [(k % 3, t) for k, t in enumerate([0, 1, 4, 5, 5, 9, 3599, 3600, 7300, 7301, 20000])]
    views = frame(spark, "item_id long, t long", rows)
    a = sliding_count(views, ["item_id"], "ts", "60 seconds", "5 seconds", form="expand")
    b = sliding_count(views, ["item_id"], "ts", "60 seconds", "5 seconds", form="change_points")
    assert sorted(a.collect()) == sorted(b.collect())


def test_ties_go_to_smaller_ids(spark):
    counts = spark.createDataFrame([(1, i, 4) for i in [9, 3, 7, 1, 5, 8]],
                                   "window_end long, item_id long, cnt long")
    got = top_n(counts, ["window_end"], "item_id", 5).orderBy("rank").collect()
    assert [r.item_id for r in got] == [1, 3, 5, 7, 8]
    assert [r.rank for r in got] == [1, 2, 3, 4, 5]


def test_report_layout(spark):
    ranked = spark.createDataFrame([(ts(3600), 1, 42, 7), (ts(3600), 2, 5, 3)],
                                   "window_end timestamp, rank int, item_id long, cnt long")
    report = ranking_report(ranked, "item_id", ITEM_LINE).first().report
    assert report == ("统计时间：1970-01-01 00:59:59.999\n"
                      "=============== Top2 ===============\n"
                      "NO1: 商品ID = 42 热门度 = 7\n"
                      "NO2: 商品ID = 5 热门度 = 3\n\n\n")


def test_static_suffixes_only_at_the_end(spark):
    urls = spark.createDataFrame([(u,) for u in ["/a.css", "/a.css?v=1", "/a.CSS", "/a.jpg",
                                                 "/a.json", "/b.js", "/i.ico", "/p.png"]],
                                 "url string")
    assert sorted(r.url for r in drop_static(urls).collect()) == [
        "/a.CSS", "/a.css?v=1", "/a.jpg", "/a.json"]


def test_uninstalls_dropped_null_kept(spark):
    df = spark.createDataFrame([("UNINSTALL",), ("uninstall",), (None,), ("CLICK",)],
                               "behavior string")
    assert sorted(drop_uninstalls(df).collect(), key=str) == sorted(
        [("uninstall",), (None,), ("CLICK",)], key=str)


def test_visitor_slot_examples(spark):
    ids = spark.createDataFrame([(543462,), (-5,), (9223372036854775807,)], "u long")
    got = [r.s for r in ids.select(visitor_slot("u").alias("s")).collect()]
    assert got == [356327228, 1088, 129596714]


def test_row_late_for_all_but_one_window_then_for_all(spark):
    # seq 1 arrives first at 1660 (or 1661); seq 2 at 1000 arrives after it.
    for first, expect_windows, expect_late in [(1660, [1600], 0), (1661, [], 1)]:
        rows = frame(spark, "seq long, t long, url string", [(1, first, "/a"), (2, 1000, "/b")])
        timed = with_max_earlier(rows, rows_per_chunk=1)
        counts = revised_counts(timed).where(F.col("url") == "/b").collect()
        assert [secs(r.window_end) for r in counts] == expect_windows
        assert late_rows(timed, "10 minutes", "5 seconds", 1, 60) \
            .where(F.col("url") == "/b").count() == expect_late


def test_access_log_fields(spark):
    # Made-up log lines for the test.
    lines = spark.createDataFrame([
        (1, "10.0.0.1 - - 14/11/2023:22:13:20 +0000 GET /docs/start"),
        (2, "10.0.0.1 7 - 14/11/2023:22:13:20 +0000 GET /a extra fields"),
        (3, "10.0.0.1 7 - 31/11/2024:10:00:00 +0000 GET /a"),
        (4, "10.0.0.1 7 - 2024-11-04T10:00:00 +0000 GET /a"),
        (5, "10.0.0.1 7 -  14/11/2023:22:13:20 +0000 GET /a"),
        (6, "10.0.0.1\t7\t-\t14/11/2023:22:13:20"),
        (7, ""),
        (8, "10.0.0.1 7 - 4/11/2024:10:00:00 +0000 GET /a"),
    ], "seq long, line string")
    parsed = {r.seq: r for r in parse_access_log(lines).collect()}
    assert sorted(parsed) == [1, 2]
    assert parsed[1].user_id == "-" and parsed[1].url == "/docs/start"
    assert secs(parsed[1].ts) == 1700000000
    assert parsed[2].url == "/a"
    reasons = {r.seq: r.reason for r in access_log_rejects(lines).collect()}
    assert reasons == {3: "bad_time", 4: "bad_time", 5: "bad_time", 6: "too_few_fields",
                       7: "too_few_fields", 8: "bad_time"}


def test_click_cap_resets_at_zone_midnight(spark):
    rows = [(i, 1, 90, t) for i, t in enumerate([57596, 57597, 57598, 57599, 57600])]
    df = frame(spark, "seq long, user_id long, ad_id long, t long", rows)
    passed = sorted(secs(r.ts) for r in clicks.cap_clicks(df, 2).collect())
    assert passed == [57596, 57597, 57600]
    warnings = clicks.click_blacklist(df, 2).collect()
    assert len(warnings) == 1 and warnings[0].first_dropped_seq == 2
    assert warnings[0].message == "click over 2 times!"


def test_cap_by_arrival_uses_seq(spark):
    rows = [(1, 1, 90, 30), (2, 1, 90, 10), (3, 1, 90, 20)]
    df = frame(spark, "seq long, user_id long, ad_id long, t long", rows)
    assert sorted(r.seq for r in clicks.cap_clicks(df, 2, order_by="seq").collect()) == [1, 2]
    assert sorted(r.seq for r in clicks.cap_clicks(df, 2).collect()) == [2, 3]


def pairs_of(df):
    return sorted((secs(r.first_ts), secs(r.last_ts)) for r in df.collect())


def test_failure_pairs_overlap_and_reset(spark):
    fails = logins_of(spark, [(i, t, "fail") for i, t in enumerate([0, 2, 4, 7])])
    assert pairs_of(logins.repeated_failures(fails)) == [(0, 2), (2, 4)]
    mixed = logins_of(spark, [(1, 0, "fail"), (2, 1, "success"), (3, 2, "fail")])
    assert pairs_of(logins.repeated_failures(mixed)) == []
    # Only the exact state 'fail' is a failure.
    cased = logins_of(spark, [(1, 0, "fail"), (2, 1, "FAIL"), (3, 1, "fail")])
    assert pairs_of(logins.repeated_failures(cased)) == []


def test_failure_pairs_across_an_hour_boundary(spark):
    fails = logins_of(spark, [(1, 3599, "fail"), (2, 3601, "fail"), (3, 7199, "fail"),
                              (4, 7202, "fail")])
    assert pairs_of(logins.repeated_failures(fails)) == [(3599, 3601)]


def test_failure_pairs_by_arrival_accept_negative_gaps(spark):
    fails = logins_of(spark, [(1, 10, "fail"), (2, 5, "fail")])
    assert pairs_of(logins.repeated_failures(fails, order_by="seq")) == [(10, 5)]
    assert pairs_of(logins.repeated_failures(fails)) == []


def test_failure_bursts(spark):
    four = logins_of(spark, [(i, t, "fail") for i, t in enumerate([0, 1, 2, 3])])
    got = logins.failure_bursts(four).collect()
    assert [(secs(r.first_ts), secs(r.last_ts), r.fail_count) for r in got] == [(0, 2, 3)]
    assert got[0].message == "login fail in 2s for 3 times!"
    cancelled = logins_of(spark, [(1, 0, "fail"), (2, 1, "fail"), (3, 2, "success")])
    assert logins.failure_bursts(cancelled).count() == 0


def test_three_failures_strictly_under_five_seconds(spark):
    fails = logins_of(spark, [(i, t, "fail") for i, t in enumerate([0, 1, 4, 5, 9])])
    got = logins.consecutive_failures(fails, 3, 5)
    assert pairs_of(got) == [(0, 4), (1, 5)]
    assert got.first().message == "fail 3 time in 5s!"
    assert logins.consecutive_failures(
        logins_of(spark, [(1, 0, "fail"), (2, 2, "fail")]), 2, 2).count() == 0


def test_followed_by_deadline(spark):
    rows = [(1, 1, "create", 0), (2, 1, "pay", 899), (3, 2, "create", 0), (4, 2, "pay", 900),
            (5, 3, "pay", 0)]
    df = frame(spark, "seq long, order_id long, event_type string, t long", rows)
    got = {r.order_id: r.status for r in orders.followed_by(df).collect()}
    assert got == {1: "paid", 2: "timeout"}


def test_followed_by_across_a_bucket_boundary(spark):
    rows = [(1, 1, "create", 14300), (2, 1, "pay", 14500), (3, 1, "create", 14501)]
    df = frame(spark, "seq long, order_id long, event_type string, t long", rows)
    got = sorted((r.create_seq, r.status) for r in orders.followed_by(df).collect())
    assert got == [(1, "paid"), (3, "timeout")]


def test_order_status_cases(spark):
    rows = [(1, 1, "create", 0), (2, 1, "pay", 899), (3, 2, "create", 0), (4, 2, "pay", 900),
            (5, 3, "create", 0), (6, 4, "pay", 0), (7, 5, "pay", 10), (8, 5, "create", 20)]
    df = frame(spark, "seq long, order_id long, event_type string, t long", rows)
    got = {r.order_id: r.status for r in orders.order_status(df).collect()}
    assert got == {1: "paid", 2: "paid_late", 3: "timeout", 4: "paid_without_order", 5: "paid"}


def pays_and_receipts(spark, pay_times, receipt_times):
    p = frame(spark, "seq long, tx_id string, order_id long, t long",
              [(i, "tx1", 1, t) for i, t in enumerate(pay_times)])
    r = frame(spark, "seq long, tx_id string, pay_channel string, t long",
              [(100 + i, "tx1", "card", t) for i, t in enumerate(receipt_times)])
    return p, r


def test_interval_join_bounds_inclusive(spark):
    p, r = pays_and_receipts(spark, [100], [96, 97, 105, 106])
    got = sorted(secs(x.receipt_ts) for x in payments.interval_join(p, r).collect())
    assert got == [97, 105]


@pytest.mark.parametrize("receipts,matched,unmatched", [
    ([101, 102], [101], [102]),
    ([10, 101], [101], [10]),
])
def test_reconcile_one_to_one(spark, receipts, matched, unmatched):
    p, r = pays_and_receipts(spark, [100], receipts)
    got = payments.reconcile(p, r).collect()
    assert sorted(secs(x.receipt_ts) for x in got if x.status == "matched") == matched
    assert sorted(secs(x.receipt_ts) for x in got if x.status == "unmatched_receipt") == unmatched
    assert len(got) == 1 + len(unmatched)


def test_long_horizons_widen_the_buckets(spark):
    # Failures two hours apart still pair when the horizon is three hours.
    fails = logins_of(spark, [(1, 0, "fail"), (2, 7200, "fail"), (3, 14400, "fail")])
    assert pairs_of(logins.repeated_failures(fails, within=3 * 3600)) == [(0, 7200), (7200, 14400)]
    assert pairs_of(logins.consecutive_failures(fails, 3, within=5 * 3600)) == [(0, 14400)]
    rows = [(1, 1, "create", 0), (2, 1, "pay", 30000)]
    df = frame(spark, "seq long, order_id long, event_type string, t long", rows)
    assert [r.status for r in orders.followed_by(df, within=40000).collect()] == ["paid"]
