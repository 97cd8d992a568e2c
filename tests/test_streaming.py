"""Streaming jobs over small files written here: a stop and restart neither
loses nor repeats rows, counts follow event-time lateness, the stream join
and keyed-state jobs settle rows as the watermark passes them."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplens.schemas import FEED_SCHEMAS
from shoplens.streaming import jobs, monitor, stateful
from shoplens.streaming import plans as S
from shoplens.streaming.jobs import Place
from shoplens.streaming.microbatch import Clock
from shoplens.streaming.sources import feed_stream


class Feed:
    """A folder into which a test drops feed files one at a time."""

    def __init__(self, root: str, feed: str):
        self.feed = feed
        self.folder = os.path.join(root, "in", feed)
        os.makedirs(self.folder, exist_ok=True)
        self.files = 0

    def drop(self, rows: list[tuple]) -> None:
        schema = FEED_SCHEMAS[self.feed]
        columns = list(zip(*rows)) if rows else [[] for _ in schema.fields]
        arrow_types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
        table = pa.table({f.name: pa.array(list(col), arrow_types[f.dataType.simpleString()])
                          for f, col in zip(schema.fields, columns)})
        path = os.path.join(self.folder, f"part-{self.files:05d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + self.files, 1_000_000 + self.files))
        self.files += 1

    def stream(self, spark):
        return feed_stream(spark, self.folder, self.feed, max_files_per_trigger=1)


def run(query) -> None:
    query.awaitTermination()


def secs(value: dt.datetime) -> int:
    return int((value - dt.datetime(1970, 1, 1)).total_seconds())


def test_ingest_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    feed = Feed(root, "behavior_log")
    place = Place(os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    # Made-up behaviour rows: a replay (seq 2 twice), a null field and a time
    # in milliseconds by mistake.
    feed.drop([(1, 7, 100, 3, "pv", 1000), (2, 7, 101, 3, " pv", 1001),
               (2, 7, 101, 3, " pv", 1001)])
    feed.drop([(3, None, 100, 3, "pv", 1002), (4, 8, 100, 3, "buy", 1730000000000)])
    run(S.start_behavior_ingest(feed.stream(spark), place))
    feed.drop([(5, 9, 102, 4, "PV", 1003), (6, 9, 103, 4, "pv", 0)])
    run(S.start_behavior_ingest(feed.stream(spark), place))
    run(S.start_behavior_ingest(feed.stream(spark), place))
    accepted = sorted((r.seq, r.behavior) for r in S.read_behavior_ingest(spark, place).collect())
    assert accepted == [(1, "pv"), (2, " pv"), (5, "PV"), (6, "pv")]
    rejected = {r.seq: r.reason for r in
                spark.read.parquet(place.table("rejected")).collect()}
    assert rejected == {3: "null_field", 4: "bad_time"}


def test_replays_count_once_however_late(spark):
    """Copies come batches later, after a restart, and in files with old times."""
    root = tempfile.mkdtemp(prefix="replays-")
    feed = Feed(root, "behavior_log")
    place = Place(os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    first, far = (1, 7, 100, 3, "pv", 1000), (5 << 42, 7, 100, 3, "pv", 1001)
    feed.drop([first, far])
    feed.drop([(2, 7, 100, 3, "pv", 90_000)])
    feed.drop([first, (3, 7, 100, 3, "pv", 90_001)])
    run(S.start_behavior_ingest(feed.stream(spark), place))
    feed.files = 10_000_000  # files whose times lie months apart
    feed.drop([far, first, (4, 7, 100, 3, "pv", 5)])
    run(S.start_behavior_ingest(feed.stream(spark), place))
    assert sorted(r.seq for r in S.read_behavior_ingest(spark, place).collect()) == [1, 2, 3, 4, 5 << 42]


def test_query_keeps_running_until_stopped(spark):
    root = tempfile.mkdtemp(prefix="running-")
    feed = Feed(root, "behavior_log")
    place = Place(os.path.join(root, "out"), os.path.join(root, "checkpoint"), every="1 second")
    feed.drop([(1, 7, 100, 3, "pv", 1000)])
    query = S.start_behavior_ingest(feed.stream(spark), place)
    try:
        query.processAllAvailable()
        feed.drop([(2, 7, 100, 3, "pv", 1001)])
        query.processAllAvailable()
        assert query.isActive
        assert sorted(r.seq for r in S.read_behavior_ingest(spark, place).collect()) == [1, 2]
    finally:
        query.stop()


def test_window_counts_drop_only_closed_windows(spark):
    root = tempfile.mkdtemp(prefix="counts-")
    feed = Feed(root, "behavior_log")
    place = Place(os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    feed.drop([(1, 7, 100, 3, "pv", 3600 + 10)])        # window ending 7200
    feed.drop([(2, 7, 100, 3, "pv", 7200 + 5)])         # closes 7200's window
    feed.drop([(6, 7, 100, 3, "cart", 7200 + 5)])       # Spark counts for one more batch
    feed.drop([(3, 7, 100, 3, "pv", 3600 + 20),         # late: its window closed
               (4, 7, 100, 3, "pv", 7200 + 6)])
    feed.drop([(5, 7, 100, 3, "pv", 20_000)])           # closes 10800's window
    run(S.start_page_views(feed.stream(spark), place))
    got = {secs(r.window_end): r.pv for r in S.read_page_views(spark, place).collect()}
    assert got == {7200: 1, 10800: 2}
    ranking = Place(os.path.join(root, "ranking"), os.path.join(root, "ranking-checkpoint"))
    run(S.start_hot_items(feed.stream(spark), ranking))
    late = spark.read.parquet(ranking.table("late")).collect()
    assert [r.seq for r in late] == [3]


def test_traffic_streams_restart_and_forget_closed_hours(spark):
    """Rows behind the watermark count while their hour is open, replays and returning
    users once, also across a restart; closed hours leave the state."""
    root = tempfile.mkdtemp(prefix="traffic-")
    feed = Feed(root, "behavior_log")
    pages, users = (Place(os.path.join(root, n), os.path.join(root, f"{n}-checkpoint")) for n in ("pages", "users"))
    feed.drop([(1, 7, 100, 3, "pv", 3600 + 900), (2, 8, 100, 3, "pv", 3600 + 901), (3, 9, 100, 3, "cart", 3600 + 902)])
    run(S.start_page_views(feed.stream(spark), pages))
    run(S.start_unique_visitors(feed.stream(spark), users))
    feed.drop([(4, 7, 101, 3, "pv", 3600 + 5), (2, 8, 100, 3, "pv", 3600 + 901), (5, None, 1, 1, "pv", 3700)])
    feed.drop([(6, 7, 100, 3, "pv", 9_000)])
    feed.drop([(7, 7, 100, 3, "pv", 90_000)])
    for place, start, read, expected in [
            (pages, S.start_page_views, S.read_page_views, {7200: 3, 10800: 1}),
            (users, S.start_unique_visitors, S.read_unique_visitors, {7200: 2, 10800: 1})]:
        query = start(feed.stream(spark), place)
        run(query)
        assert {secs(r[0]): r[1] for r in read(spark, place).collect()} == expected
        assert all(op.numRowsTotal == 1 for op in query.lastProgress.stateOperators)


def test_a_batch_reads_only_batches_that_its_windows_need(spark, monkeypatch):
    """One batch every half hour: however long the stream runs, a ranking looks back an
    hour, and still equals the count over all rows."""
    read, plain = [], jobs.read_batches
    monkeypatch.setattr(jobs, "read_batches", lambda s, table, first, last: read.append(last - first + 1) or plain(s, table, first, last))
    root = tempfile.mkdtemp(prefix="flat-")
    feed = Feed(root, "behavior_log")
    place = Place(os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    times = [10_000 + 1800 * n for n in range(8)]
    for n, t in enumerate(times):
        feed.drop([(2 * n, 7, 100 + n % 2, 3, "pv", t), (2 * n + 1, 7, 100, 3, "pv", t - 60)])
    run(S.start_hot_items(feed.stream(spark), place))
    assert len(read) == 8 and max(read) <= 4
    last = max(S.read_ranking(spark, place, "item_id").where("rank = 1").collect(), key=lambda r: (r.cnt, r.window_end))
    assert last.item_id == 100 and last.cnt == 3


def test_clock_remembers_which_batches_matter():
    clock = Clock()
    for batch, ms in enumerate([None, 100, 50, 300, None, 900]):
        clock = clock.after(batch, ms)
    assert clock.max_ms == 900
    # Batch 2 has rows up to 50 only, but the clock does not tell it from the one before.
    assert [clock.first_batch(t) for t in (0, 100, 101, 300, 301, 901)] == [0, 0, 3, 3, 5, 6]
    far = clock.after(6, 10**12)
    assert far.rises == ((5, 900), (6, 10**12)) and far.first_batch(500) == 0 and far.first_batch(901) == 6


def test_clock_keeps_time_through_a_summer_time_change(spark, monkeypatch):
    """The hour that local clocks in Berlin repeat: 2017-10-29 00:30 UTC and an hour on."""
    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    try:
        root = tempfile.mkdtemp(prefix="clock-")
        feed = Feed(root, "behavior_log")
        place = Place(os.path.join(root, "out"), os.path.join(root, "checkpoint"))
        half_past = 1509237000
        feed.drop([(1, 7, 100, 3, "pv", half_past)])
        feed.drop([(2, 7, 100, 3, "pv", half_past + 10)])
        run(S.start_hot_items(feed.stream(spark), place))
        counts = spark.read.parquet(place.table("counts"))
        latest_window = counts.groupBy(F.unix_seconds("window_end").alias("t")).agg(F.sum("cnt").alias("n")).collect()
        assert {r.t: r.n for r in latest_window} == {half_past + 300 * i: 2 for i in range(1, 13)}
        assert spark.read.parquet(place.table("late")).count() == 0
    finally:
        monkeypatch.undo()
        time.tzset()


def test_interval_join_stream_pairs(spark):
    root = tempfile.mkdtemp(prefix="join-")
    orders, receipts = Feed(root, "order_events"), Feed(root, "receipt_events")
    place = Place(os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    orders.drop([(1, 10, "pay", "tx1", 100), (2, 11, "create", "", 100)])
    receipts.drop([(3, "tx1", "card", 96), (4, "tx1", "card", 97)])
    orders.drop([(5, 12, "pay", "tx2", 200)])
    receipts.drop([(6, "tx1", "card", 105), (7, "tx2", "wallet", 206)])
    run(S.start_tx_interval_join(orders.stream(spark), receipts.stream(spark), place))
    got = sorted((r.pay_seq, r.receipt_seq) for r in S.read_tx_interval_join(spark, place)
                 .collect())
    assert got == [(1, 4), (1, 6)]


def test_order_status_stream_settles_with_the_watermark(spark):
    root = tempfile.mkdtemp(prefix="status-")
    feed = Feed(root, "order_events")
    place = Place(os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    # Spark's first watermark is the epoch itself, so times start later.
    feed.drop([(1, 1, "create", "", 1000), (2, 2, "create", "", 1000),
               (3, 3, "pay", "t3", 1010)])
    feed.drop([(4, 1, "pay", "t1", 1100)])
    feed.drop([(5, 9, "create", "", 6000)])   # moves the watermark past the deadlines
    feed.drop([(6, 9, "pay", "t9", 6001)])
    run(S.start_order_status(feed.stream(spark), place))
    got = {r.order_id: r.status for r in S.read_order_status(spark, place).collect()}
    assert got == {1: "paid", 2: "timeout", 3: "paid_without_order", 9: "paid"}


def test_reconcile_stream_pairs_one_to_one(spark):
    root = tempfile.mkdtemp(prefix="reconcile-")
    orders, receipts = Feed(root, "order_events"), Feed(root, "receipt_events")
    place = Place(os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    orders.drop([(1, 10, "pay", "tx1", 100)])
    receipts.drop([(2, "tx1", "card", 101), (3, "tx1", "card", 102)])
    orders.drop([(4, 11, "create", "", 1000)])
    receipts.drop([(5, "tx9", "card", 1001)])
    run(S.start_tx_reconcile(orders.stream(spark), receipts.stream(spark), place))
    got = sorted((r.status, r.pay_seq, r.receipt_seq) for r in
                 S.read_tx_reconcile(spark, place).collect())
    assert got == [("matched", 1, 2), ("unmatched_receipt", None, 3)]


def test_login_alerts_stream(spark):
    root = tempfile.mkdtemp(prefix="logins-")
    feed = Feed(root, "login_events")
    place = Place(os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    # Made-up login attempts of one account.
    feed.drop([(1, 7, "10.0.0.1", "fail", 0), (2, 7, "10.0.0.1", "fail", 1)])
    feed.drop([(3, 7, "10.0.0.1", "fail", 2), (4, 8, "10.0.0.2", "success", 100)])
    run(S.start_login_alerts(feed.stream(spark), place))
    got = sorted((r.rule, r.first_seq, r.last_seq) for r in
                 S.read_login_alerts(spark, place).collect())
    assert got == [("three_in_5s", 1, 3), ("two_in_2s_inclusive", 1, 2),
                   ("two_in_2s_inclusive", 2, 3)]


def test_capped_counts_keep_daily_counters(spark):
    root = tempfile.mkdtemp(prefix="clicks-")
    feed = Feed(root, "ad_clicks")
    place = Place(os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    feed.drop([(1, 5, 90, "north", "a", 1000), (2, 5, 90, "north", "a", 1001)])
    run(S.start_ad_clicks_by_province(feed.stream(spark), place, limit=2))
    feed.drop([(3, 5, 90, "north", "a", 1002), (4, 6, 90, "south", "b", 1003)])
    run(S.start_ad_clicks_by_province(feed.stream(spark), place, limit=2))
    counts = S.read_ad_clicks_by_province(spark, place)
    per_province = {r.province: r.cnt for r in
                    counts.groupBy("province").agg(F.max("cnt").alias("cnt")).collect()}
    assert per_province == {"north": 2, "south": 1}
    warnings = S.read_click_warnings(spark, place).collect()
    assert [(r.user_id, r.first_dropped_seq) for r in warnings] == [(5, 3)]


def test_reconcile_stream_keeps_large_ids_exact(spark):
    """Numbers beyond 2**53 next to nulls, in rows made up for this test."""
    root = tempfile.mkdtemp(prefix="exact-")
    orders, receipts = Feed(root, "order_events"), Feed(root, "receipt_events")
    place = Place(os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    big = 2**53 + 1
    orders.drop([(big, big, "pay", "t1", 1000), (big + 2, big + 4, "pay", "t2", 1000)])
    receipts.drop([(big + 6, "t1", "card", 1001)])
    orders.drop([(big + 8, 1, "pay", "t3", 9000)])
    receipts.drop([(big + 10, "t4", "card", 9000)])
    run(S.start_tx_reconcile(orders.stream(spark), receipts.stream(spark), place))
    got = {r.tx_id: (r.pay_seq, r.receipt_seq, r.order_id) for r in S.read_tx_reconcile(spark, place).collect()}
    assert got["t1"] == (big, big + 6, big) and got["t2"] == (big + 2, None, big + 4)


def test_late_pay_within_grace_counts(spark):
    root = tempfile.mkdtemp(prefix="grace-")
    feed = Feed(root, "order_events")
    place = Place(os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    feed.drop([(1, 5, "create", "", 1000), (2, 6, "create", "", 1000 + 930)])
    feed.drop([(3, 5, "pay", "t", 1000 + 885)])
    feed.drop([(4, 7, "create", "", 9000)])
    run(S.start_order_status(feed.stream(spark), place))
    got = {r.order_id: r.status for r in S.read_order_status(spark, place).collect()}
    assert got[5] == "paid"


def test_running_visitors_number_each_hour(spark):
    root = tempfile.mkdtemp(prefix="visitors-")
    feed = Feed(root, "behavior_log")
    place = Place(os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    feed.drop([(1, 7, 100, 3, "pv", 3600), (2, 8, 100, 3, "pv", 3610), (3, 7, 100, 3, "pv", 3620)])
    feed.drop([(4, 9, 100, 3, "pv", 3605), (5, 9, 100, 3, "cart", 3606), (6, 7, 100, 3, "pv", 7200)])
    run(S.start_running_visitors(feed.stream(spark), place))
    got = sorted((secs(r.window_end), r.total, r.seq)
                 for r in S.read_running_visitors(spark, place).collect())
    assert got == [(7200, 1, 1), (7200, 2, 4), (7200, 3, 2), (10800, 1, 6)]


def test_pay_timeout_stream_settles_every_create(spark):
    root = tempfile.mkdtemp(prefix="timeout-")
    feed = Feed(root, "order_events")
    place = Place(os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    feed.drop([(1, 1, "create", "", 1000), (2, 2, "create", "", 1000), (3, 3, "create", "", 1000),
               (4, 1, "pay", "t1", 1899), (5, 2, "pay", "t2", 1900)])
    feed.drop([(4, 1, "pay", "t1", 1899), (6, 9, "create", "", 9000)])
    run(S.start_order_pay_timeout(feed.stream(spark), place))
    got = sorted((r.order_id, r.create_seq, r.status)
                 for r in S.read_order_pay_timeout(spark, place).collect())
    assert got == [(1, 1, "paid"), (2, 2, "timeout"), (3, 3, "timeout")]


def test_order_stream_forgets_settled_rows(spark):
    root = tempfile.mkdtemp(prefix="state-")
    feed = Feed(root, "order_events")
    place = Place(os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    feed.drop([(i, i, "create", "", 1000) for i in range(1, 201)])
    for i in range(1, 4):
        feed.drop([(1000 + i, 1000 + i, "create", "", 10_000 * i)])
    query = S.start_order_pay_timeout(feed.stream(spark), place)
    run(query)
    held = [op.numRowsTotal for op in query.lastProgress.stateOperators]
    assert held and max(held) < 10


def most_states(query) -> int:
    """The largest number of states that a query's Python state function kept."""
    return max(op.numRowsTotal for progress in query.recentProgress for op in progress.stateOperators
               if op.operatorName == "applyInPandasWithState")


def test_open_creates_share_states(spark):
    """Thousands of open orders take no call and no state each, and still settle one by one."""
    root = tempfile.mkdtemp(prefix="creates-")
    feed = Feed(root, "order_events")
    place = Place(os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    wait = {0: None, 1: 899, 2: 900}
    feed.drop([(i, i, "create", "", 1000) for i in range(3000)])
    feed.drop([(5000 + i, i, "pay", "t", 1000 + wait[i % 3]) for i in range(3000) if wait[i % 3]])
    feed.drop([(9000, 9000, "create", "", 9000)])
    query = S.start_order_pay_timeout(feed.stream(spark), place)
    run(query)
    got = sorted((r.order_id, r.create_seq, r.status) for r in S.read_order_pay_timeout(spark, place).collect())
    assert got == [(i, i, "paid" if i % 3 == 1 else "timeout") for i in range(3000)]
    assert most_states(query) <= stateful.KEY_GROUPS


def test_open_orders_share_states(spark):
    root = tempfile.mkdtemp(prefix="orders-")
    feed = Feed(root, "order_events")
    place = Place(os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    wait = {0: None, 1: 899, 2: 900, 3: -5}
    feed.drop([(i, i, "create", "", 1000) for i in range(4000)] + [(4000 + i, 4000 + i, "pay", "t", 1000) for i in range(10)])
    feed.drop([(5000 + i, i, "pay", "t", 1000 + wait[i % 4]) for i in range(4000) if wait[i % 4]])
    feed.drop([(9999, 9999, "create", "", 9000)])
    query = S.start_order_status(feed.stream(spark), place)
    run(query)
    got = {r.order_id: (r.status, r.pay_ts and secs(r.pay_ts)) for r in S.read_order_status(spark, place).collect()}
    kinds = [("timeout", None), ("paid", 1899), ("paid_late", 1900), ("paid", 995)]
    assert got == {i: kinds[i % 4] for i in range(4000)} | {4000 + i: ("paid_without_order", 1000) for i in range(10)}
    assert most_states(query) <= stateful.KEY_GROUPS


def test_open_transactions_share_states(spark):
    """Each transaction has two payments and, by its number, receipts that fit both, the
    second only, or none."""
    root = tempfile.mkdtemp(prefix="transactions-")
    orders, receipts = Feed(root, "order_events"), Feed(root, "receipt_events")
    place = Place(os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    orders.drop([(10 * i + k, i, "pay", f"t{i}", 1000 + 4 * k) for i in range(1500) for k in (0, 1)])
    receipts.drop([(10 * i + 5 + k, f"t{i}", "card", t) for i in range(1500)
                   for k, t in enumerate([(1005, 1009), (1006, 1010), (996, 1010)][i % 3])])
    orders.drop([(99_999, 1, "pay", "last", 9000)])
    receipts.drop([(99_998, "last", "card", 9000)])
    query = S.start_tx_reconcile(orders.stream(spark), receipts.stream(spark), place)
    run(query)
    got = {(r.pay_seq, r.receipt_seq, r.order_id) for r in S.read_tx_reconcile(spark, place).collect()}
    pairs = [[(0, 5), (1, 6)], [(0, None), (1, 5), (None, 6)], [(0, None), (1, None), (None, 5), (None, 6)]]
    assert got == {(None if p is None else 10 * i + p, None if r is None else 10 * i + r, None if p is None else i)
                   for i in range(1500) for p, r in pairs[i % 3]}
    assert most_states(query) <= stateful.KEY_GROUPS


def test_shop_monitor_counts_across_a_restart(spark):
    """Two rows of every feed in one window, one of them again after a restart, then rows
    that close it."""
    root = tempfile.mkdtemp(prefix="monitor-")
    place = Place(os.path.join(root, "out"), os.path.join(root, "checkpoint"))

    def line(t):
        return dt.datetime.fromtimestamp(t, dt.timezone.utc).strftime("1.1.1.1 - - %d/%m/%Y:%H:%M:%S +0000 GET /")

    rows = {"behavior_log": lambda s, t: (s, 7, 1, 1, "pv" if s % 2 else "buy", t), "access_log": lambda s, t: (s, line(t)),
            "marketing_events": lambda s, t: (s, 7, None, "x", t * 1000), "ad_clicks": lambda s, t: (s, 7, 1, "north", "a", t),
            "login_events": lambda s, t: (s, 7, "x", "fail", t), "receipt_events": lambda s, t: (s, "t", "card", t),
            "order_events": lambda s, t: (s, 7, "create" if s % 2 else "pay", "", t)}
    feeds = {name: Feed(root, name) for name in rows}
    for times in ([(1, 1000), (2, 1010)], [(2, 1010), (3, 90_000), (4, 90_000)]):
        for name, feed in feeds.items():
            feed.drop([rows[name](s, t) for s, t in times])
        run(monitor.start_shop_monitor({name: feed.stream(spark) for name, feed in feeds.items()}, place))
    got = {(secs(r.window_end), r.figure): r.cnt for r in monitor.read_shop_monitor(spark, place).collect()}
    once, twice = ["views", "purchases", "orders", "payments"], ["requests", "marketing_events", "ad_clicks", "failed_logins", "receipts"]
    assert got == {(1200, figure): n for n, figures in [(1, once), (2, twice)] for figure in figures}
