"""Order-dependent jobs against brute-force walks, laws between jobs, the
skew-splitting helpers against their plain forms, and plan shape."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators import logins as login_patterns
from shoplens.operators.payments import reconcile
from shoplens.operators.sequence import max_before, ordinal, sessionize, with_previous
from shoplens.operators.windows import sliding_count
from shoplens.plans import behaviors, feeds, items, logins, marketing, orders, pages, traffic
from tests import brute
from tests.conftest import duck, sf_dir

SCALES = ["sf0.01", "odd"]


def same_rows(a, b) -> bool:
    return Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.collect())


def secs(value: dt.datetime | None):
    return None if value is None else int((value - dt.datetime(1970, 1, 1)).total_seconds())


@pytest.mark.parametrize("scale", SCALES)
def test_failure_bursts_match_walk(spark, test_data_dir, scale):
    data_dir = sf_dir(test_data_dir, scale)
    rows = duck(data_dir).execute(logins.LOGINS_CTE + " SELECT user_id, seq, epoch_s, f FROM v") \
        .fetchall()
    expected = Counter(brute.failure_bursts(rows))
    got = Counter((r.user_id, r.first_seq, secs(r.first_ts), secs(r.last_ts), r.fail_count)
                  for r in logins.login_fail_bursts(spark, data_dir).collect())
    assert got == expected


@pytest.mark.parametrize("within, min_failures", [(2, 2), (5, 3)])
def test_long_attacks_match_walk(spark, within, min_failures):
    """Made-up attacks: one account fails every second for a day, others at uneven
    seconds for hours on end with a rare success."""
    rng, rows = random.Random(3), [(1, t, t, True) for t in range(86_400)]
    for user in (2, 3):
        t = rng.randrange(4000)
        for _ in range(12_000):
            t += rng.choice([0, 0, 1, 1, 2, within])
            rows.append((user, 100_000 * user + len(rows), t, rng.random() > 0.001))
    frame = spark.createDataFrame(rows, "user_id long, seq long, t long, f boolean").select(
        "user_id", "seq", F.timestamp_seconds("t").alias("ts"),
        F.when(F.col("f"), "fail").otherwise("success").alias("login_state"))
    got = Counter((r.user_id, r.first_seq, secs(r.first_ts), secs(r.last_ts), r.fail_count)
                  for r in login_patterns.failure_bursts(frame, within, min_failures).collect())
    assert got == Counter(brute.failure_bursts(rows, within, min_failures))


@pytest.mark.parametrize("lower, upper, gap", [(3, 5, 1), (0, 2, 0), (5, 0, 3)])
def test_busy_transaction_matches_walk(spark, lower, upper, gap):
    """Made-up rows: one transaction id busy for hours, several rows a second, others
    with pauses, and rows on both sides of every hour."""
    rng, pays, receipts = random.Random(gap), [], []
    for tx, n in [("busy", 3000), ("other", 300), ("few", 3)]:
        t = 3590
        for _ in range(n):
            t += rng.choice([0, 0, 0, 1, 2, 4, 9]) * gap + rng.randrange(2)
            seq = len(pays) + len(receipts)
            if rng.random() < 0.5:
                pays.append((seq, tx, seq, t))
            else:
                receipts.append((seq, tx, "card", t))
    p = spark.createDataFrame(pays, "seq long, tx_id string, order_id long, t long").withColumn("ts", F.timestamp_seconds("t"))
    r = spark.createDataFrame(receipts, "seq long, tx_id string, pay_channel string, t long").withColumn("ts", F.timestamp_seconds("t"))
    got = Counter((x.status, x.tx_id, x.pay_seq, x.receipt_seq, x.order_id, secs(x.pay_ts), secs(x.receipt_ts), x.pay_channel)
                  for x in reconcile(p, r, lower, upper).collect())
    assert got == Counter(brute.reconcile(pays, receipts, lower, upper))


@pytest.mark.parametrize("scale", SCALES)
def test_reconcile_matches_walk(spark, test_data_dir, scale):
    data_dir = sf_dir(test_data_dir, scale)
    con = duck(data_dir)
    pays = con.execute(orders.ORDERS_CTE + " SELECT seq, tx_id, order_id, epoch_s FROM pay") \
        .fetchall()
    recs = con.execute(orders.ORDERS_CTE + " SELECT seq, tx_id, pay_channel, epoch_s FROM rc") \
        .fetchall()

    def norm(r):
        return tuple(secs(v) if isinstance(v, dt.datetime) else v for v in r)

    got = Counter(norm(r) for r in orders.tx_reconcile(spark, data_dir).collect())
    assert got == Counter(brute.reconcile(pays, recs))
    by_id = Counter(norm(r) for r in orders.tx_reconcile_by_id(spark, data_dir).collect())
    assert by_id == Counter(brute.reconcile(pays, recs, None, None))
    # Every payment and receipt appears exactly once.
    assert sum(1 for r in got.elements() if r[2] is not None) == len(pays)
    assert sum(1 for r in got.elements() if r[3] is not None) == len(recs)
    unmatched = orders.unmatched_payments(spark, data_dir).count()
    assert unmatched == sum(1 for r in got.elements() if r[0] == "unmatched_payment")


def test_audit_follows_reconcile(spark, test_data_dir):
    data_dir = sf_dir(test_data_dir, "odd")
    audit = orders.order_payment_audit(spark, data_dir)
    status = orders.order_status(spark, data_dir)
    assert audit.count() == status.count()
    joined = audit.join(status, "order_id")
    assert joined.where(audit.status != status.status).count() == 0
    assert audit.where(F.col("receipt_status").isNull()
                       & F.col("tx_id").isNotNull()).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_visitor_laws(spark, test_data_dir, scale):
    data_dir = sf_dir(test_data_dir, scale)
    summary = traffic.traffic_hourly_summary(spark, data_dir).collect()
    assert all(r.slot_uv <= r.uv <= r.pv for r in summary)
    running = traffic.running_visitors(spark, data_dir)
    per_hour = running.groupBy("window_end").agg(F.count(F.lit(1)).alias("n"),
                                                 F.max("total").alias("top"))
    bitmap = {r.window_end: r.uv for r in traffic.bitmap_visitors_hourly(spark, data_dir).collect()}
    assert {r.window_end: (r.n, r.top) for r in per_hour.collect()} == {
        k: (v, v) for k, v in bitmap.items()}


def test_approx_visitors_within_bounds(spark, test_data_dir):
    data_dir = sf_dir(test_data_dir, "sf0.01")
    exact = {r.window_end: r.uv for r in traffic.unique_visitors_hourly(spark, data_dir).collect()}
    approx = {r.window_end: r.uv for r in
              traffic.approx_unique_visitors_hourly(spark, data_dir).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", SCALES)
def test_rejects_and_ingest_partition_the_feed(spark, test_data_dir, scale):
    data_dir = sf_dir(test_data_dir, scale)
    accepted = behaviors.behavior_ingest(spark, data_dir).select("seq")
    rejected = behaviors.behavior_rejects(spark, data_dir).select("seq")
    assert accepted.join(rejected, "seq").count() == 0
    raw = spark.read.parquet(f"{data_dir}/behavior_log.parquet").select("seq").distinct()
    assert accepted.count() + rejected.count() == raw.count()
    parsed = pages.access_log_parse(spark, data_dir).select("seq")
    set_aside = pages.access_log_rejects(spark, data_dir).select("seq")
    lines = spark.read.parquet(f"{data_dir}/access_log.parquet").select("seq").distinct()
    assert parsed.count() + set_aside.count() == lines.count()


def test_rankings_agree(spark, test_data_dir):
    data_dir = sf_dir(test_data_dir, "odd")
    a = Counter(items.hot_items(spark, data_dir).collect())
    assert a == Counter(items.hot_items_sql(spark, data_dir).collect())
    assert a == Counter(items.hot_items_from_view(spark, data_dir).collect())


def test_marketing_total_is_sum_of_channels(spark, test_data_dir):
    data_dir = sf_dir(test_data_dir, "odd")
    by_channel = marketing.marketing_by_channel(spark, data_dir).groupBy("window_end") \
        .agg(F.sum("cnt").alias("cnt"))
    total = marketing.marketing_total(spark, data_dir).select("window_end", "cnt")
    assert same_rows(by_channel, total)


def test_revised_counts_never_exceed_all_counts(spark, test_data_dir):
    data_dir = sf_dir(test_data_dir, "odd")
    revised = pages.page_counts_revised(spark, data_dir).alias("r")
    full = pages.url_request_counts(spark, data_dir).alias("f")
    joined = revised.join(full, ["window_end", "url"], "left")
    assert joined.where(F.col("f.cnt").isNull() | (F.col("r.cnt") > F.col("f.cnt"))).count() == 0


def test_window_forms_agree_on_marketing(spark, test_data_dir):
    rows = feeds.marketing(spark, sf_dir(test_data_dir, "odd"))
    a = sliding_count(rows, ["channel"], "ts", "10 minutes", "5 seconds", form="expand")
    b = sliding_count(rows, ["channel"], "ts", "10 minutes", "5 seconds", form="change_points")
    assert same_rows(a, b)


def random_events(spark, n=3000, keys=3, seed=7):
    rnd = random.Random(seed)
    rows = [(i, rnd.randrange(keys), rnd.randrange(0, 20000)) for i in range(n)]
    # One key holds most rows, as a hot key would.
    rows += [(n + i, 0, rnd.randrange(0, 20000)) for i in range(n)]
    return spark.createDataFrame(rows, "seq long, k long, t long") \
        .withColumn("ts", F.timestamp_seconds("t"))


def test_ordinal_equals_row_number(spark):
    df = random_events(spark)
    plain = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("t", "seq")))
    split = ordinal(df, ["k"], "t", "seq", "n")
    assert same_rows(plain.select("seq", "n"), split.select("seq", "n"))


def test_sessionize_equals_running_sum(spark):
    df = random_events(spark)
    w = Window.partitionBy("k").orderBy("t", "seq")
    start = F.coalesce(F.col("t") - F.lag("t").over(w) > 20, F.lit(True))
    plain = (df.withColumn("_s", start)
             .withColumn("first", F.last(F.when(F.col("_s"), F.col("seq")), True)
                         .over(w.rowsBetween(Window.unboundedPreceding, 0))))
    split = sessionize(df, ["k"], 20, bucket_seconds=600)
    assert same_rows(plain.select("seq", "first"),
                     split.select("seq", F.col("session").alias("first")))


def test_with_previous_equals_lag(spark):
    df = random_events(spark)
    w = Window.partitionBy("k").orderBy("seq")
    plain = df.select("seq", F.lag("seq").over(w).alias("p_seq"), F.lag("t").over(w).alias("p_t"))
    split = with_previous(df, ["k"], ["t"], prefix="p_", rows_per_chunk=300)
    assert same_rows(plain, split.select("seq", "p_seq", "p_t"))


def test_max_before_equals_running_max(spark):
    df = random_events(spark)
    plain = df.withColumn("m", F.max("ts").over(
        Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)))
    split = max_before(df, "ts", "m", rows_per_chunk=400)
    assert same_rows(plain.select("seq", "m"), split.select("seq", "m"))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_plans_stay_in_the_jvm(spark, test_data_dir):
    data_dir = sf_dir(test_data_dir, "sf0.001")
    jobs = [items.hot_items, logins.login_fail_bursts, orders.tx_reconcile, pages.hot_pages,
            marketing.marketing_by_channel, traffic.running_visitors]
    for job in jobs:
        plan = plan_of(job(spark, data_dir))
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                            "MapInPandas"):
            assert python_node not in plan, (job.__name__, python_node)


def test_visitor_bitmaps_are_built_where_they_are_counted(spark, test_data_dir):
    """Slots are shuffled, never the far larger bitmaps."""
    plan = plan_of(traffic.bitmap_visitors_hourly(spark, sf_dir(test_data_dir, "sf0.001"))).splitlines()
    final, partial = (next(i for i, line in enumerate(plan) if name in line)
                      for name in ("[bitmap_construct_agg", "partial_bitmap_construct_agg"))
    assert final < partial and not any("Exchange" in line for line in plan[final:partial])


def test_scan_prunes_and_pushes_filters(spark, test_data_dir):
    df = items.hot_items(spark, sf_dir(test_data_dir, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(behavior,pv)" in text
    assert "GreaterThanOrEqual(epoch_s,0)" in text
    # The top-n limit also runs before the shuffle.
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("scale", SCALES)
def test_payment_audit_matches_walk(spark, test_data_dir, scale):
    data_dir = sf_dir(test_data_dir, scale)
    con = duck(data_dir)
    rows = con.execute(orders.ORDERS_CTE + " SELECT seq, order_id, event_type, tx_id, epoch_s "
                                           "FROM v").fetchall()
    recs = con.execute(orders.ORDERS_CTE + " SELECT seq, tx_id, pay_channel, epoch_s FROM rc") \
        .fetchall()
    statuses = dict(con.execute("SELECT order_id, status FROM (" + orders.ORDER_STATUS_SQL + ")")
                    .fetchall())
    expected = Counter(brute.payment_audit(rows, recs, statuses))
    got = Counter(tuple(r) for r in orders.order_payment_audit(spark, data_dir).collect())
    assert got == expected


def parse_report(text: str, line_pattern: str):
    """Report text back to (rank, key, cnt) rows and the banner's k."""
    import re
    lines = text.split("\n")
    k = int(re.fullmatch(r"=============== Top(\d+) ===============", lines[1]).group(1))
    ranked = [re.fullmatch(line_pattern, line).groups() for line in lines[2:2 + k]]
    assert lines[2 + k:] == ["", "", ""]
    return k, [(int(r), key, int(c)) for r, key, c in ranked]


@pytest.mark.parametrize("scale", SCALES)
def test_reports_read_back_as_rankings(spark, test_data_dir, scale):
    data_dir = sf_dir(test_data_dir, scale)
    for report_job, ranking_job, pattern, key_type in [
            (items.hot_items_report, items.hot_items, r"NO(\d+): 商品ID = (-?\d+) 热门度 = (\d+)", int),
            (pages.hot_pages_report, pages.hot_pages, r"NO (\d+): 页面URL = (.*) 浏览量 = (\d+)", str)]:
        expected = Counter()
        for r in ranking_job(spark, data_dir).collect():
            expected[(r.window_end, r.rank, r[2], r.cnt)] += 1
        got = Counter()
        for r in report_job(spark, data_dir).collect():
            last_ms = (r.window_end - dt.timedelta(milliseconds=1)).strftime(
                "%Y-%m-%d %H:%M:%S.%f")[:-3]
            assert r.report.startswith("统计时间：" + last_ms + "\n")
            k, ranked = parse_report(r.report, pattern)
            assert k == len(ranked) <= (5 if key_type is int else 3)
            for rank, key, cnt in ranked:
                got[(r.window_end, rank, key_type(key), cnt)] += 1
        assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_topic_lines_read_back(spark, test_data_dir, scale):
    from shoplens.sources.text import parse_behaviors
    data_dir = sf_dir(test_data_dir, scale)
    lines = behaviors.behavior_topic_export(spark, data_dir)
    back = parse_behaviors(lines, mode="set_aside")
    assert back.where(F.col("_malformed").isNotNull()).count() == 0
    raw = spark.read.parquet(f"{data_dir}/behavior_log.parquet").dropDuplicates(["seq"])
    cols = ["user_id", "item_id", "category_id", "behavior", "ts"]
    raw = raw.withColumn("ts", F.when(F.col("epoch_s").between(0, 253402300799),
                                      F.timestamp_seconds("epoch_s")))
    # A null text field comes back as the empty string; every other value exactly.
    expected = raw.select("seq", *[F.coalesce("behavior", F.lit("")).alias(c) if c == "behavior"
                                   else F.col(c) for c in cols])
    assert same_rows(back.select("seq", *cols), expected)
