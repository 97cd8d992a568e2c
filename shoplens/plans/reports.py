"""Reports over the whole shop: its key figures by day, the health of its feeds, visits
to the web site, and which ads lead to purchases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators import access_log as A
from shoplens.operators import clicks as C
from shoplens.operators import orders as O
from shoplens.operators import payments as P
from shoplens.operators.filters import drop_uninstalls
from shoplens.operators.sequence import max_before, sessionize, with_lookback
from shoplens.plans import feeds, logins, orders, pages
from shoplens.plans.ads import AD_CLICKS_INGEST_SQL, CAPPED_AD_CLICKS_SQL, CLICK_LIMIT
from shoplens.plans.behaviors import BEHAVIOR_INGEST_SQL
from shoplens.plans.marketing import MARKETING_INGEST_SQL
from shoplens.sources.feeds import read_feed

DAILY_FIGURES = ["page_views", "visitors", "requests", "marketing_events", "ad_clicks", "blocked_clicks", "login_alerts",
                 "paid", "paid_late", "timeouts", "paid_without_order", "unmatched_payments", "unmatched_receipts"]
# How far behind the newest row of its feed a row may be, in milliseconds.
FEED_DELAYS = {"behavior_log": 1, "access_log": 1000, "marketing_events": 1, "ad_clicks": 1, "login_events": 3000,
               "order_events": 1, "receipt_events": 1}
VISIT_GAP_SECONDS = 30 * 60
ATTRIBUTION_SECONDS = 24 * 3600


def shop_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per UTC day with the figures in ``DAILY_FIGURES``, days without any left
    out. Each feed is first reduced to its days, so only those rows come together."""
    def by_day(rows: DataFrame, ts: Column | str, **figures: Column) -> DataFrame:
        return rows.groupBy(F.to_date(ts).alias("day")).agg(*[column.alias(name) for name, column in figures.items()])

    def having(column: str, value: str) -> Column:
        return F.count_if(F.col(column) == value)

    views = feeds.page_views(spark, data_dir, ["seq", "user_id", "ts"])
    users = views.groupBy(F.to_date("ts").alias("ts"), "user_id").agg(F.count("*").alias("n"))
    clicks = feeds.ad_clicks(spark, data_dir)
    passed = by_day(C.cap_clicks(clicks, CLICK_LIMIT), "ts", ad_clicks=F.count("*"))
    status = orders.order_status(spark, data_dir)
    parts = [
        by_day(users, "ts", page_views=F.sum("n"), visitors=F.count("*")),
        by_day(pages.requests(pages.access_log_parse(spark, data_dir)), "ts", requests=F.count("*")),
        by_day(drop_uninstalls(feeds.marketing(spark, data_dir)), "ts", marketing_events=F.count("*")),
        # All valid clicks less those that pass the cap.
        passed.withColumn("blocked_clicks", -F.col("ad_clicks")),
        by_day(clicks, "ts", blocked_clicks=F.count("*")),
        by_day(logins.login_alerts(spark, data_dir), "last_ts", login_alerts=F.count("*")),
        by_day(status, F.coalesce("create_ts", "pay_ts"), paid=having("status", O.PAID), paid_late=having("status", O.PAID_LATE),
               timeouts=having("status", O.TIMEOUT), paid_without_order=having("status", O.PAID_WITHOUT_ORDER)),
        by_day(orders.tx_reconcile(spark, data_dir).where(F.col("status") != P.MATCHED), F.coalesce("pay_ts", "receipt_ts"),
               unmatched_payments=having("status", P.UNMATCHED_PAYMENT), unmatched_receipts=having("status", P.UNMATCHED_RECEIPT)),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.groupBy("day").agg(*[F.coalesce(F.sum(f), F.lit(0)).cast("long").alias(f) for f in DAILY_FIGURES])


def _event_times(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """(feed, seq, ts) of all raw rows of a feed; rows that its jobs reject have no ``ts``."""
    raw = read_feed(spark, data_dir, feed)
    if feed == "access_log":
        ts = A.line_time(F.col("line"))
    else:
        rule = feeds.RULES[feed]
        ts = F.when(rule.is_valid(), rule.event_time())
    return raw.select(F.lit(feed).alias("feed"), "seq", ts.alias("ts"))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feed, delivered, replays, accepted, rejected, late, first_ts, last_ts) for every
    raw feed in ``data_dir``. A row is late when it is at least the feed's delay behind
    the newest accepted row that arrived before it."""
    rows = reduce(DataFrame.unionByName, [_event_times(spark, data_dir, feed) for feed in FEED_DELAYS])
    once = rows.groupBy("feed", "seq").agg(F.count("*").alias("n"), F.max("ts").alias("ts"))
    timed = max_before(once, "ts", "newest", keys=["feed"], ranges_of=rows)
    delays = spark.createDataFrame(list(FEED_DELAYS.items()), "feed string, delay long")
    behind = F.unix_millis("newest") - F.unix_millis("ts")
    known = timed.join(F.broadcast(delays), "feed").groupBy("feed").agg(
        F.sum("n").alias("delivered"), F.sum(F.col("n") - 1).alias("replays"), F.count("ts").alias("accepted"),
        F.count_if(F.col("ts").isNull()).alias("rejected"), F.count_if(behind >= F.col("delay")).alias("late"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["delivered", "replays", "accepted", "rejected", "late"]]
    return delays.join(known, "feed", "left").select("feed", *counts, "first_ts", "last_ts")


def site_visits(spark: SparkSession, data_dir: str, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """(first_seq, ip, user_id, start_ts, end_ts, requests, entry_url, exit_url): the
    requests of a visitor, cut into visits where more than ``gap_seconds`` pass. A
    visitor is an address with a user."""
    requests = pages.requests(pages.access_log_parse(spark, data_dir)).select("seq", "ip", "user_id", "ts", "url")
    visits = sessionize(requests, ["ip", "user_id"], gap_seconds, out_col="first_seq")
    at = F.struct("ts", "seq", "url")
    return (visits.groupBy("ip", "user_id", "first_seq")
            .agg(F.min(at).alias("entry"), F.max(at).alias("exit"), F.count("*").alias("requests"))
            .select("first_seq", "ip", "user_id", F.col("entry.ts").alias("start_ts"), F.col("exit.ts").alias("end_ts"),
                    "requests", F.col("entry.url").alias("entry_url"), F.col("exit.url").alias("exit_url")))


def ad_attribution(spark: SparkSession, data_dir: str, within_seconds: int = ATTRIBUTION_SECONDS) -> DataFrame:
    """(ad_id, clicks, purchases, buyers): each purchase is credited to the buyer's last
    click, among those that pass the cap, in the ``within_seconds`` up to it.

    Users are cut into spans of time that also see the clicks of the span before, so that
    a very busy user is spread over tasks."""
    clicks = C.cap_clicks(feeds.ad_clicks(spark, data_dir), CLICK_LIMIT).select("user_id", "ad_id", "seq", "ts")
    bought = feeds.behaviors(spark, data_dir, ["seq", "user_id", "behavior", "ts"]).where("behavior = 'buy'")
    seen = with_lookback(clicks, "ts", within_seconds, within_seconds).select(
        "user_id", "bucket", "ts", "seq", F.struct("ts", "ad_id").alias("click"))
    bucket = F.floor(F.unix_seconds("ts") / within_seconds).cast("long").alias("bucket")
    rows = seen.unionByName(bought.select("user_id", bucket, "ts", "seq"), allowMissingColumns=True)
    # At the same second, clicks come first.
    upto = Window.partitionBy("user_id", "bucket").orderBy("ts", F.col("click").isNull(), "seq")
    last = rows.withColumn("last", F.last("click", ignorenulls=True).over(upto)).where("click IS NULL")
    credited = last.where(F.unix_seconds("ts") - F.unix_seconds("last.ts") <= within_seconds)
    buyers = credited.groupBy(F.col("last.ad_id").alias("ad_id"), "user_id").agg(F.count("*").alias("n"))
    earned = buyers.groupBy("ad_id").agg(F.sum("n").alias("purchases"), F.count("*").alias("buyers"))
    return clicks.groupBy("ad_id").agg(F.count("*").alias("clicks")).join(earned, "ad_id", "left").select(
        "ad_id", "clicks", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("purchases", "buyers")])


SITE_VISITS_SQL = pages.ACCESS_LOG_CTE + """
, g AS (SELECT *, CASE WHEN es - lag(es) OVER w <= 1800 THEN 0 ELSE 1 END AS starts FROM r
        WINDOW w AS (PARTITION BY ip, user_id ORDER BY es, seq)),
v AS (SELECT *, sum(starts) OVER (PARTITION BY ip, user_id ORDER BY es, seq) AS visit FROM g)
SELECT arg_min(seq, (es, seq)) AS first_seq, ip, user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS requests,
       arg_min(url, (es, seq)) AS entry_url, arg_max(url, (es, seq)) AS exit_url
FROM v GROUP BY ip, user_id, visit
"""

AD_ATTRIBUTION_SQL = f"""
WITH c AS (SELECT * FROM ({CAPPED_AD_CLICKS_SQL})),
b AS (SELECT * FROM ({BEHAVIOR_INGEST_SQL}) WHERE behavior = 'buy'),
k AS (SELECT b.seq, b.user_id, arg_max(c.ad_id, (c.ts, c.seq)) AS ad_id FROM b JOIN c ON b.user_id = c.user_id
        AND c.ts BETWEEN b.ts - INTERVAL 24 HOUR AND b.ts GROUP BY b.seq, b.user_id)
SELECT c.ad_id, count(DISTINCT c.seq) AS clicks, count(DISTINCT k.seq) AS purchases, count(DISTINCT k.user_id) AS buyers
FROM c LEFT JOIN k ON c.ad_id = k.ad_id GROUP BY c.ad_id
"""


def _quality_sql(feed: str, accepted: str) -> str:
    return f"""
SELECT '{feed}' AS feed, (SELECT count(*) FROM {feed}) AS delivered,
       (SELECT count(*) - count(DISTINCT seq) FROM {feed}) AS replays, count(*) AS accepted,
       (SELECT count(DISTINCT seq) FROM {feed}) - count(*) AS rejected,
       count(*) FILTER (WHERE m - ts >= INTERVAL {FEED_DELAYS[feed]} MILLISECOND) AS late, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM ({accepted}))
"""


FEED_QUALITY_REPORT_SQL = "UNION ALL".join(_quality_sql(feed, accepted) for feed, accepted in {
    "behavior_log": BEHAVIOR_INGEST_SQL, "access_log": pages.ACCESS_LOG_PARSE_SQL, "marketing_events": MARKETING_INGEST_SQL,
    "ad_clicks": AD_CLICKS_INGEST_SQL, "login_events": logins.LOGIN_INGEST_SQL, "order_events": orders.ORDER_INGEST_SQL,
    "receipt_events": orders.RECEIPT_INGEST_SQL}.items())
