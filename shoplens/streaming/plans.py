"""The shop's streaming jobs, wired to the feeds.

Each ``start_*`` takes the raw feed stream(s) (``sources.feed_stream``) and a
``Place`` and starts the query; the ``read_*`` functions return its result.
The count, pattern and landing streams keep the seqs they have seen, so a copy that
arrives in any later micro-batch is not counted twice.
Validity, replays and windows follow the batch jobs of ``shoplens.plans``;
windows close on event time with these delays (1 ms for the
behaviour and marketing feeds, 1 s plus 1 minute of lateness for the web log).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens import schemas
from shoplens.functions.hashing import visitor_slot
from shoplens.operators import access_log as A
from shoplens.operators import validate as V
from shoplens.operators.filters import drop_static, drop_uninstalls, payments, with_method
from shoplens.functions.time import window_label
from shoplens.operators import clicks, logins
from shoplens.plans.feeds import (AD_CLICK_COLUMNS, BEHAVIOR_COLUMNS, LOGIN_COLUMNS,
                                  MARKETING_COLUMNS, PAGE_VIEW)
from shoplens.streaming import closed_windows, jobs, stateful
from shoplens.sources.text import BATCH_LINES, feed_rows, number_lines
from shoplens.streaming.jobs import Place
from shoplens.streaming.microbatch import run_batches, write_batch

ONE_MS = 1
DELAY = "1 millisecond"
WEB_LOG_ALLOWED_MS = 1000 + 60_000


def _views(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid = V.accept(batch, V.BEHAVIOR_RULE, ["seq", "ts"])
    views = V.accept(batch.where(F.col("behavior") == PAGE_VIEW), V.BEHAVIOR_RULE,
                     ["seq", "item_id", "user_id", "ts"])
    return valid, views


def _marketing(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid = V.accept(batch, V.MARKETING_RULE, MARKETING_COLUMNS)
    return valid, drop_uninstalls(valid)


def _requests(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = A.parse_access_log(V.drop_replays(batch))
    return parsed, drop_static(with_method(parsed, "GET"))


# Landing feeds.

def start_behavior_ingest(stream: DataFrame, place: Place) -> StreamingQuery:
    return jobs.start_ingest(
        stream,
        lambda b: V.accept(b, V.BEHAVIOR_RULE, BEHAVIOR_COLUMNS),
        lambda b: V.reject(b, V.BEHAVIOR_RULE), place)


def read_behavior_ingest(spark: SparkSession, place: Place) -> DataFrame:
    return jobs.read_ingest(spark, place, schemas.USER_BEHAVIOR)


def start_access_log_parse(stream: DataFrame, place: Place) -> StreamingQuery:
    return jobs.start_ingest(
        stream,
        lambda b: A.parse_access_log(V.drop_replays(b)),
        lambda b: A.access_log_rejects(V.drop_replays(b)), place)


def read_access_log_parse(spark: SparkSession, place: Place) -> DataFrame:
    return jobs.read_ingest(spark, place, schemas.REQUEST)


def start_line_landing(lines: DataFrame, feed: str, place: Place) -> StreamingQuery:
    """Turn text lines (``sources.text.stream_lines``) into files of ``feed`` that
    ``feed_stream`` reads from ``line_feed_files(place)``; malformed lines go to the
    ``malformed`` table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, malformed = feed_rows(number_lines(batch, batch_id * BATCH_LINES), feed)
        write_batch(rows, place.table("rows"), batch_id)
        write_batch(malformed, place.table("malformed"), batch_id)
    return run_batches(lines, handle, place.state("lines"), place.every)


def line_feed_files(place: Place) -> str:
    """The files of a feed landed from lines, as a path for ``feed_stream``."""
    return f"{place.table('rows')}/*"


# Windowed counts and rankings.

def start_hot_items(stream: DataFrame, place: Place, n: int = 5) -> StreamingQuery:
    return jobs.start_window_counts(
        stream, _views, ["item_id"], "1 hour", "5 minutes",
                                    ONE_MS, place, ranking=("item_id", n))


def start_hot_items_changes(stream: DataFrame, place: Place, n: int = 5) -> StreamingQuery:
    """Hot items whose ranking changes are also kept as a changelog."""
    return jobs.start_window_counts(
        stream, _views, ["item_id"], "1 hour", "5 minutes",
                                    ONE_MS, place, ranking=("item_id", n), changelog=True)


def read_ranking_changes(spark: SparkSession, place: Place) -> DataFrame:
    return jobs.read_changes(spark, place).select(
        "batch_id", "change", "window_end", "rank", "item_id", "cnt")


def _viewer_slots(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid, views = _views(batch)
    return valid, views.withColumn("slot", visitor_slot("user_id"))


def start_running_visitors(stream: DataFrame, place: Place) -> StreamingQuery:
    return jobs.start_first_per_window(
        stream, _viewer_slots, "slot", "1 hour", ONE_MS, place)


def read_running_visitors(spark: SparkSession, place: Place) -> DataFrame:
    return jobs.read_running_totals(spark, place, "slot")


def _live_views(stream: DataFrame) -> DataFrame:
    return V.valid(stream.where(F.col("behavior") == PAGE_VIEW), V.BEHAVIOR_RULE, ["seq", "user_id", "ts"])


def start_page_views(stream: DataFrame, place: Place) -> StreamingQuery:
    """Page views per hour, each hour written once, when the watermark has passed it."""
    counts = closed_windows.count_rows(_live_views(stream), "1 hour", DELAY, "pv")
    return closed_windows.start_closed(counts, place, "page_views")


def read_page_views(spark: SparkSession, place: Place) -> DataFrame:
    return closed_windows.read_closed(spark, place, "page_views", "pv long")


def start_unique_visitors(stream: DataFrame, place: Place) -> StreamingQuery:
    """Distinct viewing users per hour, written like the page views."""
    counts = closed_windows.count_distinct(_live_views(stream), "user_id", "1 hour", DELAY, "uv")
    return closed_windows.start_closed(counts, place, "unique_visitors")


def read_unique_visitors(spark: SparkSession, place: Place) -> DataFrame:
    return closed_windows.read_closed(spark, place, "unique_visitors", "uv long")


def start_marketing_by_channel(stream: DataFrame, place: Place) -> StreamingQuery:
    return jobs.start_window_counts(
        stream, _marketing, ["channel", "behavior"], "1 hour",
                                    "5 seconds", ONE_MS, place)


def read_marketing_by_channel(spark: SparkSession, place: Place) -> DataFrame:
    return jobs.read_window_counts(spark, place, ["channel", "behavior"]).select(
        "channel", "behavior", "window_end", "cnt")


def start_marketing_total(stream: DataFrame, place: Place) -> StreamingQuery:
    return jobs.start_window_counts(
        stream, _marketing, [], "1 hour", "5 seconds", ONE_MS,
                                    place)


def read_marketing_total(spark: SparkSession, place: Place) -> DataFrame:
    return jobs.read_window_counts(spark, place, []).select(
        F.lit("total").alias("channel"), F.lit("total").alias("behavior"), "window_end", "cnt")


def start_hot_pages(stream: DataFrame, place: Place, n: int = 3) -> StreamingQuery:
    return jobs.start_window_counts(
        stream, _requests, ["url"], "10 minutes", "5 seconds",
                                    WEB_LOG_ALLOWED_MS, place, ranking=("url", n))


def read_ranking(spark: SparkSession, place: Place, key_col: str) -> DataFrame:
    return jobs.read_ranking(spark, place).select("window_end", "rank", key_col, "cnt")


# Joins.

def start_tx_interval_join(orders: DataFrame, receipts: DataFrame, place: Place,
                           lower: int = 3, upper: int = 5) -> StreamingQuery:
    pays = payments(V.valid(orders, V.ORDER_RULE, ["seq", "order_id", "tx_id", "ts"]))
    recs = V.valid(receipts, V.RECEIPT_RULE, ["seq", "tx_id", "pay_channel", "ts"])
    return jobs.start_interval_join(pays, recs, lower, upper, DELAY, place)


def read_tx_interval_join(spark: SparkSession, place: Place) -> DataFrame:
    return jobs.read_pairs(spark, place)


# Keyed state with timers. Replays are dropped behind the watermark there, so the
# state of these streams and of the join holds only rows that can still matter.

def _orders(stream: DataFrame) -> DataFrame:
    return V.valid(stream, V.ORDER_RULE, ["seq", "order_id", "event_type", "tx_id", "ts"])


def start_order_status(orders: DataFrame, place: Place, grace_s: int = 60) -> StreamingQuery:
    return jobs.start_appended(stateful.order_status_stream(_orders(orders), grace_s=grace_s),
                               place, "status")


def read_order_status(spark: SparkSession, place: Place) -> DataFrame:
    """The latest status revision of every order. An order whose pay comes after the
    grace has been forgotten by then, so it also has a row 'paid_without_order'."""
    revisions = jobs.read_appended(spark, place, "status").drop("batch_id")
    newest = F.max("revision").over(Window.partitionBy("order_id"))
    return (revisions.withColumn("_newest", newest).where(F.col("revision") == F.col("_newest"))
            .select("order_id", "status", "create_ts", "pay_ts"))


def start_order_pay_timeout(orders: DataFrame, place: Place) -> StreamingQuery:
    return jobs.start_appended(stateful.order_pay_timeout_stream(_orders(orders)), place,
                               "results")


def read_order_pay_timeout(spark: SparkSession, place: Place) -> DataFrame:
    return jobs.read_appended(spark, place, "results").drop("batch_id")


def start_tx_reconcile(orders: DataFrame, receipts: DataFrame, place: Place) -> StreamingQuery:
    pays = payments(V.valid(orders, V.ORDER_RULE, ["seq", "order_id", "tx_id", "ts"]))
    recs = V.valid(receipts, V.RECEIPT_RULE, ["seq", "tx_id", "pay_channel", "ts"])
    return jobs.start_appended(stateful.reconcile_stream(pays, recs), place, "reconciled")


def read_tx_reconcile(spark: SparkSession, place: Place) -> DataFrame:
    return jobs.read_appended(spark, place, "reconciled").drop("batch_id")


# Alerts and capped counts.

def _login_alerts(rows: DataFrame) -> DataFrame:
    cols = ["user_id", "first_seq", "last_seq", "first_ts", "last_ts", "message"]
    pairs = logins.repeated_failures(rows, 2).select(
        F.lit("two_in_2s_inclusive").alias("rule"), *cols)
    runs = logins.consecutive_failures(rows, 3, 5).select(F.lit("three_in_5s").alias("rule"),
                                                          *cols)
    return pairs.unionByName(runs)


def start_login_alerts(stream: DataFrame, place: Place, delay_ms: int = 3000) -> StreamingQuery:
    """Both failed-login rules over live login events, 3 s of disorder allowed."""
    return jobs.start_released_patterns(
        stream, lambda b: V.accept(b, V.LOGIN_RULE, LOGIN_COLUMNS),
        _login_alerts, delay_ms, 5, place)


def read_login_alerts(spark: SparkSession, place: Place) -> DataFrame:
    return jobs.read_appended(spark, place, "alerts").drop("batch_id")


def start_ad_clicks_by_province(stream: DataFrame, place: Place,
                                limit: int = 100) -> StreamingQuery:
    """Clicks per province in 1-hour windows every 5 minutes after the daily
    cap, whose counters are kept across restarts."""
    return jobs.start_capped_window_counts(
        stream, lambda b: V.accept(b, V.AD_CLICK_RULE, AD_CLICK_COLUMNS),
        ["user_id", "ad_id"], limit, F.to_date(F.from_utc_timestamp("ts", clicks.RESET_ZONE)),
        ["province"], "1 hour", "5 minutes", ONE_MS, place)


def read_ad_clicks_by_province(spark: SparkSession, place: Place) -> DataFrame:
    counts = jobs.read_window_counts(spark, place, ["province"])
    return counts.select("province", "window_end",
                         window_label("window_end").alias("window_label"), "cnt")


def read_click_warnings(spark: SparkSession, place: Place) -> DataFrame:
    return jobs.read_appended(spark, place, "warnings").drop("batch_id")
