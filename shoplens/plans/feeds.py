"""Typed, validated and replay-free views of the feeds in a data folder.

These are the inputs of every job. Each function reads only the columns the
caller asks for and returns one row per ``seq`` of a valid row.

A folder may hold raw feeds or feeds already landed by ``plans.landing`` (typed,
validated, replay-free, partitioned by day). Raw feeds are validated and
deduplicated on the fly, filters first so the replay shuffle carries only the
needed columns; landed feeds are read as they are, with no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import validate as V
from shoplens.sources.feeds import feed_path, pin_utc, read_feed

BEHAVIOR_COLUMNS = ["seq", "user_id", "item_id", "category_id", "behavior", "ts"]
LOGIN_COLUMNS = ["seq", "user_id", "ip", "login_state", "ts"]
MARKETING_COLUMNS = ["seq", "user_id", "behavior", "channel", "ts"]
AD_CLICK_COLUMNS = ["seq", "user_id", "ad_id", "province", "city", "ts"]
ORDER_COLUMNS = ["seq", "order_id", "event_type", "tx_id", "ts"]
RECEIPT_COLUMNS = ["seq", "tx_id", "pay_channel", "ts"]

# The behaviour value that marks an item page view, compared exactly.
PAGE_VIEW = "pv"

RULES = {"behavior_log": V.BEHAVIOR_RULE, "login_events": V.LOGIN_RULE,
         "marketing_events": V.MARKETING_RULE, "ad_clicks": V.AD_CLICK_RULE,
         "order_events": V.ORDER_RULE, "receipt_events": V.RECEIPT_RULE}
LANDED_COLUMNS = {"behavior_log": BEHAVIOR_COLUMNS, "login_events": LOGIN_COLUMNS,
                  "marketing_events": MARKETING_COLUMNS, "ad_clicks": AD_CLICK_COLUMNS,
                  "order_events": ORDER_COLUMNS, "receipt_events": RECEIPT_COLUMNS}


def is_landed(spark: SparkSession, data_dir: str, feed: str) -> bool:
    """Whether ``feed`` in ``data_dir`` is a landed table (it has event times)."""
    pin_utc(spark)
    return "ts" in spark.read.parquet(feed_path(data_dir, feed)).columns


def clean(spark: SparkSession, data_dir: str, feed: str, columns: list[str],
          condition=None) -> DataFrame:
    """Valid rows of ``feed``, one per seq, projected to ``columns`` and
    restricted by ``condition`` (on raw columns that landing keeps)."""
    if is_landed(spark, data_dir, feed):
        landed = spark.read.parquet(feed_path(data_dir, feed))
        if condition is not None:
            landed = landed.where(condition)
        return landed.select(*columns)
    raw = read_feed(spark, data_dir, feed)
    if condition is not None:
        raw = raw.where(condition)
    return V.accept(raw, RULES[feed], columns)


def behaviors(spark: SparkSession, data_dir: str,
              columns: list[str] | None = None) -> DataFrame:
    return clean(spark, data_dir, "behavior_log", columns or BEHAVIOR_COLUMNS)


def page_views(spark: SparkSession, data_dir: str,
               columns: list[str] | None = None) -> DataFrame:
    """Valid behaviour rows whose behaviour is exactly 'pv'."""
    return clean(spark, data_dir, "behavior_log", columns or ["seq", "user_id", "item_id", "ts"],
                 F.col("behavior") == PAGE_VIEW)


def logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(spark, data_dir, "login_events", LOGIN_COLUMNS)


def marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(spark, data_dir, "marketing_events", MARKETING_COLUMNS)


def ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(spark, data_dir, "ad_clicks", AD_CLICK_COLUMNS)


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order events with the transaction id as written."""
    return clean(spark, data_dir, "order_events", ORDER_COLUMNS)


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order events; an empty transaction id becomes null."""
    return order_rows(spark, data_dir).withColumn(
        "tx_id", F.when(F.col("tx_id") != "", F.col("tx_id")))


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(spark, data_dir, "receipt_events", RECEIPT_COLUMNS)


def rejects(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Raw rows of ``feed`` failing its rule, one per seq, with a reason; from a
    landed folder, the rows set aside when it was landed."""
    if is_landed(spark, data_dir, feed):
        return spark.read.parquet(feed_path(data_dir, f"{feed}_rejects"))
    return V.reject(read_feed(spark, data_dir, feed), RULES[feed])
