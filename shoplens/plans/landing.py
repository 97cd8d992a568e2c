"""Landing the raw feeds once: typed, validated, replay-free tables.

``land_feeds`` writes, for each feed, ``<out>/<feed>.parquet`` with the clean
rows (partitioned by UTC day of the event time, each day spread over as many
tasks as its share of the rows asks for, and sorted by seq inside each file) and
``<out>/<feed>_rejects.parquet`` with the rows set aside. Every job of ``shoplens.plans`` reads a landed folder directly: the replay shuffle and
the validation are paid once, and a time-bounded job reads only the days it
needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import access_log as A
from shoplens.operators import validate as V
from shoplens.operators.validate import drop_replays
from shoplens.plans import feeds
from shoplens.sources.feeds import feed_path, pin_utc, read_feed
from shoplens.sources.text import feed_rows, read_lines

FEEDS = ["behavior_log", "access_log", "marketing_events", "ad_clicks", "login_events",
         "order_events", "receipt_events"]


def landed_rows(raw: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """(clean rows, set-aside rows) of the raw rows of one feed."""
    if feed == "access_log":
        return A.parse_access_log(raw).distinct(), drop_replays(A.access_log_rejects(raw))
    rule = feeds.RULES[feed]
    return V.accept(raw, rule, feeds.LANDED_COLUMNS[feed]), V.reject(raw, rule)


def land_rows(raw: DataFrame, feed: str, out_dir: str) -> None:
    """Write one feed's clean and set-aside rows to ``out_dir``."""
    rows, set_aside = landed_rows(raw, feed)
    (rows.withColumn("day", F.to_date("ts"))
     .repartitionByRange("day", "seq").sortWithinPartitions("day", "seq")
     .write.mode("overwrite").partitionBy("day").parquet(feed_path(out_dir, feed)))
    set_aside.write.mode("overwrite").parquet(feed_path(out_dir, f"{feed}_rejects"))


def land_feeds(spark: SparkSession, data_dir: str, out_dir: str,
               names: list[str] | None = None) -> None:
    """Land the feed tables of ``data_dir``."""
    for feed in names or FEEDS:
        land_rows(read_feed(spark, data_dir, feed), feed, out_dir)


def land_lines(spark: SparkSession, path: str, feed: str, out_dir: str) -> None:
    """Land a feed from text files. Lines that don't have its fields go to
    ``<out>/<feed>_malformed.parquet``."""
    pin_utc(spark)
    rows, malformed = feed_rows(read_lines(spark, path), feed)
    land_rows(rows, feed, out_dir)
    malformed.write.mode("overwrite").parquet(feed_path(out_dir, f"{feed}_malformed"))
