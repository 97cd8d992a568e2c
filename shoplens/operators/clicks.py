"""Click-fraud cap on ad clicks.

Clicks are counted per (user, ad, day), the day being the calendar date at a
fixed zone offset (UTC+08:00 by default), so counters reset at midnight of
that zone in event time. The first ``limit`` clicks of a group pass and the
rest are dropped; the first dropped click raises one blacklist warning.

``row_number() <= limit`` is planned as a window group limit before and after
the shuffle: a fraudster's group ships at most ``limit`` rows per task, however
many clicks it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLACKLIST_MESSAGE = "click over %d times!"
RESET_ZONE = "+08:00"


def with_day(clicks: DataFrame, zone: str = RESET_ZONE) -> DataFrame:
    return clicks.withColumn("day", F.to_date(F.from_utc_timestamp("ts", zone)))


def _numbered(clicks: DataFrame, limit: int, order_by: str, zone: str) -> DataFrame:
    order = (["ts", "seq"] if order_by == "time" else ["seq"] if order_by == "seq" else None)
    if order is None:
        raise ValueError("order_by must be 'time' or 'seq'")
    w = Window.partitionBy("user_id", "ad_id", "day").orderBy(*order)
    return (with_day(clicks, zone).withColumn("_n", F.row_number().over(w))
            .where(F.col("_n") <= limit))


def cap_clicks(clicks: DataFrame, limit: int = 100, order_by: str = "time",
               zone: str = RESET_ZONE) -> DataFrame:
    """Clicks passing the cap, with the input's columns."""
    return _numbered(clicks, limit, order_by, zone).drop("_n", "day")


def click_blacklist(clicks: DataFrame, limit: int = 100, order_by: str = "time",
                    zone: str = RESET_ZONE) -> DataFrame:
    """(user_id, ad_id, day, first_dropped_seq, message) for every group with
    more than ``limit`` clicks."""
    over = _numbered(clicks, limit + 1, order_by, zone).where(F.col("_n") == limit + 1)
    return over.select("user_id", "ad_id", "day", F.col("seq").alias("first_dropped_seq"),
                       F.lit(BLACKLIST_MESSAGE % limit).alias("message"))
