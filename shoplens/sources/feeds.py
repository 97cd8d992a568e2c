"""Reading the shop's feed tables.

A data folder holds one Parquet table per feed (``<folder>/<feed>.parquet``).
Tables are read with their fixed schema so a drifted file fails loudly rather
than being re-typed, and Spark prunes columns and pushes filters into the scan.

All event times are UTC: reading a feed pins the session time zone to UTC, so
parsed log times, window labels and calendar days never depend on where the
job happens to run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import FEED_SCHEMAS


def feed_path(data_dir: str, feed: str) -> str:
    return f"{data_dir.rstrip('/')}/{feed}.parquet"


def pin_utc(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """The raw rows of ``feed`` in ``data_dir``, replays included. A table that lacks
    one of the feed's columns is an error, not a column of nulls."""
    pin_utc(spark)
    path = feed_path(data_dir, feed)
    missing = set(FEED_SCHEMAS[feed].names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(path)
