"""Streaming inputs: a feed arrives as Parquet files appearing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import FEED_SCHEMAS
from shoplens.sources.feeds import pin_utc


def feed_stream(spark: SparkSession, folder: str, feed: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows of ``feed`` from files appearing under ``folder`` (a folder or a
    glob). A micro-batch takes all new files, or at most ``max_files_per_trigger``."""
    pin_utc(spark)
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
