"""Tumbling counts kept in Spark's own windowed state.

Rows join the state of their window until the watermark passes the window's end; then its
count is appended to the result once and the window leaves the state. Spark's file sink
records which files belong to the result, so a restart neither loses nor repeats windows.
A row counts as long as its window is open, even behind the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.streaming.jobs import Place
from shoplens.streaming.microbatch import trigger


def in_windows(rows: DataFrame, size: str, delay: str, columns: list[str]) -> DataFrame:
    """``columns`` of ``rows`` with the window of their ``ts``. The watermark follows the
    largest ``ts``, ``delay`` behind. Only the window carries event time onwards, so what
    is kept per row lives as long as its window."""
    return rows.withWatermark("ts", delay).select(F.window("ts", size).alias("window"), *columns)


def count_rows(rows: DataFrame, size: str, delay: str, name: str) -> DataFrame:
    """(window_end, ``name``): rows per closed window, each seq once."""
    return _per_window(in_windows(rows, size, delay, ["seq"]), "seq", name)


def count_distinct(rows: DataFrame, column: str, size: str, delay: str, name: str) -> DataFrame:
    """(window_end, ``name``): distinct values of ``column`` per closed window."""
    return _per_window(in_windows(rows, size, delay, [column]), column, name)


def _per_window(rows: DataFrame, column: str, name: str) -> DataFrame:
    once = rows.dropDuplicates(["window", column])
    return once.groupBy("window").agg(F.count("*").alias(name)).select(F.col("window.end").alias("window_end"), name)


def start_closed(counts: DataFrame, place: Place, table: str) -> StreamingQuery:
    """Append closed windows to ``table``."""
    return (counts.writeStream.outputMode("append").format("parquet").option("path", place.table(table))
            .option("checkpointLocation", place.state(table)).trigger(**trigger(place.every)).start())


def read_closed(spark: SparkSession, place: Place, table: str, columns: str) -> DataFrame:
    """The windows closed so far, with the result's other ``columns`` and their types."""
    return spark.read.schema(f"window_end timestamp, {columns}").parquet(place.table(table))
