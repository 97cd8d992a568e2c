"""Landing the behaviour feed: the clean typed table, its quarantine, and the
export of raw rows as comma-separated topic lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.validate import drop_replays
from shoplens.plans import feeds
from shoplens.sources.feeds import read_feed
from shoplens.sources.text import to_delimited

EXPORT_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "epoch_s"]


def behavior_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, user_id, item_id, category_id, behavior, ts): valid rows, one per
    seq, values as given."""
    return feeds.behaviors(spark, data_dir)


def behavior_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw columns of rejected rows with a ``reason``."""
    return feeds.rejects(spark, data_dir, "behavior_log")


def behavior_topic_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, value): every row, one per seq, as the line the loader publishes."""
    if feeds.is_landed(spark, data_dir, "behavior_log"):
        # Landed rows have a time instead of its number; those set aside are as they came.
        landed = feeds.behaviors(spark, data_dir).withColumn("epoch_s", F.unix_seconds("ts"))
        columns = ["seq", *EXPORT_COLUMNS]
        rows = landed.select(columns).unionByName(feeds.rejects(spark, data_dir, "behavior_log").select(columns))
    else:
        rows = drop_replays(read_feed(spark, data_dir, "behavior_log"))
    return rows.select("seq", to_delimited(rows, EXPORT_COLUMNS).alias("value"))


BEHAVIOR_CTE = """
WITH b AS (SELECT DISTINCT * FROM behavior_log),
t AS (SELECT *, CASE WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL
                          OR behavior IS NULL OR epoch_s IS NULL THEN 'null_field'
                     WHEN epoch_s < 0 OR epoch_s > 253402300799 THEN 'bad_time' END AS reason
      FROM b)
"""

BEHAVIOR_INGEST_SQL = BEHAVIOR_CTE + """
SELECT seq, user_id, item_id, category_id, behavior, make_timestamp(epoch_s * 1000000) AS ts
FROM t WHERE reason IS NULL
"""

BEHAVIOR_REJECTS_SQL = BEHAVIOR_CTE + """
SELECT seq, user_id, item_id, category_id, behavior, epoch_s, reason FROM t
WHERE reason IS NOT NULL
"""

BEHAVIOR_TOPIC_EXPORT_SQL = BEHAVIOR_CTE + """
SELECT seq, concat_ws(',', coalesce(CAST(user_id AS VARCHAR), ''),
                      coalesce(CAST(item_id AS VARCHAR), ''),
                      coalesce(CAST(category_id AS VARCHAR), ''), coalesce(behavior, ''),
                      coalesce(CAST(epoch_s AS VARCHAR), '')) AS value
FROM t
"""
