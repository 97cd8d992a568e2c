"""Site traffic from the behaviour feed: page views and unique visitors per hour.

Views are valid behaviour rows whose behaviour is exactly 'pv'. Windows are
tumbling epoch-aligned hours labelled by their end.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import visitors
from shoplens.plans import feeds
from shoplens.plans.items import PAGE_VIEWS_CTE
from shoplens.session import checkpoint_root
from shoplens.sources.sinks import write_table

HOUR = "1 hour"
SLOT_SEED = 23
SLOT_BITS = 29


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.page_views(spark, data_dir, ["seq", "user_id", "ts"])


def page_views_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """(window_end, pv): views per hour."""
    return visitors.page_view_count(_views(spark, data_dir), HOUR)


def page_views_hourly_salted(spark: SparkSession, data_dir: str, salt: int = 10) -> DataFrame:
    """(window_end, pv): views per hour counted under ``salt`` sub-keys first."""
    return visitors.salted_page_view_count(_views(spark, data_dir), HOUR, salt)


def unique_visitors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """(window_end, uv): exact distinct viewing users per hour."""
    return visitors.unique_visitors(_views(spark, data_dir), HOUR)


def approx_unique_visitors_hourly(spark: SparkSession, data_dir: str,
                                  rsd: float = 0.02) -> DataFrame:
    """(window_end, uv): fixed-memory estimate of distinct viewers per hour."""
    return visitors.approx_unique_visitors(_views(spark, data_dir), HOUR, rsd)


def store_visitor_sketches(spark: SparkSession, data_dir: str, table: str) -> None:
    """Write one sketch of its visitors per hour to ``table``."""
    write_table(visitors.visitor_sketches(_views(spark, data_dir)), table, "errorifexists")


def visitors_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """(period, period_start, uv): estimated distinct viewers per hour, day and week. The
    views are read once, into a table of hourly sketches, from which all periods follow."""
    table = f"{checkpoint_root(spark)}/visitor-sketches-{uuid.uuid4().hex}"
    store_visitor_sketches(spark, data_dir, table)
    return visitors.merged_visitors(spark.read.parquet(table))


def visitor_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, slot): the bitmap slot of every viewing user."""
    users = _views(spark, data_dir).select("user_id").distinct()
    return visitors.with_slot(users, SLOT_SEED, SLOT_BITS)


def bitmap_visitors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """(window_end, uv): distinct bitmap slots set by viewers per hour."""
    return visitors.bitmap_visitors(_views(spark, data_dir), HOUR, SLOT_SEED, SLOT_BITS)


def running_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(window_end, total, seq): the running visitor total of each hour, one row
    per view that sets a new slot."""
    return visitors.running_visitors(_views(spark, data_dir), HOUR, SLOT_SEED, SLOT_BITS)


def traffic_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(window_end, pv, uv, slot_uv) per hour."""
    return visitors.traffic_summary(_views(spark, data_dir), HOUR, SLOT_SEED, SLOT_BITS)


# Bitmap slot of a user id in DuckDB SQL: the seed-23 fold over its decimal
# text, reduced modulo 2^29 at every step.
_SLOT = ("list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), "
         "lambda c: ord(c)::BIGINT), lambda h, c: (h * 23 + c) % 536870912, 0::BIGINT)")

_HOURLY = PAGE_VIEWS_CTE + """
, h AS (SELECT seq, user_id, epoch_s, epoch_s // 3600 + 1 AS w, """ + _SLOT + """ AS slot FROM v)
"""

PAGE_VIEWS_HOURLY_SQL = _HOURLY + """
SELECT make_timestamp(w * 3600 * 1000000) AS window_end, count(*) AS pv FROM h GROUP BY w
"""

UNIQUE_VISITORS_HOURLY_SQL = _HOURLY + """
SELECT make_timestamp(w * 3600 * 1000000) AS window_end, count(DISTINCT user_id) AS uv
FROM h GROUP BY w
"""

BITMAP_VISITORS_HOURLY_SQL = _HOURLY + """
SELECT make_timestamp(w * 3600 * 1000000) AS window_end, count(DISTINCT slot) AS uv
FROM h GROUP BY w
"""

VISITOR_SLOTS_SQL = _HOURLY + """
SELECT DISTINCT user_id, slot FROM h
"""

TRAFFIC_HOURLY_SUMMARY_SQL = _HOURLY + """
SELECT make_timestamp(w * 3600 * 1000000) AS window_end, count(*) AS pv,
       count(DISTINCT user_id) AS uv, count(DISTINCT slot) AS slot_uv
FROM h GROUP BY w
"""

RUNNING_VISITORS_SQL = _HOURLY + """
, f AS (SELECT w, slot, arg_min(seq, (epoch_s, seq)) AS seq, min((epoch_s, seq)) AS k
        FROM h GROUP BY w, slot)
SELECT make_timestamp(w * 3600 * 1000000) AS window_end,
       row_number() OVER (PARTITION BY w ORDER BY k) AS total, seq
FROM f
"""
