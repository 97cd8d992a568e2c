"""Trending items: views per item in sliding windows and the top items of each.

Defaults: 1-hour windows sliding every 5 minutes, top 5 items, ties broken by
the smaller item id. The ``*_SQL`` constants state the same results in plain SQL
over the raw feed tables; the tests compare the jobs with them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.reports import ITEM_LINE, ranking_report
from shoplens.operators.ranking import top_n
from shoplens.operators.windows import sliding_count
from shoplens.plans import feeds
from shoplens.sources.sinks import register

WINDOW_SIZE = "1 hour"
WINDOW_SLIDE = "5 minutes"
TOP_N = 5


def item_view_counts(spark: SparkSession, data_dir: str, size: str = WINDOW_SIZE,
                     slide: str = WINDOW_SLIDE) -> DataFrame:
    """(window_end, item_id, cnt): views per item and sliding window."""
    views = feeds.page_views(spark, data_dir, ["seq", "item_id", "ts"])
    return sliding_count(views, ["item_id"], "ts", size, slide).select(
        "window_end", "item_id", "cnt")


def hot_items(spark: SparkSession, data_dir: str, n: int = TOP_N, size: str = WINDOW_SIZE,
              slide: str = WINDOW_SLIDE) -> DataFrame:
    """(window_end, rank, item_id, cnt): the n most viewed items per window."""
    counts = item_view_counts(spark, data_dir, size, slide)
    return top_n(counts, ["window_end"], "item_id", n).select(
        "window_end", "rank", "item_id", "cnt")


def hot_items_report(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """(window_end, report): the ranking of each window as printable text."""
    return ranking_report(hot_items(spark, data_dir, n), "item_id", ITEM_LINE)


# The ranking as one SQL statement over a view of valid behaviour rows; `{view}`
# is the view's name, `{n}`, `{size}` and `{slide}` the parameters.
HOT_ITEMS_STATEMENT = """
SELECT window_end, rank, item_id, cnt FROM (
  SELECT window_end, item_id, cnt,
         row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank
  FROM (
    SELECT window(ts, '{size}', '{slide}').end AS window_end, item_id, count(item_id) AS cnt
    FROM {view}
    WHERE behavior = 'pv'
    GROUP BY window(ts, '{size}', '{slide}'), item_id))
WHERE rank <= {n}
"""

RANK_VIEW_STATEMENT = """
SELECT window_end, rank, item_id, cnt FROM (
  SELECT window_end, item_id, cnt,
         row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank
  FROM {view})
WHERE rank <= {n}
"""


def _view_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def hot_items_sql(spark: SparkSession, data_dir: str, n: int = TOP_N,
                  size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """The ranking of ``hot_items`` as a single SQL query over a view of the
    valid behaviour rows, whose ``ts`` column is their event time."""
    view = _view_name("user_behavior")
    register(feeds.behaviors(spark, data_dir, ["seq", "item_id", "behavior", "ts"]), view)
    return spark.sql(HOT_ITEMS_STATEMENT.format(view=view, n=n, size=size, slide=slide))


def hot_items_from_view(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Windowed counts registered as a view, ranked by a SQL query over it."""
    view = _view_name("item_view_counts")
    register(item_view_counts(spark, data_dir), view)
    return spark.sql(RANK_VIEW_STATEMENT.format(view=view, n=n))


# Valid page views of the behaviour feed, one per seq, in DuckDB SQL.
PAGE_VIEWS_CTE = """
WITH b AS (SELECT DISTINCT * FROM behavior_log),
v AS (SELECT seq, user_id, item_id, epoch_s FROM b
      WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
        AND behavior IS NOT NULL AND epoch_s BETWEEN 0 AND 253402300799
        AND behavior = 'pv')
"""

ITEM_VIEW_COUNTS_SQL = PAGE_VIEWS_CTE + """
, w AS (SELECT item_id, (epoch_s // 300 + i) * 300 AS we FROM v, range(1, 13) r(i))
SELECT make_timestamp(we * 1000000) AS window_end, item_id, count(*) AS cnt
FROM w GROUP BY we, item_id
"""

HOT_ITEMS_SQL = """
WITH c AS (""" + ITEM_VIEW_COUNTS_SQL + """)
SELECT window_end, CAST(rank AS INTEGER) AS rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank
  FROM c) WHERE rank <= 5
"""
