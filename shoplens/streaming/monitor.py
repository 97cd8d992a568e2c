"""Live figures of the whole shop, asked in SQL of the feeds while they run.

Every live feed is offered to SQL under a name, with its event time as ``ts``. One
statement counts the rows of each figure in windows of 5 minutes, each seq once. A window
is written when the slowest feed's clock has passed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import access_log as A
from shoplens.operators.validate import valid
from shoplens.plans.feeds import LANDED_COLUMNS, RULES
from shoplens.sources.sinks import register
from shoplens.streaming import closed_windows
from shoplens.streaming.jobs import Place

FIGURES_SQL = """
SELECT window.end AS window_end, figure, count(*) AS cnt FROM (
  SELECT window(ts, '5 minutes') AS window, figure, seq FROM (
    SELECT ts, seq, CASE behavior WHEN 'pv' THEN 'views' ELSE 'purchases' END AS figure
      FROM live_behavior_log WHERE behavior IN ('pv', 'buy')
    UNION ALL SELECT ts, seq, 'requests' FROM live_access_log WHERE method = 'GET' AND NOT url RLIKE '[.](css|js|png|ico)\\\\z'
    UNION ALL SELECT ts, seq, 'marketing_events' FROM live_marketing_events WHERE NOT behavior <=> 'UNINSTALL'
    UNION ALL SELECT ts, seq, 'ad_clicks' FROM live_ad_clicks
    UNION ALL SELECT ts, seq, 'failed_logins' FROM live_login_events WHERE login_state = 'fail'
    UNION ALL SELECT ts, seq, CASE event_type WHEN 'create' THEN 'orders' ELSE 'payments' END
      FROM live_order_events WHERE event_type IN ('create', 'pay')
    UNION ALL SELECT ts, seq, 'receipts' FROM live_receipt_events
  ) GROUP BY window, figure, seq
) GROUP BY window, figure
"""


def offer_feed(stream: DataFrame, feed: str, delay: str = "1 millisecond") -> DataFrame:
    """Register the valid rows of a live feed as ``live_<feed>``."""
    rows = A.parse_access_log(stream) if feed == "access_log" else valid(stream, RULES[feed], LANDED_COLUMNS[feed])
    return register(rows.withWatermark("ts", delay), f"live_{feed}")


def start_shop_monitor(streams: dict[str, DataFrame], place: Place) -> StreamingQuery:
    """Write the figures of closed windows; ``streams`` has every feed by its name."""
    for feed, stream in streams.items():
        offer_feed(stream, feed)
    figures = next(iter(streams.values())).sparkSession.sql(FIGURES_SQL)
    return closed_windows.start_closed(figures, place, "figures")


def read_shop_monitor(spark: SparkSession, place: Place) -> DataFrame:
    """(window_end, figure, cnt) of the windows closed so far."""
    return closed_windows.read_closed(spark, place, "figures", "figure string, cnt long")
