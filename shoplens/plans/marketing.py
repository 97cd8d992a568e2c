"""App marketing statistics: events per channel and behaviour, uninstalls
left out, in 1-hour windows sliding every 5 seconds.

Each row lies in 720 windows; the counts are computed from change points of
the running count (``operators.windows``), whose cost follows the number of
rows and output windows rather than 720 per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.filters import drop_uninstalls
from shoplens.operators.windows import sliding_count
from shoplens.plans import feeds

WINDOW_SIZE = "1 hour"
WINDOW_SLIDE = "5 seconds"
TOTAL_LABEL = "total"


def marketing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, user_id, behavior, channel, ts): valid marketing rows."""
    return feeds.marketing(spark, data_dir)


def marketing_by_channel(spark: SparkSession, data_dir: str, size: str = WINDOW_SIZE,
                         slide: str = WINDOW_SLIDE) -> DataFrame:
    """(channel, behavior, window_end, cnt)."""
    rows = drop_uninstalls(feeds.marketing(spark, data_dir))
    return sliding_count(rows, ["channel", "behavior"], "ts", size, slide).select(
        "channel", "behavior", "window_end", "cnt")


def marketing_total(spark: SparkSession, data_dir: str, size: str = WINDOW_SIZE,
                    slide: str = WINDOW_SLIDE) -> DataFrame:
    """(channel, behavior, window_end, cnt) with both labels 'total'."""
    rows = drop_uninstalls(feeds.marketing(spark, data_dir))
    return sliding_count(rows, [], "ts", size, slide).select(
        F.lit(TOTAL_LABEL).alias("channel"), F.lit(TOTAL_LABEL).alias("behavior"),
        "window_end", "cnt")


MARKETING_CTE = """
WITH m AS (SELECT DISTINCT * FROM marketing_events),
v AS (SELECT * FROM m WHERE epoch_ms BETWEEN 0 AND 253402300799999)
"""

MARKETING_INGEST_SQL = MARKETING_CTE + """
SELECT seq, user_id, behavior, channel, make_timestamp(epoch_ms * 1000) AS ts FROM v
"""

_PANES = MARKETING_CTE + """
, p AS (SELECT channel, behavior, epoch_ms // 5000 AS pane, count(*) AS n FROM v
        WHERE behavior IS DISTINCT FROM 'UNINSTALL' GROUP BY ALL)
, w AS (SELECT channel, behavior, pane + i AS k, n FROM p, range(1, 721) r(i))
"""

MARKETING_BY_CHANNEL_SQL = _PANES + """
SELECT channel, behavior, make_timestamp(k * 5000 * 1000) AS window_end, sum(n)::BIGINT AS cnt
FROM w GROUP BY channel, behavior, k
"""

MARKETING_TOTAL_SQL = _PANES + """
SELECT 'total' AS channel, 'total' AS behavior, make_timestamp(k * 5000 * 1000) AS window_end,
       sum(n)::BIGINT AS cnt
FROM w GROUP BY k
"""
