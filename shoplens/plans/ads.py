"""Ad statistics: the click-fraud cap, its blacklist and capped clicks per
province in 1-hour windows sliding every 5 minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.time import window_label
from shoplens.operators import clicks as C
from shoplens.operators.windows import sliding_count
from shoplens.plans import feeds
from shoplens.session import cut_lineage

CLICK_LIMIT = 100
WINDOW_SIZE = "1 hour"
WINDOW_SLIDE = "5 minutes"


def ad_clicks_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, user_id, ad_id, province, city, ts): valid clicks."""
    return feeds.ad_clicks(spark, data_dir)


def capped_ad_clicks(spark: SparkSession, data_dir: str, limit: int = CLICK_LIMIT) -> DataFrame:
    """Clicks passed by the cap, taken in event-time order."""
    return C.cap_clicks(feeds.ad_clicks(spark, data_dir), limit)


def capped_ad_clicks_by_arrival(spark: SparkSession, data_dir: str,
                                limit: int = CLICK_LIMIT) -> DataFrame:
    """Clicks passed by the cap, taken in arrival order."""
    return C.cap_clicks(feeds.ad_clicks(spark, data_dir), limit, order_by="seq")


def click_blacklist(spark: SparkSession, data_dir: str, limit: int = CLICK_LIMIT) -> DataFrame:
    """One warning per (user, ad, day) over the cap."""
    return C.click_blacklist(feeds.ad_clicks(spark, data_dir), limit)


def province_click_counts(capped: DataFrame, size: str = WINDOW_SIZE,
                          slide: str = WINDOW_SLIDE) -> DataFrame:
    """(province, window_end, window_label, cnt) over capped clicks."""
    counts = sliding_count(capped, ["province"], "ts", size, slide)
    return counts.select("province", "window_end", window_label("window_end").alias("window_label"),
                         "cnt")


def ad_clicks_by_province(spark: SparkSession, data_dir: str,
                          limit: int = CLICK_LIMIT) -> DataFrame:
    """Capped clicks per province and window; the blacklist is the side output
    (``click_blacklist``)."""
    return province_click_counts(C.cap_clicks(feeds.ad_clicks(spark, data_dir), limit))


CLICKS_CTE = """
WITH a AS (SELECT DISTINCT * FROM ad_clicks),
v AS (SELECT seq, user_id, ad_id, province, city, epoch_s,
             CAST(make_timestamp((epoch_s + 8 * 3600) * 1000000) AS DATE) AS day
      FROM a WHERE user_id IS NOT NULL AND ad_id IS NOT NULL
        AND epoch_s BETWEEN 0 AND 253402300799),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY epoch_s, seq) AS rn,
             row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY seq) AS arn
      FROM v)
"""

AD_CLICKS_INGEST_SQL = CLICKS_CTE + """
SELECT seq, user_id, ad_id, province, city, make_timestamp(epoch_s * 1000000) AS ts FROM v
"""

CAPPED_AD_CLICKS_SQL = CLICKS_CTE + """
SELECT seq, user_id, ad_id, province, city, make_timestamp(epoch_s * 1000000) AS ts
FROM n WHERE rn <= 100
"""

CAPPED_AD_CLICKS_BY_ARRIVAL_SQL = CLICKS_CTE + """
SELECT seq, user_id, ad_id, province, city, make_timestamp(epoch_s * 1000000) AS ts
FROM n WHERE arn <= 100
"""

CLICK_BLACKLIST_SQL = CLICKS_CTE + """
SELECT user_id, ad_id, day, seq AS first_dropped_seq, 'click over 100 times!' AS message
FROM n WHERE rn = 101
"""

AD_CLICKS_BY_PROVINCE_SQL = CLICKS_CTE + """
, w AS (SELECT province, (epoch_s // 300 + i) * 300 AS we FROM n, range(1, 13) r(i) WHERE rn <= 100)
SELECT province, make_timestamp(we * 1000000) AS window_end,
       strftime(make_timestamp(we * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' AS window_label,
       count(*) AS cnt
FROM w GROUP BY province, we
"""


def ad_clicks_by_province_outputs(spark: SparkSession, data_dir: str,
                                  limit: int = CLICK_LIMIT) -> tuple[DataFrame, dict]:
    """Province counts and the blacklist side output from one read of the clicks."""
    clicks = cut_lineage(feeds.ad_clicks(spark, data_dir))
    return (province_click_counts(C.cap_clicks(clicks, limit)),
            {"click_blacklist": C.click_blacklist(clicks, limit)})
