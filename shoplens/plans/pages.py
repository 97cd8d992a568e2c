"""Web traffic from the access log: parsing, request counts per URL in
10-minute windows sliding every 5 seconds, and the top pages of each window.

Requests are well-formed lines with method exactly 'GET' whose URL does not
end in a static-file suffix. ``url_request_counts`` counts every request;
the revised counts and rankings apply 1 s of disorder and 1 minute of allowed
lateness in arrival order, and the rest goes to ``late_page_requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.reports import PAGE_LINE, ranking_report
from shoplens.operators import access_log as A
from shoplens.operators import lateness as LT
from shoplens.operators.filters import drop_static, with_method
from shoplens.operators.ranking import top_n
from shoplens.operators.validate import drop_replays
from shoplens.operators.windows import interval_counts, sliding_count, window_end, window_steps
from shoplens.plans.feeds import is_landed
from shoplens.session import cut_lineage
from shoplens.schemas import REQUEST
from shoplens.sources.feeds import feed_path, read_feed

WINDOW_SIZE = "10 minutes"
WINDOW_SLIDE = "5 seconds"
DELAY_S = 1
LATENESS_S = 60
TOP_N = 3


def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, ip, user_id, ts, method, url) of well-formed lines. Lines are parsed
    first, so that removing replays moves only the fields a job needs."""
    if is_landed(spark, data_dir, "access_log"):
        return spark.read.parquet(feed_path(data_dir, "access_log")).select(*REQUEST.names)
    return A.parse_access_log(read_feed(spark, data_dir, "access_log")).distinct()


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, line, reason) of lines set aside."""
    if is_landed(spark, data_dir, "access_log"):
        return spark.read.parquet(feed_path(data_dir, "access_log_rejects"))
    return drop_replays(A.access_log_rejects(read_feed(spark, data_dir, "access_log")))


def requests(parsed: DataFrame) -> DataFrame:
    return drop_static(with_method(parsed, "GET"))


def url_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(window_end, url, cnt), every request counted however late."""
    reqs = requests(access_log_parse(spark, data_dir))
    return sliding_count(reqs, ["url"], "ts", WINDOW_SIZE, WINDOW_SLIDE).select(
        "window_end", "url", "cnt")


def _timed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with the largest event time of all earlier well-formed lines."""
    seqs = spark.read.parquet(feed_path(data_dir, "access_log")).select("seq")
    parsed = LT.with_max_earlier(access_log_parse(spark, data_dir), feed=seqs)
    return requests(parsed)


def revised_counts(timed: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
                   delay_s: int = DELAY_S, lateness_s: int = LATENESS_S) -> DataFrame:
    """(window_end, url, cnt) counting each request only in the windows still
    open to it."""
    slide_ms, per_row = window_steps(size, slide)
    lo, hi = LT.first_counted_window(F.col("ts"), F.col("max_earlier_ts"), slide_ms, per_row,
                                     delay_s, lateness_s)
    ranges = timed.select("url", lo.alias("_lo"), hi.alias("_hi"))
    counts = interval_counts(ranges, ["url"], "_lo", "_hi", max_span=per_row)
    return counts.select(window_end("idx", slide_ms).alias("window_end"), "url",
                         F.col("cnt").cast("long").alias("cnt"))


def page_counts_revised(spark: SparkSession, data_dir: str) -> DataFrame:
    """(window_end, url, cnt) after lateness."""
    return revised_counts(_timed_requests(spark, data_dir))


def hot_pages(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """(window_end, rank, url, cnt): the n most requested URLs per window."""
    counts = page_counts_revised(spark, data_dir)
    return top_n(counts, ["window_end"], "url", n).select("window_end", "rank", "url", "cnt")


def hot_pages_report(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """(window_end, report) for every ranked window."""
    return ranking_report(hot_pages(spark, data_dir, n), "url", PAGE_LINE)


def hot_pages_outputs(spark: SparkSession, data_dir: str,
                      n: int = TOP_N) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The ranking and its side output of late requests from one pass over the
    log: the requests with their largest earlier time are checkpointed once
    (when a checkpoint folder is configured) and feed both results."""
    timed = cut_lineage(_timed_requests(spark, data_dir))
    ranking = top_n(revised_counts(timed), ["window_end"], "url", n).select(
        "window_end", "rank", "url", "cnt")
    late = LT.late_rows(timed, WINDOW_SIZE, WINDOW_SLIDE, DELAY_S, LATENESS_S).select(
        "seq", "ts", "url", "max_earlier_ts")
    return ranking, {"late_page_requests": late}


def late_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, ts, url, max_earlier_ts) of requests too late for all windows."""
    late = LT.late_rows(_timed_requests(spark, data_dir), WINDOW_SIZE, WINDOW_SLIDE,
                        DELAY_S, LATENESS_S)
    return late.select("seq", "ts", "url", "max_earlier_ts")


# Parsed lines of the access log in DuckDB SQL.
ACCESS_LOG_CTE = r"""
WITH a AS (SELECT DISTINCT * FROM access_log),
s AS (SELECT seq, line, string_split(line, ' ') AS f FROM a),
t AS (SELECT *, len(f) AS n,
             CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts
      FROM s),
p AS (SELECT seq, f[1] AS ip, f[2] AS user_id, ts, f[6] AS method, f[7] AS url
      FROM t WHERE n >= 7 AND ts IS NOT NULL),
q AS (SELECT *, epoch(ts)::BIGINT AS es,
             max(epoch(ts)::BIGINT) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING) AS m
      FROM p),
r AS (SELECT * FROM q WHERE method = 'GET' AND NOT (url LIKE '%.css' OR url LIKE '%.js'
                                                   OR url LIKE '%.png' OR url LIKE '%.ico'))
"""

ACCESS_LOG_PARSE_SQL = ACCESS_LOG_CTE + """
SELECT seq, ip, user_id, ts, method, url FROM p
"""

ACCESS_LOG_REJECTS_SQL = ACCESS_LOG_CTE + """
SELECT seq, line, CASE WHEN n < 7 THEN 'too_few_fields' ELSE 'bad_time' END AS reason
FROM t WHERE n < 7 OR ts IS NULL
"""

URL_REQUEST_COUNTS_SQL = ACCESS_LOG_CTE + """
, w AS (SELECT url, (es // 5 + i) * 5 AS we FROM r, range(1, 121) x(i))
SELECT make_timestamp(we * 1000000) AS window_end, url, count(*) AS cnt FROM w GROUP BY we, url
"""

PAGE_COUNTS_REVISED_SQL = ACCESS_LOG_CTE + """
, w AS (SELECT url, (es // 5 + i) * 5 AS we, m FROM r, range(1, 121) x(i))
SELECT make_timestamp(we * 1000000) AS window_end, url, count(*) AS cnt
FROM w WHERE m IS NULL OR m <= we + 60 GROUP BY we, url
"""

HOT_PAGES_SQL = """
WITH c AS (""" + PAGE_COUNTS_REVISED_SQL + """)
SELECT window_end, CAST(rank AS INTEGER) AS rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rank FROM c)
WHERE rank <= 3
"""

LATE_PAGE_REQUESTS_SQL = ACCESS_LOG_CTE + """
SELECT seq, ts, url, make_timestamp(m * 1000000) AS max_earlier_ts
FROM r WHERE m >= (es // 5) * 5 + 600 + 61
"""
