"""Printable ranking reports, one text block per window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Layout of the printed reports: a header with the window's last millisecond,
# a "Top k" banner, one line per rank and two blank lines.
REPORT_TIME_HEADER = "统计时间："
REPORT_BANNER = "=============== Top%d ===============\n"
ITEM_LINE = "NO%d: 商品ID = %d 热门度 = %d\n"
PAGE_LINE = "NO %d: 页面URL = %s 浏览量 = %d\n"


def ranking_report(ranked: DataFrame, key_col: str, line_format: str,
                   window_col: str = "window_end") -> DataFrame:
    """One ``report`` per window of a ranking with columns
    (``window_col``, rank, ``key_col``, cnt). A window holds at most its top-n
    rows, so collecting them per window is bounded by n."""
    per_window = ranked.groupBy(window_col).agg(
        F.sort_array(F.collect_list(F.struct("rank", key_col, "cnt"))).alias("rows"))
    lines = F.transform(
        "rows", lambda r: F.format_string(line_format, r["rank"], r[key_col], r["cnt"]))
    last_ms = F.col(window_col) - F.expr("INTERVAL 1 MILLISECOND")
    report = F.concat(
        F.lit(REPORT_TIME_HEADER), F.date_format(last_ms, "yyyy-MM-dd HH:mm:ss.SSS"), F.lit("\n"),
        F.format_string(REPORT_BANNER, F.size("rows")),
        F.array_join(lines, ""),
        F.lit("\n\n"))
    return per_window.select(window_col, report.alias("report"))
