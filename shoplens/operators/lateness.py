"""Late rows under a watermark with allowed lateness, computed in batch.

Rows are taken in arrival (seq) order. The watermark seen by a row is the
largest event time among rows that arrived before it, minus the disorder
``delay``. A (row, window) pair still counts while that watermark has not
passed the window's end plus ``lateness``: with whole seconds, while
``M <= window_end + delay + lateness - 1``, M being the largest earlier time.
A row counting in none of its windows is diverted as late.

M is a prefix maximum over the whole feed in seq order, computed in parallel
over seq ranges (``sequence.max_before``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.sequence import max_before
from shoplens.operators.windows import window_steps


def with_max_earlier(rows: DataFrame, out_col: str = "max_earlier_ts", rows_per_chunk: int = 1_000_000,
                     feed: DataFrame | None = None) -> DataFrame:
    """Adds the largest ``ts`` among rows with a smaller seq. ``feed`` is the raw feed
    that ``rows`` come from, if they have yet to be parsed."""
    return max_before(rows, "ts", out_col, rows_per_chunk=rows_per_chunk, ranges_of=feed)


def first_counted_window(ts: Column, max_earlier: Column, slide_ms: int, per_row: int,
                         delay_s: int, lateness_s: int) -> tuple[Column, Column]:
    """(lo, hi): the window indices (end = index * slide) a row at ``ts`` still
    counts in, given the largest earlier time ``max_earlier``."""
    slide_s = slide_ms // 1000
    pane = F.floor(F.unix_seconds(ts) / slide_s).cast("long")
    keep_until = F.unix_seconds(max_earlier) - (delay_s + lateness_s - 1)
    first_open = F.ceil(keep_until / F.lit(slide_s)).cast("long")
    lo = F.when(max_earlier.isNull(), pane + 1).otherwise(F.greatest(pane + 1, first_open))
    return lo, pane + per_row


def late_rows(rows: DataFrame, size: str, slide: str, delay_s: int, lateness_s: int,
              max_col: str = "max_earlier_ts") -> DataFrame:
    """Rows (with ``max_col`` already added) too late for all their windows."""
    slide_ms, per_row = window_steps(size, slide)
    lo, hi = first_counted_window(F.col("ts"), F.col(max_col), slide_ms, per_row,
                                  delay_s, lateness_s)
    return rows.where(lo > hi)


def open_window_range(ts: Column, max_earlier: Column, slide_ms: int, per_row: int,
                      allowed_ms: int) -> tuple[Column, Column]:
    """(lo, hi) window indices of a row at ``ts`` that are still open when the
    largest earlier event time is ``max_earlier``: a window closes once
    ``max_earlier - allowed_ms`` (delay plus lateness) reaches its end."""
    pane = F.floor(F.unix_millis(ts) / F.lit(slide_ms)).cast("long")
    first_open = F.floor((F.unix_millis(max_earlier) - F.lit(allowed_ms)) / F.lit(slide_ms)) \
        .cast("long") + 1
    lo = F.when(max_earlier.isNull(), pane + 1).otherwise(F.greatest(pane + 1, first_open))
    return lo, pane + per_row
