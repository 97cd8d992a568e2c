"""Event-time window counts.

Windows are epoch-aligned and half-open, ``[end - size, end)``, labelled by their
end, and an empty window emits nothing. Window ``k`` of a slide ``s`` ends at
``k * s``; a row at time ``t`` in pane ``p = floor(t / s)`` lies in windows
``p + 1 .. p + size / s``.

Two physical forms compute the same counts:

* **expand** (``sliding_count(..., form="expand")``): count per (keys, pane),
  then add each pane count to the ``size / slide`` windows it belongs to. The
  work is one hash insert per row plus ``size / slide`` per non-empty pane,
  which is cheap for a coarse slide (12 windows per row for 1 h every 5 min).
* **change points** (``interval_counts``): every row adds one to a contiguous
  range of window indices. The count is a step function of the index, changing
  only at range starts and ends, so it is a running sum of +1/-1 deltas. Each
  constant step is then expanded into its windows. The work is proportional
  to the input plus the output, not to ``size / slide`` per row, which is what
  720 windows per row (1 h every 5 s) needs. The running sum is split into
  chunks of window indices, and each chunk starts from the sum of all earlier
  chunks, so one hot key or a keyless total still runs in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DEFAULT_CHUNK_WINDOWS = 4096


def _seconds(duration: str | int | float) -> float:
    """'1 hour', '5 minutes', '5 seconds', '300 ms' or a number of seconds."""
    if isinstance(duration, (int, float)):
        return float(duration)
    amount, unit = duration.strip().split()
    unit = unit.lower().rstrip("s")
    scale = {"millisecond": 0.001, "m": 0.001, "second": 1, "sec": 1, "minute": 60,
             "min": 60, "hour": 3600, "day": 86400}
    if unit not in scale:
        raise ValueError(f"unknown duration unit in {duration!r}")
    return float(amount) * scale[unit]


def window_steps(size: str | int | float, slide: str | int | float | None) -> tuple[int, int]:
    """(slide in ms, windows per row); the size must be a multiple of the slide."""
    size_ms = round(_seconds(size) * 1000)
    slide_ms = round(_seconds(slide if slide is not None else size) * 1000)
    if size_ms % slide_ms:
        raise ValueError("the window size must be a multiple of the slide")
    return slide_ms, size_ms // slide_ms


def pane_index(ts: str | Column, slide_ms: int) -> Column:
    """Index of the slide-sized pane holding ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_millis(col) / F.lit(slide_ms)).cast("long")


def window_end(index: str | Column, slide_ms: int) -> Column:
    col = F.col(index) if isinstance(index, str) else index
    return F.timestamp_millis(col * F.lit(slide_ms))


def interval_counts(df: DataFrame, keys: Sequence[str], lo: str, hi: str,
                    max_span: int, weight: str | None = None,
                    chunk: int | None = None) -> DataFrame:
    """Per key, the summed ``weight`` (default 1 per row) at every window index
    covered by the rows' inclusive ``[lo, hi]`` ranges, as (keys, idx, cnt) for
    the indices where it is positive.

    ``max_span`` bounds ``hi - lo + 1``; every chunk of ``chunk >= max_span``
    indices that has a positive count then also holds a change point, so each
    chunk can be expanded from its own rows and a carried-in running total.
    """
    keys = list(keys)
    chunk = max(chunk or _DEFAULT_CHUNK_WINDOWS, max_span)
    w = F.col(weight) if weight else F.lit(1).cast("long")
    ranges = df.where(F.col(lo) <= F.col(hi)).select(
        *keys, F.col(lo).alias("_lo"), F.col(hi).alias("_hi"), w.alias("_w"))
    # Each range is a +w step at lo and a -w step after hi; steps that meet at
    # one index are summed (partially, before the shuffle).
    steps = ranges.select(*keys, F.inline(F.array(
        F.struct(F.col("_lo").alias("idx"), F.col("_w").alias("d")),
        F.struct((F.col("_hi") + 1).alias("idx"), (-F.col("_w")).alias("d")))))
    deltas = (steps.groupBy(*keys, "idx").agg(F.sum("d").alias("d"))
              .withColumn("chunk", F.floor(F.col("idx") / chunk).cast("long")))
    # Running total carried into each chunk: the sum of all earlier chunks of
    # the key. One row per (key, chunk), so this window is small.
    by_key = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = (deltas.groupBy(*keys, "chunk").agg(F.sum("d").alias("total"))
               .select(*keys, "chunk", (F.col("chunk") * chunk).alias("idx"),
                       F.coalesce(F.sum("total").over(by_key), F.lit(0)).cast("long")
                       .alias("d")))
    in_chunk = Window.partitionBy(*keys, "chunk").orderBy("idx")
    running = F.sum("d").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    nxt = F.lead("idx", 1).over(in_chunk)
    steps_in_chunk = deltas.unionByName(carried).select(
        *keys, "chunk", "idx", running.alias("cnt"),
        F.coalesce(nxt, (F.col("chunk") + 1) * chunk).alias("next_idx"))
    return (steps_in_chunk
            .where((F.col("cnt") > 0) & (F.col("next_idx") > F.col("idx")))
            .select(*keys, F.explode(F.sequence("idx", F.col("next_idx") - 1)).alias("idx"),
                    "cnt"))


def sliding_count(df: DataFrame, keys: Sequence[str], ts: str = "ts",
                  size: str | int = "1 hour", slide: str | int | None = None,
                  form: str = "auto", count_col: str = "cnt") -> DataFrame:
    """Rows per key and window as (keys, window_end, cnt); tumbling when
    ``slide`` is None. ``form`` is 'expand', 'change_points' or 'auto', which
    expands up to 16 windows per row and uses change points above that."""
    keys = list(keys)
    slide_ms, per_row = window_steps(size, slide)
    if form == "auto":
        form = "expand" if per_row <= 16 else "change_points"
    panes = df.select(*keys, pane_index(ts, slide_ms).alias("_pane"))
    if form == "expand" and per_row == 1:
        counted = (panes.groupBy(*keys, (F.col("_pane") + 1).alias("idx"))
                   .agg(F.count(F.lit(1)).alias("cnt")))
    elif form == "expand":
        # Rows are counted per (key, pane) first, so the copies into each of
        # the pane's windows are made once per pane, not once per row.
        per_pane = panes.groupBy(*keys, "_pane").agg(F.count(F.lit(1)).alias("_n"))
        counted = (per_pane.select(*keys, "_n", F.explode(F.sequence(
                       F.col("_pane") + 1, F.col("_pane") + per_row)).alias("idx"))
                   .groupBy(*keys, "idx").agg(F.sum("_n").alias("cnt")))
    elif form == "change_points":
        ranges = panes.select(*keys, (F.col("_pane") + 1).alias("_lo"),
                              (F.col("_pane") + per_row).alias("_hi"))
        counted = interval_counts(ranges, keys, "_lo", "_hi", max_span=per_row)
    else:
        raise ValueError(f"unknown form {form!r}")
    return counted.select(*keys, window_end("idx", slide_ms).alias("window_end"),
                          F.col("cnt").cast("long").alias(count_col))
