"""Streaming jobs. Each ``start_*`` function starts a query that reads a feed
folder and keeps its result tables under ``out`` with its checkpoint under
``checkpoint``; the matching ``read_*`` function returns the current result.

Counts use the micro-batch tables of ``microbatch``: every batch adds the
counts of its rows to the windows still open to them (windows close once the
largest earlier event time, less the delay and allowed lateness, reaches their
end) and sends rows with no open window to a late table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.lateness import open_window_range
from shoplens.operators.ranking import top_n
from shoplens.operators.sequence import ordinal
from shoplens.operators.windows import interval_counts, window_end, window_steps
from shoplens.streaming.microbatch import (EventClock, latest, read_batches, read_table, run_batches,
                                           summed, write_batch)

Prepare = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class Place:
    """Where a streaming job keeps its tables and its checkpoint, and how often it
    looks for new rows; without ``every`` it processes what is there and stops."""

    out: str
    checkpoint: str
    every: str | None = None

    def table(self, name: str) -> str:
        return f"{self.out.rstrip('/')}/{name}"

    def state(self, name: str) -> str:
        return f"{self.checkpoint.rstrip('/')}/{name}"


def _timestamp(millis: int | None) -> Column:
    return F.timestamp_millis(F.lit(millis).cast("long"))


def start_ingest(stream: DataFrame, accept: Callable[[DataFrame], DataFrame],
                 reject: Callable[[DataFrame], DataFrame], place: Place) -> StreamingQuery:
    """Append accepted rows to ``accepted`` and set the others aside in
    ``rejected``, once per seq and exactly once across restarts."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(accept(batch), place.table("accepted"), batch_id)
        write_batch(reject(batch), place.table("rejected"), batch_id)
        batch.unpersist()
    return run_batches(stream, handle, place.state("ingest"), place.every, place.table("seen"))


def read_ingest(spark: SparkSession, place: Place, schema: T.StructType,
                which: str = "accepted") -> DataFrame:
    return read_table(spark, place.table(which), schema).drop("batch_id")


def ranking_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows leaving (``change`` '-') and entering (``change`` '+') a ranking:
    a full outer join of the old and new ranked rows of the touched windows."""
    cols = old.columns
    o = old.select(*cols, F.lit(True).alias("_old"))
    n = new.select(*cols, F.lit(True).alias("_new"))
    both = o.join(n, cols, "full_outer")
    return both.where(F.col("_old").isNull() | F.col("_new").isNull()).select(
        F.when(F.col("_new").isNull(), F.lit("-")).otherwise(F.lit("+")).alias("change"), *cols)


def start_window_counts(stream: DataFrame, prepare: Prepare, keys: Sequence[str],
                        size: str, slide: str | None, allowed_ms: int, place: Place,
                        ranking: tuple[str, int] | None = None,
                        changelog: bool = False) -> StreamingQuery:
    """Keep per-window counts of a stream.

    ``prepare`` turns a micro-batch into (valid rows with ``ts``, counted rows
    with ``keys`` and ``ts``): all valid rows move the clock, only counted rows
    are counted. With ``ranking=(key_col, n)`` the windows a batch touches are
    re-ranked from their revised counts into the ``ranking`` table; with
    ``changelog`` the rows leaving and entering each ranking are also appended
    to the ``changes`` table.
    """
    keys = list(keys)
    slide_ms, per_row = window_steps(size, slide)
    clock = EventClock(place.table("clock"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid, counted = prepare(batch)
        valid = valid.persist()
        previous = clock.before(spark, batch_id)
        lo, hi = open_window_range(F.col("ts"), _timestamp(previous.max_ms), slide_ms, per_row,
                                   allowed_ms)
        ranged = counted.select(*keys, "seq", "ts", lo.alias("_lo"), hi.alias("_hi"))
        counts = interval_counts(ranged, keys, "_lo", "_hi", max_span=per_row).select(
            *keys, window_end("idx", slide_ms).alias("window_end"),
            F.col("cnt").cast("long").alias("cnt"))
        counts = counts.persist()
        write_batch(counts, place.table("counts"), batch_id)
        write_batch(ranged.where(F.col("_lo") > F.col("_hi")).select(
            *keys, "seq", "ts", _timestamp(previous.max_ms).alias("max_earlier_ts")),
            place.table("late"), batch_id)
        if ranking is not None:
            key_col, n = ranking
            touched = counts.select("window_end").distinct()
            # Only batches since the first touched window began can hold rows of them.
            oldest = counts.agg(F.min(F.unix_millis("window_end"))).first()[0]
            since = batch_id if oldest is None else min(batch_id, previous.first_batch(oldest - slide_ms * per_row))
            earlier = read_batches(spark, place.table("counts"), since, batch_id)
            revised = summed(earlier.join(touched, "window_end", "left_semi"),
                             keys + ["window_end"])
            ranked = top_n(revised, ["window_end"], key_col, n).select(
                "window_end", "rank", key_col, "cnt").persist()
            if changelog:
                kept = (latest(read_batches(spark, place.table("ranking"), since, batch_id - 1),
                               ["window_end"]).join(touched, "window_end", "left_semi")
                        if since < batch_id else ranked.limit(0))
                write_batch(ranking_changes(kept.select(*ranked.columns), ranked),
                            place.table("changes"), batch_id)
            write_batch(ranked, place.table("ranking"), batch_id)
            ranked.unpersist()
        clock.advance(valid, batch_id, previous)
        counts.unpersist()
        valid.unpersist()

    return run_batches(stream, handle, place.state("window_counts"), place.every, place.table("seen"))


def read_window_counts(spark: SparkSession, place: Place, keys: Sequence[str]) -> DataFrame:
    """(keys, window_end, cnt): the counts after every batch so far."""
    return summed(read_table(spark, place.table("counts")), list(keys) + ["window_end"])


def read_ranking(spark: SparkSession, place: Place) -> DataFrame:
    """The latest ranking of every window."""
    return latest(read_table(spark, place.table("ranking")), ["window_end"])


def read_changes(spark: SparkSession, place: Place) -> DataFrame:
    """The ranking changelog: (batch_id, change, window_end, rank, key, cnt)."""
    return read_table(spark, place.table("changes"))


def read_late(spark: SparkSession, place: Place) -> DataFrame:
    return read_table(spark, place.table("late")).drop("batch_id")


def start_first_per_window(stream: DataFrame, prepare: Prepare, key_col: str, size: str,
                           allowed_ms: int, place: Place) -> StreamingQuery:
    """Keep, per tumbling window and ``key_col`` value, its first counted row in
    (ts, seq) order; the running totals are read off them."""
    slide_ms, _ = window_steps(size, None)
    clock = EventClock(place.table("clock"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid, counted = prepare(batch)
        valid = valid.persist()
        previous = clock.before(spark, batch_id)
        lo, hi = open_window_range(F.col("ts"), _timestamp(previous.max_ms), slide_ms, 1, allowed_ms)
        firsts = (counted.where(lo <= hi).withColumn("window_end", window_end(lo, slide_ms))
                  .groupBy("window_end", key_col)
                  .agg(F.min(F.struct("ts", "seq")).alias("_f"))
                  .select("window_end", key_col, F.col("_f.ts").alias("ts"),
                          F.col("_f.seq").alias("seq")))
        write_batch(firsts, place.table("firsts"), batch_id)
        clock.advance(valid, batch_id, previous)
        valid.unpersist()

    return run_batches(stream, handle, place.state("firsts"), place.every, place.table("seen"))


def read_running_totals(spark: SparkSession, place: Place, key_col: str) -> DataFrame:
    """(window_end, total, seq): each first row numbered within its window."""
    firsts = (read_table(spark, place.table("firsts")).groupBy("window_end", key_col)
              .agg(F.min(F.struct("ts", "seq")).alias("_f"))
              .select("window_end", F.unix_seconds("_f.ts").alias("_sec"),
                      F.col("_f.seq").alias("seq")))
    return ordinal(firsts, ["window_end"], "_sec", "seq", "total").select(
        "window_end", F.col("total").cast("long").alias("total"), "seq")


def start_interval_join(pays: DataFrame, receipts: DataFrame, lower: int, upper: int,
                        delay: str, place: Place) -> StreamingQuery:
    """Stream-stream join of payments and receipts of a tx_id with
    ``pay_ts - lower <= receipt_ts <= pay_ts + upper``; both sides keep state
    only until the watermark (``delay`` behind each side's event time) passes
    the interval."""
    p = (pays.withWatermark("ts", delay).dropDuplicates(["seq", "ts"])
         .select("tx_id", F.col("seq").alias("pay_seq"), "order_id",
                 F.col("ts").alias("pay_ts")))
    r = (receipts.withWatermark("ts", delay).dropDuplicates(["seq", "ts"])
         .select(F.col("tx_id").alias("_rtx"), F.col("seq").alias("receipt_seq"),
                 "pay_channel", F.col("ts").alias("receipt_ts")))
    cond = ((p["tx_id"] == r["_rtx"])
            & (r["receipt_ts"] >= p["pay_ts"] - F.expr(f"INTERVAL {lower} SECONDS"))
            & (r["receipt_ts"] <= p["pay_ts"] + F.expr(f"INTERVAL {upper} SECONDS")))
    pairs = p.join(r, cond).select("tx_id", "pay_seq", "receipt_seq", "order_id", "pay_ts",
                                   "receipt_ts", "pay_channel")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.dropDuplicates(["pay_seq", "receipt_seq"]), place.table("pairs"),
                    batch_id)

    return run_batches(pairs, handle, place.state("interval_join"), place.every)


def read_pairs(spark: SparkSession, place: Place) -> DataFrame:
    return read_table(spark, place.table("pairs")).drop("batch_id") \
        .dropDuplicates(["pay_seq", "receipt_seq"])


def start_appended(rows: DataFrame, place: Place, name: str) -> StreamingQuery:
    """Append a stream's rows to the ``name`` table, exactly once per batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, place.table(name), batch_id)
    return run_batches(rows, handle, place.state(name), place.every)


def read_appended(spark: SparkSession, place: Place, name: str) -> DataFrame:
    return read_table(spark, place.table(name))


def start_released_patterns(stream: DataFrame, valid_rows: Callable[[DataFrame], DataFrame],
                            detect: Callable[[DataFrame], DataFrame], delay_ms: int,
                            lookback_s: int, place: Place) -> StreamingQuery:
    """Run a batch pattern detector over a stream in event-time order.

    Each batch stores its on-time rows (those not behind the watermark, the
    largest earlier time less ``delay_ms``). Rows the new watermark has passed
    are final; the detector runs over them plus ``lookback_s`` of earlier rows
    and keeps the matches that end in the newly final span, so every match is
    reported once, when its last row is settled."""
    clock = EventClock(place.table("clock"))
    delay = F.expr(f"INTERVAL {delay_ms} MILLISECONDS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = valid_rows(batch).persist()
        before = clock.before(spark, batch_id)
        previous = before.max_ms
        settled_from = _timestamp(previous) - delay
        on_time = rows if previous is None else rows.where(F.col("ts") > settled_from)
        write_batch(on_time, place.table("rows"), batch_id)
        newest = rows.agg(F.max(F.unix_millis("ts"))).first()[0]
        latest_ts = max((t for t in (previous, newest) if t is not None), default=None)
        if latest_ts is not None:
            settled_to = _timestamp(latest_ts) - delay
            since = 0 if previous is None else before.first_batch(previous - delay_ms - lookback_s * 1000)
            window = (read_batches(spark, place.table("rows"), min(since, batch_id), batch_id).drop("batch_id")
                      .where(F.col("ts") <= settled_to))
            if previous is not None:
                window = window.where(
                    F.col("ts") > settled_from - F.expr(f"INTERVAL {lookback_s} SECONDS"))
            found = detect(window)
            if previous is not None:
                found = found.where(F.col("last_ts") > settled_from)
            write_batch(found.where(F.col("last_ts") <= settled_to), place.table("alerts"),
                        batch_id)
        clock.advance(rows, batch_id, before)
        rows.unpersist()

    return run_batches(stream, handle, place.state("patterns"), place.every, place.table("seen"))


def start_capped_window_counts(stream: DataFrame, valid_rows: Callable[[DataFrame], DataFrame],
                               group_cols: Sequence[str], limit: int, day: Column,
                               keys: Sequence[str], size: str, slide: str, allowed_ms: int,
                               place: Place) -> StreamingQuery:
    """Windowed counts of the rows that pass a per-(group, day) cap.

    Rows are capped in arrival order across batches and in (ts, seq) order
    within one: each batch numbers its rows per group after the group's count
    from earlier batches (kept in the ``cap`` table, so the daily counters
    survive restarts), passes those within ``limit``, and records one warning
    for the row that first exceeds it."""
    keys, group = list(keys), list(group_cols) + ["day"]
    slide_ms, per_row = window_steps(size, slide)
    clock = EventClock(place.table("clock"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = valid_rows(batch).withColumn("day", day).persist()
        previous = clock.before(spark, batch_id)
        touched = rows.select(*group).distinct()
        # A day's counters are only in batches since the day began somewhere on earth.
        first_day = rows.agg(F.min(F.unix_millis("ts"))).first()[0]
        since = batch_id if first_day is None else previous.first_batch(first_day - 86_400_000)
        before = (summed(read_batches(spark, place.table("cap"), since, batch_id - 1)
                         .join(touched, group, "left_semi"), group, "n")
                  if since < batch_id else touched.withColumn("n", F.lit(0).cast("long")))
        order = Window.partitionBy(*group).orderBy("ts", "seq")
        numbered = (rows.join(before, group, "left")
                    .withColumn("_k", F.coalesce("n", F.lit(0)) + F.row_number().over(order)))
        numbered = numbered.persist()
        write_batch(rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n")), place.table("cap"),
                    batch_id)
        write_batch(numbered.where(F.col("_k") == limit + 1).select(
            *group, F.col("seq").alias("first_dropped_seq")), place.table("warnings"), batch_id)
        passed = numbered.where(F.col("_k") <= limit)
        lo, hi = open_window_range(F.col("ts"), _timestamp(previous.max_ms), slide_ms, per_row,
                                   allowed_ms)
        ranged = passed.select(*keys, "seq", "ts", lo.alias("_lo"), hi.alias("_hi"))
        counts = interval_counts(ranged, keys, "_lo", "_hi", max_span=per_row).select(
            *keys, window_end("idx", slide_ms).alias("window_end"),
            F.col("cnt").cast("long").alias("cnt"))
        write_batch(counts, place.table("counts"), batch_id)
        clock.advance(rows, batch_id, previous)
        numbered.unpersist()
        rows.unpersist()

    return run_batches(stream, handle, place.state("capped_counts"), place.every, place.table("seen"))
