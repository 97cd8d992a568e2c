"""Page views and unique visitors per tumbling window.

All counts are grouped aggregates with a partial aggregate before the shuffle,
so a hot item or a crawler-like user costs no more than any other key. Distinct
counts first reduce to one row per (window, user) and only then to one row per
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.hashing import visitor_slot
from shoplens.operators.sequence import ordinal
from shoplens.operators.windows import pane_index, window_end, window_steps


def _window_index(views: DataFrame, size: str, ts: str = "ts") -> tuple[DataFrame, int]:
    step_ms, _ = window_steps(size, None)
    return views.withColumn("_w", pane_index(ts, step_ms) + 1), step_ms


def page_view_count(views: DataFrame, size: str = "1 hour") -> DataFrame:
    """(window_end, pv): views per tumbling window."""
    indexed, step = _window_index(views, size)
    return indexed.groupBy("_w").agg(F.count(F.lit(1)).alias("pv")).select(
        window_end("_w", step).alias("window_end"), "pv")


def salted_page_view_count(views: DataFrame, size: str = "1 hour",
                           salt: int = 10) -> DataFrame:
    """The same totals counted under ``salt`` sub-keys first, then summed: the
    explicit two-level form of the partial aggregate Spark already applies."""
    indexed, step = _window_index(views, size)
    salted = indexed.withColumn("_salt", F.pmod(F.xxhash64("seq"), F.lit(salt)))
    partial = salted.groupBy("_w", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    return partial.groupBy("_w").agg(F.sum("_n").alias("pv")).select(
        window_end("_w", step).alias("window_end"), "pv")


def unique_visitors(views: DataFrame, size: str = "1 hour") -> DataFrame:
    """(window_end, uv): distinct users per tumbling window, exact."""
    indexed, step = _window_index(views, size)
    per_user = indexed.select("_w", "user_id").distinct()
    return per_user.groupBy("_w").agg(F.count(F.lit(1)).alias("uv")).select(
        window_end("_w", step).alias("window_end"), "uv")


def approx_unique_visitors(views: DataFrame, size: str = "1 hour",
                           rsd: float = 0.02) -> DataFrame:
    """(window_end, uv): HyperLogLog++ estimate with relative standard deviation
    ``rsd``; each window's sketch has a fixed size whatever the user count."""
    indexed, step = _window_index(views, size)
    return indexed.groupBy("_w").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("uv")).select(
        window_end("_w", step).alias("window_end"), "uv")


def visitor_sketches(views: DataFrame, precision: int = 14) -> DataFrame:
    """(hour_start, sketch): one HyperLogLog sketch of the viewing users per hour, of at
    most about ``2 ** precision`` bytes however many users there are."""
    return views.groupBy(F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.hll_sketch_agg("user_id", precision).alias("sketch"))


def merged_visitors(sketches: DataFrame, periods: tuple[str, ...] = ("hour", "day", "week")) -> DataFrame:
    """(period, period_start, uv): estimated distinct users per period, from the hourly
    sketches alone. A user of several hours counts once. Weeks start on Monday."""
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "hour_start").alias("period_start")) for p in periods])
    return (sketches.select(F.inline(starts), "sketch").groupBy("period", "period_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("uv")))


def with_slot(views: DataFrame, seed: int = 23, bits: int = 29) -> DataFrame:
    return views.withColumn("slot", visitor_slot("user_id", seed, bits))


def bitmap_visitors(views: DataFrame, size: str = "1 hour", seed: int = 23,
                    bits: int = 29) -> DataFrame:
    """(window_end, uv): set bitmap slots per window.

    Slots are kept in Spark's fixed-size bitmaps, one per (window, bucket of
    slots), merged by the partial aggregate; memory per window is bounded by
    2^bits bits however many users there are. Distinct users sharing a slot
    count once, so this can only undercount.
    """
    indexed, step = _window_index(with_slot(views, seed, bits), size)
    # Distinct slots first, then all slots of a bucket to one task, which builds one bitmap
    # after the other: a bitmap is far larger than the few slots that each task would hold
    # of it before the shuffle.
    slots = indexed.select("_w", "slot").distinct().select("_w", "slot", F.bitmap_bucket_number("slot").alias("_b"))
    per_bucket = slots.repartition("_w", "_b").groupBy("_w", "_b").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bitmap"))
    return (per_bucket.groupBy("_w").agg(F.sum(F.bitmap_count("_bitmap")).alias("uv"))
            .select(window_end("_w", step).alias("window_end"), "uv"))


def running_visitors(views: DataFrame, size: str = "1 hour", seed: int = 23,
                     bits: int = 29) -> DataFrame:
    """(window_end, total, seq): within each window, in (ts, seq) order, one row
    for each view whose slot was not yet seen, with the number of slots seen so
    far. Totals run 1..n, n being the window's ``bitmap_visitors``.

    The first view of each (window, slot) is found by an aggregate; they are
    then numbered per window by second and seq with ``ordinal``, which spreads
    one busy window over many tasks.
    """
    indexed, step = _window_index(with_slot(views, seed, bits), size)
    first = (indexed.groupBy("_w", "slot")
             .agg(F.min(F.struct(F.unix_seconds("ts").alias("sec"), F.col("seq"))).alias("_f"))
             .select("_w", F.col("_f.sec").alias("_sec"), F.col("_f.seq").alias("seq")))
    numbered = ordinal(first, ["_w"], "_sec", "seq", "total")
    return numbered.select(window_end("_w", step).alias("window_end"),
                           F.col("total").cast("long").alias("total"), "seq")


def traffic_summary(views: DataFrame, size: str = "1 hour", seed: int = 23,
                    bits: int = 29) -> DataFrame:
    """(window_end, pv, uv, slot_uv) from one pass: views per (window, user),
    then per (window, slot), then per window."""
    indexed, step = _window_index(views, size)
    per_user = indexed.groupBy("_w", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_slot = (with_slot(per_user, seed, bits).groupBy("_w", "slot")
                .agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_users")))
    return (per_slot.groupBy("_w").agg(F.sum("_n").alias("pv"),
                                       F.sum("_users").alias("uv"),
                                       F.count(F.lit(1)).alias("slot_uv"))
            .select(window_end("_w", step).alias("window_end"), "pv", "uv", "slot_uv"))

