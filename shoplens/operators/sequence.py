"""Order-dependent building blocks that stay parallel on skewed data.

A window partitioned by one key runs that key in one task. These helpers split
such work into small sub-groups and carry a small per-sub-group summary across
them, so a key holding a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordinal(df: DataFrame, group_cols: Sequence[str], coarse_col: str, fine_col: str,
            out_col: str = "ordinal") -> DataFrame:
    """1-based position of each row within ``group_cols`` in
    (``coarse_col``, ``fine_col``) order; the (group, coarse, fine) triples must
    be unique.

    Rows are numbered inside each (group, coarse) sub-group, and each sub-group
    starts after the rows of all earlier sub-groups of its group. The prefix is
    computed over one row per sub-group and handed on as a leading carry row of
    the sub-group, so no join and no whole-group partition is needed.
    """
    group_cols = list(group_cols)
    sub = group_cols + [coarse_col]
    earlier = Window.partitionBy(*group_cols).orderBy(coarse_col).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = (df.groupBy(*sub).agg(F.count(F.lit(1)).alias("_ord_n"))
             .select(*sub, F.coalesce(F.sum("_ord_n").over(earlier), F.lit(0)).alias("_ord_w"),
                     F.lit(True).alias("_ord_carry")))
    rows = df.withColumn("_ord_w", F.lit(1).cast("long")).withColumn("_ord_carry", F.lit(False))
    in_sub = (Window.partitionBy(*sub)
              .orderBy(F.col("_ord_carry").desc(), F.col(fine_col).asc())
              .rowsBetween(Window.unboundedPreceding, 0))
    return (rows.unionByName(carry, allowMissingColumns=True)
            .withColumn(out_col, F.sum("_ord_w").over(in_sub))
            .where(~F.col("_ord_carry")).drop("_ord_carry", "_ord_w"))


def seq_chunks(df: DataFrame, rows_per_chunk: int = 1_000_000, seq_col: str = "seq") -> Column:
    """The range of seq that a row lies in: ranges of equal width between the smallest
    and largest seq of ``df``, about ``rows_per_chunk`` rows each but at least two per
    core. Found with one small aggregate."""
    bounds = df.agg(F.min(seq_col).alias("lo"), F.max(seq_col).alias("hi"),
                    F.count(F.lit(1)).alias("n")).first()
    lo, hi, n = bounds["lo"], bounds["hi"], bounds["n"]
    if lo is None:
        return F.lit(0).cast("long")
    at_least = 2 * df.sparkSession.sparkContext.defaultParallelism
    width = max(1, (hi - lo) // max(at_least, -(-n // rows_per_chunk)) + 1)
    return F.floor((F.col(seq_col) - F.lit(lo)) / F.lit(width)).cast("long")


def max_before(df: DataFrame, value_col: str, out_col: str, seq_col: str = "seq", rows_per_chunk: int = 1_000_000,
               keys: Sequence[str] = (), ranges_of: DataFrame | None = None) -> DataFrame:
    """Adds ``out_col``: the largest ``value_col`` among rows with a smaller ``seq`` and the
    same ``keys`` (null for the first row).

    The table is cut into ranges of seq of about ``rows_per_chunk`` rows. Inside
    a range a running maximum gives the prefix; each range also takes the
    maximum of all earlier ranges, computed over one row per range and carried in as its
    first row. The ranges are found from the seqs of ``ranges_of``, which may be the raw
    feed that ``df`` comes from, so that ``df`` itself is computed once.
    """
    group = [*keys, "_chunk"]
    tagged = df.withColumn("_chunk", seq_chunks(df if ranges_of is None else ranges_of, rows_per_chunk, seq_col))
    per_chunk = tagged.groupBy(*group).agg(F.max(value_col).alias("_chunk_max"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(*group, F.max("_chunk_max").over(earlier).alias("_value"), F.lit(True).alias("_carry"))
    inside = (Window.partitionBy(*group).orderBy(F.col("_carry").desc(), seq_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = tagged.withColumn("_value", F.col(value_col)).withColumn("_carry", F.lit(False))
    return (rows.unionByName(carried, allowMissingColumns=True).withColumn(out_col, F.max("_value").over(inside))
            .where(~F.col("_carry")).drop("_chunk", "_value", "_carry"))


def with_lookback(df: DataFrame, ts_col: str, bucket_seconds: int,
                  margin_seconds: int) -> DataFrame:
    """Adds ``bucket`` (of ``bucket_seconds`` of event time) and ``own``.

    Every row appears in its own bucket with ``own`` true; a row within
    ``margin_seconds`` before the next bucket starts also appears in that bucket
    with ``own`` false. A window over (key, bucket) then sees, for each own row,
    every earlier row of the key that lies at most the margin before it, which
    is all that a pattern bounded by the margin can look back at.
    """
    if margin_seconds > bucket_seconds:
        raise ValueError("the look-back margin must not exceed the bucket")
    t = F.unix_seconds(F.col(ts_col))
    b = F.floor(t / bucket_seconds).cast("long")
    near_next = t >= (b + 1) * bucket_seconds - margin_seconds
    buckets = F.when(near_next, F.array(b, b + 1)).otherwise(F.array(b))
    return (df.withColumn("_home", b)
            .withColumn("bucket", F.explode(buckets))
            .withColumn("own", F.col("bucket") == F.col("_home"))
            .drop("_home"))


def with_lookahead(df: DataFrame, ts_col: str, bucket_seconds: int,
                   margin_seconds: int) -> DataFrame:
    """Mirror of ``with_lookback``: a row within ``margin_seconds`` after its
    bucket starts also appears, with ``own`` false, in the previous bucket, so
    each own row sees every later row of its key up to the margin after it."""
    if margin_seconds > bucket_seconds:
        raise ValueError("the look-ahead margin must not exceed the bucket")
    t = F.unix_seconds(F.col(ts_col))
    b = F.floor(t / bucket_seconds).cast("long")
    near_prev = t < b * bucket_seconds + margin_seconds
    buckets = F.when(near_prev, F.array(b, b - 1)).otherwise(F.array(b))
    return (df.withColumn("_home", b)
            .withColumn("bucket", F.explode(buckets))
            .withColumn("own", F.col("bucket") == F.col("_home"))
            .drop("_home"))


def sessionize(df: DataFrame, key_cols: Sequence[str], gap_seconds: int,
               ts_col: str = "ts", seq_col: str = "seq", bucket_seconds: int = 3600,
               out_col: str = "session", last_col: str | None = None) -> DataFrame:
    """Adds ``out_col``: the ``seq_col`` of the first row of the row's session,
    sessions being the runs of a key's rows in (ts, seq) order whose
    consecutive times differ by at most ``gap_seconds``. A row whose boolean
    ``last_col`` is true is the last of its session.

    Session starts are found per (key, hour) with a look-back margin of the gap.
    Each row then takes the last start at or before it in its hour; rows before
    the hour's first start take the last start of the key's earlier hours, which
    is carried in as a leading row of the hour. No step holds a whole key.
    """
    keys = list(key_cols)
    bucket_seconds = max(bucket_seconds, 2 * gap_seconds)
    t = F.unix_seconds(F.col(ts_col))
    rows = with_lookback(df.withColumn("_st", t), ts_col, bucket_seconds, gap_seconds)
    order = Window.partitionBy(*keys, "bucket").orderBy("_st", seq_col)
    prev = F.lag("_st").over(order)
    start = prev.isNull() | (F.col("_st") - prev > gap_seconds)
    if last_col is not None:
        start = start | F.lag(last_col).over(order)
    marked = (rows.withColumn("_start", start)
              .where(F.col("own")).drop("own"))
    start_key = F.when(F.col("_start"), F.struct(F.col("_st").alias("t"),
                                                 F.col(seq_col).alias("s")))
    marked = marked.withColumn("_sk", start_key)
    earlier = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = (marked.groupBy(*keys, "bucket").agg(F.max("_sk").alias("_bk"))
             .select(*keys, "bucket", F.max("_bk").over(earlier).alias("_sk"),
                     F.lit(True).alias("_lead")))
    running = (Window.partitionBy(*keys, "bucket")
               .orderBy(F.col("_lead").desc(), "_st", seq_col)
               .rowsBetween(Window.unboundedPreceding, 0))
    return (marked.withColumn("_lead", F.lit(False))
            .unionByName(carry, allowMissingColumns=True)
            .withColumn(out_col, F.max("_sk").over(running)["s"])
            .where(~F.col("_lead"))
            .drop("_lead", "_sk", "_start", "_st", "bucket"))


def with_previous(df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str],
                  seq_col: str = "seq", prefix: str = "prev_",
                  rows_per_chunk: int = 1_000_000) -> DataFrame:
    """Adds ``prefix + c`` for ``seq_col`` and each of ``value_cols``: the values
    of the key's previous row in ``seq_col`` order (null for its first row).

    Rows are cut into ranges of seq. Inside a range the previous row comes from
    ``lag``; the first row of a key in a range takes the key's last row of its
    latest earlier range, found over one row per (key, range) and carried in as
    a leading row, so a key holding a third of the feed still spreads over all
    ranges.
    """
    keys, values = list(key_cols), [seq_col] + [c for c in value_cols if c != seq_col]
    chunk = seq_chunks(df, rows_per_chunk, seq_col)
    tagged = df.withColumn("_pchunk", chunk)
    last = (tagged.groupBy(*keys, "_pchunk")
            .agg(F.max_by(F.struct(*values), F.col(seq_col)).alias("_last")))
    by_key = Window.partitionBy(*keys).orderBy("_pchunk")
    carry = last.select(*keys, "_pchunk", F.lag("_last").over(by_key).alias("_carried"),
                        F.lit(True).alias("_plead"))
    rows = tagged.withColumn("_plead", F.lit(False)).withColumn(
        "_carried", F.struct(*values))
    order = Window.partitionBy(*keys, "_pchunk").orderBy(F.col("_plead").desc(),
                                                         F.col("_carried." + seq_col))
    prev = F.lag("_carried").over(order)
    out = (rows.unionByName(carry, allowMissingColumns=True)
           .withColumn("_prev", prev).where(~F.col("_plead")))
    return out.select(*[c for c in df.columns],
                      *[F.col("_prev." + c).alias(prefix + c) for c in values])
