"""Matching payments with payment-provider receipts.

Payments carry (seq, tx_id, order_id, ts); receipts (seq, tx_id, pay_channel,
ts). A receipt fits a payment of the same tx_id when it comes from ``lower``
seconds before to ``upper`` seconds after it, both bounds included.

* ``interval_join`` returns every fitting pair (many-to-many).
* ``reconcile`` pairs one-to-one: walking a tx_id's rows in (ts, seq) order, a
  row takes the oldest still-waiting row of the other side that it fits, else
  waits; rows still waiting at the end are unmatched.
* ``reconcile_by_id`` is the same walk without a time limit, where the k-th
  payment of a tx_id always pairs with its k-th receipt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.sequence import ordinal

MATCHED, UNMATCHED_PAYMENT, UNMATCHED_RECEIPT = "matched", "unmatched_payment", "unmatched_receipt"
RESULT_COLUMNS = ["status", "tx_id", "pay_seq", "receipt_seq", "order_id", "pay_ts",
                  "receipt_ts", "pay_channel"]
JOIN_BUCKET_SECONDS = 60


def _pays(payments: DataFrame) -> DataFrame:
    return payments.select("tx_id", F.col("seq").alias("pay_seq"), "order_id",
                           F.col("ts").alias("pay_ts"))


def _receipts(receipts: DataFrame) -> DataFrame:
    return receipts.select(F.col("tx_id").alias("_rtx"), F.col("seq").alias("receipt_seq"),
                           "pay_channel", F.col("ts").alias("receipt_ts"))


def interval_join(payments: DataFrame, receipts: DataFrame, lower: int = 3,
                  upper: int = 5) -> DataFrame:
    """(tx_id, pay_seq, receipt_seq, order_id, pay_ts, receipt_ts, pay_channel)
    for every payment and receipt with ``pay_ts - lower <= receipt_ts <=
    pay_ts + upper``.

    The join key is (tx_id, minute of the receipt): each payment is sent to
    the one or two minutes its interval touches. A tx_id with many rows is then
    compared minute by minute, never as one cross product.
    """
    b = JOIN_BUCKET_SECONDS
    p = _pays(payments)
    t = F.unix_seconds("pay_ts")
    p = p.withColumn("_b", F.explode(F.sequence(F.floor((t - lower) / b).cast("long"),
                                                F.floor((t + upper) / b).cast("long"))))
    r = _receipts(receipts).withColumn(
        "_b", F.floor(F.unix_seconds("receipt_ts") / b).cast("long"))
    cond = ((p["tx_id"] == r["_rtx"]) & (p["_b"] == r["_b"])
            & (r["receipt_ts"] >= p["pay_ts"] - F.expr(f"INTERVAL {lower} SECONDS"))
            & (r["receipt_ts"] <= p["pay_ts"] + F.expr(f"INTERVAL {upper} SECONDS")))
    return p.join(r, cond).select("tx_id", "pay_seq", "receipt_seq", "order_id", "pay_ts",
                                  "receipt_ts", "pay_channel")


def _events(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Both sides' rows in one table, with their time in seconds."""
    def side(rows: DataFrame, is_pay: bool, order_id: Column, channel: Column) -> DataFrame:
        return rows.select("tx_id", F.unix_seconds("ts").alias("_sec"), "seq", F.lit(is_pay).alias("_pay"),
                           order_id.alias("order_id"), channel.alias("pay_channel"))

    return side(payments, True, F.col("order_id"), F.lit(None).cast("string")).unionByName(
        side(receipts, False, F.lit(None).cast("long"), F.col("pay_channel")))


def _receipts_by_second(events: DataFrame, lower: int, upper: int) -> DataFrame:
    """One row per tx_id and second: its payments ``n``, the number of receipts ``before``
    it, and the receipts that fit its payments, numbered from ``first`` to before ``end``
    in the order of the tx_id's receipts."""
    seconds = events.groupBy("tx_id", "_sec").agg(F.count_if("_pay").alias("n"), F.count_if(~F.col("_pay")).alias("_r"))
    in_time = Window.partitionBy("tx_id").orderBy("_sec")

    def upto(shift: int) -> Column:
        return F.coalesce(F.sum("_r").over(in_time.rangeBetween(Window.unboundedPreceding, shift)), F.lit(0))

    return seconds.select("tx_id", "_sec", "n", upto(-1).alias("before"), (upto(-lower - 1) + 1).alias("first"),
                          (upto(upper) + 1).alias("end"))


def _with_next_receipt(seconds: DataFrame) -> DataFrame:
    """Adds ``next``: the first receipt that a second's payments may take.

    Payments take receipts in turn. If ``c`` is the next free receipt before a second, it
    is ``min(max(c, first) + n, end)`` after it. Such steps combine into one step of the
    form ``min(max(c + n, low), high)``, so every hour of a tx_id is first reduced to one
    step; the steps of the earlier hours give the receipt an hour starts with, and its
    seconds follow from there. No task holds more than an hour of seconds of one tx_id,
    however many rows they have."""
    second = F.struct("_sec", "n", "before", "first", "end")
    hours = (seconds.groupBy("tx_id", F.floor(F.col("_sec") / 3600).alias("_hour"))
             .agg(F.sort_array(F.collect_list(second)).alias("_seconds")))

    def combined(step: Column, s: Column) -> Column:
        low = s["first"] + s["n"]
        return F.struct((step["n"] + s["n"]).alias("n"), F.greatest(step["low"] + s["n"], low).alias("low"),
                        F.least(F.greatest(step["high"] + s["n"], low), s["end"]).alias("high"))

    unchanged = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("low"), F.lit(1 << 60).alias("high"))
    earlier = Window.partitionBy("tx_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    steps = F.collect_list(F.aggregate("_seconds", unchanged, combined)).over(earlier)
    hours = hours.withColumn("_steps", steps).withColumn("_start", F.aggregate(
        "_steps", F.lit(1).cast("long"), lambda c, step: F.least(F.greatest(c + step["n"], step["low"]), step["high"])))

    def taken(state: Column, s: Column) -> Column:
        from_here = F.greatest(state["free"], s["first"])
        return F.struct(F.least(from_here + s["n"], s["end"]).alias("free"), F.array_append(state["found"], from_here).alias("found"))

    # Only numbers grow along the hour: Spark copies the state at every step.
    start = F.struct(F.col("_start").alias("free"), F.array().cast("array<bigint>").alias("found"))
    found = F.aggregate("_seconds", start, taken, lambda state: state["found"])
    seconds = hours.select("tx_id", F.inline(F.arrays_zip(F.col("_seconds").alias("second"), found.alias("next"))))
    return seconds.select("tx_id", "second._sec", "second.before", "second.end", "next")


def reconcile(payments: DataFrame, receipts: DataFrame, lower: int = 3,
              upper: int = 5) -> DataFrame:
    """One row per matched pair and per unmatched payment or receipt, with
    ``status``; every payment and receipt appears exactly once.

    As both bounds move on with time, the walk gives each payment the first receipt that
    is still free and fits it. Receipts are numbered per tx_id, and which numbers are free
    at which second is found from counts per second (``_with_next_receipt``), so a tx_id
    with very many rows is spread over tasks by the second.
    """
    events = _events(payments, receipts)
    seconds = _with_next_receipt(_receipts_by_second(events, lower, upper))
    turn = F.row_number().over(Window.partitionBy("tx_id", "_sec", "_pay").orderBy("seq"))
    numbered = events.join(seconds, ["tx_id", "_sec"]).withColumn("_turn", turn)
    choice = F.col("next") + F.col("_turn") - 1
    receipt = F.when(~F.col("_pay"), F.col("before") + F.col("_turn")).when(choice < F.col("end"), choice)
    row = F.struct("seq", F.timestamp_seconds("_sec").alias("ts"), "order_id", "pay_channel")
    pairs = (numbered.withColumn("_receipt", receipt)
             .groupBy("tx_id", "_receipt", F.when(F.col("_receipt").isNull(), F.col("seq")).alias("_alone"))
             .agg(F.max(F.when(F.col("_pay"), row)).alias("p"), F.max(F.when(~F.col("_pay"), row)).alias("r")))
    status = (F.when(F.col("p").isNull(), UNMATCHED_RECEIPT).when(F.col("r").isNull(), UNMATCHED_PAYMENT).otherwise(MATCHED))
    return pairs.select(status.alias("status"), "tx_id", F.col("p.seq").alias("pay_seq"), F.col("r.seq").alias("receipt_seq"),
                        "p.order_id", F.col("p.ts").alias("pay_ts"), F.col("r.ts").alias("receipt_ts"), "r.pay_channel")


def reconcile_by_id(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """One-to-one pairing on tx_id alone: the k-th payment of a tx_id in
    (ts, seq) order pairs with its k-th receipt; the rest are unmatched."""
    def numbered(df: DataFrame) -> DataFrame:
        with_sec = df.withColumn("_sec", F.unix_seconds("ts"))
        return ordinal(with_sec, ["tx_id"], "_sec", "seq", "_k").drop("_sec")

    p = numbered(payments).select("tx_id", "_k", F.col("seq").alias("pay_seq"), "order_id",
                                  F.col("ts").alias("pay_ts"))
    r = numbered(receipts).select("tx_id", "_k", F.col("seq").alias("receipt_seq"),
                                  "pay_channel", F.col("ts").alias("receipt_ts"))
    joined = p.join(r, ["tx_id", "_k"], "full_outer")
    status = (F.when(F.col("pay_seq").isNotNull() & F.col("receipt_seq").isNotNull(),
                     F.lit(MATCHED))
              .when(F.col("pay_seq").isNotNull(), F.lit(UNMATCHED_PAYMENT))
              .otherwise(F.lit(UNMATCHED_RECEIPT)))
    return joined.select(status.alias("status"), *RESULT_COLUMNS[1:])
