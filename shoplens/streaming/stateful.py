"""Keyed state with event-time timers (``applyInPandasWithState``).

Orders and transactions are dealt by hash into ``KEY_GROUPS`` groups. A call of a state
function takes all keys of a group at once, as columns, since a call per key costs far more
than the key's few rows. A group's state is one Arrow table of what its keys still wait for.

Rows of a key arrive in no particular order. They are held until the watermark has passed
them and then folded in (ts, seq) order; rows behind the watermark are dropped by Spark
before they arrive. A group's timer is set to the earliest moment something can change (a
held row becoming final or a deadline passing), never behind the watermark. The state is
bounded by the rows still inside their horizon.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE_SCHEMA = "held binary"
KEY_GROUPS = 256


def _load(state: GroupState) -> list[pd.DataFrame]:
    return [pa.ipc.open_stream(state.get[0]).read_pandas()] if state.exists else []


def _save(state: GroupState, held: pd.DataFrame, wake_ms: pd.Series) -> None:
    """Keep ``held`` until the earliest of ``wake_ms``; a group without rows is forgotten."""
    if held.empty:
        if state.exists:
            state.remove()
        return
    table = pa.Table.from_pandas(held, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    state.setTimeoutTimestamp(max(int(wake_ms.min()), state.getCurrentWatermarkMs() + 1))


def _rows(state: GroupState, pdfs: Iterator[pd.DataFrame], key: str) -> pd.DataFrame:
    """The group's held and new rows, one per key and seq, in (key, t, seq) order."""
    rows = pd.concat([pdf for pdf in [*_load(state), *pdfs] if len(pdf)], ignore_index=True)
    rows = rows.drop(columns="key_group", errors="ignore").drop_duplicates([key, "seq"])
    order = np.lexsort((rows["seq"], rows["t"], pd.factorize(rows[key])[0]))
    return rows.iloc[order].reset_index(drop=True)


def _event_rows(df: DataFrame, delay: str, key: str, cols: list) -> DataFrame:
    """Rows of ``df``, one per seq, with the watermark ``delay`` behind event time and the
    group of their ``key``. A replay shares its original's time, so seqs are forgotten once
    it has passed."""
    return (df.withWatermark("ts", delay).dropDuplicates(["seq", "ts"])
            .select(F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)).alias("key_group"), key, *cols, "ts",
                    F.unix_millis("ts").alias("t")))


def _fold(rows: DataFrame, fn, schema: str) -> DataFrame:
    return rows.groupBy("key_group").applyInPandasWithState(
        fn, schema, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


# Order status -------------------------------------------------------------

ORDER_STATUS_OUT = "order_id long, status string, create_ms long, pay_ms long, revision long"
STATUSES = np.array([None, "paid", "paid_late", "timeout", "paid_without_order"], dtype=object)
# The time of an event that has not come: later than any other.
NOT_YET = 1 << 62


def _order_status(deadline_ms: int, grace_ms: int):
    def fn(key, pdfs, state: GroupState):
        watermark = state.getCurrentWatermarkMs()
        new = [pdf[["order_id", "create_ms", "pay_ms"]].assign(status=0, revision=0, wake=0, touched=True)
               for pdf in pdfs if len(pdf)]
        held = [pdf.assign(touched=False) for pdf in _load(state)]
        orders = pd.concat(held + new, ignore_index=True).groupby("order_id", as_index=False).agg(
            {"create_ms": "min", "pay_ms": "min", "status": "max", "revision": "max", "wake": "max", "touched": "max"})
        c, p, touched, classified = orders["create_ms"], orders["pay_ms"], orders["touched"], orders["status"] > 0
        both = (c < NOT_YET) & (p < NOT_YET)
        status = np.select([both & (p < c + deadline_ms), both, c < NOT_YET], [1, 2, 3], 4)
        due = ~touched & (orders["wake"] < watermark)
        revised = (touched & both & (status != orders["status"])) | (due & ~classified)
        wake = np.select(
            [touched & both, (touched & classified) | due, touched & (c < NOT_YET), touched],
            [np.maximum(c, p) + deadline_ms + grace_ms, watermark + grace_ms, c + deadline_ms, p + grace_ms],
            orders["wake"])
        orders["wake"] = np.where(touched | due, np.maximum(wake, watermark + 1), wake)
        orders["status"] = np.where(revised, status, orders["status"])
        orders["revision"] += revised
        kept = orders[~(due & classified)].drop(columns="touched")
        _save(state, kept, kept["wake"])
        out = orders.loc[revised, ["order_id", "status", "create_ms", "pay_ms", "revision"]]
        yield out.assign(status=STATUSES[out["status"]])
    return fn


def order_status_stream(orders: DataFrame, deadline_s: int = 900, grace_s: int = 60,
                        delay: str | None = None) -> DataFrame:
    """Revisions of each order's status: an order is classified as soon as both
    its create and pay are known, as 'timeout' when the deadline passes without
    a pay, and as 'paid_without_order' when a pay waits ``grace_s`` without a
    create. A counterpart arriving within ``grace_s`` after that revises the
    status; the latest revision per order is its status. Unless ``delay`` says
    otherwise, event time trails by the grace too, so rows that late still count."""
    def time_of(event: str):
        return F.when(F.col("event_type") == event, F.unix_millis("ts")).otherwise(NOT_YET)

    rows = _event_rows(orders.where(F.col("event_type").isin("create", "pay")),
                       delay or f"{grace_s} seconds", "order_id",
                       [time_of("create").alias("create_ms"), time_of("pay").alias("pay_ms")])
    out = _fold(rows, _order_status(deadline_s * 1000, grace_s * 1000), ORDER_STATUS_OUT)

    def known(name: str):
        return F.timestamp_millis(F.when(F.col(name) < NOT_YET, F.col(name)))

    return out.select("order_id", "status", known("create_ms").alias("create_ts"), known("pay_ms").alias("pay_ts"),
                      F.col("revision").cast("int").alias("revision"))


# Create followed by pay -----------------------------------------------------

PAY_TIMEOUT_OUT = "order_id long, create_seq long, create_ms long, status string"


def _followed_by(within_ms: int):
    def fn(key, pdfs, state: GroupState):
        watermark = state.getCurrentWatermarkMs()
        rows = _rows(state, pdfs, "order_id")
        t, final = rows["t"], rows["t"] <= watermark
        next_pay = t.where(final & rows["is_pay"]).groupby(rows["order_id"]).bfill()
        creates = final & ~rows["is_pay"]
        settled = creates & (next_pay.notna() | (t + within_ms <= watermark))
        waits = ~final | (creates & ~settled)
        _save(state, rows.loc[waits, ["order_id", "seq", "is_pay", "t"]], t.where(~final, t + within_ms)[waits])
        status = np.where(next_pay - t < within_ms, "paid", "timeout")
        yield (rows.assign(status=status).loc[settled, ["order_id", "seq", "t", "status"]]
               .rename(columns={"seq": "create_seq", "t": "create_ms"}))
    return fn


def order_pay_timeout_stream(orders: DataFrame, within_s: int = 900,
                             delay: str = "1 millisecond") -> DataFrame:
    """Each create matched with the order's next pay in event-time order:
    'paid' under ``within_s``, else 'timeout', emitted once the watermark
    settles it."""
    rows = _event_rows(orders.where(F.col("event_type").isin("create", "pay")), delay, "order_id",
                       ["seq", (F.col("event_type") == "pay").alias("is_pay")])
    out = _fold(rows, _followed_by(within_s * 1000), PAY_TIMEOUT_OUT)
    return out.select("order_id", "create_seq", F.timestamp_millis("create_ms").alias("create_ts"),
                      "status")


# Payment reconciliation -------------------------------------------------------

RECONCILE_OUT = ("status string, tx_id string, pay_seq long, receipt_seq long, order_id long, "
                 "pay_ms long, receipt_ms long, pay_channel string")


def _taken_receipts(pays: pd.DataFrame, receipts: pd.DataFrame, lower_ms: int, upper_ms: int) -> np.ndarray:
    """The position of the receipt that each payment takes, -1 for none: the first one of
    its transaction that is still free and fits. Both sides are in (tx, t, seq) order, and
    both bounds move on with time, so one walk along both finds them."""
    times = list(zip(receipts["tx"].tolist(), receipts["t"].tolist()))
    taken, free = [], 0
    for tx, t in zip(pays["tx"].tolist(), pays["t"].tolist()):
        while free < len(times) and times[free] < (tx, t - lower_ms):
            free += 1
        fits = free < len(times) and times[free] <= (tx, t + upper_ms)
        taken.append(free if fits else -1)
        free += fits
    return np.array(taken, dtype="int64")


def _reconcile(lower_ms: int, upper_ms: int):
    def fn(key, pdfs, state: GroupState):
        watermark = state.getCurrentWatermarkMs()
        rows = _rows(state, pdfs, "tx_id")
        rows["tx"] = pd.factorize(rows["tx_id"])[0]
        final, is_pay = rows["t"] <= watermark, rows["is_pay"]
        pays, receipts = rows[final & is_pay], rows[final & ~is_pay]
        taken = _taken_receipts(pays, receipts, lower_ms, upper_ms)
        paired = taken >= 0
        pay_rows, receipt_rows = pays.index[paired], receipts.index[taken[paired]]
        # A waiting row whose horizon the watermark has passed can never match.
        horizon = rows["t"] + np.where(is_pay, upper_ms, lower_ms)
        single = final & ~rows.index.isin(pay_rows.union(receipt_rows))
        ended = single & (horizon < watermark)
        waits = ~final | (single & ~ended)
        _save(state, rows.loc[waits, ["tx_id", "seq", "is_pay", "order_id", "pay_channel", "t"]],
              rows["t"].where(~final, horizon + 1)[waits])
        lone_pays, lone_receipts = rows.index[ended & is_pay], rows.index[ended & ~is_pay]
        # Nullable integers: a null would turn a column of large numbers into floats.
        rows = rows.astype({"seq": "Int64", "order_id": "Int64", "t": "Int64"})
        p = rows.reindex([*pay_rows, *lone_pays, *[-1] * len(lone_receipts)]).reset_index(drop=True)
        r = rows.reindex([*receipt_rows, *[-1] * len(lone_pays), *lone_receipts]).reset_index(drop=True)
        status = np.repeat(["matched", "unmatched_payment", "unmatched_receipt"],
                           [len(pay_rows), len(lone_pays), len(lone_receipts)])
        yield pd.DataFrame({"status": status, "tx_id": p["tx_id"].where(p["tx_id"].notna(), r["tx_id"]),
                            "pay_seq": p["seq"], "receipt_seq": r["seq"], "order_id": p["order_id"],
                            "pay_ms": p["t"], "receipt_ms": r["t"], "pay_channel": r["pay_channel"]})
    return fn


def reconcile_stream(pays: DataFrame, receipts: DataFrame, lower_s: int = 3, upper_s: int = 5,
                     delay: str = "1 millisecond") -> DataFrame:
    """One-to-one reconciliation over both live feeds, keyed by tx_id: rows are
    folded in event-time order as the watermark passes them, and a waiting row
    is reported unmatched once nothing can still pair with it."""
    # Receipts have no order; 0 keeps the column free of nulls, and is never returned.
    p = pays.select("tx_id", "seq", "ts", F.lit(True).alias("is_pay"), "order_id",
                    F.lit(None).cast("string").alias("pay_channel"))
    r = receipts.select("tx_id", "seq", "ts", F.lit(False).alias("is_pay"),
                        F.lit(0).cast("long").alias("order_id"), "pay_channel")
    rows = _event_rows(p.unionByName(r), delay, "tx_id", ["seq", "is_pay", "order_id", "pay_channel"])
    out = _fold(rows, _reconcile(lower_s * 1000, upper_s * 1000), RECONCILE_OUT)
    return out.select("status", "tx_id", "pay_seq", "receipt_seq", "order_id",
                      F.timestamp_millis("pay_ms").alias("pay_ts"),
                      F.timestamp_millis("receipt_ms").alias("receipt_ts"), "pay_channel")
