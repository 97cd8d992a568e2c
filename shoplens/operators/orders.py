"""Order payment checks.

``followed_by`` matches each create with the next pay of its order, as an
event pattern does; ``order_status`` classifies whole orders from their
earliest create and pay, and also accepts a pay that arrives before its create.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.sequence import with_lookahead

CREATE = "create"
PAY = "pay"
PAID, TIMEOUT, PAID_LATE, PAID_WITHOUT_ORDER = "paid", "timeout", "paid_late", "paid_without_order"
LOOKAHEAD_BUCKET_SECONDS = 4 * 3600


def followed_by(events: DataFrame, within: int = 900, first: str = CREATE,
                then: str = PAY) -> DataFrame:
    """(order_id, create_seq, create_ts, status) for every ``first`` event:
    'paid' when the order's next ``then`` event in (ts, seq) order comes less
    than ``within`` seconds later, else 'timeout'. Several creates may share one
    pay; a pay with no create before it gives nothing.

    Only the ``within`` seconds after a create decide its status, so orders are
    split into 4-hour buckets that also see the first ``within`` seconds of the
    next bucket (copying about ``within`` / 4 h of the rows), and the next pay
    is a running minimum over that span.
    """
    rows = events.where(F.col("event_type").isin(first, then)).select(
        "order_id", "seq", "ts", (F.col("event_type") == then).alias("_then"))
    rows = with_lookahead(rows, "ts", max(LOOKAHEAD_BUCKET_SECONDS, 2 * within), within)
    after = (Window.partitionBy("order_id", "bucket")
             .orderBy(F.col("ts").desc(), F.col("seq").desc())
             .rowsBetween(Window.unboundedPreceding, 0))
    nxt = F.min(F.when(F.col("_then"), F.col("ts"))).over(after)
    matched = rows.withColumn("_next", nxt).where(F.col("own") & ~F.col("_then"))
    gap = F.unix_seconds("_next") - F.unix_seconds("ts")
    status = F.when(F.col("_next").isNotNull() & (gap < within), F.lit(PAID)).otherwise(TIMEOUT)
    return matched.select("order_id", F.col("seq").alias("create_seq"),
                          F.col("ts").alias("create_ts"), status.alias("status"))


def order_status(events: DataFrame, deadline: int = 900, create: str = CREATE,
                 pay: str = PAY) -> DataFrame:
    """(order_id, status, create_ts, pay_ts) per order from its earliest create
    and earliest pay: 'paid' when the pay comes before create + deadline (a pay
    before the create included), 'paid_late' otherwise, 'timeout' with no pay and
    'paid_without_order' with no create."""
    per_order = events.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == create, F.col("ts"))).alias("create_ts"),
        F.min(F.when(F.col("event_type") == pay, F.col("ts"))).alias("pay_ts"))
    c, p = F.col("create_ts"), F.col("pay_ts")
    in_time = F.unix_seconds(p) < F.unix_seconds(c) + deadline
    status = (F.when(c.isNotNull() & p.isNotNull() & in_time, F.lit(PAID))
              .when(c.isNotNull() & p.isNotNull(), F.lit(PAID_LATE))
              .when(c.isNotNull(), F.lit(TIMEOUT))
              .when(p.isNotNull(), F.lit(PAID_WITHOUT_ORDER)))
    return (per_order.where(c.isNotNull() | p.isNotNull())
            .select("order_id", status.alias("status"), "create_ts", "pay_ts"))
