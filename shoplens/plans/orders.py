"""Order payment jobs: payment timeouts, order status, and reconciliation of
payments with the payment provider's receipts.

Valid order rows have an order id, an event type and a time; a create is the
type 'create' and a pay the type 'pay', exactly. Payments are valid order rows
carrying a non-empty transaction id, whatever their type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import orders as O
from shoplens.operators import payments as P
from shoplens.operators.filters import payments as with_transaction
from shoplens.plans import feeds

PAY_DEADLINE = 900
RECEIPT_BEFORE = 3
RECEIPT_AFTER = 5


def _order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order rows with the transaction id as given."""
    return feeds.order_rows(spark, data_dir)


def order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, order_id, event_type, tx_id, ts); an empty tx_id becomes null."""
    return feeds.order_events(spark, data_dir)


def receipt_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, tx_id, pay_channel, ts): valid receipts."""
    return feeds.receipts(spark, data_dir)


def payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, order_id, event_type, tx_id, ts): order rows with a transaction id."""
    return with_transaction(_order_rows(spark, data_dir))


def order_pay_timeout(spark: SparkSession, data_dir: str,
                      within: int = PAY_DEADLINE) -> DataFrame:
    """(order_id, create_seq, create_ts, status) for every create."""
    return O.followed_by(_order_rows(spark, data_dir), within)


def order_status(spark: SparkSession, data_dir: str, deadline: int = PAY_DEADLINE) -> DataFrame:
    """(order_id, status, create_ts, pay_ts) for every order."""
    return O.order_status(_order_rows(spark, data_dir), deadline)


def tx_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment-receipt pair of a tx_id within -3 s .. +5 s."""
    return P.interval_join(payment_events(spark, data_dir), feeds.receipts(spark, data_dir),
                           RECEIPT_BEFORE, RECEIPT_AFTER)


def tx_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one reconciliation with matched and unmatched rows by ``status``."""
    return P.reconcile(payment_events(spark, data_dir), feeds.receipts(spark, data_dir),
                       RECEIPT_BEFORE, RECEIPT_AFTER)


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pay_seq, order_id, tx_id, pay_ts) of payments left without a receipt."""
    return (tx_reconcile(spark, data_dir).where(F.col("status") == P.UNMATCHED_PAYMENT)
            .select("pay_seq", "order_id", "tx_id", "pay_ts"))


def unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(receipt_seq, tx_id, pay_channel, receipt_ts) of receipts left without a payment."""
    return (tx_reconcile(spark, data_dir).where(F.col("status") == P.UNMATCHED_RECEIPT)
            .select("receipt_seq", "tx_id", "pay_channel", "receipt_ts"))


def tx_reconcile_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one reconciliation on the transaction id alone."""
    return P.reconcile_by_id(payment_events(spark, data_dir), feeds.receipts(spark, data_dir))


def order_payment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order_id, status, tx_id, receipt_status): each order's status with the
    receipt check of its first pay ('matched', 'unmatched', 'no_transaction', or
    null without a pay)."""
    rows = _order_rows(spark, data_dir)
    status = O.order_status(rows, PAY_DEADLINE)
    first_pay = (rows.where(F.col("event_type") == O.PAY).groupBy("order_id")
                 .agg(F.min(F.struct("ts", "seq", "tx_id")).alias("_fp"))
                 .select("order_id", F.col("_fp.seq").alias("_pay_seq"),
                         F.col("_fp.tx_id").alias("tx_id")))
    matched = (P.reconcile(with_transaction(rows), feeds.receipts(spark, data_dir),
                           RECEIPT_BEFORE, RECEIPT_AFTER)
               .where(F.col("status") == P.MATCHED)
               .select(F.col("pay_seq").alias("_pay_seq"), F.lit(True).alias("_matched")))
    checked = first_pay.join(matched, "_pay_seq", "left")
    audit = status.join(checked, "order_id", "left")
    receipt_status = (F.when(F.col("_pay_seq").isNull(), F.lit(None).cast("string"))
                      .when(F.col("tx_id").isNull() | (F.col("tx_id") == ""),
                            F.lit("no_transaction"))
                      .when(F.col("_matched"), F.lit("matched"))
                      .otherwise(F.lit("unmatched")))
    return audit.select("order_id", "status", "tx_id", receipt_status.alias("receipt_status"))


# Valid order rows and receipts, one per seq, in DuckDB SQL.
ORDERS_CTE = """
WITH o AS (SELECT DISTINCT * FROM order_events),
v AS (SELECT * FROM o WHERE order_id IS NOT NULL AND event_type IS NOT NULL
        AND epoch_s BETWEEN 0 AND 253402300799),
pay AS (SELECT * FROM v WHERE tx_id IS NOT NULL AND tx_id <> ''),
r0 AS (SELECT DISTINCT * FROM receipt_events),
rc AS (SELECT * FROM r0 WHERE tx_id IS NOT NULL AND epoch_s BETWEEN 0 AND 253402300799)
"""

ORDER_INGEST_SQL = ORDERS_CTE + """
SELECT seq, order_id, event_type, nullif(tx_id, '') AS tx_id,
       make_timestamp(epoch_s * 1000000) AS ts FROM v
"""

RECEIPT_INGEST_SQL = ORDERS_CTE + """
SELECT seq, tx_id, pay_channel, make_timestamp(epoch_s * 1000000) AS ts FROM rc
"""

PAYMENT_EVENTS_SQL = ORDERS_CTE + """
SELECT seq, order_id, event_type, tx_id, make_timestamp(epoch_s * 1000000) AS ts FROM pay
"""

ORDER_PAY_TIMEOUT_SQL = ORDERS_CTE + """
SELECT c.order_id, c.seq AS create_seq, make_timestamp(c.epoch_s * 1000000) AS create_ts,
       CASE WHEN (SELECT min(p.epoch_s) FROM v p
                  WHERE p.order_id = c.order_id AND p.event_type = 'pay'
                    AND (p.epoch_s > c.epoch_s OR (p.epoch_s = c.epoch_s AND p.seq > c.seq)))
                 - c.epoch_s < 900 THEN 'paid' ELSE 'timeout' END AS status
FROM v c WHERE c.event_type = 'create'
"""

ORDER_STATUS_SQL = ORDERS_CTE + """
, s AS (SELECT order_id, min(epoch_s) FILTER (WHERE event_type = 'create') AS c,
               min(epoch_s) FILTER (WHERE event_type = 'pay') AS p
        FROM v GROUP BY order_id)
SELECT order_id,
       CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p < c + 900 THEN 'paid'
            WHEN c IS NOT NULL AND p IS NOT NULL THEN 'paid_late'
            WHEN c IS NOT NULL THEN 'timeout' ELSE 'paid_without_order' END AS status,
       make_timestamp(c * 1000000) AS create_ts, make_timestamp(p * 1000000) AS pay_ts
FROM s WHERE c IS NOT NULL OR p IS NOT NULL
"""

TX_INTERVAL_JOIN_SQL = ORDERS_CTE + """
SELECT pay.tx_id, pay.seq AS pay_seq, rc.seq AS receipt_seq, pay.order_id,
       make_timestamp(pay.epoch_s * 1000000) AS pay_ts,
       make_timestamp(rc.epoch_s * 1000000) AS receipt_ts, rc.pay_channel
FROM pay JOIN rc ON pay.tx_id = rc.tx_id
 AND rc.epoch_s BETWEEN pay.epoch_s - 3 AND pay.epoch_s + 5
"""

TX_RECONCILE_BY_ID_SQL = ORDERS_CTE + """
, pk AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) AS k FROM pay),
rk AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) AS k FROM rc)
SELECT CASE WHEN pk.seq IS NOT NULL AND rk.seq IS NOT NULL THEN 'matched'
            WHEN pk.seq IS NOT NULL THEN 'unmatched_payment' ELSE 'unmatched_receipt' END AS status,
       coalesce(pk.tx_id, rk.tx_id) AS tx_id, pk.seq AS pay_seq, rk.seq AS receipt_seq,
       pk.order_id, make_timestamp(pk.epoch_s * 1000000) AS pay_ts,
       make_timestamp(rk.epoch_s * 1000000) AS receipt_ts, rk.pay_channel
FROM pk FULL OUTER JOIN rk ON pk.tx_id = rk.tx_id AND pk.k = rk.k
"""
