"""Fixed schemas of the shop's feeds and of the typed records built from them.

Feeds are read with these schemas, never inferred. Every feed starts with
``seq``, its arrival sequence number on a scale shared by all feeds; a replayed
row repeats its ``seq``. Event times arrive as epoch numbers and become a
``ts`` timestamp column in the typed records.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Raw feeds, as landed by the shop's collectors.
BEHAVIOR_LOG = struct(("seq", L), ("user_id", L), ("item_id", L), ("category_id", I),
                      ("behavior", S), ("epoch_s", L))
ACCESS_LOG = struct(("seq", L), ("line", S))
MARKETING_EVENTS = struct(("seq", L), ("user_id", L), ("behavior", S), ("channel", S),
                          ("epoch_ms", L))
AD_CLICKS = struct(("seq", L), ("user_id", L), ("ad_id", L), ("province", S), ("city", S),
                   ("epoch_s", L))
LOGIN_EVENTS = struct(("seq", L), ("user_id", L), ("ip", S), ("login_state", S),
                      ("epoch_s", L))
ORDER_EVENTS = struct(("seq", L), ("order_id", L), ("event_type", S), ("tx_id", S),
                      ("epoch_s", L))
RECEIPT_EVENTS = struct(("seq", L), ("tx_id", S), ("pay_channel", S), ("epoch_s", L))

FEED_SCHEMAS = {
    "behavior_log": BEHAVIOR_LOG,
    "access_log": ACCESS_LOG,
    "marketing_events": MARKETING_EVENTS,
    "ad_clicks": AD_CLICKS,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "receipt_events": RECEIPT_EVENTS,
}

# Typed records.
USER_BEHAVIOR = struct(("seq", L), ("user_id", L), ("item_id", L), ("category_id", I),
                       ("behavior", S), ("ts", TS))
REQUEST = struct(("seq", L), ("ip", S), ("user_id", S), ("ts", TS), ("method", S), ("url", S))
MARKETING = struct(("seq", L), ("user_id", L), ("behavior", S), ("channel", S), ("ts", TS))
AD_CLICK = struct(("seq", L), ("user_id", L), ("ad_id", L), ("province", S), ("city", S),
                  ("ts", TS))
LOGIN = struct(("seq", L), ("user_id", L), ("ip", S), ("login_state", S), ("ts", TS))
ORDER_EVENT = struct(("seq", L), ("order_id", L), ("event_type", S), ("tx_id", S), ("ts", TS))
RECEIPT = struct(("seq", L), ("tx_id", S), ("pay_channel", S), ("ts", TS))

# Text layouts of the comma-separated feeds: the raw fields in file order.
BEHAVIOR_CSV = struct(("user_id", L), ("item_id", L), ("category_id", I), ("behavior", S),
                      ("epoch_s", L))
AD_CLICK_CSV = struct(("user_id", L), ("ad_id", L), ("province", S), ("city", S),
                      ("epoch_s", L))
LOGIN_CSV = struct(("user_id", L), ("ip", S), ("login_state", S), ("epoch_s", L))
ORDER_CSV = struct(("order_id", L), ("event_type", S), ("tx_id", S), ("epoch_s", L))
RECEIPT_CSV = struct(("tx_id", S), ("pay_channel", S), ("epoch_s", L))
