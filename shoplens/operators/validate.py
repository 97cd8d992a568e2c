"""Validation, replay removal and typing of the shop's feeds.

Each feed has a rule: fields that must be present and an epoch column whose value
must be a time a timestamp can hold. A row failing the rule is set aside with a
reason instead of failing the job. Replayed rows are exact copies sharing a
``seq``, so one row per ``seq`` is kept.

Filters and projections run before the replay removal: copies are identical, so
a row's validity does not depend on which copy is kept, and the shuffle that
removes replays then carries only the columns a job needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Latest epoch second a timestamp holds here: 9999-12-31 23:59:59 UTC.
MAX_EPOCH_S = 253402300799
# The same instant in epoch milliseconds, with its last millisecond.
MAX_EPOCH_MS = 253402300799999

NULL_FIELD = "null_field"
BAD_TIME = "bad_time"


@dataclass(frozen=True)
class FeedRule:
    """What makes a row of a feed valid, and how its event time is written."""

    required: tuple[str, ...]
    time_col: str
    unit: str = "s"  # "s" for epoch seconds, "ms" for epoch milliseconds

    @property
    def max_time(self) -> int:
        return MAX_EPOCH_MS if self.unit == "ms" else MAX_EPOCH_S

    def reason(self) -> Column:
        """'null_field', 'bad_time' or null for a valid row."""
        missing = None
        for name in self.required:
            cond = F.col(name).isNull()
            missing = cond if missing is None else (missing | cond)
        t = F.col(self.time_col)
        return (F.when(missing, F.lit(NULL_FIELD))
                .when((t < 0) | (t > self.max_time), F.lit(BAD_TIME)))

    def is_valid(self) -> Column:
        cond = F.col(self.time_col).between(0, self.max_time)
        for name in self.required:
            cond = cond & F.col(name).isNotNull()
        return cond

    def event_time(self) -> Column:
        t = F.col(self.time_col)
        return F.timestamp_millis(t) if self.unit == "ms" else F.timestamp_seconds(t)


BEHAVIOR_RULE = FeedRule(("user_id", "item_id", "category_id", "behavior", "epoch_s"), "epoch_s")
LOGIN_RULE = FeedRule(("user_id", "login_state", "epoch_s"), "epoch_s")
MARKETING_RULE = FeedRule(("epoch_ms",), "epoch_ms", unit="ms")
AD_CLICK_RULE = FeedRule(("user_id", "ad_id", "epoch_s"), "epoch_s")
ORDER_RULE = FeedRule(("order_id", "event_type", "epoch_s"), "epoch_s")
RECEIPT_RULE = FeedRule(("tx_id", "epoch_s"), "epoch_s")


def drop_replays(df: DataFrame) -> DataFrame:
    """One row per ``seq``; replays are exact copies, so any copy will do."""
    return df.dropDuplicates(["seq"])


def valid(raw: DataFrame, rule: FeedRule, columns: list[str | Column]) -> DataFrame:
    """Valid rows, replays included, projected to ``columns`` (``ts`` may be named to
    get the event time)."""
    cols = [rule.event_time().alias("ts") if c == "ts" else c for c in columns]
    return raw.where(rule.is_valid()).select(*cols)


def accept(raw: DataFrame, rule: FeedRule, columns: list[str | Column]) -> DataFrame:
    """``valid`` rows, one per seq.

    Replays are exact copies, so after the projection ``distinct`` keeps one
    per seq; unlike a deduplication on seq alone it groups by every column, so
    Spark can push a later filter on any of them below the shuffle."""
    return valid(raw, rule, columns).distinct()


def reject(raw: DataFrame, rule: FeedRule) -> DataFrame:
    """Rows failing ``rule``, one per seq, with all raw columns and a reason."""
    tagged = raw.withColumn("reason", rule.reason())
    return drop_replays(tagged.where(F.col("reason").isNotNull()))
