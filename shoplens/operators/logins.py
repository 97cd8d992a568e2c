"""Failed-login detectors.

Each works per user over valid login rows in (ts, seq) order, or seq order for
the arrival-order variant. A failure is a login state equal to ``fail_state``;
any other state breaks a run of failures.

Patterns that look back a bounded time (pairs and runs) are evaluated over
(user, 10-minute bucket) partitions: each bucket also holds the rows of the
last ``within`` seconds before it (``with_lookback``), so one heavily attacked
account is spread over many tasks rather than held by one; the copies cost at
most ``within`` / 600 of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.sequence import sessionize, with_lookahead, with_lookback, with_previous

FAIL = "fail"
PAIR_MESSAGE = "login fail 2 times in 2s"
BURST_MESSAGE = "login fail in %ds for %d times!"
RUN_MESSAGE = "fail %d time in %ds!"
LOOKBACK_BUCKET_SECONDS = 600
BURST_BUCKET_SECONDS = 3600


def _secs(ts: str = "ts") -> Column:
    return F.unix_seconds(F.col(ts))


def _alert_columns(first_seq: Column, first_ts: Column, message: Column) -> list[Column]:
    return [F.col("user_id"), first_seq.alias("first_seq"), F.col("seq").alias("last_seq"),
            first_ts.alias("first_ts"), F.col("ts").alias("last_ts"), message.alias("message")]


def repeated_failures(logins: DataFrame, within: int = 2, fail_state: str = FAIL,
                      message: str = PAIR_MESSAGE, order_by: str = "time") -> DataFrame:
    """A failure directly following a failure at most ``within`` seconds earlier
    (inclusive). Pairs overlap. ``order_by='seq'`` takes rows in arrival order,
    where the earlier-arriving failure may even carry a later time."""
    is_fail = (F.col("login_state") == fail_state)
    rows = logins.select("user_id", "seq", "ts", is_fail.alias("_fail"))
    if order_by == "seq":
        # Arrival order: the previous row by seq, found per range of seq.
        paired = with_previous(rows, ["user_id"], ["_fail", "ts"], prefix="_p")
        hit = (F.col("_fail") & F.col("_p_fail")
               & (_secs() - _secs("_pts") <= within))
        return paired.where(hit).select(*_alert_columns(F.col("_pseq"), F.col("_pts"),
                                                        F.lit(message)))
    if order_by == "time":
        rows = with_lookback(rows, "ts", max(LOOKBACK_BUCKET_SECONDS, 2 * within), within)
        order = Window.partitionBy("user_id", "bucket").orderBy("ts", "seq")
        own = F.col("own")
    else:
        raise ValueError("order_by must be 'time' or 'seq'")
    prev_fail, prev_seq, prev_ts = (F.lag("_fail").over(order), F.lag("seq").over(order),
                                    F.lag("ts").over(order))
    paired = rows.select("*", prev_fail.alias("_pf"), prev_seq.alias("_ps"),
                         prev_ts.alias("_pt"))
    hit = own & F.col("_fail") & F.col("_pf") & (_secs() - _secs("_pt") <= within)
    return paired.where(hit).select(*_alert_columns(F.col("_ps"), F.col("_pt"),
                                                    F.lit(message)))


def consecutive_failures(logins: DataFrame, times: int = 3, within: int = 5,
                         fail_state: str = FAIL, message: str | None = None) -> DataFrame:
    """``times`` adjacent failures whose last lies less than ``within`` seconds
    after the first (strict). Matches overlap."""
    if message is None:
        message = RUN_MESSAGE % (times, within)
    is_fail = (F.col("login_state") == fail_state).cast("int")
    rows = with_lookback(logins.select("user_id", "seq", "ts", is_fail.alias("_fail")),
                         "ts", max(LOOKBACK_BUCKET_SECONDS, 2 * within), within)
    order = Window.partitionBy("user_id", "bucket").orderBy("ts", "seq")
    frame = order.rowsBetween(1 - times, 0)
    runs = rows.select("*", F.sum("_fail").over(frame).alias("_n"),
                       F.lag("seq", times - 1).over(order).alias("_fs"),
                       F.lag("ts", times - 1).over(order).alias("_ft"))
    hit = (F.col("own") & (F.col("_n") == times) & F.col("_ft").isNotNull()
           & (_secs() - _secs("_ft") < within))
    return runs.where(hit).select(*_alert_columns(F.col("_fs"), F.col("_ft"), F.lit(message)))


def failure_bursts(logins: DataFrame, within: int = 2, min_failures: int = 2,
                   fail_state: str = FAIL) -> DataFrame:
    """Spans opened by a failure and covering ``[t0, t0 + within]``: a failure
    inside adds one, any other state closes the span silently, and a row after
    the span closes it first. A span closed by time or by the end of the input
    with at least ``min_failures`` gives (user_id, first_seq, first_ts, last_ts,
    fail_count, message).

    A pause longer than ``within`` or a state other than failure ends every open
    span, so each user's rows are cut into runs there. A run is reduced to one entry
    per second and folded by the hour: an hour takes from the one before only how many
    of its first seconds an open span covers, and looks ahead to finish its last span.
    However often an account fails, a task then holds one hour of seconds.
    """
    hour = max(BURST_BUCKET_SECONDS, 2 * within)
    key = ["user_id", "_run", "bucket"]
    fails = F.col("login_state") == fail_state
    runs = sessionize(logins.select("user_id", "seq", "ts", (~fails).alias("_stop")), ["user_id"],
                      within, out_col="_run", last_col="_stop")
    seconds = runs.groupBy("user_id", "_run", _secs().alias("t")).agg(
        F.count_if(~F.col("_stop")).alias("n"),
        F.min(F.when(~F.col("_stop"), F.col("seq"))).alias("seq"), F.max("_stop").alias("stop"))
    seen = with_lookahead(seconds.withColumn("ts", F.timestamp_seconds("t")), "ts", hour, within)
    hours = (seen.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("t", "n", "seq", "stop", "own"))).alias("_seconds"))
        .where(F.exists("_seconds", lambda r: r["own"] & (r["n"] > 0))))
    covered = _covered_seconds(hours, hour, within)
    spans = (hours.join(covered, key, "left")
             .withColumn("_upto", F.col("bucket") * hour - 1 + F.coalesce("_covered", F.lit(0)))
             .select("user_id", F.explode(_spans(within, min_failures)).alias("_s")))
    return spans.select(
        "user_id", F.col("_s.seq").alias("first_seq"),
        F.timestamp_seconds(F.col("_s.t0")).alias("first_ts"),
        F.timestamp_seconds(F.col("_s.last")).alias("last_ts"),
        F.col("_s.cnt").alias("fail_count"),
        F.format_string(BURST_MESSAGE, F.lit(within), F.col("_s.cnt")).alias("message"))


def _covered_seconds(hours: DataFrame, hour: int, within: int) -> DataFrame:
    """(user_id, _run, bucket, _covered) for runs longer than an hour: the first seconds
    of each hour that a span opened earlier covers.

    There are only ``within + 1`` possible numbers, so each hour first says what it
    would pass on for each of them; a run's hours are then followed through."""
    start = F.col("bucket") * hour

    def passed_on(covered: Column) -> Column:
        upto = F.aggregate(
            F.filter("_seconds", lambda r: r["own"] & (r["n"] > 0)), start - 1 + covered,
            lambda upto, r: F.when(r["t"] > upto, r["t"] + within).otherwise(upto))
        return F.greatest(F.lit(0).cast("long"), upto - (start + hour - 1))

    choices = F.transform(F.sequence(F.lit(0).cast("long"), F.lit(within).cast("long")), passed_on)
    runs = (hours.select("user_id", "_run", "bucket", choices.alias("_choices"))
            .groupBy("user_id", "_run")
            .agg(F.sort_array(F.collect_list(F.struct("bucket", "_choices"))).alias("_hours"))
            .where(F.size("_hours") > 1))
    zero = F.struct(F.lit(0).cast("long").alias("covered"),
                    F.array().cast("array<struct<bucket:bigint,covered:bigint>>").alias("out"))
    followed = F.aggregate(
        "_hours", zero,
        lambda acc, h: F.struct(
            F.get(h["_choices"], acc["covered"].cast("int")).alias("covered"),
            F.concat(acc["out"], F.array(F.struct(h["bucket"].alias("bucket"),
                                                  acc["covered"].alias("covered")))).alias("out")),
        lambda acc: acc["out"])
    return runs.select("user_id", "_run", F.inline(followed).alias("bucket", "_covered"))


def _spans(within: int, min_failures: int) -> Column:
    """Spans opened in one hour of ``_seconds``, the first after ``_upto``."""
    zero = F.struct(F.col("_upto").alias("upto"), *[F.lit(0).cast("long").alias(c)
                                                    for c in ("t0", "seq", "last", "cnt")],
                    F.array().cast("array<struct<t0:bigint,seq:bigint,last:bigint,cnt:bigint>>")
                    .alias("out"))

    def closed(acc: Column) -> Column:
        span = F.struct(*[acc[c].alias(c) for c in ("t0", "seq", "last", "cnt")])
        return F.when(acc["cnt"] >= min_failures, F.concat(acc["out"], F.array(span))).otherwise(
            acc["out"])

    def step(acc: Column, r: Column) -> Column:
        opens = r["own"] & (r["n"] > 0) & (r["t"] > acc["upto"])
        adds = (acc["cnt"] > 0) & (r["n"] > 0) & (r["t"] <= acc["upto"])
        cancelled = r["stop"] & (opens | (r["t"] <= acc["upto"]))
        return F.struct(
            F.when(opens, r["t"] + within).otherwise(acc["upto"]).alias("upto"),
            F.when(opens, r["t"]).otherwise(acc["t0"]).alias("t0"),
            F.when(opens, r["seq"]).otherwise(acc["seq"]).alias("seq"),
            F.when(opens | adds, r["t"]).otherwise(acc["last"]).alias("last"),
            F.when(cancelled, F.lit(0).cast("long")).when(opens, r["n"])
             .when(adds, acc["cnt"] + r["n"]).otherwise(acc["cnt"]).alias("cnt"),
            F.when(opens, closed(acc)).otherwise(acc["out"]).alias("out"))

    return F.aggregate("_seconds", zero, step, closed)
