"""Web server access log parsing.

A line is ``IP USER - dd/MM/yyyy:HH:mm:ss +0000 METHOD URL``, split on each
single space with empty fields kept. Field 4 (the zone) is ignored and the time
is read in the given zone; fields past the seventh are ignored. A line with
fewer than seven fields, or whose time field is not a real time in exactly that
layout, is set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.time import log_time

TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"
MIN_FIELDS = 7


def _fields(lines: DataFrame, tz: str) -> DataFrame:
    parts = F.split(F.col("line"), " ", -1)
    return lines.select("*", F.size(parts).alias("_n"),
                        log_time(F.get(parts, 3), tz).alias("_ts"), parts.alias("_f"))


def line_time(line: Column, tz: str = "UTC") -> Column:
    """The time of a well-formed line, null for one that is set aside."""
    parts = F.split(line, " ", -1)
    return F.when(F.size(parts) >= MIN_FIELDS, log_time(F.get(parts, 3), tz))


def parse_access_log(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """(seq, ip, user_id, ts, method, url) for every well-formed line; fields
    are kept exactly as written."""
    f = F.col("_f")
    return (_fields(lines, tz).where((F.col("_n") >= MIN_FIELDS) & F.col("_ts").isNotNull())
            .select("seq", F.get(f, 0).alias("ip"), F.get(f, 1).alias("user_id"),
                    F.col("_ts").alias("ts"), F.get(f, 5).alias("method"),
                    F.get(f, 6).alias("url")))


def access_log_rejects(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """(seq, line, reason) for every line that cannot be parsed."""
    reason = (F.when(F.col("_n") < MIN_FIELDS, F.lit(TOO_FEW_FIELDS))
              .when(F.col("_ts").isNull(), F.lit(BAD_TIME)))
    return (_fields(lines, tz).withColumn("reason", reason)
            .where(F.col("reason").isNotNull()).select("seq", "line", "reason"))
