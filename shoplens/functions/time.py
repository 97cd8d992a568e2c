"""Event-time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of the time field of the web server log, with a numeric month.
LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"
_LOG_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_time(text: str | Column, tz: str = "UTC") -> Column:
    """Parse ``dd/MM/yyyy:HH:mm:ss`` exactly, read in zone ``tz``; null when the
    text has another shape or names no real instant (such as 31/11/2024)."""
    text = _col(text)
    parsed = F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT))
    if tz.upper() not in ("UTC", "Z", "+00:00"):
        parsed = F.to_utc_timestamp(parsed, tz)
    return F.when(text.rlike(_LOG_TIME_SHAPE), parsed)


def window_label(ts: str | Column) -> Column:
    """A window end as text in the printed layout, e.g. ``2017-11-26 09:05:00.0``."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss.S")
