"""Typed events from the comma-separated lines of all text feeds.

Lines come as (feed, seq, line), from files or from topics (``sources.text``). A line is
malformed, and set aside, unless it has its feed's number of fields, whole decimal
numbers where numbers belong, and a possible time. Text fields stay as written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.validate import MAX_EPOCH_S
from shoplens.sources.sinks import append_new
from shoplens.sources.text import LAYOUTS

NUMBER = r"^-?[0-9]+\z"
TIME = "epoch_s"


def _fields(feed: str) -> tuple[Column, dict[str, Column]]:
    """Whether a line of ``feed`` is valid, and its typed fields."""
    layout, parts = LAYOUTS[feed], F.split("line", ",", -1)
    valid, typed = F.size(parts) == len(layout.fields), {}
    for i, field in enumerate(layout.fields):
        value = F.get(parts, i)
        if not isinstance(field.dataType, T.StringType):
            value = F.when(value.rlike(NUMBER), value.try_cast(field.dataType))
            valid = valid & value.isNotNull()
        typed[field.name] = value
    return F.coalesce(valid & typed[TIME].between(0, MAX_EPOCH_S), F.lit(False)), typed


def feed_events(lines: DataFrame, feed: str) -> DataFrame:
    """(seq, ts, the other fields of ``feed``): its valid lines, each seq once."""
    valid, typed = _fields(feed)
    others = [column.alias(name) for name, column in typed.items() if name != TIME]
    return (lines.where((F.col("feed") == feed) & valid)
            .select("seq", F.timestamp_seconds(typed[TIME]).alias("ts"), *others).distinct())


def all_events(lines: DataFrame) -> DataFrame:
    """The events of all feeds in one table; fields that a feed lacks are null."""
    parts = [feed_events(lines, feed).select(F.lit(feed).alias("feed"), "*") for feed in LAYOUTS]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """(feed, seq, line) of the lines set aside, each once; those of unknown feeds too."""
    valid = reduce(lambda a, b: a | b, [F.col("feed").eqNullSafe(F.lit(feed)) & _fields(feed)[0] for feed in LAYOUTS])
    return lines.where(~valid).select("feed", "seq", "line").distinct()


def land_text_feeds(lines: DataFrame, out_dir: str) -> None:
    """Append each feed's new events to ``<out>/<feed>.parquet`` and new malformed lines to
    ``<out>/malformed/<feed>.parquet``. Running again over the same lines adds nothing."""
    aside = malformed_lines(lines)
    for feed in LAYOUTS:
        append_new(feed_events(lines, feed), f"{out_dir.rstrip('/')}/{feed}.parquet")
        append_new(aside.where(F.col("feed") == feed), f"{out_dir.rstrip('/')}/malformed/{feed}.parquet")
