"""Carrying whole rows through a join without their column names clashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame, **keys: Column) -> DataFrame:
    """Every row as one struct ``doc``, beside the given key columns."""
    return docs.select(F.struct("*").alias("doc"), *[column.alias(name) for name, column in keys.items()])


def unpacked(rows: DataFrame, columns: list[str], **instead: Column) -> DataFrame:
    """The columns of the packed rows again; ``instead`` replaces some of them."""
    return rows.select(*[instead.get(c, F.col("doc").getField(c)).alias(c) for c in columns])


def join_counted(rows: DataFrame, groups: DataFrame, key: str, size: str, parts: int = 1000) -> DataFrame:
    """``rows`` left-joined to ``groups``, which has one row per ``key`` and in ``size``
    how many of ``rows`` it fits.

    Groups that fit more than one in ``parts`` rows are fewer than ``parts``, so they are
    broadcast and no task receives all rows of a large group; the others shuffle."""
    total = rows.count()
    large = F.broadcast(groups.where(F.col(size) * parts > total))
    rest = rows.join(large.select(key), key, "left_anti").join(groups.where(F.col(size) * parts <= total), key, "left")
    return rows.join(large, key).unionByName(rest)
