"""Bounded, repeatable samples of labelled rows for fitting a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import cut_lineage

_STEPS = 1 << 30
FEW_GROUPS = 10_000


def bounded_sample(rows: DataFrame, key: Column, at_most: int) -> DataFrame:
    """About ``at_most`` rows, chosen by a hash of ``key``; all rows if there are
    fewer. The share is set from a count, so no task ever holds more than its
    part, and the same rows are chosen on every run."""
    total = rows.count()
    if total <= at_most:
        return rows
    share = int(_STEPS * at_most / total)
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_STEPS)) < share)


def sample_per_group(rows: DataFrame, group: str, key: Column, at_most: int, at_least: int) -> DataFrame:
    """About ``at_most`` rows shared equally among the groups, but up to ``at_least`` of
    every group, chosen by a hash of ``key``: no group is missed for being rare."""
    sizes = cut_lineage(rows.groupBy(group).agg(F.count("*").alias("in_group")))
    groups = sizes.count()
    each = max(at_least, at_most // max(groups, 1))
    if groups <= FEW_GROUPS:
        sizes = F.broadcast(sizes)  # the rows stay where they are
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_STEPS))
    return rows.join(sizes, group).where(place * F.col("in_group") < float(_STEPS) * each).drop("in_group")


def held_out(doc_id: Column) -> Column:
    """True for the third of documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
