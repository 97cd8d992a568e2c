"""Top-n per group.

``row_number() <= n`` is planned by Spark as a window group limit applied
before and after the shuffle, so each task ships at most n rows per group even
when one window holds most of the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group_cols: Sequence[str], key_col: str, n: int,
          count_col: str = "cnt", rank_col: str = "rank") -> DataFrame:
    """The n rows with the highest ``count_col`` per group, ties broken by the
    smaller ``key_col``, ranked 1..n."""
    order = Window.partitionBy(*group_cols).orderBy(F.col(count_col).desc(),
                                                     F.col(key_col).asc())
    return (df.withColumn(rank_col, F.row_number().over(order))
            .where(F.col(rank_col) <= n))
