"""Row filters used by several jobs. Every comparison is exact: case, spaces
and suffix position matter, and a null never equals a value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# URL endings of static files that page rankings leave out.
STATIC_SUFFIXES = (".css", ".js", ".png", ".ico")


def with_method(df: DataFrame, method: str = "GET") -> DataFrame:
    """Requests with exactly this HTTP method."""
    return df.where(F.col("method") == method)


def drop_static(df: DataFrame, suffixes: Sequence[str] = STATIC_SUFFIXES,
                url_col: str = "url") -> DataFrame:
    """Drops URLs ending in one of ``suffixes`` at the very end, case-sensitively:
    '/a.css' goes, '/a.css?v=1', '/a.CSS' and '/a.jpg' stay."""
    static = None
    for suffix in suffixes:
        cond = F.col(url_col).endswith(suffix)
        static = cond if static is None else (static | cond)
    return df.where(~static) if static is not None else df


def drop_uninstalls(df: DataFrame, value: str = "UNINSTALL") -> DataFrame:
    """Drops rows whose behaviour is exactly ``value``; a null behaviour stays."""
    return df.where(~F.col("behavior").eqNullSafe(value))


def payments(orders: DataFrame) -> DataFrame:
    """Order events carrying a transaction id, whatever their type."""
    return orders.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
