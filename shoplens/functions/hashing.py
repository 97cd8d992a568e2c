"""The visitor bitmap slot: a string hash of a user id folded into 2^bits slots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def visitor_slot(user_id: str | Column, seed: int = 23, bits: int = 29) -> Column:
    """Fold ``h = (h * seed + code of character) mod 2^bits`` over the decimal
    text of ``user_id`` (a leading '-' for negative ids), starting from 0.

    Reducing at every step keeps ``h * seed`` far from overflow and equals a
    wrapping 64-bit fold masked to ``bits`` at the end.
    """
    col = F.col(user_id) if isinstance(user_id, str) else user_id
    modulus = F.lit(1 << bits).cast("long")
    chars = F.split(col.cast("string"), "")
    return F.aggregate(
        chars, F.lit(0).cast("long"),
        lambda h, c: F.pmod(h * seed + F.ascii(c).cast("long"), modulus))
