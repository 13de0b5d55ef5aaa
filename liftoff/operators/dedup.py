"""First write wins: the earliest document per key, and keys not yet stored.

Both are aggregations with a map-side partial step, so a key that holds a large
share of all rows sends at most one row per input partition across the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _arrival(order: Sequence[str]) -> Column:
    return F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c) for c in order])


def first_row_per_key(df: DataFrame, key: str = "id", order: Sequence[str] = ("doc_seq",),
                      carry: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` value, plus ``copies``.

    ``order`` must be unique per row (an arrival sequence), so the winner is
    deterministic; ``carry`` names the columns kept from the winning row
    (default: all columns).  ``copies`` counts the rows of the key.
    """
    if carry is None:
        carry = [c for c in df.columns if c != key]
    carry = [c for c in carry if c != key]
    cols = list(dict.fromkeys([*order, *carry]))
    winner = F.min_by(F.struct(*[F.col(c) for c in cols]), _arrival(order))
    return df.groupBy(key).agg(winner.alias("_w"), F.count(F.lit(1)).alias("copies")).select(
        key, *[F.col("_w")[c].alias(c) for c in cols], "copies")


def first_arrival_per_key(df: DataFrame, key: str = "id",
                          order: Sequence[str] = ("doc_seq",)) -> DataFrame:
    """One row per key with its smallest ``order`` value(s) and ``copies``.

    Narrow version of ``first_row_per_key``: only the key and the order columns
    cross the shuffle.
    """
    if len(order) == 1:
        return df.groupBy(key).agg(F.min(order[0]).alias(order[0]),
                                   F.count(F.lit(1)).alias("copies"))
    first = F.min(_arrival(order))
    return df.groupBy(key).agg(first.alias("_a"), F.count(F.lit(1)).alias("copies")).select(
        key, *[F.col("_a")[c].alias(c) for c in order], "copies")


def new_keys(candidates: DataFrame, stored: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``candidates`` whose key equals no stored key exactly.

    The stored keys are first reduced to those among the candidates.  A small
    batch is broadcast for that, so the stored side is scanned and not shuffled.
    """
    known = stored.select(key).join(candidates.select(key), on=key, how="left_semi")
    return candidates.join(known, on=key, how="left_anti")
