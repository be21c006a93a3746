"""Joins against dimension tables.

A dimension (road points, incidents) is broadcast only after a cheap check
proves it small: ``limit(max_rows + 1).count()`` stops reading as soon as the
limit is passed. Beyond the bound the join stays a shuffle join, which AQE may
still turn into a broadcast at run time from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

BROADCAST_MAX_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` only when it is proven small."""
    if is_small(dim, max_rows):
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)
