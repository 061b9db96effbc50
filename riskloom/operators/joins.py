"""Joins of a large table to a derived lookup table of unknown size."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000

_PERSISTED: list = []


def release_lookups() -> None:
    """Unpersist the lookup tables persisted so far (call once their joins have run)."""
    while _PERSISTED:
        _PERSISTED.pop().unpersist()


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left",
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to an aggregated lookup table.

    The lookup is persisted and counted first. When it is proven to hold at
    most ``max_broadcast_rows`` rows it is broadcast, so the large side is not
    shuffled at all (useful when its keys are heavily skewed). Otherwise a
    shuffled join is planned and adaptive execution splits skewed partitions.
    """
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    _PERSISTED.append(small)
    n = small.count()
    side = F.broadcast(small) if n <= max_broadcast_rows else small
    return big.join(side, on, how)


def null_safe_keys(left: DataFrame, right: DataFrame, keys) -> Column:
    """Join condition equating keys with null equal to null."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
