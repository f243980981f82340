"""Joins of per-key summaries back onto telemetry.

Telemetry is joined to small per-unit tables (lifespans, truth, last cycles).
Such a table is broadcast only after its row count has been checked against a
bound; above the bound the join is shuffled on the key and adaptive query
execution splits the partitions of hot keys (one engine can hold a large share
of all readings), so no single task receives a whole hot unit.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a per-key table may have to be broadcast. A lifespan
# row is about 24 bytes, so the default keeps broadcasts under about 50 MB.
DEFAULT_BROADCAST_ROWS = 2_000_000
_CONF_KEY = "wearcast.broadcast.maxRows"


def broadcast_bound(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(_CONF_KEY, None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def bounded_broadcast(small: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``small`` with a broadcast hint if it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows. The table is persisted
    first so the count and the join read it once.
    """
    bound = broadcast_bound(small) if max_rows is None else max_rows
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    if small.limit(bound + 1).count() <= bound:
        return F.broadcast(small)
    return small


def join_per_key(
    big: DataFrame,
    per_key: DataFrame,
    keys,
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Many-to-one join of ``per_key`` (one row per key) onto ``big``."""
    return big.join(bounded_broadcast(per_key, max_rows), list(keys), how)
