"""Exact order statistics of many columns at once, without sorting or gathering their values.

Each scan cuts the range that holds a wanted rank into buckets and counts them for all columns
at once. The search goes on in the bucket that has the rank, a thousand times narrower, until
that holds a single value. Only counts and bounds of buckets leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.functions.columns import normalize_zero, spread
from wearcast.functions.sums import float_columns

BUCKETS = 1_000


def _bucket(x: np.ndarray, low: float, high: float, buckets: int) -> np.ndarray:
    """Bucket of values within [low, high], ascending; both ends have buckets of their own."""
    with np.errstate(all="ignore"):
        place = np.nan_to_num((x - low) / (high - low) * buckets)
    place = np.clip(place.astype(np.int64), 0, buckets - 1) + 1
    return np.where(x == low, 0, np.where(x == high, buckets + 1, place))


def _counted(cells: DataFrame, ranges: list[tuple[str, float, float]], buckets: int) -> list:
    """Rows ``(range, bucket, n, low, high)`` of the buckets that hold cells, in ascending order."""
    columns = cells.columns

    def count(batches):
        shape = (len(ranges), buckets + 2)
        n, low, high = np.zeros(shape, np.int64), np.full(shape, np.inf), np.full(shape, -np.inf)
        for batch in batches:
            if not batch.num_rows:
                continue
            ordered = {c: np.sort(x[~np.isnan(x)]) for c, x in zip(columns, float_columns(batch).T, strict=True)}
            for k, (column, start, end) in enumerate(ranges):
                x = ordered[column]
                x = x[np.searchsorted(x, start) : np.searchsorted(x, end, "right")]
                if not len(x):
                    continue
                place, first, size = np.unique(_bucket(x, start, end, buckets), return_index=True, return_counts=True)
                n[k, place] += size
                low[k, place] = np.minimum(low[k, place], x[first])
                high[k, place] = np.maximum(high[k, place], x[first + size - 1])
        k, place = np.nonzero(n)
        found = (k, place, n[k, place], low[k, place], high[k, place])
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in found], ["range", "bucket", "n", "low", "high"])

    parts = cells.mapInArrow(count, "range long, bucket long, n long, low double, high double")
    return sorted(parts.groupBy("range", "bucket").agg(F.sum("n"), F.min("low"), F.max("high")).collect())


def ranked_values(df: DataFrame, ranks: dict[str, Iterable[int]], bounds: dict[str, tuple], buckets: int = BUCKETS) -> dict:
    """``{(column, rank): value}`` for ranks from 1 among a column's non-NULL cells, ascending.

    ``bounds`` holds the smallest and largest cell of each column. NaN must have been read as
    NULL; 0.0 and -0.0 are one value.
    """
    cells = spread(df.select(*[normalize_zero(F.col(c).cast("double")).alias(c) for c in ranks]))
    found: dict = {}
    # Ranks still open by the range (column, low, high) that holds them and the cells before it.
    open_ranks = {((c, *map(float, bounds[c])), 0): set(wanted) for c, wanted in ranks.items()}
    while open_ranks:
        ranges = [place for place, _ in open_ranks]
        counted = iter(_counted(cells, ranges, buckets))
        later: dict = {}
        row = next(counted, None)
        for k, (((column, _, _), before), wanted) in enumerate(open_ranks.items()):
            while row and row[0] == k:
                _, _, n, low, high = row
                held = {r for r in wanted if before < r <= before + n}
                if held and low == high:
                    found.update({(column, r): low for r in held})
                elif held:
                    later.setdefault(((column, low, high), before), set()).update(held)
                before, row = before + n, next(counted, None)
        open_ranks = later
    return found


def weighted_quantiles(df: DataFrame, shares: dict[str, Iterable[float]], weight: str, buckets: int = BUCKETS) -> dict:
    """``{(column, share): value}``: the smallest cell up to which that share of the column's weight lies.

    ``weight`` names the column with each row's weight. NULL cells have none, and a column without
    cells has no entries. Each scan sums the weights in the buckets of every range still open.
    """
    held = lambda c: F.sum(F.when(F.col(c).isNotNull(), F.col(weight)))
    stats = df.agg(*[f(c) for c in shares for f in (F.min, F.max, held)]).first()
    found, searched = {}, []
    for i, (column, wanted) in enumerate(shares.items()):
        low, high, total = stats[3 * i : 3 * i + 3]
        if low is not None:
            # The sums of weights are rounded; a share that they reach but for rounding is reached.
            searched += [(column, share, low, high, 0.0, share * total * (1 - 1e-9)) for share in wanted]
    while searched:
        found.update({(column, share): low for column, share, low, high, _, _ in searched if low == high})
        searched = [s for s in searched if s[2] != s[3]]
        cells = [
            F.when(
                F.col(column).between(low, high),
                F.struct(
                    F.lit(k).alias("range"),
                    F.floor((F.col(column) - low) / (high - low) * buckets).alias("bucket"),
                    F.col(column).alias("value"),
                    F.col(weight).alias("weight"),
                ),
            )
            for k, (column, _, low, high, _, _) in enumerate(searched)
        ]
        if not cells:
            break
        inside = df.select(F.inline(F.filter(F.array(*cells), lambda c: c.isNotNull())))
        counted = sorted(inside.groupBy("range", "bucket").agg(F.sum("weight"), F.min("value"), F.max("value")).collect())
        narrower = []
        for k, (column, share, _, _, before, target) in enumerate(searched):
            own = [row[2:] for row in counted if row[0] == k]
            for held_here, low, high in own[:-1]:
                if before + held_here >= target:
                    break
                before += held_here
            else:
                _, low, high = own[-1]
            narrower.append((column, share, low, high, before, target))
        searched = narrower
    return found
