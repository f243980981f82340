"""Sums of NumPy arrays that tasks compute over their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks whose sums the driver adds up itself; of more tasks, others add them up first.
FEW_TASKS = 32


def summed(df: DataFrame, size: int, add_up: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum over all tasks of ``add_up``, which turns a task's Arrow batches into ``size`` numbers.

    A task emits one array, however many rows it reads. Spark adds the arrays up by position,
    so the sum is spread over tasks too, and only ``size`` totals reach the driver.
    """

    def one_row(batches):
        total = np.asarray(add_up(batches), dtype=float)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "value"])

    parts = df.mapInArrow(one_row, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    result = np.zeros(size)
    for at, value in parts.collect():
        result[at] = value
    return result


def added(parts: RDD) -> np.ndarray:
    """The sum of the arrays in ``parts``, of which each task makes one."""
    return parts.treeReduce(np.add, 1 if parts.getNumPartitions() <= FEW_TASKS else 2)


def float_columns(batch: pa.RecordBatch) -> np.ndarray:
    """A batch of double columns as a matrix, NULL as NaN."""
    return np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
