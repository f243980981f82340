"""Intermediate tables in the cluster's shared folder.

Iterative jobs and tables that are read more than once are written as Parquet
under ``spark.checkpoint.dir``, so a lost executor costs a re-read and not a
recomputation. Every run writes under a new folder and removes only tables
that it wrote there itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.session import shared_dir

# A table with at most this many rows of a few numbers each may be broadcast (tens of MB).
BROADCAST_ROWS = 1_000_000


class Scratch:
    """Tables of one run."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{shared_dir(spark).rstrip('/')}/wearcast-llm/{uuid.uuid4().hex}"
        self._count = 0
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        self._count += 1
        path = f"{self.root}/{self._count}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = (table, path)
        return table

    def remove(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``save`` that nothing reads any more."""
        for table in tables:
            _, path = self._paths.pop(id(table))
            jvm = self.spark._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


def small_side(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast if a count shows at most ``max_rows`` rows.

    Larger tables are returned as they are and join by shuffle, where adaptive
    execution splits hot keys. The table should be a written one, since it is
    counted and then read again.
    """
    return F.broadcast(table) if table.limit(max_rows + 1).count() <= max_rows else table
