"""The service feed as a streaming source, and streaming sinks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.schema import SERVICE_SCHEMA
from wearcast.sources.tables import clean_measurements

FEED_GLOB = "service_cycles*.parquet"


def service_feed(
    spark: SparkSession,
    feed_dir: str,
    glob: str = FEED_GLOB,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``feed_dir`` matching ``glob``, oldest first,
    with the declared service schema; NaN measurements become NULL."""
    reader = (
        spark.readStream.schema(SERVICE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return clean_measurements(reader.parquet(feed_dir))


def table_feed(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the service table of a data folder: one file, several files named after
    the table, or a folder of part files. A missing table is an error."""
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(data_dir, FEED_GLOB))
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    if not found:
        raise FileNotFoundError(f"no files match {path}")
    folders = [status.getPath().toString() for status in found if status.isDirectory()]
    if not folders:
        return service_feed(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    if len(found) > 1:
        raise ValueError(f"{path} matches a folder and other entries; keep the table in one place")
    return service_feed(spark, folders[0], "*", max_files_per_trigger)


class ChangelogSink:
    """Idempotent keyed table written by ``foreachBatch``.

    Each micro-batch writes its rows to its own ``batch=<id>`` folder,
    replacing that folder, so a batch replayed after a failure overwrites its
    first attempt instead of adding to it. Readers take, per key, the row of
    the newest batch; :meth:`compact` rewrites that view as a plain table.
    """

    def __init__(self, path: str, keys, order_col: str | None = None):
        self.path = path
        self.keys = list(keys)
        self.order_col = order_col

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(self.path, f"batch={batch_id}"))

    def latest(self, spark: SparkSession, columns) -> DataFrame:
        changes = spark.read.parquet(self.path)
        order = F.struct(F.col("batch"), F.col(self.order_col)) if self.order_col else F.col("batch")
        value_cols = [c for c in columns if c not in self.keys]
        picked = changes.groupBy(*self.keys).agg(F.max_by(F.struct(*value_cols), order).alias("_r"))
        return picked.select(*self.keys, *[F.col(f"_r.{c}").alias(c) for c in value_cols]).select(*columns)

    def compact(self, spark: SparkSession, columns, target: str) -> DataFrame:
        self.latest(spark, columns).write.mode("overwrite").parquet(target)
        return spark.read.parquet(target)


def run_available(query_writer) -> None:
    """Start a stream that processes all data available now, then wait for it."""
    query = query_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
