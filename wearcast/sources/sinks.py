"""Table sinks: Parquet tables under the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by=None, dynamic: bool = False) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and read it back.

    With ``dynamic``, only the partitions present in ``df`` are replaced, so a
    rerun of one delivery replaces that delivery's rows and no others.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_deliveries(df: DataFrame, deliveries: DataFrame, path: str) -> DataFrame:
    """Replace the rows of the given deliveries in a table partitioned by ``delivery``
    and return these deliveries' rows.

    A delivery without rows gets one row that is null in every other column, which
    replaces what an earlier run left of it; readers skip such rows.
    """
    others = [c for c in df.columns if c != "delivery"]
    blank = deliveries.join(df.select("delivery").distinct(), "delivery", "left_anti")
    blank = blank.select("delivery", *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in others])
    written = write_table(df.unionByName(blank), path, partition_by=["delivery"], dynamic=True)
    return written.where(F.coalesce(*[F.col(c).cast("string") for c in others]).isNotNull()).join(
        deliveries, "delivery", "left_semi"
    )
