"""Per-unit windows that stay bounded when one unit is very large.

A window partitioned by unit sends every reading of a unit to one task. One
engine may hold a third of all rows, so these helpers partition by unit *and*
a bucket of the cycle counter instead, and copy the few rows a frame needs
from earlier buckets (a halo) into each bucket. Each bucket is then an
independent window partition of bounded size.

``span`` is the bucket width in cycles. Large values keep halos rare; tests
use small ones to exercise the bucket edges.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions.joins import join_per_key

DEFAULT_SPAN = 1 << 14
BUCKET = "_bucket"
HALO = "_halo"


def bucket_of(order_col: str, span: int):
    return F.floor(F.col(order_col) / F.lit(span)).cast("bigint")


def with_cycle_halo(df: DataFrame, order_col: str, reach: int, span: int = DEFAULT_SPAN) -> DataFrame:
    """Add ``_bucket`` and copy rows into the next bucket when they lie within
    ``reach`` order values of its start; copies have ``_halo`` true.

    A frame ``rangeBetween(-reach, 0)`` over ``partitionBy(part, _bucket)`` then
    sees every row it would see over the whole unit, provided ``reach < span``.
    """
    if reach >= span:
        raise ValueError("reach must be smaller than the bucket span")
    b = bucket_of(order_col, span)
    near_end = (F.col(order_col) - b * F.lit(span)) >= F.lit(span - reach)
    targets = F.when(
        near_end,
        F.array(F.struct(b.alias("b"), F.lit(False).alias("h")), F.struct((b + 1).alias("b"), F.lit(True).alias("h"))),
    ).otherwise(F.array(F.struct(b.alias("b"), F.lit(False).alias("h"))))
    return (
        df.withColumn("_t", F.explode(targets))
        .withColumn(BUCKET, F.col("_t.b"))
        .withColumn(HALO, F.col("_t.h"))
        .drop("_t")
    )


def _sample_std(values):
    """Sample standard deviation of the non-NULL elements of an array column;
    NULL below two values."""
    present = F.filter(values, lambda x: x.isNotNull())
    n = F.size(present)
    mean = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x) / n
    sq = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(n >= 2, F.sqrt(sq / (n - 1)))


def trailing_points(
    rows: DataFrame,
    part_col: str,
    order_col: str,
    value_col: str,
    preceding: int,
    out_col: str,
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Sample standard deviation of ``value_col`` over each point and the
    ``preceding`` points before it in ``order_col`` order within ``part_col``.

    A point is a distinct (part, order); repeated rows of a point are merged,
    keeping the largest non-NULL value. Points count as frame slots whether or
    not their value is NULL; NULL values are skipped by the statistic, which
    is NULL below two values. The result equals ``stddev_samp(value)`` over
    ``partitionBy(part).orderBy(order).rowsBetween(-preceding, 0)``.

    One repartition by (part, bucket) serves the merge of repeated rows, the
    per-bucket tails and the final window; the merged points are persisted so
    the tails and the window read that one shuffle. The values a bucket's first points
    need from earlier buckets (at most ``preceding``) come from a small table
    of bucket tails and are attached per bucket as an array through a
    size-checked join, which keeps the points' partitioning. Returns part,
    order, value and the statistic.
    """
    k = preceding
    parted = rows.select(part_col, order_col, value_col).withColumn(BUCKET, bucket_of(order_col, span))
    points = (
        parted.repartition(part_col, BUCKET)
        .groupBy(part_col, BUCKET, order_col)
        .agg(F.max(value_col).alias(value_col))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    by_bucket_desc = Window.partitionBy(part_col, BUCKET).orderBy(F.col(order_col).desc())
    tails = points.withColumn("_rn", F.row_number().over(by_bucket_desc)).where(F.col("_rn") <= k)
    by_unit = Window.partitionBy(part_col).orderBy(order_col)
    context = (
        tails.withColumn(
            "_ctx",
            F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v"))).over(
                by_unit.rowsBetween(-(k - 1), 0)
            ),
        )
        .withColumn("_next", F.lead(BUCKET).over(by_unit))
        .where((F.col("_rn") == 1) & F.col("_next").isNotNull())
        .select(
            part_col,
            F.col("_next").alias(BUCKET),
            F.transform(F.array_sort("_ctx"), lambda c: c["v"]).alias("_halo"),
        )
    )
    with_halo = join_per_key(points, context, [part_col, BUCKET], "left")
    frame = Window.partitionBy(part_col, BUCKET).orderBy(order_col).rowsBetween(-k, 0)
    own = F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v"))).over(frame)
    halo = F.coalesce(F.col("_halo"), F.array().cast("array<double>"))
    need = F.least(F.lit(k + 1) - F.size("_own"), F.size(halo))
    before = F.when(need > 0, F.slice(halo, -need, need)).otherwise(F.array().cast("array<double>"))
    own_values = F.transform(F.array_sort("_own"), lambda c: c["v"])
    return (
        with_halo.withColumn("_own", own)
        .withColumn(out_col, _sample_std(F.concat(before, own_values)))
        .select(part_col, order_col, value_col, out_col)
    )


def ordinal_within(
    df: DataFrame, group_cols, order_col: str, out_col: str, span: int = DEFAULT_SPAN
) -> DataFrame:
    """Number rows 1, 2, ... within each group in ``order_col`` order.

    ``order_col`` must be unique within a group. Rows are numbered inside
    buckets of ``span`` order values, and each bucket is offset by the number
    of rows in earlier buckets of its group, which a small table of bucket
    counts supplies.
    """
    group_cols = list(group_cols)
    b = df.withColumn(BUCKET, bucket_of(order_col, span))
    within = Window.partitionBy(*group_cols, BUCKET).orderBy(order_col)
    numbered = b.withColumn("_local", F.row_number().over(within))
    counts = b.groupBy(*group_cols, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols, BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        join_per_key(numbered, offsets, group_cols + [BUCKET])
        .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop(BUCKET, "_local", "_offset")
    )
