"""Data-quality checks on telemetry: duplicates, conflicts, gaps, lateness, drift.

These read the tables as delivered (NaN kept as NaN) where a check must tell
NaN from NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions.columns import is_missing
from wearcast.functions.joins import join_per_key
from wearcast.functions.windows import BUCKET, DEFAULT_SPAN, bucket_of
from wearcast.operators.features import TrainingState, scale_features
from wearcast.operators.profile import struct_rows
from wearcast.schema import CYCLE, MEASUREMENTS, RECEIVED, TELEMETRY_COLUMNS, UNIT


def _any_missing():
    cond = F.lit(False)
    for m in MEASUREMENTS:
        cond = cond | is_missing(m)
    return cond


def _versions_per_key(raw: DataFrame) -> DataFrame:
    """Per (unit, cycle): rows, distinct row versions over all 26 columns, and
    rows with a missing measurement.

    Partitioning by (unit, cycle) once serves both group-bys. Distinct rows
    compare NULL equal to NULL and NaN equal to NaN, and NaN differs from NULL.
    """
    cols = list(TELEMETRY_COLUMNS)
    parted = raw.select(*cols).repartition(UNIT, CYCLE)
    versions = parted.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).withColumn("_miss", _any_missing())
    return versions.groupBy(UNIT, CYCLE).agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
        F.sum(F.when(F.col("_miss"), F.col("_n")).otherwise(F.lit(0))).cast("bigint").alias("_missing_rows"),
    )


def duplicate_readings(raw: DataFrame) -> DataFrame:
    """(unit, cycle) pairs with two or more rows, and their distinct versions."""
    return _versions_per_key(raw).where(F.col("n_rows") >= 2).drop("_missing_rows")


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: rows, distinct rows, units, keys, conflicting keys
    and rows with a missing (NULL or NaN) measurement. All figures come from
    one shuffle of the table by (unit, cycle)."""
    out = None
    for name, raw in tables.items():
        row = _versions_per_key(raw).agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum("n_versions"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
            F.count_distinct(UNIT).cast("bigint").alias("n_units"),
            F.count(F.lit(1)).cast("bigint").alias("n_keys"),
            F.count_if(F.col("n_versions") >= 2).cast("bigint").alias("conflicting_keys"),
            F.coalesce(F.sum("_missing_rows"), F.lit(0)).cast("bigint").alias("rows_with_missing"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def late_reading_report(service: DataFrame, span: int = DEFAULT_SPAN) -> DataFrame:
    """Per unit: readings, readings that arrived after a higher cycle, and the
    largest such lateness in seconds.

    A reading (distinct unit and cycle) arrives at its earliest received_at.
    It is late when some larger cycle of its unit arrived strictly earlier;
    the earliest arrival among larger cycles is a suffix minimum, computed
    inside buckets of cycles plus a small per-bucket table of minima, so a
    unit never has to sit in one task.
    """
    readings = (
        service.select(UNIT, CYCLE, RECEIVED)
        .withColumn(BUCKET, bucket_of(CYCLE, span))
        .repartition(UNIT, BUCKET)
        .groupBy(UNIT, BUCKET, CYCLE)
        .agg(F.min(RECEIVED).alias("_arrival"))
    )
    inside = Window.partitionBy(UNIT, BUCKET).orderBy(F.col(CYCLE).desc()).rowsBetween(Window.unboundedPreceding, -1)
    readings = readings.withColumn("_after_in", F.min("_arrival").over(inside))
    per_bucket = readings.groupBy(UNIT, BUCKET).agg(F.min("_arrival").alias("_bmin"))
    later = Window.partitionBy(UNIT).orderBy(F.col(BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(UNIT, BUCKET, F.min("_bmin").over(later).alias("_after_out"))
    joined = join_per_key(readings, per_bucket, [UNIT, BUCKET])
    after = F.least(F.col("_after_in"), F.col("_after_out"))
    late = after < F.col("_arrival")
    lateness = F.timestamp_diff("MICROSECOND", after, F.col("_arrival")) / F.lit(1e6)
    return joined.groupBy(UNIT).agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.count_if(F.coalesce(late, F.lit(False))).cast("bigint").alias("late_readings"),
        F.max(F.when(late, lateness)).alias("max_lateness_seconds"),
    )


def scaled_range_drift(service: DataFrame, state: TrainingState) -> DataFrame:
    """Per feature: service cells, and how many scale below 0 or above 1."""
    scaled = scale_features(service, state)
    aggs = []
    for i, f in enumerate(state.features):
        aggs += [
            F.count(f).alias(f"n{i}"),
            F.count_if(F.col(f) < 0).alias(f"b{i}"),
            F.count_if(F.col(f) > 1).alias(f"a{i}"),
        ]
    return struct_rows(
        scaled.agg(*aggs),
        [
            F.struct(
                F.lit(f).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("n_values"),
                F.col(f"b{i}").cast("bigint").alias("below"),
                F.col(f"a{i}").cast("bigint").alias("above"),
                F.try_divide((F.col(f"b{i}") + F.col(f"a{i}")).cast("double"), F.col(f"n{i}")).alias("share_outside"),
            )
            for i, f in enumerate(state.features)
        ],
    )
