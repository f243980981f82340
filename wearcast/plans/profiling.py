"""Profiling and data-quality jobs over the telemetry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearcast.operators import profile, quality
from wearcast.plans.context import labelled_runs, state_root
from wearcast.sources import tables
from wearcast.sources.sinks import write_table


def _telemetry(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"engine_runs": tables.engine_runs(spark, data_dir), "service_cycles": tables.service_cycles(spark, data_dir)}


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of both telemetry tables."""
    return profile.table_shape(_telemetry(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column of both telemetry tables, with table totals."""
    out = None
    for name, df in _telemetry(spark, data_dir).items():
        part = profile.missing_values(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and filled cells of each training column."""
    return profile.column_info(tables.engine_runs(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each training column and of the capped label."""
    labelled = labelled_runs(spark, data_dir)
    return profile.describe_columns(labelled, labelled.columns)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-missing values per training column."""
    return profile.distinct_counts(tables.engine_runs(spark, data_dir))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead sensors: training columns with at most one distinct value."""
    return profile.constant_columns(tables.engine_runs(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every training column, rank error under 1e-4 n."""
    return profile.approx_quartiles(tables.engine_runs(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog distinct counts of every training column."""
    return profile.approx_distinct_counts(tables.engine_runs(spark, data_dir))


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training column: position, type, filled, missing and distinct cells and
    whether it is constant; also writes both tables' shapes and missing totals.

    One aggregate per table supplies the row count and every column's missing
    cells for all three outputs."""
    root = state_root(spark, data_dir)
    counts = {name: profile.column_counts(df).persist() for name, df in _telemetry(spark, data_dir).items()}
    frames = _telemetry(spark, data_dir)
    shape = None
    missing = None
    for name, df in frames.items():
        s = profile.shape_from_counts(name, counts[name], len(df.columns))
        m = profile.missing_from_counts(name, counts[name], df.columns)
        shape = s if shape is None else shape.unionByName(s)
        missing = m if missing is None else missing.unionByName(m)
    write_table(shape, f"{root}/profile/shape")
    write_table(missing, f"{root}/profile/missing")
    return profile.profile_report(frames["engine_runs"], counts["engine_runs"])


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows, units, keys, conflicts and incomplete rows per table."""
    raw = {
        "engine_runs": tables.read_table(spark, data_dir, "engine_runs"),
        "service_cycles": tables.read_table(spark, data_dir, "service_cycles"),
    }
    return quality.data_quality_report(raw)


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training (unit, cycle) pairs with several rows and their distinct versions."""
    return quality.duplicate_readings(tables.read_table(spark, data_dir, "engine_runs"))


def late_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service unit, readings that arrived after a higher cycle and the worst delay."""
    return quality.late_reading_report(tables.service_cycles(spark, data_dir))
