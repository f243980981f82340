"""Readers for the Parquet telemetry tables.

Measurements arrive with occasional NaN cells. They are turned into NULL on
read, so that "missing" has one meaning everywhere: Spark orders NaN above
every number and counts it as a distinct value, which would break minimum,
maximum, distinct counts and last-observation logic.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wearcast.functions.columns import nan_to_null
from wearcast.schema import MEASUREMENTS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder as it is."""
    return spark.read.parquet(table_path(data_dir, name))


def clean_measurements(df: DataFrame, columns=MEASUREMENTS) -> DataFrame:
    """Replace NaN by NULL in the measurement columns present in ``df``."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: nan_to_null(c) for c in present})


def engine_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-to-failure telemetry of training engines, NaN read as NULL."""
    return clean_measurements(read_table(spark, data_dir, "engine_runs"))


def service_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry of engines in service with arrival times, NaN read as NULL."""
    return clean_measurements(read_table(spark, data_dir, "service_cycles"))


def rul_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """True remaining life of service engines, one row per unit."""
    return read_table(spark, data_dir, "rul_truth")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered text files, one row per physical line."""
    return read_table(spark, data_dir, "raw_lines")
