"""Streaming jobs on the service feed of a data folder.

Each job streams the folder's ``service_cycles`` Parquet files with the
declared schema until all available data is processed, keeps its checkpoint
and output under the shared folder, and returns the final table. Run again,
a job resumes from its checkpoint and only processes files that are new.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wearcast.plans.context import fitted, fitted_root, state_root, training_state
from wearcast.streaming import jobs
from wearcast.streaming.feed import table_feed


def _out(spark: SparkSession, data_dir: str) -> str:
    return os.path.join(state_root(spark, data_dir), "streams")


def _scored_out(spark: SparkSession, data_dir: str) -> str:
    # The stream stores predictions, so a model fitted on other runs starts a new one.
    return os.path.join(fitted_root(spark, data_dir, "engine_runs"), "streams")


def service_feed_dedup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table holding each engine reading once."""
    return jobs.dedup_ingest(table_feed(spark, data_dir), _out(spark, data_dir))


def streaming_last_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engine, the reading of its highest cycle seen on the feed."""
    return jobs.last_reading(table_feed(spark, data_dir), _out(spark, data_dir))


def streaming_rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling spread of least-squares predictions per point, from the feed."""
    state = training_state(spark, data_dir)
    model = fitted(spark, data_dir, "linear")
    return jobs.rolling_points(table_feed(spark, data_dir), state, model, _scored_out(spark, data_dir))


def live_rul_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each engine's latest predicted remaining life, spread and warning, live."""
    state = training_state(spark, data_dir)
    model = fitted(spark, data_dir, "linear")
    return jobs.live_monitor(table_feed(spark, data_dir), state, model, _scored_out(spark, data_dir))
