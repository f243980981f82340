"""Streaming jobs over the service feed.

- :func:`dedup_ingest` keeps each engine reading once, with its earliest arrival.
- :func:`last_reading` keeps, per engine, the reading of its highest cycle.
- :func:`rolling_points` and :func:`live_monitor` keep each reading's predicted
  remaining life and derive rolling spreads from the stored points.

State is a streaming aggregate per (unit, cycle) or per unit in Spark's state
store. It never expires, so a reading that is re-sent or arrives late counts the
same after ten minutes and after ten weeks, however the feed is cut into batches,
and a hot engine's readings are spread over all tasks.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.operators.features import TrainingState, scaled
from wearcast.operators.models import PREDICTION, LinearRul
from wearcast.operators.monitor import rolling_spread
from wearcast.schema import CYCLE, DEFAULT_ROLLING_POINTS, DEFAULT_WARNING, RECEIVED, SERVICE_SCHEMA, UNIT
from wearcast.streaming.feed import ChangelogSink, run_available

SERVICE_COLUMNS = [f.name for f in SERVICE_SCHEMA.fields]
DEDUP_COLUMNS = [UNIT, CYCLE, RECEIVED] + [c for c in SERVICE_COLUMNS if c not in (UNIT, CYCLE, RECEIVED)]


def _paths(out_root: str, name: str) -> tuple[str, str]:
    return os.path.join(out_root, name, "table"), os.path.join(out_root, name, "checkpoint")


def _first_arrivals(feed: DataFrame, value_cols, out_root: str, name: str) -> DataFrame:
    """The given columns of each (unit, cycle) as of its earliest arrival, kept by a
    streaming aggregation in update mode and written to a keyed changelog."""
    table, checkpoint = _paths(out_root, name)
    first = feed.groupBy(UNIT, CYCLE).agg(F.min_by(F.struct(*value_cols), RECEIVED).alias("_r"))
    flat = first.select(UNIT, CYCLE, *[F.col(f"_r.{c}").alias(c) for c in value_cols])
    sink = ChangelogSink(table, [UNIT, CYCLE])
    run_available(
        flat.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink.write)
    )
    return sink.latest(feed.sparkSession, [UNIT, CYCLE, *value_cols])


def dedup_ingest(feed: DataFrame, out_root: str) -> DataFrame:
    """Each (unit, cycle) reading once, with its earliest arrival."""
    return _first_arrivals(feed, DEDUP_COLUMNS[2:], out_root, "readings")


def last_reading(feed: DataFrame, out_root: str) -> DataFrame:
    """Per unit, the reading of its highest cycle (earliest arrival of it), kept
    by a streaming aggregation in update mode and written to a keyed changelog."""
    spark = feed.sparkSession
    table, checkpoint = _paths(out_root, "last_reading")
    epoch = F.lit(datetime.datetime(1970, 1, 1)).cast("timestamp_ntz")
    order = F.struct(F.col(CYCLE), (-F.timestamp_diff("MICROSECOND", epoch, F.col(RECEIVED))).alias("_early"))
    value_cols = [c for c in SERVICE_COLUMNS if c != UNIT]
    agg = feed.groupBy(UNIT).agg(F.max_by(F.struct(*value_cols), order).alias("_r"))
    flat = agg.select(UNIT, *[F.col(f"_r.{c}").alias(c) for c in value_cols])
    sink = ChangelogSink(table, [UNIT])
    run_available(
        flat.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink.write)
    )
    return sink.latest(spark, SERVICE_COLUMNS)


def scored_feed(feed: DataFrame, state: TrainingState, model: LinearRul) -> DataFrame:
    """(unit, cycle, arrival, prediction) with scaling and the linear model as
    native column expressions."""
    feats = feed.select(UNIT, CYCLE, RECEIVED, *[scaled(f, *state.ranges[f]) for f in state.features])
    return feats.select(UNIT, CYCLE, RECEIVED, model.column().alias(PREDICTION))


def rolling_points(
    feed: DataFrame, state: TrainingState, model: LinearRul, out_root: str, window: int = DEFAULT_ROLLING_POINTS
) -> DataFrame:
    """Prediction and rolling spread of every point that the feed has brought."""
    points = _first_arrivals(scored_feed(feed, state, model), [PREDICTION], out_root, "points")
    return rolling_spread(points, window).select(UNIT, CYCLE, PREDICTION, "rolling_std")


def live_monitor(
    feed: DataFrame,
    state: TrainingState,
    model: LinearRul,
    out_root: str,
    window: int = DEFAULT_ROLLING_POINTS,
    threshold: float = DEFAULT_WARNING,
) -> DataFrame:
    """Each unit's latest predicted remaining life, rolling spread and warning."""
    points = rolling_points(feed, state, model, os.path.join(out_root, "live"), window)
    latest = points.where(F.col(PREDICTION).isNotNull()).groupBy(UNIT).agg(
        F.max(CYCLE).alias("last_cycle"),
        F.max_by(PREDICTION, CYCLE).alias(PREDICTION),
        F.max_by("rolling_std", CYCLE).alias("rolling_std"),
    )
    return latest.withColumn("warning", F.col(PREDICTION) <= F.lit(threshold))
