"""The job that gathers training data from everything whose failure is known."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.columns import cap_at
from wearcast.functions.joins import join_per_key
from wearcast.plans.context import state_root
from wearcast.plans.text import keyed_truth
from wearcast.schema import CYCLE, DEFAULT_CAP, LABEL, MEASUREMENTS, UNIT
from wearcast.sources import tables
from wearcast.sources import text as parse
from wearcast.sources.sinks import write_table


def _labelled(readings: DataFrame, keys: list[str], left: DataFrame | None = None) -> DataFrame:
    """``readings`` with the capped cycles to failure. Engines fail at their last cycle here or, with
    ``left``, as many cycles later as that table says; engines that it lacks are left out."""
    failures = readings.groupBy(*keys).agg(F.max(CYCLE).alias("_failure"))
    if left is not None:
        failures = failures.join(left.where(F.col(LABEL).isNotNull()), keys).select(*keys, (F.col("_failure") + F.col(LABEL)).alias("_failure"))
    return join_per_key(readings, failures, keys).withColumn(LABEL, cap_at(F.col("_failure") - F.col(CYCLE), DEFAULT_CAP))


def build_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct reading of each engine whose failure is known, with its remaining life.

    Engines come from run-to-failure telemetry (``runs``), from service telemetry once their
    remaining life is known (``service``), and from delivered ``train`` and ``test`` files; numbers
    are engine serials only within one source and delivery. Writes the table to ``history``.
    """
    raw = tables.raw_lines(spark, data_dir)
    lines, by_delivery = parse.split_telemetry(raw)[0], ["delivery", UNIT]
    parts = {
        "runs": _labelled(tables.engine_runs(spark, data_dir), [UNIT]),
        "service": _labelled(tables.service_cycles(spark, data_dir), [UNIT], tables.rul_truth(spark, data_dir)),
        "train": _labelled(lines.where("file_kind = 'train'"), by_delivery),
        "test": _labelled(lines.where("file_kind = 'test'"), by_delivery, keyed_truth(raw)),
    }
    none = F.lit(None).cast("string").alias("delivery")
    columns = [
        rows.select(F.lit(source).alias("source"), "delivery" if "delivery" in rows.columns else none, UNIT, CYCLE, *MEASUREMENTS, LABEL)
        for source, rows in parts.items()
    ]
    return write_table(reduce(DataFrame.unionByName, columns).distinct(), f"{state_root(spark, data_dir)}/history")
