"""Jobs that clean telemetry before models are fitted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators import repair
from wearcast.plans.context import medians, state_root
from wearcast.schema import CYCLE, MEASUREMENTS, UNIT
from wearcast.sources import tables
from wearcast.sources.sinks import write_table


def repair_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct reading of both telemetry tables without its glitches.

    Writes each clean table under ``clean/`` and the blanked values, with the table, unit, cycle
    and sensor they come from, to ``clean/glitches``.
    """
    root, normal = f"{state_root(spark, data_dir)}/clean", medians(spark, data_dir)
    clean, removed = [], []
    for name, read in (("engine_runs", tables.engine_runs), ("service_cycles", tables.service_cycles)):
        rows, source = read(spark, data_dir).withColumn("n_glitches", repair.count_glitches(normal)), F.lit(name).alias("source")
        bad = repair.glitches(repair.distinct_readings(rows.where("n_glitches > 0")), normal)
        removed.append(bad.select(source, UNIT, CYCLE, "sensor", "value"))
        readings = repair.distinct_readings(rows).withColumn("n_glitches", repair.count_glitches(normal))
        table = write_table(repair.blank_glitches(readings, normal), f"{root}/{name}")
        clean.append(table.select(source, UNIT, CYCLE, *MEASUREMENTS, "n_glitches"))
    write_table(reduce(DataFrame.unionByName, removed), f"{root}/glitches")
    return reduce(DataFrame.unionByName, clean)
