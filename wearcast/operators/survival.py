"""Survival of a fleet by age, from engines that failed and engines still running.

A running engine counts as at risk at every age it has reached and never as failed, so
engines in service add what they have proved so far (the product-limit estimate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions.joins import join_per_key

# Ages are summed within blocks first and over blocks then, so no task orders all ages.
BLOCK = 1_000


def survival_by_age(failed: DataFrame, running: DataFrame, ages: DataFrame | None = None) -> DataFrame:
    """``age, at_risk, failures, surviving`` at every age at which engines failed or were last seen.

    ``failed`` and ``running`` have one row per engine with its ``age``. ``surviving`` is the share
    of engines that outlive the age. ``ages`` may name further ages to report. Engines
    without an age are left out.
    """
    count = lambda engines, gone: engines.select("age", F.lit(1).alias("n"), F.lit(gone).alias("gone"))
    events = count(failed, 1).union(count(running, 0))
    if ages is not None:
        events = events.union(ages.select("age", F.lit(0), F.lit(0)))
    placed = events.where("age is not null").groupBy("age").agg(F.sum("n").alias("n"), F.sum("gone").alias("failures"))
    placed = placed.withColumn("_block", F.floor(F.col("age") / BLOCK))

    blocks, within = Window.orderBy("_block"), Window.partitionBy("_block").orderBy("age")
    later = placed.groupBy("_block").agg(F.sum("n").alias("_n"))
    later = later.select("_block", F.coalesce(F.sum("_n").over(blocks.rowsBetween(1, Window.unboundedFollowing)), F.lit(0)).alias("_later"))
    at_risk = F.col("_later") + F.sum("n").over(within.rowsBetween(0, Window.unboundedFollowing))
    risky = join_per_key(placed, later, ["_block"]).withColumn("at_risk", at_risk)

    share = F.when(F.col("failures") > 0, 1 - F.col("failures") / F.col("at_risk")).otherwise(F.lit(1.0))
    so_far = risky.withColumn("_share", F.product(share).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    ends = so_far.groupBy("_block").agg(F.max_by("_share", "age").alias("_end"))
    before = F.coalesce(F.product("_end").over(blocks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    whole = join_per_key(so_far, ends.select("_block", before.alias("_before")), ["_block"])
    return whole.select("age", "at_risk", "failures", (F.col("_before") * F.col("_share")).alias("surviving"))


def later_ages(running: DataFrame, horizons) -> DataFrame:
    """The distinct ages that running engines reach after each of ``horizons`` cycles."""
    return running.select("age").distinct().select(F.explode(F.array(*[F.col("age") + h for h in horizons])).alias("age")).distinct()


def failure_risk(curve: DataFrame, running: DataFrame, horizons) -> DataFrame:
    """``running`` with ``fails_within_H`` for each horizon: the chance that an engine of its age fails
    within that many cycles. ``curve`` must cover the ages of :func:`later_ages`."""
    ages = running.select("age").distinct().join(curve.select("age", F.col("surviving").alias("_now")), "age")
    for h in horizons:
        ahead = curve.select((F.col("age") - h).alias("age"), F.col("surviving").alias("_then"))
        ages = ages.join(ahead, "age").withColumn(f"fails_within_{h}", 1 - F.col("_then") / F.col("_now")).drop("_then")
    return join_per_key(running, ages.drop("_now"), ["age"], "left")
