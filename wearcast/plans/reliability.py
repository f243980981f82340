"""Jobs that say how sure a forecast is: failure risk by age, and intervals around predictions."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.columns import cap_at
from wearcast.functions.joins import join_per_key
from wearcast.functions.order import weighted_quantiles
from wearcast.operators.held_out import fold_sums
from wearcast.operators.labels import rul_label, unit_lifespans
from wearcast.operators.models import PREDICTION
from wearcast.operators.survival import failure_risk, later_ages, survival_by_age
from wearcast.plans.context import remember, repaired, state_root
from wearcast.plans.fleet import latest_predictions, live_measurements
from wearcast.schema import DEFAULT_CAP, DEFAULT_WARNING, LABEL, UNIT
from wearcast.sources import tables
from wearcast.sources.sinks import write_table

HORIZONS = (30, 120)
FOLDS = 3
# Shares of the errors' weight below the two ends of an interval that holds nine in ten.
TAILS = (0.05, 0.95)


def age_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service engine's chance of failing within 30 and 120 cycles, judged by its age alone.

    Writes the fleet's survival curve (age, engines at risk, failures and the share that outlives
    the age) to ``survival``.
    """
    failed = unit_lifespans(tables.engine_runs(spark, data_dir)).select(F.col("max_cycle").alias("age"))
    running = unit_lifespans(tables.service_cycles(spark, data_dir)).select(UNIT, F.col("max_cycle").alias("age"))
    every_age = survival_by_age(failed, running, later_ages(running, HORIZONS))
    every_age = write_table(every_age, f"{state_root(spark, data_dir)}/survival/every_age")
    write_table(every_age.where("failures > 0"), f"{state_root(spark, data_dir)}/survival/curve")
    return failure_risk(every_age, running, HORIZONS).select(UNIT, "age", *[f"fails_within_{h}" for h in HORIZONS])


def held_out_error_tails(spark: SparkSession, data_dir: str) -> dict[tuple[str, float], float]:
    """Tails of the least-squares errors on training engines that the model was not fitted on,
    for predictions ``near`` failure (at most 30 cycles) and ``far`` from it. Engines weigh equally."""

    def find():
        features, fold = live_measurements(spark, data_dir), F.pmod(F.col(UNIT), F.lit(FOLDS))
        labelled = rul_label(repaired(spark, data_dir, "engine_runs"), cap=DEFAULT_CAP)
        sums = fold_sums(labelled, features, LABEL, fold, FOLDS) if features else None
        if sums is None:
            return {}
        predicted = F.coalesce(*[F.when(fold == k, sums.model_without(k).column()) for k in range(FOLDS)])
        errors = labelled.select(UNIT, LABEL, predicted.alias(PREDICTION)).where(F.col(PREDICTION).isNotNull())
        weights = errors.groupBy(UNIT).agg((1 / F.count("*")).alias("weight"))
        near, error = F.col(PREDICTION) <= DEFAULT_WARNING, F.col(LABEL) - F.col(PREDICTION)
        sides = join_per_key(errors, weights, [UNIT]).select(F.when(near, error).alias("near"), F.when(~near, error).alias("far"), "weight")
        sides = sides.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return weighted_quantiles(sides, {"near": TAILS, "far": TAILS}, "weight")
        finally:
            sides.unpersist()

    return remember(spark, data_dir, "error tails", find)


def calibrated_rul_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """An interval for each service engine that holds its remaining life nine times in ten, and
    whether the true life, capped like the model's label, lies in it.

    The ends add errors made on unseen training engines to the prediction. An engine without a
    prediction has no interval.
    """
    tails = held_out_error_tails(spark, data_dir)
    end = lambda share: F.col(PREDICTION) + F.when(
        F.col(PREDICTION) <= DEFAULT_WARNING, F.lit(tails.get(("near", share))).cast("double")
    ).otherwise(F.lit(tails.get(("far", share))).cast("double"))
    intervals = latest_predictions(spark, data_dir).select(UNIT, PREDICTION, end(TAILS[0]).alias("lower"), end(TAILS[1]).alias("upper"))
    life = cap_at(LABEL, DEFAULT_CAP)
    known = join_per_key(intervals, tables.rul_truth(spark, data_dir), [UNIT], "left")
    return known.select(UNIT, PREDICTION, "lower", "upper", life.between(F.col("lower"), F.col("upper")).alias("covered"))
