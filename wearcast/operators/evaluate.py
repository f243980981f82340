"""Scoring service engines and comparing models.

Truth is keyed by unit number and joined by key; it is never matched by row
position. Predictions are compared with uncapped truth, as the models are
meant to be judged on the real remaining life.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions.joins import join_per_key
from wearcast.operators.features import TrainingState, last_observation, scale_features
from wearcast.operators.models import PREDICTION, RulModel
from wearcast.schema import LABEL, UNIT


def score_last_observation(service: DataFrame, state: TrainingState, model: RulModel, keys=(UNIT,)) -> DataFrame:
    """Per service unit, which ``keys`` tell apart: last cycle and the model's prediction
    from its last observation (NULL when a feature never had a value)."""
    last = last_observation(service, state.measurements, keys)
    scaled = scale_features(last, state)
    return model.predict(scaled).select(*keys, "last_cycle", PREDICTION)


def lookup_truth(units: DataFrame, truth: DataFrame) -> DataFrame:
    """Each distinct unit with its true remaining life by key, NULL when absent."""
    distinct_units = units.select(UNIT).distinct()
    return join_per_key(distinct_units, truth.select(UNIT, LABEL), [UNIT], "left")


def actual_vs_predicted(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Scored units (truth and a prediction): actual, predicted and error."""
    scored = join_per_key(predictions.where(F.col(PREDICTION).isNotNull()), truth.select(UNIT, LABEL), [UNIT])
    return scored.select(
        UNIT,
        F.col(LABEL).alias("actual_rul"),
        F.col(PREDICTION).alias("predicted_rul"),
        (F.col(PREDICTION) - F.col(LABEL)).alias("error"),
    )


def regression_metrics(pairs: DataFrame, actual: str = "actual_rul", predicted: str = "predicted_rul") -> DataFrame:
    """n_units, rmse, mae and r2 over (actual, predicted) pairs in one pass.

    R-squared is ``1 - SSE/SST``; with constant truth it is 1 for a perfect
    fit and 0 otherwise. Metrics are NULL when there are no pairs.
    """
    y = F.col(actual).cast("double")
    err = F.col(predicted) - y
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n_units"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(y).alias("_var"),
    )
    r2 = (
        F.when(F.col("n_units") == 0, F.lit(None).cast("double"))
        .when(F.col("_var") == 0, F.when(F.col("_mse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.try_divide(F.col("_mse"), F.col("_var")))
    )
    return agg.select("n_units", F.sqrt("_mse").alias("rmse"), "mae", r2.alias("r2"))


def leaderboard(
    candidates: list[tuple[str, RulModel]], service: DataFrame, truth: DataFrame, state: TrainingState
) -> DataFrame:
    """One row per candidate with its position (from 1), n_units, rmse, r2 and
    is_best: the smallest rmse, ties to the earlier candidate."""
    last = scale_features(last_observation(service, state.measurements), state)
    last = last.persist()
    rows = None
    for position, (name, model) in enumerate(candidates, start=1):
        preds = model.predict(last).select(UNIT, PREDICTION)
        metrics = regression_metrics(actual_vs_predicted(preds, truth)).select(
            F.lit(name).alias("model"), F.lit(position).cast("int").alias("position"), "n_units", "rmse", "r2"
        )
        rows = metrics if rows is None else rows.unionByName(metrics)
    return mark_best(rows)


def mark_best(board: DataFrame) -> DataFrame:
    """``is_best`` on the candidate with the smallest rmse, ties to the earlier position."""
    w = Window.orderBy(F.col("rmse").asc_nulls_last(), F.col("position"))
    return board.withColumn("is_best", F.row_number().over(w) == 1)


# Bands of true remaining life for error reports: upper bounds, inclusive.
LIFE_BANDS = (30, 60, 120)


def error_by_life_band(pairs: DataFrame, bounds=LIFE_BANDS) -> DataFrame:
    """n_units, rmse and mae of (actual, predicted) pairs per band of true life.

    Bands are ``[0, b1]``, ``(b1, b2]``, ... and a last open band above the
    largest bound; every band is reported, empty ones with 0 units.
    """
    bounds = list(bounds)
    y = F.col("actual_rul")
    band = F.lit(len(bounds)).cast("int")
    for i, b in reversed(list(enumerate(bounds))):
        band = F.when(y <= F.lit(b), F.lit(i)).otherwise(band)
    err = F.col("predicted_rul") - y.cast("double")
    stats = pairs.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_units"), F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae")
    )
    lows = [None] + bounds
    highs = bounds + [None]
    labels = [
        (i, f"{'0' if lo is None else lo + 1}-{hi}" if hi is not None else f"over {lo}")
        for i, (lo, hi) in enumerate(zip(lows, highs))
    ]
    names = pairs.sparkSession.createDataFrame(labels, "band int, life_band string")
    return (
        names.join(F.broadcast(stats), "band", "left")
        .select(
            "band",
            "life_band",
            F.coalesce("n_units", F.lit(0)).cast("bigint").alias("n_units"),
            "rmse",
            "mae",
        )
        .orderBy("band")
    )
