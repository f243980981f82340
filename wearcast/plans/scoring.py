"""Jobs that fit, score and compare regressors of remaining life.

Models are fitted on the scaled training features with the label capped at
120 and scored on each service engine's last observation; truth is the
uncapped remaining life, joined by unit number.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from wearcast.operators import evaluate, features
from wearcast.operators.features import TrainingState
from wearcast.operators.forest import ForestModel
from wearcast.operators.models import PREDICTION, LinearRul, RulModel, load_linear, load_tree_model
from wearcast.operators.stages import DeadSensorDropperModel, RangeScalerModel
from wearcast.operators.svr import KernelSVRModel, KernelSvrRul
from wearcast.plans.context import (
    CANDIDATES,
    fit_candidates,
    fitted,
    fitted_root,
    remember,
    state_root,
    training_features,
    training_state,
)
from wearcast.schema import CYCLE, LABEL, UNIT
from wearcast.sources import tables
from wearcast.sources import text as parse
from wearcast.sources.sinks import write_deliveries, write_table

# Engines traced one by one by default in the per-engine twin reports.
TRACED_UNITS = (300000024, 300000031)


def filter_unit(spark: SparkSession, data_dir: str, units=TRACED_UNITS) -> DataFrame:
    """Every service reading of the chosen units, unchanged."""
    return tables.service_cycles(spark, data_dir).where(F.col(UNIT).isin(*units))


def last_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service engine's latest known value of every measurement."""
    return features.last_observation(tables.service_cycles(spark, data_dir))


def lookup_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """True remaining life of each service engine, by key."""
    return evaluate.lookup_truth(tables.service_cycles(spark, data_dir), tables.rul_truth(spark, data_dir))


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of capped remaining life on scaled features."""
    return fitted(spark, data_dir, "linear").terms(spark)


def _predict_units(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    state = training_state(spark, data_dir)
    model = fitted(spark, data_dir, name)
    return evaluate.score_last_observation(tables.service_cycles(spark, data_dir), state, model)


def _complete_predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _predict_units(spark, data_dir, name).where(F.col(PREDICTION).isNotNull()).select(UNIT, PREDICTION)


def fit_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel SVR (C 10, epsilon 0.1) predictions per service unit."""
    return _complete_predictions(spark, data_dir, "svr")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (100 trees, depth 12) predictions per service unit."""
    return _complete_predictions(spark, data_dir, "random_forest")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (100 rounds, depth 6, rate 0.1) predictions per service unit."""
    return _complete_predictions(spark, data_dir, "boosted_trees")


def predict_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares prediction from each service engine's last observation."""
    return _predict_units(spark, data_dir, "linear")


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and predicted remaining life with the error, per scored unit."""
    return evaluate.actual_vs_predicted(_predict_units(spark, data_dir, "linear"), tables.rul_truth(spark, data_dir))


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error of the least-squares model on service units."""
    return evaluate.regression_metrics(actual_vs_predicted(spark, data_dir)).select("n_units", "rmse")


def r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of determination (1 - SSE/SST) of the least-squares model on
    service units; 1 for a perfect fit and 0 otherwise when truth is constant."""
    return evaluate.regression_metrics(actual_vs_predicted(spark, data_dir)).select("n_units", "r2")


def error_by_life_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the least-squares model per band of true remaining life
    (0-30, 31-60, 61-120, over 120): where the capped label costs accuracy."""
    return evaluate.error_by_life_band(actual_vs_predicted(spark, data_dir))


def mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of the least-squares model on service units."""
    return evaluate.regression_metrics(actual_vs_predicted(spark, data_dir)).select("n_units", "mae")


def _leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    state = training_state(spark, data_dir)
    models = fit_candidates(spark, data_dir, CANDIDATES)
    candidates = [(name, models[name]) for name in CANDIDATES]
    return evaluate.leaderboard(
        candidates, tables.service_cycles(spark, data_dir), tables.rul_truth(spark, data_dir), state
    )


def _write_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(_leaderboard(spark, data_dir), f"{state_root(spark, data_dir)}/leaderboard")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four candidates, score each on service units and write the table."""
    return _write_leaderboard(spark, data_dir).select("model", "position", "n_units", "rmse", "r2")


def best_model_name(board: DataFrame) -> tuple[str, int, float]:
    row = board.where(F.col("is_best")).select("model", "position", "rmse").first()
    return row["model"], row["position"], row["rmse"]


def scoring_pipeline(state, model) -> PipelineModel:
    """One fitted pipeline that scores raw telemetry: drop the training
    constants, scale with the training ranges, predict ``predicted_rul``."""
    dropper = DeadSensorDropperModel()._set(inputCols=list(state.measurements), droppedCols=list(state.constants))
    scaler = RangeScalerModel()._set(
        inputCols=list(state.features),
        lows=[float(state.ranges[f][0]) for f in state.features],
        highs=[float(state.ranges[f][1]) for f in state.features],
    )
    if isinstance(model, LinearRul):
        terms = " + ".join(f"({coef!r}) * `{f}`" for f, coef in model.coefficients.items())
        head = [SQLTransformer(statement=f"SELECT *, {model.intercept!r} + {terms} AS {PREDICTION} FROM __THIS__")]
    elif isinstance(model, KernelSvrRul):
        svr_stage = KernelSVRModel()._set(
            inputCols=list(model.features),
            predictionCol=PREDICTION,
            omega=model.omega.ravel().tolist(),
            phase=model.phase.tolist(),
            theta=model.theta.tolist(),
            gamma=model.gamma,
        )
        head = [svr_stage]
    else:
        head = [ForestModel()._set(inputCols=list(model.features), predictionCol=PREDICTION, forest=model.forest.to_text())]
    return PipelineModel(stages=[dropper, scaler, *head])


# The choice of a model depends on these tables.
CHOICE_TABLES = ("engine_runs", "service_cycles", "rul_truth")


def save_best(spark: SparkSession, data_dir: str, board: DataFrame) -> str:
    """Save the chosen fitted model with its training state, and as one scoring pipeline,
    under the version of the tables that decided; return its name."""
    name, position, score = best_model_name(board)
    root = fitted_root(spark, data_dir, *CHOICE_TABLES)
    state, model = training_state(spark, data_dir), fitted(spark, data_dir, name)
    state.save(spark, root)
    model.save(f"{root}/model/{name}", spark)
    scoring_pipeline(state, model).write().overwrite().save(f"{root}/model/pipeline")
    # Written last: a model counts as saved once this names it.
    meta = json.dumps({"model": name, "position": position, "rmse": score})
    spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("overwrite").text(f"{root}/model/chosen")
    return name


def saved_best(spark: SparkSession, data_dir: str) -> tuple[TrainingState, RulModel] | None:
    """The saved model and training state of the present tables, or None without one."""
    root = fitted_root(spark, data_dir, *CHOICE_TABLES)
    try:
        saved = spark.read.text(f"{root}/model/chosen").first()
    except AnalysisException:
        return None
    if saved is None:
        return None
    name, state = json.loads(saved[0])["model"], TrainingState.load(spark, root)
    path = f"{root}/model/{name}"
    if name == LinearRul.name:
        return state, load_linear(spark, path)
    if name == KernelSvrRul.name:
        return state, KernelSvrRul.load(spark, path)
    return state, load_tree_model(name, state.features, path)


def chosen_scorer(spark: SparkSession, data_dir: str) -> tuple[TrainingState, RulModel]:
    """Training state and model of the candidate that the leaderboard picks (lowest rmse, ties
    to the earlier). A saved one is loaded; candidates are only fitted if none matches the tables."""

    def load_or_fit():
        found = saved_best(spark, data_dir)
        if found is None:
            save_best(spark, data_dir, _write_leaderboard(spark, data_dir))
            found = saved_best(spark, data_dir)
        return found

    return remember(spark, data_dir, "chosen", load_or_fit, CHOICE_TABLES)


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate with the lowest holdout rmse; the fitted model is saved."""
    board = _write_leaderboard(spark, data_dir)
    save_best(spark, data_dir, board)
    return board.where(F.col("is_best")).select("model", "position", "rmse")


def end_to_end_rul_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole workflow: profile, drop dead sensors, label, cap, correlate,
    scale, fit four regressors, score service units and choose the best."""
    from wearcast.operators import explore, profile

    root = state_root(spark, data_dir)
    runs = tables.engine_runs(spark, data_dir)
    service = tables.service_cycles(spark, data_dir)
    write_table(profile.table_shape({"engine_runs": runs, "service_cycles": service}), f"{root}/profile/shape")
    write_table(
        profile.missing_values("engine_runs", runs).unionByName(profile.missing_values("service_cycles", service)),
        f"{root}/profile/missing",
    )
    labelled = training_features(spark, data_dir)
    write_table(
        explore.target_correlation_ranking(labelled.drop(UNIT, CYCLE), LABEL), f"{root}/profile/target_correlation"
    )
    board = _write_leaderboard(spark, data_dir)
    save_best(spark, data_dir, board)
    return board.select("model", "position", "n_units", "rmse", "r2", "is_best")


def fleet_rul_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every service unit's last observation with the chosen model and
    write predicted remaining life and failure cycle."""
    state, model = chosen_scorer(spark, data_dir)
    scored = evaluate.score_last_observation(tables.service_cycles(spark, data_dir), state, model)
    return write_table(_with_failure_cycle(scored), f"{state_root(spark, data_dir)}/forecast")


def _with_failure_cycle(scored: DataFrame) -> DataFrame:
    return scored.withColumn("predicted_failure_cycle", F.col("last_cycle") + F.col(PREDICTION))


def score_text_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted remaining life of every engine in the delivered test files.

    The chosen model and its training state are loaded, never fitted on a delivery. Engines of
    different deliveries are different ones, whatever their numbers. Scoring a delivery again
    replaces its rows in the written forecast.
    """
    state, model = chosen_scorer(spark, data_dir)
    raw = tables.raw_lines(spark, data_dir)
    accepted, _ = parse.split_telemetry(raw)
    keys = ("delivery", UNIT)
    scored = evaluate.score_last_observation(accepted.where(F.col("file_kind") == "test"), state, model, keys)
    path = f"{state_root(spark, data_dir)}/text/forecast"
    written = write_deliveries(_with_failure_cycle(scored), parse.deliveries(raw), path)
    return written.select(*keys, "last_cycle", PREDICTION, "predicted_failure_cycle")
