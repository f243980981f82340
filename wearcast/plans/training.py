"""Jobs on the training telemetry: lifespans, labels, exploration and features."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators import explore, features, labels, quality
from wearcast.operators.features import scale_features
from wearcast.operators.stages import DeadSensorDropper, RangeScaler, RulLabeler
from wearcast.plans.context import fitted_root, labelled_runs, state_root, training_state
from wearcast.schema import CYCLE, DEFAULT_CAP, LABEL, MEASUREMENTS, RECEIVED, SENSORS, UNIT
from wearcast.sources.sinks import write_table
from wearcast.sources import tables


def unit_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training engine's lifespan: its largest cycle."""
    return labels.unit_lifespans(tables.engine_runs(spark, data_dir))


def lifespan_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit count with mean, shortest and longest lifespan."""
    return labels.lifespan_stats(labels.unit_lifespans(tables.engine_runs(spark, data_dir)))


def lifespan_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training engines per 10-cycle lifespan bin, empty bins included."""
    return explore.lifespan_histogram(labels.unit_lifespans(tables.engine_runs(spark, data_dir)))


def lifespan_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of lifespans on 200 grid points."""
    return explore.lifespan_density(labels.unit_lifespans(tables.engine_runs(spark, data_dir)))


def longest_lived_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten longest-lived training engines."""
    return labels.longest_lived(labels.unit_lifespans(tables.engine_runs(spark, data_dir)), 10)


def attach_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training reading with its engine's last cycle."""
    return labels.attach_lifespan(tables.engine_runs(spark, data_dir).select(UNIT, CYCLE)).select(
        UNIT, CYCLE, "max_cycle"
    )


def rul_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training reading labelled with cycles left before its engine's last cycle."""
    return labelled_runs(spark, data_dir, cap=None).select(UNIT, CYCLE, LABEL)


def rul_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training labels capped at 120 cycles."""
    return labels.rul_cap(labelled_runs(spark, data_dir, cap=None).select(UNIT, CYCLE, LABEL), DEFAULT_CAP)


def label_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five labelled readings by engine and cycle."""
    return labels.label_preview(labelled_runs(spark, data_dir, cap=None), 5)


def cycle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training engine, cycles between 1 and its last cycle without a reading."""
    return labels.cycle_gaps(tables.engine_runs(spark, data_dir))


def sensor_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead sensor P2 and live sensor T50 per engine and cycle."""
    return explore.sensor_trace(tables.engine_runs(spark, data_dir), ("P2", "T50"))


def sensor_vs_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """T50 against uncapped remaining life, flagging rows within the 120 cap."""
    return explore.sensor_vs_rul(labelled_runs(spark, data_dir, cap=None), "T50", DEFAULT_CAP)


def capped_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean T50 per capped remaining-life value."""
    return explore.capped_label_profile(labelled_runs(spark, data_dir), "T50")


def degradation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every live sensor per capped remaining-life value."""
    state = training_state(spark, data_dir)
    live = [s for s in SENSORS if s in state.features]
    return explore.degradation_curve(labelled_runs(spark, data_dir), live)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of all training columns and the capped label."""
    labelled = labelled_runs(spark, data_dir)
    return explore.correlation_matrix(labelled, labelled.columns)


def target_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training columns ranked by signed correlation with the capped label."""
    labelled = labelled_runs(spark, data_dir)
    return explore.target_correlation_ranking(labelled, LABEL, labelled.columns)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features in table order: measurements that are not training constants."""
    state = training_state(spark, data_dir)
    return spark.createDataFrame(features.feature_positions(state), "position int, column_name string")


def minmax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training minimum and maximum of each feature."""
    state = training_state(spark, data_dir)
    rows = [(f, *state.ranges[f]) for f in state.features]
    return spark.createDataFrame(rows, "column_name string, min_value double, max_value double")


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service telemetry without the training constants."""
    state = training_state(spark, data_dir)
    return features.drop_constants(tables.service_cycles(spark, data_dir), state)


def minmax_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both telemetry tables scaled with the training ranges, tagged by source."""
    state = training_state(spark, data_dir)
    cols = [UNIT, CYCLE, RECEIVED, *state.features]
    runs = scale_features(tables.engine_runs(spark, data_dir), state).select(
        F.lit("engine_runs").alias("source"), *[F.lit(None).cast("timestamp_ntz").alias(c) if c == RECEIVED else F.col(c) for c in cols]
    )
    service = scale_features(tables.service_cycles(spark, data_dir), state).select(
        F.lit("service_cycles").alias("source"), *cols
    )
    return runs.unionByName(service)


def scaled_range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, the share of service values outside the training range."""
    state = training_state(spark, data_dir)
    return quality.scaled_range_drift(tables.service_cycles(spark, data_dir), state)


def sliding_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training reading's last ten cycles of every scaled feature."""
    state = training_state(spark, data_dir)
    scaled = scale_features(tables.engine_runs(spark, data_dir), state)
    return features.sliding_windows(scaled, state.features, 10)


def preparation_path(spark: SparkSession, data_dir: str) -> str:
    return f"{fitted_root(spark, data_dir, 'engine_runs')}/preparation"


def prepare_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop dead sensors, label and cap, scale, write the feature table and save
    the fitted preparation pipeline (constants and ranges) for scoring service data."""
    runs = tables.engine_runs(spark, data_dir)
    prep = Pipeline(stages=[DeadSensorDropper(list(MEASUREMENTS)), RangeScaler(list(MEASUREMENTS))]).fit(runs)
    prep.write().overwrite().save(preparation_path(spark, data_dir))
    features = [c for c in MEASUREMENTS if c not in prep.stages[0].getDroppedCols()]
    table = RulLabeler(DEFAULT_CAP).transform(prep.transform(runs)).select(UNIT, CYCLE, *features, LABEL)
    return write_table(table, f"{state_root(spark, data_dir)}/training_features")


def prepare_service_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale service telemetry with the saved preparation pipeline and write it;
    a feature absent from the service data is an error."""
    path = preparation_path(spark, data_dir)
    try:
        prep = PipelineModel.load(path)
    except AnalysisException:
        prepare_training_features(spark, data_dir)
        prep = PipelineModel.load(path)
    features = [c for c in MEASUREMENTS if c not in prep.stages[0].getDroppedCols()]
    table = prep.transform(tables.service_cycles(spark, data_dir)).select(UNIT, CYCLE, RECEIVED, *features)
    return write_table(table, f"{state_root(spark, data_dir)}/service_features")
