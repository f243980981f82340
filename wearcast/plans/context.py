"""Shared training context for the jobs of one data folder.

The training state (constants and ranges), the labelled training features and
fitted models are computed once per session and data folder and reused by
every job that needs them, instead of being refitted per report.
"""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from wearcast.operators.features import TrainingState, fit_training_state, scale_features
from wearcast.operators.labels import rul_label
from wearcast.operators.models import RulModel, fit_boosted_trees, fit_linear, fit_random_forest
from wearcast.operators.repair import blank_glitches, sensor_medians
from wearcast.operators.svr import fit_svr
from wearcast.schema import CYCLE, DEFAULT_CAP, LABEL, UNIT
from wearcast.session import work_path
from wearcast.sources import tables
from wearcast.sources.tables import table_path

_MEMO: dict = {}

# Candidate regressors in comparison order; ties in error go to the earlier one.
CANDIDATES = ("linear", "svr", "random_forest", "boosted_trees")

# Boosting reads about half a kilobyte for each training row of a task.
ROWS_PER_TASK = 1_000_000


def data_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A digest of the tables' files (name, size and time of change), on any file system.

    Whatever is fitted on a table is remembered and saved under its version, so new
    training data is never scored with what older data taught.
    """
    digest = hashlib.sha1()
    for name in names:
        root = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        files = root.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(root, True)
        found = []
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
        digest.update("\n".join([name, *sorted(found)]).encode())
    return digest.hexdigest()[:16]


def _identity(spark: SparkSession, data_dir: str, *names: str) -> tuple:
    return (spark.sparkContext.applicationId, data_version(spark, data_dir, *(names or ("engine_runs",))))


def _memo(key, make):
    if key not in _MEMO:
        _MEMO[key] = make()
    return _MEMO[key]


def remember(spark: SparkSession, data_dir: str, what: str, make, tables=("engine_runs",)):
    """The result of ``make``, worked out once a session for each version of the given tables."""
    return _memo((what,) + _identity(spark, data_dir, *tables), make)


def training_state(spark: SparkSession, data_dir: str) -> TrainingState:
    """Constants and ranges of the training telemetry of ``data_dir``."""
    key = ("state",) + _identity(spark, data_dir)
    return _memo(key, lambda: fit_training_state(tables.engine_runs(spark, data_dir)))


def labelled_runs(spark: SparkSession, data_dir: str, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """Training telemetry with the remaining-life label (capped unless ``cap`` is None)."""
    return rul_label(tables.engine_runs(spark, data_dir), cap=cap)


def medians(spark: SparkSession, data_dir: str) -> dict[str, float]:
    """Exact sensor medians of the training telemetry, which tell glitches from readings."""
    return remember(spark, data_dir, "medians", lambda: sensor_medians(tables.engine_runs(spark, data_dir)))


def repaired(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All rows of a telemetry table with NaN and glitches read as NULL."""
    read = tables.engine_runs if name == "engine_runs" else tables.service_cycles
    return blank_glitches(read(spark, data_dir), medians(spark, data_dir))


def even_tasks(spark: SparkSession, n_rows: int) -> int:
    """Number of tasks for rows that are read many times: as many as run at once, or a whole multiple
    of it where they would hold over ``ROWS_PER_TASK`` rows. One task more would double each pass."""
    at_once = spark.sparkContext.defaultParallelism
    return at_once * max(1, -(-n_rows // (at_once * ROWS_PER_TASK)))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled training features with the capped label, persisted for reuse."""
    key = ("features",) + _identity(spark, data_dir)

    def make():
        state = training_state(spark, data_dir)
        labelled = labelled_runs(spark, data_dir)
        scaled = scale_features(labelled, state).select(UNIT, CYCLE, *state.features, LABEL)
        # Model fitting makes many passes over this table, so every pass should use all
        # cores to its end, with no more rows in a task than its memory holds.
        n_rows = tables.engine_runs(spark, data_dir).count()
        slots = even_tasks(spark, n_rows)
        if scaled.rdd.getNumPartitions() != slots:
            scaled = scaled.repartition(slots)
        scaled = scaled.persist(StorageLevel.MEMORY_AND_DISK)
        scaled.count()
        return scaled

    return _memo(key, make)


_FITTERS = {
    "linear": fit_linear,
    "svr": fit_svr,
    "random_forest": fit_random_forest,
    "boosted_trees": fit_boosted_trees,
}


def fitted(spark: SparkSession, data_dir: str, name: str) -> RulModel:
    """Candidate ``name`` fitted on the training features of ``data_dir``."""
    key = ("model", name) + _identity(spark, data_dir)

    def make():
        state = training_state(spark, data_dir)
        return _FITTERS[name](training_features(spark, data_dir), state.features, LABEL)

    return _memo(key, make)


def fit_each(train: DataFrame, features, names=CANDIDATES) -> dict[str, RulModel]:
    """Fit the named candidates on one training set, concurrently.

    Each fit is a sequence of Spark jobs; running them from separate driver
    threads lets the scheduler interleave them, so short boosting jobs fill
    the cores that a forest level leaves idle.
    """
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = {n: pool.submit(_FITTERS[n], train, features, LABEL) for n in names}
    return {n: f.result() for n, f in futures.items()}


def fit_candidates(spark: SparkSession, data_dir: str, names=CANDIDATES) -> dict[str, RulModel]:
    """The named candidates on the shared training set. Fits already made are reused."""
    training_features(spark, data_dir)
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = {n: pool.submit(fitted, spark, data_dir, n) for n in names}
    return {n: futures[n].result() for n in names}


def state_root(spark: SparkSession, data_dir: str) -> str:
    """Folder under the shared folder where this data's training state and
    chosen model are saved."""
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return work_path(spark, "fleets", digest)


def fitted_root(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Folder for what is fitted on the present version of the given tables."""
    return f"{state_root(spark, data_dir)}/fitted/{data_version(spark, data_dir, *names)}"
