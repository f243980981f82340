"""Epsilon-insensitive kernel regression (SVR with a Gaussian kernel) on Spark.

The model minimises ``0.5 * |w|^2 + C * sum(max(0, |r_i| - epsilon))`` with
residuals ``r_i = y_i - f(x_i)``. The Gaussian kernel is approximated with
random Fourier features (Rahimi and Recht, 2007): ``z(x) = sqrt(2/D) *
cos(W x + b)`` with rows of ``W`` drawn from ``N(0, 2 * gamma * I)``, so the
kernel machine becomes a linear model over ``D`` features.

The objective is minimised by iteratively reweighted least squares. Writing
``max(0, |r| - e) = |r - e| / 2 + |r + e| / 2 - e`` and bounding each absolute
value by a quadratic at the current residual gives, per pass, the linear
system ``(P + C/2 * Z' S Z) theta = C/2 * Z' (S y - e (a - b))`` with
``a = 1 / max(|r - e|, delta)``, ``b = 1 / max(|r + e|, delta)``, ``S =
diag(a + b)``, ``Z`` the features with a column of ones and ``P`` the
identity without the intercept entry. Each pass never increases the
objective.

Each task computes its ``(D+1) x (D+1)`` partial sums with NumPy; Spark adds
them up and only that small system is solved on the driver. ``gamma`` defaults to ``1 / (n_features * variance of all cells)``.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearcast.functions.sums import added, float_columns
from wearcast.operators.features import complete_rows
from wearcast.operators.models import PREDICTION, RulModel
from wearcast.schema import LABEL


class KernelSvrRul(RulModel):
    name = "svr"

    def __init__(self, features, omega, phase, theta, gamma, history=None):
        super().__init__(features)
        self.omega = np.asarray(omega, dtype=float)
        self.phase = np.asarray(phase, dtype=float)
        self.theta = np.asarray(theta, dtype=float)
        self.gamma = float(gamma)
        self.history = list(history or [])

    def predict(self, df: DataFrame, out_col: str = PREDICTION) -> DataFrame:
        omega, phase, theta = self.omega, self.phase, self.theta

        @F.pandas_udf(T.DoubleType())
        def score(*cols: pd.Series) -> pd.Series:
            x = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in cols])
            ok = ~np.isnan(x).any(axis=1)
            out = np.full(len(x), np.nan)
            if ok.any():
                z = np.sqrt(2.0 / omega.shape[0]) * np.cos(x[ok] @ omega.T + phase)
                out[ok] = z @ theta[:-1] + theta[-1]
            return pd.Series(out)

        return df.withColumn(out_col, score(*[F.col(f).cast("double") for f in self.features]))

    def to_json(self) -> str:
        return json.dumps({"kind": "svr", "features": self.features, "omega": self.omega.tolist(),
                           "phase": self.phase.tolist(), "theta": self.theta.tolist(), "gamma": self.gamma})

    def save(self, path: str, spark=None) -> None:
        from pyspark.sql import SparkSession

        spark = spark or SparkSession.getActiveSession()
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark, path: str) -> "KernelSvrRul":
        d = json.loads(spark.read.text(path, wholetext=True).first()[0])
        return cls(d["features"], d["omega"], d["phase"], d["theta"], d["gamma"])


# Rows whose products are worked out at a time, so that they stay in a core's cache.
SUM_ROWS = 1024


def _pass_sums(data: DataFrame, omega, phase, theta, epsilon, delta) -> np.ndarray:
    """Sum over all rows of [vec(Z'SZ), Z'(Sy - e(a-b)), loss] for one pass. The label is the last column."""
    d1 = omega.shape[0] + 1

    def partial(batches):
        gram, rhs, loss = np.zeros((d1, d1)), np.zeros(d1), 0.0
        waves = np.ones((SUM_ROWS, d1))
        for batch in batches:
            columns = float_columns(batch)
            for start in range(0, len(columns), SUM_ROWS):
                part = columns[start : start + SUM_ROWS]
                y, z = part[:, -1], waves[: len(part)]
                # Cosines in single precision take a tenth of the time; the features approximate the kernel anyway.
                angles = (part[:, :-1] @ omega.T + phase).astype(np.float32)
                np.multiply(np.cos(angles, out=angles), np.sqrt(2.0 / omega.shape[0]), out=z[:, :-1])
                r = y - z @ theta
                a = 1.0 / np.maximum(np.abs(r - epsilon), delta)
                b = 1.0 / np.maximum(np.abs(r + epsilon), delta)
                s = a + b
                rhs += (s * y - epsilon * (a - b)) @ z
                loss += np.maximum(0.0, np.abs(r) - epsilon).sum()
                # A matrix times its own transpose takes half the work of a product of two.
                weighted = z * np.sqrt(s)[:, None]
                gram += weighted.T @ weighted
        total = np.concatenate([gram.ravel(), rhs, [loss]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    return added(data.mapInArrow(partial, "sums binary").rdd.map(lambda row: np.frombuffer(row["sums"])))


def fit_svr(
    train: DataFrame,
    features,
    label: str = LABEL,
    C: float = 10.0,
    epsilon: float = 0.1,
    gamma: float | None = None,
    components: int = 256,
    passes: int = 20,
    tol: float = 1e-4,
    delta: float = 1e-4,
    seed: int = 42,
) -> KernelSvrRul:
    """Fit the approximate kernel SVR on rows with every feature present.

    ``passes`` also acts as regularisation: where glitches stretch the features' ranges, the
    settled fit follows the median of the capped label and predicts worse than an earlier one.
    """
    features = list(features)
    rows = complete_rows(train, features + [label]).select(
        *[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias(label)
    )
    # A training set that is kept already is not kept twice.
    kept = train.storageLevel.useMemory or train.storageLevel.useDisk
    if not kept:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    p = len(features)
    if gamma is None:
        # Population variance of all n * p cells from per-column sums.
        sums = rows.agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(f).alias(f"s{i}") for i, f in enumerate(features)],
            *[F.sum(F.col(f) * F.col(f)).alias(f"q{i}") for i, f in enumerate(features)],
        ).first()
        cells = sums["n"] * p
        var = None
        if cells:
            mean = sum(sums[f"s{i}"] for i in range(p)) / cells
            var = sum(sums[f"q{i}"] for i in range(p)) / cells - mean * mean
        gamma = 1.0 / (p * var) if var else 1.0
    rng = np.random.default_rng(seed)
    omega = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(components, p))
    phase = rng.uniform(0.0, 2.0 * np.pi, size=components)
    mean_y = rows.agg(F.avg(label)).first()[0] or 0.0
    theta = np.zeros(components + 1)
    theta[-1] = mean_y
    d1 = components + 1
    penalty = np.eye(d1)
    penalty[-1, -1] = 0.0
    history = []
    for _ in range(passes):
        sums = _pass_sums(rows, omega, phase, theta, epsilon, delta)
        gram = sums[: d1 * d1].reshape(d1, d1)
        rhs = sums[d1 * d1 : d1 * d1 + d1]
        loss = sums[-1]
        history.append(0.5 * float(theta[:-1] @ theta[:-1]) + C * loss)
        new_theta = np.linalg.solve(penalty + 0.5 * C * gram + 1e-12 * np.eye(d1), 0.5 * C * rhs)
        step = np.linalg.norm(new_theta - theta) / max(1.0, np.linalg.norm(theta))
        theta = new_theta
        if step < tol:
            break
    if not kept:
        rows.unpersist()
    return KernelSvrRul(features, omega, phase, theta, gamma, history)


class _SvrParams(HasInputCols, HasLabelCol, HasPredictionCol):
    C = Param(Params._dummy(), "C", "weight of the epsilon-insensitive loss", TypeConverters.toFloat)
    epsilon = Param(Params._dummy(), "epsilon", "half-width of the insensitive tube", TypeConverters.toFloat)
    components = Param(Params._dummy(), "components", "random Fourier features", TypeConverters.toInt)
    passes = Param(Params._dummy(), "passes", "reweighted least-squares passes", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "random seed of the features", TypeConverters.toInt)


class KernelSVR(Estimator, _SvrParams, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage for :func:`fit_svr` over named feature columns."""

    def __init__(self, inputCols=None, labelCol=LABEL, predictionCol=PREDICTION, C=10.0, epsilon=0.1,
                 components=256, passes=20, seed=42):
        super().__init__()
        self._setDefault(labelCol=LABEL, predictionCol=PREDICTION, C=10.0, epsilon=0.1, components=256,
                         passes=20, seed=42)
        self._set(labelCol=labelCol, predictionCol=predictionCol, C=C, epsilon=epsilon,
                  components=components, passes=passes, seed=seed)
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def _fit(self, df: DataFrame) -> "KernelSVRModel":
        fitted = fit_svr(
            df,
            self.getInputCols(),
            self.getLabelCol(),
            C=self.getOrDefault(self.C),
            epsilon=self.getOrDefault(self.epsilon),
            components=self.getOrDefault(self.components),
            passes=self.getOrDefault(self.passes),
            seed=self.getOrDefault(self.seed),
        )
        model = self._copyValues(KernelSVRModel())
        return model._set(
            omega=fitted.omega.ravel().tolist(),
            phase=fitted.phase.tolist(),
            theta=fitted.theta.tolist(),
            gamma=fitted.gamma,
        )


class KernelSVRModel(Model, _SvrParams, DefaultParamsReadable, DefaultParamsWritable):
    omega = Param(Params._dummy(), "omega", "feature frequencies, row-major", TypeConverters.toListFloat)
    phase = Param(Params._dummy(), "phase", "feature phases", TypeConverters.toListFloat)
    theta = Param(Params._dummy(), "theta", "weights, intercept last", TypeConverters.toListFloat)
    gamma = Param(Params._dummy(), "gamma", "kernel width", TypeConverters.toFloat)

    def scorer(self) -> KernelSvrRul:
        features = self.getInputCols()
        omega = np.asarray(self.getOrDefault(self.omega)).reshape(-1, len(features))
        return KernelSvrRul(features, omega, self.getOrDefault(self.phase), self.getOrDefault(self.theta),
                            self.getOrDefault(self.gamma))

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.scorer().predict(df, self.getPredictionCol())
