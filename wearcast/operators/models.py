"""Regressors of remaining life and a common scoring interface.

Every model is fitted on scaled features of training rows with no missing
feature, and scores any DataFrame holding those feature columns: the
prediction is NULL where a feature is NULL. Predictions are never clipped.

- :class:`LinearRul` fits least squares with MLlib's normal-equation solver
  (one distributed pass of sufficient statistics) and scores with a plain
  Column expression, so it also runs inside streaming queries.
- :class:`ForestRul` scores with the forest of :mod:`wearcast.operators.forest`.
- :class:`BoostedRul` scores with the trees of :mod:`wearcast.operators.boosting`.
- :class:`wearcast.operators.svr.KernelSvrRul` is the kernel SVR.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.functions.columns import linear_combination
from wearcast.functions.sums import float_columns, summed
from wearcast.operators.boosting import grow_boosted
from wearcast.operators.features import complete_rows
from wearcast.operators.forest import Forest, grow_forest
from wearcast.schema import LABEL

PREDICTION = "predicted_rul"


class RulModel:
    """A fitted regressor of remaining life over named feature columns."""

    name = "model"

    def __init__(self, features):
        self.features = list(features)

    def predict(self, df: DataFrame, out_col: str = PREDICTION) -> DataFrame:
        raise NotImplementedError

    def save(self, path: str) -> None:
        raise NotImplementedError


class LinearRul(RulModel):
    name = "linear"

    def __init__(self, features, coefficients, intercept):
        super().__init__(features)
        self.coefficients = dict(zip(self.features, map(float, coefficients)))
        self.intercept = float(intercept)

    def column(self) -> Column:
        return linear_combination(self.coefficients, self.intercept)

    def predict(self, df: DataFrame, out_col: str = PREDICTION) -> DataFrame:
        return df.withColumn(out_col, self.column())

    def terms(self, spark) -> DataFrame:
        rows = [(f, c) for f, c in self.coefficients.items()] + [("intercept", self.intercept)]
        return spark.createDataFrame(rows, "term string, coefficient double")

    def save(self, path: str, spark=None) -> None:
        spark = spark or _active()
        body = json.dumps({"kind": "linear", "features": self.features,
                           "coefficients": [self.coefficients[f] for f in self.features],
                           "intercept": self.intercept})
        spark.createDataFrame([(body,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _active():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


def fit_linear(train: DataFrame, features, label: str = LABEL) -> LinearRul:
    """Least squares with intercept and no penalty on rows with every feature."""
    features = list(features)
    rows = complete_rows(train, features + [label])
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(rows)
    lr = LinearRegression(
        featuresCol="_features",
        labelCol=label,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
        solver="normal",
    )
    model = lr.fit(assembled.select("_features", F.col(label).cast("double").alias(label)))
    return LinearRul(features, model.coefficients.toArray(), model.intercept)


class ForestRul(RulModel):
    name = "random_forest"

    def __init__(self, features, forest: Forest):
        super().__init__(features)
        self.forest = forest

    def predict(self, df: DataFrame, out_col: str = PREDICTION) -> DataFrame:
        return df.withColumn(out_col, self.forest.column(self.features))

    def save(self, path: str, spark=None) -> None:
        spark = spark or _active()
        spark.createDataFrame([(self.forest.to_text(),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    def first(self, n: int) -> "ForestRul":
        """The model of the first ``n`` trees, which is the one that is fitted with ``n`` trees."""
        trees = self.forest
        return type(self)(self.features, Forest(trees.cuts, trees.feature[:n], trees.cut[:n], trees.value[:n]))


class BoostedRul(ForestRul):
    name = "boosted_trees"

    def first(self, n: int) -> "BoostedRul":
        model = super().first(n)
        # Values are steps times the number of trees, so that their mean is the sum of the steps.
        model.forest.value = model.forest.value * (n / len(self.forest.value))
        return model

    def errors_by_round(self, df: DataFrame, label: str = LABEL) -> list[float]:
        """Mean squared error on ``df`` of the first tree, the first two trees, and so on."""
        columns, trees = [*self.features, label], self.forest
        rows = complete_rows(df, columns).select(*[F.col(c).cast("double").alias(c) for c in columns])
        rounds = len(trees.value)

        def squares(batches):
            total = np.zeros(rounds + 1)
            for batch in batches:
                x = float_columns(batch)
                total[-1] += len(x)
                left = x[:, -1]
                for t, step in enumerate(trees.steps(x[:, :-1])):
                    left = left - step / rounds
                    total[t] += left @ left
            return total

        *sums, n_rows = summed(rows, rounds + 1, squares)
        return [float(s / n_rows) if n_rows else float("nan") for s in sums]


def fit_random_forest(
    train: DataFrame,
    features,
    label: str = LABEL,
    num_trees: int = 100,
    max_depth: int = 12,
    max_bins: int = 32,
    seed: int = 42,
) -> ForestRul:
    """Bootstrap forest averaging ``num_trees`` regression trees; every feature
    is a split candidate at every node, as in a classic bagged forest."""
    features = list(features)
    rows = complete_rows(train, features + [label])
    return ForestRul(features, grow_forest(rows, features, label, num_trees, max_depth, max_bins, seed))


def fit_boosted_trees(
    train: DataFrame,
    features,
    label: str = LABEL,
    rounds: int = 100,
    max_depth: int = 6,
    learning_rate: float = 0.1,
    max_bins: int = 32,
    seed: int = 42,
) -> TreeRul:
    """Gradient-boosted regression trees on squared error. No rows or features are drawn, so ``seed`` changes nothing."""
    features = list(features)
    rows = complete_rows(train, features + [label])
    return BoostedRul(features, grow_boosted(rows, features, label, rounds, max_depth, learning_rate, max_bins))


def load_tree_model(name: str, features, path: str) -> RulModel:
    kind = ForestRul if name == ForestRul.name else BoostedRul
    return kind(features, Forest.from_text(_active().read.text(path, wholetext=True).first()[0]))


def load_linear(spark, path: str) -> LinearRul:
    d = json.loads(spark.read.text(path, wholetext=True).first()[0])
    return LinearRul(d["features"], d["coefficients"], d["intercept"])