"""Least squares judged on engines that it was not fitted on.

One scan sums the products of all columns for each fold of engines. Every model on any subset
of the features, fitted on any folds and judged on any other, follows from these sums.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.functions.sums import float_columns, summed
from wearcast.operators.features import complete_rows
from wearcast.operators.models import LinearRul

# Errors that agree to this many digits are equal, so that rounding decides no tie.
DIGITS = 9


@dataclass
class FoldSums:
    """Products of standardised columns (features, then a column of ones, then the label), by fold."""

    features: list[str]
    mean: np.ndarray
    spread: np.ndarray
    products: np.ndarray

    @property
    def n_rows(self) -> int:
        return int(round(self.products[:, -2, -2].sum()))

    def _weights(self, fold: int, kept: list[int]) -> np.ndarray:
        others = self.products.sum(axis=0) - self.products[fold]
        if others[-2, -2] < 0.5:
            return np.full(len(kept), np.nan)
        return np.linalg.lstsq(others[np.ix_(kept, kept)], others[kept, -1], rcond=1e-13)[0]

    def model_without(self, fold: int) -> LinearRul:
        """The model of all features fitted on the other folds."""
        p = len(self.features)
        weights = self._weights(fold, list(range(p + 1)))
        slopes = weights[:p] * self.spread[-1] / self.spread[:p]
        return LinearRul(self.features, slopes, self.mean[-1] + self.spread[-1] * weights[p] - self.mean[:p] @ slopes)

    def rmse(self, features) -> float:
        """Error over all rows, each predicted by the model of ``features`` fitted on the other folds."""
        kept = [self.features.index(f) for f in features] + [len(self.features)]
        squares = 0.0
        for fold, own in enumerate(self.products):
            if own[-2, -2] > 0.5:
                w = self._weights(fold, kept)
                squares += own[-1, -1] - 2 * w @ own[kept, -1] + w @ own[np.ix_(kept, kept)] @ w
        return float(self.spread[-1] * np.sqrt(max(squares, 0.0) / self.n_rows))


def fold_sums(rows: DataFrame, features, label: str, fold: Column, folds: int) -> FoldSums | None:
    """Sums for :class:`FoldSums` over the rows that miss no feature and no label; None without such rows.

    ``fold`` numbers each row's fold from 0.
    """
    columns = [*features, label]
    data = complete_rows(rows, columns).select(*[F.col(c).cast("double").alias(c) for c in columns], fold.cast("double").alias("_fold"))
    stats = data.agg(*[f(c) for f in (F.avg, F.stddev_pop) for c in columns]).first()
    if stats[0] is None:
        return None
    mean, spread = np.array(stats).reshape(2, -1)
    spread = np.where(spread > 0, spread, 1.0)
    size = len(columns) + 1

    def products(batches):
        total = np.zeros((folds, size, size))
        for batch in batches:
            if batch.num_rows:
                values = float_columns(batch)
                x = np.insert((values[:, :-1] - mean) / spread, size - 2, 1.0, axis=1)
                for k in range(folds):
                    own = x[values[:, -1] == k]
                    total[k] += own.T @ own
        return total.ravel()

    return FoldSums(list(features), mean, spread, summed(data, folds * size**2, products).reshape(folds, size, size))


def eliminate_features(sums: FoldSums) -> list[tuple[list[str], str | None, float]]:
    """The sets ``(features, removed, rmse)`` reached by removing, again and again, the feature without
    which the error is smallest, from all features down to one. Ties go to the earlier feature."""
    kept = list(sums.features)
    steps = [(kept, None, sums.rmse(kept))]
    while len(kept) > 1:
        without = [[f for f in kept if f != gone] for gone in kept]
        errors = [sums.rmse(features) for features in without]
        best = min(range(len(kept)), key=lambda i: round(errors[i], DIGITS))
        steps.append((without[best], kept[best], errors[best]))
        kept = without[best]
    return steps
