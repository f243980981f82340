"""Gradient-boosted regression trees on Spark, for squared error.

Rows are kept as blocks of small bin numbers, as in :mod:`wearcast.operators.forest`, with what the
trees so far leave of each label. For every level of a tree, tasks sum the rows and the rests of their
blocks by node, feature and bin. These sums, whose size does not depend on the number of rows, are
added up and decide the splits. A training set of a few blocks is boosted where its blocks meet, as
its jobs would take longer than their work.

Rests are rounded to whole multiples of a small unit when they are summed, so the order in which
Spark adds them changes no split.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from wearcast.functions.sums import added
from wearcast.operators.forest import BLOCK_ROWS, ROW, Forest, _best_splits, _blocks, _cell_sums, _places, measured

# Rows that may meet in one task.
FEW_ROWS = 2 * BLOCK_ROWS
# Trees after which the rests are worked out from the labels again, so that a lost block has few steps to repeat.
FRESH = 25
# Rests of a block, in units, must not reach into its number of rows.
LARGEST = 2**16 - 1

Block = tuple[np.ndarray, np.ndarray]


def _level_sums(blocks: Iterable[Block], feature: np.ndarray, cut: np.ndarray, level: int, n_bins: int, unit: float) -> np.ndarray:
    """Rows and rests by feature, node of the level, and bin."""
    total = 0
    for bins, rest in blocks:
        at = _places(bins, np.arange(len(rest)), feature, cut, level) * n_bins
        both = ROW + np.clip(np.rint(rest / unit), -LARGEST, LARGEST)
        total = total + _cell_sums(bins, at, both, n_bins << level).reshape(2, len(bins), -1, n_bins)
    return total


def _stepped(block: Block, feature: np.ndarray, cut: np.ndarray, value: np.ndarray) -> Block:
    """The block with what the given trees leave of its rests."""
    bins, rest = block
    rows, depth = np.arange(len(rest)), value.shape[1].bit_length() - 1
    for tree in zip(feature, cut, value):
        rest = rest - tree[2][_places(bins, rows, *tree[:2], depth)]
    return bins, rest


class _Gathered:
    """Training rows that are all in one task."""

    def __init__(self, blocks: Iterable[Block], n_bins: int, unit: float):
        self.blocks, self.n_bins, self.unit = list(blocks), n_bins, unit

    def best_splits(self, feature: np.ndarray, cut: np.ndarray, level: int) -> tuple:
        return _best_splits(_level_sums(self.blocks, feature, cut, level, self.n_bins, self.unit))

    def step(self, trees: Forest, t: int) -> None:
        self.blocks = [_stepped(b, trees.feature[t : t + 1], trees.cut[t : t + 1], trees.value[t : t + 1]) for b in self.blocks]


class _Spread:
    """Training rows that are spread over the cluster."""

    def __init__(self, blocks: RDD, n_bins: int, unit: float):
        self.labelled, self.n_bins, self.unit = blocks, n_bins, unit
        self.blocks, self.kept = blocks, []

    def best_splits(self, feature: np.ndarray, cut: np.ndarray, level: int) -> tuple:
        n_bins, unit = self.n_bins, self.unit
        return _best_splits(added(self.blocks.mapPartitions(lambda part: [_level_sums(part, feature, cut, level, n_bins, unit)])))

    def step(self, trees: Forest, t: int) -> None:
        source, first = (self.labelled, 0) if (t + 1) % FRESH == 0 else (self.blocks, t)
        feature, cut, value = trees.feature[first : t + 1].copy(), trees.cut[first : t + 1].copy(), trees.value[first : t + 1].copy()
        self.blocks = source.map(lambda block: _stepped(block, feature, cut, value)).persist(StorageLevel.MEMORY_AND_DISK)
        self.kept.append(self.blocks)
        # The next job reads the rests before the last tree, and none before those.
        for old in self.kept[:-2]:
            old.unpersist()
        self.kept = self.kept[-2:]

    def release(self) -> None:
        for blocks in self.kept:
            blocks.unpersist()


def _boost(rows: _Gathered | _Spread, trees: Forest, learning_rate: float) -> Forest:
    """Fill in the trees one by one, each fitted to what the trees before it leave of the labels."""
    depth = trees.depth
    for t in range(len(trees.value)):
        # The first tree starts from nothing and counts whole.
        rate = rows.unit * (learning_rate if t else 1.0)
        is_open = np.ones(1, bool)
        for level in range(depth):
            feature, cut, better, n, s = rows.best_splits(trees.feature[t], trees.cut[t], level)
            if level == 0:
                trees.value[t] = s.sum() / n.sum() * rate
            nodes = np.flatnonzero(better & is_open)
            trees.feature[t, 2**level - 1 + nodes] = feature[nodes]
            trees.cut[t, 2**level - 1 + nodes] = cut[nodes]
            children = np.stack([2 * nodes, 2 * nodes + 1], 1)
            trees.value[t, children << (depth - level - 1)] = s[nodes] / n[nodes] * rate
            is_open = np.zeros(2 ** (level + 1), bool)
            is_open[children[n[nodes] > 1]] = True
            if not is_open.any():
                break
        if t + 1 < len(trees.value):
            rows.step(trees, t)
    return trees


def grow_boosted(rows: DataFrame, features, label: str, rounds: int, max_depth: int, learning_rate: float, max_bins: int) -> Forest:
    """Boosted trees fitted on ``rows``, which miss no value.

    A forest predicts the mean of its trees' values. So that this is the sum of the boosted steps,
    each value is its step times the number of trees.
    """
    rows, cuts, unit, n_rows, _ = measured(rows, features, label, max_bins)
    n_bins = cuts.shape[1] + 1
    blocks = _blocks(rows, cuts, unit).map(lambda block: (block[1], block[2] * unit))

    def boost(part):
        yield _boost(_Gathered(part, n_bins, unit), Forest.closed(cuts, rounds, max_depth, 0.0), learning_rate)

    if n_rows <= FEW_ROWS:
        trees = blocks.coalesce(1).mapPartitions(boost).first()
    else:
        blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        spread = _Spread(blocks.coalesce(rows.sparkSession.sparkContext.defaultParallelism), n_bins, unit)
        try:
            trees = _boost(spread, Forest.closed(cuts, rounds, max_depth, 0.0), learning_rate)
        finally:
            spread.release()
            blocks.unpersist()
    trees.value *= rounds
    return trees
