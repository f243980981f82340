"""A bagged forest of regression trees, grown on Spark one level at a time.

Each feature is cut into bins at quantiles of all rows, and the rows are kept as blocks of small
bin numbers. For every level, tasks sum the rows and labels of their blocks by tree, node, feature
and bin with NumPy. Spark adds these sums up by tree and finds each node's best split where the
sums are, so only splits reach the driver.

Labels are read as whole multiples of a small unit. All sums are whole numbers then, and the order
in which Spark adds them changes no split.
"""

from __future__ import annotations

import base64
import io
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearcast.functions.order import ranked_values
from wearcast.functions.sums import float_columns

# A sum of labels and a number of rows share one double: up to 2^18 drawn rows of a block, with
# labels of up to 2^15 units, need 34 bits for the labels and 18 for the rows.
BLOCK_ROWS = 2**17
LABEL_UNITS = 2**15
ROW = 2.0**34
# Rows of a node that may meet in one task.
FEW_ROWS = BLOCK_ROWS
# Sums that a task holds at a time. Deep levels take several trees' turns for it.
TASK_BYTES = 128 * 2**20

# How often a bootstrap sample takes a row, for each of 2^16 equally likely draws.
_TIMES = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]) * 2**16, np.arange(2**16), "right"
).astype(np.uint8)


def _places(bins: np.ndarray, rows: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int) -> np.ndarray:
    """Place of each row among the nodes of level ``depth``, from the left. ``bins`` has a line for each feature."""
    flat, width = bins.ravel(), bins.shape[1]
    start, place = feature.astype(np.int64) * width, np.zeros(len(rows), np.int64)
    for level in range(depth):
        node = place + (2**level - 1)
        place = 2 * place + (flat.take(start.take(node) + rows) > cut.take(node))
    return place


@dataclass
class Forest:
    """Trees as arrays: node ``i`` of level ``l`` is at ``2^l - 1 + i``, and rows with a bin above its cut go right.

    Closed nodes send all rows left, down to the last level, which has the values.
    """

    cuts: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    @classmethod
    def closed(cls, cuts: np.ndarray, num_trees: int, depth: int, value: float) -> "Forest":
        """Trees without a split, which all have one value."""
        shape = num_trees, 2**depth - 1
        return cls(cuts, np.zeros(shape, np.uint16), np.full(shape, 255, np.uint8), np.full((num_trees, 2**depth), value))

    @property
    def depth(self) -> int:
        return self.value.shape[1].bit_length() - 1

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Mean of the trees' values for the rows of ``x``."""
        total = np.zeros(len(x))
        for values in self.steps(x):
            total += values
        return total / len(self.value)

    def steps(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Each tree's values for the rows of ``x``."""
        bins, rows = _binned(x, self.cuts), np.arange(len(x))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            yield value[_places(bins, rows, feature, cut, self.depth)]

    def column(self, features) -> Column:
        """The prediction from the named columns; NULL where one is NULL."""

        # Missing cells are judged here: as column conditions they take the optimizer many seconds.
        @F.pandas_udf(T.DoubleType())
        def score(*columns: pd.Series) -> pd.Series:
            x = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in columns])
            return pd.Series(np.where(np.isnan(x).any(axis=1), np.nan, self.scores(x)))

        return score(*[F.col(f).cast("double") for f in features])

    def to_text(self) -> str:
        file = io.BytesIO()
        np.savez_compressed(file, cuts=self.cuts, feature=self.feature, cut=self.cut, value=self.value)
        return base64.b64encode(file.getvalue()).decode()

    @classmethod
    def from_text(cls, text: str) -> "Forest":
        with np.load(io.BytesIO(base64.b64decode(text))) as saved:
            return cls(**saved)


def _binned(x: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Number of a feature's cuts below each value, with a line for each feature."""
    return np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)]).astype(np.uint8)


def _quantile_cuts(rows: DataFrame, features: list[str], stats, n_rows: int, max_bins: int) -> np.ndarray:
    """Values that cut each feature into up to ``max_bins`` bins of about equally many rows, padded with infinity."""
    bounds = {f: (stats[2 * i], stats[2 * i + 1]) for i, f in enumerate(features)}
    ranks = {max(1, n_rows * k // max_bins) for k in range(1, max_bins)}
    found = ranked_values(rows.select(*features), {f: ranks for f in features}, bounds)
    cuts = np.full((len(features), max_bins - 1), np.inf)
    for line, f in zip(cuts, features):
        values = sorted({found[f, r] for r in ranks} - {bounds[f][1]})
        line[: len(values)] = values
    return cuts


def _blocks(rows: DataFrame, cuts: np.ndarray, unit: float) -> RDD:
    """``(number, bins, labels)`` for up to ``BLOCK_ROWS`` rows each; ``rows`` has the label last."""

    def pack(batches):
        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = float_columns(batch.slice(start, BLOCK_ROWS))
                if size + len(part) > BLOCK_ROWS:
                    yield block(held)
                    held, size = [], 0
                held.append((_binned(part[:, :-1], cuts), np.rint(part[:, -1] / unit).astype(np.int32)))
                size += len(part)
        if size:
            yield block(held)

    def block(held):
        bins, labels = (np.concatenate(parts, axis=-1) for parts in zip(*held))
        return pa.RecordBatch.from_arrays([pa.array([bins.tobytes()]), pa.array([labels.tobytes()])], ["bins", "labels"])

    def numbered(part: int, packed: Iterator) -> Iterator:
        for k, (bins, labels) in enumerate(packed):
            yield (part, k), np.frombuffer(bins, np.uint8).reshape(len(cuts), -1), np.frombuffer(labels, np.int32)

    return rows.mapInArrow(pack, "bins binary, labels binary").rdd.mapPartitionsWithIndex(numbered)


def _cell_sums(lines: Iterable[np.ndarray], at: np.ndarray, both: np.ndarray, size: int) -> np.ndarray:
    """Rows and their labels by feature and cell. A row's cell is ``at`` plus its bin; ``both`` is its
    number of rows times ``ROW`` plus its label."""
    sums = []
    for line in lines:
        cells = np.bincount(at + line, both, size)
        n = np.rint(cells / ROW)
        sums.append((n, cells - n * ROW))
    return np.stack(sums, axis=1)


def _add_up(bins: np.ndarray, rows: np.ndarray, at: np.ndarray, times: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """Drawn rows and their labels by feature and cell; a row's cell is ``at`` plus its bin."""
    return _cell_sums((line.take(rows) for line in bins), at, times.take(rows) * (ROW + labels.take(rows)), size)


def _best_splits(sums: np.ndarray) -> tuple:
    """For each node the feature and cut with the smallest squared error, whether that beats no split,
    and rows and labels to its left and right. ``sums`` is by rows or labels, feature, node and bin."""
    n, s = np.cumsum(sums, axis=-1, dtype=float)
    all_n, all_s = n[0, :, -1], s[0, :, -1]
    n, s = n[..., :-1], s[..., :-1]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = s**2 / n + (all_s[:, None] - s) ** 2 / (all_n[:, None] - n)
        least = all_s**2 / all_n * (1 + 1e-12)
    gain = np.where((n > 0) & (n < all_n[:, None]), gain, -np.inf).transpose(1, 0, 2).reshape(len(all_n), -1)
    best = gain.argmax(axis=1)
    feature, cut = np.divmod(best, n.shape[-1])
    node = np.arange(len(best))
    left_n, left_s = n[feature, node, cut], s[feature, node, cut]
    return feature, cut, gain[node, best] > least, np.stack([left_n, all_n - left_n], 1), np.stack([left_s, all_s - left_s], 1)


def _drawn(block: tuple, forest: Forest, tree: int, level: int, nodes: np.ndarray, seed: int) -> tuple:
    """Rows of a block that the tree's sample has in the given nodes of a level, each row's position in
    ``nodes``, and how often the sample has each row of the block."""
    number, bins, labels = block
    draws = np.random.Generator(np.random.SFC64([seed, tree, *number])).integers(0, 2**16, len(labels), np.uint16)
    times = _TIMES.take(draws)
    position = np.full(2**level, -1)
    position[nodes] = np.arange(len(nodes))
    rows = np.flatnonzero(times)
    at = position.take(_places(bins, rows, forest.feature[tree], forest.cut[tree], level))
    return rows[at >= 0], at[at >= 0], times


def _split_large(blocks: RDD, forest: Forest, level: int, nodes: dict[int, np.ndarray], seed: int, tasks: int) -> list:
    """``(tree, level, nodes, best splits)`` of nodes with many rows, from sums that every task sends."""
    n_features, n_bins = forest.cuts.shape[0], forest.cuts.shape[1] + 1

    def add_up(part):
        sums = {}
        for block in part:
            for t, own in nodes.items():
                rows, at, times = _drawn(block, forest, t, level, own, seed)
                found = _add_up(block[1], rows, at * n_bins, times, block[2], len(own) * n_bins)
                sums[t] = sums[t] + found if t in sums else found
        for t, total in sums.items():
            small = np.abs(total).max(initial=0) < 2**31
            yield t, total.astype(np.int32 if small else np.int64)

    def split(total):
        return _best_splits(total.reshape(2, n_features, -1, n_bins))

    added = blocks.mapPartitions(add_up).reduceByKey(lambda a, b: a.astype(np.int64) + b, min(tasks, len(nodes)))
    return [(t, level, nodes[t], splits) for t, splits in added.mapValues(split).collect()]


def _split_small(blocks: RDD, forest: Forest, level: int, groups: list[tuple[int, np.ndarray]], seed: int, tasks: int) -> list:
    """``(tree, level, nodes, best splits)`` of nodes with few rows and of all nodes below them.

    ``groups`` has nodes of a tree that hold up to ``BLOCK_ROWS`` rows together. Their rows meet in one task.
    """
    n_bins, depth = forest.cuts.shape[1] + 1, forest.depth

    trees: dict[int, list[int]] = {}
    for g, (t, _) in enumerate(groups):
        trees.setdefault(t, []).append(g)

    def send(part):
        for block in part:
            for t, own in trees.items():
                sizes = [len(groups[g][1]) for g in own]
                rows, at, times = _drawn(block, forest, t, level, np.concatenate([groups[g][1] for g in own]), seed)
                order = np.argsort(at, kind="stable")
                rows, at = rows[order], at[order]
                ends = np.cumsum(sizes)
                for g, first, start, end in zip(own, ends - sizes, *np.searchsorted(at, [ends - sizes, ends])):
                    if start < end:
                        r = rows[start:end]
                        yield g, (block[1].take(r, axis=1), (at[start:end] - first).astype(np.int32), times.take(r), block[2].take(r))

    def grow(g, parts):
        t, own = groups[g]
        bins, place, times, labels = (np.concatenate(p, axis=-1) for p in zip(*parts))
        nodes, rows, place, found = np.arange(len(own)), np.arange(len(labels)), place.astype(np.int64), []
        for below in range(depth - level):
            position = np.full(len(own) << below, -1)
            position[nodes] = np.arange(len(nodes))
            at = position.take(place)
            rows, place, at = rows[at >= 0], place[at >= 0], at[at >= 0]
            sums = _add_up(bins, rows, at * n_bins, times, labels, len(nodes) * n_bins)
            splits = feature, cut, better, n, _ = _best_splits(sums.reshape(2, len(bins), -1, n_bins))
            found.append((t, level + below, (own[nodes >> below] << below) + (nodes & ((1 << below) - 1)), splits))
            place = 2 * place + (bins[feature[at], rows] > cut[at])
            nodes = np.stack([2 * nodes, 2 * nodes + 1], 1)[(n > 1) & better[:, None]]
            if not len(nodes):
                break
        return found

    return blocks.mapPartitions(send).groupByKey(max(tasks, len(groups) // 8)).flatMap(lambda group: grow(*group)).collect()


def _grouped(tree: int, nodes: np.ndarray, n: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Nodes in groups that hold up to ``BLOCK_ROWS`` rows together."""
    groups, held = [], BLOCK_ROWS
    for node, size in zip(nodes, n):
        if held + size > BLOCK_ROWS:
            groups.append([])
            held = 0
        groups[-1].append(node)
        held += size
    return [(tree, np.array(group)) for group in groups]


def measured(rows: DataFrame, features, label: str, max_bins: int) -> tuple[DataFrame, np.ndarray, float, int, float]:
    """``rows`` as doubles with the label last, the features' cuts, the labels' unit, and the number of rows and mean label."""
    columns = [*features, label]
    rows = rows.select(*[F.col(c).cast("double").alias(c) for c in columns])
    *stats, n_rows, mean = rows.agg(*[f(c) for c in columns for f in (F.min, F.max)], F.count(F.lit(1)), F.avg(label)).first()
    if not n_rows:
        raise ValueError("trees need at least one complete row")
    # A power of two, so that whole labels stay whole.
    unit = 2.0 ** math.ceil(math.log2(max(abs(stats[-2]), abs(stats[-1])) or 1.0)) / LABEL_UNITS
    return rows, _quantile_cuts(rows, features, stats, n_rows, max_bins), unit, n_rows, mean


def grow_forest(rows: DataFrame, features, label: str, num_trees: int, max_depth: int, max_bins: int, seed: int) -> Forest:
    """Trees on bootstrap samples of ``rows``, which miss no value; every feature is tried at every node."""
    rows, cuts, unit, n_rows, mean = measured(rows, features, label, max_bins)
    forest = Forest.closed(cuts, num_trees, max_depth, mean)
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    packed = _blocks(rows, cuts, unit).persist(StorageLevel.MEMORY_AND_DISK)
    # Every task sends sums of its own, so there are no more tasks than can run at once.
    blocks = packed.coalesce(tasks)

    def keep(found: list) -> dict[int, list]:
        """Enter splits into the forest; by tree, the nodes below them that hold several rows, with their rows."""
        below = {}
        for t, level, nodes, (feature, cut, better, n, s) in found:
            if level == 0:
                forest.value[t] = s[0].sum() / n[0].sum() * unit if n[0].sum() else mean
            nodes, n, s = nodes[better], n[better], s[better]
            forest.feature[t, 2**level - 1 + nodes] = feature[better]
            forest.cut[t, 2**level - 1 + nodes] = cut[better]
            children = np.stack([2 * nodes, 2 * nodes + 1], 1)
            forest.value[t, children << (max_depth - level - 1)] = s / n * unit
            if (n > 1).any():
                below[t] = children[n > 1], n[n > 1]
        return below

    waiting = {t: (np.zeros(1, np.int64), np.array([n_rows])) for t in range(num_trees)}
    try:
        for level in range(max_depth):
            # Rows of a node are sent once for all levels below it, sums by every task and for each level.
            few = min(FEW_ROWS, tasks * 8 * cuts.size * (2 ** (max_depth - level) - 1) / (len(cuts) + 9))
            groups = [g for t, (nodes, n) in waiting.items() for g in _grouped(t, nodes[n <= few], n[n <= few])]
            large = {t: nodes[n > few] for t, (nodes, n) in waiting.items() if (n > few).any()}
            if groups:
                keep(_split_small(blocks, forest, level, groups, seed, tasks))
            waiting = {}
            while large:
                turn, held = {}, 0
                while large and held < TASK_BYTES:
                    t, nodes = large.popitem()
                    turn[t] = nodes
                    held += 16 * cuts.size * len(nodes)
                waiting |= keep(_split_large(blocks, forest, level, turn, seed, tasks))
    finally:
        packed.unpersist()
    return forest


class ForestModel(Model, HasInputCols, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that scores named feature columns with a fitted forest."""

    forest = Param(Params._dummy(), "forest", "the trees, as text", TypeConverters.toString)

    def _transform(self, df: DataFrame) -> DataFrame:
        scorer = Forest.from_text(self.getOrDefault(self.forest))
        return df.withColumn(self.getPredictionCol(), scorer.column(self.getInputCols()))
