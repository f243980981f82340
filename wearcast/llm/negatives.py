"""Hard negatives by exact search in an inverted multi-index.

The two halves of each vector are quantised by codebooks of their own; a cell holds the
vectors with one pair of codes. For an anchor, the score of any vector in a cell is at most the
sum of two half-score bounds: the anchor's product with the half's centre plus the half's
radius times the anchor's norm. A heap visits cells by falling bound.

A search runs twice. A probe visits the best cells until they hold enough rows, which narrows
the window of scores that can still enter an anchor's result. The second visit goes on until
no further cell reaches the window, so its result is certified: it equals brute force.

Cells stay where they are, in blocks of bounded size, and anchors are sent to the cells that
they visit.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.llm.near import by_tile
from wearcast.llm.scratch import Scratch

SCALE = 256
# The codebooks are fitted on at most about this many rows. They only decide how soon a
# search ends; every row is indexed.
SAMPLE_ROWS = 50_000
CELL_ROWS = 256
MOST_ENTRIES = 256
BLOCK_ROWS = 16_384
ANCHORS = 65_536
ANCHORS_PER_TASK = 1_024
PROBED_ROWS = 2_048
# Products of larger integers would not be exact in double precision.
LARGEST = 1 << 22
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def _centres(vectors: DataFrame, half: Column, n: int, entries: int) -> np.ndarray:
    sample = vectors.sample(SAMPLE_ROWS / n, seed=3) if n > SAMPLE_ROWS else vectors
    points = sample.select(array_to_vector(half.cast("array<double>")).alias("features"))
    return np.array(KMeans(k=max(2, entries), maxIter=10, seed=3, initMode="random").fit(points).clusterCenters())


@dataclass
class Directory:
    """What a task must know of the cells to find its way: codebooks, radii and row counts."""

    split: int
    centres: list[np.ndarray]
    radii: list[np.ndarray]
    counts: np.ndarray

    def cells(self, anchor: np.ndarray):
        """Cells with rows as ``(highest score possible, lowest possible, cell)``, by falling highest."""
        bounds, floors, order = [], [], []
        for half, centre, radius in zip((anchor[: self.split], anchor[self.split :]), self.centres, self.radii, strict=True):
            score, spread = centre @ half, np.sqrt(half @ half) * radius
            spread += 1e-9 * (np.abs(score) + spread) + 1e-6
            order.append(np.argsort(-(score + spread), kind="stable"))
            bounds.append((score + spread)[order[-1]].tolist())
            floors.append((score - spread)[order[-1]].tolist())
        heap, (one, other) = [(-(bounds[0][0] + bounds[1][0]), 0, 0)], order
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(other):
                heapq.heappush(heap, (-(bounds[0][i] + bounds[1][j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (-(bounds[0][i + 1] + bounds[1][0]), i + 1, 0))
            if self.counts[one[i], other[j]]:
                yield -bound, floors[0][i] + floors[1][j], int(one[i]) * len(other) + int(other[j])


@dataclass
class MultiIndex:
    """Every vector with its cell (``id, label, v, cell``), and the directory of the cells."""

    rows: DataFrame
    directory: Directory


def build_index(vectors: DataFrame, size: int, scratch: Scratch) -> MultiIndex:
    """Index a written table of ``id, label, v`` with integer vectors of length ``size``, 2 or more."""
    n, split = vectors.count(), (size + 1) // 2
    entries = min(MOST_ENTRIES, int(np.ceil(np.sqrt(n / CELL_ROWS))))
    centres = [_centres(vectors, half, n, entries) for half in (F.slice("v", 1, split), F.slice("v", split + 1, size - split))]
    rows = scratch.save(_placed(vectors, split, centres))
    shape = len(centres[0]), len(centres[1])
    counts, radii = np.zeros(shape, np.int64), [np.zeros(k) for k in shape]
    farthest = [F.max(f"far_{half}") for half in (0, 1)]
    for cell, count, *far in rows.groupBy("cell").agg(F.count("*"), *farthest).collect():
        place = divmod(cell, shape[1])
        counts[place] = count
        for half in (0, 1):
            radii[half][place[half]] = max(radii[half][place[half]], far[half])
    return MultiIndex(rows, Directory(split, centres, radii, counts))


def _placed(vectors: DataFrame, split: int, centres: list[np.ndarray]) -> DataFrame:
    """``vectors`` with their cell and the distance of each half from its centre."""

    def place(batches):
        for batch in batches:
            v = _matrix(batch.column("v"))
            codes, far = [], []
            for half, centre in zip((v[:, :split], v[:, split:]), centres, strict=True):
                code = ((centre**2).sum(axis=1) - 2 * half @ centre.T).argmin(axis=1)
                codes.append(code)
                far.append(pa.array(np.sqrt(((half - centre[code]) ** 2).sum(axis=1))))
            cell = pa.array(codes[0] * len(centres[1]) + codes[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, cell, *far], [*batch.schema.names, "cell", "far_0", "far_1"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields)
    return vectors.mapInArrow(place, f"{kinds}, cell long, far_0 double, far_1 double")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _visits(anchors: DataFrame, directory: Directory, n_anchors: int, probed_rows: int | None) -> DataFrame:
    """Each anchor with its vector and windows once for each ``cell`` that it visits before its
    windows are settled, or before the visited cells hold ``probed_rows`` rows.

    Anchors carry their vectors along. Visits are far more than anchors, but Spark expects them
    to be few, so a join of the two would broadcast them through the driver.
    """
    counts = directory.counts.ravel()

    def visited(v, windows):
        low, high, seen = min(w["low"] for w in windows), max(w["high"] for w in windows), 0
        for most, least, cell in directory.cells(v):
            if most < low or (probed_rows and seen >= probed_rows):
                break
            if least <= high:
                seen += counts[cell]
                yield cell

    def visit(batches):
        for batch in batches:
            # An anchor may visit every cell, so few anchors leave together.
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                cells = [list(visited(*a)) for a in zip(_matrix(part.column("v")), part.column("windows").to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cells, pa.list_(pa.int64()))], [*part.schema.names, "cells"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema.fields)
    spread = anchors.repartition(1 + n_anchors // ANCHORS_PER_TASK)
    return spread.mapInArrow(visit, f"{kinds}, cells array<long>").withColumn("cell", F.explode("cells")).drop("cells")


def _best_in_tile(rows: pa.Table, visits: pa.Table, take: int, same_label: bool):
    """Best rows of one tile for each visiting anchor and window."""
    ids, labels, vectors = rows.column("id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("v").combine_chunks())
    order = np.argsort(ids, kind="stable")
    ids, labels, vectors = ids[order], labels[order], vectors[order]
    found = []
    for at in range(0, visits.num_rows, 256):
        part = visits.slice(at, 256)
        scores = _matrix(part.column("v").combine_chunks()) @ vectors.T
        anchors = zip(part.column("id").to_pylist(), part.column("label").to_pylist(), part.column("windows").to_pylist(), scores, strict=True)
        for anchor, label, windows, score in anchors:
            fit = np.flatnonzero(((labels == label) == same_label) & (ids != anchor) & (score >= min(w["low"] for w in windows)))
            fit = fit[np.argsort(-score[fit], kind="stable")]
            falling = -score[fit]
            for place, window in enumerate(windows):
                start, end = np.searchsorted(falling, -window["high"]), np.searchsorted(falling, -window["low"], side="right")
                for row in fit[start : min(end, start + take)]:
                    found.append((anchor, place, int(ids[row]), int(score[row])))
    columns = zip(*found, strict=True) if found else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "window", "found", "score"])


def _scored(visits: DataFrame, index: MultiIndex, n_anchors: int, take: int, same_label: bool) -> DataFrame:
    """The best rows per anchor and window as ``id, window, found, score, rank``."""
    blocks = {int(c): int(-(-n // BLOCK_ROWS)) for c, n in enumerate(index.directory.counts.ravel()) if n > BLOCK_ROWS}
    many = F.create_map(*[F.lit(x) for item in blocks.items() for x in item]) if blocks else None
    n_blocks = F.coalesce(many[F.col("cell")], F.lit(1)) if blocks else F.lit(1)
    parts = -(-n_anchors // ANCHORS)
    tile = lambda block, part: F.struct("cell", block.cast("long").alias("block"), part.cast("long").alias("part"))
    none = F.lit(None).cast(visits.schema["windows"].dataType)
    rows = index.rows.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    rows = rows.select(tile(F.pmod(F.xxhash64("id"), n_blocks), F.col("_part")).alias("tile"), "id", "label", "v", none.alias("windows"))
    sent = visits.withColumn("_block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    sent = sent.select(tile(F.col("_block"), F.pmod(F.xxhash64("id"), F.lit(parts))).alias("tile"), "id", "label", "v", "windows")
    dealt = rows.union(sent).withColumn("tile", F.xxhash64("tile")).repartition("tile").sortWithinPartitions("tile")

    def score(batches):
        for tile in by_tile(batches):
            visiting = tile.column("windows").is_valid()
            here, guests = tile.filter(pa.compute.invert(visiting)), tile.filter(visiting)
            if here.num_rows and guests.num_rows:
                yield _best_in_tile(here, guests, take, same_label)

    best = dealt.mapInArrow(score, "id long, window long, found long, score long")
    first = Window.partitionBy("id", "window").orderBy(F.col("score").desc(), "found")
    return best.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= take)


def search(anchors: DataFrame, index: MultiIndex, take: int, same_label: bool, scratch: Scratch, probed_rows: int = PROBED_ROWS) -> DataFrame:
    """For each window of each anchor, the first ``take`` rows whose score lies in it.

    ``anchors`` is a written table of ``id, label, v, windows``; a window has integer bounds
    ``low`` and ``high``. Only rows with the anchor's label count, or only those with another.
    Returns ``id, window, found, score, rank``, where ``window`` is the place in the list; higher
    scores come first, ties by smaller id.
    """
    n = anchors.count()
    probe = _scored(_visits(anchors, index.directory, n, probed_rows), index, n, take, same_label)
    last = probe.where(F.col("rank") == take).groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("_last"))
    narrowed = F.transform(
        "windows",
        lambda w, place: F.struct(F.greatest(w["low"], F.coalesce(F.col("_last")[place.cast("long")], w["low"])).alias("low"), w["high"].alias("high")),
    )
    anchors = scratch.save(anchors.join(last, "id", "left").withColumn("windows", narrowed).drop("_last"))
    return scratch.save(_scored(_visits(anchors, index.directory, n, None), index, n, take, same_label))


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = SCALE,
    probed_rows: int = PROBED_ROWS,
) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives.

    ``embeddings`` has ``vec_id, embedding, label``; ``is_anchor`` picks the anchors. A score is the
    inner product of two vectors whose components x count as floor(scale * x). An anchor's
    positives are the ``positives`` best other rows of its label. For each of them the result holds
    the ``negatives`` best rows of other labels that score between ``low`` and ``high`` percent of
    the positive's score: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Higher scores come first, ties by smaller vec_id.

    Rows with a null id, label or vector, or with null or non-finite components, take no part.
    Shorter vectors count as filled up with zeros. Of rows with the same vec_id one counts. An
    anchor without positives or fitting negatives has no rows, and neither has an empty table.
    Scaled components of 2^22 or more are an error. Other columns are ignored.
    """
    scratch = Scratch(embeddings.sparkSession)
    unusable = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.col("embedding").isNotNull() & ~F.exists(F.col("embedding").cast("array<double>"), unusable)
    too_large = F.raise_error(F.lit("vector component too large to score")).cast("int")
    whole = lambda x: F.when(F.abs(x) < LARGEST / scale, F.floor(x * scale).cast("int")).otherwise(too_large)
    rows = embeddings.where(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = rows.select(
        F.col("vec_id").alias("id"), "label", is_anchor.alias("anchor"), F.transform(F.col("embedding").cast("array<double>"), whole).alias("v")
    )
    rows = scratch.save(rows.groupBy("id").agg(F.min(F.struct("label", "anchor", "v")).alias("_r")).select("id", "_r.*"))
    size = rows.agg(F.max(F.size("v"))).first()[0]
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if size is None:
        return embeddings.sparkSession.createDataFrame([], result)
    filled = F.concat("v", F.array_repeat(F.lit(0), F.lit(max(2, size)) - F.size("v")))
    rows = scratch.save(rows.withColumn("v", filled))
    index = build_index(rows.drop("anchor"), max(2, size), scratch)

    window = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    anchors = scratch.save(rows.where("anchor").select("id", "label", "v", F.array(window(F.lit(LOWEST), F.lit(HIGHEST))).alias("windows")))
    best = search(anchors, index, positives, True, scratch, probed_rows)
    # Whole numbers n with low * score <= 100 * n <= high * score.
    bounds = window(F.expr(f"({low} * score + 99) div 100"), F.expr(f"({high} * score) div 100"))
    listed = F.array_sort(F.collect_list(F.struct("rank", "found", "score", bounds.alias("w"))))
    # A positive with a negative score has no fitting negatives.
    chosen = scratch.save(best.where("score >= 0").groupBy("id").agg(listed.alias("positives")))
    ready = scratch.save(anchors.drop("windows").join(chosen, "id").select("id", "label", "v", F.col("positives.w").alias("windows")))
    found = search(ready, index, negatives, False, scratch, probed_rows)
    return found.withColumnRenamed("score", "negative_score").join(chosen, "id").withColumn("_p", F.get("positives", F.col("window"))).select(
        F.col("id").alias("anchor_id"),
        F.col("_p.found").alias("positive_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("found").alias("negative_id"),
        F.col("_p.score").alias("positive_score"),
        "negative_score",
    )
