"""Near-duplicate embeddings by PCA-ordered tiled comparison.

Vectors are rotated so that the directions of largest spread come first. Blocks of
vectors are compared in tiles: the leading coordinates are multiplied first, the rest of
each product is bounded by the norms of the remaining coordinates, and only pairs whose
bound reaches the threshold go on. No pair at or above the threshold is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.components import connected_components
from wearcast.llm.near import by_tile
from wearcast.llm.scratch import Scratch

THRESHOLD = 0.95
BLOCK = 4096
STRIP = 512
# The rotation only orders the coordinates, so this many vectors are enough to fit it.
PCA_ROWS = 50_000


def _rotation(vectors: DataFrame, n: int, size: int) -> np.ndarray:
    """Principal directions as columns, by falling variance."""
    if n < 2:
        return np.eye(size)
    sample = vectors.sample(min(1.0, PCA_ROWS / n), seed=5) if n > PCA_ROWS else vectors
    model = PCA(k=size, inputCol="v", outputCol="p").fit(sample.select(array_to_vector("unit").alias("v")))
    return model.pc.toArray()


def _steps(size: int) -> list[int]:
    """Where the comparison pauses to drop pairs: after a quarter and half of the coordinates."""
    return sorted({max(1, size // 4), max(1, size // 2), size})


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` (unit vectors, leading coordinates first) whose product is
    at least ``threshold``."""
    first, *further = _steps(a.shape[1])
    rest = lambda x, k: np.sqrt(np.maximum(0, (x[:, k:] ** 2).sum(axis=1)))
    slack = 1e-9
    product = a[:, :first] @ b[:, :first].T
    i, j = np.nonzero(product + np.outer(rest(a, first), rest(b, first)) >= threshold - slack)
    value, done = product[i, j], first
    for k in further:
        more = np.empty(len(i))
        for at in range(0, len(i), 1 << 16):
            part = slice(at, at + (1 << 16))
            more[part] = np.einsum("ij,ij->i", a[i[part], done:k], b[j[part], done:k])
        value, done = value + more, k
        near = value + rest(a, k)[i] * rest(b, k)[j] >= threshold - (slack if k < a.shape[1] else 0)
        i, j, value = i[near], j[near], value[near]
    return i, j


def _join(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Union-find over the links (i, j): the smallest row connected to each row."""
    while True:
        low, high = np.minimum(roots[i], roots[j]), np.maximum(roots[i], roots[j])
        if (low == high).all():
            return roots
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots = roots[roots]


def _compare(tiles, rotation: np.ndarray, threshold: float):
    """For each vector of a tile that has links there: how many rows they stand for, and
    one vector that it is connected to."""
    for tile in tiles:
        ids, copies, left, right = (tile.column(c).to_numpy() for c in ("id", "copies", "left", "right"))
        units = tile.column("unit").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        rows = units @ rotation
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        one, other = np.flatnonzero(left), np.flatnonzero(right)
        links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for at in range(0, len(one), STRIP):
            strip = one[at : at + STRIP]
            i, j = linked_pairs(rows[strip], rows[other], threshold)
            i, j = strip[i], other[j]
            # Within one block each pair comes up from both sides.
            within = left[j]
            i, j, within = i[i != j], j[i != j], within[i != j]
            links += np.bincount(i, copies[j], len(ids)).astype(np.int64)
            links += np.bincount(j[~within], copies[i[~within]], len(ids)).astype(np.int64)
            roots = _join(roots, i, j)
        linked = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[linked], links[linked], ids[roots[linked]])], ["id", "links", "to"])


def _links(vectors: DataFrame, n: int, size: int, threshold: float, block: int) -> DataFrame:
    """``(id, links, to)`` of every tile for unit vectors of one length."""
    rotation = _rotation(vectors, n, size)
    blocks = -(-n // block)
    own = F.pmod("id", F.lit(blocks)).cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda x: F.struct(F.least(x, own).alias("i"), F.greatest(x, own).alias("j")))
    dealt = (
        vectors.select("id", "copies", "unit", own.alias("own"), F.explode(pair).alias("t"))
        .select(
            F.xxhash64("t.i", "t.j").alias("tile"),
            "id",
            "copies",
            (F.col("own") == F.col("t.i")).alias("left"),
            (F.col("own") == F.col("t.j")).alias("right"),
            "unit",
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return dealt.mapInArrow(lambda batches: _compare(by_tile(batches), rotation, threshold), "id long, links long, to long")


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = THRESHOLD, block: int = BLOCK) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vec_id, embedding``.

    Two rows are linked if the cosine of their vectors, in double precision, is at least
    ``threshold``. ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest vec_id reachable by links, and ``kept`` says that this is the row's own.
    Null, empty and zero vectors, and vectors with null or non-finite components, have no
    links; vectors of different lengths are not compared. Equal vectors are compared once.
    """
    scratch = Scratch(embeddings.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))
    usable = (F.size("embedding") > 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x)) & (norm > 0) & (norm < float("inf"))
    rows = scratch.save(embeddings.select("vec_id", F.when(usable, F.xxhash64("embedding")).alias("id"), "embedding"))
    unit = F.transform(vector, lambda x: x / norm)
    distinct = rows.where("id is not null").groupBy("id", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    distinct = scratch.save(distinct.select("id", "copies", "first", unit.alias("unit")))
    found = None
    for size, n in sorted(distinct.groupBy(F.size("unit")).count().collect()):
        links = _links(distinct.where(F.size("unit") == size), n, size, threshold, block)
        found = links if found is None else found.union(links)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = scratch.save(found)
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")), scratch)
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    placed = distinct.select("id", "copies", "first").join(counts, "id", "left").join(roots, "id", "left")
    placed = scratch.save(placed.select("id", "copies", "first", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "id").alias("root")))
    smallest = scratch.save(placed.groupBy("root").agg(F.min("first").alias("component_id")))
    known = scratch.save(placed.join(smallest, "root").select("id", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id"))
    result = rows.select("vec_id", "id").join(known, "id", "left")
    component = F.when(F.col("id").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
