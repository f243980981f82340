"""Vector codes of a few bytes: each part of a vector is replaced by its nearest codebook entry.

The codebooks are learned by ball k-means. The parts assigned to an entry form a ball around
it. Only entries at most twice the ball's radius away are its neighbours; a part nearer to
its entry than half the way to the nearest neighbour lies in the stable core and is not
compared at all; the others lie in rings and are compared with just the neighbours that reach
their ring. No nearest entry is missed. All arithmetic is on integers, so results do not
depend on how Spark splits the rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.scratch import Scratch, small_side

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Larger components would overflow the sums of squares.
LARGEST = 1 << 28


def nearest_entries(points: np.ndarray, home: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of ``book`` to each point, ties to the lower index, and its squared distance.

    ``home`` is the entry whose ball each point is in so far; any entry gives the same result,
    a near one gives it sooner.
    """
    apart = ((book[:, None] - book[None]) ** 2).sum(axis=2)
    from_home = ((points - book[home]) ** 2).sum(axis=1)
    nearest, distance = home.copy(), from_home.copy()
    order = np.lexsort((from_home, home))
    starts = np.searchsorted(home[order], np.arange(len(book) + 1))
    for entry in range(len(book)):
        ball = order[starts[entry] : starts[entry + 1]]
        if not len(ball):
            continue
        # A point can only be as near to another entry if twice its own distance reaches it.
        reach = 4 * from_home[ball]
        neighbours = np.flatnonzero(apart[entry] <= reach[-1])
        for other in neighbours[neighbours != entry]:
            ring = ball[np.searchsorted(reach, apart[entry, other]) :]
            there = ((points[ring] - book[other]) ** 2).sum(axis=1)
            nearer = (there < distance[ring]) | ((there == distance[ring]) & (other < nearest[ring]))
            nearest[ring[nearer]], distance[ring[nearer]] = other, there[nearer]
    return nearest, distance


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """Row, part and position of a column of equally long lists."""
    rows = len(column)
    return column.flatten().to_numpy().astype(np.int64).reshape(rows, parts, -1)


def _assigned(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``codes`` moved to the nearest entries and ``error``, their summed distance."""

    def assign(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _parts(batch.column("parts"), len(books))
            homes = _parts(batch.column("codes"), len(books))[:, :, 0]
            found = [nearest_entries(points[:, p], homes[:, p], book) for p, book in enumerate(books)]
            codes = np.stack([nearest for nearest, _ in found], axis=1)
            codes = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, len(books), np.int32), codes.ravel().astype(np.int16))
            error = pa.array(sum(distance for _, distance in found))
            kept = [batch.column(name) for name in ("vec_id", "label", "parts")]
            yield pa.RecordBatch.from_arrays([*kept, codes, error], ["vec_id", "label", "parts", "codes", "error"])

    columns = vectors.select("vec_id", "label", "parts", "codes")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns.schema.fields)
    return columns.mapInArrow(assign, f"{kinds}, error long")


def _moved(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = books.shape

    def add_up(batches):
        total, count = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            points, codes = _parts(batch.column("parts"), parts), _parts(batch.column("codes"), parts)[:, :, 0]
            for part in range(parts):
                np.add.at(total[part], codes[:, part], points[:, part])
                count[part] += np.bincount(codes[:, part], minlength=entries)
        part, entry = np.nonzero(count)
        sums = pa.FixedSizeListArray.from_arrays(total[part, entry].ravel(), width).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]), sums], ["part", "entry", "n", "sums"])

    sums = assigned.select("parts", "codes").mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
    totals = [F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(width)]
    books = books.copy()
    for part, entry, n, *total in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *totals).collect():
        books[part, entry] = [t // n for t in total]
    return books


def vector_codes(
    embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> DataFrame:
    """``vec_id, label, codes, error, codebooks`` of every usable row of ``vec_id, embedding, label``.

    A component x counts as the integer floor(scale * x). Vectors are cut into ``parts`` equal
    consecutive parts, each with a codebook of its own that starts as that part of the vectors
    with the smallest ids and is moved ``rounds`` times. ``codes`` holds the entry of each part,
    ``error`` the summed squared distances to them, and ``codebooks`` the final integer components
    by part, entry and position, the same text in every row, joined by commas.

    Rows without a vector, and vectors with null or non-finite components, are left out, and so
    are vectors whose length is not that of the smallest usable id's. A length that the parts do
    not divide is filled up with zeros. Repeated rows count as often as they occur. With fewer
    rows than ``entries`` the codebooks are smaller. Without usable rows the result is empty.
    Components of 2^28 or more after scaling are an error. Other columns are ignored.

    A round reads the vectors twice and writes them once; the driver holds the codebooks only.
    """
    spark = embeddings.sparkSession
    scratch = Scratch(spark)
    unusable = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = (F.size("embedding") > 0) & ~F.exists(F.col("embedding").cast("array<double>"), unusable)
    rows = embeddings.where(usable).select("vec_id", "label", F.size("embedding").alias("_size"), F.col("embedding").cast("array<double>").alias("_v"))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "_v").select("_size").first()
    size = first["_size"] if first else parts
    padding = F.array_repeat(F.lit(0), -size % parts)
    too_large = F.raise_error(F.lit("vector component too large to encode"))
    whole = lambda x: F.when(F.abs(x) < LARGEST / scale, F.floor(x * scale).cast("int")).otherwise(too_large.cast("int"))
    zeros = F.array_repeat(F.lit(0).cast("smallint"), parts)
    vectors = scratch.save(
        rows.where(F.col("_size") == size).select("vec_id", "label", F.concat(F.transform("_v", whole), padding).alias("parts"), zeros.alias("codes"))
    )
    start = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "parts").limit(entries).select("parts").collect()
    if not start:
        return vectors.select("vec_id", "label", "codes", F.lit(0).cast("long").alias("error"), F.lit("").alias("codebooks"))
    books = np.array([r["parts"] for r in start], np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        assigned = scratch.save(_assigned(vectors, books).drop("error"))
        scratch.remove(vectors)
        vectors, books = assigned, _moved(assigned, books)
    coded = scratch.save(_assigned(vectors, books).drop("parts"))
    scratch.remove(vectors)
    return coded.withColumn("codebooks", F.lit(",".join(map(str, books.ravel()))))


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the summed error of all rows with the same label, nulls together."""
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    totals = small_side(Scratch(coded.sparkSession).save(totals))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
