"""Fuzzy line deduplication by MinHash over character shingles.

Each line gets a one-permutation MinHash signature of its shingles of six bytes:
one hash per shingle picks a register and competes for it. Lines that share a band
of registers are candidates, exact Jaccard similarity decides, and one line of each
connected component stays: the one that comes first by document and line number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.minhash import band_hashes
from wearcast.llm.near import similar_groups
from wearcast.llm.scratch import Scratch, small_side
from wearcast.llm.words import CACHED_BYTES, char_shingles, fingerprint_lists, first_rows, slices

SHINGLE_BYTES = 6
THRESHOLD = 0.8
BANDS, ROWS = 16, 5


def signatures(hashes: np.ndarray, text: np.ndarray, n: int, registers: int) -> np.ndarray:
    """One-permutation MinHash signatures of ``n`` texts. A register that no shingle
    chose takes the next filled one, so short lines compare like long ones."""
    smallest = np.full(n * registers, np.iinfo(np.uint64).max, np.uint64)
    register = (hashes & np.uint64(0xFFFFFFFF)) * np.uint64(registers) >> np.uint64(32)
    np.minimum.at(smallest, text * registers + register.astype(np.int64), hashes >> np.uint64(32))
    smallest = smallest.reshape(n, registers)
    filled = smallest != np.iinfo(np.uint64).max
    source = np.where(np.tile(filled, 2), np.arange(2 * registers), 2 * registers)
    source = np.minimum.accumulate(source[:, ::-1], axis=1)[:, ::-1][:, :registers]
    distance = (source - np.arange(registers)).astype(np.uint64)
    return np.take_along_axis(smallest, source % registers, axis=1) + (distance << np.uint64(32))


def _bands(batches, shingle_bytes: int, bands: int, rows: int):
    for part in slices(map(first_rows, batches), "line", CACHED_BYTES):
        hashes, text = char_shingles(part.column("line"), shingle_bytes)
        values = band_hashes(signatures(hashes, text, part.num_rows, bands * rows), bands)
        offsets = np.arange(len(values) + 1, dtype=np.int32) * bands
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.ListArray.from_arrays(offsets, values.ravel())], ["id", "bands"]
        )


def _lines(docs: DataFrame) -> DataFrame:
    """Lines with any character other than a space, tab or carriage return."""
    numbered = docs.select("doc_id", F.xxhash64("text").alias("row"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    return numbered.where(F.trim(F.col("line"), F.lit(" \t\r")) != "").withColumn("id", F.xxhash64("line"))


def similar_line_groups(
    docs: DataFrame,
    scratch: Scratch,
    shingle_bytes: int = SHINGLE_BYTES,
    threshold: float = THRESHOLD,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Group of every distinct line that is similar to another: ``(id, root)``, where
    ``id`` is ``xxhash64`` of the line."""
    lines = _lines(docs).select("id", "line")

    def contents(ids: DataFrame) -> DataFrame:
        return lines.join(small_side(ids), "id").distinct().toDF("id", "content")

    def fingerprints(column: pa.Array) -> pa.ListArray:
        return fingerprint_lists(*char_shingles(column, shingle_bytes), len(column))

    found = lines.mapInArrow(lambda batches: _bands(batches, shingle_bytes, bands, rows), "id long, bands array<long>")
    return similar_groups(found, contents, threshold, scratch, fingerprints)


def drop_similar_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the lines that repeat an earlier line, plus ``n_lines`` and
    ``n_removed`` (both long).

    Of each component of similar lines in the whole table, the line with the smallest
    (doc_id, line number) stays; null doc_ids come last. Blank lines always stay. Rows
    that repeat both doc_id and text are one document here and lose the same lines. Every
    row stays, with an empty text if all of its lines went; a null text stays null.
    """
    scratch = Scratch(docs.sparkSession)
    groups = small_side(similar_line_groups(docs, scratch, **options))
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "pos", "row")
    placed = _lines(docs).select("id", place.alias("place")).join(groups, "id", "left")
    placed = scratch.save(placed.select(F.coalesce("root", "id").alias("root"), "place"))
    # Most lines stand alone; a plain count finds them before places, which need a sort, are compared.
    shared = scratch.save(placed.groupBy("root").agg(F.count("*").alias("n")).where("n > 1").select("root"))
    repeated = placed.join(small_side(shared), "root")
    first = scratch.save(repeated.groupBy("root").agg(F.min("place").alias("first")))
    gone = placed.join(small_side(first), "root").where("place <> first")
    removed = gone.groupBy(F.col("place.doc_id").alias("_llm_doc"), F.col("place.row").alias("_llm_row")).agg(
        F.collect_set("place.pos").alias("_llm_gone")
    )
    marked = docs.withColumn("_llm_text", F.xxhash64("text")).join(
        removed, F.col("doc_id").eqNullSafe(F.col("_llm_doc")) & (F.col("_llm_text") == F.col("_llm_row")), "left"
    )
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("_llm_gone", i)), "\n")
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    return marked.select(
        *others,
        F.when(F.col("_llm_gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("_llm_gone"), F.lit(0)).cast("long").alias("n_removed"),
    )
