"""Near-duplicate documents by ProbMinHash.

Shingles of five words are weighted by ``1 + ln(count)``. Each shingle is a Poisson
process whose rate is its weight; every arrival falls in one register of the
signature, which keeps the earliest. A shingle stops as soon as its next arrival
is later than all registers. Two signatures agree in a register with the
probability Jaccard similarity of the weighted shingle sets, so documents sharing
a band of registers are candidates, and the exact Jaccard similarity of their
shingle sets decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.near import similar_groups
from wearcast.llm.scratch import Scratch, small_side
from wearcast.llm.words import fingerprint_lists, mix, slices, word_shingles

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Enough bands that texts with similar sets meet also where their repeats, and so the weights, differ.
BANDS, ROWS = 40, 5


def weighted_shingles(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles per text with their weights: hash, text index, weight."""
    _, first, counts = np.unique(mix(hashes + text.astype(np.uint64)), return_index=True, return_counts=True)
    return hashes[first], text[first], 1 + np.log(counts)


def signatures(hashes: np.ndarray, text: np.ndarray, weights: np.ndarray, n: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures of ``n`` texts (rows of ``registers`` values)."""
    earliest = np.full(n * registers, np.iinfo(np.uint64).max, np.uint64)
    time = np.zeros(len(hashes))
    state = hashes.copy()
    while len(state):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        uniform = ((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53
        time = time - np.log(uniform) / weights
        # Non-negative floats order like their bits: the time leads, the shingle follows.
        arrival = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32))
        register = (mix(state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, text * registers + register, arrival)
        latest = earliest.reshape(n, registers).max(axis=1)
        open_ = arrival < latest[text]
        hashes, text, weights, time, state = (x[open_] for x in (hashes, text, weights, time, state))
    return (earliest & np.uint64(0xFFFFFFFF)).reshape(n, registers)


def band_hashes(signature: np.ndarray, bands: int) -> np.ndarray:
    """One signed 64-bit hash per band of a signature's registers."""
    parts = signature.reshape(len(signature), bands, signature.shape[1] // bands)
    out = np.arange(1, bands + 1, dtype=np.uint64)[None, :].repeat(len(signature), 0)
    for k in range(parts.shape[2]):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return out.view(np.int64)


def _bands(batches, shingle_words: int, bands: int, rows: int):
    for part in slices(batches):
        _, first = np.unique(part.column("id").to_numpy(), return_index=True)
        part = part.take(pa.array(first))
        hashes, text, weights = weighted_shingles(*word_shingles(part.column("text"), shingle_words))
        with_words, text = np.unique(text, return_inverse=True)
        signature = signatures(hashes, text, weights, len(with_words), bands * rows)
        values = band_hashes(signature, bands)
        offsets = np.arange(len(values) + 1, dtype=np.int32) * bands
        lists = pa.ListArray.from_arrays(offsets, values.ravel())
        yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(with_words)), lists], ["id", "bands"])


def near_duplicate_groups(
    docs: DataFrame,
    scratch: Scratch,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Group of every distinct text that is similar to another: ``(id, root)``, where
    ``id`` is ``xxhash64`` of the text (null counts as empty)."""
    texts = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("id"), F.coalesce("text", F.lit("")).alias("text"))

    def contents(ids: DataFrame) -> DataFrame:
        def lists(batches):
            for part in slices(batches):
                hashes, text = word_shingles(part.column("text"), shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), fingerprint_lists(hashes, text, part.num_rows)], ["id", "content"]
                )

        return texts.join(small_side(ids), "id").distinct().mapInArrow(lists, "id long, content array<int>")

    found = texts.mapInArrow(lambda batches: _bands(batches, shingle_words, bands, rows), "id long, bands array<long>")
    return similar_groups(found, contents, threshold, scratch)


def classify(docs: DataFrame, scratch: Scratch, **options) -> DataFrame:
    """``docs`` with the class of each row: ``_llm_root`` (long), equal for near-duplicates.

    Documents with equal texts share a class, and all null and empty texts form one.
    Repeated rows are copies like any others. Other columns pass unchanged.
    """
    groups = small_side(near_duplicate_groups(docs, scratch, **options).toDF("_llm_id", "_llm_group"))
    return (
        docs.withColumn("_llm_id", F.xxhash64(F.coalesce("text", F.lit(""))))
        .join(groups, "_llm_id", "left")
        .withColumn("_llm_root", F.coalesce("_llm_group", "_llm_id"))
        .drop("_llm_id", "_llm_group")
    )


def near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Class of every document: ``doc_id``, ``class_id`` (smallest doc_id of its
    near-duplicates), ``n_copies`` (rows in the class) and ``kept`` (doc_id = class_id).

    Null doc_ids belong to classes but never name one, unless all of a class are null.
    """
    scratch = Scratch(docs.sparkSession)
    rows = scratch.save(classify(docs, scratch, **options).select("doc_id", F.col("_llm_root").alias("root")))
    classes = scratch.save(rows.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n_copies")))
    return rows.join(classes, "root").select(
        "doc_id", "class_id", "n_copies", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One row of each class of near-duplicates, the one with the smallest doc_id.

    Rows that repeat this doc_id in the same class count as copies, so one is kept.
    """
    scratch = Scratch(docs.sparkSession)
    rows = classify(docs, scratch, **options)
    narrow = scratch.save(rows.select("_llm_root", F.col("doc_id").alias("_llm_doc")))
    classes = narrow.groupBy("_llm_root").agg(F.min("_llm_doc").alias("_llm_first"), F.count("*").alias("_llm_n"))
    copied = small_side(scratch.save(classes.where("_llm_n > 1")))
    firsts = narrow.join(copied, "_llm_root").where("_llm_doc <=> _llm_first").groupBy("_llm_root", "_llm_first")
    firsts = scratch.save(firsts.agg(F.count("*").alias("_llm_rows")))
    marked = rows.join(small_side(firsts), "_llm_root", "left")
    first = F.col("doc_id").eqNullSafe(F.col("_llm_first"))
    kept = marked.where(F.col("_llm_rows").isNull() | (first & (F.col("_llm_rows") == 1)))
    if not firsts.where("_llm_rows > 1").isEmpty():
        kept = kept.union(marked.where(first & (F.col("_llm_rows") > 1)).dropDuplicates(["_llm_root"]))
    return kept.select(docs.columns)
