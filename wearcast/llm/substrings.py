"""Removal of repeated passages by level-wise doubling.

To find repeated windows of 20 words, windows of half that length are counted first,
and only those that repeat are extended to full length. Of the half-length windows
inside a full one, the one with the smallest hash stands for it; equal windows choose
the same one, so about one in six words needs counting. Full windows then meet under
the hash of that half window, and every occurrence but the earliest is removed. Full
windows around a very common half window meet under hashes of their own, so they are
spread over all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.scratch import Scratch
from wearcast.llm.words import mix, slices, text_bytes, window_hashes, word_hashes

WINDOW = 20
# Size of the filter of repeated half windows: 8 MB, whatever the input. When it fills up,
# more windows are shuffled, and the result stays the same.
FILTER_BITS = 26
# A half window is common from this many occurrences on.
COMMON = 10_000
COMMON_BITS = 22
LAST_ID = 2**63 - 1


def _windows(part: pa.RecordBatch, size: int):
    """Full windows of a slice: start word, text index, hash, and start and hash of the half
    window that stands for each; then the text index of every word."""
    words, text = word_hashes(*text_bytes(part.column("text")))
    full, whole = window_hashes(words, text, size)
    half, _ = window_hashes(words, text, size // 2)
    starts = np.flatnonzero(whole)
    if not len(starts):
        return starts, starts, full[:0], starts, half[:0], text
    inside = np.lib.stride_tricks.sliding_window_view(half, size - size // 2 + 1)
    chosen = starts + inside[starts].argmin(axis=1)
    return starts, text[starts], full[starts], chosen, half[chosen], text


def _half_windows(batches, size: int):
    for part in slices(batches):
        _, _, _, chosen, half, _ = _windows(part, size)
        # Neighbouring windows mostly share their half window, which counts once.
        new = np.ones(len(half), bool)
        new[1:] = chosen[1:] != chosen[:-1]
        values, counts = np.unique(half[new], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["half", "n"])


def _runs(doc, row, start):
    """Consecutive starts of one text joined: index of each run's first entry, and lengths."""
    new = np.ones(len(start), bool)
    new[1:] = (row[1:] != row[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(start)))


def _later(window, doc, start):
    """Which windows, sorted by place, equal one at an earlier place."""
    _, first, back = np.unique(window, return_index=True, return_inverse=True)
    first = first[back]
    return (doc != doc[first]) | (start != start[first])


def _found(half, doc, row, start, n, offsets, values):
    lists = pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))
    columns = [pa.array(half), pa.array(doc), pa.array(row), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))]
    return pa.RecordBatch.from_arrays([*columns, lists], ["half", "doc", "row", "start", "n", "windows"])


def _holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a bit set of :func:`_filter` may hold; equal hashes get equal answers."""
    spot = hashes & np.uint64(len(bits) * 64 - 1)
    return (bits[(spot >> np.uint64(6)).astype(np.int64)] >> (spot & np.uint64(63))) & np.uint64(1) == 1


def _candidates(batches, size: int, repeated: np.ndarray, common: np.ndarray):
    """Windows whose half window repeats. Those that repeat an earlier one of the same
    slice are settled here (no ``windows``), so a passage that fills a third of the
    corpus leaves each slice once."""
    for part in slices(batches):
        starts, text, full, _, half, text_of_word = _windows(part, size)
        hit = _holds(repeated, half)
        starts, text, full, half = starts[hit], text[hit], full[hit], half[hit]
        begin = np.searchsorted(text_of_word, np.arange(part.num_rows))
        doc, row = part.column("doc").to_numpy()[text], part.column("row").to_numpy()[text]
        start = starts - begin[text]
        order = np.lexsort((start, row, doc))
        doc, row, start, full, half = (x[order] for x in (doc, row, start, full, half))
        later = _later(full, doc, start)
        first, n = _runs(doc[later], row[later], start[later])
        yield _found(row[later][first], doc[later][first], row[later][first], start[later][first], n, np.zeros(len(n) + 1), full[:0])
        doc, row, start, full, half = (x[~later] for x in (doc, row, start, full, half))
        half = np.where(_holds(common, half), full, half)
        # One row per half window, with the full windows that it stands for.
        first, _ = _runs(doc, mix(row.view(np.uint64) ^ half), start)
        offsets = np.append(first, len(start))
        yield _found(half[first].view(np.int64), doc[first], row[first], start[first], np.diff(offsets), offsets, full)


def _settle(batches):
    """Runs of windows that repeat an earlier one, from candidates sorted by half window
    and place. Only the distinct windows of the last half window are carried over."""
    carried = None
    for batch in batches:
        half, doc, row, start, n = (batch.column(k).to_numpy() for k in range(5))
        lists = batch.column(5)
        sizes = np.diff(lists.offsets.to_numpy())
        settled = sizes == 0
        yield pa.RecordBatch.from_arrays([pa.array(x[settled]) for x in (doc, row, start, n)], ["doc", "row", "start", "n"])
        entry = np.repeat(np.arange(len(half)), sizes)
        within = np.arange(len(entry)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        rows = (half[entry], lists.flatten().to_numpy(), doc[entry], row[entry], start[entry] + within)
        fresh = np.ones(len(entry), bool)
        if carried is not None:
            fresh = np.append(np.zeros(len(carried[0]), bool), fresh)
            rows = tuple(np.concatenate(x) for x in zip(carried, rows, strict=True))
        if not len(fresh):
            continue
        halves, window, docs, texts, starts = rows
        out = _later(window, docs, starts) & fresh
        first, length = _runs(docs[out], texts[out], starts[out])
        found = (docs[out][first], texts[out][first], starts[out][first].astype(np.int32), length.astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["doc", "row", "start", "n"])
        last = np.flatnonzero(halves == halves[-1])
        _, keep = np.unique(window[last], return_index=True)
        carried = tuple(x[last[np.sort(keep)]] for x in rows)


def _filter(repeated: DataFrame, bits: int) -> np.ndarray:
    """Bit set of the hashes in ``repeated``, of fixed size."""
    spot = F.col("half").bitwiseAND(F.lit((1 << bits) - 1))
    words = repeated.groupBy(F.shiftright(spot, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(half & 63 as int))")).alias("set")
    )
    table, out = words.toArrow(), np.zeros(1 << (bits - 6), np.uint64)
    out[table.column("word").to_numpy()] = table.column("set").to_numpy().view(np.uint64)
    return out


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, filter_bits: int = FILTER_BITS, common: int = COMMON
) -> DataFrame:
    """``docs`` with ``kept`` (string), ``n_words`` and ``n_removed`` (long).

    A word is removed if some window of ``window`` words covers it whose word sequence
    also starts earlier: in a document with a smaller doc_id, or earlier in the same one.
    Windows are judged on the given texts. ``kept`` joins the remaining words by single
    spaces. Null texts have no words, texts under ``window`` words lose none, null
    doc_ids come last, and rows that share a doc_id are one document. Existing columns
    of these three names are replaced, all others pass unchanged.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    texts = docs.select(
        F.coalesce("doc_id", F.lit(LAST_ID)).cast("long").alias("doc"), F.xxhash64("text").alias("row"), "text"
    )
    counted = texts.select("text").mapInArrow(lambda batches: _half_windows(batches, window), "half long, n long")
    repeated = scratch.save(counted.groupBy("half").agg(F.sum("n").alias("n")).where("n > 1"))
    known = spark.sparkContext.broadcast((_filter(repeated, filter_bits), _filter(repeated.where(F.col("n") >= common), COMMON_BITS)))
    columns = "half long, doc long, row long, start int, n int, windows array<long>"
    runs = (
        texts.mapInArrow(lambda batches: _candidates(batches, window, *known.value), columns)
        .repartition("half")
        .sortWithinPartitions("half", "doc", "start", "row")
        .mapInArrow(_settle, "doc long, row long, start int, n int")
        .groupBy("doc", "row")
        .agg(F.collect_list(F.struct("start", "n")).alias("_llm_runs"))
    )
    others = [c for c in docs.columns if c not in ("kept", "n_words", "n_removed")]
    marked = (
        docs.select(*others, F.coalesce("doc_id", F.lit(LAST_ID)).cast("long").alias("_llm_doc"), F.xxhash64("text").alias("_llm_row"))
        .join(runs.withColumnsRenamed({"doc": "_llm_doc", "row": "_llm_row"}), ["_llm_doc", "_llm_row"], "left")
        .select(*others, "_llm_runs")
    )
    schema = docs.select(*others).schema.add("kept", "string").add("n_words", "long").add("n_removed", "long")

    def cut(batches):
        for part in slices(batches):
            kept, n_words, n_removed = [], [], []
            for text, runs in zip(part.column("text"), part.column("_llm_runs"), strict=True):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if runs.is_valid:
                    stays = np.ones(len(words), bool)
                    for run in runs.as_py():
                        stays[run["start"] : run["start"] + run["n"] + window - 1] = False
                    words = [words[k] for k in np.flatnonzero(stays)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            columns = [*part.columns[:-1], pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return marked.mapInArrow(cut, schema)
