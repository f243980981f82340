"""Documents that contain test items, also paraphrased or edited.

The rare word triples of a test item are its seeds. How common a triple is, is counted over all
documents but those that look like copies of the item, since an item that leaked into many
documents makes its own triples common. Where a document shares a seed with an item, the
passage around it is aligned with the item by Smith-Waterman, and the share of the best
possible score tells whether it is a copy. Passages that hold too few of
the item's words to reach the least score are not aligned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.scratch import Scratch, small_side
from wearcast.llm.words import mix, slices, text_bytes, window_hashes, word_hashes

SEED_WORDS = 3
# A triple is common if over this many times as many documents have it as have the item's median
# triple, so at least half of an item's triples are seeds.
COMMON_TIMES = 8
# Documents with this share of an item's triples look like copies of it.
COPY_SHARE = 0.2
THRESHOLD = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
# Words of test items that are searched for at once (some 100 MB a task); more items take further passes.
ITEM_WORDS = 2_000_000
# Shared seeds of documents and items that are held at once.
SHARED_SEEDS = 1_000_000

# ASCII punctuation as spaces.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32


def folded_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every word, without punctuation."""
    data, offsets = text_bytes(column)
    return word_hashes(_FOLD[data], offsets)


class Items:
    """Test items with their word triples, sorted for lookup."""

    def __init__(self, ids: list, texts: pa.Array):
        self.ids = ids
        self.words, item = folded_words(texts)
        self.begin = np.searchsorted(item, np.arange(len(ids) + 1))
        size = min(SEED_WORDS, len(self.words))
        hashes, whole = window_hashes(self.words, item, max(size, 1))
        self.place = np.flatnonzero(whole)
        self.item, self.seed = item[self.place], hashes[self.place]
        order = np.argsort(self.seed, kind="stable")
        self._keep(order)

    def _keep(self, chosen: np.ndarray) -> None:
        self.place, self.item, self.seed = self.place[chosen], self.item[chosen], self.seed[chosen]
        self.known = np.zeros(1 << 24, bool)
        self.known[(self.seed & np.uint64(0xFFFFFF)).astype(np.int64)] = True

    def keep_rare(self, counts: np.ndarray) -> None:
        """Leave only the seeds that are rare, given the number of documents that have each."""
        order = np.lexsort((counts, self.item))
        begin = np.searchsorted(self.item[order], np.arange(len(self.ids) + 1))
        middle = np.minimum((begin[:-1] + begin[1:]) // 2, max(len(order) - 1, 0))
        usual = np.maximum(counts[order][middle], 1) if len(order) else np.ones(len(self.ids), np.int64)
        self._keep(np.flatnonzero(counts <= COMMON_TIMES * usual[self.item]))

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Positions in ``hashes`` that hold a seed."""
        at = np.flatnonzero(self.known[(hashes & np.uint64(0xFFFFFF)).astype(np.int64)])
        if not len(self.seed):
            return at[:0]
        spot = np.minimum(np.searchsorted(self.seed, hashes[at]), len(self.seed) - 1)
        return at[self.seed[spot] == hashes[at]]


def align(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Best local alignment scores of the rows of ``a`` with those of ``b``; 0 pads ``a``, 1 pads ``b``."""
    width = np.arange(b.shape[1] + 1)
    row, best = np.zeros((len(a), b.shape[1] + 1), np.int32), np.zeros(len(a), np.int32)
    for k in range(a.shape[1]):
        new = np.zeros_like(row)
        new[:, 1:] = np.maximum(row[:, :-1] + np.where(a[:, k : k + 1] == b, MATCH, MISMATCH), row[:, 1:] + GAP)
        new = np.maximum(new, 0)
        # Gaps along the row: the best earlier score less one gap per step.
        row = (np.maximum.accumulate(new - GAP * width, axis=1) + GAP * width).astype(np.int32)
        best = np.maximum(best, row.max(axis=1))
    return best


def word_share(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words of the rows of ``a`` the rows of ``b`` have; each can match once at most."""
    return sum((a[:, k : k + 1] == b).any(axis=1).astype(np.int32) for k in range(a.shape[1]))


def triple_counts(part: pa.RecordBatch, items: Items) -> np.ndarray:
    """How many texts of a slice have each triple of an item but don't look like copies of the item."""
    words, text = folded_words(part.column("text"))
    hashes, whole = window_hashes(words, text, SEED_WORDS)
    at = items.hits(hashes)
    at = at[whole[at]]
    # Each triple once a text, in the order of the texts.
    at = np.sort(at[np.unique(mix(hashes[at] + mix(text[at].astype(np.uint64))), return_index=True)[1]])
    lo, hi = np.searchsorted(items.seed, hashes[at]), np.searchsorted(items.seed, hashes[at], "right")
    counts = np.zeros(len(items.seed), np.int64)
    # Parts end with a text, so that all that it shares with an item is seen at once.
    before = np.append(0, np.cumsum(hi - lo))[np.searchsorted(text[at], text[at])] // SHARED_SEEDS
    edges = [0, *(np.flatnonzero(np.diff(before)) + 1), len(at)]
    for begin, end in zip(edges, edges[1:], strict=False):
        n = (hi - lo)[begin:end]
        shared = np.repeat(lo[begin:end] - np.cumsum(n) + n, n) + np.arange(n.sum())
        item = items.item[shared]
        _, pair, held = np.unique(np.repeat(text[at[begin:end]], n) * len(items.ids) + item, return_inverse=True, return_counts=True)
        triples = np.maximum(np.diff(items.begin)[item] - SEED_WORDS + 1, 1)
        counts += np.bincount(shared[held[pair] < COPY_SHARE * triples], minlength=len(counts))
    return counts


def _passages(at: np.ndarray, hashes: np.ndarray, text: np.ndarray, items: Items):
    """Text index, item index and diagonal of the passages around shared seeds, in parts."""
    lo, hi = np.searchsorted(items.seed, hashes[at]), np.searchsorted(items.seed, hashes[at], "right")
    part = np.cumsum(hi - lo) // SHARED_SEEDS
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(at)]
    for begin, end in zip(edges, edges[1:], strict=False):
        first, n = lo[begin:end], (hi - lo)[begin:end]
        shared = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        place, item = np.repeat(at[begin:end], n), items.item[shared]
        # Seeds on nearly the same diagonal belong to one passage.
        step = np.maximum(4, np.diff(items.begin)[item] // 4)
        diagonal = (place - items.place[shared] + items.begin[item]) // step
        yield np.unique(np.stack([text[place], item, diagonal], axis=1), axis=0)


def _matches(part: pa.RecordBatch, items: Items, threshold: float):
    """Text index, item index and score of every copy in a slice."""
    words, text = folded_words(part.column("text"))
    hashes, whole = window_hashes(words, text, SEED_WORDS)
    at = items.hits(hashes)
    begin = np.searchsorted(text, np.arange(part.num_rows + 1))
    found = [np.zeros((0, 3))]
    for passages in _passages(at[whole[at]], hashes, text, items):
        passages = passages[np.argsort(np.diff(items.begin)[passages[:, 1]], kind="stable")]
        for k in range(0, len(passages), 512):
            doc, item, diagonal = passages[k : k + 512].T
            length = np.diff(items.begin)[item]
            step = np.maximum(4, length // 4)
            start = np.maximum(diagonal * step - step, begin[doc])
            end = np.minimum(diagonal * step + length + 2 * step, begin[doc + 1])
            across, along = np.arange(length.max()), np.arange((end - start).max())
            a = np.where(across < length[:, None], items.words[np.minimum(items.begin[item][:, None] + across, len(items.words) - 1)], np.uint64(0))
            b = np.where(along < (end - start)[:, None], words[np.minimum(start[:, None] + along, len(words) - 1)], np.uint64(1))
            # The score cannot exceed the share of the item's words that the passage has.
            able = word_share(a, b) / length >= threshold
            score = align(a[able], b[able]) / (MATCH * length[able])
            found.append(np.stack([doc[able], item[able], score], axis=1)[score >= threshold])
    return np.concatenate(found)


def _corpus_counts(texts: DataFrame, items: Items) -> np.ndarray:
    """The sum of :func:`triple_counts` over all texts. There are no more numbers than words in ``items``."""
    sent = texts.sparkSession.sparkContext.broadcast(items)

    def count(batches):
        total = np.zeros(len(sent.value.seed), np.int64)
        for part in slices(batches):
            total += triple_counts(part, sent.value)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["seed", "n"])

    found = texts.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).toArrow()
    sent.unpersist()
    counts = np.zeros(len(items.seed), np.int64)
    counts[found.column("seed").to_numpy()] = found.column("n").to_numpy()
    return counts


def benchmark_copies(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD, item_words: int = ITEM_WORDS) -> DataFrame:
    """Documents with a copy of a test item: ``doc_id, item_id, score, text_hash``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. ``score`` is the
    share of the alignment score that the whole item would reach (1 for an exact copy), at
    least ``threshold``; the best one counts for each pair. Case and ASCII punctuation make
    no difference. Null texts match nothing, and neither do items under three words.
    Rows that repeat doc_id and text are reported once. ``text_hash`` is ``xxhash64(text)``.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    # Capitals also make "ß" and "SS" alike, and both forms of a small sigma.
    items = scratch.save(benchmark.where("text is not null").select("item_id", F.upper("text").alias("text")))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = 1 + total // (4 * item_words)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.upper("text").alias("text"))
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    found = None
    for group in range(groups):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).toArrow().combine_chunks()
        held = Items(table.column("item_id").to_pylist(), pa.concat_arrays(table.column("text").chunks or [pa.array([], pa.string())]))
        held.keep_rare(_corpus_counts(texts, held))
        sent = spark.sparkContext.broadcast(held)

        def search(batches, sent=sent):
            for part in slices(batches):
                match = _matches(part, sent.value, threshold)
                rows = pa.array(match[:, 0].astype(np.int64))
                item = pa.array([sent.value.ids[int(k)] for k in match[:, 1]], table.schema.field("item_id").type)
                columns = [part.column("doc_id").take(rows), item, pa.array(match[:, 2]), part.column("text_hash").take(rows)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "score", "text_hash"])

        matches = texts.mapInArrow(search, f"doc_id {doc_type}, item_id {item_type}, score double, text_hash long")
        found = matches if found is None else found.union(matches)
    return found.groupBy("doc_id", "item_id", "text_hash").agg(F.max("score").alias("score")).select("doc_id", "item_id", "score", "text_hash")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that contain a copy of a test item."""
    scratch = Scratch(docs.sparkSession)
    found = benchmark_copies(docs, benchmark, **options).select(F.col("text_hash").alias("_llm_text")).distinct()
    marked = docs.withColumn("_llm_text", F.xxhash64("text"))
    return marked.join(small_side(scratch.save(found)), "_llm_text", "left_anti").select(docs.columns)
