"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Each passage is described by its words and pairs of
neighbouring words, hashed into columns, and by surface statistics, and encoded by a small network; a gated attention layer, trained from document labels alone,
weighs the passages, and the weighted sum of their codes gives the document's score. So a
document is judged by the passages that matter, at any length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.words import _BYTE, mix, slices, span_hashes, text_bytes, word_spans

PASSAGE_WORDS = 100
# The network is fitted on at most this many labelled documents, chosen by hash.
TRAINING_DOCS = 2_000

# Columns that the words and word pairs of a passage are hashed into.
WORD_COLUMNS = 256
STATISTICS = 16
COLUMNS = STATISTICS + WORD_COLUMNS
# Weight of a word column beside a statistic; many equal columns would be learned by heart.
WORD_WEIGHT = 0.3

_CLASSES = np.zeros((6, 256), np.uint8)
_CLASSES[0, 65:91] = 1  # capitals
_CLASSES[1, 97:123] = 1  # small letters
_CLASSES[2, 48:58] = 1  # digits
_CLASSES[3, [ord(c) for c in ".,;:'\"-()?"]] = 1  # common punctuation
_CLASSES[4, [ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = 1  # symbols
_CLASSES[5, 128:] = 1  # letters beyond ASCII


def passages(column: pa.Array, size: int = PASSAGE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Description of every passage and the index of its text. A text without words is one
    passage of zeros."""
    data, offsets = text_bytes(column)
    starts, ends, text = word_spans(data, offsets)
    number = np.arange(len(starts)) - np.searchsorted(text, text)
    new = np.ones(len(starts), bool)
    new[1:] = (text[1:] != text[:-1]) | (number[1:] % size == 0)
    first = np.flatnonzero(new)
    empty = np.setdiff1d(np.arange(len(column)), text)
    passage = np.cumsum(new) - 1
    n = np.diff(np.append(first, len(starts)))
    features = np.zeros((len(first) + len(empty), COLUMNS))
    if len(first):
        hashes = span_hashes(_BYTE[data], starts, ends)
        _, once, counts = np.unique(mix(hashes + passage.astype(np.uint64)), return_index=True, return_counts=True)
        top = np.zeros(len(first))
        np.maximum.at(top, passage[once], counts)
        same = np.append(False, (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1]))
        pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:] + passage[1:].astype(np.uint64))
        _, pair_once = np.unique(pairs, return_index=True)
        length = np.add.reduceat(ends - starts, first)
        columns = [np.add.reduceat(table[data], starts[first], dtype=np.int64) / length for table in _CLASSES]
        closing = _CLASSES[:, data[ends - 1]]
        total = lambda flags: np.bincount(passage, flags, len(first)) / n
        columns += [np.log1p(n), length / n, np.bincount(passage[once], minlength=len(first)) / n, top / n, total(same)]
        columns += [np.bincount(passage[1:][pair_once], minlength=len(first)) / n, total(closing[3]), total(closing[4])]
        columns += [total(ends - starts <= 2), total(_CLASSES[0, data[starts]])]
        features[: len(first), :STATISTICS] = np.stack(columns, axis=1)
        features[: len(first), STATISTICS:] = _hashed_words(hashes, passage, n)
    return features, np.concatenate([text[first], empty]).astype(np.int64)


def _hashed_words(hashes: np.ndarray, passage: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Words and word pairs of each passage, added up with hashed signs in hashed columns."""
    inside = passage[1:] == passage[:-1]
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])[inside]
    terms, owner = np.concatenate([hashes, pairs]), np.concatenate([passage, passage[1:][inside]])
    column = (terms >> np.uint64(8)) % np.uint64(WORD_COLUMNS)
    sign = np.where(terms & np.uint64(1), 1.0, -1.0)
    sums = np.bincount(owner * WORD_COLUMNS + column.astype(np.int64), sign, len(n) * WORD_COLUMNS)
    return sums.reshape(-1, WORD_COLUMNS) / np.sqrt(n)[:, None]


class AttentionModel:
    """Gated attention over passage codes, with a logistic output."""

    def __init__(self, bags: list[np.ndarray], labels: np.ndarray, codes: int = 24, gates: int = 12, steps: int = 250, seed: int = 3):
        rows, bag = np.concatenate(bags), np.repeat(np.arange(len(bags)), [len(b) for b in bags])
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
        self.scale[STATISTICS:] /= WORD_WEIGHT
        draw = np.random.default_rng(seed)
        shapes = {"encode": (rows.shape[1] + 1, codes), "tanh": (codes, gates), "gate": (codes, gates), "attend": (gates,), "out": (codes + 1,)}
        self.w = {k: draw.normal(0, 0.3, s) for k, s in shapes.items()}
        moments = {k: (np.zeros(s), np.zeros(s)) for k, s in shapes.items()}
        for step in range(1, steps + 1):
            for k, g in self._gradients(rows, bag, labels).items():
                m, v = moments[k]
                g = g + 1e-4 * self.w[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g**2 - v)
                self.w[k] -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def _forward(self, rows: np.ndarray, bag: np.ndarray, n: int):
        x = np.clip((rows - self.mean) / self.scale, -8, 8)
        x = np.column_stack([x, np.ones(len(x))])
        code = np.tanh(x @ self.w["encode"])
        t, g = np.tanh(code @ self.w["tanh"]), 1 / (1 + np.exp(-code @ self.w["gate"]))
        weight = np.exp(np.clip((t * g) @ self.w["attend"], -30, 30))
        share = weight / np.bincount(bag, weight, n)[bag]
        pooled = np.stack([np.bincount(bag, share * c, n) for c in code.T], axis=1)
        score = 1 / (1 + np.exp(-(pooled @ self.w["out"][:-1] + self.w["out"][-1])))
        return x, code, t, g, share, pooled, score

    def _gradients(self, rows, bag, labels):
        x, code, t, g, share, pooled, score = self._forward(rows, bag, len(labels))
        error = (score - labels) / len(labels)
        back = error[bag, None] * self.w["out"][:-1]
        attention = share * ((code - pooled[bag]) * back).sum(axis=1)
        gated = attention[:, None] * self.w["attend"]
        d_t, d_g = gated * g * (1 - t**2), gated * t * g * (1 - g)
        d_code = share[:, None] * back + d_t @ self.w["tanh"].T + d_g @ self.w["gate"].T
        return {
            "encode": x.T @ (d_code * (1 - code**2)),
            "tanh": code.T @ d_t,
            "gate": code.T @ d_g,
            "attend": (t * g).T @ attention,
            "out": np.append(pooled.T @ error, error.sum()),
        }

    def score(self, rows: np.ndarray, bag: np.ndarray, n: int) -> np.ndarray:
        """Scores of ``n`` bags, each with at least one row."""
        return self._forward(rows, bag, n)[-1]


def training_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """``text`` and label of at most ``size`` labelled documents, chosen by a hash of the
    document so that reruns agree. Null labels and null doc_ids are left out."""
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = known.groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", training_docs: int = TRAINING_DOCS) -> AttentionModel | None:
    """Fit on labelled documents; ``None`` if there are none."""

    def describe(batches):
        for part in slices(batches):
            rows, text = passages(part.column("text"))
            order = np.argsort(text, kind="stable")
            offsets = np.searchsorted(text[order], np.arange(part.num_rows + 1)) * rows.shape[1]
            lists = pa.ListArray.from_arrays(offsets.astype(np.int32), rows[order].ravel())
            yield pa.RecordBatch.from_arrays([lists, part.column("label")], ["rows", "label"])

    table = training_sample(docs, labels, label, training_docs).mapInArrow(describe, "rows array<double>, label int").toArrow()
    if not table.num_rows:
        return None
    bags = [np.asarray(x.values).reshape(-1, COLUMNS) for x in table.column("rows")]
    return AttentionModel(bags, table.column("label").to_numpy().astype(float))


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """``docs`` with ``score`` (double, 0 to 1, higher for better texts), of the whole text.

    Null and empty texts are scored as one empty passage. Without a model every score is
    0.5. An existing column ``score`` is replaced.
    """
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.withColumn("score", F.lit(0.5)).schema

    def score(batches):
        for part in slices(batches):
            values = sent.value.score(*passages(part.column("text")), part.num_rows)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(values)], schema.names)

    return docs.mapInArrow(score, schema)
