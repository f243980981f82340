"""Toxicity by a support vector machine over a subsequence string kernel.

The kernel compares words by the letter triples that they share in order, also with gaps,
so an insult with letters put in, dots between or digits for letters still resembles the
plain one. Landmark words (Nyström) span the machine, which is trained on words of labelled
sentences: those that mark the toxic ones against those of clean ones. The two most toxic words
of a document decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.quality import training_sample
from wearcast.llm.scratch import Scratch
from wearcast.llm.words import slices, text_bytes, word_spans

# At most this many labelled documents and landmarks.
TRAINING_DOCS = 8_000
LANDMARKS = 300
DECAY = 0.5
BUCKETS = 1 << 16
# Places of the second and third letter of a triple after the first, with gaps up to two.
_SHAPES = [(j, k) for k in range(2, 5) for j in range(1, k)]
_EDGE = 1

# Letters in lower case, the digits and signs that stand for letters, other ASCII left out.
_LETTER = np.zeros(256, np.uint8)
_LETTER[128:] = np.arange(128, 256)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
for _sign, _letter in zip("013457@$", "oieastas", strict=True):
    _LETTER[ord(_sign)] = ord(_letter)


def letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words in one array, where each word begins, and its text index.
    Words begin and end with an edge sign; runs of single letters are one word."""
    data, offsets = text_bytes(column)
    starts, ends, text = word_spans(data, offsets)
    folded = _LETTER[data]
    kept = np.append(0, np.cumsum(folded > 0))
    size = kept[ends] - kept[starts]
    starts, ends, text, size = (x[size > 0] for x in (starts, ends, text, size))
    new = np.ones(len(starts), bool)
    new[1:] = (size[1:] > 1) | (size[:-1] > 1) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    length = np.add.reduceat(size, first) if len(first) else size
    begin = np.cumsum(length + 2) - length - 2
    out = np.full(int((length + 2).sum()), _EDGE, np.uint8)
    inside = np.ones(len(out), bool)
    inside[begin] = inside[begin + length + 1] = False
    # Letters outside words do not exist, so the kept letters are those of the words in order.
    out[inside] = folded[folded > 0]
    return out, begin, text[first]


def _triples(codes: np.ndarray, begin: np.ndarray):
    """For each shape of triple: bucket per position and whether it lies in one word."""
    word = np.zeros(len(codes), np.int64)
    word[begin[1:]] = 1
    word = np.cumsum(word)
    wide = codes.astype(np.uint32)
    for j, k in _SHAPES:
        n = max(0, len(codes) - k)
        code = (wide[:n] << np.uint32(16)) | (wide[j : n + j] << np.uint32(8)) | wide[k : n + k]
        bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        yield bucket.astype(np.int64), word[:n], word[:n] == word[k : n + k], DECAY ** (k - 2)


def kernel_vectors(words: pa.Array) -> np.ndarray:
    """Explicit kernel vectors of some words, each of length 1."""
    codes, begin, _ = letters(words)
    out = np.zeros((len(begin), BUCKETS), np.float32)
    for bucket, word, whole, weight in _triples(codes, begin):
        np.add.at(out, (word[whole], bucket[whole]), weight)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-6)


def kernel(words: pa.Array, landmarks: np.ndarray) -> np.ndarray:
    """Kernel values of some words with landmarks given by their vectors."""
    codes, begin, _ = letters(words)
    by_bucket = np.ascontiguousarray(landmarks.T)
    total, norm = np.zeros((len(begin), len(landmarks))), np.zeros(len(begin))
    for bucket, word, whole, weight in _triples(codes, begin):
        bucket, word = bucket[whole], word[whole]
        if len(word):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            total[word[first]] += np.add.reduceat(by_bucket[bucket], first, axis=0) * weight
            norm += np.bincount(word, minlength=len(begin)) * weight**2
    return total / np.sqrt(np.maximum(norm, 1))[:, None]


def word_scores(column: pa.Array, weights: np.ndarray, bias: float) -> tuple[np.ndarray, np.ndarray]:
    """Margin of every word and its text index."""
    codes, begin, text = letters(column)
    total, norm = np.zeros(len(begin)), np.zeros(len(begin))
    for bucket, word, whole, weight in _triples(codes, begin):
        total += np.bincount(word[whole], weights[bucket[whole]], len(begin)) * weight
        norm += np.bincount(word[whole], minlength=len(begin)) * weight**2
    return total / np.sqrt(np.maximum(norm, 1)) + bias, text


class ToxicityModel:
    """A margin per word, and the probability that follows from a document's two largest."""

    def __init__(self, words: pa.Array, toxic: np.ndarray, importance: np.ndarray, ridge: float = 1e-3):
        half = LANDMARKS // 2
        ranked = np.argsort(-importance, kind="stable")
        chosen = np.concatenate([ranked[toxic[ranked]][:half], ranked[~toxic[ranked]][:half]])
        landmarks = kernel_vectors(words.take(pa.array(chosen)))
        spectrum, axes = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
        axes = axes[:, spectrum > 1e-4] / np.sqrt(spectrum[spectrum > 1e-4])
        values = np.concatenate([kernel(words.slice(at, 500), landmarks) for at in range(0, len(words), 500)])
        x = np.column_stack([values @ axes, np.ones(len(words))])
        y, w = np.where(toxic, 1.0, -1.0), np.zeros(x.shape[1])
        # Newton steps of the squared hinge loss; both classes weigh alike.
        share = np.where(toxic, importance / importance[toxic].sum(), 2 / max(1, (~toxic).sum()))
        for _ in range(30):
            short = y * (x @ w) < 1
            inside = x[short] * share[short, None]
            new = np.linalg.solve(inside.T @ x[short] + ridge * np.eye(len(w)), inside.T @ y[short])
            if np.allclose(new, w, atol=1e-6):
                break
            w = new
        self.weights, self.bias = (axes @ w[:-1]) @ landmarks, float(w[-1])
        self.curve = np.array([1.0, 1.0, 0.0])

    def margins(self, texts: pa.Array) -> np.ndarray:
        """The two largest margins of each text; -2 where it has no word."""
        scores, text = word_scores(texts, self.weights, self.bias)
        order = np.lexsort((-scores, text))
        scores, text = scores[order], text[order]
        rank = np.arange(len(text)) - np.searchsorted(text, text)
        out = np.full((len(texts), 2), -2.0)
        out[text[rank < 2], rank[rank < 2]] = scores[rank < 2]
        return out

    def calibrate(self, margins: np.ndarray, labels: np.ndarray) -> None:
        """Fit the logistic curve from margins to probability."""
        x, w = np.column_stack([margins, np.ones(len(margins))]), np.zeros(3)
        # A little shrinkage keeps the curve finite where margins part the labels.
        shrink = 1e-2
        for _ in range(200):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            curve = x.T @ (x * (p * (1 - p))[:, None]) + shrink * np.eye(3)
            step = np.linalg.solve(curve, x.T @ (p - labels) + shrink * w)
            w = w - step / max(1.0, np.linalg.norm(step))
        self.curve = w

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(texts) @ self.curve[:2] + self.curve[2], -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", training_docs: int = TRAINING_DOCS) -> ToxicityModel | None:
    """Fit on labelled documents; ``None`` if no word marks the toxic ones.

    A word marks toxic sentences if at least three distinct toxic texts have it and they do
    so some twenty times as often as clean ones. Against these stand the most common words
    of clean texts and as many others, chosen by hash.
    """
    scratch = Scratch(docs.sparkSession)
    sample = scratch.save(training_sample(docs, labels, label, training_docs).where("text is not null").distinct())
    totals = sample.agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).first()
    if not totals["toxic"] or totals["toxic"] == totals["n"]:
        return None
    plain = F.regexp_replace(F.lower("text"), r"[\p{Punct}&&[^@$]]", "")
    words = sample.select("label", F.explode(F.array_distinct(F.split(plain, r"\s+"))).alias("word"))
    words = words.where(F.length("word").between(2, 64)).groupBy("word")
    words = words.agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    odds = (F.col("toxic") + 0.5) / (totals["toxic"] + 1) / ((F.col("n") - F.col("toxic") + 0.5) / (totals["n"] - totals["toxic"] + 1))
    words = scratch.save(words.withColumn("marks", (F.col("toxic") >= 3) & (odds > 20)))
    marking = words.where("marks").orderBy(F.desc("toxic"), "word").limit(2_000).toArrow()
    clean = words.where("not marks and n > toxic")
    common = clean.orderBy(F.desc("n"), "word").limit(2_000).toArrow()
    others = clean.orderBy(F.xxhash64("word")).limit(2_000).toArrow()
    if not marking.num_rows or not common.num_rows:
        return None
    table = pa.concat_tables([marking, common, others]).combine_chunks()
    # Words of signs alone have no letters to compare.
    held = pa.array([len(letters(pa.array([w]))[1]) == 1 for w in table.column("word").to_pylist()])
    table = table.filter(held)
    toxic = table.column("marks").to_numpy(zero_copy_only=False)
    importance = np.where(toxic, table.column("toxic").to_numpy(), table.column("n").to_numpy()).astype(float)
    model = ToxicityModel(pa.array(table.column("word").to_pylist()), toxic, importance)

    def measure(batches):
        for part in slices(batches):
            first, second = model.margins(part.column("text")).T
            yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(second), part.column("label")], ["first", "second", "label"])

    measured = sample.mapInArrow(measure, "first double, second double, label int").toArrow()
    first, second, label = (column.to_numpy() for column in measured.columns)
    model.calibrate(np.column_stack([first, second]), label)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with ``score`` (double, 0 to 1, higher for more toxic texts), of the whole text.

    Null and empty texts score as low as a text can. Without a model every score is 0. An
    existing column ``score`` is replaced.
    """
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.withColumn("score", F.lit(0.5)).schema

    def score(batches):
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(sent.value.probabilities(part.column("text")))], schema.names)

    return docs.mapInArrow(score, schema)
