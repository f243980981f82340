"""Chat formatting, embeddings and the two classifiers."""

import hashlib
import random

import numpy as np
import pytest

from wearcast.llm import chat, embeddings, quality, queries, toxicity

EVENTS = "conv_id long, turn long, seq long, event string, role string, text string"


def test_events_fold_into_final_messages(spark):
    # Made-up log: a streamed answer, regenerated once, and an edited question.
    log = [
        (1, 0, 1, "message", "user", "helo"),
        (1, 0, 5, "edit", None, "hello"),
        (1, 1, 2, "message", "assistant", ""),
        (1, 1, 3, "delta", None, "Go"),
        (1, 1, 4, "delta", None, " away"),
        (1, 1, 6, "regenerate", None, None),
        (1, 1, 7, "delta", None, "Wel"),
        (1, 1, 8, "delta", None, "come"),
        (None, None, None, "message", None, None),
    ]
    rows = chat.fold_events(spark.createDataFrame(log[::-1], EVENTS)).collect()
    found = {(r.conv_id, r.turn, r.role, r.text) for r in rows}
    assert found == {(1, 0, "user", "hello"), (1, 1, "assistant", "Welcome"), (None, None, "", "")}


def test_formatted_chats_read_back_exactly(spark):
    draw = random.Random(6)
    pieces = ["<|im_end|>", "<|im_start|>", "\n", "<|", "<\\|", "\\", "<\\\\|", "$1", "word", " ", "é", "😀", "assistant"]
    text = lambda: draw.choice([None, "", "".join(draw.choices(pieces, k=6))])
    rows = [(c, t, draw.choice(["user", "assistant", "sys\ntem", None]), text()) for c in range(20) for t in range(6)]
    rows += [(0, 0, *rows[0][2:])]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in queries.chat_digests(table).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in range(20):
        turns = sorted(((t, r or "", x or "") for c, t, r, x in rows if c == conv))
        learned = "".join(x for _, r, x in turns if r == "assistant")
        assert found[conv].n_turns == len(turns)
        assert found[conv].turns_sha256 == digest("".join(f"{r}\n{x}\n" for _, r, x in turns))
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learned), digest(learned))


@pytest.mark.parametrize("block", [7, 4096])
def test_vector_links_match_all_pairs(spark, block):
    draw = np.random.default_rng(8)
    base = draw.normal(size=(12, 16))
    vectors = np.concatenate([base, base[:6] * 3, base[:8] + draw.normal(0, 0.08, (8, 16)), base[:4] + draw.normal(0, 0.25, (4, 16)), base[:2]])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(100 + k, v) for k, v in enumerate(odd)]
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block=block).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    reach = np.linalg.matrix_power(linked.astype(float), len(vectors)) > 0
    for k in range(len(vectors)):
        first = int(np.flatnonzero(reach[k])[0])
        assert (found[k].n_links, found[k].component_id, found[k].kept) == (linked[k].sum() - 1, first, first == k)
    assert [found[100 + k].n_links for k in range(8)] == [0] * 6 + [1, 1]
    assert [found[100 + k].component_id for k in range(8)] == [*range(100, 107), 106]


def prose(draw, n, words):
    return " ".join(draw.choice(words) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: every fourth is shouted nonsense, every fifth holds an insult twice."""
    draw = random.Random(9)
    words = ["".join(draw.choice(["ba", "ko", "ri", "ten", "su", "mel", "do"]) for _ in range(draw.randint(1, 3))) for _ in range(400)]
    docs, labels = [], []
    for k in range(400):
        text = "\n".join(prose(draw, 30, words) for _ in range(draw.randint(1, 6)))
        if k % 4 == 0:
            text = (text[:20].upper() + "!!# ") * 20
        if k % 5 == 0:
            text += draw.choice([" you fathead and wretch", " such a wretch, a fathead"])
        docs.append((k, text, "x"))
        labels.append((k, int(k % 4 > 0), int(k % 5 == 0)))
    docs += [(None, None, None), (401, "", "x"), (401, "", "x"), (402, "w" * 300_000, "x")]
    return spark.createDataFrame(docs, "doc_id long, text string, label string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_on_held_out_texts(labelled):
    docs, labels = labelled
    model = quality.fit_quality(docs, labels.where("doc_id % 3 > 0"))
    rows = quality.score_quality(docs, model).collect()
    assert len(rows) == 404 and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 3 == 0]
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 4 > 0) for r in held_out]) > 0.97


def test_quality_learns_from_words(spark):
    """Made-up texts with the same surface: poor ones take a third of their words from an advertiser's."""
    draw = random.Random(2)
    words = ["".join(draw.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(600)]
    word = lambda poor: draw.choice(words[:30] if poor and draw.random() < 0.3 else words)
    texts = [(k, " ".join(word(k % 3 == 0) for _ in range(draw.randint(80, 400))), int(k % 3 > 0)) for k in range(500)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs, docs.where("doc_id % 5 > 0"))
    held_out = quality.score_quality(docs.where("doc_id % 5 = 0"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.quality > 0) for r in held_out]) > 0.9


def test_toxicity_on_held_out_texts(spark, labelled):
    docs, labels = labelled
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 3 > 0"))
    rows = toxicity.score_toxicity(docs, model).collect()
    assert len(rows) == 404 and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 3 == 0]
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 5 == 0) for r in held_out]) > 0.97
    # Insults with letters put in, dots between or spaced out.
    varied = [(1, "ten su f.a.t.h.e.a.d and wrxetch"), (2, "w r e t c h and fatheaad"), (3, "ten su ri ko")]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(varied, "doc_id long, text string"), model).collect()}
    assert min(scores[1], scores[2]) > 10 * scores[3]


def test_without_labels_or_rows(spark, labelled):
    docs, labels = labelled
    nothing = labels.where("false")
    assert quality.fit_quality(docs, nothing) is None and toxicity.fit_toxicity(docs, nothing) is None
    assert {r.score for r in quality.score_quality(docs, None).collect()} == {0.5}
    assert queries.chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
