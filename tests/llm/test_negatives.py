"""Hard negatives against brute force over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearcast.llm import negatives
from wearcast.llm.scratch import Scratch

SCHEMA = "vec_id long, embedding array<double>, label int, id string"


def all_pairs(ids, vectors, labels, anchors):
    whole = np.floor(256 * vectors).astype(np.int64)
    scores = whole @ whole.T
    found = set()
    for a in np.flatnonzero(anchors):
        order = sorted(range(len(ids)), key=lambda k: (-scores[a, k], ids[k]))
        positives = [k for k in order if labels[k] == labels[a] and k != a][:5]
        for p in positives:
            fit = [k for k in order if labels[k] != labels[a] and 30 * scores[a, p] <= 100 * scores[a, k] <= 90 * scores[a, p]]
            found |= {(ids[a], ids[p], r, ids[k], scores[a, p], scores[a, k]) for r, k in enumerate(fit[:10], 1)}
    return found


@pytest.mark.parametrize("probed, cell, block", [(1, 256, 16_384), (40, 4, 16_384), (40, 16, 5)])
def test_search_equals_all_pairs(spark, monkeypatch, probed, cell, block):
    monkeypatch.setattr(negatives, "CELL_ROWS", cell)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    draw = np.random.default_rng(cell + block)
    centres = draw.normal(size=(6, 7))
    vectors = np.concatenate([centres[draw.integers(0, 6, 250)] + draw.normal(0, 0.4, (250, 7)), np.repeat(centres[:1], 60, axis=0)])
    labels, ids = draw.integers(0, 4, len(vectors)), draw.permutation(1000)[: len(vectors)]
    rows = [(int(i), v.tolist(), int(x), "x") for i, v, x in zip(ids, vectors, labels, strict=True)]
    odd = [(2000, None, 1), (2010, [1.0] * 7, None), (None, [1.0] * 7, 1), (2020, [float("nan")] * 7, 1), (2030, [1.0, None] * 3, 2)]
    table = spark.createDataFrame(rows + rows[:3] + [(*r, None) for r in odd], SCHEMA)
    found = negatives.hard_negatives(table, F.col("vec_id") % 5 == 0, probed_rows=probed).collect()
    expected = all_pairs(ids, vectors, labels, ids % 5 == 0)
    assert len(found) == len(expected) > 500 and {tuple(r) for r in found} == expected


def test_few_and_no_rows(spark):
    rows = [(0, [1.0, 1.0], 1, ""), (1, [1.0], 1, ""), (2, [0.5, 0.0], 2, ""), (3, [], 2, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    every = F.col("vec_id") == 0
    assert [tuple(r) for r in negatives.hard_negatives(table, every).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert not negatives.hard_negatives(table.where("vec_id = 0"), every).collect()
    assert not negatives.hard_negatives(table.where("vec_id > 9"), every).collect()


def test_visits_of_cells_are_never_broadcast(spark, monkeypatch):
    searches, save = [], Scratch.save

    def noted(self, df):
        if "rank" in df.columns:
            searches.append(df._jdf.queryExecution().executedPlan().toString())
        return save(self, df)

    monkeypatch.setattr(Scratch, "save", noted)
    rows = [(i, [float(i % 7), 1.0], i % 3, "") for i in range(60)]
    assert negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).count()
    assert len(searches) == 2 and not any("Broadcast" in plan for plan in searches)
