"""Exact deduplication against plain Python dictionaries."""

import random

from wearcast.llm import digests, queries
from wearcast.llm.digests import DigestIndex
from wearcast.session import shared_dir

TEXTS = [None, "", " ", "a", "A", "a ", "é", "é", "long " * 50_000, "tail"]


def by_row(table):
    return sorted((tuple(r) for r in table.collect()), key=repr)


def new_index(spark, name, buckets=4):
    return DigestIndex(spark, f"{shared_dir(spark)}/{name}-{random.getrandbits(60)}", buckets=buckets)


def test_largest_id_of_equal_texts_stays(spark):
    draw = random.Random(3)
    docs = [(k, draw.choice(TEXTS), "x") for k in draw.sample(range(-50, 500), 200)]
    table = spark.createDataFrame(docs, "doc_id long, text string, digest string")
    groups = {}
    for doc, text, _ in docs:
        groups.setdefault(text or "", []).append(doc)
    expected = {d: (max(g), len(g), d == max(g)) for g in groups.values() for d in g}
    found = new_index(spark, "digests").add(table)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.collect()} == expected


def test_later_batches_are_held_against_earlier_ones(spark):
    index = new_index(spark, "batches")
    batch = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    first = batch([(1, "a"), (5, "a"), (2, "b")])
    before = by_row(index.add(first))
    again = DigestIndex(spark, index.path)
    assert again.buckets == 4
    assert by_row(again.add(first)) == before
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in again.add(batch([(9, "a"), (7, "c"), (8, "c")])).collect()}
    assert found == {9: (5, 1, False), 7: (8, 2, False), 8: (8, 2, True)}
    assert sorted(r.keep_id for r in again.read().collect()) == [2, 5, 8]


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(3, "a"), (3, "a"), (None, "a"), (None, "b"), (None, "b")]
    found = new_index(spark, "odd").add(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 0, 2, False), (0, 0, 2, True), (0, 3, 3, False), (3, 3, 3, False), (3, 3, 3, True),
    ]
    assert not new_index(spark, "none").add(spark.createDataFrame([], "doc_id long, text string")).collect()


def test_frequent_and_rare_texts_join_alike(spark, monkeypatch):
    rows = [(k, "same" if k % 3 else f"own {k % 40}") for k in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    results = []
    for part in (1, 20, 10_000):
        monkeypatch.setattr(digests, "FREQUENT_PART", part)
        results.append(by_row(new_index(spark, "parts").add(table)))
    assert results[0] == results[1] == results[2] and len(results[0]) == 300


def test_new_texts_meet_the_index_without_shuffling_it(spark):
    index = new_index(spark, "plan", buckets=16)
    index.add(spark.createDataFrame([(1, "a")], "doc_id long, text string"))
    texts = spark.createDataFrame([(b"x",)], "digest binary").repartition(index.buckets, "digest")
    plan = texts.join(index.read().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1
