"""The corpus pipeline on documents with planted faults, made up for the test."""

import random

import corpus_pipeline

CLASHING = ("score", "n_lines", "n_removed", "size", "source_size", "target", "taken", "copy")


def prose(draw, words, n):
    return " ".join(" ".join(draw.choices(words, k=12)).capitalize() + "." for _ in range(n))


def test_planted_documents_go_and_clean_ones_stay(spark, tmp_path):
    draw = random.Random(8)
    words = ["".join(draw.choice("aeioubcdlmnrst") for _ in range(draw.randint(2, 9))) for _ in range(3000)]
    items = [prose(draw, words, 4) for _ in range(3)]
    good = {k: prose(draw, words, 10) for k in range(60)}
    junk = {100 + k: " ".join(draw.choices(["$$$", "###", "BUY", "!!!", "12345"], k=120)) for k in range(60)}
    shared = prose(draw, words, 1)
    planted = {
        200: good[1].replace(good[1].split()[40], "other", 1),  # an edited copy
        201: good[2],  # an exact copy
        202: f"{prose(draw, words, 5)} {items[0]} {prose(draw, words, 5)}",  # a benchmark item
        203: f"{prose(draw, words, 9)}\n{shared}",
        204: f"{prose(draw, words, 9)}\n{shared}",  # a repeated line
    }
    texts = {**good, **junk, **planted}
    rows = [(k, text, "web", *[f"{c} {k}" for c in CLASHING]) for k, text in texts.items()]
    columns = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k in good), 0) for k in [*good, *junk]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"]: r for r in found}
    # A single source is taken once and whole.
    assert len(found) == len(kept) and set(kept) == {*good, 203, 204}
    assert kept[203]["text"] == texts[203] and kept[204]["text"] == texts[204].split("\n")[0]
    assert all(kept[k]["text"] == text for k, text in good.items())
    assert all(r[c] == f"{c} {k}" for k, r in kept.items() for c in CLASHING if c != "copy")
    assert {r["copy"] for r in found} == {1}


def test_stages_accept_odd_rows_and_empty_tables(spark, tmp_path):
    rows = [(1, "a b c", None), (1, "a b c", None), (None, None, None), (2, "", "web"), (3, "word " * 40_000, "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    counts = {}
    for name, stage in corpus_pipeline.STAGES:
        counts[name] = stage(spark, docs, str(tmp_path)).count()
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    assert [counts[k] for k in ("quality", "lines", "near_duplicates", "benchmark")] == [5, 5, 3, 5]
