"""A training corpus from raw documents: filter, deduplicate, decontaminate and mix.

Each stage is a function of (spark, docs, data_dir) and returns a DataFrame; ``run``
writes every stage's result to the shared folder and reads it back for the next one.

Columns beyond ``doc_id``, ``text`` and ``source`` pass through all stages unchanged, whatever
their names, except that the last stage sets ``copy``. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wearcast.llm import decontaminate, lines, minhash, mixing, quality
from wearcast.llm.scratch import Scratch
from wearcast.sources.tables import read_table

# Documents below this quality are dropped.
LEAST_QUALITY = 0.3


def _beside(docs: DataFrame, results: list[str], operator: Callable[[DataFrame], DataFrame], added: tuple[str, ...] = ()) -> DataFrame:
    """The rows that ``operator`` makes of ``docs``, with the columns of ``docs`` and those ``added``.

    Columns of ``docs`` that are named like one of the operator's ``results`` are renamed while
    it runs, so that it doesn't replace them.
    """
    aside = {c: f"_llm_own_{c}" for c in docs.columns if c in results}
    columns = [c for c in docs.columns if c not in added]
    done = operator(docs.withColumnsRenamed(aside))
    return done.select(*[aside.get(c, c) for c in columns], *added).toDF(*columns, *added)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, accepts.

    Null and empty texts are judged like any others, and repeated rows alike. Without labels
    every document stays.
    """
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))

    def good(rows: DataFrame) -> DataFrame:
        scored = quality.score_quality(rows, model)
        return scored.where(scored["score"] >= LEAST_QUALITY)

    return _beside(docs, ["score"], good)


def drop_similar_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier line.

    Every row stays: null texts stay null, and a text that loses all lines becomes empty. Rows that
    repeat both doc_id and text lose the same lines.
    """
    return _beside(docs, ["n_lines", "n_removed"], lines.drop_similar_lines)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id.

    Null and empty texts form one group, and of repeated rows one stays.
    """
    return minhash.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those that contain a benchmark item. Null and empty texts contain none."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The copies of documents that a mix of the sources by weight takes, numbered in ``copy``.

    Null is a source of its own. Texts without words are not taken.
    """
    results = ["size", "source_size", "target", "taken"]
    return _beside(docs, results, lambda rows: mixing.mixed_copies(mixing.mix_sources(rows)), ("copy",))


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_similar_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_copies),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    scratch = Scratch(spark)
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir))
    return docs
