"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table in a shared folder, bucketed and sorted by the SHA-256 digest
of each text that was ever kept. A new batch is reduced to its distinct digests, these are
sort-merge anti-joined with the index, whose buckets need no shuffle, and what remains is
appended. Documents themselves are read once and only their digests travel.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm.scratch import Scratch

# A bucket of this many digests takes about 160 MB.
TEXTS_PER_BUCKET = 4_000_000
LEAST_BUCKETS = 16
# A text with more than one in this many rows of a batch is joined by broadcast: at most
# this many texts can be so frequent. All other texts fit in one task.
FREQUENT_PART = 10_000


def text_digest(text: str = "text") -> Column:
    """Binary SHA-256 digest of a text in UTF-8; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))


class DigestIndex:
    """The texts kept so far, one row ``digest, keep_id`` each, at ``path``.

    A new index gets buckets for the ``expected`` number of texts, unless ``buckets`` names
    their number; an existing index keeps its own.
    """

    def __init__(self, spark: SparkSession, path: str, expected: int = 0, buckets: int | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        self.table = "digests_" + hashlib.sha1(self.path.encode()).hexdigest()[:16]
        try:
            self.buckets = spark.read.parquet(f"{self.path}/layout").first()["buckets"]
        except AnalysisException:
            self.buckets = buckets or max(LEAST_BUCKETS, -(-expected // TEXTS_PER_BUCKET))
            spark.range(1).select(F.lit(self.buckets).alias("buckets")).write.parquet(f"{self.path}/layout")
        # The session's catalogue may not know an index that another session made.
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}/digests'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def _append(self, rows: DataFrame) -> None:
        writer = rows.repartition(self.buckets, "digest").write.mode("append").format("parquet")
        writer.bucketBy(self.buckets, "digest").sortBy("digest").option("path", f"{self.path}/digests").saveAsTable(self.table)
        self.spark.catalog.refreshTable(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Add a batch of documents ``doc_id, text`` and decide on each of its rows.

        Returns ``doc_id, digest, keep_id, group_size, kept``. Texts are equal if no character
        differs. A text that the index holds stays with the document it belongs to
        (``keep_id``); of a new text's rows the one with the largest doc_id stays. ``group_size``
        counts the batch's rows with the text. Adding a batch again gives the same result,
        so a job that failed midway can be rerun.

        A null text is an empty one. Of rows that repeat a doc_id and text one is kept. A null
        doc_id is smaller than all others. Other columns are ignored, and an empty batch gives
        no rows.
        """
        scratch = Scratch(self.spark)
        rows = scratch.save(docs.select("doc_id", text_digest().alias("digest")).withColumn("_row", F.monotonically_increasing_id()))
        texts = scratch.save(
            rows.groupBy("digest").agg(F.max(F.struct("doc_id", "_row")).alias("_last"), F.count("*").alias("group_size"))
        )
        fresh = texts.repartition(self.buckets, "digest").join(self.read().hint("merge"), "digest", "left_anti")
        self._append(fresh.select("digest", F.col("_last.doc_id").alias("keep_id")))
        owned = scratch.save(texts.repartition(self.buckets, "digest").join(self.read().hint("merge"), "digest"))
        scratch.remove(texts)

        frequent = F.col("group_size") > F.lit(rows.count() / FREQUENT_PART)
        few = F.broadcast(owned.where(frequent))
        often = rows.join(few, "digest")
        seldom = rows.join(few.select("digest"), "digest", "left_anti").join(owned.where(~frequent), "digest")
        kept = F.col("keep_id").eqNullSafe(F.col("doc_id")) & (F.col("_row") == F.col("_last._row"))
        return often.unionByName(seldom).select("doc_id", "digest", "keep_id", "group_size", kept.alias("kept"))
