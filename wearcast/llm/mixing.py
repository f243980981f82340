"""Mixing sources to target weights within an exact budget of words.

Every document gets a random key from a keyed hash. Within a source, the keys are cut
into ranges, word counts are summed range by range, and only the range in which the
source's budget ends is sorted to find the key at the cut. Documents below that key are
taken, so the documents themselves are never shuffled. A budget above the source's size
repeats whole epochs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.llm.scratch import Scratch, small_side

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
# Ranges of keys per source; a task sorts one of them.
RANGE_BITS = 14
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text) -> Column:
    """Number of words between spaces and ``\\t\\n\\v\\f\\r``; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, total_share: float = 1.0, max_epochs: int = MAX_EPOCHS, weights=WEIGHTS) -> DataFrame:
    """Add ``target`` (double) to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and share
    ``total_share`` of all words by weight. A target stops at ``max_epochs`` times its
    source's size; what is left over is shared by weight among the others. Only one row
    per source is ordered here.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))) + 1)
    limit = F.col("source_size") * F.lit(float(max_epochs))
    # The sources that reach their limit first come first; the level is the words per
    # unit of weight that the sources from here on would get.
    filling = everything.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("_budget") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(
        filling.rowsBetween(0, Window.unboundedFollowing)
    )
    open_level = F.max(F.when(F.col("_level") * F.col("_weight") < F.col("_limit"), F.col("_level"))).over(everything)
    return (
        sources.withColumns({"_weight": weight, "_limit": limit})
        .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(total_share)))
        .withColumn("_level", level)
        .withColumn("_open", open_level)
        .withColumn("target", F.least("_limit", F.coalesce(F.col("_open") * F.col("_weight"), F.col("_limit"))))
        .drop("_weight", "_limit", "_budget", "_level", "_open")
    )


def _cuts(sized: DataFrame, total_share: float, max_epochs: int, weights, range_bits: int) -> DataFrame:
    """Per source its size, target, whole epochs, and the key and words at the cut."""
    scratch = Scratch(sized.sparkSession)
    sized = scratch.save(sized.withColumn("part", F.shiftright("key", 64 - range_bits)))
    parts = scratch.save(sized.groupBy("source", "part").agg(F.sum("size").alias("words")))
    sizes = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, total_share, max_epochs, weights)
    wanted = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn("rest", wanted - F.col("epochs") * F.col("source_size"))
    targets = scratch.save(targets)
    budget = small_side(targets.select(F.col("source").alias("_source"), "rest"))
    same = F.col("source").eqNullSafe(F.col("_source"))

    def at_cut(rows: DataFrame, order: str) -> DataFrame:
        """The row of each source in which the running sum of words passes the rest."""
        earlier = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        summed = rows.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        return summed.where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))

    part = at_cut(parts.join(budget, same).drop("_source"), "part")
    part = part.select(F.col("source").alias("_source"), F.col("part").alias("_part"), (F.col("rest") - F.col("before")).alias("rest"))
    inside = sized.join(small_side(scratch.save(part)), same & (F.col("part") == F.col("_part")))
    keys = inside.groupBy("source", "key", "rest").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    cut = at_cut(keys, "key").select(
        F.col("source").alias("_source"),
        F.col("key").alias("cut_key"),
        F.floor((F.col("rest") - F.col("before")) / F.col("rows")).alias("cut_words"),
    )
    return scratch.save(targets.join(cut, same, "left").drop("_source", "rest"))


def mix_sources(
    docs: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    weights=WEIGHTS,
    seed: int = 17,
    range_bits: int = RANGE_BITS,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken`` (words that the mix
    takes of the document, repeats counted).

    A source's ``taken`` adds up to its target in whole words: the document at the cut
    gives only its first words (repeated rows there share them evenly). Null texts have no
    words, and null is a source of its own. Reruns give the same mix. Existing columns of
    the four names are replaced.
    """
    others = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken")]
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select("source", key.alias("key"), word_count("text").alias("size"))
    cuts = _cuts(sized, total_share, max_epochs, weights, range_bits)
    cuts = cuts.withColumnsRenamed({c: f"_llm_{c}" for c in cuts.columns})
    rows = docs.select(*others, key.alias("_llm_key"), word_count("text").alias("size"))
    extra = (
        F.when(F.col("_llm_key") < F.col("_llm_cut_key"), F.col("size"))
        .when(F.col("_llm_key") == F.col("_llm_cut_key"), F.col("_llm_cut_words"))
        .otherwise(0)
    )
    return rows.join(small_side(cuts), F.col("source").eqNullSafe(F.col("_llm_source"))).select(
        *others,
        "size",
        F.col("_llm_source_size").alias("source_size"),
        F.col("_llm_target").alias("target"),
        (F.col("_llm_epochs") * F.col("size") + extra).cast("long").alias("taken"),
    )


def mixed_copies(mixed: DataFrame) -> DataFrame:
    """The rows that a mix feeds to training: each document once per epoch that takes it,
    with ``copy`` (1, 2, ...); a copy at a source's cut has only its first words, joined
    by spaces."""
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    words = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size"))
    first = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, words.cast("int")), " ")
    others = [c for c in mixed.columns if c not in ("text", "copy", "size", "source_size", "target", "taken")]
    exploded = mixed.where("taken > 0").drop("copy").withColumn("copy", F.explode(copies))
    return exploded.select(*others, F.when(words == F.col("size"), F.col("text")).otherwise(first).alias("text"), "copy")
