"""Groups of similar items from the buckets of locality-sensitive signatures.

Shared by line and document deduplication. Pairs are never expanded within a
crowded bucket: its members are compared with the bucket's smallest and largest
member first, and only members that these comparisons leave apart are compared
with all others, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.components import connected_components
from wearcast.llm.scratch import Scratch, small_side
from wearcast.llm.words import CACHED_BYTES, mix, slices

BLOCK = 256


def similar_groups(
    signed: DataFrame,
    contents: Callable[[DataFrame], DataFrame],
    threshold: float,
    scratch: Scratch,
    fingerprints: Callable[[pa.Array], pa.ListArray] | None = None,
    block: int = BLOCK,
) -> DataFrame:
    """Smallest id of the group of each item that is similar to another: ``(id, root)``.

    ``signed`` has each item's long ``id`` and, in ``bands``, the array of buckets (longs) that
    it falls in. ``contents`` takes a table of ids and returns ``(id, content)``. A content is
    the list of the item's distinct fingerprints, or a text that ``fingerprints`` turns into
    that list; short texts take less room than their lists. Two items that share a
    bucket are linked if the Jaccard similarity of their fingerprints is at least
    ``threshold``; groups are the connected components of all such links.
    """
    signed = scratch.save(signed)
    bands = signed.select(F.explode("bands").alias("band"), "id")
    buckets = scratch.save(
        bands.groupBy("band").agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.count("*").alias("n")).where("lo < hi")
    )
    crowded = small_side(buckets.where("n > 2"))
    members = scratch.save(bands.join(crowded, "band").select("band", "id", "lo", "hi").distinct())
    scratch.remove(signed)
    pairs = scratch.save(
        buckets.select("lo", "hi")
        .union(members.select("lo", "id"))
        .union(members.select("id", "hi"))
        .toDF("a", "b")
        .where("a < b")
        .distinct()
    )
    ids = scratch.save(pairs.select("a").union(pairs.select("b")).union(members.select("id")).toDF("id").distinct())
    features = scratch.save(contents(ids).toDF("id", "content"))
    both = pairs.join(features.toDF("a", "_a"), "a").join(features.toDF("b", "_b"), "b")
    links = scratch.save(_similar_pairs(both, threshold, fingerprints))
    roots = connected_components(links, scratch)
    missed = scratch.save(_missed_links(members, roots, features, threshold, fingerprints, block, scratch))
    if not missed.isEmpty():
        roots = connected_components(roots.toDF("a", "b").union(missed), scratch)
    scratch.remove(buckets, members, pairs, ids, features, links, missed)
    return roots


def _similar_pairs(
    both: DataFrame, threshold: float, fingerprints: Callable[[pa.Array], pa.ListArray] | None
) -> DataFrame:
    """The pairs ``(a, b)`` whose contents ``_a`` and ``_b`` are similar."""
    if fingerprints is None:
        counted = both.withColumn("_n", F.size(F.array_intersect("_a", "_b")))
        alike = F.col("_n") >= F.lit(threshold) * (F.size("_a") + F.size("_b") - F.col("_n"))
        return counted.where(alike).select("a", "b")

    def similar(batches):
        for part in slices(batches, "_a", CACHED_BYTES):
            one, other = (_row_keys(_lists_by_id(part.column(c), part.column(f"_{c}"), fingerprints)) for c in ("a", "b"))
            keys = np.sort(np.concatenate([one, other]), kind="stable")
            common, first, second = (
                np.bincount((k >> np.uint64(32)).astype(np.int64), minlength=part.num_rows)
                for k in (keys[1:][keys[1:] == keys[:-1]], one, other)
            )
            yield part.select(["a", "b"]).filter(pa.array(common >= threshold * (first + second - common)))

    return both.select("a", "b", "_a", "_b").mapInArrow(similar, "a long, b long")


def _lists_by_id(ids: pa.Array, content: pa.Array, fingerprints: Callable[[pa.Array], pa.ListArray]) -> pa.ListArray:
    """Fingerprints of each row's content, worked out once for each id."""
    _, first, place = np.unique(ids.to_numpy(), return_index=True, return_inverse=True)
    return fingerprints(content.take(pa.array(first))).take(pa.array(place))


def _row_keys(lists: pa.ListArray) -> np.ndarray:
    """Row number (upper half) and fingerprint (lower half) of every list element."""
    row = np.repeat(np.arange(len(lists), dtype=np.uint64), np.diff(lists.offsets.to_numpy()))
    return (row << np.uint64(32)) | lists.flatten().to_numpy().view(np.uint32)


def _missed_links(
    members: DataFrame,
    roots: DataFrame,
    features: DataFrame,
    threshold: float,
    fingerprints: Callable[[pa.Array], pa.ListArray] | None,
    block: int,
    scratch: Scratch,
) -> DataFrame:
    """Links between different groups inside crowded buckets, as pairs of group roots."""
    placed = scratch.save(
        members.join(roots, "id", "left").select("band", "id", F.coalesce("root", "id").alias("root"))
    )
    apart = (
        placed.groupBy("band")
        .agg(
            F.min("root").alias("_lo"),
            F.max("root").alias("_hi"),
            F.count("*").alias("_n"),
            F.bit_xor(F.xxhash64("id")).alias("_members"),
        )
        .where("_lo < _hi and _n > 3")
        # Similar items often meet in several buckets; equal buckets are compared once.
        .groupBy("_lo", "_hi", "_n", "_members")
        .agg(F.min("band").alias("band"))
        .select("band", F.ceil(F.col("_n") / block).cast("int").alias("_blocks"))
    )
    apart = scratch.save(apart)
    own = F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int")
    tiles = F.transform(
        F.sequence(F.lit(0), F.col("_blocks") - 1),
        lambda x: F.struct(F.least(x, F.col("_own")).alias("i"), F.greatest(x, F.col("_own")).alias("j")),
    )
    dealt = (
        placed.join(small_side(apart), "band")
        .withColumn("_own", own)
        .select("id", "root", F.explode(tiles).alias("_t"), "band")
        .select("id", "root", F.xxhash64("band", "_t.i", "_t.j").alias("tile"))
        .join(features, "id")
        .select("tile", "root", "content")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )

    def link(batches):
        for tile in by_tile(batches):
            content = tile.column("content").combine_chunks()
            shingles = content if fingerprints is None else fingerprints(content)
            found = _similar_roots(tile.column("root").to_numpy(), shingles, threshold)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["a", "b"])

    return dealt.mapInArrow(link, "a long, b long").distinct()


def by_tile(batches):
    """Rows of one tile at a time from batches sorted by tile."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        keys = rest.column("tile").to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        start = 0
        for cut in cuts:
            yield rest.slice(start, cut - start)
            start = cut
        rest = rest.slice(start)
    if rest is not None and rest.num_rows:
        yield rest


def _similar_roots(roots: np.ndarray, shingles: pa.ListArray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different roots with at least one similar pair of items."""
    if len(np.unique(roots)) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sizes = np.diff(shingles.offsets.to_numpy())
    row = np.repeat(np.arange(len(roots), dtype=np.uint64), sizes)
    keys = np.sort((shingles.flatten().to_numpy().view(np.uint32).astype(np.uint64) << np.uint64(32)) | row)
    row, value = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), keys >> np.uint64(32)
    begin = np.flatnonzero(np.append(True, value[1:] != value[:-1])[: len(value)])
    if not len(begin):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Only fingerprints found under two or more roots add to what different groups have in common.
    shared = np.flatnonzero(np.minimum.reduceat(roots[row], begin) < np.maximum.reduceat(roots[row], begin))
    # Fingerprints that the same items hold make one column with a weight.
    holders = np.bitwise_xor.reduceat(mix(row.astype(np.uint64) + np.uint64(1)), begin)[shared]
    _, values, weight = np.unique(holders, return_index=True, return_counts=True)
    values = shared[values]
    held_by = np.diff(np.append(begin, len(row)))[values]
    column = np.repeat(np.arange(len(values)), held_by)
    row = row[np.arange(len(column)) + np.repeat(begin[values] - np.cumsum(held_by) + held_by, held_by)]
    common = np.zeros((len(roots), len(roots)), np.float32)
    width = 4096
    for start in range(0, len(values), width):
        lo, hi = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(roots), min(width, len(values) - start)), np.float32)
        held[row[lo:hi], column[lo:hi] - start] = 1
        common += (held * weight[start : start + width].astype(np.float32)) @ held.T
    alike = (common > 0) & (common >= threshold * (sizes[:, None] + sizes[None, :] - common))
    i, j = np.nonzero(alike & (roots[:, None] < roots[None, :]))
    found = np.unique(np.stack([roots[i], roots[j]], axis=1), axis=0)
    return np.ascontiguousarray(found[:, 0]), np.ascontiguousarray(found[:, 1])
