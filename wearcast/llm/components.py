"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Smallest id reachable from each linked id: ``(id, root)``, both long.

    ``links`` has long columns ``a`` and ``b``. This is union-find in rounds: every
    id joins its smallest neighbour, pointers are doubled until each id points to
    the root of its tree, and the links are contracted to the roots, until none is
    left. A round leaves at most half the ids, also of long chains.
    Minima are aggregated before the shuffle, and both sides of each join are
    written tables, so a hub with a third of all links is split by adaptive
    execution. No component is gathered anywhere. An empty graph gives no rows.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = scratch.save(links.where("a <> b").select(low.alias("a"), high.alias("b")).distinct())
    levels = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        joined = scratch.save(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), "a").alias("root")))
        joined = _point_to_roots(joined, scratch)
        levels.append(joined)
        contracted = (
            links.join(joined.select(F.col("id").alias("a"), F.col("root").alias("_a")), "a")
            .join(joined.select(F.col("id").alias("b"), F.col("root").alias("_b")), "b")
            .where("_a <> _b")
            .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
            .distinct()
        )
        done, links = links, scratch.save(contracted)
        scratch.remove(done)
    if not levels:
        return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    roots = levels.pop()
    while levels:
        below, above = levels.pop(), roots
        further = above.select(F.col("id").alias("root"), F.col("root").alias("_further"))
        roots = scratch.save(
            below.join(further, "root", "left").select("id", F.coalesce("_further", "root").alias("root"))
        )
        scratch.remove(below, above)
    return roots


def _point_to_roots(joined: DataFrame, scratch: Scratch) -> DataFrame:
    """``(id, root)`` with every pointer followed to its end."""
    while True:
        further = joined.select(F.col("id").alias("root"), F.col("root").alias("_further"))
        moved = joined.join(further, "root")
        if moved.where("_further <> root").isEmpty():
            return joined
        before, joined = joined, scratch.save(moved.select("id", F.col("_further").alias("root")))
        scratch.remove(before)
