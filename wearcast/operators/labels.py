"""Lifespans and remaining-life labels.

A training engine runs until it fails, and its largest cycle counts as the
failure. Each reading's remaining useful life (RUL) is that cycle minus the
reading's cycle. Lifespans come from one aggregate with map-side partial
results, so a hot engine never lands whole in one task, and are joined back
through :func:`wearcast.functions.joins.join_per_key`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions.columns import cap_at
from wearcast.functions.joins import join_per_key
from wearcast.schema import CYCLE, DEFAULT_CAP, LABEL, UNIT


def unit_lifespans(runs: DataFrame) -> DataFrame:
    """One row per unit: ``max_cycle``, its largest cycle (not its row count)."""
    return (
        runs.where(F.col(UNIT).isNotNull())
        .groupBy(UNIT)
        .agg(F.max(CYCLE).alias("max_cycle"))
    )


def attach_lifespan(runs: DataFrame, lifespans: DataFrame | None = None) -> DataFrame:
    """Every reading with ``max_cycle`` of its unit; rows with a NULL unit drop out."""
    lifespans = unit_lifespans(runs) if lifespans is None else lifespans
    return join_per_key(runs.where(F.col(UNIT).isNotNull()), lifespans, [UNIT])


def rul_label(runs: DataFrame, cap: int | None = None, label: str = LABEL) -> DataFrame:
    """Add ``label``: the unit's last cycle minus this cycle, capped when ``cap`` is given."""
    joined = attach_lifespan(runs)
    rul = (F.col("max_cycle") - F.col(CYCLE)).cast("bigint")
    if cap is not None:
        rul = cap_at(rul, cap)
    ordered = [c for c in runs.columns] + [label]
    return joined.withColumn(label, rul).select(*ordered)


def rul_cap(labelled: DataFrame, cap: int = DEFAULT_CAP, label: str = LABEL) -> DataFrame:
    """Cap an existing label at ``cap``, keeping NULL as NULL."""
    return labelled.withColumn(label, cap_at(label, cap))


def label_preview(labelled: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` labelled rows by unit then cycle, ranked from 1."""
    top = labelled.select(UNIT, CYCLE, LABEL).orderBy(UNIT, CYCLE).limit(n)
    w = Window.orderBy(UNIT, CYCLE)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), UNIT, CYCLE, LABEL)


def lifespan_stats(lifespans: DataFrame) -> DataFrame:
    """Unit count and mean, minimum and maximum lifespan, each unit once."""
    return lifespans.agg(
        F.count(F.lit(1)).alias("n_units"),
        F.avg("max_cycle").alias("mean_life"),
        F.min("max_cycle").alias("min_life"),
        F.max("max_cycle").alias("max_life"),
    )


def longest_lived(lifespans: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` units by lifespan, ties broken by unit number."""
    top = lifespans.orderBy(F.col("max_cycle").desc(), F.col(UNIT)).limit(n)
    w = Window.orderBy(F.col("max_cycle").desc(), F.col(UNIT))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), UNIT, "max_cycle")


def cycle_gaps(runs: DataFrame) -> DataFrame:
    """Per unit: last cycle, distinct cycles, and cycles in 1..last without a reading.

    Distinct cycles are found by grouping on (unit, cycle), a key with no hot
    values, before the per-unit count.
    """
    per_cycle = runs.where(F.col(UNIT).isNotNull()).select(UNIT, CYCLE).distinct()
    in_range = (F.col(CYCLE) >= 1)
    per_unit = per_cycle.groupBy(UNIT).agg(
        F.max(CYCLE).alias("max_cycle"),
        F.count(F.lit(1)).alias("distinct_cycles"),
        F.count_if(in_range).alias("_in_range"),
    )
    return per_unit.select(
        UNIT,
        "max_cycle",
        "distinct_cycles",
        (F.col("max_cycle") - F.col("_in_range")).alias("missing_cycles"),
    )
