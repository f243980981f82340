"""Column expressions shared by the operators. All stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NULL where the value is NaN, the value otherwise."""
    x = col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def is_missing(c) -> Column:
    """True when a cell is NULL or NaN."""
    x = col(c)
    return x.isNull() | F.isnan(x)


def normalize_zero(c) -> Column:
    """Map -0.0 to 0.0 so that both count as one value."""
    x = col(c)
    return F.when(x == F.lit(0.0), F.lit(0.0)).otherwise(x)


def cap_at(c, cap: int) -> Column:
    """Upper bound that keeps NULL as NULL (``least`` would turn NULL into the cap)."""
    x = col(c)
    return F.when(x > F.lit(cap), F.lit(cap).cast("bigint")).otherwise(x)


def linear_combination(coefficients: dict, intercept: float) -> Column:
    """``intercept + sum(coef * column)``; NULL when any input is NULL."""
    expr = F.lit(float(intercept))
    for name, coef in coefficients.items():
        expr = expr + F.lit(float(coef)) * F.col(name)
    return expr


def spread(df):
    """``df`` spread over at least the cluster's default parallelism.

    Large inputs already arrive in many splits and are returned as they are;
    a table read from few files is round-robin repartitioned so that heavy
    per-row work before the first shuffle uses every core.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
