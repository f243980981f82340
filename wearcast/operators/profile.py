"""Profiling: shapes, missing cells, column info, statistics and distinct values.

Every profile is one aggregate pass over the table whose single result row is
turned into one row per column with ``inline``, so nothing but the final,
column-sized result ever leaves the executors. Tables are expected with NaN
already read as NULL (see :mod:`wearcast.sources.tables`).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.functions.columns import normalize_zero, spread
from wearcast.functions.order import BUCKETS, ranked_values
from wearcast.schema import KEYS

QUARTILES = (0.25, 0.5, 0.75)


def struct_rows(one_row: DataFrame, structs) -> DataFrame:
    """Turn a one-row aggregate into one row per struct, on the executors."""
    return one_row.select(F.inline(F.array(*structs)))


def column_counts(df: DataFrame) -> DataFrame:
    """One row: ``_rows`` and, per column ``i``, ``m{i}`` its missing (NULL) cells."""
    return df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(df.columns)],
    )


def shape_from_counts(table_name: str, counts: DataFrame, n_columns: int) -> DataFrame:
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.col("_rows").cast("bigint").alias("n_rows"),
        F.lit(n_columns).cast("int").alias("n_columns"),
    )


def missing_from_counts(table_name: str, counts: DataFrame, columns) -> DataFrame:
    columns = list(columns)
    total = sum((F.col(f"m{i}") for i in range(len(columns))), F.lit(0))
    return struct_rows(
        counts.withColumn("_total", total),
        [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"m{i}").cast("bigint").alias("missing"),
                F.col("_total").cast("bigint").alias("table_missing"),
            )
            for i, c in enumerate(columns)
        ],
    )


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of each named table."""
    out = None
    for name, df in tables.items():
        part = shape_from_counts(name, df.agg(F.count(F.lit(1)).alias("_rows")), len(df.columns))
        out = part if out is None else out.unionByName(part)
    return out


def missing_values(table_name: str, df: DataFrame) -> DataFrame:
    """Missing (NULL) cells per column, with the table total on every row."""
    return missing_from_counts(table_name, column_counts(df), df.columns)


def column_info(df: DataFrame) -> DataFrame:
    """Position from 1, name, Spark type name and filled-cell count per column."""
    cols = df.schema.fields
    counts = df.agg(*[F.count(f.name).alias(f"n{i}") for i, f in enumerate(cols)])
    return struct_rows(
        counts,
        [
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"n{i}").cast("bigint").alias("non_null"),
            )
            for i, f in enumerate(cols)
        ],
    )


def describe_columns(df: DataFrame, columns=None) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column.

    The moments come from one aggregate pass. The quartiles are exact, with
    linear interpolation between neighbouring ranks, and come from
    :func:`exact_quantiles`, which never holds a column's values in one task.
    """
    columns = list(columns or df.columns)
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    one = spread(df.select(*columns)).agg(*aggs)
    moments = struct_rows(
        one,
        [
            F.struct(
                F.lit(i).alias("_pos"),
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("count"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"std{i}").alias("std"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ],
    )
    known = {r["column_name"]: (r["count"], r["min"], r["max"]) for r in moments.collect()}
    quartiles = exact_quantiles(df, columns, QUARTILES, stats=known)
    return (
        moments.join(F.broadcast(quartiles), "column_name", "left")
        .orderBy("_pos")
        .select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")
    )


def exact_quantiles(df: DataFrame, columns=None, probs=QUARTILES, stats: dict | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Exact quantiles per column with linear interpolation: for sorted values
    ``v1..vn``, quantile ``p`` lies at position ``1 + p (n - 1)``.

    The neighbouring order statistics come from :func:`ranked_values`: a few scans
    that return counts of buckets. Columns without values give NULL quantiles.
    ``stats`` may supply each column's (count, min, max) of present values.
    """
    columns, probs = list(columns or df.columns), list(probs)
    if stats is None:
        one = df.agg(*[f(F.col(c).cast("double")) for c in columns for f in (F.count, F.min, F.max)]).first()
        stats = {c: one[3 * k : 3 * k + 3] for k, c in enumerate(columns)}
    size = {c: stats[c][0] for c in columns}
    position = lambda c, p: 1 + p * (size[c] - 1)
    ranks = {c: {min(math.floor(position(c, p)) + k, size[c]) for p in probs for k in (0, 1)} for c in columns if size[c]}
    found = ranked_values(df, ranks, {c: stats[c][1:] for c in ranks}, buckets) if ranks else {}

    def quantile(c, p):
        rank = math.floor(position(c, p))
        low, high = found[c, rank], found[c, min(rank + 1, size[c])]
        return low + (position(c, p) - rank) * (high - low)

    rows = [(c, *[quantile(c, p) if size[c] else None for p in probs]) for c in columns]
    names = ", ".join(f"q{int(round(p * 100))} double" for p in probs)
    return df.sparkSession.createDataFrame(rows, f"column_name string, {names}")


def long_values(df: DataFrame, columns=None) -> DataFrame:
    """Unpivot to (column_name, value) as doubles, dropping NULL cells."""
    columns = list(columns or df.columns)
    return (
        spread(df.select(*[normalize_zero(F.col(c).cast("double")).alias(c) for c in columns]))
        .unpivot([], columns, "column_name", "value")
        .where(F.col("value").isNotNull())
    )


def distinct_counts(df: DataFrame, columns=None) -> DataFrame:
    """Exact distinct non-missing values per column (0.0 and -0.0 as one).

    The unpivoted cells are grouped by (column, value) with map-side partial
    aggregation, then counted per column; columns without values get 0.
    """
    columns = list(columns or df.columns)
    counted = (
        long_values(df, columns).distinct().groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    return (
        names.join(counted, "column_name", "left")
        .select("column_name", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"), "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )


def extremes(df: DataFrame, columns=None) -> DataFrame:
    """One row per column: count, min and max of its non-NULL cells."""
    columns = list(columns or df.columns)
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"n{i}"), F.min(F.col(c).cast("double")).alias(f"lo{i}"), F.max(F.col(c).cast("double")).alias(f"hi{i}")]
    return struct_rows(
        df.agg(*aggs),
        [
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("non_missing"),
                F.col(f"lo{i}").alias("min_value"),
                F.col(f"hi{i}").alias("max_value"),
            )
            for i, c in enumerate(columns)
        ],
    )


def constant_columns(df: DataFrame, columns=None) -> DataFrame:
    """Columns with at most one distinct non-missing value ("dead sensors").

    At most one distinct value is the same as no value or min = max, so one
    pass of count/min/max decides it without counting distinct values.
    """
    ext = extremes(df, columns)
    distinct = F.when(F.col("non_missing") == 0, F.lit(0)).otherwise(F.lit(1)).cast("bigint")
    return ext.where((F.col("non_missing") == 0) | (F.col("min_value") == F.col("max_value"))).select(
        "column_name",
        distinct.alias("distinct_values"),
        F.col("column_name").isin(*KEYS).alias("is_key"),
    )


def approx_quartiles(df: DataFrame, columns=None, accuracy: int = 10_000) -> DataFrame:
    """Quartiles from ``percentile_approx``: each is a value of the column and
    its rank is within ``n / accuracy`` of the exact rank, in bounded memory."""
    columns = list(columns or df.columns)
    probs = F.array(*[F.lit(q) for q in QUARTILES])
    one = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"q{i}") for i, c in enumerate(columns)]
    )
    out = struct_rows(
        one,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"q{i}")[0].alias("q25"),
                F.col(f"q{i}")[1].alias("q50"),
                F.col(f"q{i}")[2].alias("q75"),
            )
            for i, c in enumerate(columns)
        ],
    )
    return out.where(F.col("q50").isNotNull())


def approx_distinct_counts(df: DataFrame, columns=None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts (relative std ``rsd``), exact for 0 and 1.

    One sketch per column over the unpivoted cells: the group key is the
    column name, so map tasks merge cells into one small sketch per column
    before anything is shuffled.
    """
    columns = list(columns or df.columns)
    sketches = long_values(df, columns).groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).alias("_a"), F.min("value").alias("_lo"), F.max("value").alias("_hi")
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    estimate = (
        F.when(F.col("_lo").isNull(), F.lit(0))
        .when(F.col("_lo") == F.col("_hi"), F.lit(1))
        .otherwise(F.greatest(F.col("_a"), F.lit(2)))
    )
    return (
        names.join(sketches, "column_name", "left")
        .select("column_name", estimate.cast("bigint").alias("approx_distinct"), "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )


def profile_report(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Per column: position, type, rows, filled and missing cells, distinct
    values and whether it is constant (at most one distinct value).

    ``counts`` may pass the table's :func:`column_counts` when the caller has
    them already.
    """
    fields = df.schema.fields
    counts = column_counts(df) if counts is None else counts
    info = struct_rows(
        counts,
        [
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("_rows").cast("bigint").alias("n_rows"),
                (F.col("_rows") - F.col(f"m{i}")).cast("bigint").alias("non_missing"),
                F.col(f"m{i}").cast("bigint").alias("missing"),
            )
            for i, f in enumerate(fields)
        ],
    )
    distinct = distinct_counts(df)
    return (
        info.join(F.broadcast(distinct), "column_name")
        .withColumn("is_constant", F.col("distinct_values") <= 1)
        .select("position", "column_name", "data_type", "n_rows", "non_missing", "missing", "distinct_values", "is_constant")
        .orderBy("position")
    )
