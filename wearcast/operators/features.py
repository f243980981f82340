"""Training state and feature preparation.

Constant columns ("dead sensors") and the min-max ranges of the remaining
features are both decided on the training telemetry alone and found in a
single aggregate pass. The result is a small :class:`TrainingState` that is
saved next to the models and applied unchanged to service telemetry.
"""

from __future__ import annotations

import datetime
import json
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions.windows import BUCKET, DEFAULT_SPAN, HALO, with_cycle_halo
from wearcast.schema import CYCLE, KEYS, MEASUREMENTS, UNIT


@dataclass
class TrainingState:
    """What scoring needs from training: constants, features and ranges."""

    measurements: list[str]
    constants: list[str]
    features: list[str]
    ranges: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)
    constant_keys: list[str] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps(
            {
                "measurements": self.measurements,
                "constants": self.constants,
                "features": self.features,
                "ranges": {k: list(v) for k, v in self.ranges.items()},
                "constant_keys": self.constant_keys,
            },
            indent=1,
        )

    @classmethod
    def from_json(cls, text: str) -> "TrainingState":
        d = json.loads(text)
        return cls(
            measurements=d["measurements"],
            constants=d["constants"],
            features=d["features"],
            ranges={k: tuple(v) for k, v in d["ranges"].items()},
            constant_keys=d.get("constant_keys", []),
        )

    def save(self, spark, path: str) -> None:
        """Write the state as one small JSON text file under ``path``."""
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode(
            "overwrite"
        ).text(os.path.join(path, "state"))

    @classmethod
    def load(cls, spark, path: str) -> "TrainingState":
        rows = spark.read.text(os.path.join(path, "state"), wholetext=True).collect()
        return cls.from_json(rows[0][0])


def column_extremes(df: DataFrame, columns) -> dict[str, tuple]:
    """(count, min, max) of the non-NULL cells of each column, in one pass."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"n__{c}"), F.min(c).alias(f"lo__{c}"), F.max(c).alias(f"hi__{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"n__{c}"], row[f"lo__{c}"], row[f"hi__{c}"]) for c in columns}


def fit_training_state(runs: DataFrame, measurements=MEASUREMENTS) -> TrainingState:
    """Find constants and feature ranges on cleaned training telemetry.

    A column is constant when its non-missing cells hold at most one distinct
    value, which is the case exactly when it has no cell or its minimum equals
    its maximum. Keys are checked too and reported, but never dropped.
    """
    measurements = [m for m in measurements if m in runs.columns]
    stats = column_extremes(runs, list(KEYS) + measurements)
    constant = {c: (n == 0 or lo == hi) for c, (n, lo, hi) in stats.items()}
    constants = [m for m in measurements if constant[m]]
    features = [m for m in measurements if not constant[m]]
    ranges = {f: (stats[f][1], stats[f][2]) for f in features}
    return TrainingState(
        measurements=measurements,
        constants=constants,
        features=features,
        ranges=ranges,
        constant_keys=[k for k in KEYS if constant[k]],
    )


def scaled(name: str, lo: float, hi: float):
    """Min-max scaled column; ``x - lo`` when the range is empty. No clipping."""
    x = F.col(name)
    if hi == lo:
        return (x - F.lit(lo)).alias(name)
    return ((x - F.lit(lo)) / F.lit(hi - lo)).alias(name)


def drop_constants(df: DataFrame, state: TrainingState) -> DataFrame:
    """Drop the training constants, leaving every other column and row unchanged."""
    return df.drop(*state.constants)


def scale_features(df: DataFrame, state: TrainingState, strict: bool = True) -> DataFrame:
    """Drop training constants and min-max scale the features in place.

    With ``strict``, a feature missing from ``df`` is an error: a model fitted
    on it could not score this data.
    """
    missing = [f for f in state.features if f not in df.columns]
    if missing and strict:
        raise ValueError(f"features absent from data: {missing}")
    out = drop_constants(df, state)
    return out.withColumns(
        {f: scaled(f, *state.ranges[f]) for f in state.features if f in out.columns}
    )


def feature_positions(state: TrainingState) -> list[tuple[int, str]]:
    return [(i + 1, f) for i, f in enumerate(state.features)]


def complete_rows(df: DataFrame, columns) -> DataFrame:
    """Rows where none of ``columns`` is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def last_observation(telemetry: DataFrame, columns=MEASUREMENTS, keys=(UNIT,), arrival: str | None = None) -> DataFrame:
    """Per unit: its last cycle and each column's value at the largest cycle
    where that column has a value (NULL cells skipped, so columns may come from
    different rows). If rows there differ, the one that arrived first by the
    timestamp column ``arrival`` counts, or any without that column.

    ``max_by`` is a partial aggregate, so a hot unit is reduced inside each
    map task before the shuffle.
    """
    columns = [c for c in columns if c in telemetry.columns]
    latest = F.struct(CYCLE, earliness(arrival)) if arrival else F.col(CYCLE)
    aggs = [F.max(CYCLE).alias("last_cycle")] + [
        F.max_by(c, F.when(F.col(c).isNotNull(), latest)).alias(c) for c in columns
    ]
    return telemetry.groupBy(*keys).agg(*aggs)


def earliness(arrival: str):
    """A number that is larger the earlier a timestamp without zone is."""
    return F.timestamp_diff("MICROSECOND", F.col(arrival), F.lit(datetime.datetime(2000, 1, 1)).cast("timestamp_ntz"))


def sliding_windows(
    scaled_runs: DataFrame, features, length: int = 10, span: int = DEFAULT_SPAN
) -> DataFrame:
    """Each reading's last ``length`` cycles of every feature as arrays, oldest first.

    A row is kept only if its unit has readings at all of the ``length``
    cycles ending at it. Rows are bucketed by cycle with a halo of
    ``length - 1`` cycles, so each window partition is one bucket of one unit,
    and the dedup of repeated (unit, cycle) rows reuses the same partitioning.
    """
    features = list(features)
    reach = length - 1
    halo = with_cycle_halo(scaled_runs.select(UNIT, CYCLE, *features), CYCLE, reach, span)
    parted = halo.repartition(UNIT, BUCKET)
    points = parted.groupBy(UNIT, BUCKET, CYCLE).agg(
        F.max(F.struct(*features)).alias("_r"), F.min(HALO).alias(HALO)
    )
    w = Window.partitionBy(UNIT, BUCKET).orderBy(CYCLE)
    cols = {
        f: F.array(*[F.lag(F.col(f"_r.{f}"), reach - i).over(w) for i in range(length)])
        for f in features
    }
    first_cycle = F.lag(F.col(CYCLE), reach).over(w)
    out = points.select(UNIT, CYCLE, HALO, first_cycle.alias("_first"), *[v.alias(k) for k, v in cols.items()])
    return out.where(~F.col(HALO) & (F.col("_first") == F.col(CYCLE) - F.lit(reach))).select(
        UNIT, CYCLE, *features
    )
