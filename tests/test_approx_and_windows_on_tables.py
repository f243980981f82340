"""Approximate profiles stay within their bounds; sliding windows match a direct build."""

import numpy as np
import pandas as pd

from wearcast.operators import features, profile
from wearcast.plans import training
from wearcast.plans.context import training_state
from wearcast.sources import tables


def test_approx_quartiles_are_values_within_rank_bound(spark, sf001):
    runs = tables.engine_runs(spark, sf001)
    got = {r["column_name"]: r for r in profile.approx_quartiles(runs).collect()}
    pdf = runs.toPandas()
    for col in pdf.columns:
        values = np.sort(pdf[col].dropna().to_numpy(dtype=float))
        if len(values) == 0:
            assert col not in got
            continue
        n = len(values)
        for p, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            q = got[col][key]
            assert q in set(values)
            lo = np.searchsorted(values, q, side="left") + 1
            hi = np.searchsorted(values, q, side="right")
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_approx_distinct_within_five_percent(spark, sf001):
    runs = tables.engine_runs(spark, sf001)
    got = {r["column_name"]: r["approx_distinct"] for r in profile.approx_distinct_counts(runs).collect()}
    pdf = runs.toPandas()
    for col in pdf.columns:
        exact = pdf[col].dropna().replace(-0.0, 0.0).nunique()
        if exact <= 1:
            assert got[col] == exact
        else:
            assert abs(got[col] - exact) <= 0.05 * exact


def test_sliding_windows_on_real_telemetry(spark, sf0001):
    state = training_state(spark, sf0001)
    got = training.sliding_window_features(spark, sf0001).toPandas()
    scaled = features.scale_features(tables.engine_runs(spark, sf0001), state).toPandas()
    # One row per (unit, cycle): the greatest row, as the job keeps.
    scaled = scaled.sort_values(["unit_number", "time_cycles"] + state.features, na_position="first")
    points = scaled.drop_duplicates(["unit_number", "time_cycles"], keep="last").set_index(["unit_number", "time_cycles"])
    keys = set(points.index)
    expected = {k for k in keys if all((k[0], k[1] - i) in keys for i in range(10))}
    assert set(zip(got.unit_number, got.time_cycles)) == expected
    sample = got.sample(n=min(200, len(got)), random_state=1)
    for _, row in sample.iterrows():
        u, c = row.unit_number, row.time_cycles
        for f in ("T50", "W32"):
            want = [points.loc[(u, c - 9 + i), f] for i in range(10)]
            have = list(row[f])
            for a, b in zip(have, want):
                assert (a is None or pd.isna(a)) == pd.isna(b)
                if not pd.isna(b):
                    assert abs(a - b) < 1e-12
