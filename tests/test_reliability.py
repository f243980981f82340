"""Failure risk, prediction intervals, sensor elimination, tuning and the training history against pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest

from tests.test_fleet import  Plain, compare, fit
from tests.conftest import data_dir
from wearcast.functions.order import weighted_quantiles
from wearcast.operators.survival import survival_by_age
from wearcast.plans import reliability
from wearcast.plans.context import state_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    folder = data_dir(request.param)
    return spark, folder, Plain(folder)


def test_failure_risk_by_age(case):
    spark, folder, plain = case
    failed = plain.runs.groupby("unit_number").time_cycles.max()
    running = plain.service.groupby("unit_number").time_cycles.max()
    everyone, curve = np.append(failed, running), {}
    for age in sorted(set(failed)):
        curve[age] = 1 - (failed == age).sum() / (everyone >= age).sum()
    risk = lambda age, h: 1 - np.prod([share for at, share in curve.items() if age < at <= age + h])
    rows = [(unit, age, risk(age, 30), risk(age, 120)) for unit, age in running.items()]
    compare(reliability.age_failure_risk(spark, folder), pd.DataFrame(rows, columns=["unit_number", "age", "fails_within_30", "fails_within_120"]))
    written = spark.read.parquet(f"{state_root(spark, folder)}/survival/curve").toPandas().sort_values("age")
    assert list(written.age) == list(curve) and np.allclose(written.surviving, np.cumprod(list(curve.values())))
    assert list(written.at_risk) == [(everyone >= age).sum() for age in curve]


def test_survival_over_many_blocks_of_ages(spark):
    ages = lambda values: spark.createDataFrame([(v,) for v in values], "age long")
    curve = survival_by_age(ages([1, 999, 1000, 5000, 5000, None]), ages([1000, 4000])).orderBy("age").collect()
    assert [tuple(r)[:3] for r in curve] == [(1, 7, 1), (999, 6, 1), (1000, 5, 1), (4000, 3, 0), (5000, 2, 2)]
    assert np.allclose([r["surviving"] for r in curve], [6 / 7, 5 / 7, 4 / 7, 4 / 7, 0])


def test_weighted_quantiles_of_plain_rows(spark):
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"a": rng.normal(size=500).round(2), "b": 3.0, "w": rng.integers(1, 5, 500) / 4}).astype({"b": object})
    rows.loc[::7, "a"] *= 1e6
    rows.loc[::3, "b"] = None
    df = spark.createDataFrame(list(rows.itertuples(index=False, name=None)), "a double, b double, w double").selectExpr("*", "cast(null as double) c")
    found = weighted_quantiles(df, {"a": (0.05, 0.5, 1.0), "b": (0.5,), "c": (0.5,)}, "w", buckets=4)
    ordered = rows.sort_values("a")
    reached = ordered.w.cumsum() / ordered.w.sum()
    expected = {("a", s): ordered.a[reached >= s - 1e-12].iloc[0] for s in (0.05, 0.5, 1.0)}
    assert found == {**expected, ("b", 0.5): 3.0}


def held_out(plain, features, complete):
    """Label and prediction of each complete row by the model of the units with other remainders."""
    rows = plain.runs[complete]
    life, guess = plain.life[complete].clip(upper=120), pd.Series(np.nan, rows.index)
    for fold in range(3):
        own = rows.unit_number % 3 == fold
        guess[own] = fit(rows[features][~own], life[~own], rows[features][own])
    return life, guess


def test_intervals_from_errors_on_unseen_engines(case):
    spark, folder, plain = case
    life, guess = held_out(plain, plain.features, plain.runs[plain.features].notna().all(axis=1))
    unit = plain.runs.unit_number[life.index]
    errors = pd.DataFrame({"error": life - guess, "near": guess <= 30, "w": 1 / unit.map(unit.value_counts())}).sort_values("error")
    tail = {}
    for near, side in errors.groupby("near"):
        reached = side.w.cumsum() / side.w.sum()
        tail[near] = [side.error[reached >= s - 1e-10].iloc[0] for s in (0.05, 0.95)]
    last = plain.last_observations()
    expected = pd.DataFrame({"unit_number": last.index, "predicted_rul": plain.predict(last)})
    ends = [[np.nan] * 2 if np.isnan(p) else [p + e for e in tail[p <= 30]] for p in expected.predicted_rul]
    expected[["lower", "upper"]] = ends
    actual = expected.unit_number.map(plain.truth.set_index("unit_number").RUL).clip(upper=120)
    inside = actual.between(expected.lower, expected.upper).astype(object)
    expected["covered"] = inside.where(actual.notna() & expected.lower.notna(), None)
    compare(reliability.calibrated_rul_interval(spark, folder), expected)
    if len(expected) > 50:
        assert expected.covered.dropna().mean() > 0.8
