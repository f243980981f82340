"""Small cases with known answers for profiling, features, metrics and monitoring."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wearcast.operators import evaluate, features, labels, profile
from wearcast.schema import MEASUREMENTS

TRAIN = [(1, 1, 14.62, 1400.0), (1, 2, 14.62, 1410.0), (1, 3, 14.62, 1420.0), (1, 4, 14.62, 1440.0),
         (2, 1, 14.62, 1405.0), (2, 2, 14.62, 1430.0)]
TEST = [(1, 1, 14.62, 1390.0), (1, 2, 14.70, 1450.0), (2, 1, 14.62, 1420.0), (2, 2, 14.62, None)]
SCHEMA = "unit_number long, time_cycles long, P2 double, T50 double"


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(TRAIN, SCHEMA)


@pytest.fixture(scope="module")
def test_rows(spark):
    return spark.createDataFrame(TEST, SCHEMA)


def test_label_cap_and_scale(train, test_rows):
    labelled = labels.rul_label(train, cap=2)
    got = {(r["unit_number"], r["time_cycles"]): r["RUL"] for r in labelled.collect()}
    assert got == {(1, 1): 2, (1, 2): 2, (1, 3): 1, (1, 4): 0, (2, 1): 1, (2, 2): 0}
    state = features.fit_training_state(train, ["P2", "T50"])
    assert state.constants == ["P2"] and state.features == ["T50"]
    scaled_train = {(r["unit_number"], r["time_cycles"]): r["T50"] for r in features.scale_features(train, state).collect()}
    assert scaled_train[(1, 2)] == 0.25 and scaled_train[(2, 1)] == 0.125 and scaled_train[(2, 2)] == 0.75
    scaled_test = features.scale_features(test_rows, state)
    assert "P2" not in scaled_test.columns
    values = {(r["unit_number"], r["time_cycles"]): r["T50"] for r in scaled_test.collect()}
    assert values == {(1, 1): -0.25, (1, 2): 1.25, (2, 1): 0.5, (2, 2): None}
    last = {r["unit_number"]: r["T50"] for r in features.last_observation(scaled_test, ["T50"]).collect()}
    assert last == {1: 1.25, 2: 0.5}


def test_cap_keeps_null(spark):
    df = spark.createDataFrame([(None,), (130,), (-1,)], "RUL long")
    assert [r[0] for r in labels.rul_cap(df, 120).collect()] == [None, 120, -1]


def test_quartiles_are_exact_and_interpolated(train):
    row = {r["column_name"]: r for r in profile.describe_columns(train, ["T50"]).collect()}["T50"]
    assert (row["q25"], row["q50"], row["q75"]) == (1406.25, 1415.0, 1427.5)
    assert row["count"] == 6


def test_constants_count_missing_cells_as_absent(spark):
    df = spark.createDataFrame([(None, 1.0, 1.0), (None, None, 2.0)], "a double, b double, c double")
    got = {r["column_name"]: r["distinct_values"] for r in profile.constant_columns(df).collect()}
    assert got == {"a": 0, "b": 1}


def test_metrics(spark):
    pairs = spark.createDataFrame([(130, 120.0), (20, 30.0)], "actual_rul long, predicted_rul double")
    r = evaluate.regression_metrics(pairs).first()
    assert r["n_units"] == 2 and math.isclose(r["rmse"], 10.0) and math.isclose(r["mae"], 10.0)
    assert math.isclose(r["r2"], 0.966942, rel_tol=1e-6)
    const = spark.createDataFrame([(5, 5.0), (5, 5.0)], "actual_rul long, predicted_rul double")
    assert evaluate.regression_metrics(const).first()["r2"] == 1.0


def test_leaderboard_ties_go_to_the_earlier_candidate(spark):
    from wearcast.operators.models import LinearRul

    service = spark.createDataFrame([(1, 1, 0.5), (2, 1, 0.25)], "unit_number long, time_cycles long, x double")
    truth = spark.createDataFrame([(1, 10), (2, 5)], "unit_number long, RUL long")
    state = features.TrainingState(measurements=["x"], constants=[], features=["x"], ranges={"x": (0.0, 1.0)})
    same = LinearRul(["x"], [20.0], 0.0)
    board = evaluate.leaderboard([("first", same), ("second", LinearRul(["x"], [20.0], 0.0))], service, truth, state)
    best = [r["model"] for r in board.collect() if r["is_best"]]
    assert best == ["first"]


@settings(max_examples=12, deadline=None)
@given(
    values=st.lists(
        st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.5, 2.0, 1e6, 1e300]), st.floats(-1e3, 1e3, allow_nan=False)),
        min_size=0,
        max_size=40,
    ),
    buckets=st.sampled_from([1, 3, 1000]),
)
def test_exact_quantiles_match_numpy_with_many_passes(spark, values, buckets):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = profile.exact_quantiles(df, ["x"], (0.25, 0.5, 0.75), buckets=buckets).first()
    present = np.array([v for v in values if v is not None], dtype=float)
    if len(present) == 0:
        assert got["q25"] is None and got["q50"] is None and got["q75"] is None
        return
    for key, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        assert math.isclose(got[key], float(np.quantile(present, p)), rel_tol=1e-12, abs_tol=1e-9)


def test_error_by_life_band_matches_direct_computation(spark):
    pairs = [(10, 12.0), (30, 25.0), (31, 40.0), (100, 90.0), (121, 100.0), (400, 110.0)]
    df = spark.createDataFrame(pairs, "actual_rul long, predicted_rul double")
    got = {r["life_band"]: r for r in evaluate.error_by_life_band(df).collect()}
    assert list(got) == ["0-30", "31-60", "61-120", "over 120"]
    first = [(12.0 - 10), (25.0 - 30)]
    assert got["0-30"]["n_units"] == 2
    assert math.isclose(got["0-30"]["rmse"], math.sqrt(sum(e * e for e in first) / 2))
    assert math.isclose(got["0-30"]["mae"], 3.5)
    assert got["over 120"]["n_units"] == 2 and math.isclose(got["over 120"]["mae"], (21 + 290) / 2)
    empty = evaluate.error_by_life_band(spark.createDataFrame([(10, 10.0)], "actual_rul long, predicted_rul double"))
    assert [r["n_units"] for r in empty.collect()] == [1, 0, 0, 0]
