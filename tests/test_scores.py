"""Values of the least-squares predictions and what is derived from them, against NumPy."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_fleet import fit
from wearcast.plans import scoring
from wearcast.schema import MEASUREMENTS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    """Per service unit: last cycle, prediction from its last observation, and truth."""
    folder = data_dir(request.param)
    runs, service, truth = (pd.read_parquet(f"{folder}/{n}.parquet") for n in ("engine_runs", "service_cycles", "rul_truth"))
    features = [m for m in MEASUREMENTS if runs[m].nunique() > 1]
    life = (runs.groupby("unit_number").time_cycles.transform("max") - runs.time_cycles).clip(upper=120)
    known = runs[features].notna().all(axis=1)
    predict = lambda rows: fit(runs[features][known], life[known], rows[features])
    last = service.sort_values("time_cycles", kind="stable").groupby("unit_number")[["time_cycles", *features]].last()
    units = pd.DataFrame({"last_cycle": service.groupby("unit_number").time_cycles.max(), "predicted_rul": predict(last)})
    units["RUL"] = truth.set_index("unit_number").RUL
    points = service.assign(p=predict(service)).dropna(subset="p")
    return spark, folder, units.reset_index(), points


def test_predictions_and_errors(case):
    spark, folder, units, _ = case
    assert_same_rows(scoring.predict_rul(spark, folder).toPandas(), units.drop(columns="RUL"))
    scored = units.dropna().assign(actual_rul=lambda u: u.RUL.astype(int), error=lambda u: u.predicted_rul - u.RUL)
    found = scoring.actual_vs_predicted(spark, folder).toPandas()
    assert_same_rows(found, scored[["unit_number", "actual_rul", "predicted_rul", "error"]])
    metrics = [job(spark, folder).first()[1] for job in (scoring.rmse, scoring.mae, scoring.r2)]
    squares = (scored.error**2).sum()
    expected = [np.sqrt(squares / len(scored)), scored.error.abs().mean(), 1 - squares / ((scored.RUL - scored.RUL.mean()) ** 2).sum()]
    assert np.allclose(metrics, expected, rtol=1e-6)
