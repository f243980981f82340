"""Repair, forecasting and planning jobs against the same work in pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from wearcast.plans import repair
from wearcast.plans.context import state_root
from wearcast.schema import MEASUREMENTS, SENSORS

M = list(MEASUREMENTS)
KEYS = ["unit_number", "time_cycles"]


class Plain:
    """The tables of one folder with glitches blanked, and a least-squares fit."""

    def __init__(self, folder):
        self.raw = {n: pd.read_parquet(f"{folder}/{n}.parquet") for n in ("engine_runs", "service_cycles")}
        self.truth = pd.read_parquet(f"{folder}/rul_truth.parquet")
        median = self.raw["engine_runs"][list(SENSORS)].median()
        self.bad = {n: (t[list(SENSORS)] - median).abs() > median.abs() / 2 for n, t in self.raw.items()}
        self.clean = {n: t.assign(**t[list(SENSORS)].mask(self.bad[n])) for n, t in self.raw.items()}
        self.runs, self.service = self.clean["engine_runs"], self.clean["service_cycles"]
        self.features = [m for m in M if self.runs[m].nunique() > 1]
        self.life = self.runs.groupby("unit_number").time_cycles.transform("max") - self.runs.time_cycles

    def predict(self, rows, cap=120):
        known = self.runs[self.features].notna().all(axis=1)
        return fit(self.runs[self.features][known], self.life[known].clip(upper=cap), rows[self.features])

    def first_received(self):
        return self.service.sort_values("received_at", kind="stable").drop_duplicates(KEYS)

    def last_observations(self):
        rows = self.service.sort_values(["time_cycles", "received_at"], ascending=[True, False], kind="stable")
        return rows.groupby("unit_number")[self.features].last()


def fit(x, y, new):
    x, centre = x.to_numpy(float), x.mean().to_numpy(float)
    weights = np.linalg.lstsq(np.column_stack([x - centre, np.ones(len(x))]), y.to_numpy(float), rcond=None)[0]
    return (new.to_numpy(float) - centre) @ weights[:-1] + weights[-1]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    folder = data_dir(request.param)
    return spark, folder, Plain(folder)


def compare(job, expected, rel=1e-6):
    assert len(expected)
    assert_same_rows(job.toPandas(), expected, rel)


def test_repaired_telemetry_and_its_quarantine(case):
    spark, folder, plain = case
    parts, removed = [], []
    for name, table in plain.raw.items():
        readings = table.assign(n_glitches=plain.bad[name].sum(axis=1)).drop_duplicates(KEYS + M)
        clean = plain.clean[name].loc[readings.index, KEYS + M]
        parts.append(clean.assign(source=name, n_glitches=readings.n_glitches)[["source", *KEYS, *M, "n_glitches"]])
        cells = readings[list(SENSORS)].where(plain.bad[name]).assign(**readings[KEYS], source=name)
        removed.append(cells.melt(["source", *KEYS], var_name="sensor").dropna(subset="value"))
    compare(repair.repair_telemetry(spark, folder), pd.concat(parts))
    compare(spark.read.parquet(f"{state_root(spark, folder)}/clean/glitches"), pd.concat(removed))
