"""Regressors: least squares against NumPy, SVR objective and accuracy, tree ensembles."""

import inspect

import numpy as np
import pytest

from wearcast.operators import models, svr
from wearcast.operators.features import complete_rows
from wearcast.plans import context
from wearcast.plans.context import training_features, training_state


def synthetic(spark, n=400, seed=3):
    # Made-up smooth target with noise, for checking fits only.
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 1, size=(n, 2))
    y = 60 + 40 * np.sin(3 * x[:, 0]) - 25 * x[:, 1] + rng.normal(0, 2, n)
    rows = [(float(a), float(b), float(c)) for (a, b), c in zip(x, y)]
    df = spark.createDataFrame(rows, "f1 double, f2 double, RUL double")
    return df.limit(int(n * 0.75)), df.subtract(df.limit(int(n * 0.75)))


def rmse(model, df):
    p = model.predict(df).select("RUL", "predicted_rul").toPandas()
    return float(np.sqrt(((p.RUL - p.predicted_rul) ** 2).mean())), p


def test_least_squares_matches_numpy(spark, sf0001):
    train = training_features(spark, sf0001)
    feats = training_state(spark, sf0001).features
    model = models.fit_linear(train, feats)
    pdf = complete_rows(train, feats + ["RUL"]).toPandas()
    a = np.column_stack([pdf[feats].to_numpy(float), np.ones(len(pdf))])
    coef, *_ = np.linalg.lstsq(a, pdf["RUL"].to_numpy(float), rcond=None)
    got = np.array([model.coefficients[f] for f in feats] + [model.intercept])
    assert np.allclose(got, coef, rtol=1e-6, atol=1e-6 * np.abs(coef).max())


def test_svr_objective_falls_beats_mean_and_repeats(spark):
    train, held = synthetic(spark)
    m1 = svr.fit_svr(train, ["f1", "f2"], "RUL", components=64, passes=15)
    hist = np.array(m1.history)
    assert np.all(np.diff(hist) <= 1e-6 * hist[0])
    err, p = rmse(m1, held)
    base = float(np.sqrt(((p.RUL - train.toPandas().RUL.mean()) ** 2).mean()))
    assert err < 0.5 * base
    m2 = svr.fit_svr(train, ["f1", "f2"], "RUL", components=64, passes=15)
    assert np.allclose(m1.theta, m2.theta)


def test_svr_does_not_keep_a_kept_training_set_twice(spark, monkeypatch):
    train, _ = synthetic(spark, n=80)
    train, kept = train.persist(), []
    monkeypatch.setattr(type(train), "persist", lambda df, *level: kept.append(df) or df)
    svr.fit_svr(train, ["f1", "f2"], "RUL", components=16, passes=2)
    train.unpersist()
    assert not kept


def test_training_rows_are_spread_over_more_tasks_as_they_grow(spark, sf0001, monkeypatch):
    monkeypatch.setattr(context, "_MEMO", {})
    monkeypatch.setattr(context, "ROWS_PER_TASK", 100, raising=False)
    train = training_features(spark, sf0001)
    sizes = train.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    train.unpersist()
    assert sum(sizes) > 1000 and max(sizes) <= 110


def test_training_rows_fill_whole_turns_of_the_cluster(spark, monkeypatch):
    at_once = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(context, "ROWS_PER_TASK", 100)
    assert [context.even_tasks(spark, n * at_once) for n in (0, 100, 101, 250)] == [at_once, at_once, 2 * at_once, 3 * at_once]


def test_svr_prediction_is_null_when_a_feature_is_missing(spark):
    train, _ = synthetic(spark, n=80)
    m = svr.fit_svr(train, ["f1", "f2"], "RUL", components=16, passes=3)
    df = spark.createDataFrame([(0.5, None, 1.0), (0.5, 0.5, 1.0)], "f1 double, f2 double, RUL double")
    got = [r["predicted_rul"] for r in m.predict(df).collect()]
    assert got[0] is None and got[1] is not None


@pytest.mark.parametrize("kind", ["random_forest", "boosted_trees"])
def test_tree_ensembles_beat_mean_stay_in_range_and_repeat(spark, kind):
    train, held = synthetic(spark)
    fit = models.fit_random_forest if kind == "random_forest" else models.fit_boosted_trees
    kwargs = {"num_trees": 10, "max_depth": 5} if kind == "random_forest" else {"rounds": 10, "max_depth": 3}
    m = fit(train, ["f1", "f2"], "RUL", **kwargs)
    err, p = rmse(m, held)
    labels = train.toPandas().RUL
    assert err < float(np.sqrt(((p.RUL - labels.mean()) ** 2).mean()))
    if kind == "random_forest":
        assert p.predicted_rul.between(labels.min(), labels.max()).all()
    again = fit(train, ["f1", "f2"], "RUL", **kwargs)
    assert np.allclose(rmse(again, held)[1].predicted_rul.sort_values().to_numpy(), p.predicted_rul.sort_values().to_numpy())


def test_candidate_defaults_are_the_documented_sizes():
    rf = inspect.signature(models.fit_random_forest).parameters
    assert (rf["num_trees"].default, rf["max_depth"].default, rf["seed"].default) == (100, 12, 42)
    gb = inspect.signature(models.fit_boosted_trees).parameters
    assert (gb["rounds"].default, gb["max_depth"].default, gb["learning_rate"].default, gb["seed"].default) == (100, 6, 0.1, 42)
    sv = inspect.signature(svr.fit_svr).parameters
    assert (sv["C"].default, sv["epsilon"].default) == (10.0, 0.1)


def test_svr_stage_fits_in_a_pipeline_and_round_trips(spark):
    from pyspark.ml import Pipeline, PipelineModel

    from wearcast.session import work_path

    train, held = synthetic(spark, n=120)
    stage = svr.KernelSVR(inputCols=["f1", "f2"], labelCol="RUL", components=32, passes=5)
    model = Pipeline(stages=[stage]).fit(train)
    direct = svr.fit_svr(train, ["f1", "f2"], "RUL", components=32, passes=5)
    a = model.transform(held).select("predicted_rul").toPandas().predicted_rul.to_numpy()
    b = direct.predict(held).select("predicted_rul").toPandas().predicted_rul.to_numpy()
    assert np.allclose(a, b)
    path = work_path(spark, "stage-tests", "svr")
    model.write().overwrite().save(path)
    c = PipelineModel.load(path).transform(held).select("predicted_rul").toPandas().predicted_rul.to_numpy()
    assert np.allclose(a, c)


@pytest.mark.parametrize("name", ["linear", "svr", "random_forest", "boosted_trees"])
def test_scoring_pipeline_reproduces_model_predictions(spark, sf0001, name):
    from pyspark.ml import PipelineModel

    from wearcast.operators.features import scale_features
    from wearcast.plans.context import fitted
    from wearcast.plans.scoring import scoring_pipeline
    from wearcast.session import work_path
    from wearcast.sources import tables

    state = training_state(spark, sf0001)
    model = fitted(spark, sf0001, name)
    path = work_path(spark, "stage-tests", f"scoring-{name}")
    scoring_pipeline(state, model).write().overwrite().save(path)
    service = tables.service_cycles(spark, sf0001)
    got = PipelineModel.load(path).transform(service).select("unit_number", "time_cycles", "received_at", "predicted_rul")
    want = model.predict(scale_features(service, state)).select("unit_number", "time_cycles", "received_at", "predicted_rul")
    a = got.toPandas().sort_values(["unit_number", "time_cycles", "received_at"]).predicted_rul.to_numpy()
    b = want.toPandas().sort_values(["unit_number", "time_cycles", "received_at"]).predicted_rul.to_numpy()
    assert np.allclose(a, b, equal_nan=True)


def test_forest_finds_the_same_splits_however_many_rows_a_task_holds(spark, monkeypatch):
    from wearcast.operators import forest

    train, held = synthetic(spark)
    whole = models.fit_random_forest(train, ["f1", "f2"], "RUL", num_trees=8, max_depth=6).forest
    # Nodes of over 20 rows are split by sums from every task, and others where their rows meet.
    monkeypatch.setattr(forest, "_grouped", lambda tree, nodes, n: [(tree, nodes[i : i + 1]) for i in range(len(nodes))])
    monkeypatch.setattr(forest, "FEW_ROWS", 20)
    parts = models.fit_random_forest(train, ["f1", "f2"], "RUL", num_trees=8, max_depth=6).forest
    assert (whole.feature == parts.feature).all() and (whole.cut == parts.cut).all() and (whole.value == parts.value).all()
    assert rmse(models.ForestRul(["f1", "f2"], whole), held)[0] < 8


def test_forest_splits_where_the_squared_error_is_smallest():
    from wearcast.operators.forest import _add_up, _best_splits

    rng = np.random.default_rng(5)
    bins, labels = rng.integers(0, 6, (3, 40)).astype(np.uint8), rng.integers(0, 50, 40)
    sums = _add_up(bins, np.arange(40), np.zeros(40, int), np.ones(40, np.uint8), labels, 6)
    feature, cut, better, n, s = _best_splits(sums.reshape(2, 3, 1, 6))
    errors = {
        (f, c): sum(((labels[side] - labels[side].mean()) ** 2).sum() for side in (bins[f] <= c, bins[f] > c))
        for f in range(3) for c in range(5)
    }
    assert errors[feature[0], cut[0]] == pytest.approx(min(errors.values())) and better[0]
    left = bins[feature[0]] <= cut[0]
    assert n[0].tolist() == [left.sum(), (~left).sum()] and s[0].tolist() == [labels[left].sum(), labels[~left].sum()]


def test_boosted_trees_are_the_same_whether_their_rows_meet_or_not(spark, monkeypatch):
    from wearcast.operators import boosting

    train, held = synthetic(spark)
    train = train.repartition(3).persist()
    met = models.fit_boosted_trees(train, ["f1", "f2"], "RUL", rounds=30, max_depth=3)
    monkeypatch.setattr(boosting, "FEW_ROWS", 0)
    spread = models.fit_boosted_trees(train, ["f1", "f2"], "RUL", rounds=30, max_depth=3)
    train.unpersist()
    assert (met.forest.feature == spread.forest.feature).all() and (met.forest.cut == spread.forest.cut).all()
    assert np.allclose(met.forest.value, spread.forest.value) and rmse(spread, held)[0] < 6


@pytest.mark.parametrize("fit, size", [(models.fit_random_forest, "num_trees"), (models.fit_boosted_trees, "rounds")])
def test_first_trees_are_the_model_with_fewer_trees(spark, fit, size):
    train, held = synthetic(spark, n=120)
    train = train.persist()
    few, many = (fit(train, ["f1", "f2"], "RUL", max_depth=3, **{size: n}) for n in (4, 9))
    train.unpersist()
    assert np.allclose(few.forest.value, many.first(4).forest.value) and (few.forest.cut == many.first(4).forest.cut).all()
