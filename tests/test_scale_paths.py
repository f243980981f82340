"""The paths taken on large inputs give the same answers as the small-input paths."""

import contextlib
import io

import pandas as pd

from wearcast.operators import features, labels, quality
from wearcast.plans.context import training_state
from wearcast.sources import tables


def _same(a, b, keys):
    a = a.toPandas().sort_values(keys).reset_index(drop=True)
    b = b.toPandas().sort_values(keys).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_shuffled_join_fallback_equals_broadcast(spark, sf0001):
    runs = tables.engine_runs(spark, sf0001)
    broadcast = labels.rul_label(runs, cap=120).select("unit_number", "time_cycles", "RUL")
    spark.conf.set("wearcast.broadcast.maxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = labels.rul_label(runs, cap=120).select("unit_number", "time_cycles", "RUL")
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            shuffled.explain()
        plan = out.getvalue()
        assert "BroadcastHashJoin" not in plan
        _same(shuffled, broadcast, ["unit_number", "time_cycles", "RUL"])
    finally:
        for key in ("wearcast.broadcast.maxRows", "spark.sql.autoBroadcastJoinThreshold",
                    "spark.sql.adaptive.autoBroadcastJoinThreshold"):
            spark.conf.unset(key)


def test_late_readings_with_tiny_buckets(spark, sf0001):
    service = tables.service_cycles(spark, sf0001)
    _same(quality.late_reading_report(service, span=4), quality.late_reading_report(service), ["unit_number"])


def test_sliding_windows_with_tiny_buckets(spark, sf0001):
    state = training_state(spark, sf0001)
    scaled = features.scale_features(tables.engine_runs(spark, sf0001), state)
    small = features.sliding_windows(scaled, state.features, 10, span=16)
    default = features.sliding_windows(scaled, state.features, 10)
    _same(small, default, ["unit_number", "time_cycles"])
