"""Bucketed windows equal plain per-unit windows, including across bucket edges."""

import math
import random

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from wearcast.functions.windows import ordinal_within, trailing_points
from wearcast.operators.features import sliding_windows


def brute_rolling(rows, k):
    df = pd.DataFrame(rows, columns=["u", "c", "v"]).sort_values(["u", "c"])
    out = {}
    for u, g in df.groupby("u"):
        vals = g["v"].tolist()
        for i, c in enumerate(g["c"].tolist()):
            w = [x for x in vals[max(0, i - k) : i + 1] if x is not None and not math.isnan(x)]
            out[(u, c)] = float(np.std(w, ddof=1)) if len(w) >= 2 else None
    return out


points_strategy = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.integers(0, 60),
        st.one_of(st.none(), st.floats(-50, 50, allow_nan=False)),
    ),
    min_size=1,
    max_size=60,
    unique_by=lambda t: (t[0], t[1]),
)


@settings(max_examples=15, deadline=None)
@given(points=points_strategy, span=st.sampled_from([3, 5, 7, 1 << 20]))
def test_trailing_points_matches_plain_window(spark, points, span):
    df = spark.createDataFrame(points, "u long, c long, v double")
    got = trailing_points(df, "u", "c", "v", 4, "s", span=span).collect()
    expected = brute_rolling(points, 4)
    assert len(got) == len(points)
    for r in got:
        e = expected[(r["u"], r["c"])]
        if e is None:
            assert r["s"] is None
        else:
            assert math.isclose(r["s"], e, rel_tol=1e-9, abs_tol=1e-9)


def test_trailing_points_reaches_back_over_sparse_buckets(spark):
    # One point per bucket for a while, so context comes from several buckets.
    rows = [(1, c, float(c * c % 17)) for c in (1, 9, 17, 25, 26, 27, 40, 80, 81)]
    df = spark.createDataFrame(rows, "u long, c long, v double")
    got = {r["c"]: r["s"] for r in trailing_points(df, "u", "c", "v", 4, "s", span=8).collect()}
    expected = brute_rolling(rows, 4)
    for c, e in got.items():
        assert (e is None and expected[(1, c)] is None) or math.isclose(e, expected[(1, c)], rel_tol=1e-9)


def test_ordinal_within_numbers_rows_in_order(spark):
    rng = random.Random(7)
    rows = [(g, o) for g in ("a", "b") for o in rng.sample(range(0, 500), 40)]
    df = spark.createDataFrame(rows, "g string, o long")
    got = ordinal_within(df, ["g"], "o", "pos", span=16).collect()
    for g in ("a", "b"):
        ordered = sorted(o for gg, o in rows if gg == g)
        expected = {o: i + 1 for i, o in enumerate(ordered)}
        assert {r["o"]: r["pos"] for r in got if r["g"] == g} == expected


def test_sliding_windows_need_every_cycle_and_keep_order(spark):
    # Unit 1 has a gap at cycle 6; unit 2 repeats cycle 3 with equal values.
    rows = [(1, c, float(c), None if c == 4 else 10.0 * c) for c in range(1, 15) if c != 6]
    rows += [(2, c, float(c), 1.0) for c in range(1, 6)] + [(2, 3, 3.0, 1.0)]
    df = spark.createDataFrame(rows, "unit_number long, time_cycles long, a double, b double")
    for span in (4, 5, 1 << 20):
        got = {(r["unit_number"], r["time_cycles"]): r for r in sliding_windows(df, ["a", "b"], 3, span=span).collect()}
        present = {(u, c) for u, c, _, _ in rows}
        expected_keys = {(u, c) for (u, c) in present if all((u, c - i) in present for i in range(3))}
        assert set(got) == expected_keys
        r = got[(1, 5)]
        assert r["a"] == [3.0, 4.0, 5.0]
        assert r["b"] == [30.0, None, 50.0]
        assert (1, 7) not in got and (1, 8) not in got and (1, 9) in got
