"""Rollups against brute-force pandas versions on random telemetry with odd rows."""

import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from headroom.operators import rollup
from tests.helpers import telemetry

KEYS = [("PA", "c1", "m 1"), ("PA", "c1", "m 1 "), ("PB", "c2", "M 1")]   # made-up keys, two spelling variants

traffic = st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 500, allow_nan=False))
capacity = st.one_of(st.none(), st.sampled_from([50.0, 100.0, 200.0]))
sample = st.tuples(st.integers(0, 2), st.integers(0, 6), st.integers(0, 23), capacity, traffic)


def build(samples, repeats):
    rows = [(sid, KEYS[k], day, hour, cap, tr) for sid, (k, day, hour, cap, tr) in enumerate(samples)]
    rows += [rows[i % len(rows)] for i in repeats] if rows else []      # re-deliveries: identical copies
    return rows


def brute_force(rows):
    df = pd.DataFrame(rows, columns=["sample_id", "key", "day", "hour", "capacity", "traffic"])
    df = df.drop_duplicates("sample_id")
    df = df[df["traffic"].notna()]          # pandas counts NaN as missing too
    out = {}
    for (key, day), g in df.groupby(["key", "day"]):
        out[(key[2], day + 1)] = (max(g["traffic"].max(), 0.0), g["traffic"].mean(), len(g),
                                  g["capacity"].max() if g["capacity"].notna().any() else None)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(sample, min_size=0, max_size=40), st.lists(st.integers(0, 100), max_size=10),
       st.integers(1, 6))
def test_daily_rollup_matches_brute_force(spark, samples, repeats, parts):
    rows = build(samples, repeats)
    want = brute_force(rows)
    got = {(r.macdomain, r.day.day): (r.peak, r.average, r.n_samples, r.capacity)
           for r in rollup.daily_rollup(telemetry(spark, rows).repartition(parts)).collect()}
    assert set(got) == set(want)
    for k, (peak, avg, n, cap) in want.items():
        g = got[k]
        assert math.isclose(g[0], peak) and math.isclose(g[1], avg, rel_tol=1e-9, abs_tol=1e-9) and g[2] == n
        assert (g[3] is None and cap is None) or math.isclose(g[3], cap)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(sample, min_size=1, max_size=40), st.integers(1, 5))
def test_raw_series_positions_match_brute_force(spark, samples, parts):
    rows = build(samples, [])
    df = pd.DataFrame(rows, columns=["sample_id", "key", "day", "hour", "capacity", "traffic"])
    df = df[df["traffic"].notna()]
    got = {r.sample_id: r.idx for r in rollup.raw_series(telemetry(spark, rows).repartition(parts)).collect()}
    want = {}
    for _, g in df.groupby("key"):
        g = g.sort_values(["day", "hour", "traffic", "sample_id"])
        want.update({sid: i for i, sid in enumerate(g["sample_id"])})
    assert got == want
    assert np.all(np.array(sorted(got)) == np.array(sorted(want)))
