"""Quality and approximate jobs against brute-force versions over the sf0.01 and odd tables."""

import os
import unicodedata

import numpy as np
import pandas as pd
import pytest

from headroom.plans import quality

DASHES = "‐‑‒–—―−"


def load(root):
    return pd.read_parquet(os.path.join(root, "telemetry.parquet"))


def norm(text):
    t = unicodedata.normalize("NFKC", text)
    for d in DASHES:
        t = t.replace(d, "-")
    return " ".join(t.lower().split())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_key_variants(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    tel = load(root)
    keys = tel.groupby(["phub", "cmts", "macdomain"])["sample_id"].nunique().reset_index(name="n_samples")
    for k in ("phub", "cmts", "macdomain"):
        keys[f"norm_{k}"] = keys[k].map(norm)
    nk = ["norm_phub", "norm_cmts", "norm_macdomain"]
    keys["n_variants"] = keys.groupby(nk)["phub"].transform("size")
    want = {(r.phub, r.cmts, r.macdomain): (r.norm_phub, r.norm_cmts, r.norm_macdomain, r.n_variants, r.n_samples)
            for r in keys[keys.n_variants > 1].itertuples()}
    got = {(r.phub, r.cmts, r.macdomain): (r.norm_phub, r.norm_cmts, r.norm_macdomain, r.n_variants, r.n_samples)
           for r in quality.run_series_key_variants(spark, root).collect()}
    assert got == want and len(got) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_aggregates_stay_within_their_bounds(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    tel = load(root).drop_duplicates("sample_id")
    tel = tel[tel["traffic"].notna()]
    tel["day"] = tel["ts"].dt.date
    groups = {k: np.sort(g["traffic"].to_numpy()) for k, g in tel.groupby(["phub", "cmts", "macdomain"])}
    for r in quality.run_approx_traffic_quantiles(spark, root).collect():
        values = groups[(r.phub, r.cmts, r.macdomain)]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = np.nonzero(values == v)[0] + 1
            # within 1% of the ranks, or one rank for series too short for that
            assert len(ranks) and np.min(np.abs(ranks / n - q)) <= max(0.01, 1.0 / n) + 1e-12
    exact = tel.groupby("day").agg(n_samples=("sample_id", "size"),
                                   n_series=("phub", lambda s: len(set(zip(s, tel.loc[s.index, "cmts"],
                                                                           tel.loc[s.index, "macdomain"])))))
    got = {r.day: (r.n_series, r.n_samples) for r in quality.run_approx_daily_series_count(spark, root).collect()}
    assert set(got) == set(exact.index)
    for day, row in exact.iterrows():
        assert got[day][1] == row.n_samples
        assert abs(got[day][0] - row.n_series) <= 0.05 * row.n_series
