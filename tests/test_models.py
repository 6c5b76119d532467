"""Queries without a stated result: checked against brute force, bounds and held-out accuracy."""

import math

import numpy as np
import pandas as pd
import pytest

from plumewatch.plans import models, readings
from tests.oracle import duck

CURRENT = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) AS rn
    FROM emission_readings WHERE emission_id IS NOT NULL) WHERE rn = 1
"""


@pytest.fixture(scope="module")
def base(sf_dirs):
    return sf_dirs[0]


@pytest.fixture(scope="module")
def cur(base):
    return duck(base).execute(CURRENT).df()


def test_approx_quantiles_within_rank_error(spark, base, cur):
    got = readings.approx_methane_quantiles(spark, base).toPandas().set_index("asset_id")
    vals = cur[cur.asset_id.notna() & cur.methane_level.notna() & ~np.isnan(cur.methane_level.astype(float))]
    for asset, g in vals.groupby("asset_id"):
        v = np.sort(g.methane_level.to_numpy(float))
        n = len(v)
        row = got.loc[asset]
        assert row.readings == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            p = row[col]
            assert np.any(v == p)
            assert (v <= p).mean() >= q - 0.01 - 1e-12
            assert (v < p).mean() <= q + 0.01 + 1e-12


def test_approx_distinct_within_five_percent(spark, base):
    exact = duck(base).execute(
        "SELECT \"timestamp\"::DATE AS day, count(DISTINCT asset_id) AS n FROM emission_readings "
        "WHERE asset_id IS NOT NULL AND \"timestamp\" IS NOT NULL GROUP BY ALL").df().set_index("day")
    got = readings.approx_distinct_assets_daily(spark, base).toPandas()
    assert len(got) == len(exact)
    for _, r in got.iterrows():
        n = exact.loc[pd.Timestamp(r.day).date()].n if pd.Timestamp(r.day).date() in exact.index else \
            exact.loc[pd.Timestamp(r.day)].n
        assert abs(r.approx_assets - n) <= 0.05 * n


def test_sample_is_a_bounded_repeatable_subset(spark, base, cur):
    a = readings.stratified_reading_sample(spark, base, seed=3)
    b = readings.stratified_reading_sample(spark, base, seed=3)
    c = readings.stratified_reading_sample(spark, base, seed=4)
    ids_a = {r.emission_id for r in a.select("emission_id").collect()}
    assert ids_a == {r.emission_id for r in b.select("emission_id").collect()}
    assert ids_a != {r.emission_id for r in c.select("emission_id").collect()}
    assert a.count() == len(ids_a)
    counts = a.groupBy("asset_id").count().toPandas().set_index("asset_id")["count"]
    for asset, n in cur.groupby(cur.asset_id.fillna(-1)).size().items():
        k = counts.get(asset if asset != -1 else None, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def _lloyd(x, ids, k=5, rounds=100):
    order = np.argsort(ids)
    centres = x[order[:k]].copy()
    assign = None
    for _ in range(rounds):
        d = np.sqrt(((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1))
        new = d.argmin(1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for j in range(k):
            if (assign == j).any():
                centres[j] = x[assign == j].mean(0)
    d = np.sqrt(((x - centres[assign]) ** 2).sum(-1))
    return assign, d


def test_kmeans_matches_brute_force(spark, base, cur):
    g = cur[cur.asset_id.notna()].groupby("asset_id")[["methane_level", "co2_level", "nox_level"]].mean().dropna()
    z = (g - g.mean()) / g.std(ddof=0)
    assign, dist = _lloyd(z.to_numpy(), z.index.to_numpy())
    got = models.asset_profile_clusters(spark, base).toPandas().set_index("asset_id").loc[z.index]
    assert (got.cluster.to_numpy() == assign).all()
    assert np.allclose(got.distance.to_numpy(), dist)


def test_forecast_beats_naive_on_march(spark, base, cur):
    f = models.methane_daily_forecast(spark, base).toPandas()
    c = cur[cur.asset_id.notna() & cur["timestamp"].notna()].copy()
    c["day"] = pd.to_datetime(c["timestamp"]).dt.tz_localize(None).dt.normalize()
    daily = c.groupby(["asset_id", "day"]).methane_level.mean().reset_index()
    train = daily[daily.day < "2025-03-01"]
    actual = daily[(daily.day >= "2025-03-01") & (daily.day < "2025-04-01")].dropna()
    naive = train.dropna().sort_values("day").groupby("asset_id").methane_level.apply(lambda s: s.iloc[-7:].mean())
    f["day"] = pd.to_datetime(f["day"])
    m = f.merge(actual, on=["asset_id", "day"])
    assert len(m) > 0
    err = (m.forecast - m.methane_level).abs().mean()
    err_naive = (m.asset_id.map(naive) - m.methane_level).abs().mean()
    assert err <= 1.1 * err_naive
    eligible = train.groupby("asset_id").size()
    assert set(f.asset_id) == set(eligible[eligible >= 14].index)
    assert f.groupby("asset_id").size().eq(31).all()


def test_anomaly_scores_match_brute_force(spark, base, cur):
    cols = ["methane_level", "co2_level", "nox_level", "temperature", "pressure", "flow_rate"]
    c = cur[cur.asset_id.notna()].copy()
    stats = c.groupby("asset_id")[cols].agg(["mean", lambda s: s.std(ddof=0)])
    got = models.reading_anomaly_scores(spark, base).toPandas().set_index("emission_id")
    sample = c.sample(200, random_state=1)
    for _, r in sample.iterrows():
        zs = []
        for col in cols:
            mean, sd = stats.loc[r.asset_id, (col, "mean")], stats.loc[r.asset_id, (col, "<lambda_0>")]
            v = r[col]
            if v is not None and not pd.isna(v) and sd > 0:
                zs.append(abs((v - mean) / sd))
        score = math.sqrt(sum(z * z for z in zs) / len(zs)) if zs else None
        g = got.loc[r.emission_id].anomaly_score
        assert (score is None and pd.isna(g)) or math.isclose(g, score, rel_tol=1e-6)
