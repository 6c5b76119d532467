"""The bucketed plans for hot series give the same rows as the plain ones."""

import random
import datetime as dt

from pyspark.sql import functions as F

from plumewatch.operators.asof import asof_latest
from plumewatch.operators.sequence import islands, previous_values

T0 = dt.datetime(2025, 1, 1)


def _series(spark, n=800, seed=3):
    # made-up readings: three assets (one NULL), irregular times, repeated values
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        asset = rnd.choice([1, 2, None])
        t = T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5))
        v = rnd.choice([None, 10.0, 10.0, 30.0, 30.0, float(rnd.randint(0, 40))])
        rows.append((i, asset, t, v))
    return spark.createDataFrame(rows, "emission_id bigint, asset_id bigint, timestamp timestamp, methane_level double")


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_islands_bucketed_equals_plain(spark):
    df = _series(spark)
    for member, same in ((F.col("methane_level") > 25, None), (F.col("methane_level").isNotNull(), "methane_level")):
        plain = islands(df, ["asset_id"], ["timestamp", "emission_id"], member, same)
        split = islands(df, ["asset_id"], ["timestamp", "emission_id"], member, same, hot_rows=None)
        # island numbers are per series and agree between the plans
        _same(plain, split)


def test_previous_values_bucketed_equals_plain(spark):
    df = _series(spark)
    plain = previous_values(df, ["asset_id"], ["timestamp", "emission_id"], ["timestamp", "methane_level"])
    split = previous_values(df, ["asset_id"], ["timestamp", "emission_id"], ["timestamp", "methane_level"],
                            hot_rows=None)
    _same(plain, split)


def test_asof_bucketed_equals_plain(spark):
    left = _series(spark, 500, 4).select("emission_id", "asset_id", "timestamp")
    rnd = random.Random(9)
    events = spark.createDataFrame(
        [(rnd.choice([1, 2]), T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5)), i, float(i)) for i in range(60)],
        "asset_id bigint, changed_ts timestamp, change_seq bigint, value double")
    args = (left, events, "asset_id", "timestamp", "changed_ts", ["change_seq"], ["change_seq", "value"])
    _same(asof_latest(*args), asof_latest(*args, hot_rows=None))


def test_spike_scores_by_day_equal_single_window(spark, sf_dirs):
    from plumewatch.plans.current import current_readings
    from plumewatch.plans.readings import spike_scores
    from plumewatch.sources.feeds import load_table

    cur = current_readings(load_table(spark, sf_dirs[0], "emission_readings"))
    plain = spike_scores(cur)
    split = spike_scores(cur, hot_rows=None)
    cols = ["emission_id", "asset_id", "timestamp", "methane_level"]
    _same(plain.select(*cols), split.select(*cols))
    got = {r.emission_id: r.z_score for r in split.collect()}
    for r in plain.collect():
        assert abs(got[r.emission_id] - r.z_score) <= 1e-9 * max(1.0, abs(r.z_score))


def test_baseline_from_hourly_moments_on_edges_and_flat_series(spark):
    from plumewatch.plans.readings import _baseline_by_hour

    # made-up readings: a sensor stuck at 0.1, a tie, and one exactly a day after the first
    minutes = [*range(0, 1200, 7), 1193, 1440, 1441, 2900]
    rows = [(i, 1, T0 + dt.timedelta(minutes=m), 0.1 if m < 1440 else 5.0) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "emission_id long, asset_id long, timestamp timestamp, methane_level double").withColumn("_t", F.unix_micros("timestamp"))
    got = {r.emission_id: r for r in _baseline_by_hour(df).collect()}
    assert len(got) == len(rows)
    for i, _, t, _ in rows:
        before = [v for _, _, u, v in rows if dt.timedelta(0) < t - u < dt.timedelta(days=1)]
        assert got[i]._n == len(before)
        if len(set(before)) == 1 and len(before) > 1:
            assert got[i].baseline_sd == 0
        elif before:
            assert abs(got[i].baseline_mean - sum(before) / len(before)) < 1e-12
    assert got[len(rows) - 2].baseline_sd > 0


def test_next_values_bucketed_equals_plain(spark):
    from plumewatch.operators.sequence import next_values

    df = _series(spark)
    plain = next_values(df, ["asset_id"], ["timestamp", "emission_id"], ["timestamp", "methane_level"])
    split = next_values(df, ["asset_id"], ["timestamp", "emission_id"], ["timestamp", "methane_level"],
                        hot_rows=None)
    _same(plain, split)
