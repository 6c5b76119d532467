"""Filed series, gas volumes, fill accuracy and level shifts on hand-made rows."""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumewatch.operators.clean import MEASURES
from plumewatch.operators.segments import level_cuts
from plumewatch.plans import filing, fills, level_shifts
from plumewatch.sources.feeds import FEED_SCHEMAS

D0 = dt.datetime(2025, 1, 31, 12)
hours = lambda h: D0 + dt.timedelta(hours=h)


def readings(spark, rows):
    """Rows of (id, asset, hours after D0, methane, flow)."""
    full = [(i, a, 1, hours(h), m, 1.0, 1.0, 1.0, 1.0, f, "NORMAL", D0, "f") for i, a, h, m, f in rows]
    return spark.createDataFrame(full, FEED_SCHEMAS["emission_readings"])


def test_out_of_control_readings_are_substituted(spark):
    df = readings(spark, [(1, 7, 0, 2.0, 1.0), (2, 7, 0.5, 4.0, 1.0), (3, 7, 1, 50.0, 1.0), (4, 7, 2, float("nan"), 1.0),
                          (5, 7, 2.5, 101.0, 1.0), (6, 7, 4, 9.0, 1.0), (7, 7, 6, None, 1.0), (8, 8, 0, -1.0, 1.0)])
    checks = [(1, 7, hours(0.9), "METHANE", 1.0, 1.0, True), (2, 7, hours(0.9), "METHANE", 1.0, 1.0, False), (3, 7, hours(0.95), "CO2", 1.0, 1.0, True),
              (4, 7, hours(0.95), "METHANE", 1.0, 1.0, None), (5, 7, hours(3), "METHANE", 1.0, 1.0, True)]
    calibrations = spark.createDataFrame(
        checks, "calibration_id long, asset_id long, calibration_ts timestamp, gas string, reference_value double, measured_value double, passed boolean")
    judged = filing.judged_methane(df, calibrations)
    assert {r.emission_id: r.reason for r in judged.collect()} == {
        1: None, 2: None, 3: "out_of_control", 4: "not_a_number", 5: "out_of_range", 6: None, 8: "out_of_range"}
    series = filing.complete_hours(judged.where("reason IS NULL")).orderBy("hour").collect()
    assert [tuple(r) for r in series] == [
        (7, hours(0), 3.0, 2, "measured"), *[(7, hours(h), 6.0, 0, "substituted") for h in (1, 2, 3)], (7, hours(4), 9.0, 1, "measured")]


def test_rejected_readings_are_kept(spark, sf_dirs):
    filing.validated_hourly_methane(spark, sf_dirs[0])
    kept = spark.table(filing.REJECTED_TABLE)
    assert kept.count() and not kept.where("reason IS NULL").count()


def test_shared_gas_adds_up(spark, sf_dirs):
    for base in sf_dirs:
        out = filing.gas_allocation_daily(spark, base)
        production = filing._load(spark, base, "gas_production")
        want = filing.latest_production(production).where(F.col("site_id").isNotNull() & filing.finite("gas_volume_mcf"))
        total = lambda df, value: {tuple(r[:2]): r[2] for r in df.groupBy("site_id", "production_date").agg(F.sum(value)).collect()}
        assert total(out, F.col("own_volume_mcf") + F.col("shared_volume_mcf")) == pytest.approx(total(want, "gas_volume_mcf"))


def test_guesses_do_not_depend_on_the_plan(spark):
    rng = np.random.default_rng(5)
    value = lambda: None if rng.random() < 0.4 else float(rng.integers(100))
    rows = [(k, k % 2, float(rng.integers(60)), value(), value()) for k in range(300)]
    series = readings(spark, rows).select("asset_id", *fills.ORDER, *MEASURES)
    plain, cut = (fills.with_guesses(series, hot_rows=n) for n in (10**6, None))
    assert cut.columns == plain.columns
    got, want = ({r.emission_id: [None if v is None else round(v, 9) for v in r[3:]] for r in df.collect()} for df in (cut, plain))
    assert got == want


def cheapest(levels, shortest):
    """All cuttings tried one by one."""
    n, x = len(levels), np.array(levels, float)
    price = np.mean(np.diff(x) ** 2) * np.log(n)
    best = None
    for count in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), count):
            parts = np.split(x, cuts)
            if min(map(len, parts)) >= shortest:
                cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + price * count
                if best is None or cost < best[0] - 1e-9:
                    best = cost, cuts
    return best[1]


def test_cuts_equal_all_cuttings_tried():
    rng = np.random.default_rng(2)
    found = 0
    for k in range(150):
        levels = np.repeat(rng.integers(0, 4, 5), rng.integers(2, 5, 5)) + rng.integers(0, 2, 1) * rng.normal(0, 0.3, 1)
        levels = levels + (rng.normal(0, 0.4, len(levels)) if k % 3 else 0)
        cuts = level_cuts(levels, 3)
        assert cuts == cheapest(levels, 3) == level_cuts(levels + 1000, 3)
        found += len(cuts)
    assert found > 100 and level_cuts(np.full(30, 2.0)) == () and level_cuts(np.array([0.0] * 4 + [9.0] * 5)) == ()


def test_a_lasting_rise_is_found_on_its_first_day(spark):
    level = lambda day: 5 + day % 2 + (8 if day >= 12 else 0) + (90 if day == 5 else 0)
    rows = [(3 * d + k, 7, 24 * d + k, float(level(d)) + k, 1.0) for d in range(24) for k in range(3)] + [(900, 7, 30, float("nan"), 1.0), (901, 8, 0, 1.0, 1.0)]
    rows = [r for r in rows if r[0] // 3 != 5]
    (shift,) = level_shifts.level_shifts(readings(spark, rows)).collect()
    assert (shift.asset_id, shift.shift_day) == (7, (D0 + dt.timedelta(days=12)).date())
    assert shift.mean_after - shift.mean_before == pytest.approx(8, abs=0.2)
