"""Leak queries on hand-made readings, and the risk model against what happened."""

import datetime as dt

import duckdb
import pytest

from plumewatch.operators.asof import asof_next
from plumewatch.plans import leaks, operations
from plumewatch.sources.feeds import FEED_SCHEMAS

D0 = dt.datetime(2025, 1, 31, 12)


def readings(spark, rows):
    """Rows of (id, asset, hours after D0, methane, flow)."""
    full = [(i, a, 1, D0 + dt.timedelta(hours=h), m, 1.0, 1.0, 1.0, 1.0, f, "NORMAL", D0, "f") for i, a, h, m, f in rows]
    return spark.createDataFrame(full, FEED_SCHEMAS["emission_readings"])


def test_released_methane_is_split_at_month_starts(spark):
    df = readings(spark, [(1, 7, 0, 2.0, 3.0), (2, 7, 6, 4.0, 1.0), (3, 7, 6, 8.0, 1.0), (4, 7, 8, None, 1.0), (5, 7, 100, 1.0, 1.0)])
    got = {r.month.month: tuple(r)[2:] for r in leaks.methane_released(df).collect()}
    # January: 6 h at 2; then 6 h at 8 until midnight and 18 h after it; the last reading stands for a day.
    assert got[1] == pytest.approx((12.0, 2 * 3 * 6 + 8 * 6, (2 * 6 + 8 * 6) / 12))
    assert got[2] == pytest.approx((42.0, 8 * 18 + 24, (8 * 18 + 24) / 42))


@pytest.mark.parametrize("hot_rows", [None, 10**6])
def test_next_event_breaks_ties_by_number(spark, hot_rows):
    rows = spark.createDataFrame([(1, D0), (1, D0 + dt.timedelta(days=3)), (1, None), (None, D0)], "k long, t timestamp")
    events = spark.createDataFrame([(1, D0, 9), (1, D0, 4), (1, D0 + dt.timedelta(days=2), 1), (None, D0, 2)], "k long, at timestamp, n long")
    got = asof_next(rows, events, "k", "t", "at", "n", ["n"], hot_rows=hot_rows).collect()
    assert {(r.k, r.t): r.match and r.match.n for r in got} == {(1, D0): 4, (1, D0 + dt.timedelta(days=3)): None, (1, None): None, (None, D0): None}


def test_a_renewal_leaves_the_earlier_certificate_valid(spark):
    day = lambda n: dt.date(2025, 1, n)
    inspectors = spark.createDataFrame([(1, day(1), day(10)), (1, day(20), None), (None, None, None)], "inspector_id long, certified_from date, certified_to date")
    at = lambda n: dt.datetime(2025, 1, n, 23)
    items = spark.createDataFrame([("m", k, at(n), 1, i) for k, (n, i) in enumerate([(10, 1), (11, 1), (20, 1), (5, 2), (5, None)])],
                                  "work_type string, record_id long, work_ts timestamp, asset_id long, inspector_id long")
    assert {r.record_id: r.reason for r in operations.without_certificate(items, inspectors).collect()} == {1: "not_certified", 3: "unknown_inspector"}


def test_risk_beats_the_average_and_knows_no_later_reading(spark, sf_dirs, tmp_path):
    origin = dt.datetime(2025, 3, 1)
    for base in sf_dirs:
        risk = {(r.asset_id, r.week_start): r.risk for r in leaks.leak_week_risk(spark, base).collect()}
        con = duckdb.connect()
        con.execute(f"""CREATE VIEW cur AS SELECT *, floor((epoch("timestamp") - epoch(TIMESTAMP '2025-03-01')) / 604800) AS week
                        FROM '{base}/emission_readings.parquet' WHERE emission_id IS NOT NULL AND asset_id IS NOT NULL
                        QUALIFY row_number() OVER (PARTITION BY emission_id ORDER BY received_ts DESC) = 1""")
        high = set(con.execute("SELECT DISTINCT asset_id, week FROM cur WHERE methane_level > 25 AND NOT isnan(methane_level)").fetchall())
        assets = {a for (a,) in con.execute("SELECT DISTINCT asset_id FROM cur WHERE week < 0").fetchall()}
        assert set(risk) == {(a, origin + dt.timedelta(weeks=w)) for a in assets for w in range(4)}
        share = sum((a, w) in high for a in assets for w in range(-8, 0)) / len(assets) / 8
        outcome = {(a, t): float((a, (t - origin).days // 7) in high) for a, t in risk}
        error = lambda guess: sum((guess(k) - v) ** 2 for k, v in outcome.items())
        assert error(risk.get) <= 0.9 * error(lambda _: share)
    spark.read.parquet(f"{base}/emission_readings.parquet").where("timestamp < '2025-03-01'").write.parquet(f"{tmp_path}/emission_readings.parquet")
    before = {(r.asset_id, r.week_start): r.risk for r in leaks.leak_week_risk(spark, str(tmp_path)).collect()}
    assert {k: before[k] for k in risk} == pytest.approx(risk)


def test_no_readings_no_risk(spark):
    assert leaks.leak_risk(readings(spark, []), dt.datetime(2025, 3, 1)).count() == 0


def test_scoring_needs_no_functions_outside_sql(spark):
    daily = [(k, k % 3, -24.0 * k, 50.0 if k % 3 == 1 else 1.0, 1.0) for k in range(60)]
    risk = leaks.leak_risk(readings(spark, daily), dt.datetime(2025, 2, 1))
    assert "UDF" not in risk._jdf.queryExecution().toString()
    assert all(0 < r.risk < 1 for r in risk.collect())
