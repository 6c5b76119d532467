"""Properties of the cleaning and reporting plans, and checks on their physical plans."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plumewatch.operators.clean import  fill_trailing_mean
from plumewatch.sources.feeds import FEED_SCHEMAS

T0 = dt.datetime(2025, 2, 27)

row = st.tuples(
    st.integers(1, 40),                                   # emission_id (repeats allowed)
    st.sampled_from([1, 2, 3, None]),                     # asset_id
    st.one_of(st.none(), st.integers(0, 60 * 24 * 4)),    # minutes after T0
    st.one_of(st.none(), st.floats(-5, 120, allow_nan=False), st.just(float("nan"))),
    st.sampled_from(["NORMAL", "WARNING", "CRITICAL", None, " normal"]),
)


def _frame(spark, rows):
    # made-up readings for property checks
    data = [(e, a, 1, None if m is None else T0 + dt.timedelta(minutes=m), v, 1.0, None, v, 2.0, v, s,
             T0 + dt.timedelta(days=5), "f.csv") for e, a, m, v, s in rows]
    return spark.createDataFrame(data, FEED_SCHEMAS["emission_readings"])


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=60))
def test_fill_keeps_rows_and_values_and_ignores_plan(spark, rows):
    df = _frame(spark, rows)
    plain = fill_trailing_mean(df, split=None)
    assert plain.count() == df.count()
    kept = df.where(F.col("methane_level").isNotNull()).select("emission_id", "asset_id", "timestamp",
                                                               "methane_level")
    assert kept.exceptAll(plain.select(*kept.columns)).count() == 0
    for split in ("hour", "day"):
        other = fill_trailing_mean(df.repartition(3), split=split, hot_rows=None)
        assert other.exceptAll(plain).count() == 0 and plain.exceptAll(other).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
