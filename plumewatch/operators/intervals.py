"""Time intervals: unions of overlapping intervals, splitting by calendar
period, and point-in-interval joins.

Point-in-interval joins are equi-joins on (key, time bucket): each interval is
listed once per bucket it touches and each point looks up only its own bucket,
so the join never compares a point with intervals of other buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def _one_micro():
    return F.expr("INTERVAL 1 MICROSECOND")


def merge_intervals(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Union of the [start, end) intervals of each key: ``key``, ``start``, ``end``
    of non-overlapping intervals.  Intervals that touch or overlap merge."""
    w = Window.partitionBy(key).orderBy(start, end)
    prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = df.select(key, start, end).withColumn(
        "_iv_new", F.when(prev_end.isNull() | (F.col(start) > prev_end), 1).otherwise(0))
    grouped = flagged.withColumn("_iv_g", F.sum("_iv_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(key, "_iv_g").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_iv_g")


def buckets_touched(start: Column, end: Column, unit: str) -> Column:
    """Array of ``unit`` starts that the interval [start, end) touches."""
    first = F.date_trunc(unit, start)
    last = F.date_trunc(unit, end - _one_micro())
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    return F.when(end > start, F.sequence(first, last, step)).otherwise(F.array().cast("array<timestamp>"))


def split_by_period(df: DataFrame, start: str, end: str, unit: str, period: str = "period") -> DataFrame:
    """One row per interval and ``unit`` period it overlaps, with the overlap in
    seconds as ``overlap_seconds``."""
    exploded = df.withColumn(period, F.explode(buckets_touched(F.col(start), F.col(end), unit)))
    nxt = F.col(period) + F.expr(f"INTERVAL 1 {unit.upper()}")
    lo = F.greatest(F.col(start), F.col(period))
    hi = F.least(F.col(end), nxt)
    return exploded.withColumn("overlap_seconds", (F.unix_micros(hi) - F.unix_micros(lo)) / F.lit(1e6))


def intervals_by_bucket(df: DataFrame, start: str, end: str, unit: str, bucket: str = "_iv_b") -> DataFrame:
    """Intervals listed once per ``unit`` bucket they touch (column ``bucket``)."""
    return df.withColumn(bucket, F.explode(buckets_touched(F.col(start), F.col(end), unit)))
