"""Time-series operators: resampling to time buckets and rolling means.

Rolling means run over already-resampled buckets (hours, days), never over raw
readings, so each window partition holds at most a day of hours or a series of
days, whatever the volume of readings behind them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def resample(
    df: DataFrame,
    ts: str,
    unit: str,
    keys: Sequence[str],
    means: Mapping[str, str],
    bucket: str,
    count: str | None = "readings",
) -> DataFrame:
    """Group rows by ``keys`` and ``date_trunc(unit, ts)`` (named ``bucket``).

    ``means`` maps output names to columns averaged over their non-NULL values.
    Buckets without rows produce no row; NULL keys and times form groups.
    """
    aggs = ([F.count(F.lit(1)).alias(count)] if count else []) + [F.avg(c).alias(o) for o, c in means.items()]
    return df.groupBy(*keys, F.date_trunc(unit, F.col(ts)).alias(bucket)).agg(*aggs)


def partial_sums(df: DataFrame, group: Sequence, columns: Sequence[str], count: str = "_n") -> DataFrame:
    """Per group: row count plus sum and non-NULL count of each column.

    Sums and counts re-aggregate exactly into coarser groups, which lets a
    report aggregate readings once and then join small partial results.
    """
    aggs = [F.count(F.lit(1)).alias(count)]
    for c in columns:
        aggs += [F.sum(c).alias(f"_s_{c}"), F.count(c).alias(f"_c_{c}")]
    return df.groupBy(*group).agg(*aggs)


def rolling_mean(
    df: DataFrame,
    columns: Mapping[str, str],
    keys: Sequence[str],
    ts: str,
    span_seconds: int,
) -> DataFrame:
    """Mean of ``columns`` over rows of the same ``keys`` whose ``ts`` lies
    within ``span_seconds`` before the row's own, both ends included.

    Means are unweighted over the rows present (missing buckets are skipped);
    rows with a NULL ``ts`` average over the NULL-time rows of their keys.
    """
    order = F.unix_timestamp(F.col(ts))
    w = Window.partitionBy(*keys).orderBy(order).rangeBetween(-span_seconds, 0)
    return df.withColumns({out: F.avg(c).over(w) for out, c in columns.items()})
