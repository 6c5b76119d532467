"""Finding series large enough to need splitting.

Per-series scans (gap fill, previous row, runs, as-of) run as one window per
series.  A series above a row threshold would put too much into one task, so
those few series take a bucketed plan instead.  Counting rows per series is a
map-side-combined aggregation over the key columns only; the list of hot keys
is bounded by (rows / threshold) and capped, beyond which every series takes
the bucketed plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A series with more rows than this is processed in time buckets.
HOT_SERIES_ROWS = 2_000_000
# Past this many hot series, every series takes the bucketed path.
MAX_HOT_SERIES = 1000


def hot_series(df: DataFrame, keys: Sequence[str], hot_rows: int | None = HOT_SERIES_ROWS):
    """``None`` when every series must be bucketed, else the (possibly empty)
    list of key rows of series longer than ``hot_rows``."""
    if hot_rows is None:
        return None
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_hot_n"))
    found = sizes.where(F.col("_hot_n") > hot_rows).select(*keys).limit(MAX_HOT_SERIES + 1).collect()
    return None if len(found) > MAX_HOT_SERIES else found


def in_series(keys: Sequence[str], rows) -> Column:
    """True on rows belonging to one of the listed series (NULL keys match NULL)."""
    hit = F.lit(False)
    for row in rows:
        match = F.lit(True)
        for k in keys:
            match = match & F.col(k).eqNullSafe(F.lit(row[k]))
        hit = hit | match
    return hit


def by_size(df: DataFrame, keys: Sequence[str], plain, bucketed, hot_rows: int | None = HOT_SERIES_ROWS) -> DataFrame:
    """``plain(df)`` for ordinary series and ``bucketed(df)`` for hot ones, unioned."""
    hot = hot_series(df, keys, hot_rows)
    if hot is None:
        return bucketed(df)
    if not hot:
        return plain(df)
    is_hot = in_series(keys, hot)
    return plain(df.where(~is_hot)).unionByName(bucketed(df.where(is_hot)))
