"""Ordered scans over per-entity series: previous values, runs and islands.

Questions like "the previous reading", "runs of equal values" or "gaps between
readings" are scans along each series in time order, i.e. windows partitioned
by the entity.  A series holding a large share of all rows would put all of it
in one task, so series above a row threshold (see ``operators.hot``) are also
partitioned by time bucket: the scan runs inside the buckets, and bucket edges
are stitched through small tables with one row per series-bucket (whose own
windows hold one row per bucket).  Both plans give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumewatch.operators.hot import HOT_SERIES_ROWS, by_size

_NULL_KEY = -(2**63)


def _surrogates(keys: Sequence[str], ts: str, split: str) -> dict[str, Column]:
    cols = {}
    for k in keys:
        cols[f"_sq_n_{k}"] = F.col(k).isNull()
        cols[f"_sq_k_{k}"] = F.coalesce(F.col(k).cast("bigint"), F.lit(_NULL_KEY))
    cols["_sq_b"] = F.coalesce(F.unix_micros(F.date_trunc(split, F.col(ts))), F.lit(_NULL_KEY))
    return cols


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    split: str = "day",
    prefix: str = "prev_",
    hot_rows: int | None = HOT_SERIES_ROWS,
) -> DataFrame:
    """``with_previous`` for hot series, a plain ``lag`` window for the rest."""
    def plain(part: DataFrame) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
        return part.withColumns({**{f"{prefix}{c}": F.lag(c).over(w) for c in columns},
                                 "has_prev": F.row_number().over(w) > 1})

    return by_size(df, keys, plain, lambda part: with_previous(part, keys, order, columns, split, prefix), hot_rows)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    split: str = "day",
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each of ``columns``: its value on the previous row of
    the same ``keys`` series in ``order`` (NULL on the first row), plus
    ``has_prev``.  ``order[0]`` must be the series time."""
    sk = _surrogates(keys, order[0], split)
    series = [c for c in sk if c != "_sq_b"]
    part = [*series, "_sq_b"]
    d = df.withColumns(sk)
    ordering = [F.col(c).asc_nulls_first() for c in order]
    w = Window.partitionBy(*part).orderBy(*ordering)
    d = d.withColumns({"_sq_rn": F.row_number().over(w),
                       **{f"_sq_lag_{c}": F.lag(c).over(w) for c in columns}})
    last = (df.withColumns(sk).groupBy(*part)
            .agg(F.max_by(F.struct(*[F.col(c) for c in columns]),
                          F.struct(*[F.col(c) for c in order])).alias("_sq_last")))
    carry = last.select(*part, F.lag("_sq_last").over(Window.partitionBy(*series).orderBy("_sq_b")).alias("_sq_prev"))
    out = d.join(carry, on=part, how="left")
    first = F.col("_sq_rn") == 1
    out = out.withColumns({
        **{f"{prefix}{c}": F.when(first, F.col("_sq_prev")[c]).otherwise(F.col(f"_sq_lag_{c}")) for c in columns},
        "has_prev": ~first | F.col("_sq_prev").isNotNull(),
    })
    return out.drop(*[c for c in out.columns if c.startswith("_sq_")])


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    split: str = "day",
    prefix: str = "next_",
) -> DataFrame:
    """Add ``next_<c>`` for each of ``columns``: its value on the following row of
    the same ``keys`` series in ``order`` (NULL on the last row).  Bucketed like
    ``with_previous``: the first row of the next non-empty bucket closes each
    bucket."""
    sk = _surrogates(keys, order[0], split)
    series = [c for c in sk if c != "_sq_b"]
    part = [*series, "_sq_b"]
    d = df.withColumns(sk)
    ordering = [F.col(c).asc_nulls_first() for c in order]
    w = Window.partitionBy(*part).orderBy(*ordering)
    d = d.withColumns({"_sq_last": F.lead(F.lit(1)).over(w).isNull(),
                       **{f"_sq_lead_{c}": F.lead(c).over(w) for c in columns}})
    first = (df.withColumns(sk).groupBy(*part)
             .agg(F.min_by(F.struct(*[F.col(c) for c in columns]),
                           F.struct(*[F.col(c) for c in order])).alias("_sq_first")))
    carry = first.select(*part, F.lead("_sq_first").over(Window.partitionBy(*series).orderBy("_sq_b"))
                         .alias("_sq_next"))
    out = d.join(carry, on=part, how="left")
    last = F.col("_sq_last")
    out = out.withColumns({f"{prefix}{c}": F.when(last, F.col("_sq_next")[c]).otherwise(F.col(f"_sq_lead_{c}"))
                           for c in columns})
    return out.drop(*[c for c in out.columns if c.startswith("_sq_")])


def next_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    split: str = "day",
    prefix: str = "next_",
    hot_rows: int | None = HOT_SERIES_ROWS,
) -> DataFrame:
    """``with_next`` for hot series, a plain ``lead`` window for the rest."""
    def plain(part: DataFrame) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
        return part.withColumns({f"{prefix}{c}": F.lead(c).over(w) for c in columns})

    return by_size(df, keys, plain, lambda part: with_next(part, keys, order, columns, split, prefix), hot_rows)


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    flag: Column,
    out: str,
    split: str = "day",
) -> DataFrame:
    """Add ``out``: number of rows with ``flag`` true up to and including each row
    of its series in ``order``.  Used to number islands (runs, episodes)."""
    sk = _surrogates(keys, order[0], split)
    series = [c for c in sk if c != "_sq_b"]
    part = [*series, "_sq_b"]
    d = df.withColumns(sk).withColumn("_sq_f", F.when(flag, 1).otherwise(0))
    ordering = [F.col(c).asc_nulls_first() for c in order]
    w = Window.partitionBy(*part).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_sq_in", F.sum("_sq_f").over(w))
    totals = d.groupBy(*part).agg(F.sum("_sq_f").alias("_sq_t"))
    before = totals.select(*part, F.coalesce(F.sum("_sq_t").over(
        Window.partitionBy(*series).orderBy("_sq_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_sq_before"))
    res = d.join(before, on=part, how="left").withColumn(out, F.col("_sq_before") + F.col("_sq_in"))
    return res.drop(*[c for c in res.columns if c.startswith("_sq_")])


def _islands_plain(df, keys, order, carry, same_as_prev):
    ordering = [F.col(c).asc_nulls_first() for c in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    cont = F.coalesce(F.lag("_is_m").over(w), F.lit(False))
    if same_as_prev:
        cont = cont & F.coalesce(F.col(same_as_prev) == F.lag(same_as_prev).over(w), F.lit(False))
    flagged = df.withColumn("_is_start", F.col("_is_m") & ~cont)
    return flagged.withColumn("island", F.sum(F.when(F.col("_is_start"), 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, 0))).drop("_is_start")


def _islands_split(df, keys, order, carry, same_as_prev, split):
    prev = with_previous(df, keys, order, carry, split=split)
    cont = F.coalesce(F.col("prev__is_m"), F.lit(False))
    if same_as_prev:
        cont = cont & F.coalesce(F.col(same_as_prev) == F.col(f"prev_{same_as_prev}"), F.lit(False))
    starts = F.col("_is_m") & ~cont
    return running_count(prev, keys, order, starts, "island", split=split).select(*df.columns, "island")


def islands(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    member: Column,
    same_as_prev: str | None = None,
    split: str = "day",
    hot_rows: int | None = HOT_SERIES_ROWS,
) -> DataFrame:
    """Number maximal runs of consecutive ``member`` rows per series.

    A member row continues the run of the row before it when that row is a
    member too and, with ``same_as_prev``, holds the same value in that column.
    Returns the member rows with ``island``, a run number unique within its
    series; other rows are dropped.  Series above ``hot_rows`` rows are
    scanned in ``split`` buckets (``hot_rows=None``: all series).
    """
    carry = ["_is_m"] + ([same_as_prev] if same_as_prev else [])
    base = df.withColumn("_is_m", member)
    numbered = by_size(base, keys,
                       lambda part: _islands_plain(part, keys, order, carry, same_as_prev),
                       lambda part: _islands_split(part, keys, order, carry, same_as_prev, split),
                       hot_rows)
    return numbered.where(F.col("_is_m")).select(*df.columns, "island")
