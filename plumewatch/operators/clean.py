"""Cleaning operators for raw readings: typing, gap filling, defaults, scores.

``fill_trailing_mean`` is the heart of the silver layer.  A missing measure is
replaced by the mean of the non-NULL raw values among the three rows just
before it in its series.  That is one window partitioned by the series key,
which sorts a whole series in one task: fine for ordinary series, but a series
holding a third of all rows would not fit.  Series above a row threshold are
therefore also partitioned by time bucket: rows whose three predecessors lie
in their own bucket are filled inside it, and the last three raw values before
each bucket arrive through a small table with one row per series-bucket.  The
result is exactly that of the single window, with no partition larger than one
series-bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumewatch.functions.scalar import score_by_status
from plumewatch.operators.hot import HOT_SERIES_ROWS, by_size

MEASURES = ["methane_level", "co2_level", "nox_level", "temperature", "pressure", "flow_rate"]

# Typed silver layout of a reading, in column order.
SILVER_TYPES = [
    ("emission_id", "bigint"), ("asset_id", "bigint"), ("site_id", "bigint"), ("timestamp", "timestamp"),
    ("methane_level", "double"), ("co2_level", "double"), ("nox_level", "double"),
    ("temperature", "double"), ("pressure", "double"), ("flow_rate", "double"),
]
SERIES_ORDER = ["timestamp", "emission_id", "received_ts"]

_NULL_KEY = -(2**63)



def conform(df: DataFrame, keep: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """Project readings onto the typed silver columns.

    A value that does not convert becomes NULL (``strict=True`` raises
    instead).  ``alert_status`` is kept as text; ``keep`` names extra columns
    to carry along unchanged.
    """
    cols = [
        (F.col(c).cast(t) if strict else F.col(c).try_cast(t)).alias(c) for c, t in SILVER_TYPES
    ]
    return df.select(*cols, F.col("alert_status").cast("string").alias("alert_status"), *keep)


def _mean_present(values: Sequence[Column]) -> Column:
    """Mean of the non-NULL values among scalar columns; NULL when none, NaN propagates."""
    if not values:
        return F.lit(None).cast("double")
    total = sum((F.coalesce(v, F.lit(0.0)) for v in values[1:]), F.coalesce(values[0], F.lit(0.0)))
    count = sum((F.when(v.isNotNull(), 1).otherwise(0) for v in values[1:]),
                F.when(values[0].isNotNull(), 1).otherwise(0))
    return F.when(count > 0, total / count)


def _series_keys(keys: Sequence[str]) -> dict[str, Column]:
    # Non-NULL surrogates for the series keys (NULL keys form one series), so
    # that joins on them are plain equi-joins on the window's partitioning.
    out = {}
    for k in keys:
        out[f"_pw_n_{k}"] = F.col(k).isNull()
        out[f"_pw_k_{k}"] = F.coalesce(F.col(k).cast("bigint"), F.lit(_NULL_KEY))
    return out


def _keep_or(value: Column, mean: Column, only_missing: bool) -> Column:
    return F.coalesce(value, mean) if only_missing else mean


def _fill_plain(df: DataFrame, measures, keys, order, rows, only_missing=True) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(-rows, -1)
    return df.withColumns({m: _keep_or(F.col(m), F.avg(m).over(w), only_missing) for m in measures})


def _fill_split(df: DataFrame, measures, keys, order, rows, split, only_missing=True) -> DataFrame:
    """Exact trailing-mean fill with series cut into ``split`` time buckets.

    Rows whose ``rows`` predecessors lie in their own bucket are filled inside
    the bucket.  The first ``rows`` rows of a bucket also need the last raw
    values before the bucket: every bucket reports the values of its last
    ``rows`` rows, and a window over buckets (one row per bucket) hands each
    bucket the ``rows`` values that precede it.
    """
    cols = df.columns
    sk = _series_keys(keys)
    series = list(sk)
    sk["_pw_b"] = F.coalesce(F.unix_micros(F.date_trunc(split, F.col(order[0]))), F.lit(_NULL_KEY))
    part = [*series, "_pw_b"]
    ordering = [F.col(c).asc_nulls_first() for c in order]
    w_in = Window.partitionBy(*part).orderBy(*ordering)
    d = df.withColumns(sk).withColumns({
        "_pw_rn": F.row_number().over(w_in),
        "_pw_cnt": F.count(F.lit(1)).over(Window.partitionBy(*part)),
        **{f"_pw_in_{m}": F.avg(m).over(w_in.rowsBetween(-rows, -1)) for m in measures},
        **{f"_pw_lag{j}_{m}": F.lag(m, j).over(w_in) for m in measures for j in range(1, rows)},
    })

    # Values of the last `rows` rows of every bucket (position 1 = last row).
    pos = F.col("_pw_cnt") - F.col("_pw_rn") + 1
    tails = d.where(pos <= rows).groupBy(*part).agg(
        F.least(F.max("_pw_cnt"), F.lit(rows)).alias("_pw_n"),
        *[F.max(F.when(pos == j, F.col(m))).alias(f"_pw_t{j}_{m}") for m in measures for j in range(1, rows + 1)],
    )
    # For each bucket, the values of the `rows` rows before it, newest first,
    # taken from up to `rows` preceding buckets (each holds at least one row).
    wb = Window.partitionBy(*series).orderBy("_pw_b")
    prev = {}
    for i in range(1, rows + 1):
        prev[f"_pw_p{i}"] = F.lag(F.struct("_pw_n", *[f"_pw_t{j}_{m}" for m in measures
                                                      for j in range(1, rows + 1)]), i).over(wb)
    carried = tails.select(*part, *[v.alias(k) for k, v in prev.items()])
    slots = {}
    for m in measures:
        parts = [F.slice(F.array(*[F.col(f"_pw_p{i}")[f"_pw_t{j}_{m}"] for j in range(1, rows + 1)]), 1,
                         F.coalesce(F.col(f"_pw_p{i}")["_pw_n"], F.lit(0)).cast("int"))
                 for i in range(1, rows + 1)]
        flat = F.concat(*parts)
        for j in range(1, rows + 1):
            slots[f"_pw_c{j}_{m}"] = F.try_element_at(flat, F.lit(j))
    carry = carried.select(*part, *[v.alias(k) for k, v in slots.items()])

    out = d.join(carry, on=part, how="left")
    rn = F.col("_pw_rn")
    fills = {}
    for m in measures:
        head = None
        for k in range(1, rows + 1):
            # oldest first, the order in which a window frame adds them up
            values = [F.col(f"_pw_c{j}_{m}") for j in range(rows - k + 1, 0, -1)] + \
                     [F.col(f"_pw_lag{i}_{m}") for i in range(k - 1, 0, -1)]
            mean_k = _mean_present(values)
            head = F.when(rn == k, mean_k) if head is None else head.when(rn == k, mean_k)
        fills[m] = _keep_or(F.col(m), head.otherwise(F.col(f"_pw_in_{m}")), only_missing)
    return out.withColumns(fills).select(*cols)


def fill_trailing_mean(
    df: DataFrame,
    measures: Sequence[str] = MEASURES,
    keys: Sequence[str] = ("asset_id",),
    order: Sequence[str] = SERIES_ORDER,
    rows: int = 3,
    split: str | None = "hour",
    hot_rows: int | None = HOT_SERIES_ROWS,
    only_missing: bool = True,
) -> DataFrame:
    """Fill NULL measures with the mean of the previous ``rows`` raw values.

    Series are the rows of one ``keys`` value (NULL keys form one series)
    ordered by ``order``, NULLs first.  Filled values never feed later fills,
    NaN counts as a value, and a NULL with no non-NULL predecessor among the
    ``rows`` rows before it stays NULL.  With ``only_missing=False`` every value
    is replaced by the mean of its predecessors.

    A series longer than ``hot_rows`` rows is cut into ``split`` time buckets
    of ``order[0]`` (see the module doc); shorter series use one window per
    series.  ``hot_rows=None`` cuts every series, ``split=None`` none.
    """
    measures = list(measures)
    if split is None:
        return _fill_plain(df, measures, keys, order, rows, only_missing)
    return by_size(df, keys,
                   lambda part: _fill_plain(part, measures, keys, order, rows, only_missing),
                   lambda part: _fill_split(part, measures, keys, order, rows, split, only_missing),
                   hot_rows)


def fill_default(df: DataFrame, column: str = "alert_status", value: str = "UNKNOWN") -> DataFrame:
    """Replace NULL in ``column`` with ``value``; other text stays as it is."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def add_status_score(df: DataFrame, status: str = "alert_status", out: str = "data_quality_score",
                     **kwargs) -> DataFrame:
    """Score each reading by its alert status (see ``score_by_status``)."""
    return df.withColumn(out, score_by_status(status, **kwargs))


def stamp(df: DataFrame, column: str = "processed_timestamp", at=None) -> DataFrame:
    """Add the processing time: one instant for the whole run, or ``at``."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(column, value)


def clean_readings(df: DataFrame, processed_at=None, split: str | None = "hour", strict: bool = False,
                   hot_rows: int | None = HOT_SERIES_ROWS, keys: Sequence[str] = ("asset_id",), keep: Sequence[str] = ()) -> DataFrame:
    """Raw readings -> silver readings: typed, gap-filled, defaulted, stamped, scored.

    Keeps every row.  Columns: the ten typed columns, ``alert_status``,
    ``processed_timestamp``, ``data_quality_score`` and those named by ``keep``.
    ``keys`` tell the series apart whose gaps are filled.
    """
    typed = conform(df, keep=["received_ts", *keep], strict=strict)
    filled = fill_trailing_mean(typed, keys=keys, split=split, hot_rows=hot_rows)
    out = stamp(fill_default(filled), at=processed_at)
    out = add_status_score(out)
    return out.select(*[c for c, _ in SILVER_TYPES], "alert_status", "processed_timestamp", "data_quality_score", *keep)
