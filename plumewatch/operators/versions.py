"""Versioned records: current rows, snapshots at an instant, validity intervals
and the changes between two snapshots.

"Latest per key" is an aggregation (``max_by`` of every column), not a ranking
window: it combines partially on the map side, so a key holding a third
of all rows still shuffles only one partial result per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumewatch.operators.hot import HOT_SERIES_ROWS
from plumewatch.operators.sequence import next_values


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` value: the row with the largest ``order`` (compared
    left to right).  Rows tied on the order are assumed identical.  NULL keys
    form one group like any other value.

    Each column has its own aggregate, so that Spark leaves out those that a
    query doesn't use and doesn't even read them.
    """
    latest = {c: F.max_by(F.col(c), _order_struct(order)).alias(c) for c in df.columns if c not in keys}
    grouped = df.groupBy(*keys)
    return (grouped.agg(*latest.values()) if latest else df.select(*keys).distinct()).select(*df.columns)


def current_versions(df: DataFrame, key: str, order: str, keep_null_keys: bool = False) -> DataFrame:
    """Per non-NULL ``key`` the row with the latest ``order``; rows with a NULL key
    are dropped, or kept once per distinct row with ``keep_null_keys``."""
    latest = latest_per_key(df.where(F.col(key).isNotNull()), [key], [order])
    if not keep_null_keys:
        return latest
    return latest.unionByName(df.where(F.col(key).isNull()).distinct())


def state_as_of(
    df: DataFrame,
    key: str,
    ts: str,
    order: Sequence[str],
    instants: Sequence[datetime],
    as_of: str = "as_of",
) -> DataFrame:
    """Per instant and key, the row with the largest ``order`` among rows whose
    ``ts`` is at or before the instant.  Each row is tagged with the instants it
    can belong to, so the work is one aggregation for all instants."""
    tagged = df.withColumn(
        as_of,
        F.explode(F.filter(F.array(*[F.lit(t).cast("timestamp") for t in instants]), lambda t: F.col(ts) <= t)),
    )
    return latest_per_key(tagged, [as_of, key], order)


def validity_intervals(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    valid_from: str,
    keep=None,
    timed: bool = False,
    split: str = "day",
    hot_rows: int | None = HOT_SERIES_ROWS,
) -> DataFrame:
    """Add ``valid_to`` (the next version's ``valid_from`` within the key, NULL for
    the last) and ``is_current``.  ``keep`` filters versions after the intervals
    are cut, so a dropped version (a delete) still closes the one before it.

    With ``timed`` (``order[0]`` is a timestamp), a key with more than
    ``hot_rows`` versions is scanned in ``split`` time buckets; otherwise each
    key's versions form one window partition, as suits a change log ordered by
    a sequence number.
    """
    if timed:
        nxt = next_values(df, [key], list(order), [valid_from], split=split, prefix="_vi_next_", hot_rows=hot_rows)
    else:
        w = Window.partitionBy(key).orderBy(*[F.col(c) for c in order])
        nxt = df.withColumn(f"_vi_next_{valid_from}", F.lead(F.col(valid_from)).over(w))
    out = nxt.withColumnRenamed(f"_vi_next_{valid_from}", "valid_to")
    out = out.withColumn("is_current", F.col("valid_to").isNull())
    return out.where(keep) if keep is not None else out


def snapshot_diff(
    old: DataFrame,
    new: DataFrame,
    key: str,
    compare: Sequence[str],
    value: str,
    value_names: tuple[str, str] = ("old_value", "new_value"),
    with_deletes: bool = True,
) -> DataFrame:
    """Keys inserted, deleted or updated between two snapshots.

    ``compare`` columns are compared NULL-safely; ``value`` is reported from
    each side (NULL where the key is absent).
    """
    o = old.select(F.col(key), F.lit(True).alias("_in_old"), *[F.col(c).alias(f"_o_{c}") for c in compare])
    n = new.select(F.col(key), F.lit(True).alias("_in_new"), *[F.col(c).alias(f"_n_{c}") for c in compare])
    j = o.join(n, on=key, how="full")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
    in_old, in_new = F.col("_in_old").isNotNull(), F.col("_in_new").isNotNull()
    kind = (F.when(in_new & ~in_old, "insert").when(in_old & ~in_new, "delete")
            .when(in_old & in_new & ~same, "update"))
    out = j.select(
        key, kind.alias("change_type"),
        F.col(f"_o_{value}").alias(value_names[0]), F.col(f"_n_{value}").alias(value_names[1]),
    ).where(F.col("change_type").isNotNull())
    return out if with_deletes else out.where(F.col("change_type") != "delete")


def differs(old: Column, new: Column, tolerance: float | None = None) -> Column:
    """Whether two values differ; NULL equals NULL and NaN equals NaN.  Numbers
    within ``tolerance`` of each other, relative to the larger one, are equal."""
    if tolerance is None:
        return ~old.eqNullSafe(new)
    near = F.abs(old - new) <= tolerance * F.greatest(F.abs(old), F.abs(new))
    return ~(old.eqNullSafe(new) | F.coalesce(near, F.lit(False)))


def changed_rows(old: DataFrame, new: DataFrame, keys: Sequence[str], report: Sequence[str], tolerance: float = 1e-9) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or holds with other values.

    Both have one row per ``keys``, in which NULL equals NULL.  All other columns
    are compared, numbers within a relative ``tolerance``.  Returns the keys,
    ``change_type`` (insert or update), and ``old_`` and ``new_`` values of the
    ``report`` columns.  Both versions meet in one aggregation.
    """
    values = [c for c in new.columns if c not in keys]
    numbers = {f.name for f in new.schema if f.dataType.typeName() in ("double", "float")}
    row = F.struct(*values)
    sides = old.select(*keys, row.alias("_old"), F.lit(None).alias("_new")).unionAll(new.select(*keys, F.lit(None), row))
    met = sides.groupBy(*keys).agg(*[F.any_value(c, ignoreNulls=F.lit(True)).alias(c) for c in ("_old", "_new")])
    differ = F.lit(False)
    for c in values:
        differ = differ | differs(F.col("_old")[c], F.col("_new")[c], tolerance if c in numbers else None)
    kind = F.when(F.col("_old").isNull(), "insert").when(differ, "update")
    return met.where(F.col("_new").isNotNull()).select(
        *keys, kind.alias("change_type"), *[F.col(side)[c].alias(f"{side[1:]}_{c}") for c in report for side in ("_old", "_new")]
    ).where("change_type IS NOT NULL")
