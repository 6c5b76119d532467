"""As-of join: attach to each row the latest matching event at or before it.

Both sides are merged into one time-ordered stream per key, and the latest
event so far is a running ``last`` over it.  For a key with very many rows the
stream is also cut into time buckets: inside a bucket the running ``last``
applies, and the latest event from earlier buckets comes from a table with one
row per key-bucket, so no partition holds more than one key-bucket of rows.
No pair of rows is ever enumerated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumewatch.operators.hot import HOT_SERIES_ROWS, by_size


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    right_order: Sequence[str],
    payload: Sequence[str],
    out: str = "match",
    split: str = "day",
    hot_rows: int | None = HOT_SERIES_ROWS,
) -> DataFrame:
    """Add struct column ``out`` holding ``payload`` of the right row with the same
    ``key`` and the largest (``right_ts``, *``right_order``) with ``right_ts`` at
    or before ``left_ts``; NULL when there is none.  Left rows with a NULL key or
    time get NULL.  Keys with more than ``hot_rows`` rows and events are
    merged per time bucket (``hot_rows=None``: all keys).
    """
    l_cols = left.columns
    lhs = left.select(
        F.col(key).alias("_a_k"), F.col(left_ts).alias("_a_t"), F.lit(1).alias("_a_kind"),
        F.struct(*[F.col(c) for c in l_cols]).alias("_a_l"),
    )
    p_struct = F.struct(*[F.col(c) for c in payload])
    o_struct = F.struct(*[F.col(c) for c in right_order])
    rhs = right.where(F.col(key).isNotNull() & F.col(right_ts).isNotNull()).select(
        F.col(key).alias("_a_k"), F.col(right_ts).alias("_a_t"), F.lit(0).alias("_a_kind"),
        o_struct.alias("_a_o"), p_struct.alias("_a_p"),
    )
    lhs = lhs.withColumns({"_a_o": F.lit(None).cast(rhs.schema["_a_o"].dataType),
                           "_a_p": F.lit(None).cast(rhs.schema["_a_p"].dataType)})
    rhs = rhs.withColumn("_a_l", F.lit(None).cast(lhs.schema["_a_l"].dataType))
    stream = lhs.unionByName(rhs)
    usable = F.col("_a_k").isNotNull() & F.col("_a_t").isNotNull()

    def plain(part: DataFrame) -> DataFrame:
        w = Window.partitionBy("_a_k").orderBy("_a_t", "_a_kind", "_a_o").rowsBetween(Window.unboundedPreceding, 0)
        running = part.withColumn("_a_in", F.last("_a_p", ignorenulls=True).over(w)).where(F.col("_a_kind") == 1)
        return running.select("_a_l", F.when(usable, F.col("_a_in")).alias(out))

    def bucketed(part: DataFrame) -> DataFrame:
        part = part.withColumn("_a_b", F.date_trunc(split, F.col("_a_t")))
        w = (Window.partitionBy("_a_k", "_a_b").orderBy("_a_t", "_a_kind", "_a_o")
             .rowsBetween(Window.unboundedPreceding, 0))
        running = part.withColumn("_a_in", F.last("_a_p", ignorenulls=True).over(w)).where(F.col("_a_kind") == 1)
        events = part.where(F.col("_a_kind") == 0)
        last_in_bucket = events.groupBy("_a_k", "_a_b").agg(F.max_by("_a_p", F.struct("_a_t", "_a_o")).alias("_a_bl"))
        buckets = (part.where(F.col("_a_kind") == 1).select("_a_k", "_a_b").distinct()
                   .join(last_in_bucket, on=["_a_k", "_a_b"], how="full"))
        wb = Window.partitionBy("_a_k").orderBy("_a_b").rowsBetween(Window.unboundedPreceding, -1)
        carry = buckets.select("_a_k", "_a_b", F.last("_a_bl", ignorenulls=True).over(wb).alias("_a_c"))
        joined = running.join(carry, on=["_a_k", "_a_b"], how="left")
        return joined.select("_a_l", F.when(usable, F.coalesce("_a_in", "_a_c")).alias(out))

    return by_size(stream, ["_a_k"], plain, bucketed, hot_rows).select("_a_l.*", out)


def asof_next(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    tie: str,
    payload: Sequence[str],
    out: str = "match",
    **kwargs,
) -> DataFrame:
    """As ``asof_latest``, but forwards: the earliest right row at or after ``left_ts``,
    of several at one time the one with the smallest number ``tie``.

    Time is mirrored, which turns the next event into the latest one.
    """
    mirrored = lambda c: F.timestamp_micros(-F.unix_micros(c))
    rows = left.withColumn("_m_t", mirrored(left_ts))
    events = right.select(key, mirrored(right_ts).alias("_m_t"), (-F.col(tie)).alias("_m_o"), *payload)
    return asof_latest(rows, events, key, "_m_t", "_m_t", ["_m_o"], payload, out, **kwargs).drop("_m_t")
