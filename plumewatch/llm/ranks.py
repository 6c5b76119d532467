"""Running sums in a global order, without a task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_before(df: DataFrame, amount: Column, order: list[str], within: str | None = None) -> DataFrame:
    """Add `before`, the sum of `amount` over all earlier rows, restarting for each value of `within`.

    Rows are dealt into ranges of the order once.  Each range is summed by
    itself, and only one total for each range (and value of `within`) is summed
    across them, so the work of a task doesn't follow the number of rows.
    Rows that tie in all of `order` come in any order; NULL comes first.
    `within` holds no NULL, and `amount` is a whole number, which makes sums
    the same in every run.
    """
    group = [within] if within else []
    dealt = df.withColumn("amount", amount).repartitionByRange(*group, *order).withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    totals = dealt.groupBy(*group, "range").agg(F.sum("amount").alias("total"))
    offsets = totals.select(*group, "range", so_far("total", earlier(*group).orderBy("range")).alias("offset"))
    return (
        dealt.join(offsets, [*group, "range"])
        .withColumn("before", F.col("offset") + so_far("amount", earlier(*group, "range").orderBy(*order)))
        .drop("amount", "range", "offset")
    )
