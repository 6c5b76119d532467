"""Dimension lookups and key checks.

Dimensions (assets, sites) are small next to the readings, so a lookup
broadcasts them, but only after checking that they are within a row bound; a
larger dimension falls back to a shuffle join, where adaptive execution splits
skewed reading keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that a lookup broadcasts to every executor.
BROADCAST_MAX_ROWS = 2_000_000


class DuplicateKeyError(ValueError):
    """A dimension key occurs on more than one row."""


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it is proven small, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def duplicate_keys(dim: DataFrame, key: str) -> DataFrame:
    """Non-NULL ``key`` values on two or more rows: ``key_value``, ``rows``, ``distinct_rows``.

    Exact repeats count in ``rows``; ``distinct_rows`` counts distinct full rows.
    """
    full = F.struct(*[F.col(c) for c in dim.columns])
    per_row = (dim.where(F.col(key).isNotNull())
               .groupBy(F.col(key).alias("key_value"), full.alias("_row")).agg(F.count(F.lit(1)).alias("n")))
    return (per_row.groupBy("key_value")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") >= 2))


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: str,
    columns: Sequence[str],
    check_unique: bool = False,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left join ``df`` to ``dim`` on ``on``, adding ``columns``.

    Every matching dimension row yields a row, so duplicate keys multiply;
    unmatched and NULL keys keep one row with NULL attributes.  With
    ``check_unique`` a duplicated key raises ``DuplicateKeyError`` first.
    """
    narrow = dim.select(F.col(on).cast("bigint").alias(on), *columns)
    if check_unique:
        dups = duplicate_keys(narrow, on).limit(5).collect()
        if dups:
            raise DuplicateKeyError(f"{on} values on several rows: {[r['key_value'] for r in dups]}")
    return df.join(sized_broadcast(narrow, max_broadcast_rows), on=on, how="left")


def orphan_keys(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str | None = None) -> DataFrame:
    """Fact rows whose key is NULL or has no dimension row: ``key_value``, ``readings``.

    The facts are counted per key first (partial aggregation), so only one
    row per key meets the dimension in the anti join.
    """
    dim_key = dim_key or fact_key
    counts = facts.groupBy(F.col(fact_key).alias("key_value")).agg(F.count(F.lit(1)).alias("readings"))
    keys = dim.select(F.col(dim_key).alias("key_value")).where(F.col("key_value").isNotNull()).distinct()
    return counts.join(keys, on="key_value", how="left_anti")
