"""Data-quality rules: named SQL predicates evaluated in one pass.

A rule passes on a row when its predicate is TRUE; FALSE and NULL both count as
a violation.  ``rule_report`` evaluates any number of rules with a single
aggregation (``count_if`` per rule), so a large table is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str

    def passes(self):
        return F.coalesce(F.expr(self.predicate), F.lit(False))


# Range and domain rules on cleaned readings, checked after gap filling.  They
# only count; no row is removed.
SILVER_RULES = [
    Rule("valid_methane_level", "methane_level >= 0 AND methane_level <= 100 AND NOT isnan(methane_level)"),
    Rule("valid_pressure", "pressure >= 0 AND pressure <= 1000 AND NOT isnan(pressure)"),
    Rule("valid_alert_status", "alert_status IN ('NORMAL', 'WARNING', 'CRITICAL', 'UNKNOWN')"),
]


def rule_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``rule``, ``passed``, ``failed`` over all rows of ``df``."""
    spark = df.sparkSession
    aggs = []
    for i, r in enumerate(rules):
        aggs.append(F.count_if(r.passes()).alias(f"p{i}"))
        aggs.append(F.count_if(~r.passes()).alias(f"f{i}"))
    wide = df.agg(*aggs)
    return wide.select(
        F.inline(F.array(*[
            F.struct(F.lit(r.name).alias("rule"), F.col(f"p{i}").alias("passed"), F.col(f"f{i}").alias("failed"))
            for i, r in enumerate(rules)
        ]))
    ) if rules else spark.createDataFrame([], "rule string, passed bigint, failed bigint")


def key_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: ``rows`` and ``violations`` (rows with any of ``columns`` NULL)."""
    null_any = F.lit(False)
    for c in columns:
        null_any = null_any | F.col(c).isNull()
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(null_any).alias("violations"))


def key_gate_report(frames: Sequence[tuple[str, str, Sequence[str], DataFrame]]) -> DataFrame:
    """One row per (rule, feed, key columns, frame): rows, violations, passed.

    Each feed is aggregated on its own (a scan of its key columns only) and the
    one-row results are unioned.
    """
    parts = []
    for rule, feed, cols, frame in frames:
        parts.append(
            key_violations(frame, cols).select(
                F.lit(rule).alias("rule"), F.lit(feed).alias("feed"),
                F.col("rows"), F.col("violations"), (F.col("violations") == 0).alias("passed"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
