"""Reports as they were known at a past date, against what is known today."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.operators.clean import clean_readings
from plumewatch.operators.versions import changed_rows
from plumewatch.plans.emissions import ASSET_ATTRS, daily_asset_report, enriched_readings
from plumewatch.session import use_utc
from plumewatch.sources.feeds import load_table

REPORT_KEY = ["date", "asset_id", *ASSET_ATTRS]
MONTHS = [datetime(2025, m, 1) for m in (1, 2, 3, 4)]


def closed_months(readings: DataFrame, report: Callable[[DataFrame], DataFrame], months: list[datetime]) -> DataFrame:
    """``report`` for each month, from the readings received before the month closed.

    ``months`` are month starts; each month closes at the next one.  The whole
    report is computed as of the close, so gaps filled from readings of earlier
    months count, and then cut to the month's days.
    """
    known = [
        report(readings.where((F.col("received_ts") < close) & (F.col("timestamp").isNull() | (F.col("timestamp") < close))))
        .where((F.col("date") >= start) & (F.col("date") < close))
        for start, close in zip(months, months[1:])
    ]
    return reduce(DataFrame.unionByName, known)


def daily_restatements(readings: DataFrame, asset: DataFrame, site: DataFrame, months: list[datetime] = MONTHS) -> DataFrame:
    """Asset-days whose daily report changed after their month was closed."""
    report = lambda rows: daily_asset_report(enriched_readings(clean_readings(rows), asset, site))
    final = report(readings).where((F.col("date") >= months[0]) & (F.col("date") < months[-1]))
    return changed_rows(closed_months(readings, report, months), final, REPORT_KEY, ["measurement_count", "avg_methane_level"])


def report_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Days of January to March 2025 that late or re-sent readings changed after the month's close."""
    use_utc(spark)
    return daily_restatements(*[load_table(spark, base, name) for name in ("emission_readings", "asset", "site_info")])
