"""Slow leaks and drifting sensors: lasting changes of an asset's usual methane level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.operators.segments import level_cuts
from plumewatch.plans.current import current_readings
from plumewatch.session import use_utc
from plumewatch.sources.feeds import load_table


def level_shifts(readings: DataFrame, shortest_days: int = 5) -> DataFrame:
    """Days on which an asset's daily median methane moved to a level that lasted.

    Readings shrink to one median per asset and day before an asset's series
    meets in a task, so a task holds as many values as there are days.
    """
    timed = current_readings(readings).where("asset_id IS NOT NULL AND timestamp IS NOT NULL AND NOT isnan(methane_level)").where(
        F.abs("methane_level") != float("inf"))
    daily = timed.groupBy("asset_id", F.to_date("timestamp").alias("day")).agg(F.median("methane_level").alias("level"))

    def shifts(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        levels = days["level"].to_numpy()
        cuts = list(level_cuts(levels, shortest_days))
        means = [part.mean() for part in np.split(levels, cuts)]
        return pd.DataFrame({"asset_id": days["asset_id"].iloc[cuts], "shift_day": days["day"].iloc[cuts],
                             "mean_before": means[:-1], "mean_after": means[1:]})

    return daily.groupBy("asset_id").applyInPandas(shifts, "asset_id long, shift_day date, mean_before double, mean_after double")


def methane_level_shifts(spark: SparkSession, base: str) -> DataFrame:
    """Lasting changes of each asset's usual methane level, with the means before and after."""
    use_utc(spark)
    return level_shifts(load_table(spark, base, "emission_readings"))
