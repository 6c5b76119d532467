"""How far the gap filling of the silver readings can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumewatch.operators.clean import MEASURES, fill_trailing_mean
from plumewatch.operators.hot import HOT_SERIES_ROWS, by_size
from plumewatch.operators.sequence import with_previous
from plumewatch.plans.current import current_readings
from plumewatch.session import use_utc
from plumewatch.sources.feeds import load_table

ORDER = ["timestamp", "emission_id"]


def with_guesses(series: DataFrame, rows: int = 3, hot_rows: int | None = HOT_SERIES_ROWS) -> DataFrame:
    """Add what the ``rows`` rows before each one say about its measures:
    ``mean_<m>``, which the gap fill would give, and ``latest_<m>``, the nearest value."""

    def plain(part: DataFrame) -> DataFrame:
        before = Window.partitionBy("asset_id").orderBy(*ORDER).rowsBetween(-rows, -1)
        return part.withColumns({**{f"mean_{m}": F.avg(m).over(before) for m in MEASURES},
                                 **{f"latest_{m}": F.last(m, ignorenulls=True).over(before) for m in MEASURES}})

    def bucketed(part: DataFrame) -> DataFrame:
        means = [f"mean_{m}" for m in MEASURES]
        out = fill_trailing_mean(part.withColumns({f"mean_{m}": F.col(m) for m in MEASURES}), means, order=ORDER, rows=rows,
                                 hot_rows=None, only_missing=False)
        back = [list(MEASURES)]
        for k in range(rows):
            out = with_previous(out, ["asset_id"], ORDER, back[-1], prefix="prev_")
            back.append([f"prev_{c}" for c in back[-1]])
        latest = {f"latest_{m}": F.coalesce(*[step[k] for step in back[1:]]) for k, m in enumerate(MEASURES)}
        return out.withColumns(latest).select(*part.columns, *means, *latest)

    return by_size(series, ["asset_id"], plain, bucketed, hot_rows)


def fill_accuracy(readings: DataFrame, hot_rows: int | None = HOT_SERIES_ROWS) -> DataFrame:
    """Per asset and measure: gaps, gaps that the fill closes, and its error on known values.

    Every known value is compared with what the fill would give in its place,
    and with the value before it.  Values that aren't finite are not compared.
    """
    series = current_readings(readings).where("asset_id IS NOT NULL AND timestamp IS NOT NULL").select("asset_id", *ORDER, *MEASURES)
    finite = lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) != float("inf")), F.lit(False))

    def figures(m: str):
        value, mean = F.col(m), F.col(f"mean_{m}")
        known = finite(value) & finite(mean)
        error = lambda guess: F.avg(F.when(known, F.when(F.abs(value - guess) < 1e-9, 0.0).otherwise(F.abs(value - guess))))
        return F.struct(
            F.lit(m).alias("measure"), F.count_if(value.isNull()).alias("gaps"), F.count_if(value.isNull() & mean.isNotNull()).alias("filled"),
            F.count_if(known).alias("tested"), error(mean).alias("mean_abs_error"), error(F.col(f"latest_{m}")).alias("last_value_error"))

    wide = with_guesses(series, hot_rows=hot_rows).groupBy("asset_id").agg(F.array(*[figures(m) for m in MEASURES]).alias("measures"))
    return wide.select("asset_id", F.inline("measures"))


def gap_fill_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """How many gaps the silver table's fill closes, and how far off its values are."""
    use_utc(spark)
    return fill_accuracy(load_table(spark, base, "emission_readings"))
