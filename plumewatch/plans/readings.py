"""Reading-level analytics: gaps, runs, episodes, spikes, coverage, profiles,
rankings and distributions over the readings feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from plumewatch.functions.scalar import hour_start, month_first_day, norm_text
from plumewatch.operators.enrich import sized_broadcast
from plumewatch.operators.hot import by_size
from plumewatch.operators.sequence import islands, previous_values
from plumewatch.operators.series import partial_sums
from plumewatch.operators.stats import exact_percentiles, pearson
from plumewatch.plans.current import current_assets, current_readings
from plumewatch.session import use_utc
from plumewatch.sources.feeds import load_table

HOUR_MICROS = 3600 * 1_000_000
DAY_MICROS = 24 * HOUR_MICROS
# From so many readings on, a range window over each reading's day takes too long.
DENSE_SERIES_ROWS = 20_000
RUN_ORDER = ["timestamp", "emission_id"]


def _readings(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, base, "emission_readings")


def _current(spark: SparkSession, base: str) -> DataFrame:
    return current_readings(_readings(spark, base))


def _series(current: DataFrame) -> DataFrame:
    return current.where(F.col("asset_id").isNotNull() & F.col("timestamp").isNotNull())


# ------------------------------------------------------------- gaps and runs

def outage_gaps(readings: DataFrame, min_gap_seconds: int = 6 * 3600) -> DataFrame:
    """Consecutive distinct reading times of an asset more than ``min_gap_seconds`` apart."""
    times = _series(readings).select("asset_id", "timestamp").distinct()
    prev = previous_values(times, ["asset_id"], ["timestamp"], ["timestamp"])
    micros = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    gap = F.floor(micros / 1_000_000)
    return (prev.where(F.col("prev_timestamp").isNotNull() & (micros > min_gap_seconds * 1_000_000))
            .select("asset_id", F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"),
                    gap.cast("bigint").alias("gap_seconds")))


def sensor_outage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Periods longer than six hours in which an asset sent no reading."""
    return outage_gaps(_readings(spark, base))


def stuck_runs(current: DataFrame, min_length: int = 5) -> DataFrame:
    """Runs of at least ``min_length`` consecutive readings with one non-NULL methane value."""
    runs = islands(_series(current), ["asset_id"], RUN_ORDER, F.col("methane_level").isNotNull(),
                   same_as_prev="methane_level")
    return (runs.groupBy("asset_id", "island").agg(
        F.min("timestamp").alias("run_start"), F.max("timestamp").alias("run_end"),
        F.count(F.lit(1)).alias("readings"), F.first("methane_level").alias("methane_level"))
        .where(F.col("readings") >= min_length).drop("island"))


def stuck_sensor_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs of five or more consecutive identical methane readings per asset."""
    return stuck_runs(_current(spark, base))


def episodes_above(current: DataFrame, threshold: float = 25.0) -> DataFrame:
    """Maximal runs of consecutive readings with methane above ``threshold``."""
    runs = islands(_series(current), ["asset_id"], RUN_ORDER, F.col("methane_level") > threshold)
    return runs.groupBy("asset_id", "island").agg(
        F.min("timestamp").alias("episode_start"), F.max("timestamp").alias("episode_end"),
        F.count(F.lit(1)).alias("readings"), F.max("methane_level").alias("peak_methane")).drop("island")


def leak_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Leak episodes: consecutive high-methane readings with start, end, length and peak."""
    return episodes_above(_current(spark, base))


def _moments(value: str, window: WindowSpec) -> Column:
    """Count, mean, summed squared deviations and bounds of the values in a window."""
    n = F.count(value).over(window)
    return F.struct(n.alias("n"), F.avg(value).over(window).alias("mean"), (F.var_pop(value).over(window) * n).alias("m2"),
                    F.min(value).over(window).alias("least"), F.max(value).over(window).alias("most"))


def _pooled(parts: Column) -> Column:
    """Moments of all values from the moments of their parts."""
    def add(s: Column, p: Column) -> Column:
        n, apart = s["n"] + p["n"], p["mean"] - s["mean"]
        return F.struct(
            n.alias("n"), (s["mean"] + apart * p["n"] / n).alias("mean"), (s["m2"] + p["m2"] + apart * apart * s["n"] * p["n"] / n).alias("m2"),
            F.least(s["least"], p["least"]).alias("least"), F.greatest(s["most"], p["most"]).alias("most"))

    start = F.expr("struct(0L AS n, 0D AS mean, 0D AS m2, double(NULL) AS least, double(NULL) AS most)")
    return F.aggregate(F.filter(parts, lambda p: p["n"] > 0), start, add)


def _baseline_by_hour(df: DataFrame) -> DataFrame:
    """The baseline put together from three parts: the reading's own hour up to
    it, the 23 full hours before, and what is left of the hour a day earlier.

    The first and last part are running sums within an asset-hour, so the work
    grows with the readings and not with the readings times those of a day.
    """
    hour = F.col("_t") - F.pmod("_t", F.lit(HOUR_MICROS))
    own = df.withColumns({"_h": hour, "_v": F.col("methane_level")})
    running = Window.partitionBy("asset_id", "_h").rangeBetween(Window.unboundedPreceding, -1)
    full = own.groupBy("asset_id", "_h").agg(
        F.count("_v").alias("n"), F.avg("_v").alias("mean"), (F.var_pop("_v") * F.count("_v")).alias("m2"), F.min("_v").alias("least"), F.max("_v").alias("most"))
    day = Window.partitionBy("asset_id").orderBy("_h").rangeBetween(-23 * HOUR_MICROS, -HOUR_MICROS)
    full = full.select("asset_id", "_h", _pooled(F.collect_list(F.struct("n", "mean", "m2", "least", "most")).over(day)).alias("_full"))
    asked = own.withColumn("_own", _moments("_v", running.orderBy("_t"))).join(full, ["asset_id", "_h"])
    # Each reading asks the hour a day earlier for the values after its own time of day.
    asked = asked.withColumns({"_h": F.col("_h") - DAY_MICROS, "_t": F.col("_t") - DAY_MICROS, "_v": F.lit(None).cast("double"), "_asks": F.lit(True)})
    both = own.select("asset_id", "_h", "_t", "_v").unionByName(asked, allowMissingColumns=True).withColumn("_back", -F.col("_t"))
    parts = F.array("_own", "_full", "_left")
    rows = both.withColumn("_left", _moments("_v", running.orderBy("_back"))).where("_asks").withColumn("_all", _pooled(parts))
    # Equal values have no deviation; rounded means would give them a tiny one.
    flat = (F.col("_all.least") == F.col("_all.most")) & ~F.isnan("_all.least")
    return rows.select(
        *[c for c in df.columns if c != "_t"], (F.col("_t") + DAY_MICROS).alias("_t"), F.col("_all.n").alias("_n"), F.col("_all.mean").alias("baseline_mean"),
        F.when(flat, 0.0).otherwise(F.sqrt(F.try_divide(F.col("_all.m2"), F.col("_all.n") - 1))).alias("baseline_sd"))


def spike_scores(current: DataFrame, z_min: float = 3.0, min_baseline: int = 10,
                 hot_rows: int | None = DENSE_SERIES_ROWS) -> DataFrame:
    """Readings whose methane is more than ``z_min`` sample deviations above the
    mean of the asset's readings in the 24 hours before it.

    The baseline is a range window over the asset's readings, which adds up each
    reading's day anew.  For an asset with more than ``hot_rows`` readings it is
    put together from hourly moments.
    """
    rows = _series(current).where(F.col("methane_level").isNotNull()).select(
        "emission_id", "asset_id", "timestamp", "methane_level", F.unix_micros("timestamp").alias("_t"))

    def plain(df: DataFrame) -> DataFrame:
        w = Window.partitionBy("asset_id").orderBy("_t").rangeBetween(-(DAY_MICROS - 1), -1)
        return df.withColumns({
            "_n": F.count("methane_level").over(w),
            "baseline_mean": F.avg("methane_level").over(w),
            "baseline_sd": F.stddev_samp("methane_level").over(w),
        })

    scored = by_size(rows, ["asset_id"], plain, _baseline_by_hour, hot_rows)
    z = F.try_divide(F.col("methane_level") - F.col("baseline_mean"), F.col("baseline_sd"))
    return (scored.where((F.col("_n") >= min_baseline) & (F.col("baseline_sd") > 0))
            .withColumn("z_score", z).where(F.col("z_score") > z_min)
            .select("emission_id", "asset_id", "timestamp", "methane_level", "baseline_mean", "baseline_sd",
                    "z_score"))


def methane_spike_zscore(spark: SparkSession, base: str) -> DataFrame:
    """Methane readings far above the asset's own level over the preceding day."""
    return spike_scores(_current(spark, base))


# ----------------------------------------------------------------- coverage

def daily_availability(current: DataFrame) -> DataFrame:
    """Per asset and UTC day between its first and last reading: hours with a methane value."""
    rows = current.where(F.col("asset_id").isNotNull())
    timed = rows.where(F.col("timestamp").isNotNull())
    span = timed.groupBy("asset_id").agg(F.min(F.to_date("timestamp")).alias("_a"),
                                         F.max(F.to_date("timestamp")).alias("_b"))
    days = span.select("asset_id", F.explode(F.sequence("_a", "_b")).alias("day"))
    hours = (timed.where(F.col("methane_level").isNotNull())
             .groupBy("asset_id", F.to_date("timestamp").alias("day"))
             .agg(F.count_distinct(hour_start("timestamp")).alias("hours_with_data")))
    out = days.join(hours, on=["asset_id", "day"], how="left").withColumn(
        "hours_with_data", F.coalesce(F.col("hours_with_data"), F.lit(0)).cast("bigint"))
    return out.withColumn("availability", F.col("hours_with_data") / F.lit(24.0))


def asset_availability_daily(spark: SparkSession, base: str) -> DataFrame:
    """Share of hours per day in which each asset delivered a methane value."""
    return daily_availability(_current(spark, base))


def hourly_grid(current: DataFrame) -> DataFrame:
    """Every hour from an asset's first to last reading, with the hourly methane
    mean carried forward over hours without a value (``filled``)."""
    timed = current.where(F.col("asset_id").isNotNull() & F.col("timestamp").isNotNull())
    span = timed.groupBy("asset_id").agg(F.min(hour_start("timestamp")).alias("_a"),
                                         F.max(hour_start("timestamp")).alias("_b"))
    grid = span.select("asset_id", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    means = timed.groupBy("asset_id", hour_start("timestamp").alias("hour")).agg(
        F.avg("methane_level").alias("_m"))
    w = Window.partitionBy("asset_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    joined = grid.join(means, on=["asset_id", "hour"], how="left")
    return joined.select(
        "asset_id", "hour",
        F.coalesce(F.col("_m"), F.last("_m", ignorenulls=True).over(w)).alias("methane_mean"),
        F.col("_m").isNull().alias("filled"),
    )


def hourly_grid_fill(spark: SparkSession, base: str) -> DataFrame:
    """Complete hourly methane series per asset, carrying the last hourly mean forward."""
    return hourly_grid(_current(spark, base))


def arrival_profile(readings: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per UTC day: readings, readings arriving more than ``late_seconds`` late, share, max delay."""
    delay = F.unix_micros("received_ts") - F.unix_micros("timestamp")
    rows = readings.where(F.col("timestamp").isNotNull())
    return rows.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(delay > late_seconds * 1_000_000).alias("late"),
        F.max(F.floor(delay / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds"),
    ).select("day", "readings", "late", (F.col("late") / F.col("readings")).alias("late_share"),
             "max_delay_seconds")


def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    """How many readings per day arrived more than an hour after they were taken."""
    return arrival_profile(_readings(spark, base))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, NaNs (doubles only) and distinct non-NULL values."""
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append((F.count_if(F.isnan(c)) if c in doubles else F.lit(0).cast("bigint")).alias(f"_x{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("null_count"),
                 F.col(f"_x{i}").cast("bigint").alias("nan_count"), F.col(f"_d{i}").alias("distinct_count"))
        for i, c in enumerate(df.columns)
    ])))


def data_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    """NULLs, NaNs and distinct values of every column of the raw readings."""
    return column_profile(_readings(spark, base))


# ---------------------------------------------------------- distributions

def approx_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate methane median and 95th percentile per asset (rank error 1/accuracy)."""
    vals = current.where(F.col("asset_id").isNotNull() & F.col("methane_level").isNotNull()
                         & ~F.isnan("methane_level"))
    q = F.percentile_approx("methane_level", [0.5, 0.95], accuracy)
    return vals.groupBy("asset_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        "asset_id", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def approx_methane_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 95th percentile of methane per asset."""
    return approx_quantiles(_current(spark, base))


def approx_distinct_assets(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting assets per UTC day (HyperLogLog++)."""
    rows = readings.where(F.col("asset_id").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("asset_id", rsd).cast("double").alias("approx_assets"))


def approx_distinct_assets_daily(spark: SparkSession, base: str) -> DataFrame:
    """Approximate number of distinct reporting assets per day."""
    return approx_distinct_assets(_readings(spark, base))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the row key and the seed, so it does not depend on
    partitioning or task retries: a fixed seed repeats the same sample.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return df.where(u < fraction)


def stratified_reading_sample(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A 1% sample of current readings drawn independently within every asset."""
    return bernoulli_sample(_current(spark, base), fraction, seed, ["emission_id"])


def top_assets(current: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` assets with the highest mean methane per site and UTC month."""
    rows = current.where(F.col("site_id").isNotNull() & F.col("asset_id").isNotNull()
                         & F.col("timestamp").isNotNull() & F.col("methane_level").isNotNull())
    per = rows.groupBy("site_id", month_first_day("timestamp").alias("month"), "asset_id").agg(
        F.avg("methane_level").alias("avg_methane_level"), F.count(F.lit(1)).alias("readings"))
    w = Window.partitionBy("site_id", "month").orderBy(F.col("avg_methane_level").desc(), "asset_id")
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("site_id", "month", F.col("rank").cast("int"), "asset_id", "avg_methane_level", "readings"))


def top_emitting_assets(spark: SparkSession, base: str) -> DataFrame:
    """Top five assets by mean methane per site and month."""
    return top_assets(_current(spark, base))


def methane_percentiles(current: DataFrame, asset: DataFrame) -> DataFrame:
    """Exact methane median, p95 and p99 per normalised asset type."""
    types = current_assets(asset).select("asset_id", norm_text("asset_type").alias("asset_type"))
    vals = current.where(F.col("methane_level").isNotNull() & ~F.isnan("methane_level"))
    typed = vals.join(sized_broadcast(types), on="asset_id", how="left")
    return exact_percentiles(typed, "asset_type", "methane_level", [0.5, 0.95, 0.99], ["p50", "p95", "p99"])


def methane_percentiles_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Exact median, 95th and 99th percentile of methane per asset type."""
    return methane_percentiles(_current(spark, base), load_table(spark, base, "asset"))


def status_pivot(current: DataFrame) -> DataFrame:
    """Readings per asset and UTC day counted by normalised alert status."""
    s = norm_text("alert_status")
    known = F.col("alert_status").isNull() | s.isin("NORMAL", "WARNING", "CRITICAL", "UNKNOWN")
    rows = current.where(F.col("timestamp").isNotNull())
    return rows.groupBy("asset_id", F.to_date("timestamp").alias("day")).agg(
        F.count_if(s == "NORMAL").alias("normal"),
        F.count_if(s == "WARNING").alias("warning"),
        F.count_if(s == "CRITICAL").alias("critical"),
        F.count_if(F.col("alert_status").isNull() | (s == "UNKNOWN")).alias("unknown"),
        F.count_if(~known).alias("other"),
    )


def status_pivot_daily(spark: SparkSession, base: str) -> DataFrame:
    """Readings per asset and day with one count column per alert status."""
    return status_pivot(_current(spark, base))


def location_rollup(current: DataFrame, site: DataFrame) -> DataFrame:
    """Monthly readings and mean methane by location and site type with subtotals.

    Readings are summed per site and month first, so that only those sums are
    repeated for the subtotals.
    """
    sites = site.select("site_id", "location", "site_type")
    months = partial_sums(current.where(F.col("timestamp").isNotNull()),
                          ["site_id", month_first_day("timestamp").alias("month")], ["methane_level"])
    rolled = months.join(sized_broadcast(sites), on="site_id", how="left").rollup("month", "location", "site_type").agg(
        (F.grouping("month") + F.grouping("location") + F.grouping("site_type")).cast("int").alias("grouping_level"),
        F.sum("_n").alias("readings"),
        F.try_divide(F.sum("_s_methane_level"), F.sum("_c_methane_level")).alias("avg_methane_level"))
    return rolled.select("month", "location", "site_type", "grouping_level", "readings", "avg_methane_level")


def location_rollup_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly readings and mean methane rolled up by location and site type."""
    return location_rollup(_current(spark, base), load_table(spark, base, "site_info"))


def measure_correlations(current: DataFrame, min_n: int = 10) -> DataFrame:
    """Pearson correlation of methane with temperature, pressure and flow rate per asset."""
    rows = current.where(F.col("asset_id").isNotNull())
    return rows.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("readings"),
        *[pearson("methane_level", m, min_n).alias(f"corr_{m}") for m in ("temperature", "pressure", "flow_rate")])


def measure_correlation_by_asset(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of methane with temperature, pressure and flow rate per asset."""
    return measure_correlations(_current(spark, base))
