"""Leaks from the first high reading to the repair: what was released, how fast
people responded, and which assets are likely to leak next."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumewatch.functions.scalar import norm_text
from plumewatch.operators.asof import asof_next
from plumewatch.operators.intervals import split_by_period
from plumewatch.operators.sequence import islands, next_values
from plumewatch.operators.versions import latest_per_key
from plumewatch.plans.current import current_assets, current_readings
from plumewatch.session import shared_dir, use_utc
from plumewatch.sources.feeds import load_table

SERIES = ["timestamp", "emission_id"]
REPAIR_TYPES = ["CORRECTIVE", "LDAR_REPAIR"]
HIGH_METHANE = 25.0
WEEK = timedelta(days=7)
FEATURES = ["record", "activity", "latest"]


def _load(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, base, name)


def _timed(readings: DataFrame) -> DataFrame:
    """Current readings that belong to an asset's series."""
    return current_readings(readings).where("asset_id IS NOT NULL AND timestamp IS NOT NULL")


# --------------------------------------------------------- released methane

def methane_released(readings: DataFrame, longest_hours: int = 24) -> DataFrame:
    """Methane released per asset and month, each reading weighted by the time it stands for.

    A reading with methane and flow stands until the asset's next such reading,
    for ``longest_hours`` at most, and the asset's last one for as long.  The
    time is split at month starts.  NaN makes the sums it enters NaN.
    """
    rows = _timed(readings).where("methane_level IS NOT NULL AND flow_rate IS NOT NULL").select(
        "asset_id", "timestamp", "emission_id", "methane_level", "flow_rate")
    limit = F.col("timestamp") + F.expr(f"INTERVAL {longest_hours} HOURS")
    spans = next_values(rows, ["asset_id"], SERIES, ["timestamp"]).withColumn("until", F.least("next_timestamp", limit))
    hours = F.col("overlap_seconds") / 3600
    return (
        split_by_period(spans, "timestamp", "until", "month").withColumn("hours", hours)
        .groupBy("asset_id", F.to_date("period").alias("month"))
        .agg(F.sum("hours").alias("covered_hours"),
             F.sum(F.col("methane_level") * F.col("flow_rate") * F.col("hours")).alias("released"),
             (F.sum(F.col("methane_level") * F.col("hours")) / F.sum("hours")).alias("mean_methane_level"))
    )


def methane_release_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Methane released per asset and month, from readings up to a day apart."""
    return methane_released(_load(spark, base, "emission_readings"))


# ------------------------------------------------------------ leak response

def leaks(readings: DataFrame, threshold: float = HIGH_METHANE) -> DataFrame:
    """Runs of consecutive readings with methane above ``threshold``, named by their first reading."""
    high = F.coalesce((F.col("methane_level") > threshold) & ~F.isnan("methane_level"), F.lit(False))
    runs = islands(_timed(readings).select("asset_id", *SERIES, "methane_level"), ["asset_id"], SERIES, high)
    return runs.groupBy("asset_id", "island").agg(
        F.min_by("emission_id", F.struct(*SERIES)).alias("emission_id"), F.min("timestamp").alias("episode_start"),
        F.max("timestamp").alias("episode_end"), F.max("methane_level").alias("peak_methane")).drop("island")


def closed_repairs(maintenance: DataFrame) -> DataFrame:
    """Finished repairs in their latest report."""
    jobs = latest_per_key(maintenance, ["maintenance_id"], ["end_ts"])
    return jobs.where((F.col("end_ts") > F.col("start_ts")) & norm_text("maintenance_type").isin(REPAIR_TYPES))


def leak_responses(readings: DataFrame, alerts: DataFrame, maintenance: DataFrame, threshold: float = HIGH_METHANE,
                   recurs_within_days: int = 7) -> DataFrame:
    """Each leak with the first methane alert and the first repair from its start on.

    ``recurred`` tells whether the asset leaks again within ``recurs_within_days``
    days of that repair's end; without a repair it is NULL.  Each step is one
    scan of an asset's events in time order.
    """
    shared_dir(readings.sparkSession)
    found = leaks(readings, threshold).checkpoint()
    methane = alerts.where(norm_text("alert_type") == "HIGH_METHANE")
    alerted = asof_next(found, methane, "asset_id", "episode_start", "alert_ts", "alert_id", ["alert_ts"], "alert")
    repair = ["maintenance_id", "start_ts", "end_ts"]
    repaired = asof_next(alerted, closed_repairs(maintenance), "asset_id", "episode_start", "start_ts", "maintenance_id", repair, "repair")
    traced = repaired.withColumn("repair_end", F.col("repair.end_ts"))
    again = found.select("asset_id", F.col("episode_start").alias("again"), "emission_id")
    traced = asof_next(traced, again, "asset_id", "repair_end", "again", "emission_id", ["again"], "leak")
    soon = F.coalesce(F.col("leak.again") < F.col("repair_end") + F.expr(f"INTERVAL {recurs_within_days} DAYS"), F.lit(False))
    return traced.select(
        "emission_id", "asset_id", "episode_start", "episode_end", "peak_methane", F.col("alert.alert_ts").alias("alert_ts"),
        F.col("repair.maintenance_id").alias("maintenance_id"), F.col("repair.start_ts").alias("repair_start"), "repair_end",
        F.when(F.col("repair_end").isNotNull(), soon).alias("recurred"),
    )


def leak_response_trace(spark: SparkSession, base: str) -> DataFrame:
    """Alert, repair and recurrence of every leak."""
    return leak_responses(*[_load(spark, base, name) for name in ("emission_readings", "alert_history", "maintenance_record")])


# -------------------------------------------------------- repair durability

def durability(readings: DataFrame, maintenance: DataFrame, asset: DataFrame, threshold: float = HIGH_METHANE) -> DataFrame:
    """Share of repairs per asset type that stay free of leaks, by full days since the repair.

    A repair counts as long as its asset is observed: until the first reading
    above ``threshold``, else until the last reading (Kaplan and Meier, 1958).
    """
    shared_dir(readings.sparkSession)
    seen = _timed(readings).select("asset_id", *SERIES, "methane_level").checkpoint()
    high = seen.where((F.col("methane_level") > threshold) & ~F.isnan("methane_level"))
    followed = asof_next(closed_repairs(maintenance), high, "asset_id", "end_ts", "timestamp", "emission_id", ["timestamp"], "leak")
    last = seen.groupBy("asset_id").agg(F.max("timestamp").alias("last"))
    types = current_assets(asset).select("asset_id", norm_text("asset_type").alias("asset_type"))
    until = F.coalesce("leak.timestamp", "last")
    days = F.floor((F.unix_micros(until) - F.unix_micros("end_ts")) / F.lit(86_400_000_000))
    ended = (
        followed.join(last, "asset_id").where(until >= F.col("end_ts")).join(types, "asset_id", "left")
        .groupBy("asset_type", days.alias("days")).agg(F.count("*").alias("ended"), F.count("leak").alias("leaks"))
    )
    by_type = Window.partitionBy("asset_type")
    table = ended.withColumn("at_risk", F.sum("ended").over(by_type.orderBy(F.desc("days")))).where("leaks > 0")
    free = F.product(1 - F.col("leaks") / F.col("at_risk")).over(by_type.orderBy("days"))
    return table.select("asset_type", "days", "at_risk", "leaks", free.alias("leak_free_share"))


def repair_durability(spark: SparkSession, base: str) -> DataFrame:
    """How long assets of each type stay free of leaks after a repair."""
    return durability(*[_load(spark, base, name) for name in ("emission_readings", "maintenance_record", "asset")])


# ---------------------------------------------------------------- leak risk

def leak_history(readings: DataFrame, origin: datetime, weeks: int, threshold: float) -> DataFrame:
    """Per asset and week up to ``origin``: whether it leaked, and its record before that week.

    Weeks are numbered back from the origin; week 0, the first one to predict,
    has a record but no outcome.  Only readings timed before the origin are used.
    """
    seconds = F.lit(origin).cast("timestamp").cast("long") - F.unix_seconds("timestamp")
    # Cut before versions are compared: a later version timed after the origin isn't known yet.
    past = _timed(readings.where(F.col("timestamp") < F.lit(origin))).select(
        "asset_id", (-F.ceil(seconds / WEEK.total_seconds())).cast("int").alias("week"),
        F.coalesce((F.col("methane_level") > threshold) & ~F.isnan("methane_level"), F.lit(False)).alias("high"))
    seen = past.groupBy("asset_id", "week").agg(F.max("high").cast("int").alias("leaked"), F.count("*").alias("readings"))
    grid = seen.select("asset_id").distinct().withColumn("week", F.explode(F.sequence(F.lit(-weeks), F.lit(0))))
    before = Window.partitionBy("asset_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    filled = grid.join(seen, ["asset_id", "week"], "left").na.fill(0, ["leaked", "readings"])
    n = F.col("week") + weeks
    share = (F.coalesce(F.sum("leaked").over(before), F.lit(0)) + 0.5) / (n + 1)
    return filled.select(
        "asset_id", "week", F.when(F.col("week") < 0, F.col("leaked")).alias("leaked"),
        F.log(share / (1 - share)).alias("record"),
        F.log1p(F.coalesce(F.avg("readings").over(before), F.lit(0.0))).alias("activity"),
        F.coalesce(F.lag("leaked").over(Window.partitionBy("asset_id").orderBy("week")), F.lit(0)).alias("latest"),
    )


def leak_risk(readings: DataFrame, origin: datetime, weeks_ahead: int = 4, weeks_back: int = 8, threshold: float = HIGH_METHANE) -> DataFrame:
    """Probability that an asset has a reading above ``threshold`` in each week from ``origin`` on.

    A logistic regression learns from the later half of the weeks before the
    origin how an asset's earlier record tells whether it leaks, and applies
    that to the record at the origin.  Nothing timed at or after the origin has
    any influence on it.  Assets without a current reading before it have no row.
    """
    shared_dir(readings.sparkSession)
    assets = _timed(readings).where(F.col("timestamp") < F.lit(origin)).select("asset_id").distinct()
    history = leak_history(readings, origin, weeks_back, threshold).checkpoint()
    known = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        history.where((F.col("week") < 0) & (F.col("week") >= -(weeks_back // 2))))
    weeks = F.array(*[F.lit(origin + k * WEEK).cast("timestamp") for k in range(weeks_ahead)])
    if known.isEmpty():
        return assets.select("asset_id", F.explode(weeks).alias("week_start"), F.lit(0.0).alias("risk"))
    model = LogisticRegression(labelCol="leaked", regParam=1e-3).fit(known)
    # The model is one sum of columns, so scoring needs none of its functions in the plan.
    log_odds = sum((F.col(c) * float(w) for c, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    scored = history.where("week = 0").join(assets, "asset_id", "left_semi")
    return scored.select("asset_id", F.explode(weeks).alias("week_start"), (1 / (1 + F.exp(-log_odds))).alias("risk"))


def leak_week_risk(spark: SparkSession, base: str) -> DataFrame:
    """Risk of a high-methane reading per asset and week of March 2025, from earlier readings."""
    return leak_risk(_load(spark, base, "emission_readings"), datetime(2025, 3, 1))
