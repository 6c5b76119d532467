"""Figures for filing with authorities and partners: complete hourly methane
series from valid measurements, and gas volumes per asset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumewatch.functions.scalar import hour_start
from plumewatch.operators.asof import asof_latest
from plumewatch.plans.bronze import tables_root
from plumewatch.plans.current import current_readings, latest_production
from plumewatch.session import shared_dir, use_utc
from plumewatch.sources.feeds import load_table
from plumewatch.sources.publish import publish

REJECTED_TABLE = "rejected_methane_readings"


def _load(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, base, name)


def finite(column: str) -> Column:
    """Whether a value is a number; false for NULL."""
    return F.coalesce(~F.isnan(column) & (F.abs(column) != float("inf")), F.lit(False))


# ------------------------------------------------------------ hourly methane

def judged_methane(readings: DataFrame, calibrations: DataFrame, highest: float = 100.0) -> DataFrame:
    """Current methane readings with the ``reason`` why they are invalid, NULL for valid ones.

    A sensor is out of control from a failed methane calibration until it passes
    the next one.  Calibrations without a verdict change nothing.
    """
    rows = current_readings(readings).where("asset_id IS NOT NULL AND timestamp IS NOT NULL AND methane_level IS NOT NULL").select(
        "emission_id", "asset_id", "timestamp", "methane_level")
    verdicts = calibrations.where("gas = 'METHANE' AND passed IS NOT NULL")
    judged = asof_latest(rows, verdicts, "asset_id", "timestamp", "calibration_ts", ["calibration_id"], ["passed"])
    reason = (F.when(F.isnan("methane_level"), "not_a_number")
              .when(~F.col("methane_level").between(0, highest), "out_of_range")
              .when(~F.col("match.passed"), "out_of_control"))
    return judged.select(*rows.columns, reason.alias("reason"))


def complete_hours(valid: DataFrame) -> DataFrame:
    """Hourly means of each asset, hours between them substituted by the mean of the measured neighbours.

    Each measured hour also writes the gap that follows it, so that no hourly grid is joined.
    """
    hours = valid.groupBy("asset_id", hour_start("timestamp").alias("measured")).agg(F.avg("methane_level").alias("mean"), F.count("*").alias("n"))
    series = Window.partitionBy("asset_id").orderBy("measured")
    hour = F.expr("INTERVAL 1 HOUR")
    last = F.coalesce(F.lead("measured").over(series) - hour, F.col("measured"))
    spans = hours.withColumns({"last": last, "next": F.lead("mean").over(series)})
    own = F.col("hour") == F.col("measured")
    return spans.withColumn("hour", F.explode(F.sequence("measured", "last", hour))).select(
        "asset_id", "hour", F.when(own, F.col("mean")).otherwise((F.col("mean") + F.col("next")) / 2).alias("methane_level"),
        F.when(own, F.col("n")).otherwise(0).alias("valid_readings"), F.when(own, "measured").otherwise("substituted").alias("source"))


def validated_hourly_methane(spark: SparkSession, base: str) -> DataFrame:
    """Complete hourly methane series per asset; invalid readings go to ``rejected_methane_readings`` with their reason."""
    shared_dir(spark)
    judged = judged_methane(_load(spark, base, "emission_readings"), _load(spark, base, "calibration_records")).checkpoint()
    publish(judged.where("reason IS NOT NULL"), REJECTED_TABLE, tables_root(spark), layer="silver",
            comment="Methane readings left out of the filed hourly series, with the reason")
    return complete_hours(judged.where("reason IS NULL"))


# -------------------------------------------------------------- gas volumes

def allocated_gas(production: DataFrame, readings: DataFrame) -> DataFrame:
    """Daily gas volume per asset: its own reports, and its share of volumes reported for the site only.

    Site volumes are shared in proportion to the assets' mean flow of the day.
    Without any measured flow the volume stays in a row with a NULL asset, so
    that both columns always add up to what was reported.
    """
    place = ["site_id", "production_date"]
    reports = latest_production(production).where(F.col("site_id").isNotNull() & finite("gas_volume_mcf"))
    volume = F.sum("gas_volume_mcf")
    own = reports.where("asset_id IS NOT NULL").groupBy(*place, "asset_id").agg(volume.alias("own_volume_mcf"))
    whole = reports.where("asset_id IS NULL").groupBy(*place).agg(volume.alias("volume"))
    flows = (
        current_readings(readings).where(F.col("asset_id").isNotNull() & finite("flow_rate") & (F.col("flow_rate") >= 0))
        .groupBy("site_id", F.to_date("timestamp").alias("production_date"), "asset_id").agg(F.avg("flow_rate").alias("flow")).where("flow > 0")
    )
    share = F.coalesce(F.col("flow") / F.sum("flow").over(Window.partitionBy(*place)), F.lit(1.0))
    shared = whole.join(flows, place, "left").select(*place, "asset_id", (F.col("volume") * share).alias("shared_volume_mcf"))
    return own.unionByName(shared, allowMissingColumns=True).groupBy(*place, "asset_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("own_volume_mcf", "shared_volume_mcf")])


def gas_allocation_daily(spark: SparkSession, base: str) -> DataFrame:
    """Every asset's daily gas volume, site-level reports shared out by measured flow."""
    return allocated_gas(_load(spark, base, "gas_production"), _load(spark, base, "emission_readings"))
