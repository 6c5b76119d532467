"""Bronze layer: each raw feed published unchanged behind its key rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.operators.quality import key_gate_report
from plumewatch.session import shared_dir, use_utc
from plumewatch.sources.feeds import BRONZE, BRONZE_DATASETS, load_table
from plumewatch.sources.publish import Published, publish


def tables_root(spark: SparkSession) -> str:
    """Where published tables live: below the session's shared folder."""
    return f"{shared_dir(spark)}/tables"


def publish_bronze(df: DataFrame, dataset: str, root: str) -> Published:
    """Publish a feed's rows as its bronze table; a gated feed with a NULL
    required key raises ``KeyGateError`` and publishes nothing."""
    spec = BRONZE[dataset]
    return publish(df, spec.name, root, layer="bronze", comment=spec.comment, rule=spec.rule,
                   reset_allowed=spec.reset_allowed, change_tracking=spec.change_tracking)


def ingest(spark: SparkSession, base: str, dataset: str, root: str | None = None) -> DataFrame:
    """Read the dataset's feed below ``base``, publish it and return the published rows."""
    use_utc(spark)
    spec = BRONZE[dataset]
    published = publish_bronze(load_table(spark, base, spec.feed, check=True), dataset, root or tables_root(spark))
    return spark.read.parquet(published.path)


def ingest_frame(df: DataFrame, dataset: str, root: str | None = None) -> DataFrame:
    """Publish an already-read feed DataFrame as the dataset's bronze table."""
    published = publish_bronze(df, dataset, root or tables_root(df.sparkSession))
    return df.sparkSession.read.parquet(published.path)


def ingest_emission_readings(spark: SparkSession, base: str) -> DataFrame:
    """Raw readings, unchanged and ungated."""
    return ingest(spark, base, "bronze_emission_readings")


def ingest_asset_gated(spark: SparkSession, base: str) -> DataFrame:
    """Asset exports behind rule valid_asset_ids."""
    return ingest(spark, base, "bronze_asset")


def ingest_asset_info(spark: SparkSession, base: str) -> DataFrame:
    """Asset exports again, ungated, as read by enrichment."""
    return ingest(spark, base, "bronze_asset_info")


def ingest_site_info(spark: SparkSession, base: str) -> DataFrame:
    """Site list, unchanged and ungated."""
    return ingest(spark, base, "bronze_site_info")


def ingest_shift_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Shift schedule behind rule valid_shift_ids."""
    return ingest(spark, base, "bronze_shift_schedule")


def ingest_daily_weather(spark: SparkSession, base: str) -> DataFrame:
    """Weather reports behind rule valid_weather_site_id."""
    return ingest(spark, base, "bronze_daily_weather")


def ingest_maintenance_record(spark: SparkSession, base: str) -> DataFrame:
    """Maintenance job reports behind rule valid_maintenance_ids."""
    return ingest(spark, base, "bronze_maintenance_record")


def ingest_asset_config_changes(spark: SparkSession, base: str) -> DataFrame:
    """Configuration change feed behind rule valid_config_ids, change-tracked."""
    return ingest(spark, base, "bronze_asset_config_changes")


def ingest_valve_compliance_changes(spark: SparkSession, base: str) -> DataFrame:
    """Valve inspection change feed behind rule valid_valve_ids, change-tracked."""
    return ingest(spark, base, "bronze_valve_compliance_changes")


def ingest_alert_history(spark: SparkSession, base: str) -> DataFrame:
    """Alert history behind rule valid_alert_ids."""
    return ingest(spark, base, "bronze_alert_history")


def ingest_gas_production(spark: SparkSession, base: str) -> DataFrame:
    """Production reports behind rule valid_production_ids."""
    return ingest(spark, base, "bronze_gas_production")


def ingest_inspectors(spark: SparkSession, base: str) -> DataFrame:
    """Inspector list behind rule valid_inspector_ids."""
    return ingest(spark, base, "bronze_inspectors")


def ingest_calibration_records(spark: SparkSession, base: str) -> DataFrame:
    """Calibration records behind rule valid_calibration_ids."""
    return ingest(spark, base, "bronze_calibration_records")


def ingest_compliance_regulations(spark: SparkSession, base: str) -> DataFrame:
    """Emission limits behind rule valid_regulation_ids."""
    return ingest(spark, base, "bronze_compliance_regulations")


GATED_FEEDS_IN_REPORT = [d for d in BRONZE_DATASETS if d.rule is not None and d.feed != "inspectors"]


def bronze_key_gate_report(spark: SparkSession, base: str) -> DataFrame:
    """Required-key violations per gated feed: rule, feed, rows, violations, passed."""
    use_utc(spark)
    frames = [(d.rule.name, d.feed, d.rule.columns, load_table(spark, base, d.feed)) for d in GATED_FEEDS_IN_REPORT]
    return key_gate_report(frames).select(
        "rule", "feed", F.col("rows").cast("bigint"), F.col("violations").cast("bigint"), "passed")
