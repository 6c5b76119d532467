"""Single steps of the silver layer as queries, key checks, and read-backs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.operators.clean import MEASURES, add_status_score, conform, fill_default, fill_trailing_mean
from plumewatch.operators.enrich import duplicate_keys, orphan_keys, sized_broadcast
from plumewatch.operators.quality import SILVER_RULES, rule_report
from plumewatch.plans.current import current_assets, current_readings
from plumewatch.plans.emissions import DAILY_TABLE, daily_asset_report_query, silver_readings
from plumewatch.session import use_utc
from plumewatch.sources.feeds import load_table


def _load(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, base, name)


def typed_conform(spark: SparkSession, base: str) -> DataFrame:
    """Raw readings projected onto the typed eleven-column silver layout."""
    return conform(_load(spark, base, "emission_readings"))


def trailing_mean_fill(spark: SparkSession, base: str) -> DataFrame:
    """Missing measures filled with the mean of the asset's previous three readings."""
    raw = _load(spark, base, "emission_readings")
    filled = fill_trailing_mean(raw.select("emission_id", "asset_id", "timestamp", "received_ts", *MEASURES))
    return filled


def status_score(spark: SparkSession, base: str) -> DataFrame:
    """Missing statuses defaulted to UNKNOWN and each reading scored by status."""
    raw = _load(spark, base, "emission_readings").select("emission_id", "received_ts", "alert_status")
    return add_status_score(fill_default(raw))


def silver_rule_report(spark: SparkSession, base: str) -> DataFrame:
    """Passes and failures of the three silver rules over cleaned readings."""
    return rule_report(silver_readings(spark, base), SILVER_RULES)


def dimension_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Asset and site keys on more than one dimension row."""
    a = duplicate_keys(_load(spark, base, "asset"), "asset_id").select(F.lit("asset").alias("dimension"), "*")
    s = duplicate_keys(_load(spark, base, "site_info"), "site_id").select(F.lit("site").alias("dimension"), "*")
    return a.unionByName(s)


def orphan_key_report(spark: SparkSession, base: str) -> DataFrame:
    """Readings whose asset or site key is NULL or has no dimension row."""
    readings = _load(spark, base, "emission_readings")
    a = orphan_keys(readings, _load(spark, base, "asset"), "asset_id").select(F.lit("asset").alias("kind"), "*")
    s = orphan_keys(readings, _load(spark, base, "site_info"), "site_id").select(F.lit("site").alias("kind"), "*")
    return a.unionByName(s)


def enrich_current(current: DataFrame, asset: DataFrame, site: DataFrame) -> DataFrame:
    """Current readings with current asset and site attributes; one row per reading."""
    assets = current_assets(asset).select("asset_id", "asset_name", "asset_type", "operational_status")
    sites = site.select("site_id", "site_name", "site_type", "location").dropDuplicates(["site_id"])
    rows = current.select("emission_id", "asset_id", "site_id", "timestamp", "methane_level", "alert_status")
    return (rows.join(sized_broadcast(assets), on="asset_id", how="left")
            .join(sized_broadcast(sites), on="site_id", how="left")
            .select("emission_id", "asset_id", "site_id", "timestamp", "methane_level", "alert_status",
                    "asset_name", "asset_type", "operational_status", "site_name", "site_type", "location"))


def enriched_readings_current(spark: SparkSession, base: str) -> DataFrame:
    """Current readings with current asset and site attributes, never multiplied."""
    return enrich_current(current_readings(_load(spark, base, "emission_readings")), _load(spark, base, "asset"),
                          _load(spark, base, "site_info"))


def published_table_scan(spark: SparkSession, base: str) -> DataFrame:
    """Publish the daily asset report and read it back in full with plain SQL."""
    daily_asset_report_query(spark, base)
    return spark.sql(f"SELECT * FROM {DAILY_TABLE}")
