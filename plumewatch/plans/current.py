"""Current state of versioned feeds: de-duplicated readings, latest exports,
change-feed states, snapshots and their differences."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.functions.scalar import norm_text
from plumewatch.operators.sequence import islands, previous_values
from plumewatch.operators.versions import (
    current_versions,
    latest_per_key,
    snapshot_diff,
    state_as_of,
    validity_intervals,
)
from plumewatch.plans.bronze import tables_root
from plumewatch.session import use_utc
from plumewatch.sources.feeds import feed_schema, load_table
from plumewatch.sources.publish import publish

FEB_1 = datetime(2025, 2, 1)
MAR_1 = datetime(2025, 3, 1)
APR_1 = datetime(2025, 4, 1)


def _load(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, base, name)


def current_readings(readings: DataFrame) -> DataFrame:
    """Per non-NULL emission_id the version with the latest received_ts."""
    return current_versions(readings, "emission_id", "received_ts")


def dedup_readings(readings: DataFrame) -> DataFrame:
    """Current readings plus NULL-id rows kept once per distinct row."""
    return current_versions(readings, "emission_id", "received_ts", keep_null_keys=True)


def readings_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One current version per reading: repeats and superseded re-sends dropped."""
    return dedup_readings(_load(spark, base, "emission_readings"))


def current_assets(asset: DataFrame) -> DataFrame:
    return current_versions(asset, "asset_id", "updated_ts")


def asset_current(spark: SparkSession, base: str) -> DataFrame:
    """One current row per asset from the asset exports."""
    return current_assets(_load(spark, base, "asset"))


def latest_production(production: DataFrame) -> DataFrame:
    return latest_per_key(production, ["production_id"], ["reported_ts"])


def production_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Latest restatement of every production report."""
    return latest_production(_load(spark, base, "gas_production"))


def latest_weather(weather: DataFrame) -> DataFrame:
    return latest_per_key(weather, ["site_id", "weather_date"], ["reported_ts"])


def weather_latest(spark: SparkSession, base: str) -> DataFrame:
    """Latest weather report per site and day."""
    return latest_weather(_load(spark, base, "daily_weather"))


def current_valves(valves: DataFrame) -> DataFrame:
    return latest_per_key(valves, ["valve_id"], ["inspection_ts"])


def valve_compliance_current(spark: SparkSession, base: str) -> DataFrame:
    """Latest inspection record of every valve."""
    return current_valves(_load(spark, base, "valve_compliance_changes"))


CONFIG_COLUMNS = ["config_id", "asset_id", "parameter_name", "parameter_value", "changed_ts", "change_seq"]


def _is_delete(col="change_type"):
    return F.lower(F.col(col)) == "delete"


def current_config(changes: DataFrame) -> DataFrame:
    """Change feed applied as upserts and deletes: per config_id the change with
    the largest change_seq, absent when that change is a delete."""
    latest = latest_per_key(changes, ["config_id"], ["change_seq"])
    return latest.where(~_is_delete()).select(*CONFIG_COLUMNS)


def config_state_at(changes: DataFrame, instants) -> DataFrame:
    """Per instant, the settings present: latest change by change_seq among
    changes made at or before the instant, deletes removed."""
    state = state_as_of(changes, "config_id", "changed_ts", ["change_seq"], instants)
    return state.where(~_is_delete())


def asset_config_current_batch(spark: SparkSession, base: str) -> DataFrame:
    """Final configuration state computed from the whole change feed."""
    return current_config(_load(spark, base, "asset_config_changes"))


def asset_config_history(spark: SparkSession, base: str) -> DataFrame:
    """Validity interval of every version of each configuration setting."""
    changes = _load(spark, base, "asset_config_changes").distinct()
    out = validity_intervals(changes.withColumn("valid_from", F.col("changed_ts")), "config_id",
                             ["change_seq"], "valid_from", keep=~_is_delete())
    return out.select("config_id", "change_seq", "asset_id", "parameter_name", "parameter_value",
                      "valid_from", "valid_to", "is_current")


def asset_status_history(spark: SparkSession, base: str) -> DataFrame:
    """Validity interval of every exported version of each asset."""
    asset = _load(spark, base, "asset").where(F.col("asset_id").isNotNull()).distinct()
    out = validity_intervals(asset.withColumn("valid_from", F.col("updated_ts")), "asset_id",
                             ["updated_ts"], "valid_from", timed=True)
    return out.select("asset_id", "asset_name", "asset_type", "operational_status", "site_id",
                      "valid_from", "valid_to", "is_current")


def config_snapshot_changes(spark: SparkSession, base: str) -> DataFrame:
    """Settings inserted, deleted or updated between the 1 Feb and 1 Mar 2025 snapshots."""
    changes = _load(spark, base, "asset_config_changes")
    states = config_state_at(changes, [FEB_1, MAR_1])
    old = states.where(F.col("as_of") == F.lit(FEB_1).cast("timestamp"))
    new = states.where(F.col("as_of") == F.lit(MAR_1).cast("timestamp"))
    return snapshot_diff(old, new, "config_id", ["asset_id", "parameter_name", "parameter_value"],
                         "parameter_value")


def valve_snapshot_changes(spark: SparkSession, base: str) -> DataFrame:
    """Valves whose compliance record appeared or changed between 1 Feb and 1 Mar 2025."""
    valves = _load(spark, base, "valve_compliance_changes")
    states = state_as_of(valves, "valve_id", "inspection_ts", ["inspection_ts"], [FEB_1, MAR_1])
    old = states.where(F.col("as_of") == F.lit(FEB_1).cast("timestamp"))
    new = states.where(F.col("as_of") == F.lit(MAR_1).cast("timestamp"))
    return snapshot_diff(old, new, "valve_id",
                         ["asset_id", "regulation_id", "compliance_status", "leak_rate_scfh"],
                         "compliance_status", ("old_status", "new_status"), with_deletes=False)


def noncompliant_valves_asof(spark: SparkSession, base: str) -> DataFrame:
    """Valves non-compliant at the start of February, March and April 2025."""
    valves = _load(spark, base, "valve_compliance_changes")
    states = state_as_of(valves, "valve_id", "inspection_ts", ["inspection_ts"], [FEB_1, MAR_1, APR_1])
    return (states.where(norm_text("compliance_status") == "NON_COMPLIANT")
            .select("as_of", "valve_id", "asset_id", "inspection_ts", "leak_rate_scfh"))


def version_conflicts(readings: DataFrame) -> DataFrame:
    """Readings delivered in two or more differing versions."""
    distinct_rows = readings.where(F.col("emission_id").isNotNull()).distinct()
    return (distinct_rows.groupBy("emission_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("received_ts").alias("first_received"),
        F.max("received_ts").alias("last_received"),
        F.min_by("methane_level", "received_ts").alias("first_methane"),
        F.max_by("methane_level", "received_ts").alias("last_methane"),
    ).where(F.col("versions") >= 2))


def reading_version_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Readings delivered in more than one differing version, first and last methane."""
    return version_conflicts(_load(spark, base, "emission_readings"))


# Basic validity rules on raw readings, in reporting order, as SQL predicates
# that are true when the rule is broken.
QUARANTINE_RULES = [
    ("missing_id", "emission_id IS NULL"),
    ("missing_asset", "asset_id IS NULL"),
    ("missing_time", "timestamp IS NULL"),
    ("methane_range", "methane_level IS NOT NULL AND (isnan(methane_level) OR methane_level < 0 OR methane_level > 100)"),
    ("pressure_range", "pressure IS NOT NULL AND (isnan(pressure) OR pressure < 0 OR pressure > 1000)"),
    ("status_domain", "alert_status IS NOT NULL AND alert_status NOT IN ('NORMAL', 'WARNING', 'CRITICAL', 'UNKNOWN')"),
]


def with_reasons(readings: DataFrame) -> DataFrame:
    """Add ``reasons``: names of the broken validity rules joined by ',' ('' when none)."""
    return readings.withColumn("reasons", F.concat_ws(",", *[F.when(F.expr(c), F.lit(n)) for n, c in QUARANTINE_RULES]))


def split_quarantine(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows unchanged, quarantined rows with reasons)."""
    tagged = with_reasons(readings)
    accepted = tagged.where(F.col("reasons") == "").drop("reasons")
    quarantined = tagged.where(F.col("reasons") != "")
    return accepted, quarantined


def quarantine_bad_readings(spark: SparkSession, base: str) -> DataFrame:
    """Publish accepted readings and a quarantine with reasons; returns the quarantine."""
    accepted, quarantined = split_quarantine(_load(spark, base, "emission_readings"))
    root = tables_root(spark)
    publish(accepted, "accepted_emission_readings", root, layer="silver",
            comment="Readings passing basic validity rules")
    pub = publish(quarantined, "quarantined_emission_readings", root, layer="silver",
                  comment="Readings breaking basic validity rules, with reasons")
    return spark.read.schema(feed_schema("emission_readings").add("reasons", "string")).parquet(pub.path)




def rising_leak_runs(valves: DataFrame, min_rises: int = 3) -> DataFrame:
    """Runs of at least ``min_rises`` consecutive inspections of a valve whose
    leak rate is above the one measured at the inspection before."""
    inspections = valves.select("valve_id", "inspection_ts", "leak_rate_scfh").distinct()
    prev = previous_values(inspections, ["valve_id"], ["inspection_ts"], ["leak_rate_scfh"])
    rising = F.coalesce(F.col("leak_rate_scfh") > F.col("prev_leak_rate_scfh"), F.lit(False))
    runs = islands(prev, ["valve_id"], ["inspection_ts"], rising)
    return (runs.groupBy("valve_id", "island").agg(
        F.min("inspection_ts").alias("run_start"), F.max("inspection_ts").alias("run_end"),
        F.count(F.lit(1)).alias("rises"), F.min_by("prev_leak_rate_scfh", "inspection_ts").alias("leak_before"),
        F.max_by("leak_rate_scfh", "inspection_ts").alias("leak_after"))
        .where(F.col("rises") >= min_rises).drop("island"))


def valve_leak_trend(spark: SparkSession, base: str) -> DataFrame:
    """Valves whose leak rate rose on three or more consecutive inspections."""
    return rising_leak_runs(_load(spark, base, "valve_compliance_changes"))
