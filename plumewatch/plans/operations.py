"""Operational joins: readings against configuration, calibration, shifts,
maintenance, weather, production, alerts and emission limits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.functions.scalar import MILES_TO_KM, day_start, hour_start, miles_to_km, month_first_day, norm_text
from plumewatch.operators.asof import asof_latest
from plumewatch.operators.enrich import sized_broadcast
from plumewatch.operators.intervals import intervals_by_bucket, merge_intervals, split_by_period
from plumewatch.operators.series import partial_sums
from plumewatch.operators.stats import exact_percentiles, pearson
from plumewatch.operators.versions import latest_per_key
from plumewatch.plans.current import current_assets, current_readings, latest_production, latest_weather
from plumewatch.session import use_utc
from plumewatch.sources.feeds import load_table



def _load(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, base, name)


def _current(spark: SparkSession, base: str) -> DataFrame:
    return current_readings(_load(spark, base, "emission_readings"))


def _seconds_between(a: str, b: str):
    return (F.unix_micros(F.col(b)) - F.unix_micros(F.col(a))) / F.lit(1e6)


# ------------------------------------------------------------- as-of joins

def readings_with_alarm(current: DataFrame, changes: DataFrame, parameter: str = "alarm_high_ppm") -> DataFrame:
    """Each timed reading with its asset's ``parameter`` setting in force at reading time."""
    rows = current.where(F.col("asset_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "emission_id", "asset_id", "timestamp", "methane_level")
    settings = changes.where(F.col("parameter_name") == parameter)
    joined = asof_latest(rows, settings, "asset_id", "timestamp", "changed_ts", ["change_seq"],
                         ["change_type", "parameter_value"])
    value = F.when(F.lower(F.col("match.change_type")) != "delete",
                   F.col("match.parameter_value").try_cast("double"))
    return joined.select("emission_id", "asset_id", "timestamp", "methane_level", value.alias("alarm_high_ppm")) \
        .withColumn("above_alarm", F.col("methane_level") > F.col("alarm_high_ppm"))


def readings_config_asof(spark: SparkSession, base: str) -> DataFrame:
    """Methane alarm threshold configured for each reading's asset at reading time."""
    return readings_with_alarm(_current(spark, base), _load(spark, base, "asset_config_changes"))


def readings_with_calibration(current: DataFrame, calibrations: DataFrame, gas: str = "METHANE") -> DataFrame:
    """Each timed reading with its asset's latest ``gas`` calibration at or before it."""
    rows = current.where(F.col("asset_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "emission_id", "asset_id", "timestamp")
    cal = calibrations.where(F.col("gas") == gas)
    joined = asof_latest(rows, cal, "asset_id", "timestamp", "calibration_ts", ["calibration_id"],
                         ["calibration_id", "calibration_ts", "passed"])
    return joined.select("emission_id", "asset_id", "timestamp", "match.calibration_id",
                         "match.calibration_ts", "match.passed")


def readings_calibration_asof(spark: SparkSession, base: str) -> DataFrame:
    """Latest methane calibration of each reading's asset before the reading."""
    return readings_with_calibration(_current(spark, base), _load(spark, base, "calibration_records"))


# ------------------------------------------------------------------ shifts

def shift_attribution(current: DataFrame, shifts: DataFrame) -> DataFrame:
    """Readings joined to every shift of their site on duty at reading time
    (shift_start <= timestamp < shift_end); NULL shift columns when none."""
    rows = current.where(F.col("site_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "emission_id", "site_id", "timestamp", "methane_level", "alert_status",
        hour_start("timestamp").alias("_iv_b"))
    spans = intervals_by_bucket(shifts.distinct(), "shift_start", "shift_end", "hour").select(
        F.col("site_id").alias("_s_site"), "_iv_b", "shift_id", "shift_name", "crew_code", "shift_start", "shift_end")
    cond = ((rows["site_id"] == spans["_s_site"]) & (rows["_iv_b"] == spans["_iv_b"])
            & (spans["shift_start"] <= rows["timestamp"]) & (rows["timestamp"] < spans["shift_end"]))
    return rows.join(sized_broadcast(spans), cond, "left").select(
        "emission_id", "site_id", "timestamp", "shift_id", "shift_name", "crew_code",
        "methane_level", "alert_status")


def readings_shift_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Shift or shifts on duty at each reading's site when it was taken."""
    return shift_attribution(_current(spark, base), _load(spark, base, "shift_schedule")).select(
        "emission_id", "site_id", "timestamp", "shift_id", "shift_name", "crew_code")


def shift_summary(current: DataFrame, shifts: DataFrame) -> DataFrame:
    """Per shift: attributed readings, mean methane and CRITICAL statuses."""
    att = shift_attribution(current, shifts).where(F.col("shift_id").isNotNull())
    per = att.groupBy("shift_id").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("methane_level").alias("avg_methane_level"),
        F.count_if(norm_text("alert_status") == "CRITICAL").alias("critical"))
    base = shifts.select("shift_id", "site_id", "shift_name", "shift_start").dropDuplicates(["shift_id"])
    return base.join(per, on="shift_id", how="left").select(
        "shift_id", "site_id", "shift_name", "shift_start",
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"), "avg_methane_level",
        F.coalesce("critical", F.lit(0)).cast("bigint").alias("critical"))


def shift_emissions_summary(spark: SparkSession, base: str) -> DataFrame:
    """Readings, mean methane and critical statuses per shift."""
    return shift_summary(_current(spark, base), _load(spark, base, "shift_schedule"))


# ------------------------------------------------------------- maintenance

def valid_jobs(maintenance: DataFrame) -> DataFrame:
    """Closed maintenance jobs: per maintenance_id the report with an end time,
    kept when it has an asset and ends after it starts."""
    closed = latest_per_key(maintenance.where(F.col("end_ts").isNotNull()), ["maintenance_id"], ["end_ts"])
    return closed.where(F.col("asset_id").isNotNull() & (F.col("end_ts") > F.col("start_ts")))


def monthly_downtime(maintenance: DataFrame) -> DataFrame:
    """Covered maintenance hours per asset and UTC month, overlapping jobs counted once."""
    jobs = valid_jobs(maintenance)
    merged = merge_intervals(jobs, "asset_id", "start_ts", "end_ts")
    covered = split_by_period(merged, "start_ts", "end_ts", "month", "_m").groupBy(
        "asset_id", F.to_date("_m").alias("month")).agg((F.sum("overlap_seconds") / 3600.0).alias("downtime_hours"))
    counted = split_by_period(jobs, "start_ts", "end_ts", "month", "_m").where(F.col("overlap_seconds") > 0) \
        .groupBy("asset_id", F.to_date("_m").alias("month")).agg(F.count_distinct("maintenance_id").alias("jobs"))
    return covered.where(F.col("downtime_hours") > 0).join(counted, on=["asset_id", "month"], how="left") \
        .select("asset_id", "month", "downtime_hours", F.coalesce("jobs", F.lit(0)).cast("bigint").alias("jobs"))


def maintenance_downtime(spark: SparkSession, base: str) -> DataFrame:
    """Monthly downtime per asset from maintenance jobs."""
    return monthly_downtime(_load(spark, base, "maintenance_record"))


def maintenance_comparison(current: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Per asset with a valid job: readings and mean methane inside and outside jobs."""
    merged = merge_intervals(valid_jobs(maintenance), "asset_id", "start_ts", "end_ts")
    spans = intervals_by_bucket(merged, "start_ts", "end_ts", "day").select(
        F.col("asset_id").alias("_j_asset"), "_iv_b", "start_ts", "end_ts")
    assets = merged.select("asset_id").distinct()
    rows = current.where(F.col("timestamp").isNotNull()).join(assets, on="asset_id", how="left_semi") \
        .select("asset_id", "timestamp", "methane_level", day_start("timestamp").alias("_iv_b"))
    cond = ((rows["asset_id"] == spans["_j_asset"]) & (rows["_iv_b"] == spans["_iv_b"])
            & (spans["start_ts"] <= rows["timestamp"]) & (rows["timestamp"] < spans["end_ts"]))
    tagged = rows.join(spans, cond, "left").select("asset_id", "methane_level",
                                                   F.col("_j_asset").isNotNull().alias("_in"))
    per = tagged.groupBy("asset_id").agg(
        F.count_if("_in").alias("readings_in"), F.count_if(~F.col("_in")).alias("readings_out"),
        F.avg(F.when(F.col("_in"), F.col("methane_level"))).alias("methane_in"),
        F.avg(F.when(~F.col("_in"), F.col("methane_level"))).alias("methane_out"))
    return assets.join(per, on="asset_id", how="left").select(
        "asset_id", F.coalesce("readings_in", F.lit(0)).cast("bigint").alias("readings_in"),
        F.coalesce("readings_out", F.lit(0)).cast("bigint").alias("readings_out"), "methane_in", "methane_out")


def emissions_during_maintenance(spark: SparkSession, base: str) -> DataFrame:
    """Methane readings taken during maintenance against those taken outside it."""
    return maintenance_comparison(_current(spark, base), _load(spark, base, "maintenance_record"))


def maintenance_distance(maintenance: DataFrame) -> DataFrame:
    """Crew travel distance converted from miles to kilometres (32-bit float)."""
    return maintenance.select("maintenance_id", "travel_distance_miles",
                              miles_to_km("travel_distance_miles").alias("travel_distance_km"))


def maintenance_distance_km(spark: SparkSession, base: str) -> DataFrame:
    """Maintenance crews' travel distance in kilometres."""
    return maintenance_distance(_load(spark, base, "maintenance_record"))


# ------------------------------------------------------------------ alerts

def _distinct_alerts(alerts: DataFrame) -> DataFrame:
    # Rows sharing an alert_id are copies of one alert.
    return alerts.dropDuplicates(["alert_id"])


def daily_alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per UTC day, alert type and normalised severity."""
    return _distinct_alerts(alerts).groupBy(
        F.to_date("alert_ts").alias("day"), "alert_type", norm_text("severity").alias("severity")
    ).agg(F.count_distinct("alert_id").alias("alerts"))


def alert_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Alert counts per day, type and severity."""
    return daily_alert_counts(_load(spark, base, "alert_history"))


def response_times(alerts: DataFrame) -> DataFrame:
    """Per asset: alerts, acknowledged alerts, median / p90 acknowledgement delay
    and mean clearing delay, in seconds."""
    a = _distinct_alerts(alerts).where(F.col("asset_id").isNotNull())
    ack = F.when(F.col("acknowledged_ts") >= F.col("alert_ts"), _seconds_between("alert_ts", "acknowledged_ts"))
    clear = F.when(F.col("cleared_ts") >= F.col("alert_ts"), _seconds_between("alert_ts", "cleared_ts"))
    delays = a.select("asset_id", ack.alias("delay")).where(F.col("delay").isNotNull())
    percentiles = exact_percentiles(delays, "asset_id", "delay", [0.5, 0.9], ["median_ack_seconds", "p90_ack_seconds"])
    return a.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("alerts"), F.count(ack).alias("acknowledged"), F.avg(clear).alias("mean_clear_seconds"),
    ).join(percentiles, "asset_id", "left").select(
        "asset_id", "alerts", "acknowledged", "median_ack_seconds", "p90_ack_seconds", "mean_clear_seconds")


def alert_response_times(spark: SparkSession, base: str) -> DataFrame:
    """Alert counts and acknowledgement and clearing times per asset."""
    return response_times(_load(spark, base, "alert_history"))


def reconcile_alerts(current: DataFrame, alerts: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Critical alerts with no critical reading of their asset in the hour up to
    the alert, and critical readings with no critical alert in the hour after."""
    crit_alerts = _distinct_alerts(alerts).where(
        F.col("asset_id").isNotNull() & (norm_text("severity") == "CRITICAL")).select(
        "alert_id", "asset_id", "alert_ts")
    crit_reads = current.where(F.col("asset_id").isNotNull() & F.col("timestamp").isNotNull()
                               & (norm_text("alert_status") == "CRITICAL")).select(
        "emission_id", "asset_id", "timestamp")
    span = F.expr(f"INTERVAL {window_seconds} SECONDS")
    unit_hours = max(1, -(-window_seconds // 3600))
    shifts = list(range(0, unit_hours + 1))
    # readings listed under their own hour and the following ones
    reads_b = crit_reads.withColumn("_b", F.explode(F.array(*[
        hour_start("timestamp") + F.expr(f"INTERVAL {h} HOURS") for h in shifts])))
    alerts_b = crit_alerts.withColumn("_b", F.explode(F.array(*[
        hour_start("alert_ts") - F.expr(f"INTERVAL {h} HOURS") for h in shifts])))
    a = crit_alerts.withColumn("_b", hour_start("alert_ts"))
    lonely_alerts = a.alias("a").join(
        reads_b.alias("r"),
        (F.col("a.asset_id") == F.col("r.asset_id")) & (F.col("a._b") == F.col("r._b"))
        & (F.col("r.timestamp") >= F.col("a.alert_ts") - span) & (F.col("r.timestamp") <= F.col("a.alert_ts")),
        "left_anti",
    ).select(F.lit("alert_without_reading").alias("kind"), F.col("alert_id").alias("item_id"),
             "asset_id", F.col("alert_ts").alias("event_ts"))
    r = crit_reads.withColumn("_b", hour_start("timestamp"))
    lonely_reads = r.alias("r").join(
        alerts_b.alias("a"),
        (F.col("a.asset_id") == F.col("r.asset_id")) & (F.col("a._b") == F.col("r._b"))
        & (F.col("a.alert_ts") >= F.col("r.timestamp")) & (F.col("a.alert_ts") <= F.col("r.timestamp") + span),
        "left_anti",
    ).select(F.lit("reading_without_alert").alias("kind"), F.col("emission_id").alias("item_id"),
             "asset_id", F.col("timestamp").alias("event_ts"))
    return lonely_alerts.unionByName(lonely_reads)


def alert_reading_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Critical alerts and critical readings without a counterpart within an hour."""
    return reconcile_alerts(_current(spark, base), _load(spark, base, "alert_history"))


# ------------------------------------------------------------- calibration

def calibration_drift(calibrations: DataFrame) -> DataFrame:
    """Per asset and gas: calibrations, failures, mean and largest absolute drift in %."""
    c = calibrations.dropDuplicates(["calibration_id"])
    drift = F.when(F.col("measured_value").isNotNull() & (F.col("reference_value") != 0),
                   F.try_divide(F.lit(100.0) * (F.col("measured_value") - F.col("reference_value")),
                                F.col("reference_value")))
    return c.groupBy("asset_id", "gas").agg(
        F.count(F.lit(1)).alias("calibrations"), F.count_if(F.col("passed") == F.lit(False)).alias("failures"),
        F.avg(drift).alias("mean_drift_pct"), F.max(F.abs(drift)).alias("max_abs_drift_pct"))


def calibration_drift_summary(spark: SparkSession, base: str) -> DataFrame:
    """Calibration drift and failures per asset and gas."""
    return calibration_drift(_load(spark, base, "calibration_records"))


# ---------------------------------------------------- weather, production

def site_daily_weather(current: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily mean methane per site beside that day's latest weather report."""
    rows = current.where(F.col("site_id").isNotNull() & F.col("timestamp").isNotNull())
    daily = rows.groupBy("site_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("methane_level").alias("avg_methane_level"))
    w = latest_weather(weather).select("site_id", F.col("weather_date").alias("day"), "temp_max_c",
                                       "wind_speed_ms", "precip_mm")
    return daily.join(w, on=["site_id", "day"], how="left")


def site_daily_weather_emissions(spark: SparkSession, base: str) -> DataFrame:
    """Daily mean methane per site with that day's latest weather report."""
    return site_daily_weather(_current(spark, base), _load(spark, base, "daily_weather"))


def weather_correlation(current: DataFrame, weather: DataFrame, min_days: int = 3) -> DataFrame:
    """Per site: days with both values and the Pearson correlation of daily mean
    methane with wind speed."""
    d = site_daily_weather(current, weather).where(
        F.col("avg_methane_level").isNotNull() & F.col("wind_speed_ms").isNotNull())
    return d.groupBy("site_id").agg(F.count(F.lit(1)).alias("days"),
                                    pearson("avg_methane_level", "wind_speed_ms", min_days).alias("correlation"))


def emissions_weather_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of each site's daily mean methane with daily wind speed."""
    return weather_correlation(_current(spark, base), _load(spark, base, "daily_weather"))


def monthly_production(production: DataFrame) -> DataFrame:
    """Monthly volumes per site from the latest production reports."""
    p = latest_production(production)
    return p.groupBy("site_id", month_first_day("production_date").alias("month")).agg(
        F.count(F.lit(1)).alias("reports"), F.sum("gas_volume_mcf").alias("gas_volume_mcf"),
        F.sum("condensate_bbl").alias("condensate_bbl"), F.sum("flared_volume_mcf").alias("flared_volume_mcf"))


def site_monthly_production(spark: SparkSession, base: str) -> DataFrame:
    """Monthly gas, condensate and flared volumes per site."""
    return monthly_production(_load(spark, base, "gas_production"))


def emissions_beside_production(current: DataFrame, production: DataFrame) -> DataFrame:
    """Monthly mean methane per site beside the site's monthly production."""
    rows = current.where(F.col("site_id").isNotNull() & F.col("timestamp").isNotNull())
    em = rows.groupBy("site_id", month_first_day("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("methane_level").alias("avg_methane_level"))
    prod = monthly_production(production).where(F.col("site_id").isNotNull()).select(
        "site_id", "month", "gas_volume_mcf", "flared_volume_mcf")
    return em.join(prod, on=["site_id", "month"], how="full").select(
        "site_id", "month", "readings", "avg_methane_level", "gas_volume_mcf", "flared_volume_mcf")


def site_month_emissions_production(spark: SparkSession, base: str) -> DataFrame:
    """Monthly mean methane per site beside monthly gas production."""
    return emissions_beside_production(_current(spark, base), _load(spark, base, "gas_production"))


def emission_intensity(current: DataFrame, production: DataFrame) -> DataFrame:
    """Monthly mean methane of each site per unit of gas it produced; NULL without production."""
    both = emissions_beside_production(current, production)
    intensity = F.when(F.col("gas_volume_mcf") != 0, F.col("avg_methane_level") / F.col("gas_volume_mcf"))
    return both.select("site_id", "month", "avg_methane_level", "gas_volume_mcf", intensity.alias("methane_per_mcf"))


def site_emission_intensity(spark: SparkSession, base: str) -> DataFrame:
    """Monthly methane per unit of gas produced per site."""
    return emission_intensity(_current(spark, base), _load(spark, base, "gas_production"))


# ------------------------------------------------------------- regulations

GAS_COLUMNS = {"METHANE": "methane_level", "CO2": "co2_level", "NOX": "nox_level"}


def period_means(current: DataFrame) -> DataFrame:
    """Mean of each gas per asset and UTC hour (HOURLY) or day (DAILY).

    Readings are summed up to asset hours, hours to days, and only the sums are
    spread into one row per gas.
    """
    rows = current.where(F.col("asset_id").isNotNull() & F.col("timestamp").isNotNull())
    hours = partial_sums(rows, ["asset_id", hour_start("timestamp").alias("period_start")], list(GAS_COLUMNS.values()))
    sums = [f"_{part}_{c}" for c in GAS_COLUMNS.values() for part in "sc"]
    days = hours.groupBy("asset_id", day_start("period_start").alias("period_start")).agg(*[F.sum(s).alias(s) for s in sums])
    both = hours.select("asset_id", "period_start", *sums, F.lit("HOURLY").alias("averaging_period")).unionByName(
        days.withColumn("averaging_period", F.lit("DAILY")))
    means = F.array(*[F.struct(F.lit(g).alias("gas"), F.try_divide(f"_s_{c}", f"_c_{c}").alias("mean_value"))
                      for g, c in GAS_COLUMNS.items()])
    return both.select("asset_id", "period_start", "averaging_period", F.inline(means))


def applicable_periods(current: DataFrame, regulations: DataFrame) -> DataFrame:
    """Every asset period matched with each emission limit in force on its date."""
    regs = regulations.select(
        "regulation_id", norm_text("gas").alias("gas"), norm_text("averaging_period").alias("averaging_period"),
        "limit_value", "effective_from", "effective_to")
    periods = period_means(current)
    d = F.to_date("period_start")
    cond = ((periods["gas"] == regs["gas"]) & (periods["averaging_period"] == regs["averaging_period"])
            & (regs["effective_from"] <= d) & (regs["effective_to"].isNull() | (d <= regs["effective_to"])))
    return periods.join(sized_broadcast(regs), cond, "inner").select(
        "asset_id", "regulation_id", periods["gas"], "period_start", "mean_value", "limit_value")


def exceedances(current: DataFrame, regulations: DataFrame) -> DataFrame:
    """Asset periods whose mean gas level exceeded a limit in force."""
    return applicable_periods(current, regulations).where(F.col("mean_value") > F.col("limit_value"))


def regulatory_exceedances(spark: SparkSession, base: str) -> DataFrame:
    """Every asset hour or day whose mean gas level exceeded an emission limit."""
    return exceedances(_current(spark, base), _load(spark, base, "compliance_regulations"))


def monthly_compliance(current: DataFrame, regulations: DataFrame) -> DataFrame:
    """Per asset, regulation and UTC month: measured periods, exceeded ones and the compliant share."""
    p = applicable_periods(current, regulations).where(F.col("mean_value").isNotNull())
    return p.groupBy("asset_id", "regulation_id", month_first_day("period_start").alias("month")).agg(
        F.count(F.lit(1)).alias("periods"), F.count_if(F.col("mean_value") > F.col("limit_value")).alias("exceeded"),
    ).withColumn("compliance_share", F.lit(1.0) - F.col("exceeded") / F.col("periods"))


def monthly_regulatory_compliance(spark: SparkSession, base: str) -> DataFrame:
    """Monthly share of measured periods within each emission limit."""
    return monthly_compliance(_current(spark, base), _load(spark, base, "compliance_regulations"))


# --------------------------------------------------------------- scorecard

SCORECARD_MONTHS = [date(2025, 1, 1), date(2025, 2, 1), date(2025, 3, 1)]


def _zero(col: str):
    return F.coalesce(F.col(col), F.lit(0)).cast("bigint").alias(col)


def health_scorecard(current: DataFrame, asset: DataFrame, alerts: DataFrame, maintenance: DataFrame,
                     calibrations: DataFrame, months=SCORECARD_MONTHS) -> DataFrame:
    """Per current asset and month: readings, mean methane, alerts, maintenance
    jobs started and failed calibrations."""
    grid = current_assets(asset).select("asset_id").withColumn(
        "month", F.explode(F.array(*[F.lit(m) for m in months])))
    r = current.where(F.col("timestamp").isNotNull()).groupBy(
        "asset_id", month_first_day("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("methane_level").alias("avg_methane_level"))
    a = alerts.groupBy("asset_id", month_first_day("alert_ts").alias("month")).agg(
        F.count_distinct("alert_id").alias("alerts"))
    m = maintenance.groupBy("asset_id", month_first_day("start_ts").alias("month")).agg(
        F.count_distinct("maintenance_id").alias("maintenance_jobs"))
    c = calibrations.where(F.col("passed") == F.lit(False)).groupBy(
        "asset_id", month_first_day("calibration_ts").alias("month")).agg(
        F.count_distinct("calibration_id").alias("failed_calibrations"))
    out = grid
    for part in (r, a, m, c):
        out = out.join(part, on=["asset_id", "month"], how="left")
    return out.select("asset_id", "month", _zero("readings"), "avg_methane_level", _zero("alerts"),
                      _zero("maintenance_jobs"), _zero("failed_calibrations"))


def asset_health_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Monthly per-asset scorecard of readings, alerts, maintenance and calibration."""
    return health_scorecard(_current(spark, base), _load(spark, base, "asset"), _load(spark, base, "alert_history"),
                            _load(spark, base, "maintenance_record"), _load(spark, base, "calibration_records"))


# ------------------------------------------------------ calibrated readings

def calibration_adjusted(current: DataFrame, calibrations: DataFrame, gas: str = "METHANE",
                         column: str = "methane_level") -> DataFrame:
    """Each timed reading corrected by its asset's latest passed ``gas`` calibration
    at or before it: value x reference / measured.  NULL factor and value when
    there is no usable calibration."""
    rows = current.where(F.col("asset_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "emission_id", "asset_id", "timestamp", column)
    usable = calibrations.where((F.col("gas") == gas) & (F.col("passed") == F.lit(True))
                                & F.col("measured_value").isNotNull() & (F.col("measured_value") != 0))
    joined = asof_latest(rows, usable, "asset_id", "timestamp", "calibration_ts", ["calibration_id"],
                         ["calibration_id", "reference_value", "measured_value"])
    factor = F.try_divide(F.col("match.reference_value"), F.col("match.measured_value"))
    return joined.select("emission_id", "asset_id", "timestamp", column, F.col("match.calibration_id"),
                         factor.alias("factor"), (F.col(column) * factor).alias(f"adjusted_{column}"))


def calibration_adjusted_readings(spark: SparkSession, base: str) -> DataFrame:
    """Methane readings corrected by the drift of the asset's latest passed methane calibration."""
    return calibration_adjusted(_current(spark, base), _load(spark, base, "calibration_records"))


def flaring_share(production: DataFrame) -> DataFrame:
    """Per site and month: flared gas as a share of gas produced, from the latest
    production reports (NULL when no gas volume is reported)."""
    m = monthly_production(production)
    share = F.when(F.col("gas_volume_mcf") > 0, F.col("flared_volume_mcf") / F.col("gas_volume_mcf"))
    return m.select("site_id", "month", "gas_volume_mcf", "flared_volume_mcf", share.alias("flared_share"))


def site_flaring_share(spark: SparkSession, base: str) -> DataFrame:
    """Monthly share of produced gas that each site flared."""
    return flaring_share(_load(spark, base, "gas_production"))


def monthly_maintenance_cost(maintenance: DataFrame) -> DataFrame:
    """Per asset and month of job start: closed jobs, their cost and crew travel,
    the month's covered downtime and the cost per downtime hour."""
    jobs = valid_jobs(maintenance)
    per = jobs.groupBy("asset_id", month_first_day("start_ts").alias("month")).agg(
        F.count_distinct("maintenance_id").alias("jobs"), F.sum("cost_usd").alias("cost_usd"),
        F.sum(F.col("travel_distance_miles") * F.lit(MILES_TO_KM)).alias("travel_km"))
    down = monthly_downtime(maintenance).select("asset_id", "month", "downtime_hours")
    out = per.join(down, on=["asset_id", "month"], how="left")
    return out.withColumn("cost_per_downtime_hour", F.try_divide(F.col("cost_usd"), F.col("downtime_hours")))


def maintenance_cost_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Maintenance cost, crew travel and cost per downtime hour per asset and month."""
    return monthly_maintenance_cost(_load(spark, base, "maintenance_record"))


# ------------------------------------------------------------- certificates

def work_items(maintenance: DataFrame, calibrations: DataFrame, valves: DataFrame) -> DataFrame:
    """Maintenance jobs, calibrations and valve inspections, one row each:
    work_type, record_id, work_ts, asset_id, inspector_id."""
    # An open job is older than any report that it ended.
    jobs = latest_per_key(maintenance.withColumn("ended", F.coalesce(F.unix_micros("end_ts"), F.lit(-(2**63)))), ["maintenance_id"], ["ended"])
    item = lambda df, kind, record, ts: df.select(
        F.lit(kind).alias("work_type"), F.col(record).alias("record_id"), F.col(ts).alias("work_ts"), "asset_id", "inspector_id")
    return (
        item(jobs, "maintenance", "maintenance_id", "start_ts")
        .unionAll(item(latest_per_key(calibrations, ["calibration_id"], ["calibration_ts"]), "calibration", "calibration_id", "calibration_ts"))
        .unionAll(item(latest_per_key(valves, ["valve_id", "inspection_ts"], ["inspection_ts"]), "valve_inspection", "valve_id", "inspection_ts"))
    )


def without_certificate(items: DataFrame, inspectors: DataFrame) -> DataFrame:
    """Items whose inspector held no certificate on the day of the work.

    An inspector has a row for each certificate; all their periods count, so a
    renewal leaves the earlier one valid.  An open bound never ends a period.
    """
    periods = inspectors.where("inspector_id IS NOT NULL").groupBy("inspector_id").agg(
        F.collect_set(F.struct(
            F.coalesce("certified_from", F.to_date(F.lit("0001-01-01"))).alias("first"), F.coalesce("certified_to", F.to_date(F.lit("9999-12-31"))).alias("last")
        )).alias("periods"))
    joined = items.where("inspector_id IS NOT NULL").join(periods, "inspector_id", "left")
    valid = F.exists("periods", lambda p: F.to_date("work_ts").between(p["first"], p["last"]))
    reason = F.when(F.col("periods").isNull(), "unknown_inspector").otherwise("not_certified")
    return joined.where(~F.coalesce(valid, F.lit(False))).select(
        "work_type", "record_id", "work_ts", "asset_id", "inspector_id", reason.alias("reason"))


def uncertified_work(spark: SparkSession, base: str) -> DataFrame:
    """Maintenance, calibrations and valve inspections by inspectors without a valid certificate."""
    feeds = [_load(spark, base, name) for name in ("maintenance_record", "calibration_records", "valve_compliance_changes", "inspectors")]
    return without_certificate(work_items(*feeds[:3]), feeds[3])
