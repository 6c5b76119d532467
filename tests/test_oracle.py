"""Each query against its DuckDB statement, on the small tables and the odd rows."""

from pathlib import Path

import pytest

from plumewatch.plans import bronze, checks, current, filing, fills, leaks, operations, readings, restatements

SQL_DIR = Path(__file__).resolve().parent.parent / "plumewatch" / "plans"

CASES = {
    "trailing_mean_fill": (checks.trailing_mean_fill, ()),
    "silver_rule_report": (checks.silver_rule_report, ()),
    "typed_conform": (checks.typed_conform, ()),
    "status_score": (checks.status_score, ()),
    "maintenance_distance_km": (operations.maintenance_distance_km, ()),
    "bronze_key_gate_report": (bronze.bronze_key_gate_report, ()),
    "dimension_key_check": (checks.dimension_key_check, ()),
    "orphan_key_report": (checks.orphan_key_report, ()),
    "readings_dedup": (current.readings_dedup, ()),
    "asset_current": (current.asset_current, ()),
    "production_dedup": (current.production_dedup, ()),
    "weather_latest": (current.weather_latest, ()),
    "valve_compliance_current": (current.valve_compliance_current, ()),
    "asset_config_history": (current.asset_config_history, ()),
    "asset_status_history": (current.asset_status_history, ()),
    "config_snapshot_changes": (current.config_snapshot_changes, ()),
    "valve_snapshot_changes": (current.valve_snapshot_changes, ()),
    "noncompliant_valves_asof": (current.noncompliant_valves_asof, ()),
    "reading_version_conflicts": (current.reading_version_conflicts, ()),
    "quarantine_bad_readings": (current.quarantine_bad_readings, ()),
    "late_arrival_profile": (readings.late_arrival_profile, ()),
    "data_quality_profile": (readings.data_quality_profile, ()),
    "sensor_outage_gaps": (readings.sensor_outage_gaps, ()),
    "stuck_sensor_runs": (readings.stuck_sensor_runs, ()),
    "leak_episodes": (readings.leak_episodes, ()),
    "methane_spike_zscore": (readings.methane_spike_zscore, ()),
    "asset_availability_daily": (readings.asset_availability_daily, ()),
    "hourly_grid_fill": (readings.hourly_grid_fill, ()),
    "top_emitting_assets": (readings.top_emitting_assets, ()),
    "methane_percentiles_by_type": (readings.methane_percentiles_by_type, ()),
    "status_pivot_daily": (readings.status_pivot_daily, ()),
    "location_rollup_monthly": (readings.location_rollup_monthly, ()),
    "measure_correlation_by_asset": (readings.measure_correlation_by_asset, ()),
    "readings_config_asof": (operations.readings_config_asof, ()),
    "readings_calibration_asof": (operations.readings_calibration_asof, ()),
    "readings_shift_attribution": (operations.readings_shift_attribution, ()),
    "shift_emissions_summary": (operations.shift_emissions_summary, ()),
    "site_daily_weather_emissions": (operations.site_daily_weather_emissions, ()),
    "emissions_weather_correlation": (operations.emissions_weather_correlation, ()),
    "alert_reading_reconciliation": (operations.alert_reading_reconciliation, ()),
    "alert_response_times": (operations.alert_response_times, ()),
    "alert_daily_counts": (operations.alert_daily_counts, ()),
    "maintenance_downtime": (operations.maintenance_downtime, ()),
    "emissions_during_maintenance": (operations.emissions_during_maintenance, ()),
    "calibration_drift_summary": (operations.calibration_drift_summary, ()),
    "regulatory_exceedances": (operations.regulatory_exceedances, ()),
    "monthly_regulatory_compliance": (operations.monthly_regulatory_compliance, ()),
    "asset_health_scorecard": (operations.asset_health_scorecard, ()),
    "enriched_readings_current": (checks.enriched_readings_current, ()),
    "site_monthly_production": (operations.site_monthly_production, ()),
    "site_month_emissions_production": (operations.site_month_emissions_production, ()),
    "calibration_adjusted_readings": (operations.calibration_adjusted_readings, ()),
    "site_flaring_share": (operations.site_flaring_share, ()),
    "valve_leak_trend": (current.valve_leak_trend, ()),
    "maintenance_cost_monthly": (operations.maintenance_cost_monthly, ()),
    "methane_release_monthly": (leaks.methane_release_monthly, ()),
    "leak_response_trace": (leaks.leak_response_trace, ()),
    "uncertified_work": (operations.uncertified_work, ()),
    "site_emission_intensity": (operations.site_emission_intensity, ()),
    "repair_durability": (leaks.repair_durability, ()),
    "validated_hourly_methane": (filing.validated_hourly_methane, ()),
    "gas_allocation_daily": (filing.gas_allocation_daily, ()),
    "gap_fill_accuracy": (fills.gap_fill_accuracy, ()),
    "report_restatements": (restatements.report_restatements, ()),
}


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


INGESTS = {
    "ingest_emission_readings": bronze.ingest_emission_readings,
    "ingest_asset_info": bronze.ingest_asset_info,
    "ingest_site_info": bronze.ingest_site_info,
    "ingest_inspectors": bronze.ingest_inspectors,
    "ingest_shift_schedule": bronze.ingest_shift_schedule,
    "ingest_daily_weather": bronze.ingest_daily_weather,
    "ingest_maintenance_record": bronze.ingest_maintenance_record,
    "ingest_valve_compliance_changes": bronze.ingest_valve_compliance_changes,
    "ingest_calibration_records": bronze.ingest_calibration_records,
    "ingest_compliance_regulations": bronze.ingest_compliance_regulations,
}


@pytest.mark.parametrize("fn,rule", [(bronze.ingest_asset_gated, "valid_asset_ids"),
                                     (bronze.ingest_alert_history, "valid_alert_ids")])
def test_gated_ingest_fails_on_null_keys(spark, sf_dirs, fn, rule):
    from plumewatch.sources.publish import KeyGateError
    with pytest.raises(KeyGateError, match=rule):
        fn(spark, sf_dirs[0])
