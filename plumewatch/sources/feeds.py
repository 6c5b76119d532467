"""Raw feeds of the emissions system: their schemas, key rules and readers.

Each feed is a folder of files delivered by an upstream system.  A feed is read
with an explicit schema (never inferred: inference costs a pass over the data
and silently drifts), and a file whose header names or orders the columns
differently is rejected rather than read misaligned.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumewatch.session import path_exists

# Column layout of every feed, in file order.
FEED_SCHEMAS = {
    "emission_readings": (
        "emission_id bigint, asset_id bigint, site_id bigint, timestamp timestamp, "
        "methane_level double, co2_level double, nox_level double, temperature double, "
        "pressure double, flow_rate double, alert_status string, received_ts timestamp, "
        "source_file string"
    ),
    "asset": (
        "asset_id bigint, asset_name string, asset_type string, operational_status string, "
        "site_id bigint, manufacturer string, commissioned_date date, latitude double, "
        "longitude double, updated_ts timestamp"
    ),
    "site_info": (
        "site_id bigint, site_name string, site_type string, location string, basin string, "
        "operator_code string, latitude double, longitude double"
    ),
    "shift_schedule": (
        "shift_id bigint, site_id bigint, shift_name string, shift_start timestamp, "
        "shift_end timestamp, crew_code string, headcount int"
    ),
    "daily_weather": (
        "site_id bigint, weather_date date, temp_min_c double, temp_max_c double, "
        "wind_speed_ms double, wind_dir_deg int, precip_mm double, station_code string, "
        "reported_ts timestamp"
    ),
    "maintenance_record": (
        "maintenance_id bigint, asset_id bigint, inspector_id bigint, maintenance_type string, "
        "start_ts timestamp, end_ts timestamp, cost_usd double, travel_distance_miles double, "
        "notes string"
    ),
    "asset_config_changes": (
        "config_id bigint, asset_id bigint, parameter_name string, parameter_value string, "
        "change_type string, changed_ts timestamp, change_seq bigint, received_ts timestamp"
    ),
    "valve_compliance_changes": (
        "valve_id bigint, asset_id bigint, regulation_id bigint, inspection_ts timestamp, "
        "compliance_status string, leak_rate_scfh double, inspector_id bigint"
    ),
    "alert_history": (
        "alert_id bigint, asset_id bigint, alert_ts timestamp, severity string, alert_type string, "
        "message string, emission_id bigint, acknowledged_ts timestamp, cleared_ts timestamp"
    ),
    "gas_production": (
        "production_id bigint, site_id bigint, asset_id bigint, production_date date, "
        "gas_volume_mcf double, condensate_bbl double, flared_volume_mcf double, "
        "reported_ts timestamp"
    ),
    "inspectors": "inspector_id bigint, inspector_name string, employer_type string, certificate_no string, "
                  "certified_from date, certified_to date, updated_ts timestamp",
    "calibration_records": (
        "calibration_id bigint, asset_id bigint, calibration_ts timestamp, gas string, "
        "reference_value double, measured_value double, passed boolean, inspector_id bigint, "
        "next_due_date date"
    ),
    "compliance_regulations": (
        "regulation_id bigint, jurisdiction string, gas string, limit_value double, "
        "limit_unit string, averaging_period string, effective_from date, effective_to date, "
        "description string"
    ),
}


@dataclass(frozen=True)
class KeyRule:
    """A required-key rule: the load fails when any listed column is NULL."""

    name: str
    columns: tuple[str, ...]

    @property
    def predicate(self) -> str:
        return " AND ".join(f"{c} IS NOT NULL" for c in self.columns)


@dataclass(frozen=True)
class BronzeDataset:
    """How one feed lands in its bronze table."""

    name: str
    feed: str
    comment: str
    rule: KeyRule | None = None
    reset_allowed: bool = False
    change_tracking: bool = False
    properties: dict = field(default_factory=dict)


def _gated(name, feed, comment, rule, cols, change_tracking=False):
    return BronzeDataset(name, feed, comment, KeyRule(rule, tuple(cols)), change_tracking=change_tracking)


# The bronze layer: eleven gated feeds, then three ungated loads read by silver.
BRONZE_DATASETS = [
    _gated("bronze_asset", "asset", "Raw asset exports", "valid_asset_ids", ["asset_id"]),
    _gated("bronze_shift_schedule", "shift_schedule", "Raw shift schedule", "valid_shift_ids",
           ["shift_id", "site_id"]),
    _gated("bronze_daily_weather", "daily_weather", "Raw daily weather reports", "valid_weather_site_id",
           ["site_id"]),
    _gated("bronze_maintenance_record", "maintenance_record", "Raw maintenance job reports",
           "valid_maintenance_ids", ["maintenance_id", "asset_id"]),
    _gated("bronze_asset_config_changes", "asset_config_changes", "Raw asset configuration change feed",
           "valid_config_ids", ["config_id", "asset_id"], change_tracking=True),
    _gated("bronze_valve_compliance_changes", "valve_compliance_changes", "Raw valve inspection change feed",
           "valid_valve_ids", ["valve_id", "asset_id"], change_tracking=True),
    _gated("bronze_alert_history", "alert_history", "Raw alert history", "valid_alert_ids",
           ["alert_id", "asset_id"]),
    _gated("bronze_gas_production", "gas_production", "Raw gas production reports", "valid_production_ids",
           ["production_id", "site_id"]),
    _gated("bronze_inspectors", "inspectors", "Raw inspector list", "valid_inspector_ids", ["inspector_id"]),
    _gated("bronze_calibration_records", "calibration_records", "Raw gas calibration records",
           "valid_calibration_ids", ["calibration_id", "asset_id"]),
    _gated("bronze_compliance_regulations", "compliance_regulations", "Raw emission limits",
           "valid_regulation_ids", ["regulation_id"]),
    BronzeDataset("bronze_emission_readings", "emission_readings", "Raw sensor readings"),
    BronzeDataset("bronze_asset_info", "asset", "Raw asset exports, ungated, for enrichment"),
    BronzeDataset("bronze_site_info", "site_info", "Raw site list"),
]
BRONZE = {d.name: d for d in BRONZE_DATASETS}


def feed_schema(feed: str) -> StructType:
    return StructType.fromDDL(FEED_SCHEMAS[feed])


def feed_path(base: str, feed: str) -> str:
    """Location of a feed delivered as Parquet, one file or a folder of files."""
    return f"{base.rstrip('/')}/{feed}.parquet"


def csv_folder(spark: SparkSession, base: str, feed: str) -> str | None:
    """Folder of a feed delivered as CSV files, ``<base>/<feed>/``, if there is one."""
    path = f"{base.rstrip('/')}/{feed}"
    return path if path_exists(spark, path) else None


class FeedLayoutError(ValueError):
    """The delivered files do not have the feed's columns."""


#: Feeds with text typed by people, which can hold line breaks.  A CSV file of
#: theirs is read by one task; files of other feeds are split.
FREE_TEXT_FEEDS = {"maintenance_record", "alert_history", "compliance_regulations"}

#: CSV as exported: quotes inside quoted text are doubled, nothing between two
#: separators is NULL, and an empty pair of quotes is empty text.
CSV_OPTIONS = {"header": "true", "escape": '"', "nullValue": "\x00NULL\x00", "emptyValue": ""}


def csv_options(feed: str) -> dict[str, str]:
    """How to read the feed's CSV files so that every text arrives as it was sent."""
    return {**CSV_OPTIONS, "multiLine": str(feed in FREE_TEXT_FEEDS).lower()}


def check_layout(spark: SparkSession, path: str, feed: str) -> None:
    """Raise ``FeedLayoutError`` unless all Parquet files below ``path`` agree with the feed's columns.

    Spark reads the files' footers in parallel and merges their schemas, so a
    renamed, additional or differently typed column in any file shows.
    """
    expected = feed_schema(feed)
    try:
        found = spark.read.option("mergeSchema", "true").parquet(path).schema
    except PySparkException as error:
        if "MERGE" not in (error.getCondition() or "") and "merge" not in str(error):
            raise
        raise FeedLayoutError(f"feed {feed!r} at {path}: files disagree in a column's type") from error
    if [(f.name, f.dataType) for f in found.fields] != [(f.name, f.dataType) for f in expected.fields]:
        raise FeedLayoutError(f"feed {feed!r} at {path}: expected columns {expected.simpleString()}, found {found.simpleString()}")


def read_feed(spark: SparkSession, path: str, feed: str, fmt: str | None = None, check: bool = True) -> DataFrame:
    """Read every file of a feed with its explicit schema.

    CSV files are read with a header; ``enforceSchema=false`` makes Spark check
    each file's header against the schema and fail on a renamed or reordered
    column.  Parquet files carry their own schemas, which ``check`` compares
    with the feed's first; loads check, queries on what was loaded don't.  A
    feed without a registered schema is read with the types inferred from its
    files, every column passed through.
    """
    fmt = fmt or ("csv" if path.rstrip("/").endswith((".csv", "/csv")) else "parquet")
    if feed not in FEED_SCHEMAS:
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", "true").option("inferSchema", "true")
        return reader.load(path)
    schema = feed_schema(feed)
    if fmt == "csv":
        return (spark.read.format("csv").options(**csv_options(feed)).option("enforceSchema", "false")
                .option("mode", "FAILFAST").schema(schema).load(path))
    if check:
        check_layout(spark, path, feed)
    return spark.read.format(fmt).schema(schema).load(path)


def load_table(spark: SparkSession, base: str, name: str, check: bool = False) -> DataFrame:
    """Read one feed table below ``base`` with its explicit schema, from a folder
    of CSV files where there is one and from Parquet otherwise."""
    folder = csv_folder(spark, base, name)
    if folder:
        return read_feed(spark, folder, name, fmt="csv")
    return read_feed(spark, feed_path(base, name), name, check=check)
