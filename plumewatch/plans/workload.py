"""One run of the whole emissions workload, in dependency order.

Bronze feeds are published first, each on its own: a missing feed folder or a
failed key rule marks that dataset failed, keeps its previous table and does
not stop the others.  Silver is built from the published bronze readings, the
enriched view from silver and the published dimensions, and the gold reports
from silver.  Each table is switched only once it is complete, so a run that
stops midway and is started again ends with the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from plumewatch.operators.clean import clean_readings
from plumewatch.plans.bronze import publish_bronze, tables_root
from plumewatch.plans.emissions import (
    DAILY_TABLE,
    ENRICHED_VIEW,
    MONTHLY_TABLE,
    SILVER_TABLE,
    TRENDS_TABLE,
    asset_trend_report,
    daily_asset_report,
    monthly_site_report,
    register_enriched_view,
    silver_rule_metrics,
)
from plumewatch.session import use_utc
from plumewatch.sources.feeds import BRONZE_DATASETS, FeedLayoutError, load_table
from plumewatch.sources.publish import KeyGateError, publish

GOLD_TABLES = {
    DAILY_TABLE: ("Daily emission means, peaks and alert counts per asset", False),
    MONTHLY_TABLE: ("Monthly emission means, alerts and quality share per site", False),
    TRENDS_TABLE: ("Hourly and daily methane trends against rolling baselines", True),
}


@dataclass
class RunResult:
    dataset: str
    layer: str
    status: str
    row_count: int | None
    error: str | None = None


def run_emissions(spark: SparkSession, base: str, root: str | None = None) -> list[RunResult]:
    """Publish every dataset of the workload; returns one result per dataset."""
    use_utc(spark)
    root = root or tables_root(spark)
    results: list[RunResult] = []
    bronze: dict[str, DataFrame] = {}
    for spec in BRONZE_DATASETS:
        try:
            pub = publish_bronze(load_table(spark, base, spec.feed, check=True), spec.name, root)
            bronze[spec.name] = spark.read.parquet(pub.path)
            results.append(RunResult(spec.name, "bronze", "published", pub.rows))
        except (KeyGateError, FeedLayoutError, PySparkException, Py4JJavaError) as exc:
            results.append(RunResult(spec.name, "bronze", "failed", None, str(exc).splitlines()[0]))

    def blocked(names: list[str], *needed: str) -> bool:
        """Report datasets as failed when a table they read is missing."""
        missing = [n for n in needed if n not in bronze]
        for name in names if missing else []:
            layer = "gold" if name in GOLD_TABLES else "silver"
            results.append(RunResult(name, layer, "failed", None, f"{', '.join(missing)} missing"))
        return bool(missing)

    if blocked([SILVER_TABLE, ENRICHED_VIEW, *GOLD_TABLES], "bronze_emission_readings"):
        return results

    silver_pub = publish(clean_readings(bronze["bronze_emission_readings"]), SILVER_TABLE, root, layer="silver",
                         comment="Typed, gap-filled and scored sensor readings", observe=silver_rule_metrics())
    silver = spark.read.parquet(silver_pub.path)
    results.append(RunResult(SILVER_TABLE, "silver", "published", silver_pub.rows))

    if blocked([ENRICHED_VIEW, *GOLD_TABLES], "bronze_asset_info", "bronze_site_info"):
        return results
    view = register_enriched_view(silver, bronze["bronze_asset_info"], bronze["bronze_site_info"])
    results.append(RunResult(ENRICHED_VIEW, "silver", "published", view.count()))

    builders = {
        DAILY_TABLE: lambda: daily_asset_report(view),
        MONTHLY_TABLE: lambda: monthly_site_report(view),
        TRENDS_TABLE: lambda: asset_trend_report(view),
    }
    for name, (comment, reset_allowed) in GOLD_TABLES.items():
        pub = publish(builders[name](), name, root, layer="gold", comment=comment, reset_allowed=reset_allowed)
        results.append(RunResult(name, "gold", "published", pub.rows))
    return results


def emissions_full_run(spark: SparkSession, base: str) -> DataFrame:
    """Run the workload and report each dataset: dataset, layer, status, row_count."""
    results = run_emissions(spark, base)
    rows = [(r.dataset, r.layer, r.status, r.row_count) for r in results]
    return spark.createDataFrame(rows, "dataset string, layer string, status string, row_count bigint")
