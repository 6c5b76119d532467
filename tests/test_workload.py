"""The full workload run reports what each dataset published."""

import datetime as dt

from plumewatch.plans import workload
from plumewatch.sources.feeds import FEED_SCHEMAS

D0 = dt.datetime(2025, 1, 1)


def test_quarantine_split_keeps_every_row(spark, sf_dirs):
    from plumewatch.plans import current
    from plumewatch.sources.feeds import load_table

    base = sf_dirs[-1]
    quarantined = current.quarantine_bad_readings(spark, base)
    accepted = spark.table("accepted_emission_readings")
    raw = load_table(spark, base, "emission_readings")
    assert accepted.count() + quarantined.count() == raw.count()
    assert accepted.columns == raw.columns and quarantined.columns == raw.columns + ["reasons"]
    assert quarantined.where("reasons = ''").count() == 0


def test_datasets_that_miss_no_table_are_published(spark, tmp_path):
    # made-up delivery without the site list
    row = (1, 1, 1, D0, 5.0, 400.0, 1.0, 20.0, 100.0, 5.0, "NORMAL", D0, "a.csv")
    spark.createDataFrame([row], FEED_SCHEMAS["emission_readings"]).write.parquet(f"{tmp_path}/emission_readings.parquet")
    run = {r.dataset: r.status for r in workload.run_emissions(spark, str(tmp_path), str(tmp_path / "tables"))}
    assert run["silver_emission_readings"] == "published"
    assert run["bronze_site_info"] == run["enriched_emission_readings"] == run["gold_daily_asset_emissions"] == "failed"


def test_a_wrong_header_fails_its_own_dataset_only(spark, tmp_path):
    # made-up delivery: one CSV file of the shift schedule names its columns differently
    row = (1, 1, 1, D0, 5.0, 400.0, 1.0, 20.0, 100.0, 5.0, "NORMAL", D0, "a.csv")
    spark.createDataFrame([row], FEED_SCHEMAS["emission_readings"]).write.parquet(f"{tmp_path}/emission_readings.parquet")
    (tmp_path / "shift_schedule").mkdir()
    (tmp_path / "shift_schedule" / "a.csv").write_text("shift,site,name,begin,end,crew,heads\n1,1,DAY,,,c,3\n")
    run = {r.dataset: r.status for r in workload.run_emissions(spark, str(tmp_path), str(tmp_path / "tables"))}
    assert run["bronze_shift_schedule"] == "failed" and run["silver_emission_readings"] == "published"
