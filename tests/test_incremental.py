"""Batch-by-batch jobs equal their one-pass results, late rows included."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from plumewatch.sources.feeds import FEED_SCHEMAS
from plumewatch.sources.publish import publish, read_published

D0 = dt.datetime(2025, 1, 1)


def _write_base(spark, folder):
    # made-up feed: two assets, readings over four days, some arriving days late
    rows = []
    eid = 0
    for asset in (1, 2):
        for hour in range(0, 96, 3):
            eid += 1
            ts = D0 + dt.timedelta(hours=hour)
            late = dt.timedelta(days=2) if eid % 7 == 0 else dt.timedelta(minutes=5)
            methane = None if eid % 4 == 0 else float(eid % 13)
            rows.append((eid, asset, 1, ts, methane, 400.0, 1.0, 20.0, 100.0, 5.0,
                         "CRITICAL" if eid % 5 == 0 else "NORMAL", ts + late, f"f{eid % 3}.csv"))
    spark.createDataFrame(rows, FEED_SCHEMAS["emission_readings"]).write.parquet(f"{folder}/emission_readings.parquet")
    spark.createDataFrame([(1, "a", "t", "ACTIVE", 1, "m", D0.date(), 0.0, 0.0, D0)],
                          FEED_SCHEMAS["asset"]).write.parquet(f"{folder}/asset.parquet")
    spark.createDataFrame([(1, "s", "ONSHORE", "L", "B", "op", 0.0, 0.0)],
                          FEED_SCHEMAS["site_info"]).write.parquet(f"{folder}/site_info.parquet")


def _reading(eid, asset, ts, methane, received):
    return (eid, asset, 1, ts, methane, 400.0, 1.0, 20.0, 100.0, 5.0, "NORMAL", received, "made_up.csv")


def test_a_stop_leaves_the_published_parts(spark, tmp_path):
    root = str(tmp_path)
    rows = spark.range(6).withColumn("half", F.expr("string(id div 3)"))
    publish(rows, "halves", root, "gold", part=F.col("half"))
    with pytest.raises(Exception):
        publish(rows.withColumn("id", F.expr("IF(id = 5, raise_error('stopped'), -id)")).where("half = '1'"), "halves", root, "gold", part=F.col("half"))
    assert read_published(spark, root, "halves").agg(F.sum("id")).first()[0] == 15
    publish(rows.where("id = 4"), "halves", root, "gold", part=F.col("half"))
    assert {r.id for r in read_published(spark, root, "halves").collect()} == {0, 1, 2, 4}
    assert [r.id for r in read_published(spark, root, "halves", parts=["1"]).collect()] == [4]
    assert read_published(spark, root, "halves", parts=[]).count() == 0
