"""Streaming jobs run to completion over the feed and compared with DuckDB."""

from pathlib import Path

import pytest

from plumewatch.streaming import readings as streams
from tests.oracle import assert_same, duck

SQL_DIR = Path(__file__).resolve().parent.parent / "plumewatch" / "streaming"

CASES = {
    "stream_ingest_readings": streams.stream_ingest_readings,
    "stream_threshold_alerts": streams.stream_threshold_alerts,
    "stream_dedup_readings": streams.stream_dedup_readings,
    "stream_latest_asset_status": streams.stream_latest_asset_status,
    "stream_hourly_asset_window": streams.stream_hourly_asset_window,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql(spark, sf_dirs, name):
    base = sf_dirs[0]
    sql = (SQL_DIR / f"{name}.sql").read_text()
    assert_same(CASES[name](spark, base), duck(base), sql)
    # A second run finds every file processed and neither loses nor repeats rows.
    assert_same(CASES[name](spark, base), duck(base), sql)


def test_csv_feed_stream_appends_each_file_once(spark, tmp_path):
    from pyspark.sql import functions as F

    # made-up feed files: two CSV deliveries of readings
    folder = tmp_path / "feed"
    folder.mkdir()
    header = ("emission_id,asset_id,site_id,timestamp,methane_level,co2_level,nox_level,temperature,pressure,"
              "flow_rate,alert_status,received_ts,source_file\n")
    (folder / "a.csv").write_text(header + "1,7,1,2025-01-01T00:00:00Z,3.5,400,1,20,100,5,NORMAL,"
                                  "2025-01-01T00:05:00Z,a.csv\n")
    (folder / "b.csv").write_text(header + "2,7,1,2025-01-01T01:00:00Z,,400,1,20,100,5,,2025-01-01T01:05:00Z,b.csv\n")
    work = str(tmp_path / "work")
    q = (streams.feed_stream(spark, str(folder), fmt="csv").writeStream.format("parquet")
         .option("checkpointLocation", work + "/ck").option("path", work + "/out").trigger(availableNow=True).start())
    q.awaitTermination()
    out = spark.read.parquet(work + "/out")
    assert out.count() == 2 and out.where(F.col("methane_level").isNull()).count() == 1


def test_file_order_and_replays_change_no_result(spark, sf_dirs, tmp_path):
    from pyspark.sql import functions as F

    rows = spark.read.parquet(f"{sf_dirs[0]}/emission_readings.parquet")
    for name, df in {"one": rows.coalesce(1), "mixed": rows.repartition(3, F.xxhash64("source_file"))}.items():
        df.write.parquet(str(tmp_path / name))
    result = lambda job, name: job(spark, str(tmp_path / name), str(tmp_path / f"{job.__name__}-{name}"))
    one, mixed = (result(streams.hourly_window_stream, name).drop("avg_methane_level") for name in ("one", "mixed"))
    assert one.exceptAll(mixed).count() == 0 and mixed.exceptAll(one).count() == 0
    ids = result(streams.dedup_stream, "mixed").count()
    # All files that are present make one batch, so what was kept before is read once.
    assert len(streams._completed_batches(spark, str(tmp_path / "dedup_stream-mixed"))) == 1
    # A stop after the last batch landed and before it was committed makes Spark repeat it.
    commits = sorted((tmp_path / "dedup_stream-mixed" / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    commits[-1].unlink()
    commits[-1].with_name(f".{commits[-1].name}.crc").unlink()
    assert result(streams.dedup_stream, "mixed").count() == ids


def test_hourly_windows_are_final_once_and_then_forgotten(spark, sf_dirs, tmp_path):
    from pyspark.sql import functions as F

    rows = spark.read.parquet(f"{sf_dirs[0]}/emission_readings.parquet")
    source, work = str(tmp_path / "feed"), str(tmp_path / "work")
    cuts = ["2024-01-01", "2025-01-20", "2025-01-21", "2025-02-25", "2026-01-01"]
    for start, end in zip(cuts, cuts[1:]):
        rows.where(f"received_ts >= '{start}' AND received_ts < '{end}'").write.mode("append").parquet(source)
        got = streams.hourly_window_stream(spark, source, work)
        batches = streams._completed_batches(spark, work)
        # What is open after a delivery lies within the last hours before its end.
        left = spark.read.schema(streams.SUMS_DDL).parquet(batches[-1]).where("state = 'open'")
        assert left.where(F.col("window_end") < F.lit(end).cast("timestamp") - F.expr("INTERVAL 3 HOURS")).count() == 0 or end == cuts[-1]
    every = spark.read.schema(streams.SUMS_DDL).parquet(*batches)
    final = every.where("state = 'final'")
    assert len(batches) == 4 and final.count() == final.select("asset_id", "window_start").distinct().count() > 0
    assert every.where("state = 'missed'").count() == 0
    sql = (SQL_DIR / "stream_hourly_asset_window.sql").read_text()
    assert_same(got, duck(sf_dirs[0]), sql)
    # made-up delivery of one reading whose window was final long ago
    rows.where("received_ts < '2025-01-05' AND asset_id IS NOT NULL AND timestamp IS NOT NULL").limit(1).write.mode("append").parquet(source)
    assert_same(streams.hourly_window_stream(spark, source, work), duck(sf_dirs[0]), sql)
    assert spark.read.schema(streams.SUMS_DDL).parquet(*streams._completed_batches(spark, work)).where("state = 'missed'").count() == 1
