"""Hand-worked edge cases for the cleaning, trend and publishing operators.

All rows below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plumewatch.functions.scalar import percent_change, trend_label
from plumewatch.operators.clean import clean_readings, conform, fill_trailing_mean
from plumewatch.operators.quality import SILVER_RULES, rule_report
from plumewatch.operators.versions import latest_per_key, snapshot_diff
from plumewatch.plans import bronze
from plumewatch.sources.feeds import FEED_SCHEMAS, FeedLayoutError, KeyRule, read_feed, feed_schema
from plumewatch.sources.publish import KeyGateError, ResetRefusedError, publish, read_published, reset

T0 = dt.datetime(2025, 1, 6, 0, 0, 0)
READING_COLS = FEED_SCHEMAS["emission_readings"]


def _no_sites(spark):
    return spark.createDataFrame([], "site_id bigint, site_name string, site_type string, location string")


def readings(spark, rows):
    """rows: (emission_id, asset_id, minutes after T0 or None, methane, status)."""
    data = []
    for eid, asset, minutes, methane, status in rows:
        ts = None if minutes is None else T0 + dt.timedelta(minutes=minutes)
        data.append((eid, asset, 1, ts, methane, 400.0, 1.0, 20.0, 100.0, 5.0, status, T0 + dt.timedelta(days=9),
                     "f1.csv"))
    return spark.createDataFrame(data, READING_COLS)


@pytest.mark.parametrize("split,hot", [(None, None), ("hour", None), ("day", None), ("hour", 2)])
def test_gap_fill_uses_previous_three_raw_rows(spark, split, hot):
    values = [None, 10.0, 20.0, None, None, None, None, 40.0]
    df = readings(spark, [(i, 7, i * 25, v, "NORMAL") for i, v in enumerate(values)])
    out = fill_trailing_mean(df, split=split, hot_rows=hot).orderBy("emission_id")
    got = [r["methane_level"] for r in out.collect()]
    assert got == [None, 10.0, 20.0, 15.0, 15.0, 20.0, None, 40.0]


@pytest.mark.parametrize("split,hot", [(None, None), ("hour", None)])
def test_time_ties_break_on_emission_id(spark, split, hot):
    df = readings(spark, [(1, 7, 0, 10.0, "NORMAL"), (2, 7, 0, None, "NORMAL"), (3, 7, 0, 30.0, "NORMAL")])
    out = {r["emission_id"]: r["methane_level"] for r in fill_trailing_mean(df, split=split, hot_rows=hot).collect()}
    assert out[2] == 10.0


def test_split_fill_matches_single_window_on_random_series(spark):
    import random
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        asset = rnd.choice([1, 2, None])
        minutes = None if rnd.random() < 0.03 else rnd.randint(0, 60 * 24 * 4)
        v = None if rnd.random() < 0.4 else rnd.choice([rnd.uniform(0, 50), float("nan")])
        rows.append((rnd.randint(1, 300), asset, minutes, v, "NORMAL"))
    df = readings(spark, rows)
    ref = fill_trailing_mean(df, split=None)
    for split in ("hour", "day"):
        got = fill_trailing_mean(df, split=split, hot_rows=None)
        assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0


def test_rule_bounds_count_after_fill(spark):
    df = readings(spark, [(i, i, 0, v, "NORMAL") for i, v in enumerate([-0.1, 0.0, 100.0, 100.1, None])])
    report = {r["rule"]: (r["passed"], r["failed"]) for r in rule_report(clean_readings(df), SILVER_RULES).collect()}
    assert report["valid_methane_level"] == (2, 3)


def test_flat_series_is_stable_at_six_decimals(spark):
    df = spark.createDataFrame([(0.1, 0.30000000000000004 / 3)], "v double, b double")
    row = df.select(trend_label("v", "b").alias("t"), trend_label("v", "b", scale=None).alias("exact")).collect()[0]
    assert row["t"] == "STABLE" and row["exact"] == "DECREASING"


def test_percent_change_guards(spark):
    df = spark.createDataFrame([(0.0, 0.0), (10.0, 0.5), (1.0, None)], "v double, b double")
    got = [r[0] for r in df.select(percent_change("v", "b")).collect()]
    assert got == [None, None, None]


def test_bad_casts_become_null_or_raise(spark):
    df = spark.createDataFrame([("7",), ("A1",), ("1.5",)], "emission_id string")
    for c in READING_COLS.split(", ")[1:]:
        name, typ = c.split(" ")
        df = df.withColumn(name, F.lit(None).cast(typ))
    got = [r["emission_id"] for r in conform(df).collect()]
    assert got == [7, None, None]
    with pytest.raises(Exception):
        conform(df, strict=True).collect()


def test_snapshot_diff(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k bigint, v string")
    new = spark.createDataFrame([(2, "c"), (3, None), (4, "d")], "k bigint, v string")
    got = {r["k"]: r["change_type"] for r in snapshot_diff(old, new, "k", ["v"], "v").collect()}
    assert got == {1: "delete", 2: "update", 4: "insert"}


def test_key_gate_keeps_previous_table_and_reset_is_guarded(spark, tmp_path):
    root = str(tmp_path / "tables")
    rule = KeyRule("valid_shift_ids", ("shift_id", "site_id"))
    good = spark.createDataFrame([(1, 1)], "shift_id bigint, site_id bigint")
    bad = spark.createDataFrame([(1, 1), (2, None)], "shift_id bigint, site_id bigint")
    publish(good, "t_shifts", root, layer="bronze", rule=rule)
    with pytest.raises(KeyGateError, match="valid_shift_ids"):
        publish(bad, "t_shifts", root, layer="bronze", rule=rule)
    assert read_published(spark, root, "t_shifts").count() == 1
    assert spark.table("t_shifts").count() == 1
    publish(good, "t_daily", root, layer="gold")
    publish(good, "t_trends", root, layer="gold", reset_allowed=True)
    with pytest.raises(ResetRefusedError):
        reset(spark, "t_daily")
    reset(spark, "t_trends")


def test_csv_header_order_is_checked(spark, tmp_path):
    # made-up inspector exports
    folder = tmp_path / "inspectors"
    folder.mkdir()
    rest = "employer_type,certificate_no,certified_from,certified_to,updated_ts\n"
    (folder / "a.csv").write_text("inspector_id,inspector_name," + rest + "1,x,REGULATOR,c1,2025-01-01,,2025-01-01T00:00:00Z\n")
    assert read_feed(spark, str(folder) + "/*.csv", "inspectors", fmt="csv").count() == 1
    assert bronze.ingest_inspectors(spark, str(tmp_path)).count() == 1
    (folder / "c.csv").write_text("inspector_id,inspector_name," + rest + ",y,REGULATOR,c2,2025-01-01,,2025-01-01T00:00:00Z\n")
    with pytest.raises(KeyGateError, match="valid_inspector_ids"):
        bronze.ingest_inspectors(spark, str(tmp_path))
    (folder / "b.csv").write_text("inspector_name,inspector_id," + rest + "y,2,REGULATOR,c2,2025-01-01,,2025-01-01T00:00:00Z\n")
    with pytest.raises(Exception):
        read_feed(spark, str(folder) + "/*.csv", "inspectors", fmt="csv").collect()


def test_csv_text_arrives_as_it_was_sent(spark, tmp_path):
    # made-up notes of maintenance jobs
    notes = ["two\nlines", 'say "hi", ok', "back\\slash\\", "", None, " padded ", "cr\r\nlf", '"', "é漢", "NULL", "a,b"]
    quote = lambda n: "" if n is None else '"' + n.replace('"', '""') + '"'
    folder = tmp_path / "maintenance_record"
    folder.mkdir()
    header = ",".join(f.name for f in feed_schema("maintenance_record")) + "\n"
    for name, part in (("a", range(0, 6)), ("b", range(6, len(notes)))):
        lines = [f"{k},7,,REPAIR,2025-01-01T00:00:00.123456Z,,0.1,,{quote(notes[k])}\n" for k in part]
        (folder / f"{name}.csv").write_bytes((header + "".join(lines)).encode())
    got = {r.maintenance_id: r for r in bronze.ingest_maintenance_record(spark, str(tmp_path)).collect()}
    assert [got[k].notes for k in range(len(notes))] == notes
    assert got[0].start_ts.microsecond == 123456 and got[0].end_ts is None and got[0].cost_usd == 0.1


def test_parquet_layout_is_checked(spark, tmp_path):
    path = str(tmp_path / "weird.parquet")
    spark.createDataFrame([(1, "x")], "inspector_name bigint, inspector_id string").write.parquet(path)
    with pytest.raises(FeedLayoutError):
        read_feed(spark, path, "inspectors")


def test_every_parquet_file_of_a_feed_is_checked(spark, tmp_path):
    # made-up sites: the second file has a renamed column
    path = str(tmp_path / "site_info.parquet")
    row = [(1, "s", "ONSHORE", "L", "B", "op", 0.0, 0.0)]
    spark.createDataFrame(row, FEED_SCHEMAS["site_info"]).write.parquet(path)
    assert read_feed(spark, path, "site_info").count() == 1
    spark.createDataFrame(row, FEED_SCHEMAS["site_info"]).withColumnRenamed("site_name", "name").write.mode("append").parquet(path)
    with pytest.raises(FeedLayoutError):
        read_feed(spark, path, "site_info")


def test_unused_columns_of_current_rows_are_not_read(spark, tmp_path):
    path = str(tmp_path / "rows.parquet")
    spark.createDataFrame([(1, 2, "a", 3.0)], "id long, seq long, text string, value double").write.parquet(path)
    plan = latest_per_key(spark.read.parquet(path), ["id"], ["seq"]).select("id", "value")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,seq:bigint,value:double>" in plan


def test_trend_of_a_missing_number_is_stable(spark):
    df = spark.sql("SELECT double('NaN') AS nan, 5.0D AS five")
    assert df.select(trend_label("five", "nan"), trend_label("nan", "five")).first()[:] == ("STABLE", "STABLE")


def test_unregistered_csv_feed_is_inferred_and_passed_through(spark, tmp_path):
    folder = tmp_path / "permits"
    folder.mkdir()
    (folder / "a.csv").write_text("permit_id,site_id,issued\n7,3,2025-01-02\n")
    df = read_feed(spark, str(folder) + "/*.csv", "permits", fmt="csv")
    assert df.columns == ["permit_id", "site_id", "issued"] and df.collect()[0]["permit_id"] == 7
