"""Structured Streaming jobs over the readings feed.

Every job reads the feed folder as a stream of files with the feed's fixed
schema, keeps its progress in a checkpoint below the shared folder, and writes
to a sink that makes each micro-batch land exactly once: the file sink for
appends, and ``foreachBatch`` with batch-numbered, published outputs where a
batch must be merged with what came before.  Jobs run with an
``availableNow`` trigger, i.e. they process all files present and stop; run
them again (or with a processing-time trigger) to pick up new files.
"""

from __future__ import annotations

import time
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.operators.versions import latest_per_key
from plumewatch.session import shared_dir, use_utc
from plumewatch.sources.feeds import csv_options, feed_schema

FEED = "emission_readings"


def feed_stream(spark: SparkSession, source: str, max_files: int | None = 1, fmt: str = "parquet") -> DataFrame:
    """The readings feed as a stream; ``source`` is a folder or a file glob.

    A micro-batch takes ``max_files`` files, or all that are present with None.
    CSV files are read with a header against the fixed schema."""
    reader = spark.readStream.schema(feed_schema(FEED))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fmt == "csv":
        return reader.options(**csv_options(FEED)).option("enforceSchema", "false").csv(source)
    return reader.format(fmt).load(source)


def stream_source(base: str) -> str:
    """Glob matching the readings feed below ``base`` (a file or a folder of files)."""
    return f"{base.rstrip('/')}/{FEED}.parquet*"


def _work(spark: SparkSession, job: str, base: str) -> str:
    # One checkpoint and sink per job and source, so reruns resume.
    tag = zlib.crc32(base.rstrip("/").encode())
    return f"{shared_dir(spark)}/streams/{job}-{tag:010d}"


def _run(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def ingest_stream(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Append every arriving file's rows once to a Parquet table at ``work``/table."""
    q = (feed_stream(spark, source).writeStream.format("parquet")
         .option("checkpointLocation", f"{work}/checkpoint").option("path", f"{work}/table"))
    _run(q)
    return spark.read.schema(feed_schema(FEED)).parquet(f"{work}/table")


def stream_ingest_readings(spark: SparkSession, base: str) -> DataFrame:
    """Bronze readings fed continuously from arriving files, each row once."""
    use_utc(spark)
    return ingest_stream(spark, stream_source(base), _work(spark, "ingest", base))


def hourly_sums(rows: DataFrame, lateness_hours: int = 2) -> DataFrame:
    """Sums of each asset's UTC-hour windows over the rows that arrived in time,
    at most ``lateness_hours`` after the window closed."""
    return (
        rows.where(F.col("asset_id").isNotNull() & F.col("timestamp").isNotNull())
        .withColumn("window_start", F.date_trunc("hour", "timestamp"))
        .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
        .where(F.col("received_ts") <= F.col("window_end") + F.expr(f"INTERVAL {lateness_hours} HOURS"))
        .groupBy("asset_id", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("readings"), F.count("methane_level").alias("measured"), F.sum("methane_level").alias("methane"))
    )


SUMS_DDL = "asset_id bigint, window_start timestamp, window_end timestamp, readings bigint, measured bigint, methane double, state string"


def hourly_window_stream(spark: SparkSession, source: str, work: str, lateness_hours: int = 2) -> DataFrame:
    """Hourly windows of all rows streamed so far, one row each.

    Every micro-batch takes the files that are present, so their order doesn't
    matter.  Its rows have the states

    - ``final``: windows that can no longer change, because readings received
      after their end and the allowed lateness have arrived.  A window becomes
      final in one batch only and is then forgotten;
    - ``open``: sums of all other windows, which the next batch takes up.  They
      span the last hours, however long the stream runs;
    - ``missed``: sums of readings that were received in time but delivered
      after their window was final, for reconciliation;
    - ``clock``: the latest time received so far.

    The result holds the final windows and, as they stand, the open ones.
    """
    late = F.expr(f"INTERVAL {lateness_hours} HOURS")
    window = ["asset_id", "window_start", "window_end"]

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        folder = _latest_batch(session, work, before=batch_id)
        before = session.read.schema(SUMS_DDL).parquet(folder) if folder else session.createDataFrame([], SUMS_DDL)
        earlier = F.lit(before.where("state = 'clock'").agg(F.max("window_end")).first()[0]).cast("timestamp")
        clock = F.greatest(earlier, F.lit(batch.agg(F.max("received_ts")).first()[0]).cast("timestamp"))
        came = hourly_sums(batch, lateness_hours).withColumn("missed", F.coalesce(F.col("window_end") + late < earlier, F.lit(False)))
        held = before.where("state = 'open'").drop("state").withColumn("missed", F.lit(False))
        sums = held.unionByName(came).groupBy(*window, "missed").agg(*[F.sum(c).alias(c) for c in ("readings", "measured", "methane")])
        state = F.when(F.col("missed"), "missed").when(F.col("window_end") + late < clock, "final").otherwise("open")
        mark = session.range(1).select(clock.alias("window_end"), F.lit("clock").alias("state"))
        _write_batch(sums.withColumn("state", state).drop("missed").unionByName(mark, allowMissingColumns=True), work, batch_id)

    _run(feed_stream(spark, source, max_files=None).writeStream.foreachBatch(process).option("checkpointLocation", f"{work}/checkpoint"))
    latest = _latest_batch(spark, work)
    windows = _committed(spark, work, SUMS_DDL).where("state = 'final'")
    if latest:
        windows = windows.unionByName(spark.read.schema(SUMS_DDL).parquet(latest).where("state = 'open'"))
    return windows.select(*window, "readings", F.try_divide("methane", "measured").alias("avg_methane_level"))


def stream_hourly_asset_window(spark: SparkSession, base: str) -> DataFrame:
    """Hourly methane windows per asset from the stream, late rows dropped."""
    use_utc(spark)
    return hourly_window_stream(spark, stream_source(base), _work(spark, "hourly", base))


def _write_batch(df: DataFrame, work: str, batch_id: int) -> None:
    """Land one micro-batch's output in its own attempt folder.  A replayed
    batch writes a new attempt; readers take the latest completed attempt of
    each batch, so nothing is overwritten or read twice."""
    df.write.mode("errorifexists").parquet(f"{work}/batches/b{batch_id:012d}-{time.time_ns():020d}")


def _completed_batches(spark: SparkSession, work: str, before: int | None = None) -> list[str]:
    """Latest completed attempt folder of every batch (below ``before``), in batch order."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{work}/batches")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    latest: dict[int, tuple[str, str]] = {}
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith("b")):
            continue
        batch = int(name[1:13])
        if before is not None and batch >= before:
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            continue
        if batch not in latest or name > latest[batch][0]:
            latest[batch] = (name, st.getPath().toString())
    return [latest[b][1] for b in sorted(latest)]


def _latest_batch(spark: SparkSession, work: str, before: int | None = None) -> str | None:
    """Folder of the newest completed batch output (below batch ``before``)."""
    done = _completed_batches(spark, work, before)
    return done[-1] if done else None


def _committed(spark: SparkSession, work: str, schema: str, before: int | None = None) -> DataFrame:
    paths = _completed_batches(spark, work, before)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def dedup_stream(spark: SparkSession, source: str, work: str, retention_days: int = 14) -> DataFrame:
    """Keep the first arrival of every emission_id; later deliveries are dropped.

    Each micro-batch takes the files that are present, keeps its earliest row
    per id and drops ids already emitted within the retention horizon (the
    bounded state), then lands as its own batch folder.  So the state is read
    once for each run and not once for each file.
    """
    schema = feed_schema(FEED)
    ddl = schema.simpleString()[len("struct<"):-1].replace(":", " ")

    def process(batch: DataFrame, batch_id: int) -> None:
        named = batch.where(F.col("emission_id").isNotNull())
        horizon = named.agg(F.min("received_ts")).collect()[0][0]
        if horizon is None:
            return
        first = latest_per_key(named.withColumn("_neg", -F.unix_micros("received_ts")), ["emission_id"], ["_neg"]).drop("_neg")
        # A replayed batch must not take its own earlier output for seen rows.
        seen = _committed(batch.sparkSession, work, ddl, before=batch_id).where(
            F.col("received_ts") >= F.lit(horizon) - F.expr(f"INTERVAL {retention_days} DAYS")).select("emission_id")
        _write_batch(first.join(seen, on="emission_id", how="left_anti"), work, batch_id)

    _run(feed_stream(spark, source, max_files=None).writeStream.foreachBatch(process)
         .option("checkpointLocation", f"{work}/checkpoint"))
    return _committed(spark, work, ddl)


def stream_dedup_readings(spark: SparkSession, base: str) -> DataFrame:
    """The live readings stream with repeated deliveries dropped."""
    use_utc(spark)
    return dedup_stream(spark, stream_source(base), _work(spark, "dedup", base))


def threshold_alerts(stream: DataFrame, limit: float = 60.0) -> DataFrame:
    """One row per arriving reading whose methane exceeds ``limit`` (NaN never alerts)."""
    return (stream.where((F.col("methane_level") > limit) & ~F.isnan("methane_level"))
            .select("emission_id", "asset_id", "timestamp", "methane_level", "received_ts"))


def stream_threshold_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alert rows for arriving readings with methane above 60."""
    use_utc(spark)
    work = _work(spark, "alerts", base)
    _run(threshold_alerts(feed_stream(spark, stream_source(base))).writeStream.format("parquet")
         .option("checkpointLocation", f"{work}/checkpoint").option("path", f"{work}/table"))
    return spark.read.schema(
        "emission_id bigint, asset_id bigint, timestamp timestamp, methane_level double, received_ts timestamp"
    ).parquet(f"{work}/table")


STATUS_DDL = "asset_id bigint, last_timestamp timestamp, emission_id bigint, methane_level double, " \
             "alert_status string, received_ts timestamp"


def latest_status_stream(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Per asset the reading with the largest (timestamp, received_ts, emission_id).

    Each micro-batch is reduced to one row per asset, merged with the status
    table left by the previous batch (one row per asset: the bounded state)
    and written as this batch's status table.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("asset_id").isNotNull() & F.col("timestamp").isNotNull()).select(
            "asset_id", F.col("timestamp").alias("last_timestamp"), "emission_id", "methane_level",
            "alert_status", "received_ts")
        prev_dir = _latest_batch(batch.sparkSession, work, before=batch_id)
        if prev_dir is not None:
            rows = rows.unionByName(batch.sparkSession.read.schema(STATUS_DDL).parquet(prev_dir))
        latest = latest_per_key(rows, ["asset_id"], ["last_timestamp", "received_ts", "emission_id"])
        _write_batch(latest, work, batch_id)

    _run(feed_stream(spark, source).writeStream.foreachBatch(process)
         .option("checkpointLocation", f"{work}/checkpoint"))
    latest_dir = _latest_batch(spark, work)
    if latest_dir is None:
        return spark.createDataFrame([], STATUS_DDL).drop("received_ts")
    return spark.read.schema(STATUS_DDL).parquet(latest_dir).drop("received_ts")


def stream_latest_asset_status(spark: SparkSession, base: str) -> DataFrame:
    """Each asset's latest reading and status, maintained from the stream."""
    use_utc(spark)
    return latest_status_stream(spark, stream_source(base), _work(spark, "status", base))
