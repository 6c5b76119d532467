"""Models over per-asset summaries: clustering, forecasting, anomaly scores.

Work is per asset or per reading on the executors; only model parameters
(k cluster centres, six standardisation constants) reach the Spark driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumewatch.operators.enrich import sized_broadcast
from plumewatch.plans.current import current_readings
from plumewatch.session import shared_dir, use_utc
from plumewatch.sources.feeds import load_table

FEATURES = ["methane_level", "co2_level", "nox_level"]


def _current(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return current_readings(load_table(spark, base, "emission_readings"))


def _cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ----------------------------------------------------------------- k-means

def asset_features(current: DataFrame, columns=FEATURES) -> DataFrame:
    """Per asset: mean of each column, standardised across assets by the mean
    and population standard deviation (assets lacking a mean are left out)."""
    means = (current.where(F.col("asset_id").isNotNull()).groupBy("asset_id")
             .agg(*[F.avg(c).alias(c) for c in columns]))
    for c in columns:
        means = means.where(F.col(c).isNotNull())
    means = _cut_lineage(means)
    stats = means.agg(*[x for c in columns for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]) \
        .collect()[0]
    return means.select("asset_id", *[F.try_divide(F.col(c) - F.lit(stats[f"m_{c}"]), F.lit(stats[f"s_{c}"])).alias(c)
                                      for c in columns])


def _distances(centres: list[list[float]], columns) -> list[Column]:
    return [F.sqrt(sum((F.col(c) - F.lit(v)) * (F.col(c) - F.lit(v)) for c, v in zip(columns, centre)))
            for centre in centres]


def _nearest(dists: list[Column]) -> tuple[Column, Column]:
    """Index and value of the smallest distance, ties to the lower index."""
    best_i, best_d = F.lit(0), dists[0]
    for i, d in enumerate(dists[1:], start=1):
        closer = d < best_d
        best_i = F.when(closer, F.lit(i)).otherwise(best_i)
        best_d = F.when(closer, d).otherwise(best_d)
    return best_i, best_d


def kmeans(features: DataFrame, k: int = 5, max_rounds: int = 100, columns=FEATURES) -> DataFrame:
    """Lloyd's k-means seeded with the rows of the k smallest asset ids.

    Each round assigns every row to its nearest centre and moves each centre
    to the mean of its rows (an empty cluster keeps its centre); it stops when
    no centre moves, i.e. no assignment changes.  Returns ``asset_id``,
    ``cluster`` and ``distance`` to the final centre.
    """
    feats = _cut_lineage(features.select("asset_id", *columns))
    seeds = feats.orderBy("asset_id").limit(k).collect()
    centres = [[float(r[c]) for c in columns] for r in seeds]
    for _ in range(max_rounds):
        cluster, _d = _nearest(_distances(centres, columns))
        moved = feats.withColumn("cluster", cluster).groupBy("cluster").agg(*[F.avg(c).alias(c) for c in columns])
        new = [list(c) for c in centres]
        for r in moved.collect():
            new[r["cluster"]] = [float(r[c]) for c in columns]
        moved_by = max(abs(a - b) for n, c in zip(new, centres) for a, b in zip(n, c))
        if moved_by <= 1e-12:
            break
        centres = new
    cluster, dist = _nearest(_distances(centres, columns))
    return feats.select("asset_id", cluster.cast("int").alias("cluster"), dist.alias("distance"))


def asset_profile_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Five clusters of assets by standardised mean methane, CO2 and NOx."""
    return kmeans(asset_features(_current(spark, base)))


# ----------------------------------------------------------------- forecast

def daily_means(current: DataFrame) -> DataFrame:
    rows = current.where(F.col("asset_id").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy("asset_id", F.to_date("timestamp").alias("day")).agg(F.avg("methane_level").alias("mean"))


def level_forecast(
    daily: DataFrame,
    train_end: date,
    horizon_start: date,
    horizon_end: date,
    min_days: int = 14,
    window_days: int = 28,
) -> DataFrame:
    """Forecast each asset's daily mean as the median of its last ``window_days``
    training daily means: a level estimate that leak days and spikes do not
    drag.  Assets need ``min_days`` training days; one row per horizon day."""
    train = daily.where(F.col("day") < F.lit(train_end))
    recent = train.where(F.col("mean").isNotNull()).withColumn(
        "_r", F.row_number().over(Window.partitionBy("asset_id").orderBy(F.col("day").desc()))
    ).where(F.col("_r") <= window_days)
    level = recent.groupBy("asset_id").agg(F.percentile("mean", 0.5).alias("forecast"))
    eligible = train.groupBy("asset_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_days)
    days = F.sequence(F.lit(horizon_start), F.lit(horizon_end))
    return eligible.join(level, on="asset_id", how="left").select(
        "asset_id", F.explode(days).alias("day"), "forecast")


def methane_daily_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Daily mean methane per asset for March 2025 from January and February."""
    return level_forecast(daily_means(_current(spark, base)), date(2025, 3, 1), date(2025, 3, 1), date(2025, 3, 31))


# ---------------------------------------------------------------- anomalies

SCORED = ["methane_level", "co2_level", "nox_level", "temperature", "pressure", "flow_rate"]


def anomaly_scores(current: DataFrame, columns=SCORED) -> DataFrame:
    """Score each reading by how far its values sit from its asset's usual ones.

    Per asset and measure the mean and standard deviation are taken over
    finite values; a reading's score is the root mean square of its z-scores
    over the measures it has (a diagonal Mahalanobis distance), with the
    measure furthest from normal named in ``top_measure``.
    """
    rows = current.where(F.col("asset_id").isNotNull())
    finite = {c: F.when(~F.isnan(c), F.col(c)) for c in columns}
    stats = rows.groupBy("asset_id").agg(
        *[x for c in columns for x in (F.avg(finite[c]).alias(f"_m_{c}"), F.stddev_pop(finite[c]).alias(f"_s_{c}"))])
    joined = rows.join(sized_broadcast(_cut_lineage(stats)), on="asset_id", how="left")
    z = {c: F.when(F.col(f"_s_{c}") > 0, F.try_divide(finite[c] - F.col(f"_m_{c}"), F.col(f"_s_{c}")))
         for c in columns}
    zs = F.array(*[F.struct(F.lit(c).alias("measure"), F.abs(z[c]).alias("z")) for c in columns])
    present = F.filter(zs, lambda s: s["z"].isNotNull())
    sq = F.aggregate(present, F.lit(0.0), lambda acc, s: acc + s["z"] * s["z"])
    top = F.array_max(F.transform(present, lambda s: F.struct(s["z"].alias("z"), s["measure"].alias("measure"))))
    return joined.select(
        "emission_id", "asset_id", "timestamp",
        F.when(F.size(present) > 0, F.sqrt(sq / F.size(present))).alias("anomaly_score"),
        F.size(present).alias("measures_used"),
        top["measure"].alias("top_measure"),
    )


def reading_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    """How unusual each reading's gas, temperature, pressure and flow values are for its asset."""
    return anomaly_scores(_current(spark, base))
