"""Mix sources to target shares by entropy balancing.

Sources are to give their target number of words, and the mix is to keep the
corpus's mix of short and long texts, which new shares of the sources would
shift.  Among all document rates that do so, those closest to the corpus as it is
(smallest relative entropy) tilt each document exponentially:

    rate = min(ceiling, exp(multiplier of the source + slope * length class))

Given the slope, each source's multiplier follows from the words of its length
classes.  Newton steps on the convex dual find the slope; each is one pass over
the sources in parallel that hands two sums back.  Rates are then rounded into
whole copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumewatch.llm.ranks import add_before
from plumewatch.llm.text import read_table, word_count
from plumewatch.session import shared_dir

NEWTON_STEPS = 40
#: Texts twice as long are taken at most e times as often, or as rarely, to keep the lengths.
STEEPEST = 1.0
#: Rates are whole numbers of this part of a copy, so that sums don't depend on their order.
UNIT = 1_000_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, ceiling: float) -> DataFrame:
    """Words wanted from each source: (source, source_size, target).

    Sources in code-point order, NULL last, weigh `weights`, repeating.  They
    divide `share` times all words by weight; no target exceeds `ceiling` times
    its source, and what is cut there goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    # Sources reach their ceiling in the order of ceiling per weight.  The level
    # is what the rest get per unit of weight once all before are full; it rises
    # as long as they really are, so the largest is the right one.
    filling = Window.orderBy("full_at", "place").rowsBetween(Window.unboundedPreceding, -1)
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(filling), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
    )
    return (
        totals.select("source", "source_size", place.alias("place"), weight.cast("double").alias("weight"))
        .withColumn("most", ceiling * F.col("source_size"))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def tilted_rates(words: np.ndarray, lengths: np.ndarray, target: float, ceiling: float, slope: float) -> np.ndarray:
    """Rate of each length class of a source: min(ceiling, exp(m + slope * length)), with m such that they give `target` words."""
    order = np.argsort(-slope * lengths, kind="stable")
    sizes, pull = words[order].astype(float), np.exp(slope * lengths[order] - (slope * lengths).max())
    # The classes with the strongest pull reach the ceiling first; the others share what is left.
    full = ceiling * (np.cumsum(sizes) - sizes)
    scale = np.maximum(target - full, 0) / np.cumsum((sizes * pull)[::-1])[::-1]
    fits = scale * pull <= ceiling
    first = int(fits.argmax()) if fits.any() else len(sizes)
    rates = np.full(len(sizes), float(ceiling))
    rates[order[first:]] = scale[first] * pull[first:] if first < len(sizes) else ceiling
    return rates


def balance_lengths(sources: DataFrame, mean: float, ceiling: float) -> float:
    """The slope at which the mix has the mean length class `mean`, or comes closest to it."""

    def sums(slope: float) -> tuple[float, float]:
        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                excess = change = 0.0
                for lengths, words, target in zip(batch["lengths"], batch["words"], batch["target"]):
                    apart = lengths - mean
                    taken = words * tilted_rates(words, lengths, target, ceiling, slope)
                    free = np.where(taken < ceiling * words, taken, 0)
                    excess += (taken * apart).sum()
                    change += (free * apart**2).sum() - (free * apart).sum() ** 2 / max(free.sum(), 1e-9)
                yield pd.DataFrame({"excess": [excess], "change": [change]})

        row = sources.mapInPandas(add_up, "excess double, change double").agg(F.sum("excess"), F.sum("change")).first()
        return row[0] or 0.0, row[1] or 0.0

    low, high, slope = -STEEPEST, STEEPEST, 0.0
    for _ in range(NEWTON_STEPS):
        excess, change = sums(slope)
        low, high = (low, slope) if excess > 0 else (slope, high)
        step = slope - excess / change if change > 0 else slope
        # Where a class has just reached the ceiling a step can lead too far.
        after = step if low <= step <= high else (low + high) / 2
        if abs(after - slope) < 1e-7:
            break
        slope = after
    return round(slope, 6)


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, ceiling: float = 2.0
) -> DataFrame:
    """Copies of each document that give every source its target number of words.

    Takes (doc_id, source, text) and returns (doc_id, size, source_size, target,
    rate, copies).  Within a source, documents in order of size take the whole
    part of their rate, and the fractions are added up along that order and dealt
    whenever they make one more copy, so the words taken miss the target by about
    one document at most.  Documents without words are kept once; a NULL source
    is a source of its own.  Repeated rows are documents of their own.  An empty
    table gives no rows.
    """
    shared_dir(docs.sparkSession)
    # Code sources by name behind a flag, so that NULL joins like any other value.
    named = F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("name")
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).withColumn(
        "length", F.when(F.col("size") > 0, F.floor(F.log2("size"))).cast("int")
    ).checkpoint()
    targets = source_targets(sizes, weights, share, ceiling).select(named, "source_size", "target").checkpoint()
    classes = sizes.where("size > 0").groupBy("source", "length").agg(F.sum("size").alias("words")).checkpoint()
    mean = classes.agg(F.sum(F.col("length") * F.col("words")) / F.sum("words")).first()[0] or 0.0
    listed = classes.groupBy(named).agg(F.sort_array(F.collect_list(F.struct("length", "words"))).alias("c"))
    sources = listed.join(targets, "name").select("name", "target", F.col("c.length").alias("lengths"), F.col("c.words").alias("words")).checkpoint()
    slope = balance_lengths(sources, mean, ceiling)

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, target, lengths, words in batch.itertuples(index=False):
                units = np.rint(UNIT * tilted_rates(words, lengths, target, ceiling, slope)).astype(int)
                yield pd.DataFrame({"name": name, "length": lengths, "units": units})

    rates = sources.mapInPandas(rate, "name string, length int, units long")
    rated = sizes.select("doc_id", "size", "length", named).join(rates, ["name", "length"], "left").join(targets, "name")
    part = F.coalesce(F.col("units") % UNIT, F.lit(0))
    dealt = lambda units: F.floor((units + UNIT // 2) / UNIT)
    copies = F.floor(F.col("units") / UNIT) + dealt(F.col("before") + part) - dealt(F.col("before"))
    return add_before(rated, part, ["size", "doc_id"], within="name").select(
        "doc_id", "size", "source_size", "target", (F.coalesce("units", F.lit(UNIT)) / UNIT).alias("rate"),
        F.coalesce(copies, F.lit(1)).cast("int").alias("copies"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to the mix, repeats counted."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def apply_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix itself: each document as often as it has copies, with all of its columns.

    Rows that share a doc_id are taken equally often.  NULL ids, texts and
    sources are allowed, and an empty table stays empty.
    """
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("owner")).agg(F.max("copies").alias("copies"))
    joined = docs.alias("d").join(copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.owner"))).where("c.copies > 0")
    # Only the documents' own columns are named after this, so none of theirs can clash.
    return joined.select(F.explode(F.array_repeat(F.struct("d.*"), F.col("c.copies"))).alias("document")).select("document.*")
