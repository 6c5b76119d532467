"""Order documents along a Hilbert curve over their metadata and cut the order
into shards, so that a filter on any of the dimensions touches few files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumewatch.llm.ranks import add_before
from plumewatch.llm.text import read_table
from plumewatch.session import shared_dir

BITS = 5


def quantise(df: DataFrame, name: str, rows: int, bits: int = BITS) -> DataFrame:
    """Add `<name>_code`, the value's place in the order of all rows, in 2**bits steps.

    Steps hold about as many rows each; equal values share one, NULL comes first.
    """
    counts = add_before(df.groupBy(F.col(name).alias("value")).count(), F.col("count"), ["value"])
    middle = F.col("before") + F.col("count") / 2
    codes = counts.select("value", F.floor(middle * (1 << bits) / max(rows, 1)).cast("int").alias(f"{name}_code"))
    return df.join(codes, df[name].eqNullSafe(codes["value"])).drop("value")


def hilbert_index(codes: list[Column], bits: int = BITS) -> Column:
    """Place of a cell on the Hilbert curve through a cube of 2**bits cells a side.

    The codes are turned into the transposed index, from the highest bit down,
    then Gray encoded and interleaved (Skilling, 2004).  Each step is bound to a
    lambda variable, which keeps the expression as short as the curve's rule.
    """
    axes = range(len(codes))
    highs = [1 << b for b in range(bits - 1, 0, -1)]
    bind = lambda value, then: F.element_at(F.transform(F.array(value), then), 1)
    xor = lambda values: reduce(Column.bitwiseXOR, values)

    def turn(x: Column, step: Column) -> Column:
        low, value = step["high"] - 1, F.element_at(x, step["axis"] + 1)
        inverts = value.bitwiseAND(step["high"]) != 0
        swap = x[0].bitwiseXOR(value).bitwiseAND(low)
        return F.transform(
            x,
            lambda v, i: F.when(inverts, F.when(i == 0, v.bitwiseXOR(low)).otherwise(v))
            .when((i == 0) | (i == step["axis"]), v.bitwiseXOR(swap))
            .otherwise(v),
        )

    def fold(x: Column) -> Column:
        flips = xor(F.when(x[axes[-1]].bitwiseAND(high) != 0, high - 1).otherwise(0) for high in highs)
        return bind(flips, lambda t: F.array(*[x[a].bitwiseXOR(t) for a in axes]))

    def interleave(x: Column) -> Column:
        places = [F.shiftright(x[a], b).bitwiseAND(1).cast("long") for b in range(bits - 1, -1, -1) for a in axes]
        return reduce(lambda index, bit: index * 2 + bit, places)

    steps = F.array(*[F.struct(F.lit(high).alias("high"), F.lit(a).alias("axis")) for high in highs for a in axes])
    turned = F.aggregate(steps, F.array(*codes), turn)
    gray = bind(turned, lambda x: F.array(*[xor(x[b] for b in range(a + 1)) for a in axes]))
    return bind(bind(gray, fold), interleave)


def shard_documents(docs: DataFrame, shards: int, bits: int = BITS) -> DataFrame:
    """Shard and slot of each document: (doc_id, size, text_crc32, shard, slot).

    Documents are ordered along the curve over source, language and size, and
    the order is cut into `shards` runs whose row counts differ by one at most.
    A NULL text counts as empty, NULL metadata sort first, rows that agree in
    all of it are ordered by doc_id.  With fewer documents than shards some
    shards stay empty.  The text itself is never shuffled.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    ).checkpoint()
    rows = narrow.count()
    coded = narrow
    for name in ("source", "lang", "size"):
        coded = quantise(coded, name, rows, bits)
    curve = hilbert_index([F.col("source_code"), F.col("lang_code"), F.col("size_code")], bits)
    placed = add_before(coded.withColumn("curve", curve), F.lit(1), ["curve", "doc_id", "text_crc32"]).withColumnRenamed("before", "row")
    return placed.withColumn("shard", F.expr(f"(row * {shards}L) div {max(rows, 1)}L").cast("int")).select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("row") - F.expr(f"(shard * {rows}L + {shards - 1}L) div {shards}L")).alias("slot"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards along the curve."""
    placed = shard_documents(read_table(spark, folder, "documents"), 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def apply_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard and their slot in it.

    Columns of these names that the documents have already are replaced.  Rows
    that share a doc_id, as the copies of a mix do, take its places in turn.
    Documents with a NULL id, text or metadata get a place like all others.
    """
    docs = docs.drop("shard", "slot")
    places = shard_documents(docs, 8).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("shard", "slot"))).alias("places"))
    copies = Window.partitionBy("d.doc_id").orderBy("d.doc_id")
    place = F.element_at("p.places", F.row_number().over(copies))
    joined = docs.alias("d").join(places.alias("p"), F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")))
    return joined.select("d.*", place["shard"].alias("shard"), place["slot"].alias("slot"))
