"""Join documents whose sets of five-word shingles are similar.

Documents that share min-hash keys meet in small cells.  Where many share a key,
as pages of one template do, shingles are put in one order from rare to common:
similar sets have one of the first quarter of their shingles in common, and what
a whole template shares comes last.  Each cell joins its sets through a prefix
tree over ordered shingles: sets that begin alike share a path, the overlap of a probing set is
counted once for all of them, and a subtree is left as soon as what remains of
the sets can't reach the similarity any more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.llm.components import connected_components
from plumewatch.llm.text import STEP, WordHashes, mix, read_table, shingles, texts
from plumewatch.session import shared_dir

#: Similar means 100 * shared >= 75 * (a + b - shared), that is 7 * shared >= 3 * (a + b).
SHARED, SIZES = 7, 3
SIMILAR = 0.75
BANDS, BAND_ROWS = 42, 3
SCATTER = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64) * STEP) | np.uint64(1)
#: Shingles are counted by so many of their values, in tables of one size for any corpus.
COUNTERS, COUNTER_PARTS = 1 << 20, 64
CELL_SETS = 64
LARGE_GROUP = 50
CROWD_BLOCK = 256
#: Up to so many sets are sent to the texts, more are joined with them by a shuffle.
SENT_SETS = 500_000
#: What a set does in its cell: others look for it, it looks for others, or both.
FOUND, SEEKS, BOTH = 0, 1, 2
#: What a cell is named after: the centre of its pairs, a crowd, or a component.  All can be the same number.
CENTRE, CROWD, COMPONENT = 0, 1, 2
SIGNED = "doc_id long, n_shingles long, set_id long, bands array<long>"
PREFIXED = "set_id long, size long, component long, keys array<long>"
BLOCK = 64


def bands(found: np.ndarray) -> np.ndarray:
    """Keys of a set, of which two similar sets share at least one.

    Each band joins BAND_ROWS min-hashes.  Sets of similarity 0.75 agree in none
    of the 42 bands of three with a chance of 1e-10.
    """
    if not len(found):
        return found
    lowest = np.full(len(SCATTER), ~np.uint64(0))
    for start in range(0, len(found), 512):
        np.minimum(lowest, (found[start : start + 512, None] * SCATTER).min(axis=0), out=lowest)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in lowest.reshape(-1, BAND_ROWS).T:
        keys = mix(keys * STEP + column)
    return keys


def lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.uint64), *arrays]).astype(np.int64)))


def name_of(found: np.ndarray) -> int:
    """Signed 64-bit name of a set, the same for equal sets."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64))


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = WordHashes()
    for batch in batches:
        found = [np.unique(shingles(words.of(text.lower().split()))) for text in texts(batch)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(map(len, found), pa.int64()), pa.array(map(name_of, found), pa.int64()), lists([bands(x) for x in found])],
            ["doc_id", "n_shingles", "set_id", "bands"],
        )


def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often shingles fall on each counter, in COUNTER_PARTS parts."""
    words, counts = WordHashes(), np.zeros(COUNTERS, np.int64)
    for batch in batches:
        found = [shingles(words.of(text.lower().split())) for text in texts(batch)]
        counts += np.bincount((np.concatenate([np.empty(0, np.uint64), *found]) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    if counts.any():
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_PARTS), pa.int32()), pa.array([c.tobytes() for c in np.split(counts, COUNTER_PARTS)])], ["part", "counts"])


def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([c.tobytes() for c in sums.values()])], ["part", "counts"])


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """The counters' sums over all documents, which order shingles from rare to common."""
    parts = docs.select("text").mapInArrow(count_shingles, "part int, counts binary").repartition("part").mapInArrow(add_counts, "part int, counts binary")
    counts = np.zeros((COUNTER_PARTS, COUNTERS // COUNTER_PARTS), np.int64)
    for part, sums in parts.collect():
        counts[part] = np.frombuffer(sums, np.int64)
    return counts.ravel()


def prefix(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rarest shingles of a set, of which any similar set has one among its own.

    Similar sets share three quarters of either one's shingles.  So the first
    shingle that they share comes before the last three quarters of both.
    """
    order = np.lexsort((found, counts[(found % np.uint64(COUNTERS)).astype(np.int64)]))
    return found[order[: len(found) - (3 * len(found) + 3) // 4 + 1]]


def prefixer(counts):
    """The task that lists the prefix of each set, for broadcast counts."""

    def list_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            found = [np.unique(shingles(words.of(text.lower().split()))) for text in texts(batch)]
            # Where a doc_id repeats, only one of its texts may be meant.
            keys = [prefix(x, counts.value) if name_of(x) == name else x[:0] for x, name in zip(found, batch.column("set_id").to_pylist())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("set_id", "size", "component")), lists(keys)], ["set_id", "size", "component", "keys"])

    return list_prefixes


class Node:
    """A run of shingles that all sets below share."""

    __slots__ = ("tokens", "children", "ends", "longest", "smallest")

    def __init__(self, tokens: np.ndarray, size: int):
        self.tokens, self.children, self.ends, self.longest, self.smallest = tokens, {}, [], 0, size


class PrefixTree:
    """Sets of shingles in a common order; finds those similar to a given one."""

    def __init__(self):
        self.root = Node(np.empty(0, np.uint64), 1 << 62)

    def add(self, found: np.ndarray, name: int) -> None:
        node, rest, size = self.root, found, len(found)
        while True:
            node.longest, node.smallest = max(node.longest, len(rest)), min(node.smallest, size)
            if not len(rest):
                break
            first = int(rest[0])
            child = node.children.get(first)
            if child is None:
                child = node.children[first] = Node(rest, size)
                node = child
                break
            both = min(len(child.tokens), len(rest))
            differ = np.flatnonzero(child.tokens[:both] != rest[:both])
            common = int(differ[0]) if len(differ) else both
            if common < len(child.tokens):
                upper = Node(child.tokens[:common], child.smallest)
                upper.longest = child.longest + len(child.tokens) - common
                child.tokens = child.tokens[common:]
                upper.children[int(child.tokens[0])] = child
                child = node.children[first] = upper
            node, rest = child, rest[common:]
        node.ends.append((name, size))

    def similar(self, found: np.ndarray, known) -> Iterator[int]:
        """Names of similar sets; a leaf whose sets are all `known` is not visited."""
        size, stack = len(found), [(self.root, 0)]
        while stack:
            node, shared = stack.pop()
            if not node.children and all(known(name) for name, _ in node.ends):
                continue
            for start in range(0, len(node.tokens), BLOCK):
                block = node.tokens[start : start + BLOCK]
                at = np.searchsorted(found, block)
                shared += int((found[np.minimum(at, size - 1)] == block).sum())
                left = min(size - int(at[-1]), len(node.tokens) - start - len(block) + node.longest)
                if SHARED * (shared + left) < SIZES * (size + node.smallest):
                    break
            else:
                yield from (name for name, other in node.ends if SHARED * shared >= SIZES * (size + other))
                stack += [(child, shared) for child in node.children.values()]


def join_cell(sets: Iterator[tuple[int, int, int, np.ndarray]]) -> Iterator[tuple[int, int]]:
    """Links from the components that meet in a cell to the smallest one they are connected with.

    Takes (role, name, component, shingles), sets that are only to be found first.
    """
    tree, parent, seen, components = PrefixTree(), {}, set(), set()

    def root(name: int) -> int:
        while parent[name] != name:
            parent[name] = name = parent[parent[name]]
        return name

    for role, name, component, found in sets:
        if name in seen:
            continue
        seen.add(name)
        components.add(component)
        parent.setdefault(component, component)
        parent.setdefault(name, component)
        if role != FOUND:
            for other in tree.similar(found, lambda other: root(other) == root(name)):
                low, high = sorted((root(name), root(other)))
                parent[high] = low
        if role != SEEKS:
            tree.add(found, name)
    yield from ((component, root(component)) for component in components if root(component) != component)


def join_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows of one cell."""
    words = WordHashes()

    def rows() -> Iterator[tuple[tuple[int, int, int], int, int, int, np.ndarray]]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("kind", "cell", "part", "role", "set_id", "component"))
            for kind, cell, part, role, name, component, text in zip(*columns, texts(batch)):
                found = np.unique(shingles(words.of(text.lower().split())))
                # Where a doc_id repeats, only one of its texts may be meant.
                if name_of(found) == name:
                    yield (kind, cell, part), role, name, component, found

    for _, cell in groupby(rows(), key=lambda row: row[0]):
        links = list(join_cell(row[1:] for row in cell))
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links)], ["a", "b"])


def verified_links(docs: DataFrame, sets: DataFrame, placed: DataFrame) -> DataFrame:
    """Links among the sets placed in the same part of a cell: (kind, cell, part, role, set_id, component)."""
    placed = placed.join(sets.select("set_id", F.col("first_doc").alias("doc_id")), "set_id")
    return (
        docs.select("doc_id", "text").join(placed, "doc_id").repartition("kind", "cell", "part")
        .sortWithinPartitions("kind", "cell", "part", "role", "set_id").mapInArrow(join_cells, "a long, b long")
    )


def around_centres(pairs: DataFrame, centre_role: int, role: int) -> DataFrame:
    """Cells of about CELL_SETS sets for `pairs` (set_id, component, centre, centre_component), the centre in each."""
    parts = pairs.groupBy("centre", "centre_component").agg(F.ceil(F.count("*") / CELL_SETS).alias("parts"))
    members = pairs.join(parts.select("centre", "parts"), "centre").select(
        F.lit(CENTRE).alias("kind"), F.col("centre").alias("cell"), F.pmod(F.xxhash64("set_id"), F.col("parts")).alias("part"), F.lit(role).alias("role"), "set_id", "component"
    )
    centres = parts.select(
        F.lit(CENTRE).alias("kind"), F.col("centre").alias("cell"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.lit(centre_role).alias("role"), F.col("centre").alias("set_id"), F.col("centre_component").alias("component"),
    )
    return members.unionAll(centres)


def beside_components(crowded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells in which sets look for the largest component of their keys, and what is left to compare.

    Most sets of a crowded key are copies of each other and connected already.
    They needn't meet again: each is placed once, with its component, and only
    the sets beside it look there.  Among those beside it the rows that are left,
    (key, set_id, size, component), are still to be compared.
    """
    members = crowded.select("set_id", "component").distinct()
    sizes = members.groupBy("component").agg(F.count("*").alias("members"))
    largest = crowded.join(sizes, "component").groupBy("key").agg(F.max(F.struct("members", "component")).alias("top"))
    beside = crowded.join(largest, "key").where("component != top.component")
    sought = beside.select("set_id", "component", F.col("top.component").alias("cell"), F.ceil(F.col("top.members") / CROWD_BLOCK).alias("parts")).distinct()
    cell = lambda role, part: [F.lit(COMPONENT).alias("kind"), "cell", part.alias("part"), F.lit(role).alias("role"), "set_id", "component"]
    found = members.join(sought.select("cell", "parts").distinct(), F.col("cell") == F.col("component"))
    cells = found.select(*cell(FOUND, F.pmod(F.xxhash64("set_id"), F.col("parts")))).unionAll(
        sought.select(*cell(SEEKS, F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    )
    return cells, beside.select("key", "set_id", "size", "component")


def across_crowds(crowded: DataFrame) -> DataFrame:
    """Cells in which all sets of each crowded key meet: `crowded` is (key, set_id, component).

    Keys of the same sets, as those of one passage are, count once.  A crowd is
    cut into blocks, and each two blocks share a cell, so that a text travels
    once for each block and not once for each other set.
    """
    sizes = crowded.groupBy("key").agg(F.count("*").alias("sets"), F.bit_xor(F.xxhash64("set_id")).alias("members"))
    crowds = sizes.groupBy("sets", "members").agg(F.min("key").alias("key")).select("key", F.ceil(F.col("sets") / CROWD_BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    return (
        crowded.join(crowds, "key").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.lit(CROWD).alias("kind"), F.col("key").alias("cell"), (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("part"),
            F.when(F.col("own") == F.col("other"), BOTH).when(F.col("own") < F.col("other"), FOUND).otherwise(SEEKS).alias("role"), "set_id", "component",
        )
    )


def split_keys(placed: DataFrame) -> DataFrame:
    """Rows (key, set_id, component, ...) of keys whose sets are not all connected, with the number of `sets`."""
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("sets")).where("low != high")
    return placed.join(split.select("key", "sets"), "key")


def prefix_keys(docs: DataFrame, sets: DataFrame, crowded: DataFrame) -> DataFrame:
    """Rows (key, set_id, size, component) of the rarest shingles of all sets in `crowded`."""
    wanted = crowded.select("set_id", "size", "component").distinct().join(sets.select("set_id", F.col("first_doc").alias("doc_id")), "set_id").checkpoint()
    if wanted.count() <= SENT_SETS:
        wanted = F.broadcast(wanted)
    meant = docs.select("doc_id", "text").join(wanted, "doc_id")
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(meant))
    return meant.mapInArrow(prefixer(counts), PREFIXED).select(F.explode("keys").alias("key"), "set_id", "size", "component").checkpoint()


def similar_documents(docs: DataFrame) -> DataFrame:
    """Groups of similar documents: (doc_id, n_shingles, component_id).

    Equal sets are joined as one.  The others first meet the set with which they
    share most keys; what that connects is not compared again.  Then all sets
    that share a key and are still apart are compared, pair by pair where few
    share the key.  Sets of a key that many share are compared where they share
    one of their rarest shingles.  component_id is the smallest
    doc_id that links lead to.  Documents without words stand alone.
    """
    shared_dir(docs.sparkSession)
    signed = docs.select("doc_id", "text").mapInArrow(sign, SIGNED).checkpoint()
    sets = signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")).checkpoint()
    keyed = sets.select("set_id", "size", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    meeting = keyed.join(shared, "key").checkpoint()
    # The original of many altered copies shares more keys than any copy does.
    popular = meeting.join(meeting.groupBy("set_id").agg(F.sum("sets").alias("met")), "set_id")
    centres = popular.groupBy("key").agg(F.max(F.struct("met", "set_id")).alias("top")).select("key", F.col("top.set_id").alias("centre"))
    closest = (
        meeting.join(centres, "key").where("set_id != centre").groupBy("set_id", "centre").count()
        .groupBy("set_id").agg(F.max(F.struct("count", "centre")).alias("best"))
        .select("set_id", F.col("set_id").alias("component"), "best.centre", F.col("best.centre").alias("centre_component"))
    )
    links = verified_links(docs, sets, around_centres(closest, BOTH, BOTH))
    joined = connected_components(links)

    # What shares a key but is still apart.
    placed = meeting.drop("sets").join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    apart = split_keys(placed).checkpoint()
    finer = split_keys(prefix_keys(docs, sets, apart.where(F.col("sets") > LARGE_GROUP))).checkpoint()
    beside, left = beside_components(finer.where(F.col("sets") > LARGE_GROUP))
    left = split_keys(left).checkpoint()
    few = reduce(DataFrame.unionByName, (rows.where(F.col("sets") <= LARGE_GROUP) for rows in (apart, finer, left)))
    a, b = few.alias("a"), few.alias("b")
    pairs = (
        a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.set_id") < F.col("b.set_id")) & (F.col("a.component") != F.col("b.component")))
        .where(F.least("a.size", "b.size") >= SIMILAR * F.greatest("a.size", "b.size"))
        .select("b.set_id", "b.component", F.col("a.set_id").alias("centre"), F.col("a.component").alias("centre_component")).distinct().checkpoint()
    )
    crowded = left.where(F.col("sets") > LARGE_GROUP).select("key", "set_id", "component")
    cells = around_centres(pairs, FOUND, SEEKS).unionByName(beside).unionByName(across_crowds(crowded))
    joined = connected_components(joined.toDF("a", "b").unionAll(verified_links(docs, sets, cells)))

    members = signed.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    firsts = members.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("first"))
    return members.join(firsts, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_documents(read_table(spark, folder, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones, that of the smallest doc_id, with all of its columns.

    A row that occurs twice is one document and stays as it is.  Documents with
    a NULL id, a NULL text or an empty one stay, and an empty table stays empty.
    """
    others = similar_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.alias("d").join(others.alias("o"), F.col("d.doc_id") == F.col("o.doc_id"), "left_anti")
