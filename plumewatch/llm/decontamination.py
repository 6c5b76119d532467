"""Find benchmark items inside documents by size-partitioned MinHash containment search.

A short item is compared with stretches of a document of about its own size,
because its similarity with a whole long document says nothing.  Items are
partitioned by size, and each partition fixes a window width.  The smallest hash
of an item's shingles is also the smallest of some window of any document that
holds the item, so equal minima under one of several hash functions propose a
pair, which exact containment of the shingle sets then accepts or drops.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.llm.text import WordHashes, read_table, shingles, texts

FUNCTIONS = 12
MULTIPLIERS = np.random.default_rng(5).integers(1 << 62, 1 << 63, FUNCTIONS).astype(np.uint64) | np.uint64(1)
BLOCK_BYTES = 4_000_000
CHUNK = 1 << 18
SCHEMA = "doc_id long, item_id long, shared long, item_shingles long, containment double"


class ItemIndex:
    """Minima of a block of items, by window width and hash function."""

    def __init__(self, items: list[tuple[int, bytes]], threshold: float):
        words = WordHashes()
        sets = [(item, np.unique(shingles(words.of(text.lower().split())))) for item, text in items]
        self.items = [(item, found) for item, found in sets if len(found)]
        self.threshold = threshold
        by_width: dict[int, list[int]] = {}
        for k, (_, found) in enumerate(self.items):
            # A document that holds enough of the item fills a window this wide.
            by_width.setdefault(1 << (max(1, int(threshold * len(found))).bit_length() - 1), []).append(k)
        self.minima = {}
        for width, members in by_width.items():
            for f, factor in enumerate(MULTIPLIERS):
                keys = np.array([(self.items[k][1] * factor).min() for k in members])
                order = np.argsort(keys, kind="stable")
                flags = np.zeros(1 << 16, bool)
                flags[(keys >> np.uint64(48)).astype(np.int64)] = True
                self.minima[width, f] = keys[order], np.array(members)[order], flags
        self.widths = sorted(by_width)

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Window starts and the items whose minimum is the window's."""
        for f, factor in enumerate(MULTIPLIERS):
            low, width = hashes * factor, 1
            for wanted in self.widths:
                while width < wanted and len(low) > width:
                    low, width = np.minimum(low[:-width], low[width:]), 2 * width
                if width < wanted:
                    break
                keys, members, flags = self.minima[wanted, f]
                at = np.flatnonzero(flags[(low >> np.uint64(48)).astype(np.uint16)])
                start, stop = np.searchsorted(keys, low[at], "left"), np.searchsorted(keys, low[at], "right")
                counts = stop - start
                if counts.any():
                    ranks = np.repeat(start, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                    yield np.repeat(at, counts), members[ranks]

    def search(self, docs: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
        """(document's place in the list, item id, shared, size) of contained items."""
        starts = np.cumsum([0, *map(len, docs)])
        pairs = {
            pair
            for at, members in self.candidates(np.concatenate(docs))
            for pair in zip((np.searchsorted(starts, at, "right") - 1).tolist(), members.tolist())
        }
        for doc, k in sorted(pairs):
            item, wanted = self.items[k]
            shared = int(np.isin(wanted, docs[doc]).sum())
            if shared >= self.threshold * len(wanted):
                yield doc, item, shared, len(wanted)


def find_contained(docs: DataFrame, items: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Pairs of a document and an item whose five-word shingles it holds to `threshold`.

    Takes docs (doc_id, text) and items (item_id, text); case of A-Z is ignored.
    Items go to the tasks in blocks of about BLOCK_BYTES, so any number of them
    can be searched for.  Texts of fewer than five words are one shingle; NULL
    or empty ones match nothing.  A pair is returned once for each of its rows.
    """
    items = items.where("text IS NOT NULL AND item_id IS NOT NULL").select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block)
        index = ItemIndex([(r.item_id, r.text.encode()) for r in part.toLocalIterator()], threshold)
        pairs = docs.select("doc_id", "text").mapInArrow(lambda batches, index=index: _search(batches, index), SCHEMA)
        found = pairs if found is None else found.unionAll(pairs)
    return found


def _search(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
    words = WordHashes()
    for batch in batches:
        ids, rows, docs, at = batch.column("doc_id"), [], [], []
        size = 0
        for k, text in enumerate(texts(batch)):
            docs.append(shingles(words.of(text.lower().split())))
            at.append(k)
            size += len(docs[-1])
            if size >= CHUNK or k == batch.num_rows - 1:
                rows += [(at[d], *rest) for d, *rest in index.search(docs)] if size and index.items else []
                docs, at, size = [], [], 0
        if rows:
            place, item, shared, wanted = map(np.array, zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(place)), pa.array(item), pa.array(shared), pa.array(wanted), pa.array(shared / wanted)],
                names=["doc_id", "item_id", "shared", "item_shingles", "containment"],
            )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_contained(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item, with all of their columns.

    Of rows that share a doc_id all go if one holds an item.  Rows with a NULL
    id, a NULL text or an empty one stay, and an empty table stays empty.
    """
    leaks = find_contained(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.alias("d").join(leaks.alias("l"), F.col("d.doc_id") == F.col("l.doc_id"), "left_anti")
