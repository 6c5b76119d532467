"""Remove passages that repeat earlier text, word by word.

Windows are compared at half their length first.  The seeds, runs of SEED_WORDS
words, that occur once in the corpus settle all windows around them; only
windows around repeated seeds are extended to twice that length and compared in
full.  Each window is represented by the seed of smallest hash in it, so equal
windows always meet at the same seed, and windows in a row with the same seed
travel as one run.

Tasks settle what they can before anything meets: of equal passages in a batch
only the earliest goes on, so the copies of a very common one never gather in
one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumewatch.llm.text import STEP, WordHashes, mix, read_table, sequence_hashes, texts
from plumewatch.session import shared_dir

WINDOW_WORDS = 20
SEED_WORDS = WINDOW_WORDS // 2
#: What tells documents apart.
OWNER = ["doc_id", "text_id"]
INVERSE = np.uint64(pow(int(STEP), -1, 1 << 64))


class SpanHashes:
    """Hash of any span of a text, from running sums."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, hashes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        if len(self.up) < len(hashes):
            size = 2 * len(hashes)
            self.up, self.down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, x, np.uint64)])) for x in (STEP, INVERSE))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * self.down[: len(hashes)])])
        return mix((sums[stop] - sums[start]) * self.up[start] + (stop - start).astype(np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every `width` consecutive values."""
    low, done = values, 1
    while 2 * done <= width:
        low, done = np.minimum(low[:-done], low[done:]), 2 * done
    rest = width - done
    return np.minimum(low[:-rest], low[rest:]) if rest else low


def document_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Each row's doc_id, and the place of its document in the order of OWNER; copies of a row share one."""
    doc, text = (batch.column(c).fill_null(-(2**63)).to_numpy(zero_copy_only=False) for c in OWNER)
    order = np.lexsort((text, doc))
    new = (doc[order][1:] != doc[order][:-1]) | (text[order][1:] != text[order][:-1])
    place = np.zeros(len(order), int)
    place[order[1:]] = np.cumsum(new)
    return doc.astype(np.uint64), place


def has_earlier(key: np.ndarray, place: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which rows have a row of the same key in an earlier document, or further ahead in the same."""
    order = np.lexsort((first, place, key))
    starts = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    head = order[np.maximum.accumulate(np.where(starts, np.arange(len(order)), 0))]
    out = np.empty(len(order), bool)
    out[order] = (place[order] != place[head]) | (first[order] != first[head])
    return out


def between_ends(seed: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Which rows have both a smaller and a larger run at the same seed."""
    order = np.lexsort((run, seed))
    change = np.flatnonzero(seed[order][1:] != seed[order][:-1]) + 1
    starts, stops = np.concatenate([[0], change]), np.concatenate([change, [len(order)]])
    spread = lambda at: np.repeat(run[order][at], stops - starts)
    out = np.empty(len(order), bool)
    out[order] = (run[order] != spread(starts)) & (run[order] != spread(stops - 1))
    return out


def own_keys(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A key for each place in the corpus, to spread rows that need not meet others."""
    return mix(mix(ids * STEP) + first.astype(np.uint64)).astype(np.int64)


def seed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one seed: (seed, run, doc_id, text_id, first, last, open, known).

    `known` runs have an earlier copy in their batch.  `open` ones need their
    windows compared in full: their seed occurs again in the document, or stands
    in several other runs of the batch.  The smallest and the largest run of each
    seed still meet those of other batches; the rest is settled and gets a key of
    its own instead of the seed.
    """
    words, spans = WordHashes(), SpanHashes()
    for batch in batches:
        columns: list[list[np.ndarray]] = [[], [], [], [], [], []]
        for k, text in enumerate(texts(batch)):
            hashes = words.of(text.split())
            if len(hashes) < WINDOW_WORDS:
                continue
            seeds = sequence_hashes(hashes, SEED_WORDS)
            low = sliding_minimum(seeds, WINDOW_WORDS - SEED_WORDS + 1)
            first = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
            last = np.concatenate([first[1:] - 1, [len(low) - 1]])
            ordered = np.sort(seeds)
            seed = low[first]
            inner = np.searchsorted(ordered, seed, "right") - np.searchsorted(ordered, seed) > 1
            run = spans.of(hashes, first, last + WINDOW_WORDS)
            for column, values in zip(columns, (seed.astype(np.int64), run.astype(np.int64), np.full(len(first), k), first, last, inner)):
                column.append(values)
        if columns[0]:
            seed, run, doc, first, last, inner = map(np.concatenate, columns)
            ids, place = document_keys(batch)
            known, middle = has_earlier(run, place[doc], first), between_ends(seed, run)
            seed = np.where(known | middle, own_keys(ids[doc], first), seed)
            yield pa.RecordBatch.from_arrays(
                [pa.array(seed), pa.array(run), *(batch.column(c).take(pa.array(doc)) for c in OWNER), pa.array(first, pa.int32()), pa.array(last, pa.int32()),
                 pa.array(inner | middle), pa.array(known)],
                ["seed", "run", *OWNER, "first", "last", "open", "known"],
            )


def whole_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows of the runs listed in `runs`, in full length: (window, doc_id, text_id, first, known).

    `known` windows have an earlier copy in their batch, and a key of their own.
    """
    words = WordHashes()
    for batch in batches:
        found, docs, firsts = [], [], []
        for k, (text, runs) in enumerate(zip(texts(batch), batch.column("runs").to_pylist())):
            windows = sequence_hashes(words.of(text.split()), WINDOW_WORDS)
            at = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in runs])
            found.append(windows[at].astype(np.int64))
            docs.append(np.full(len(at), k))
            firsts.append(at)
        if found:
            window, doc, first = map(np.concatenate, (found, docs, firsts))
            ids, place = document_keys(batch)
            known = has_earlier(window, place[doc], first)
            window = np.where(known, own_keys(ids[doc], first), window)
            yield pa.RecordBatch.from_arrays(
                [pa.array(window), *(batch.column(c).take(pa.array(doc)) for c in OWNER), pa.array(first, pa.int32()), pa.array(known)],
                ["window", *OWNER, "first", "known"],
            )


def keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words that the windows in `runs` cover: (doc_id, n_words, n_removed, kept)."""
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, runs in zip(texts(batch), batch.column("runs").to_pylist()):
            words = text.split()
            covers = np.zeros(len(words) + 1, np.int32)
            for run in runs or []:
                covers[run["first"]] += 1
                covers[run["last"] + WINDOW_WORDS] -= 1
            gone = np.cumsum(covers[:-1]) > 0
            sizes.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(b" ".join(word for word, out in zip(words, gone.tolist()) if not out) if removed[-1] else b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def with_runs(docs: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Documents with the list of their runs.

    Every such join shuffles the documents in the same way, so that Spark does it once.
    """
    listed = runs.groupBy(F.col("doc_id").alias("owner"), F.col("text_id").alias("owned")).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    same = F.col("doc_id").eqNullSafe(F.col("owner")) & (F.col("text_id") == F.col("owned"))
    return docs.join(listed, same, how).select(*OWNER, "text", "runs")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Runs of windows whose words also start earlier: (doc_id, text_id, first, last).

    Earlier means in a document of smaller doc_id or further ahead in the same.
    """
    runs = docs.mapInArrow(seed_runs, "seed long, run long, doc_id long, text_id long, first int, last int, open boolean, known boolean")
    by_seed = Window.partitionBy("seed")
    copies = Window.partitionBy("seed", "run").orderBy(*OWNER, "first")
    runs = (
        runs.repartition("seed").withColumn("known", F.col("known") | (F.dense_rank().over(copies) > 1))
        .withColumn("varied", F.min("run").over(by_seed) != F.max("run").over(by_seed))
        .where("known OR varied OR open").select(*OWNER, "first", "last", "known").checkpoint()
    )
    # A run that is no copy as a whole can still hold windows that are.
    windows = with_runs(docs, runs.where("NOT known"), "inner").mapInArrow(whole_windows, "window long, doc_id long, text_id long, first int, known boolean")
    later = windows.withColumn("copy", F.dense_rank().over(Window.partitionBy("window").orderBy(*OWNER, "first"))).where("known OR copy > 1")
    return runs.where("known").select(*OWNER, "first", "last").unionAll(later.select(*OWNER, "first", F.col("first").alias("last")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the passages of 20 or more words that occur earlier.

    Takes (doc_id, text) and returns (doc_id, n_words, n_removed, kept), kept words
    joined by one space.  Documents are judged as they came, not on what is left
    of them.  NULL texts have no words; shorter ones than a window stay whole.
    A row that occurs twice is one document, and each copy of it keeps the same
    words.  Different texts under one doc_id are compared like other documents.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    return with_runs(docs, repeated_windows(docs), "left").mapInArrow(keep_words, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses as repeats, and a digest of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
