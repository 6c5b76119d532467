"""Score texts by context-tree weighting over bytes, next to a unigram baseline.

Every byte is eight binary decisions.  For each decision, a tree over the bytes
before it mixes the Krichevsky-Trofimov estimates of all context lengths, each
weighted by how well it has predicted the training texts.  Spark counts which
byte follows which context; the weights follow from the counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.llm.text import WordHashes, read_table, texts
from plumewatch.session import shared_dir

DEPTH = 3
#: Words that make up at least this share are looked up in the tasks, all others by a join.
MOST_WORDS = 4_000_000
CHUNK = 1 << 22
DECISIONS = 8
END = b"\0"


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function by Stirling's series, for x of 0.5 and more."""
    y = x + 6
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def log_sequence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a bit sequence."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


@dataclass
class ByteModel:
    """log10 of each byte's probability after each context seen in training."""

    contexts: list[np.ndarray]
    scores: np.ndarray

    def index(self) -> np.ndarray:
        """For all contexts of DEPTH bytes, the row of the longest seen one they end with."""
        rows = np.zeros((256,) * DEPTH, np.uint32)
        done = 1
        for depth in range(1, DEPTH + 1):
            codes = self.contexts[depth]
            at = tuple((codes >> (8 * k)) & 255 for k in range(depth - 1, -1, -1))
            rows[(slice(None),) * (DEPTH - depth) + at] = np.arange(done, done + len(codes), dtype=np.uint32)
            done += len(codes)
        return rows.ravel()


def fit_tree(contexts: list[np.ndarray], counts: list[np.ndarray]) -> ByteModel:
    """Weigh the tree.  contexts[d] are sorted codes of d bytes, counts[d] how often each byte follows."""
    # Occurrences of a context whose longer context isn't kept form one more branch.
    parents = [None] + [np.searchsorted(contexts[d - 1], contexts[d] & ((1 << 8 * (d - 1)) - 1)) for d in range(1, DEPTH + 1)]
    rest = [*(c.astype(float) for c in counts[:-1]), counts[-1]]
    for d in range(1, DEPTH + 1):
        np.subtract.at(rest[d - 1], parents[d], counts[d])
    table = np.zeros((sum(map(len, counts)), 256), np.float32)
    scores = np.split(table, np.cumsum([len(c) for c in counts[:-1]]))
    half = np.log(0.5)
    # Decisions after different bits of the same byte don't touch each other; a few at a time need little memory.
    for level, first in ((level, first) for level in range(8) for first in range(0, 1 << level, DECISIONS)):
        width, together = 256 >> level, min(DECISIONS, 1 << level)
        columns = slice(first * width, (first + DECISIONS) * width)
        bits = lambda n: n[:, columns].reshape(len(n), together, 2, width // 2).sum(axis=3)
        own, other = [bits(c) for c in counts], [bits(r) for r in rest]
        chance = lambda n: (n + 0.5) / (n.sum(axis=2, keepdims=True) + 1)
        deeper = [log_sequence(n[..., 0], n[..., 1]) for n in other]
        weight = [np.ones(n.shape[:2]) for n in own]
        for d in range(DEPTH, -1, -1):
            here = log_sequence(own[d][..., 0], own[d][..., 1])
            total = here if d == DEPTH else np.logaddexp(half + here, half + deeper[d])
            weight[d] = np.exp(here + (half if d < DEPTH else 0) - total)[..., None]
            if d:
                np.add.at(deeper[d - 1], parents[d], total)
        before, left = np.zeros(own[0].shape), np.ones((*own[0].shape[:2], 1))
        for d in range(DEPTH + 1):
            if d:
                before, left = before[parents[d]], left[parents[d]]
            mine = before + left * weight[d] * chance(own[d])
            left = left * (1 - weight[d])
            # After a longer context that was never seen, this one is the best guide.
            final = np.log10(mine + left * np.where(other[d].any(axis=2, keepdims=True), chance(other[d]), chance(own[d])))
            scores[d][:, columns] += np.repeat(final.reshape(len(final), 2 * together), width // 2, axis=1)
            before = mine
    return ByteModel(contexts, table)


def followed(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The code of the DEPTH bytes before each byte, and the byte; an end byte closes the text."""
    data = np.frombuffer(END * DEPTH + text + END, np.uint8)
    before = np.zeros(len(data) - DEPTH, np.uint32)
    for k in range(DEPTH):
        before = (before << np.uint32(8)) | data[k : k - DEPTH]
    return before, data[DEPTH:]


def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of several count tables and their sums."""
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of one task's training texts: kind 0 for words, 1 for a context with the byte after it."""
    words = WordHashes()
    tables: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]
    waiting: list[list[np.ndarray]] = [[], []]
    size = 0

    def settle() -> None:
        for table, arrays in zip(tables, waiting):
            if arrays:
                table.append(np.unique(np.concatenate(arrays), return_counts=True))
                arrays.clear()
                if len(table) > 4:
                    table[:] = [merge(table)]

    for batch in batches:
        for text in texts(batch):
            text = text.lower()
            before, byte = followed(text)
            waiting[0].append(words.of([*text.split(), END]))
            waiting[1].append((before << np.uint32(8)) | byte)
            size += len(byte)
            if size >= CHUNK:
                settle()
                size = 0
    settle()
    for kind, table in enumerate(tables):
        if table:
            keys, counts = merge(table)
            for start in range(0, len(keys), 1 << 16):
                part = slice(start, start + (1 << 16))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys[part]), kind, np.int32)), pa.array(keys[part].astype(np.int64)), pa.array(counts[part])], ["kind", "key", "count"]
                )


def train(grams: DataFrame) -> ByteModel:
    """Fit the tree to counts (key, count) of DEPTH bytes and the one that follows."""
    shorter = grams.select(F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), F.col("key").bitwiseAND((1 << 8 * (d + 1)) - 1).alias("key")) for d in range(DEPTH + 1)])).alias("g"), "count")
    context = F.shiftright("key", 8).alias("context")
    followers = shorter.select("g.*", "count").groupBy("depth", context, F.col("key").bitwiseAND(255).alias("byte")).agg(F.sum("count").alias("count"))
    rows = followers.select("depth", "context", "byte", "count").toArrow()
    depth, context, byte, count = (column.to_numpy() for column in rows.columns)
    contexts, counts = [], []
    for d in range(DEPTH + 1):
        at = depth == d
        codes, row = np.unique(context[at], return_inverse=True)
        if not d and not len(codes):
            codes = np.zeros(1, np.int64)
        table = np.zeros((len(codes), 256), np.int64)
        table[row, byte[at]] = count[at]
        contexts.append(codes)
        counts.append(table)
    return fit_tree(contexts, counts)


def score_documents(docs: DataFrame, held_out: str) -> DataFrame:
    """Score every text after learning from those for which the SQL `held_out` is false.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte).  base_score is the unigram model's log10 probability with 0.5
    added to each count, score the byte model's.  Both take A-Z as lower case and
    end each text with an end mark.  A NULL text is an empty one.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.select("doc_id", F.expr(held_out).alias("held_out"), "text")
    parts = docs.where("NOT held_out").select("text").mapInArrow(count_parts, "kind int, key long, count long")
    counts = parts.groupBy("kind", "key").agg(F.sum("count").alias("count")).checkpoint()
    vocabulary = counts.where("kind = 0").select("key", "count")
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    least = max(1, tokens // MOST_WORDS)
    common = vocabulary.where(F.col("count") >= least).toArrow()
    keys, seen = (column.to_numpy() for column in common.columns)
    order = np.argsort(keys)
    keys, logs = np.append(keys[order], np.iinfo(np.int64).max), np.append(np.log10(seen[order] + 0.5), 0)
    model = train(counts.where("kind = 1").select("key", "count"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, rows = WordHashes(), model.index()
        for batch in batches:
            out: list[list] = [[], [], [], [], [], []]
            for text in texts(batch):
                text = text.lower()
                before, byte = followed(text)
                tokens = words.of([*text.split(), END]).astype(np.int64)
                at = np.searchsorted(keys, tokens)
                found = keys[at] == tokens
                values = (len(tokens), int(found.sum()), float(logs[at[found]].sum()), float(model.scores[rows[before], byte].sum(dtype=float)), len(byte), tokens[~found])
                for column, value in zip(out, values):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), *[pa.array(c) for c in out[:5]], pa.array(out[5], pa.list_(pa.int64()))],
                ["doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "n_bytes", "rare"],
            )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double, n_bytes long, rare array<long>"
    scored = docs.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = (
        scored.select("row", F.explode("rare").alias("key")).join(vocabulary.where(F.col("count") < least), "key")
        .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 0.5)).alias("more_logs"))
    )
    known = F.col("n_known") + F.coalesce("more", F.lit(0))
    base = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + (F.col("n_tokens") - known) * float(np.log10(0.5))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", known.alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (base - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (distinct + 1)))).alias("base_score"),
        "score", (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a fifth of them, by a checksum of doc_id, is held out."""
    return score_documents(read_table(spark, folder, "documents"), "crc32(coalesce(string(doc_id), '')) % 5 = 1")
