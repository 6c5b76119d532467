"""Align the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes.  Sorted by start, with the furthest
end reached so far, they fall into groups: a group ends where the next token
starts at or behind that end, and tokens that overlap stay together.  The last
tokens of a group end at the same byte; how often two ids do so in the whole
corpus tells which ids stand for each other.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.llm.text import read_table, texts
from plumewatch.session import shared_dir

#: How byte-level vocabularies of this kind cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES, CHUNK_ROWS = 1 << 18, 1_000
ADDED = ["n_links", "n_best", "count_sum"]


class ByteTokens:
    """Byte-level BPE from a tokenizer's JSON description."""

    def __init__(self, description: bytes):
        vocabulary = json.loads(description)["model"]["vocab"]
        plain = [b for b in range(256) if chr(b).isprintable() and b != ord(" ")]
        letters = {chr(b): b for b in plain}
        letters |= {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
        ranks = {bytes(map(letters.__getitem__, token)): n for token, n in vocabulary.items() if set(token) <= letters.keys()}
        special = {token["content"].encode() for token in json.loads(description).get("added_tokens", [])}
        ranks = {token: n for token, n in ranks.items() if token not in special}
        self.pieces = [b""] * (1 + max(ranks.values()))
        for token, n in ranks.items():
            self.pieces[n] = token
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(" " + text)


class PieceTokens:
    """SentencePiece model, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        self.pieces = [
            bytes([int(p[3:-1], 16)]) if self.model.is_byte(n) else p.replace("▁", " ").encode() for n, p in enumerate(pieces)
        ]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


def group_sizes(ends: list[np.ndarray], lengths: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each group starts, and how many tokens it has of either tokenizer."""
    end = np.concatenate(ends)
    start = end - np.concatenate(lengths)
    side = np.repeat([0, 1], [len(e) for e in ends])
    order = np.lexsort((side, start))
    start, side = start[order], side[order]
    reached = np.maximum.accumulate(end[order])
    breaks = np.concatenate([[True], start[1:] >= reached[:-1]])[: len(start)]
    group = np.cumsum(breaks) - 1
    return start[breaks], [np.bincount(group[side == k], minlength=int(breaks.sum())) for k in (0, 1)]


def offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())


def aligned(ids: list[list[list[int]]], sizes: list[int], lengths: list[np.ndarray]) -> list[pa.Array]:
    """Columns n_a, n_b, groups and links of several texts, laid end to end."""
    flat = [np.fromiter(chain.from_iterable(side), np.int32) for side in ids]
    spans = [size[n] for size, n in zip(lengths, flat)]
    starts, counts = group_sizes([np.cumsum(s) for s in spans], spans)
    first = pa.array(np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)])), pa.int32())
    listed = [pc.binary_join(pa.ListArray.from_arrays(offsets(n), pa.array(f).cast(pa.string())), ",") for n, f in zip(counts, flat)]
    groups = pc.binary_join(pa.ListArray.from_arrays(first, pc.binary_join_element_wise(*listed, "|")), ";")
    a, b = (f[np.cumsum(n) - 1].astype(np.int64) for n, f in zip(counts, flat))
    return [*(pa.array([len(text) for text in side], pa.int64()) for side in ids), groups, pa.ListArray.from_arrays(first, pa.array((a << 32) + b))]


def aligner(files):
    """The task that turns texts into groups, for two broadcast tokenizer files."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = [kind(file) for kind, file in zip((ByteTokens, PieceTokens), files.value)]
        lengths = [np.array([len(p) for p in t.pieces]) for t in tokenizers]
        for batch in batches:
            done, sizes, ids = 0, [], [[], []]
            for k, text in enumerate(texts(batch)):
                whole = b" " + text
                tokens = [t.encode(text.decode()) if text else [] for t in tokenizers]
                kept = all(b"".join(map(t.pieces.__getitem__, n)) == whole for t, n in zip(tokenizers, tokens))
                sizes.append(len(whole) if kept else 0)
                for side, n in zip(ids, tokens):
                    side.append(n if kept else [])
                if sum(sizes) >= CHUNK_BYTES or k + 1 == batch.num_rows:
                    ready = batch.column("doc_id").slice(done, len(sizes))
                    yield pa.RecordBatch.from_arrays([ready, *aligned(ids, sizes, lengths)], ["doc_id", "n_a", "n_b", "groups", "links"])
                    done, sizes, ids = k + 1, [], [[], []]

    return align


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Groups of tokens over the same bytes: (doc_id, n_a, n_b, groups, links).

    `byte_level` is the JSON file of a byte-level BPE (a), `pieces` a
    SentencePiece model (b); the driver reads both and sends them to the tasks.
    `groups` is written as `a1,a2|b1;a3|b2,b3`, in order.  `links` holds the ids
    that end each group together, as a * 2**32 + b.  Each text is encoded whole,
    with a space before it; names of special tokens in it are ordinary text.
    NULL and empty texts have no tokens, nor have texts that either tokenizer
    changes.  Repeated rows are each aligned.
    """
    files = []
    for path in (byte_level, pieces):
        with open(path, "rb") as file:
            files.append(file.read())
    task = aligner(docs.sparkSession.sparkContext.broadcast(files))
    return docs.select("doc_id", "text").mapInArrow(task, "doc_id long, n_a long, n_b long, groups string, links array<long>")


def count_links(aligned: DataFrame) -> DataFrame:
    """How often two ids end together: (link, count, best).

    `best` marks the most frequent partners of each id of the second tokenizer.
    Of two ids that end together, one's bytes end with the other's.  So there
    are never more links than bytes in both vocabularies, however large the
    corpus is.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count()
    counts = counts.withColumn("b", F.col("link").bitwiseAND(0xFFFFFFFF)).checkpoint()
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("link", "count", (F.col("count") == F.col("most")).alias("best"))


def weigher(table):
    """The task that sums up what the links of each document count in the corpus."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, count, best = table.value
        for batch in (whole.slice(k, CHUNK_ROWS) for whole in batches for k in range(0, whole.num_rows, CHUNK_ROWS)):
            links = batch.column("links")
            at = np.searchsorted(link, links.flatten().to_numpy())
            ends = links.offsets.to_numpy() - links.offsets[0].as_py()
            sums = [np.concatenate([[0], np.cumsum(values[at])]) for values in (best, count)]
            added = [np.diff(ends), *(s[ends[1:]] - s[ends[:-1]] for s in sums)]
            names = [n for n in batch.schema.names if n != "links"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *(pa.array(n, pa.int64()) for n in added)], [*names, *ADDED])

    return weigh


def link_strength(aligned: DataFrame) -> DataFrame:
    """What the links of aligned documents count in all of them.

    Replaces `links` by n_links, n_best (links to a most frequent partner) and
    count_sum.  `aligned` is read twice and should be a written table.
    """
    links = count_links(aligned).toPandas().sort_values("link")
    columns = [links[c].to_numpy(dtype=np.int64) for c in ("link", "count", "best")]
    task = weigher(aligned.sparkSession.sparkContext.broadcast(columns))
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.drop("links").schema]
    return aligned.mapInArrow(task, ", ".join([*kept, *(f"{name} long" for name in ADDED)]))


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the two public tokenizers agree on each document, with a digest of its groups.

    `tokenizers` is the folder of their files, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    path = f"{shared_dir(spark)}/aligned-{uuid.uuid4().hex}"
    groups = align_tokens(read_table(spark, folder, "documents"), f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    groups.select("doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links").write.parquet(path)
    return link_strength(spark.read.parquet(path)).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
    )
