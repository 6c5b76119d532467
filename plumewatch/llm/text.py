"""Words and word-sequence hashes shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
STEP = np.uint64(0x9E3779B97F4A7C15)
CACHED_WORDS = 400_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words; NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


class WordHashes(dict):
    """64-bit hash of each word, remembered for the words a task has seen."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter hashes evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of `length` consecutive words."""
    n = len(hashes) - length + 1
    out = hashes[:n].copy()
    for k in range(1, length):
        out *= STEP
        out += hashes[k : k + n]
    return mix(out)


def shingles(hashes: np.ndarray) -> np.ndarray:
    """Hashes of the five-word shingles in text order; a shorter text is one shingle."""
    if not len(hashes):
        return hashes
    return sequence_hashes(hashes, min(SHINGLE_WORDS, len(hashes)))


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """UTF-8 bytes of each text, NULL as empty."""
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""
