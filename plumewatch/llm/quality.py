"""Grade documents by ordinal regression on rated texts.

A cumulative-link model shares one weight per hashed text feature between all
grades and separates neighbouring grades by ordered thresholds:
P(grade >= k) = logistic(score - threshold_k).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.llm.text import CACHED_WORDS, read_table, texts

FEATURES = 1 << 18
ENDING = re.compile(rb"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]{2,}$")
TRAINING_ROWS = 8_000
LEAST_DEVIATION = 5.0
STEPS = 300
RATE = 0.1
PENALTY = 2e-5
#: Toxic texts are the lowest grade, poor ones the next, good ones the highest.
GRADE = "CASE WHEN toxic = 1 THEN 0 WHEN quality = 0 THEN 1 ELSE 2 END"


class FeatureCodes(dict):
    """Feature numbers of a text: its words, their runs of closing marks, its repetition.

    The cache holds the first two of a word packed into one number.
    """

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        end = ENDING.search(word)
        code = xxhash.xxh3_64_intdigest(word) % FEATURES
        self[word] = value = code | (xxhash.xxh3_64_intdigest(end[0], 1) % FEATURES if end else code) << 32
        return value

    def of(self, text: bytes) -> np.ndarray:
        """Distinct features of a text."""
        words = text.lower().split()
        codes = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        # One feature for each tenth of the words that repeats the one before, so that
        # all texts with much repetition share some, however far each of them goes.
        repeats = int(10 * (codes[1:] == codes[:-1]).sum() / max(1, len(codes)))
        return np.unique(np.concatenate([codes & 0xFFFFFFFF, codes >> 32, FEATURES - 1 - np.arange(repeats)]))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for each score and each grade k from 1."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))


def fit(features: list[np.ndarray], grades: np.ndarray, levels: int) -> OrdinalModel:
    """Maximise the penalised likelihood by Adam on all rows at once.

    Only features that tell of a low or a high grade get a weight: those whose
    texts' mean grade is LEAST_DEVIATION standard errors off the overall mean,
    which chance hardly does.  A short text or one in a rare language, which has
    few features, is so graded by the thresholds and not taken for a poor one.
    Without rows all grades get the same probability.
    """
    thresholds = np.log(np.arange(1, levels) / np.arange(levels - 1, 0, -1))
    model = OrdinalModel(np.zeros(FEATURES), thresholds)
    if not len(grades):
        return model
    at, lengths = np.concatenate(features), np.array([len(f) for f in features])
    row = np.repeat(np.arange(len(grades)), lengths)
    off = np.bincount(at, (grades - grades.mean())[row], FEATURES)
    telling = np.abs(off) > LEAST_DEVIATION * (grades.std() + 1e-9) * np.sqrt(np.bincount(at, minlength=FEATURES))
    row, at = row[telling[at]], at[telling[at]]
    # Thresholds stay in order as a first one and the logarithms of the gaps.
    params = np.concatenate([model.weights, thresholds[:1], np.log(np.diff(thresholds))])
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        model.weights, gaps = params[:FEATURES], np.exp(params[FEATURES + 1 :])
        model.thresholds = params[FEATURES] + np.concatenate([[0], np.cumsum(gaps)])
        scores = np.bincount(row, model.weights[at], len(grades))
        tails = np.column_stack([np.ones(len(grades)), model.tails(scores), np.zeros(len(grades))])
        upper, lower = np.take_along_axis(tails, grades[:, None], 1)[:, 0], np.take_along_axis(tails, grades[:, None] + 1, 1)[:, 0]
        chance = np.maximum(upper - lower, 1e-12)
        by_score = upper + lower - 1
        by_threshold = np.zeros(levels + 1)
        np.add.at(by_threshold, grades, upper * (1 - upper) / chance)
        np.add.at(by_threshold, grades + 1, -lower * (1 - lower) / chance)
        later = np.cumsum(by_threshold[1:levels][::-1])[::-1]
        slope = np.concatenate([np.bincount(at, by_score[row], FEATURES), later[:1], later[1:] * gaps]) / len(grades)
        slope[:FEATURES] += PENALTY * model.weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        params = params - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    gaps = np.exp(params[FEATURES + 1 :])
    return OrdinalModel(params[:FEATURES], params[FEATURES] + np.concatenate([[0], np.cumsum(gaps)]))


def train(docs: DataFrame, ratings: DataFrame, levels: int = 3, rows: int = TRAINING_ROWS) -> OrdinalModel:
    """Fit on at most `rows` rated documents, picked by a hash of their doc_id.

    Takes docs (doc_id, text) and ratings (doc_id, grade from 0 to levels - 1);
    ratings with a NULL are left out.
    """
    picked = ratings.dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(rows)
    rated = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = FeatureCodes()
        for batch in batches:
            packed = [codes.of(text).astype(np.int32).tobytes() for text in texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary()), batch.column("grade")], ["doc_id", "features", "grade"])

    sample = sorted(rated.mapInArrow(extract, "doc_id long, features binary, grade int").collect())
    return fit([np.frombuffer(r.features, np.int32) for r in sample], np.array([r.grade for r in sample], int), levels)


def grade_documents(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Expected grade and the probability of the highest one: (doc_id, expected_grade, top_probability).

    NULL and empty texts have no features and get what the thresholds alone say.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = FeatureCodes()
        for batch in batches:
            scores = np.array([model.weights[codes.of(text)].sum() for text in texts(batch)])
            tails = model.tails(scores)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])],
                ["doc_id", "expected_grade", "top_probability"],
            )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, expected_grade double, top_probability double")


def graded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    ratings = read_table(spark, folder, "labels").dropna(subset=["quality", "toxic"]).select("doc_id", F.expr(GRADE).alias("grade"))
    model = train(read_table(spark, folder, "documents"), ratings)
    return grade_documents(docs, model).withColumn("keep", F.col("top_probability") >= 0.5)


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's grade, learned from the labelled ones, and whether it is kept."""
    return graded(spark, read_table(spark, folder, "documents"), folder)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are most likely of the highest grade, with all of their columns.

    Of rows that share a doc_id all go if one is poor.  Rows with a NULL id
    stay, NULL and empty texts get what the thresholds alone say, and an empty
    table stays empty.
    """
    poor = graded(spark, docs, folder).where("NOT keep").select("doc_id").distinct()
    return docs.alias("d").join(poor.alias("p"), F.col("d.doc_id") == F.col("p.doc_id"), "left_anti")
