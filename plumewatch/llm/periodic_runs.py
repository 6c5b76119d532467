"""Find stretches of text that repeat with a period, and keep one period of each.

A run is a stretch in which words `period` apart are the same, at least four
periods long.  Whatever its place, it holds four neighbouring points of the grid
of its period's multiples, and the words there are equal.  Such points are the
candidates.  How far each extends is read off a grammar of the text, made by
recompression (Jez, 2013): in turns, repeated symbols become one symbol with a
count and pairs of symbols become one.  Equal passages get equal symbols, so
two places are compared in steps that double, up the grammar and down again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumewatch.llm.text import STEP, mix, texts

PERIODS = 4
LEAST_WORDS = 6
CHUNK_WORDS = 200_000


class Level(NamedTuple):
    """Blocks of one repeated symbol: where they start and end, the symbol and its length in words."""

    start: np.ndarray
    end: np.ndarray
    symbol: np.ndarray
    unit: np.ndarray


def recompress(words: np.ndarray) -> list[Level]:
    """Levels of the grammar, until no symbol occurs twice."""
    levels, symbols, names = [], words.astype(np.int64), int(words.max()) + 1
    start = np.arange(len(words))

    def renamed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """New symbols, equal where both parts are."""
        nonlocal names
        found, place = np.unique(left * (1 + int(right.max(initial=0))) + right, return_inverse=True)
        names += len(found)
        return names - len(found) + place

    while True:
        end = np.concatenate([start[1:], [len(words)]])
        first = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
        last = np.concatenate([first[1:], [len(symbols)]]) - 1
        levels.append(Level(start[first], end[last], symbols[first], (end - start)[first]))
        symbols, start, times = symbols[first], start[first], last - first + 1
        many = times > 1
        symbols[many] = renamed(symbols[many], times[many])
        if len(np.unique(symbols)) == len(symbols):
            return levels
        # Every symbol is a left or a right one in this turn, so pairs never overlap.
        right = mix((symbols + len(levels) * names).astype(np.uint64) * STEP) & np.uint64(1) == 1
        pair = np.flatnonzero(~right[:-1] & right[1:])
        symbols[pair] = renamed(symbols[pair], symbols[pair + 1])
        symbols, start = np.delete(symbols, pair + 1), np.delete(start, pair + 1)


def mirrored(levels: list[Level], size: int) -> list[Level]:
    """The same grammar read backwards."""
    return [Level(size - v.end[::-1], size - v.start[::-1], v.symbol[::-1], v.unit[::-1]) for v in levels]


def common_length(levels: list[Level], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Number of equal words from each x and y on; the text ends in a word of its own."""
    begin, x, y = x, x.copy(), y.copy()
    active = np.arange(len(x))
    while len(active):
        for level in [*levels, *levels[-2::-1]]:
            p, q = x[active], y[active]
            i, j = (np.searchsorted(level.start, at, "right") - 1 for at in (p, q))
            unit = level.unit[i]
            same = (level.symbol[i] == level.symbol[j]) & ((p - level.start[i]) % unit == 0) & ((q - level.start[j]) % unit == 0)
            step = np.where(same, np.minimum(level.end[i] - p, level.end[j] - q), 0)
            x[active] += step
            y[active] += step
        words = levels[0]
        i, j = (np.searchsorted(words.start, at[active], "right") - 1 for at in (x, y))
        active = active[words.symbol[i] == words.symbol[j]]
    return x - begin


def grid_candidates(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Multiples of each period from which four neighbouring grid points hold the same word."""
    places, periods = [], []
    for period in range(1, longest // PERIODS + 1):
        grid = words[::period]
        at = np.flatnonzero(grid[1:] == grid[:-1])
        at = at[: -(PERIODS - 2)][at[PERIODS - 2 :] == at[: -(PERIODS - 2)] + PERIODS - 2]
        if len(at):
            places.append(at * period)
            periods.append(np.full(len(at), period))
    return (np.concatenate(places), np.concatenate(periods)) if places else (np.zeros(0, int), np.zeros(0, int))


def runs_at(words: np.ndarray, place: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Runs through the candidates: rows of (start, end, period), each once with its smallest period."""
    size = len(words)
    levels = recompress(words)
    back = mirrored(levels, size)
    found = []
    while len(place):
        # Of neighbours on one grid only the first is extended, as it mostly covers the others.
        leads = np.concatenate([[True], (period[1:] != period[:-1]) | (place[1:] != place[:-1] + period[1:])])
        p, q = place[leads], period[leads]
        start = p - common_length(back, size - p - q, size - p)
        end = p + q + common_length(levels, p, p + q)
        found.append(np.stack([start, end, q], axis=1))
        lead = np.cumsum(leads) - 1
        left = ~leads & (place >= (end - q)[lead])
        place, period = place[left], period[left]
    runs = np.concatenate(found)
    length = runs[:, 1] - runs[:, 0]
    runs = runs[length >= np.maximum(LEAST_WORDS, PERIODS * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[: len(runs)]]


def find_runs(documents: list[list[bytes]]) -> list[np.ndarray]:
    """Runs of each document: rows of (start, end, period) by start, then period."""
    sizes = np.array([len(d) for d in documents])
    names = pa.array([w for d in documents for w in d], pa.binary()).dictionary_encode().indices.to_numpy()
    nothing = np.zeros((0, 3), np.int64)

    def joined(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen documents with a word of its own before, between and behind them, and where each starts."""
        ends = np.cumsum(sizes)
        parts, own = [], len(names)
        for n, d in enumerate(chosen):
            parts += [[own + n], names[ends[d] - sizes[d] : ends[d]]]
        starts = np.cumsum(sizes[chosen] + 1) - sizes[chosen]
        return np.concatenate([*parts, [own + len(chosen)]]).astype(np.int64), starts

    every = np.arange(len(documents))
    words, starts = joined(every)
    place, period = grid_candidates(words, int(sizes.max(initial=0)))
    if not len(place):
        return [nothing] * len(documents)
    owner = np.searchsorted(starts, place, "right") - 1
    inside = (owner >= 0) & (place + (PERIODS - 1) * period < (starts + sizes)[owner])
    place, period, owner = place[inside], period[inside], owner[inside]
    chosen = np.unique(owner)
    if not len(chosen):
        return [nothing] * len(documents)
    words, moved = joined(chosen)
    at = np.searchsorted(chosen, owner)
    runs = runs_at(words, place - starts[owner] + moved[at], period)
    owner = np.searchsorted(moved, runs[:, 0], "right") - 1
    runs[:, :2] -= moved[owner][:, None]
    cuts = np.searchsorted(chosen[owner], every)
    order = np.lexsort((runs[:, 2], runs[:, 0], owner))
    return np.split(runs[order], cuts[1:])


def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        waiting, n_words, done = [], 0, 0
        for k, text in enumerate(texts(batch)):
            waiting.append(text.split())
            n_words += len(waiting[-1])
            if n_words < CHUNK_WORDS and k + 1 < batch.num_rows:
                continue
            listed, kept = [], []
            for words, runs in zip(waiting, find_runs(waiting)):
                gone = np.zeros(len(words), bool)
                for start, end, period in runs.tolist():
                    gone[start + period : end] = True
                listed.append([{"start": s, "length": e - s, "period": p} for s, e, p in runs.tolist()])
                kept.append(b" ".join(w for w, out in zip(words, gone.tolist()) if not out) if len(runs) else b" ".join(words))
            runs = pa.array(listed, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])))
            ids = batch.column("doc_id").slice(done, len(waiting))
            yield pa.RecordBatch.from_arrays([ids, runs, pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])
            waiting, n_words, done = [], 0, k + 1


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of each document, and its text with one period of each: (doc_id, runs, collapsed).

    A run (start, length, period) is counted in words from 0 and is as long as
    its period holds.  It has six words and four periods at least, and its
    period is the smallest one.  Of every run the words behind the first period
    go; the rest is joined by one space.  NULL and empty texts have no runs and
    collapse to an empty text.  Each row is judged by itself, repeated ones too.
    """
    return docs.select("doc_id", "text").mapInArrow(
        collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its longest one, and digests of all runs and of the collapsed text.

    Of runs of the same length the first counts as longest; without runs its
    columns are NULL.
    """
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"]))), 1)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    first = F.when(F.size("runs") > 0, longest)
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), first.alias("run"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", F.col("run.start").alias("start"), (-F.col("run.col1")).alias("length"), F.col("run.period").alias("period"),
        F.expr("(-run.col1 * 1000) div run.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
