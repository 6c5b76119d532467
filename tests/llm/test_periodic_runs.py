"""Periodic runs against trying every period at every word."""

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from plumewatch.llm import periodic_runs


def brute_force(words):
    """All maximal stretches per period; of equal stretches the smallest period counts."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for k in range(period, len(words) + 1):
            if k == len(words) or words[k] != words[k - period]:
                if k - start >= max(6, 4 * period):
                    found.setdefault((start, k), period)
                start = k - period + 1
    return sorted((s, e, p) for (s, e), p in found.items())


def made_up(rng):
    out = []
    while len(out) < rng.randrange(1, 300):
        part = [rng.choice("abcde" if rng.random() < 0.5 else "ab") for _ in range(rng.randrange(1, 12))]
        out += part * rng.choice([1, 1, 2, 4, 5, 9, 30])
    return [w.encode() for w in out]


def test_runs_equal_brute_force():
    rng = random.Random(1)
    documents = [made_up(rng) for _ in range(400)] + [[], [b"a"], [b"a"] * 5, [b"a"] * 6, [b"a"] * 3000, [b"a", b"b"] * 700]
    rng.shuffle(documents)
    for chunk in (documents[:200], documents[200:], documents[:1]):
        for words, runs in zip(chunk, periodic_runs.find_runs(chunk)):
            assert [tuple(r) for r in runs.tolist()] == brute_force(words)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from([b"x", b"y", b"z"]), max_size=60), max_size=4))
def test_runs_of_short_texts(documents):
    assert [[tuple(r) for r in runs.tolist()] for runs in periodic_runs.find_runs(documents)] == list(map(brute_force, documents))


def test_common_length_in_a_grammar():
    rng = np.random.default_rng(3)
    words = np.concatenate([np.tile(rng.integers(0, 4, 50), 20), rng.integers(0, 4, 500), [9]])
    levels = periodic_runs.recompress(words)
    x, y = np.sort(rng.integers(0, len(words), (2, 3000)), axis=0)
    x, y = x[x < y], y[x < y]
    want = [next(k for k in range(len(words)) if words[i + k : i + k + 1] != words[j + k : j + k + 1]) for i, j in zip(x, y)]
    assert periodic_runs.common_length(levels, x, y).tolist() == want


def test_digests_and_collapsed_texts(spark):
    rows = [(1, "say  a b a b a b a b a end", 5), (2, None, 5), (3, "", 5), (3, "", 5), (4, "plain\ttext", 5), (5, "w " * 400_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    collapsed = {r.doc_id: r.collapsed for r in periodic_runs.collapse_runs(docs).collect()}
    assert collapsed == {1: "say a b end", 2: "", 3: "", 4: "plain text", 5: "w"}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = sorted(map(tuple, periodic_runs.run_digests(docs).collect()), key=lambda r: r[0])
    assert got[0] == (1, 1, 1, 9, 2, 4500, sha("1,9,2\n"), sha("say a b end"))
    assert got[1] == (2, 0, None, None, None, None, sha(""), sha("")) and got[2] == got[3]
    assert got[5][:6] == (5, 1, 0, 400_000, 1, 400_000_000)
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
