"""Token alignment against a plain walk over both token sequences."""

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from plumewatch.llm import token_alignment

FILES = [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def texts():
    """Made-up texts, some with odd characters."""
    rng = random.Random(4)
    words = ["the", "valve", "über", "данные", "x=1;", "  ", "\n\n", "don't", "2025", "🙂", "é", " ", " ", "\x00", "<s>", "<|endoftext|>", "漢字", "aaaaaaa", "\t"]
    made = ["".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randrange(1, 80))) for _ in range(150)]
    return [None, "", " ", "a", "holds ▁ itself", "same text", "same text", "x" * 50_000, " " * 20_000, *made]


@pytest.fixture(scope="module")
def aligned(spark):
    rows = [(k, t, "clash") for k, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string").repartition(3)
    return token_alignment.align_tokens(docs, *FILES).cache()


def walk(a, b):
    """Groups of (id, length) sequences, cut wherever both have reached the same byte."""
    groups, x, y, reached = [], [], [], [0, 0]
    a, b = list(a), list(b)
    while a or b:
        k = 0 if reached[0] <= reached[1] and a else 1
        token, length = (a, b)[k].pop(0)
        (x, y)[k].append(token)
        reached[k] += length
        if reached[0] == reached[1]:
            groups.append((x, y))
            x, y = [], []
    return groups


def test_groups_equal_a_walk_over_both_sequences(aligned):
    reference = Tokenizer.from_file(FILES[0])
    reference.encode_special_tokens = True
    with open(FILES[0], "rb") as a, open(FILES[1], "rb") as b:
        first, second = token_alignment.ByteTokens(a.read()), token_alignment.PieceTokens(b.read())
    rows = aligned.collect()
    parse = lambda group: tuple([int(n) for n in side.split(",")] for side in group.split("|"))
    got = {r.doc_id: [parse(g) for g in r.groups.split(";") if g] for r in rows}
    assert all((r.n_a, r.n_b) == tuple(sum(len(g[k]) for g in got[r.doc_id]) for k in (0, 1)) for r in rows)
    for k, text in enumerate(texts()):
        ids = [reference.encode(" " + text, add_special_tokens=False).ids, second.model.encode(text)] if text else [[], []]
        pieces = [[t.pieces[n] for n in side] for t, side in zip((first, second), ids)]
        whole = [b"".join(p) == (" " + (text or "")).encode() for p in pieces]
        want = walk(*[[(n, len(p)) for n, p in zip(side, parts)] for side, parts in zip(ids, pieces)]) if all(whole) else []
        assert got[k] == want, repr(text)[:80]
    assert got[4] == [] and got[5] == got[6] != []


def test_links_are_counted_over_all_documents(aligned):
    ends = lambda group: tuple(int(side.split(",")[-1]) for side in group.split("|"))
    links = {r.doc_id: [ends(g) for g in r.groups.split(";") if g] for r in aligned.collect()}
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    got = {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in token_alignment.link_strength(aligned).collect()}
    assert got == {
        k: (len(pairs), sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs)) for k, pairs in links.items()
    }


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.link_strength(token_alignment.align_tokens(empty, *FILES)).count() == 0


def test_summary_of_a_folder(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (2, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(token_alignment.document_alignments(spark, str(tmp_path)).collect())
    assert rows[0] == rows[1] and rows[0].n_links == rows[0].n_groups == 2 and rows[0].count_sum == 4
    assert tuple(rows[2]) == (2, 0, 0, 0, 0, 0, 0, "")
