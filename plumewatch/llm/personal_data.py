"""Find personal data by patterns and a skip-chain random field over each document.

Patterns find what is written in full.  The field then labels the other numbers:
neighbouring mentions depend on each other, and so do distant ones that share
their last digits, so a phone number found once is also found where its country
code is missing.  Shapes, neighbours and agreement are counted over the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.llm.text import read_table
from plumewatch.session import shared_dir

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
DIGITS = re.compile(r"[0-9]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Other numbers that may stand for one of the above.
NUMBER = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9]){6,}")
COMMON_DIGITS = 7
ROUNDS = 10
Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of everything the patterns find, in order."""
    found: list[Span] = []
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            end = domain.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    if DIGITS.search(text):
        found += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for kind, pattern, least, most in ((2, CARD, 12, 19), (3, PHONE, 9, 15)):
            for m in pattern.finditer(text):
                digits = "".join(DIGITS.findall(m[0]))
                if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                    found.append((m.start(), kind, m.end()))
    return sorted(found)


@dataclass
class Mentions:
    """A document's spans and open numbers in order, as nodes of the field."""

    nodes: list[Span]
    shapes: list[str]
    links: list[tuple[int, int]]


def mentions(text: str, base: list[Span]) -> Mentions:
    """Nodes with kind NONE are numbers that no pattern took."""
    ends, open_numbers = 0, []
    taken = iter([*base, (len(text) + 1, 0, len(text) + 1)])
    start, _, stop = next(taken)
    for m in NUMBER.finditer(text):
        while start < m.end():
            ends = max(ends, stop)
            start, _, stop = next(taken)
        if m.start() >= ends:
            open_numbers.append((m.start(), NONE, m.end()))
    nodes = sorted([*base, *open_numbers])
    last: dict[str, int] = {}
    links, shapes = [], []
    for k, (start, _, end) in enumerate(nodes):
        digits = "".join(DIGITS.findall(text[start:end]))
        marks = "".join(sorted(set(re.sub(r"[0-9A-Za-z]", "", text[start:end]))))
        shapes.append(f"{min(len(digits), 20)}{marks[:4]}")
        key = digits[-COMMON_DIGITS:] if len(digits) >= COMMON_DIGITS else text[start:end].lower()
        # Each mention is linked to the one before, so that links grow with mentions.
        if key in last:
            links.append((last[key], k))
        last[key] = k
    return Mentions(nodes, shapes, links)


@dataclass
class Field:
    """Potentials as logarithms: by shape, between neighbours and between similar mentions."""

    shapes: dict[str, np.ndarray]
    chain: np.ndarray
    skip: np.ndarray


def label(found: Mentions, field: Field) -> np.ndarray:
    """Most likely kind of each node, by loopy belief propagation; found kinds stay."""
    count = len(found.nodes)
    own = np.zeros((count, NONE + 1))
    for k, (_, kind, _) in enumerate(found.nodes):
        own[k] = field.shapes.get(found.shapes[k], 0) if kind == NONE else np.where(np.arange(NONE + 1) == kind, 0, -50)
    pairs = [(k, k + 1) for k in range(count - 1)] + found.links
    a, b = np.array(pairs).T
    potential = np.stack([field.chain] * (count - 1) + [field.skip] * len(found.links))
    ahead = back = np.zeros((len(pairs), NONE + 1))
    normal = lambda m: m - np.logaddexp.reduce(m, axis=1, keepdims=True)
    for _ in range(ROUNDS):
        belief = own.copy()
        np.add.at(belief, b, ahead)
        np.add.at(belief, a, back)
        ahead, back = (
            normal(np.logaddexp.reduce((belief[a] - back)[:, :, None] + potential, axis=1)),
            normal(np.logaddexp.reduce((belief[b] - ahead)[:, None, :] + potential, axis=2)),
        )
    belief = own.copy()
    np.add.at(belief, b, ahead)
    np.add.at(belief, a, back)
    return belief.argmax(axis=1)


def added_spans(text: str, base: list[Span], field: Field) -> list[Span]:
    """Numbers that the field takes for personal data because of a similar mention."""
    found = mentions(text, base) if base else None
    if not found or not any(found.nodes[k][1] == NONE for pair in found.links for k in pair):
        return []
    linked = {k for pair in found.links for k in pair}
    kinds = label(found, field)
    return [(start, int(kinds[k]), end) for k, (start, kind, end) in enumerate(found.nodes) if kind == NONE and k in linked and kinds[k] != NONE]


def count_field(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often shapes, neighbours and similar mentions go with which kinds."""
    seen: Counter = Counter()
    for batch in batches:
        for text in batch.column("text").to_pylist():
            if text and DIGITS.search(text):
                found = mentions(text, pattern_spans(text))
                kinds = [kind for _, kind, _ in found.nodes]
                seen.update(("shape", shape, kind) for shape, kind in zip(found.shapes, kinds))
                seen.update(("chain", str(a), b) for a, b in zip(kinds, kinds[1:]))
                seen.update(("skip", str(kinds[a]), kinds[b]) for a, b in found.links)
    if seen:
        part, given, kind = zip(*seen)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(given), pa.array(kind, pa.int32()), pa.array(list(seen.values()), pa.int64())], ["part", "given", "kind", "count"])


def fit_field(docs: DataFrame) -> Field:
    """Potentials from counts over all documents, with one added to each.

    Similar mentions that no pattern found are the question, not evidence, so
    agreement is counted between found ones only.
    """
    counts = docs.select("text").mapInArrow(count_field, "part string, given string, kind int, count long").groupBy("part", "given", "kind").agg(F.sum("count").alias("count"))
    shapes: dict[str, np.ndarray] = {}
    tables = {"chain": np.ones((NONE + 1, NONE + 1)), "skip": np.ones((NONE + 1, NONE + 1))}
    for part, given, kind, count in counts.collect():
        if part == "shape":
            shapes.setdefault(given, np.ones(NONE + 1))[kind] += count
        elif part == "chain" or NONE not in (int(given), kind):
            tables[part][int(given), kind] += count
    agree = np.log1p(np.trace(tables["skip"]))
    chain = np.log(tables["chain"] / tables["chain"].sum(axis=0) / tables["chain"].sum(axis=1)[:, None] * tables["chain"].sum())
    return Field({shape: np.log(n / n.sum()) for shape, n in shapes.items()}, chain, agree * np.eye(NONE + 1) * (np.arange(NONE + 1) < NONE))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All personal data of each text: (doc_id, base, spans).

    Both are arrays of (start, kind, end) in code points, end exclusive, in order;
    `base` holds what the patterns find and `spans` what the field adds as well.
    NULL and empty texts have none.
    """
    shared_dir(docs.sparkSession)
    field = fit_field(docs)
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = lambda spans: [{"start": s, "kind": k, "end": e} for s, k, e in spans]
        for batch in batches:
            base = [pattern_spans(text or "") for text in batch.column("text").to_pylist()]
            every = [sorted(b + added_spans(text, b, field)) if b else b for text, b in zip(batch.column("text").to_pylist(), base)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(named, base), span), pa.array(map(named, every), span)], ["doc_id", "base", "spans"]
            )

    kind = "array<struct<start:int,kind:int,end:int>>"
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id long, base {kind}, spans {kind}")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document as counts, a digest and a list of spans."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = {k})) AS long)").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
