"""Licence phrases against a search word by word.  All texts are made up for the tests."""

import random
import re

import pytest

from plumewatch.llm import licences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(licences.UPPER, licences.LOWER)
PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


def texts():
    rng = random.Random(2)
    parts = ["CC BY", "cc-by 4.0", "General Public License", "all rights", "reserved", "All rights reserved.", "cc", "by", "über", "K", "ccby", "words", "x1", "\n", "éall rights reserved"]
    return [None, "", "--", "all rights reserved " * 3000] + [" ".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(200)]


def places(text):
    words = WORD.findall((text or "").translate(LOWER))
    found = [(k, label) for k in range(len(words)) for phrase, label in PHRASES.items() if tuple(words[k : k + len(phrase)]) == phrase]
    return len(words), found


def test_phrases_equal_a_word_by_word_search(spark, tmp_path):
    rows = [(k, t, 1) for k, t in enumerate(texts())]
    spark.createDataFrame(rows, "doc_id long, text string, words int").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in licences.document_licences(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for k, text, _ in rows:
        n, found = places(text)
        at = [p for p, _ in found]
        want = (n, len(found), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in found})))
        assert (got[k].n_words, got[k].n_base, got[k].first_word, got[k].last_word, got[k].base_labels) == want, text[:80]
        assert set(want[4].split(",")) - {""} <= set(got[k].labels.split(",")) and 0 <= got[k].score <= 1


@pytest.mark.parametrize("text, label", [
    ("Released under the MIT License.", "mit"),
    ("Licensed under the Apache License, Version 2.0 (the \"License\")", "apache-2.0"),
    ("Permission is hereby granted, free of charge, to any one obtaining a copy of these software and documentation files", "mit"),
    ("Get an MIT degree and a license", None),
    ("the source code and binary data of the following conditions", None),
])
def test_notices_need_their_key_and_most_of_their_words(spark, text, label):
    docs = spark.createDataFrame([(1, text), (1, text)] + [(k, "under the version of any person") for k in range(2, 30)], "doc_id long, text string")
    found = [[p.label for p in r.places] for r in licences.scan_licences(docs).where("doc_id = 1").collect()]
    assert found == [[label] if label else []] * 2


def test_no_documents(spark):
    assert licences.scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
