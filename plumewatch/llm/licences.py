"""Find licence phrases and notices in texts by their rarest words.

Each template is a list of words.  An index holds its rarest ones with their
positions, rarity being the inverse share of documents that hold the word.  A
text is looked up at those words only: word position less template position
says where the template would start, and there its words are compared one by
one.  A notice counts where enough of its weight is in place and every word of
its key phrase is; a phrase is all key.

A place with at least COVERAGE of the weight holds one of the indexed words,
since those outweigh what may be missing.  So no place is overlooked.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.llm.text import read_table

#: Words are letters and digits; all other ASCII characters separate them.
LETTERS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
COVERAGE = 0.7


class Template(NamedTuple):
    """Words that stand for a licence; those of `key` are never missing."""

    label: str
    words: str
    key: str


#: Phrases that count wherever they stand.
PHRASES = [
    Template("cc-by", "cc by", "cc by"),
    Template("gpl", "general public license", "general public license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
]

#: Usual wordings of licence notices.
NOTICES = [
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-nc", "licensed under the creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("cc-by-sa", "licensed under the creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "hereby granted free of charge"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]


def words_of(text: Column) -> Column:
    """Words of a text with A to Z in lower case; NULL has none."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"{LETTERS}+"), F.lit(0)), F.array().cast("array<string>"))


def rarities(docs: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """How rare each word of the templates is among all documents; never more entries than the templates have words."""
    known = F.array_intersect(words_of(F.col("text")), F.lit(sorted(vocabulary)))
    counts = dict(docs.select(F.explode(F.array_append(known, F.lit(""))).alias("word")).groupBy("word").count().collect())
    rows = counts.get("", 0)
    return {word: math.log(2 + rows / (1 + counts.get(word, 0))) for word in vocabulary}


def indexed(template: Template, rarity: dict[str, float]) -> tuple[list[tuple], list[int]]:
    """The template's words as (place, word, share of the weight, is key), and the places of its rarest words."""
    words, key = template.words.split(), template.key.split()
    at = next(k for k in range(len(words)) if words[k : k + len(key)] == key)
    total = sum(rarity[w] for w in words)
    rows = [(k, w, rarity[w] / total, at <= k < at + len(key)) for k, w in enumerate(words)]
    order = sorted(rows, key=lambda row: (-row[2], row[0]))
    if template.words == template.key:
        return rows, [order[0][0]]
    rare, weight = [], 0.0
    for k, _, share, _ in order:
        rare.append(k)
        weight += share
        if weight > 1 - COVERAGE + 1e-9:
            break
    return rows, rare


def constant(rows: list[tuple], names: list[str]) -> Column:
    return F.array(*[F.struct(*[(F.lit(v) if not isinstance(v, Column) else v).alias(n) for n, v in zip(names, row)]) for row in rows])


def scan_licences(docs: DataFrame, phrases: list[Template] = PHRASES, notices: list[Template] = NOTICES) -> DataFrame:
    """Places of licence phrases and notices in each document: (doc_id, n_words, places).

    A place is (first, label, phrase, share): its first word counted from 0,
    whether a phrase or a notice stands there, and how much of its weight does.
    `first` may be negative for a notice whose beginning is cut off.  Whole texts
    are searched and every place is returned, in order.  NULL and empty texts
    have no words.  Each row is judged by itself, repeated ones too; an empty
    table gives no rows.
    """
    templates = [*phrases, *notices]
    rarity = rarities(docs, {w for t in templates for w in t.words.split()})
    listed, postings = [], {}
    for n, template in enumerate(templates):
        rows, rare = indexed(template, rarity)
        listed.append((template.label, n < len(phrases), constant(rows, ["place", "word", "share", "key"])))
        for k in rare:
            postings.setdefault(rows[k][1], []).append((n, k))
    anchors = sorted(postings)
    # Most texts hold no indexed word at all and are not taken apart.
    held = F.col("text").rlike(f"(?i)(?:^|{BREAK})(?:{'|'.join(anchors)})(?:{BREAK}|$)")
    index = F.create_map(*[c for w in anchors for c in (F.lit(w), constant(postings[w], ["template", "place"]))])
    hits = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(anchors), F.struct(i.alias("at"), w.alias("word")))))
    starts = F.array_distinct(F.flatten(F.transform(hits, lambda hit: F.transform(
        F.element_at(index, hit["word"]), lambda p: F.struct((hit["at"] - p["place"]).alias("first"), p["template"].alias("template"))
    ))))
    compared = lambda s, t: F.aggregate(t["rows"], F.lit(0.0), lambda total, row: total + F.when(
        F.coalesce(F.get("words", s["first"] + row["place"]) == row["word"], F.lit(False)), row["share"]
    ).when(row["key"], -2.0).otherwise(0.0))
    table = constant(listed, ["label", "phrase", "rows"])

    def judged(s: Column) -> Column:
        t = F.element_at(table, s["template"] + 1)
        return F.struct(s["first"].alias("first"), t["label"].alias("label"), t["phrase"].alias("phrase"), F.least(F.lit(1.0), compared(s, t)).alias("share"))

    places = F.filter(F.transform("starts", judged), lambda p: p["share"] >= COVERAGE)
    return (
        docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(f"{LETTERS}+")), F.lit(0)).cast("long").alias("n_words"),
                    F.when(held, words_of(F.col("text"))).alias("words"))
        .withColumn("starts", starts)
        .select("doc_id", "n_words", F.coalesce(F.array_sort(places), F.array().cast("array<struct<first: int, label: string, phrase: boolean, share: double>>")).alias("places"))
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases of each document, the labels found, and how well the best one fits."""
    phrases = F.filter("places", lambda p: p["phrase"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return scan_licences(read_table(spark, folder, "documents")).withColumn("phrases", phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").cast("long").alias("first_word"), F.array_max("phrases.first").cast("long").alias("last_word"),
        labels("phrases").alias("base_labels"), labels("places").alias("labels"),
        F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"),
    )
