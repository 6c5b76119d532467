"""Corpus operators against brute force on small rows.

All texts, pages and vectors below are made up for the tests.
"""

import itertools
import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plumewatch.llm import (
    decontamination, extraction, language_model, mixing, near_duplicates, nearest, personal_data, quality, ranks, repeats, sharding,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def texts():
    """Random texts with exact and near copies, shared passages, odd and missing ones."""
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else "w%d" % rng.randrange(5000)
    passage = [word() for _ in range(40)]
    out = [None, "", " \t\n", "one", "two words", "a b c d", "a b c d", "word " * 3000, "x y z\x0bq"]
    for k in range(60):
        words = [word() for _ in range(rng.choice([6, 30, 90, 150, 400]))]
        out.append(" ".join(words))
        if k % 3 == 0:
            changed = list(words)
            for _ in range(len(words) // 40):
                changed[rng.randrange(len(words))] = "changed"
            out += [" ".join(changed), " ".join(words)]
        if k % 4 == 0:
            out.append(" ".join([*words[:9], *passage, *words[9:]]))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, ["en", "de", None][k % 3], [None, "a", "b", "a"][k % 4], 0) for k, t in enumerate(texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def split(text):
    return (text or "").encode().split()


def shingle_set(text):
    words = split((text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_equal_all_pairs(docs):
    sets = {r.doc_id: shingle_set(r.text) for r in docs.collect()}
    group = {k: k for k in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if g == old else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.similar_documents(docs).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in sets}


def test_crowd_named_after_the_centre_of_a_pair_is_compared(spark):
    words = ["w%d" % k for k in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join([*words, "more"]))] + [(k, "text %d stands for itself" % k) for k in range(3, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = docs.mapInArrow(near_duplicates.sign, near_duplicates.SIGNED).select("set_id", F.col("doc_id").alias("first_doc")).cache()
    names = {r.first_doc: r.set_id for r in sets.collect()}
    centre, alike = min(names.values()), {names[1], names[2]}
    assert centre not in alike
    pairs = spark.createDataFrame([(s, s, centre, centre) for s in alike], "set_id long, component long, centre long, centre_component long")
    crowded = spark.createDataFrame([(2**63 - 1, s, s) for s in (centre, *alike)], "key long, set_id long, component long")
    cells = near_duplicates.around_centres(pairs, near_duplicates.FOUND, near_duplicates.SEEKS).unionByName(near_duplicates.across_crowds(crowded))
    assert [{r.a, r.b} for r in near_duplicates.verified_links(docs, sets, cells).collect()] == [alike]


def test_pairs_at_the_bound_are_found_in_large_groups(spark, monkeypatch):
    texts = [" ".join(f"p{k}w{n}" for n in range(34)) + "".join(f" {side}{n}" for n in range(5)) for k in range(1500) for side in "xy"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    compare, calls = near_duplicates.verified_links, []

    def none_at_first(*args):
        calls.append(args)
        return compare(*args).where(F.lit(len(calls) > 1))

    monkeypatch.setattr(near_duplicates, "verified_links", none_at_first)
    monkeypatch.setattr(near_duplicates, "LARGE_GROUP", 1)
    groups = near_duplicates.similar_documents(docs)
    assert groups.where("component_id != doc_id - doc_id % 2").count() == 0


def test_texts_of_one_template_are_compared_in_proportion(spark, monkeypatch):
    # three of ten words are a text's own, so that no two are similar
    template = [f"t{n}" for n in range(70)]
    compare, sent = near_duplicates.verified_links, []

    def counted(docs, sets, placed):
        sent[-1] += placed.count()
        return compare(docs, sets, placed)

    monkeypatch.setattr(near_duplicates, "verified_links", counted)
    for size in (400, 1600):
        sent.append(0)
        rows = [(k, " ".join([*template, *(f"own{k}x{n}" for n in range(30))])) for k in range(size)]
        groups = near_duplicates.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
        assert groups.where("component_id = doc_id").count() == size
    assert sent[1] <= 4.4 * sent[0]


def test_repeats_equal_a_set_of_seen_windows(docs):
    seen, want = set(), {}
    for r in sorted(docs.collect()):
        words, gone = split(r.text), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        want[r.doc_id] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    assert {r[0]: tuple(r[1:]) for r in repeats.remove_repeats(docs).collect()} == want


def seen_windows(rows):
    """Words each (doc_id, text) loses, by going through all windows in order."""
    seen, lost = set(), {}
    for doc_id, text in sorted(rows):
        words, gone = text.split(), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone.update(range(k, k + 20) if window in seen else ())
            seen.add(window)
        lost[doc_id] = len(gone)
    return lost


@pytest.mark.parametrize("parts", [1, 4, 30])
def test_a_very_common_passage_is_kept_once(spark, parts):
    rng = random.Random(parts)
    words = lambda n: ["w%d" % rng.randrange(10**6) for _ in range(n)]
    line, passage = words(12), words(35)
    rows = []
    for k in range(120):
        around = words(30)
        middle = [line, passage, line + passage, passage + line + passage][k % 4]
        rows.append((997 * k % 120, " ".join([*around[: k % 30], *middle, *around[k % 30 :]])))
    rows += [(k, rows[0][1]) for k in range(200, 220)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(parts))
    assert {r.doc_id: r.n_removed for r in got.collect()} == seen_windows(rows)


def test_of_equal_passages_in_a_batch_one_goes_on():
    line, passage = [[f"{kind}{k}" for k in range(n)] for kind, n in (("l", 12), ("p", 60))]
    texts = [" ".join([f"a{k}", *passage]) for k in range(50)] + [" ".join([*(f"{k}b{n}" for n in range(20)), *line, *(f"{k}c{n}" for n in range(20))]) for k in range(50)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(100)), "text_id": list(range(100)), "text": texts})
    rows = pd.concat([b.to_pandas() for b in repeats.seed_runs(iter([batch]))])
    assert rows["seed"].value_counts().max() <= 2
    assert rows["known"].sum() > 49 and rows["open"].sum() > 40


def test_repeated_rows_and_ids_keep_their_words(spark):
    words = lambda start: " ".join(f"w{n}" for n in range(start, start + 40))
    rows = [(1, words(0)), (1, words(0)), (2, words(100)), (2, words(200) + " " + words(100)), (3, words(0)), (None, words(300))]
    got = sorted(map(tuple, repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_words", "n_removed").collect()), key=str)
    assert [r for r in got if r[0] != 2] == [(1, 40, 0), (1, 40, 0), (3, 40, 40), (None, 40, 0)]
    assert sorted(n for d, _, n in got if d == 2) == [0, 40]


def test_contained_items_equal_all_pairs(spark, docs):
    rows = docs.where("length(text) > 100").orderBy("doc_id").limit(20).collect()
    items = [(k, " ".join(r.text.split()[3:30])) for k, r in enumerate(rows)] + [(90, None), (91, ""), (92, "not there at all, not even once")]
    sets = {r.doc_id: shingle_set(r.text) for r in docs.collect()}
    want = {(d, i) for i, t in items for d, s in sets.items() if (q := shingle_set(t)) and len(q & s) >= 0.75 * len(q)}
    found = decontamination.find_contained(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_shards_follow_the_curve_and_hold_equal_counts(spark, docs):
    cells = spark.createDataFrame(list(itertools.product(range(8), repeat=3)), "a int, b int, c int")
    walk = sorted((r.h, r.a, r.b, r.c) for r in cells.select("*", sharding.hilbert_index([F.col("a"), F.col("b"), F.col("c")], 3).alias("h")).collect())
    assert [w[0] for w in walk] == list(range(512))
    assert all(sum(abs(p - q) for p, q in zip(x[1:], y[1:])) == 1 for x, y in zip(walk, walk[1:]))
    shards: dict[int, list[int]] = {}
    for r in sharding.shard_documents(docs, 8).collect():
        shards.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    doubled = sharding.apply_shards(spark, docs.unionAll(docs), "")
    assert doubled.select("shard", "slot").distinct().count() == 2 * docs.count()


def test_mix_meets_its_targets(docs):
    mixed = mixing.mix_sources(docs).collect()
    total = sum(r.size for r in mixed)
    by_target: dict[tuple, list] = {}
    for r in mixed:
        assert 0 <= r.copies <= 2
        by_target.setdefault((r.source_size, r.target), []).append(r)
    assert sum(target for _, target in by_target) == pytest.approx(1.5 * total)
    for (size, target), rows in by_target.items():
        assert target <= 2 * size + 1e-6
        assert abs(sum(r.copies * r.size for r in rows) - target) <= 1.5 * max(r.size for r in rows)


def test_mix_keeps_lengths_by_one_slope_for_all_sources(spark):
    # short texts come from a, which is to be taken less often than b and c
    rng = random.Random(8)
    rows = [(k, "w " * rng.randrange(*[(2, 60), (20, 500), (100, 900)][k % 3]), "bac"[k % 3]) for k in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(df, weights=(1.0, 3.0, 2.0), share=1.2, ceiling=3.0).collect()
    length = lambda r: r.size.bit_length() - 1
    mean = lambda weight: sum(length(r) * weight(r) for r in mixed) / sum(map(weight, mixed))
    assert mean(lambda r: r.size * r.rate) == pytest.approx(mean(lambda r: r.size), abs=1e-3)
    assert abs(mean(lambda r: r.size * r.copies) - mean(lambda r: r.size)) < 0.05
    slopes, sums = [], {}
    for r in mixed:
        sums[r.target] = sums.get(r.target, 0) + r.size * r.rate
    for target, taken in sums.items():
        assert taken == pytest.approx(target, rel=1e-4)
        rates = sorted({(length(r), r.rate) for r in mixed if r.target == target and r.rate < 3})
        slopes += [(math.log(y) - math.log(x)) / (b - a) for (a, x), (b, y) in zip(rates, rates[1:])]
    assert len(slopes) > 5 and max(slopes) - min(slopes) < 1e-3 and abs(slopes[0]) > 0.01


def test_running_sums_restart_within_groups(spark):
    rng = random.Random(4)
    rows = [(k, "ab"[k % 7 == 0], rng.randrange(5), rng.randrange(9)) for k in range(500)]
    df = spark.createDataFrame(rows, "id long, team string, value int, amount int")
    seen, want = {}, {}
    for k, team, value, amount in sorted(rows, key=lambda r: (r[2], r[0])):
        want[k], seen[team] = seen.get(team, 0), seen.get(team, 0) + amount
    got = ranks.add_before(df, F.col("amount"), ["value", "id"], within="team")
    assert {r.id: r.before for r in got.collect()} == want


def test_byte_model_is_a_distribution_and_base_score_is_exact(docs):
    scored = {r.doc_id: r for r in language_model.score_documents(docs, "doc_id % 5 = 1").collect()}
    counts: dict = {}
    tokens = {r.doc_id: [*split((r.text or "").lower()), None] for r in docs.collect()}
    for k, words in tokens.items():
        for w in words if k % 5 != 1 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for k, words in tokens.items():
        base = sum(math.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert scored[k].base_score == pytest.approx(base) and scored[k].train_tokens == total and scored[k].score < 0
        assert scored[k].n_known == sum(w in counts for w in words)
    rng = np.random.default_rng(1)
    contexts = [np.arange(1), np.arange(3), np.array([1, 258]), np.array([65537])]
    leaf = rng.integers(0, 9, (1, 256))
    pair = np.stack([leaf[0] + 1, rng.integers(0, 5, 256)])
    one = np.stack([rng.integers(0, 5, 256), pair[0] + 2, pair[1] + 1])
    model = language_model.fit_tree(contexts, [one.sum(axis=0, keepdims=True) + 1, one, pair, leaf])
    assert np.allclose((10.0 ** model.scores).sum(axis=1), 1, atol=1e-4)


def test_byte_model_keeps_rare_contexts(spark):
    code = lambda text: int.from_bytes(text, "big")
    model = language_model.train(spark.createDataFrame([(code(b"abcd"), 1_000_000), (code(b"xyzq"), 5)], "key long, count long"))
    assert model.contexts[3].tolist() == [code(b"abc"), code(b"xyz")]
    assert model.scores[model.index()[code(b"xyz")], ord("q")] > math.log10(0.3)


def test_nearest_vectors_reach_the_recall_of_a_full_scan(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 16)).astype(np.float32)
    vectors[100:300] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [None] * 16)]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 50 = 0").collect()
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 900, 50):
        scores = np.round(unit @ unit[q], 9)
        best = [k for k in np.lexsort((np.arange(900), -scores)) if k != q][:5]
        hits += len({r.vec_id for r in found if r.query_id == q} & set(best))
    assert len(found) == 90 and hits >= 0.9 * 90


def test_vectors_in_one_direction_tie(spark):
    rows = [(k, [float(k), 2.0 * k, -3.0 * k]) for k in range(1, 42)] + [(k, [1.0, k / 50, 0.0]) for k in range(50, 90)]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id = 3 OR vec_id = 30").collect()
    assert {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in (3, 30)} == {3: [1, 2, 4, 5, 6], 30: [1, 2, 3, 4, 5]}


def test_pages_keep_the_article_only(spark):
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>Head &amp; "
        "line</h1><script>var a='</p>';</script><p>One <b>bo</b>ld\n  word<br>next<div class=\"comments\"><p>Nice!</div></article><footer>&copy;</footer>"
    )
    plain = "<div>Site</div><p>Text {}</p>"
    rows = [(1, "http://a.b/c", page), (2, None, None), (3, "x", "")] + [(k, "http://c.d/", plain.format(k)) for k in range(10, 20)]
    rows += [(k, "http://e.f/", f"<p>Site<article><h2>Summary</h2><p>Text {k}</p></article>") for k in range(20, 32)]
    got = {r.page_id: r.text for r in extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "Head & line One bold word next" and got[2] == got[3] == ""
    assert got[12] == "Text 12" and got[22] == "Summary Text 22"


def test_repeated_branches_go_from_articles_too(spark):
    page = "<article><div><p>Our motto</p></div><h2>Summary</h2><div><p>Text {}</p></div></article>"
    rows = [(k, "http://g.h/", page.format(k)) for k in range(12)]
    got = {r.page_id: r.text for r in extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"Summary Text {k}" for k in range(12)}


def test_personal_data_is_carried_to_similar_mentions(spark):
    # invented numbers and addresses
    text = "call +1 (714) 555-9345 or 714 555-9345 and 888 123-4567, a.b@c.example or 10.0.0.256 or 4111 1111 1111 1111"
    rows = [(1, text), (2, None), (3, "")] + [(k, f"+1 (714) 555-{k} and +1 (714) 555-{k}") for k in range(9000, 9040)]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    named = lambda spans: [(personal_data.KINDS[s.kind], text[s.start : s.end]) for s in spans]
    assert named(found[1].base) == [("phone", "+1 (714) 555-9345"), ("email", "a.b@c.example"), ("card", "4111 1111 1111 1111")]
    assert set(named(found[1].spans)) - set(named(found[1].base)) == {("phone", "714 555-9345")}
    assert found[2].spans == found[3].spans == []


def test_grades_of_held_out_texts(spark):
    rng = random.Random(5)
    rows = []
    for k in range(1800):
        words = ["w%d" % rng.randrange(300) for _ in range(60)]
        grade = min(k % 6, 2)  # most texts are good ones
        for _ in range(3):
            words[rng.randrange(60)] = ["vile", "spam!!", "fine"][grade]
        rows.append((k, " ".join(words), grade))
    df = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.train(df, df.where("doc_id < 1200").select("doc_id", "grade"))
    graded = quality.grade_documents(df, model).join(df, "doc_id").where("doc_id >= 1200").collect()
    assert sum(round(r.expected_grade) == r.grade for r in graded) > 0.95 * len(graded)


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    for result in (
        near_duplicates.similar_documents(empty), repeats.remove_repeats(empty), decontamination.find_contained(empty, items),
        decontamination.find_contained(docs, items.limit(0)), sharding.shard_documents(empty, 8), mixing.mix_sources(empty),
        language_model.score_documents(empty, "false"), personal_data.find_personal_data(empty),
        nearest.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true"),
        extraction.extract_text(spark.createDataFrame([], "page_id long, url string, html string")),
        quality.grade_documents(empty, quality.train(empty, spark.createDataFrame([], "doc_id long, grade int"))),
    ):
        assert result.count() == 0
