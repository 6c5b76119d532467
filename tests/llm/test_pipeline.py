"""The corpus pipeline and its stages on small tables with odd rows.

All texts are made up for the test.
"""

import random

import pytest

import corpus_pipeline

CLASHING = ["copy", "copies", "shard", "poor", "leaking", "keep", "size", "rank", "before", "owner", "name"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with near copies, benchmark passages and poor texts, NULLs, repeated rows and clashing columns."""
    rng = random.Random(9)
    text = lambda n: " ".join("w%d" % rng.randrange(4000) for _ in range(n))
    items = [text(25) for _ in range(6)]
    rows = [(k, text(rng.randrange(20, 200))) for k in range(300)]
    rows += [(300 + k, rows[k][1] + " more") for k in range(30)]
    rows += [(400 + k, text(30) + " " + item + " " + text(30)) for k, item in enumerate(items)]
    rows += [(500 + k, text(20) + " spam spam spam") for k in range(100)]
    rows += [rows[0], rows[0], (None, text(40)), (None, None), (600, None), (601, "")]
    out = tmp_path_factory.mktemp("tables")
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "IF(doc_id % 5 = 0, NULL, 'en') AS lang", "element_at(array('a', 'b', NULL), int(coalesce(doc_id, 0) % 3) + 1) AS source",
        *(f"{k} AS {c}" for k, c in enumerate(CLASHING)),
    )
    docs.write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    labels = [(k, int(not 500 <= k < 600), 0) for k in [*range(200), *range(500, 580)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    return str(out)


def test_stages_drop_what_they_are_for_and_keep_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda name: sorted((r.doc_id for r in stages[name](spark, docs, folder).select("doc_id").collect()), key=str)
    every = sorted((r.doc_id for r in docs.select("doc_id").collect()), key=str)
    without = lambda low, high: [k for k in every if k is None or not low <= k < high]
    assert ids("quality") == without(500, 600)
    assert ids("near duplicates") == without(300, 330)
    assert ids("decontamination") == without(400, 406)
    for name in list(stages)[:-1]:
        assert stages[name](spark, docs, folder).columns == docs.columns
        assert stages[name](spark, docs.limit(0), folder).count() == 0


def test_every_document_of_the_mix_gets_a_place(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    assert result.select("shard", "slot").distinct().count() == result.count() > 200
    assert sorted(r.shard for r in result.select("shard").distinct().collect()) == list(range(8))
    assert result.where("doc_id BETWEEN 400 AND 599").count() == 0
