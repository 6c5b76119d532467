"""Prepare a text corpus: grade, de-duplicate, decontaminate, mix and shard it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from plumewatch.llm import decontamination, mixing, near_duplicates, quality, sharding
from plumewatch.llm.text import read_table
from plumewatch.session import shared_dir

#: Each takes (spark, docs, folder of the tables) and returns what the next one works on.
STAGES = [
    ("quality", quality.drop_poor),
    ("near duplicates", near_duplicates.drop_near_duplicates),
    ("decontamination", decontamination.drop_contaminated),
    ("mixing", mixing.apply_mix),
    ("sharding", sharding.apply_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
