"""Nearest neighbours by cosine, from a pruned proximity graph in each shard.

Distinct vectors are dealt into shards by hash.  In each shard greedy searches
propose neighbours for every vector, and a candidate is dropped when a kept
neighbour is clearly nearer to it than the vector is, so the edges left point in
all directions.  A beam search then walks the graph of every shard for each
query, and the best of all shards are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumewatch.llm.text import read_table
from plumewatch.session import shared_dir

SHARD_VECTORS = 4_000
DEGREE = 24
BUILD_BEAM = 48
SEARCH_BEAM = 96
RELAXATION = 1.2
BATCH = 256
QUERY_BLOCK = 2_000


def beam_search(vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, start: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk the graph for all queries at once: the `beam` nearest rows met and their cosines.

    Each step opens every query's nearest unopened row.  Rows of -1 are empty places.
    """
    count = len(queries)
    found = np.full((count, beam), -1)
    score = np.full((count, beam), -np.inf, np.float32)
    opened = np.ones((count, beam), bool)
    met = np.zeros((count, len(vectors) + 1), bool)
    found[:, 0], score[:, 0], opened[:, 0] = start, queries @ vectors[start], False
    met[:, start] = met[:, -1] = True
    while len(active := np.flatnonzero(~opened.all(axis=1))):
        best = np.where(opened[active], -np.inf, score[active]).argmax(axis=1)
        opened[active, best] = True
        near = edges[found[active, best]]
        new = ~met[active[:, None], near]
        met[active[:, None], near] = True
        cosine = np.where(new, np.einsum("qnd,qd->qn", vectors[near], queries[active]), -np.inf)
        both = np.concatenate([score[active], cosine], axis=1)
        top = np.argpartition(-both, beam - 1, axis=1)[:, :beam]
        score[active] = np.take_along_axis(both, top, 1)
        found[active] = np.take_along_axis(np.concatenate([found[active], np.where(new, near, -1)], axis=1), top, 1)
        opened[active] = np.take_along_axis(np.concatenate([opened[active], ~new], axis=1), top, 1)
    return found, score


def prune(vectors: np.ndarray, row: int, candidates: np.ndarray) -> np.ndarray:
    """At most DEGREE diverse neighbours of a row, nearest first."""
    candidates = np.unique(candidates[(candidates >= 0) & (candidates != row)])
    far = 1 - vectors[candidates] @ vectors[row]
    order = np.argsort(far, kind="stable")
    candidates, far = candidates[order], far[order]
    between = 1 - vectors[candidates] @ vectors[candidates].T
    alive, kept = np.ones(len(candidates), bool), []
    for k in range(len(candidates)):
        if alive[k]:
            kept.append(candidates[k])
            if len(kept) == DEGREE:
                break
            alive &= RELAXATION * between[k] > far
    return np.array(kept, int)


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges of each row, filled up with -1, and the row where searches start."""
    count = len(vectors)
    start = int((vectors @ vectors.mean(axis=0)).argmax())
    rng = np.random.default_rng(count)
    edges = rng.integers(0, count, (count + 1, DEGREE))
    edges[-1] = -1
    order = rng.permutation(count)
    for at in range(0, count, BATCH):
        rows = order[at : at + BATCH]
        found, _ = beam_search(vectors, edges, vectors[rows], start, min(BUILD_BEAM, count))
        back: dict[int, list[int]] = {}
        for row, near in zip(rows.tolist(), found):
            kept = prune(vectors, row, np.concatenate([near, edges[row]]))
            edges[row] = -1
            edges[row, : len(kept)] = kept
            for other in kept.tolist():
                back.setdefault(other, []).append(row)
        for row, others in back.items():
            own = edges[row][edges[row] >= 0]
            merged = np.union1d(own, others)
            kept = merged if len(merged) <= DEGREE else prune(vectors, row, merged)
            edges[row] = -1
            edges[row, : len(kept)] = kept
    return edges, start


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row that holds a shard: its vectors, their ids and the graph."""
    rows = rows.sort_values("vector")
    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float32)
    edges, start = build_graph(unit(vectors).astype(np.float32))
    pack = lambda array, kind: [array.astype(kind).tobytes()]
    return pd.DataFrame({
        "shard": rows["shard"].iloc[:1].to_numpy(), "start": [start], "ids": pack(rows["vector"].to_numpy(), np.int64),
        "vectors": pack(vectors, np.float32), "edges": pack(edges, np.int32),
    })


def search_shard(graph: pd.DataFrame, queries: pd.DataFrame, wanted: int) -> pd.DataFrame:
    """The `wanted` vectors of a shard nearest to each query, scored in double precision."""
    if not len(graph) or not len(queries):
        return pd.DataFrame({"query_id": [], "vector": [], "score": []})
    shard = graph.iloc[0]
    ids = np.frombuffer(shard["ids"], np.int64)
    exact = unit(np.frombuffer(shard["vectors"], np.float32).reshape(len(ids), -1))
    edges = np.frombuffer(shard["edges"], np.int32).reshape(len(ids) + 1, -1)
    asked = unit(np.stack(queries["embedding"].to_numpy()))
    found, _ = beam_search(exact.astype(np.float32), edges, asked.astype(np.float32), shard["start"], min(SEARCH_BEAM, len(ids)))
    score = np.where(found >= 0, np.einsum("qnd,qd->qn", exact[found], asked), -np.inf)
    top = np.lexsort((ids[found], -score), axis=1)[:, :wanted]
    rows, score = np.take_along_axis(found, top, 1), np.take_along_axis(score, top, 1)
    out = pd.DataFrame({"query_id": np.repeat(queries["query_id"].to_numpy(), top.shape[1]), "vector": ids[rows].ravel(), "score": score.ravel()})
    return out[np.isfinite(out["score"])]


def nearest(vectors: DataFrame, asking: str, count: int = 5) -> DataFrame:
    """The `count` nearest other vectors of each row for which the SQL `asking` is true.

    Takes (vec_id, embedding) and returns (query_id, rank, vec_id, score), nearest
    by cosine first, ties to the smaller vec_id; vectors in one direction tie.  Vectors that are NULL, zero or
    hold a NULL or non-finite component take no part; a repeated row counts once.
    """
    shared_dir(vectors.sparkSession)
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = vectors.select("vec_id", "embedding").where("vec_id IS NOT NULL").where(fine & F.exists("embedding", lambda x: x != 0)).distinct()
    # Of vectors in one direction only the smallest ids can be among the nearest,
    # so the graph holds each direction once, however many rows share it.
    direction = F.transform("embedding", lambda x: x.cast("double") / F.array_max(F.transform("embedding", lambda y: F.abs(y).cast("double"))))
    place = F.row_number().over(Window.partitionBy("direction").orderBy("vec_id"))
    unique = (
        vectors.withColumn("direction", direction).withColumn("place", place).where(F.col("place") <= count + 1)
        .groupBy("direction").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"), F.min_by("embedding", "vec_id").alias("embedding"))
        .select(F.col("ids")[0].alias("vector"), "ids", "embedding").checkpoint()
    )
    queries = vectors.where(asking).select(F.col("vec_id").alias("query_id"), "embedding").checkpoint()
    shards, blocks = 1 + unique.count() // SHARD_VECTORS, 1 + queries.count() // QUERY_BLOCK
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    graphs = (
        unique.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")).groupBy("shard")
        .applyInPandas(index_shard, "shard int, start int, ids binary, vectors binary, edges binary").checkpoint()
    )
    asked = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))
    found = (
        graphs.withColumn("block", every(blocks)).groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
        .applyInPandas(lambda graph, block: search_shard(graph, block, count + 1), "query_id long, vector long, score double")
    )
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.join(unique.select("vector", "ids"), "vector").select("query_id", "score", F.explode("ids").alias("vec_id"))
        .where("vec_id != query_id").withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0")
