"""Approximate nearest neighbours by cosine, from pruned neighbour graphs.

Distinct vectors are dealt into shards of bounded size. Each shard builds a directed graph: a greedy
search proposes neighbours for every vector, and relaxed distance pruning keeps the diverse ones,
dropping a candidate that a kept one is much closer to. A beam search then walks each shard's graph
for every query, and the best finds of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.session import materialise, scratch_path

SHARD_VECTORS = 4096
DEGREE = 24
BEAM = 48
RELAX = 1.2


def beam_search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int, start: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Walk the graph towards all queries at once; the nearest places found and their squared distances.

    Vectors have length 1. ``graph`` rows hold neighbours, -1 for none. Missing finds are -1.
    """
    rows = np.arange(len(queries))
    best = np.full((len(queries), beam), -1)
    far = np.full((len(queries), beam), np.inf, np.float32)
    open_ = np.zeros((len(queries), beam), bool)
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    best[:, 0], far[:, 0], open_[:, 0] = start, 2 - 2 * queries @ vectors[start], True
    seen[:, [start, -1]] = True
    while len(active := np.flatnonzero(open_.any(1))):
        pick = np.where(open_[active], far[active], np.inf).argmin(1)
        open_[active, pick] = False
        near = graph[best[active, pick]]
        new = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        distance = np.where(new, 2 - 2 * np.einsum("qd,qrd->qr", queries[active], vectors[near]), np.inf).astype(np.float32)
        places = np.concatenate([best[active], near], 1)
        distances = np.concatenate([far[active], distance], 1)
        opened = np.concatenate([open_[active], new], 1)
        keep = np.argpartition(distances, beam - 1, axis=1)[:, :beam]
        line = rows[: len(active), None]
        best[active], far[active], open_[active] = places[line, keep], distances[line, keep], opened[line, keep] & np.isfinite(distances[line, keep])
    order = np.argsort(far, axis=1)
    best, far = best[rows[:, None], order], far[rows[:, None], order]
    return np.where(np.isfinite(far), best, -1), far


def prune(vectors: np.ndarray, owners: np.ndarray, candidates: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """For each owner, up to ``degree`` candidates such that no kept one is far closer to another."""
    own = 2 - 2 * np.einsum("qd,qcd->qc", vectors[owners], vectors[candidates])
    order = np.argsort(np.where(candidates < 0, np.inf, own), axis=1, kind="stable")
    line = np.arange(len(owners))
    candidates, own = candidates[line[:, None], order], own[line[:, None], order]
    alive = (candidates >= 0) & (candidates != owners[:, None])
    alive[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    kept = np.full((len(owners), degree), -1)
    for i in range(degree):
        pick = alive.argmax(1)
        some = alive[line, pick]
        if not some.any():
            break
        kept[some, i] = candidates[line, pick][some]
        between = 2 - 2 * np.einsum("qd,qcd->qc", vectors[candidates[line, pick]], vectors[candidates])
        alive &= relax * between > own
        alive[line, pick] = False
    return kept


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relax: float = RELAX, seed: int = 0) -> np.ndarray:
    """Neighbours of every vector: a random graph, improved in two passes of search and pruning."""
    count = len(vectors)
    rng = np.random.default_rng(seed)
    graph = rng.integers(0, count, (count, degree))
    for slack in (1.0, relax):
        for part in np.array_split(rng.permutation(count), -(-count // 512)):
            found, _ = beam_search(vectors, graph, vectors[part], beam)
            graph[part] = prune(vectors, part, np.concatenate([found, graph[part]], 1), degree, slack)
            ends = graph[part].ravel()
            begins = np.repeat(part, degree)[ends >= 0]
            ends = ends[ends >= 0]
            order = np.argsort(ends, kind="stable")
            ends, begins = ends[order], begins[order]
            nodes, first, sizes = np.unique(ends, return_index=True, return_counts=True)
            back = np.full((len(nodes), min(int(sizes.max(initial=0)), 2 * degree)), -1)
            slot = np.arange(len(ends)) - np.repeat(first, sizes)
            fits = slot < back.shape[1]
            back[np.repeat(np.arange(len(nodes)), sizes)[fits], slot[fits]] = begins[fits]
            graph[nodes] = prune(vectors, nodes, np.concatenate([graph[nodes], back], 1), degree, slack)
    return graph


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
                       shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` (cosine) of the ``k`` nearest rows found for each query.

    Queries are the rows for which the condition ``is_query`` holds; every other row can be found. Equal
    scores rank by id. Rows whose id or vector is null, or whose vector is zero, empty or holds a null,
    NaN or infinity, take no part. Only vectors of one length are compared. Repeated ids count once.
    """
    spark = vectors.sparkSession
    values = vectors[vector_column].cast("array<double>")
    rows = vectors.select(vectors[id_column].alias("id"), values.alias("v"), is_query.alias("asks")).where(
        "id IS NOT NULL AND v IS NOT NULL AND exists(v, x -> x != 0) AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))")
    rows = materialise(rows.dropDuplicates(["id"]), scratch_path(spark, "vectors"))
    # Equal vectors are one place in a graph. It keeps the smallest ids, all that a result can need.
    same = Window.partitionBy("v").orderBy("id")
    places = rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    lengths = {r["d"]: -(-r["n"] // shard_vectors) for r in rows.groupBy(F.size("v").alias("d")).agg(F.count_distinct("v").alias("n")).collect()}
    if not lengths:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score"))
    shards = F.create_map(*[F.lit(x) for pair in lengths.items() for x in pair])[F.size("v")]
    dealt = places.select("ids", "v", F.size("v").alias("length"), F.pmod(F.xxhash64("v"), shards).cast("int").alias("shard"))
    asked = rows.where("asks").select("id", "v", F.size("v").alias("length"), F.explode(F.sequence(F.lit(0), shards - 1)).alias("shard"))

    def search(places: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(places) and len(queries):
            exact = np.stack(places["v"].to_numpy())
            exact /= np.linalg.norm(exact / np.abs(exact).max(1, keepdims=True), axis=1, keepdims=True) * np.abs(exact).max(1, keepdims=True)
            unit = exact.astype(np.float32)
            graph = build_graph(unit)
            for start in range(0, len(queries), 1024):
                part = queries.iloc[start : start + 1024]
                raw = np.stack(part["v"].to_numpy())
                raw /= np.linalg.norm(raw / np.abs(raw).max(1, keepdims=True), axis=1, keepdims=True) * np.abs(raw).max(1, keepdims=True)
                near, _ = beam_search(unit, graph, raw.astype(np.float32), BEAM)
                score = np.where(near >= 0, np.einsum("qd,qnd->qn", raw, exact[near]), -np.inf)
                order = np.argsort(-score, axis=1, kind="stable")[:, : 2 * k + 2]
                for i, query in enumerate(part["id"]):
                    own = [(-score[i, j], other) for j in order[i] if near[i, j] >= 0 for other in places["ids"].iloc[near[i, j]] if other != query]
                    found += [(query, other, -s) for s, other in sorted(own)[:k]]
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    found = dealt.groupBy("length", "shard").cogroup(asked.groupBy("length", "shard")).applyInPandas(search, f"query_id {kind}, id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
