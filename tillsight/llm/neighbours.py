"""Approximate nearest neighbours over learned partitions.

On a sample of vectors, the graph that links each to its nearest is cut into partitions of equal
size that keep neighbours together, and a softmax classifier learns to tell a vector's partition.
Every vector is then filed under its likeliest partition, and a query is compared, exactly, with
the vectors of the several partitions that the classifier finds likeliest for it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.store import save

BLOCK = 4096  # vectors and queries that meet in one task


@dataclass(frozen=True)
class Router:
    """Softmax classifier from vectors to partitions."""

    weights: np.ndarray  # (dimensions + 1, partitions)
    scale: float
    probes: int  # partitions to look into for the recall asked for

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        if not len(vectors):
            return np.zeros((0, self.weights.shape[1]))
        return vectors / self.scale @ self.weights[:-1] + self.weights[-1]


def nearest_links(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k nearest others of each vector."""
    squares = (vectors**2).sum(axis=1)
    out = np.empty((len(vectors), k), np.int64)
    for at in range(0, len(vectors), 1000):
        part = squares - 2 * vectors[at:at + 1000] @ vectors.T
        part[np.arange(len(part)), np.arange(at, at + len(part))] = np.inf
        out[at:at + 1000] = np.argpartition(part, k - 1, axis=1)[:, :k]
    return out


def balanced_cut(vectors: np.ndarray, links: np.ndarray, partitions: int, rounds: int = 30) -> np.ndarray:
    """Partition of each vector: equal sizes, neighbours together.

    Starts from repeated halving along the widest direction. Then vectors move to the partition
    that holds most of their neighbours, the most eager first, as long as there is room.
    """
    own = np.zeros(len(vectors), np.int64)
    groups = [(np.arange(len(vectors)), 0, partitions)]
    while groups:
        rows, first, n = groups.pop()
        if n == 1:
            own[rows] = first
            continue
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        direction = np.linalg.svd(centred[:2000], full_matrices=False)[2][0]
        rows, half = rows[np.argsort(centred @ direction, kind="stable")], n // 2
        cut = len(rows) * half // n
        groups += [(rows[:cut], first, half), (rows[cut:], first + half, n - half)]
    room = int(np.ceil(1.1 * len(vectors) / partitions))
    every = np.arange(len(vectors))
    for _ in range(rounds):
        votes = np.zeros((len(vectors), partitions))
        np.add.at(votes, (np.repeat(every, links.shape[1]), own[links].reshape(-1)), 1)
        np.add.at(votes, (links.reshape(-1), np.repeat(own, links.shape[1])), 1)
        best = votes.argmax(axis=1)
        gain = votes[every, best] - votes[every, own]
        sizes, moved = np.bincount(own, minlength=partitions), 0
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if sizes[best[i]] < room:
                sizes[own[i]] -= 1
                sizes[best[i]] += 1
                own[i], moved = best[i], moved + 1
        if moved < len(vectors) / 500:
            break
    return own


def learn_router(vectors: np.ndarray, partitions: int, recall: float, steps: int = 300) -> Router:
    """Cut the neighbour graph of a sample and fit the classifier to its partitions.

    A tenth of the sample is held back: the number of partitions to look into is the least that
    finds the share ``recall`` of these vectors' ten nearest in the rest.
    """
    scale = float(np.sqrt((vectors**2).mean())) or 1.0 if len(vectors) else 1.0
    dimensions = vectors.shape[1] if vectors.ndim == 2 else 0
    weights = np.zeros((dimensions + 1, partitions))
    if partitions == 1:
        return Router(weights, scale, 1)
    held_back, vectors = vectors[:len(vectors) // 10], vectors[len(vectors) // 10:]
    own = balanced_cut(vectors, nearest_links(vectors, 10), partitions)
    x = np.hstack((vectors / scale, np.ones((len(vectors), 1))))
    target = np.eye(partitions)[own]
    speed, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):  # Adam on the whole sample
        logits = x @ weights
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        slope = x.T @ (chance / chance.sum(axis=1, keepdims=True) - target) / len(x) + 1e-5 * weights
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    router = Router(weights, scale, partitions)
    filed = router.logits(vectors).argmax(axis=1)
    order = np.argsort(np.argsort(-router.logits(held_back), axis=1, kind="stable"), axis=1)
    near = np.argpartition((vectors**2).sum(axis=1) - 2 * held_back @ vectors.T, 9, axis=1)[:, :10]
    needed = np.sort(np.take_along_axis(order, filed[near], axis=1).reshape(-1))
    return Router(weights, scale, int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1)


def matrix(column: pa.Array | pd.Series) -> np.ndarray:
    """Vectors of a column as rows of doubles."""
    if not len(column):
        return np.zeros((0, 0))
    if isinstance(column, pd.Series):
        return np.array(column.tolist(), np.float64).reshape(len(column), -1)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 10, sample: int = 8_000,
                       partition_rows: int = 300, most_partitions: int = 64, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest vectors found for every query, by Euclidean distance.

    ``table`` needs vec_id and embedding (arrays of equal length); ``is_query`` selects the
    queries by vec_id. Each is compared with the vectors of its likeliest partitions, as many as
    give the share ``recall`` of true neighbours on held-back vectors, or more until they hold over
    k vectors. Returns query_id, rank (from 1), vec_id
    and score, ties to the smaller vec_id. Vectors that are null, zero or hold null or non-finite
    components take no part, nor do rows without vec_id. A vec_id given several times counts once,
    with its smallest vector. The router is fitted on at most ``sample`` vectors, chosen by a hash
    of vec_id; all vectors are indexed. Partitions with more than BLOCK vectors or queries are
    compared in blocks.
    """
    spark = table.sparkSession
    value = F.col("embedding").cast("array<double>")
    sound = (F.size("embedding") > 0) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    vectors = save(table.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("embedding"))
                   .filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(sound)
                   .groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    partitions = int(min(max(1, vectors.count() // partition_rows), most_partitions))
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample if partitions > 1 else 1).toPandas()
    router = learn_router(matrix(drawn["embedding"]), partitions, recall)
    file = F.arrow_udf(lambda x: pa.array(router.logits(matrix(x)).argmax(axis=1).astype(np.int32)), "int")
    filed = save(vectors.withColumn("part", file("embedding")), "filed-vectors")
    sizes = {r["part"]: r["count"] for r in filed.groupBy("part").count().collect()}  # one row per partition
    counts = np.array([sizes.get(p, 0) for p in range(partitions)])

    def route(column: pa.Array) -> pa.Array:
        likely = np.argsort(-router.logits(matrix(column)), axis=1, kind="stable")
        held = np.cumsum(counts[likely], axis=1)
        return pa.array([row[:max(router.probes, int(np.searchsorted(h, k + 1)) + 1)].tolist() for row, h in zip(likely, held)], pa.list_(pa.int32()))

    blocks = F.element_at(F.lit([max(1, -(-int(n) // BLOCK)) for n in counts]), F.col("part") + 1)
    queries = filed.filter(is_query).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"),
                                            F.explode(F.arrow_udf(route, "array<int>")("embedding")).alias("part"))
    query_blocks = max(1, -(-queries.groupBy("part").count().agg(F.max("count")).first()[0] // BLOCK)) if counts.any() and queries.head(1) else 1
    left = queries.withColumn("q", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int")).withColumn(
        "b", F.explode(F.sequence(F.lit(0), blocks - 1)))
    right = filed.withColumn("b", F.pmod(F.xxhash64("vec_id"), blocks).cast("int")).withColumn(
        "q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        held = held.sort_values("vec_id")
        ids, rows, out = held["vec_id"].to_numpy(), matrix(held["embedding"]), []
        for query, vector in zip(asked["query_id"], matrix(asked["query"])):
            distance = np.sqrt(((rows - vector)**2).sum(axis=1))
            distance[ids == query] = np.inf
            best = np.argsort(distance, kind="stable")[:k]
            out += [(query, ids[i], distance[i]) for i in best if np.isfinite(distance[i])]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    met = left.groupBy("part", "b", "q").cogroup(right.groupBy("part", "b", "q")).applyInPandas(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return met.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
