"""Nearest vectors by cosine: random projections, a kd-tree, and a chi-square test to stop.

Vectors are scaled to length 1 and projected on a few random normal directions.
The squared projected distance of two vectors then is their squared distance
times a chi-square variable. A kd-tree hands out projected neighbours from near
to far, and the vectors themselves are compared, until it is improbable that
one of those left is nearer than the best found.

The vectors are spread over shards of a fixed size, and queries come in blocks;
each block meets each shard once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIRECTIONS = 16
#: Chance that a true neighbour is found before the search ends.
CONFIDENCE = 0.97
SHARD, BLOCK, LEAF = 20_000, 5_000, 128
#: Decimals of a cosine that tell two apart; scaled copies of a vector differ in later ones by rounding.
DECIMALS = 12


def chi_square_quantile(p: float, degrees: int) -> float:
    """Value that a chi-square variable with an even number of degrees stays below with probability p."""
    low, high = 0.0, 1e3
    for _ in range(80):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if 1 - above < p else (low, x)
    return low


def kd_leaves(points: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Leaves of a kd-tree: the points are halved along their widest direction until few are left."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        part = todo.pop()
        if len(part) <= leaf:
            leaves.append(part)
            continue
        wide = np.argmax(np.ptp(points[part], axis=0))
        order = np.argpartition(points[part, wide], len(part) // 2)
        todo += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    return leaves


class Shard:
    """Distinct vectors with their smallest ids, behind a kd-tree of their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, confidence: float):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        new = np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)]
        first = np.flatnonzero(new)
        ends = np.r_[first[1:], len(ids)]
        # Equal vectors are equally near, so only the smallest ids can be among the k nearest.
        self.ids = [ids[a : min(b, a + k + 1)] for a, b in zip(first, ends, strict=True)]
        self.vectors, self.k, self.least = vectors[first], k, ids[first]
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        directions = np.random.default_rng(7).standard_normal((vectors.shape[1], DIRECTIONS))
        self.directions, points = directions, self.vectors / self.norms[:, None] @ directions
        self.leaves = kd_leaves(points)
        self.low = np.array([points[x].min(axis=0) for x in self.leaves])
        self.high = np.array([points[x].max(axis=0) for x in self.leaves])
        self.limit = chi_square_quantile(confidence, DIRECTIONS)

    def nearest(self, query_id: int, query: np.ndarray) -> list[tuple[float, int]]:
        """The k nearest other vectors found, as (cosine, id), nearest first."""
        norm = math.sqrt((query * query).sum())
        point = query / norm @ self.directions
        gaps = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        gaps = (gaps * gaps).sum(axis=1)
        rows, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        for leaf in np.argsort(gaps):
            if len(rows) > self.k and gaps[leaf] > self.limit * (max(2 - 2 * scores.min(), 0) + 10**-DECIMALS):
                break
            near = self.leaves[leaf]
            score = (self.vectors[near] * query).sum(axis=1) / (self.norms[near] * norm)
            rows, scores = np.r_[rows, near], np.r_[scores, score]
            best = np.lexsort((self.least[rows], -scores.round(DECIMALS)))[: self.k + 1]
            rows, scores = rows[best], scores[best]
        found = [(s, i) for s, r in zip(scores.tolist(), rows.tolist(), strict=True) for i in self.ids[r].tolist() if i != query_id]
        return sorted(found, key=lambda x: (-round(x[0], DECIMALS), x[1]))[: self.k]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, confidence: float = CONFIDENCE) -> DataFrame:
    """(query_id, rank, vec_id, score): up to k nearest vectors of each query by cosine, but for itself.

    Both tables have `vec_id` and `embedding`. Vectors that are null, empty,
    zero or hold null or non-finite components take no part. Ties go to the
    smaller vec_id. All vectors must have one length.
    """

    def usable(rows: DataFrame) -> DataFrame:
        finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        found = F.exists("embedding", lambda x: x != 0)
        rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
        return rows.filter(F.col("vec_id").isNotNull() & finite & found)

    vectors, queries = usable(vectors), usable(queries)
    shards, blocks = (max(1, math.ceil(t.count() / n)) for t, n in ((vectors, SHARD), (queries, BLOCK)))
    left = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    left = left.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    right = right.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(asked):
            shard = Shard(own["vec_id"].to_numpy(), np.stack(own["embedding"].to_numpy()), k, confidence)
            for i, vector in zip(asked["vec_id"].tolist(), asked["embedding"], strict=True):
                out += [(i, j, score) for score, j in shard.nearest(i, vector)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    keys = ["shard", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    # Each shard gives k rows a query at most; the best k of all are kept.
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.round("score", DECIMALS)).alias("order"), "vec_id", "score"))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "hit"))
    return ranked.select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score")
