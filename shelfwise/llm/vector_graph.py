"""Approximate nearest neighbours by largest inner product, on graphs of vectors.

Vectors are dealt into shards. In each shard every vector points to a few others:
a greedy search from a fixed entry proposes the near ones, and robust pruning
keeps of them those that are not much closer to an edge already kept, so that
edges lead in different directions and a search can reach everything. A query
walks each shard's graph with a beam of its best finds.

Inner products are searched as distances: one more coordinate gives all vectors
of a shard the same length, after which the nearest vector is the one with the
largest product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import store

SHARD_ROWS = 8192
DEGREE = 32
BEAM = 64
RELAXATION = 1.2
BATCH = 512
BUILD_BATCH = 4096


class Graph:
    """A shard's vectors (all of one length) with up to ``DEGREE`` edges each; -1 marks no edge."""

    def __init__(self, points: np.ndarray, edges: np.ndarray | None = None):
        self.points = points.astype(np.float32)
        self.entry = int(np.argmax(self.points @ self.points.mean(0)))
        self.edges = np.full((len(points), DEGREE), -1, np.int32) if edges is None else edges

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best finds of each query, best first, and their products (-inf: fewer found)."""
        n, rows = len(queries), np.arange(len(queries))[:, None]
        found = np.full((n, beam), -1, np.int64)
        score = np.full((n, beam), -np.inf, np.float32)
        done = np.ones((n, beam), bool)
        seen = np.zeros((n, len(self.points) + 1), bool)  # the last column takes missing edges
        seen[:, [self.entry, -1]] = True
        found[:, 0], score[:, 0], done[:, 0] = self.entry, queries @ self.points[self.entry], False
        going = np.arange(n)
        while len(going):
            best = np.argmin(done[going], axis=1)  # the beam is sorted: the first one not yet expanded
            done[going, best] = True
            near = self.edges[found[going, best]]
            new = ~seen[going[:, None], near]
            seen[going[:, None], near] = True
            gain = np.einsum("qd,qkd->qk", queries[going], self.points[near])
            gain = np.where(new, gain, -np.inf).astype(np.float32)
            all_score = np.concatenate([score[going], gain], 1)
            order = np.argsort(-all_score, axis=1, kind="stable")[:, :beam]
            pick = rows[:len(going)], order
            score[going] = all_score[pick]
            found[going] = np.concatenate([found[going], near], 1)[pick]
            done[going] = np.concatenate([done[going], ~new], 1)[pick]
            going = going[~done[going].all(1)]
        return found, score

    def prune(self, at: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Diverse edges for the points ``at`` out of the candidates ``near`` (-1: none)."""
        near = np.where(near == at[:, None], -1, near)
        ordered = np.sort(near, 1)
        twice = np.concatenate([np.zeros((len(at), 1), bool), ordered[:, 1:] == ordered[:, :-1]], 1)
        near = np.where(twice, -1, ordered)
        vectors = self.points[near]
        length = float(self.points[0] @ self.points[0])
        away = 2 * (length - np.einsum("qd,qkd->qk", self.points[at], vectors))
        away = np.where(near < 0, np.inf, away)
        order = np.argsort(away, 1)
        near, away = np.take_along_axis(near, order, 1), np.take_along_axis(away, order, 1)
        vectors = np.take_along_axis(vectors, order[:, :, None], 1)
        between = 2 * (length - vectors @ vectors.transpose(0, 2, 1))
        out, rows = np.full((len(at), DEGREE), -1, np.int32), np.arange(len(at))
        for k in range(DEGREE):
            first = np.argmin(away, 1)
            some = np.isfinite(away[rows, first])
            if not some.any():
                break
            out[some, k] = near[rows, first][some]
            # what is much closer to this edge than to the point is reached through it
            away = np.where(RELAXATION ** 2 * between[rows, first] <= away, np.inf, away)
            away[rows, first] = np.inf
        return out

    def build(self) -> None:
        """Two passes over the points; each gets edges to what a search for it finds, and edges back."""
        n = len(self.points)
        rng = np.random.default_rng(11)
        self.edges[:] = rng.integers(0, n, self.edges.shape)
        for _ in range(2):
            for at in np.array_split(rng.permutation(n), -(-n // BUILD_BATCH)):
                new = [(part, self.search(self.points[part], BEAM)[0]) for part in np.array_split(at, -(-len(at) // BATCH))]
                for part, found in new:
                    self.edges[part] = self.prune(part, np.concatenate([found, self.edges[part]], 1))
                self._point_back(at)

    def _point_back(self, at: np.ndarray) -> None:
        target = self.edges[at].ravel()
        source = np.repeat(at, DEGREE)[target >= 0]
        target = target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        for start in range(0, int(count.max(initial=0)), DEGREE):  # as many new edges at a time as a point may have
            now = (place >= start) & (place < start + DEGREE)
            some = count > start
            new = np.full((len(nodes), DEGREE), -1, np.int64)
            new[np.repeat(np.arange(len(nodes)), count)[now], place[now] - start] = source[now]
            for part in np.array_split(np.flatnonzero(some), -(-int(some.sum()) // BATCH)):
                self.edges[nodes[part]] = self.prune(nodes[part], np.concatenate(
                    [self.edges[nodes[part]], new[part]], 1))


def usable(vector: Column) -> Column:
    """Not null, not all zeros, and every component a finite number."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """Graph rows ``shard, vector, ids, edges`` over ``vec_id, vector``.

    Equal vectors are one point with its ``k + 1`` least ids: no query for ``k``
    neighbours can return more of them. ``edges`` are row numbers in the shard.
    """
    equal = Window.partitionBy("vector").orderBy("vec_id")
    ranked = vectors.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1)
    points = store(ranked.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    shards = max(1, -(-points.count() // SHARD_ROWS))

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("ids", key=lambda ids: ids.str[0], ignore_index=True)
        graph = Graph(same_length(np.stack(shard["vector"])))
        graph.build()
        return shard.assign(row=np.arange(len(shard)), edges=list(graph.edges))

    dealt = points.withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int"))
    schema = "vector array<float>, ids array<bigint>, shard int, row int, edges array<int>"
    return store(dealt.groupBy("shard").applyInPandas(link, schema), "vector_graph")


def same_length(vectors: np.ndarray) -> np.ndarray:
    """The vectors scaled into the unit ball, with one more coordinate that puts them on its surface."""
    vectors = vectors.astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1).max()
    return np.column_stack([vectors, np.sqrt(np.maximum(0, 1 - (vectors ** 2).sum(1)))])


def search_index(index: DataFrame, queries: DataFrame, k: int, block_rows: int = 16_384) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best finds of each query
    (``vec_id, vector``), without the row of its own id; ties go to the lesser id.

    Every query searches every shard. Queries go in blocks, each with a copy of
    the shard, so that neither side of a task grows with the tables.
    """
    last = index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0]
    blocks = max(1, -(-queries.count() // block_rows))
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last))))
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def find(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(shard):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        shard = shard.sort_values("row", ignore_index=True)
        vectors = np.stack(shard["vector"]).astype(np.float64)
        graph = Graph(same_length(vectors), np.stack(shard["edges"]))
        sizes = shard["ids"].str.len().to_numpy()
        ids, first = np.concatenate(shard["ids"].to_numpy()), np.cumsum(sizes) - sizes
        out = []
        for part in np.array_split(np.arange(len(asked)), -(-len(asked) // BATCH)):
            query = np.stack(asked["query"].iloc[part]).astype(np.float64)
            flat = query / np.linalg.norm(query, axis=1, keepdims=True)
            found, score = graph.search(np.column_stack([flat, np.zeros(len(flat))]).astype(np.float32), max(BEAM, 2 * k))
            row, place = np.nonzero(np.isfinite(score))
            point = found[row, place]
            exact = np.einsum("nd,nd->n", query[row], vectors[point])
            count = sizes[point]
            which = np.repeat(first[point], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            near = pd.DataFrame({"query_id": asked["query_id"].to_numpy()[part][np.repeat(row, count)],
                                 "vec_id": ids[which], "score": np.repeat(exact, count)})
            near = near[near["query_id"] != near["vec_id"]]
            near = near.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            out.append(near.groupby("query_id").head(k))
        return pd.concat(out)

    found = asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInPandas(
        find, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
