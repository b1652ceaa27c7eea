"""Hard negatives: rows of another label that score close to, but safely below, a positive.

Scores are inner products. Each vector is stored with the mean and the deviation of
each of its segments. The product of two segments' means, times their length, differs
from their inner product by no more than the product of their deviations, which bounds
a score from both sides. Bounds over few long segments come first and are refined with
shorter ones; only what they leave open is scored exactly. What the bounds drop cannot
be in the result, so that is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import store

SHARD_ROWS = 8192
BLOCK_ROWS = 16_384
BATCH = 64
# Segments of the finest level, and how many of them each coarser level joins into one.
SEGMENTS = 16
JOINED = 4


def summaries(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations (root of the summed squares) of ``SEGMENTS`` segments; missing places count as zeros."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % SEGMENTS)))
    parts = padded.reshape(len(vectors), SEGMENTS, -1)
    means = parts.mean(2)
    return means, np.sqrt(((parts - means[:, :, None]) ** 2).sum(2))


class Vectors:
    """Vectors with the summaries of every level, coarsest first, as ``(segment length, means, deviations)``."""

    def __init__(self, rows: pd.DataFrame):
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self.whole = np.stack(rows["vector"])
        means, spread = np.stack(rows["means"]), np.stack(rows["deviations"])
        length = -(-self.whole.shape[1] // SEGMENTS)
        self.levels = [(length, means, spread)]
        while means.shape[1] > 1:
            means, spread = (x.reshape(len(x), -1, JOINED) for x in (means, spread))
            joined = means.mean(2)
            spread = np.sqrt((spread ** 2).sum(2) + length * ((means - joined[:, :, None]) ** 2).sum(2))
            means, length = joined, length * JOINED
            self.levels.insert(0, (length, means, spread))

    def products(self, rows: np.ndarray, other: Vectors, columns: np.ndarray) -> np.ndarray:
        """Exact scores: as floating-point numbers where those hold every sum, else as whole numbers."""
        a, b = self.whole[rows], other.whole[columns]
        largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
        if largest < 2.0 ** 53:
            return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
        if largest >= 2.0 ** 63:
            raise OverflowError("Scores of these vectors do not fit whole numbers of 64 bits")
        return a @ b.T


def _kth(values: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th largest of each row as a column, -inf where the row is shorter."""
    if values.shape[1] < k:
        return np.full((len(values), 1), -np.inf)
    return np.partition(values, values.shape[1] - k, axis=1)[:, [-k]]


def best_between(asked: Vectors, row: np.ndarray, low: np.ndarray, high: np.ndarray, held: Vectors, same: bool,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(question, place in held, score)`` of the ``k`` best scores from ``low`` to ``high`` of each question.

    A question is a row of ``asked``; with ``same`` it looks for other rows of its
    label, else for rows of other labels. ``held`` is sorted by id, which decides ties.
    """
    out = []
    for first in range(0, len(row), BATCH):
        now = slice(first, first + BATCH)
        rows, least, most = row[now], low[now, None], high[now, None]
        columns = np.arange(len(held.ids))
        alive = (asked.labels[rows, None] == held.labels) == same
        if same:
            alive &= asked.ids[rows, None] != held.ids
        for (length, means, spread), (_, other_means, other_spread) in zip(asked.levels, held.levels):
            centre = length * (means[rows] @ other_means[columns].T)
            reach = spread[rows] @ other_spread[columns].T
            reach += 0.5 + 1e-12 * (np.abs(centre) + reach)  # scores are whole numbers, bounds are rounded
            lower, upper = centre - reach, centre + reach
            alive &= (upper >= least) & (lower <= most)
            certain = np.where(alive & (lower >= least) & (upper <= most), lower, -np.inf)
            alive &= upper >= _kth(certain, k)
            some = alive.any(0)
            columns, alive = columns[some], alive[:, some]
        score = asked.products(rows, held, columns)
        alive &= (score >= least) & (score <= most)
        alive &= score >= _kth(np.where(alive, score, -np.inf), k)
        question, place = np.nonzero(alive)
        score = score[question, place]
        order = np.lexsort((place, -score, question))
        question, place, score = question[order], place[order], score[order]
        rank = np.arange(len(question)) - np.searchsorted(question, question)
        top = rank < k
        out.append((first + question[top], columns[place[top]], score[top]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _search(questions: DataFrame, index: DataFrame, same: bool, k: int) -> DataFrame:
    """``anchor_id, positive_id, positive_score, vec_id, score, rank`` over all shards.

    Questions go in blocks, each with a copy of every shard, so that no task grows with the tables.
    """
    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"
    last = index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0]
    blocks = max(1, -(-questions.count() // BLOCK_ROWS))
    asked = questions.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(last))))
    held = index.select(*[F.col(c).alias(c) for c in index.columns], F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def find(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(shard):
            return pd.DataFrame({name.split()[0]: np.empty(0, np.int64) for name in schema.split(", ")})
        vectors, held = Vectors(asked), Vectors(shard.sort_values("vec_id"))
        question, place, score = best_between(vectors, np.arange(len(asked)), asked["low"].to_numpy(),
                                              asked["high"].to_numpy(), held, same, k)
        return pd.DataFrame({
            "anchor_id": vectors.ids[question], "positive_id": asked["positive_id"].to_numpy()[question],
            "positive_score": asked["positive_score"].to_numpy()[question], "vec_id": held.ids[place], "score": score})

    found = asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInPandas(find, schema)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` holds ``vec_id, label, vector`` (whole numbers, all vectors of one
    length). An anchor's positives are its ``positives`` best other rows of its label.
    For each, the ``negatives`` best rows of other labels follow that score from
    ``low`` to ``high`` percent of it; ties go to the lesser id. An anchor without
    positives, and a positive without such negatives, gives no row. Rows with a
    null take no part; of several rows with one id the least counts.
    """
    full = rows.where(F.forall("vector", lambda x: x.isNotNull()) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    once = full.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("bigint").alias("label"), F.col("vector").cast("array<bigint>").alias("vector"))).alias("row"))
    shards = max(1, -(-full.count() // SHARD_ROWS))

    @F.pandas_udf("struct<means: array<double>, deviations: array<double>>")
    def summary(vectors: pd.Series) -> pd.DataFrame:
        means, spread = summaries(np.stack(vectors).astype(float)) if len(vectors) else ([], [])
        return pd.DataFrame({"means": list(means), "deviations": list(spread)})

    index = once.select("vec_id", "row.*", summary("row.vector").alias("s"),
                        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
    index = store(index.select("vec_id", "label", "vector", "s.*", "shard"), "segment_summaries")

    farthest = 2**63 - 1
    anchors = index.where(is_anchor).drop("shard")
    asked = anchors.select("*", F.lit(0).cast("bigint").alias("positive_id"), F.lit(0).cast("bigint").alias("positive_score"),
                           F.lit(-farthest).alias("low"), F.lit(farthest).alias("high"))
    found = store(_search(asked, index, True, positives), "positives").select(
        F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    score = F.col("positive_score").cast("decimal(20,0)")
    asked = anchors.join(found, "vec_id").withColumns({
        "low": F.ceil(low * score / 100).cast("bigint"), "high": F.floor(high * score / 100).cast("bigint")})
    return _search(asked, index, False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
