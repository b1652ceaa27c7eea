"""Best-fit packing of documents into training sequences of one length.

Documents are placed longest first, each into the open sequence with the least
room that still holds it. Which sequence that is depends only on lengths, and
there are no more lengths than tokens in a sequence, so the placements are
worked out from the count of documents of each length: a segment tree over
remaining capacities finds the tightest open sequence in logarithmic time.
Spark then numbers the documents of each length and looks up their places.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.blocks import text_function
from shelfwise.llm.word_tokens import encoder
from shelfwise.session import store


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, size: int) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of each piece of each document.

    A document is its text's ids and ``end_id`` (only that for a null or empty
    text). Only a document of over ``size`` ids is cut, so that all pieces but the
    first are full. ``ids`` are little-endian unsigned 32-bit integers.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(ids: bytes) -> list[bytes]:
        first = (len(ids) // 4 - 1) % size + 1
        return [ids[:4 * first], *(ids[at:at + 4 * size] for at in range(4 * first, len(ids), 4 * size))]

    def make():
        tool = encoder(tokenizer_file)
        return lambda texts: pa.array([pieces(ids + end) for ids in tool.encode(texts)], pa.list_(pa.binary()))

    cut = docs.select("doc_id", text_function(make, "array<binary>")(F.col("text")).alias("pieces"))
    cut = cut.select("doc_id", (F.length(F.col("pieces")[0]) / 4).cast("long").alias("first"),
                     F.posexplode("pieces").alias("piece", "ids"))
    start = F.when(F.col("piece") == 0, F.lit(0)).otherwise(F.col("first") + size * (F.col("piece") - 1))
    return cut.select("doc_id", "piece", start.cast("long").alias("start"),
                      (F.length("ids") / 4).cast("long").alias("length"), "ids")


class OpenCapacities:
    """Segment tree over remaining capacities that tells which of them have an open sequence."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [False] * (2 * self.leaves)

    def set(self, capacity: int, is_open: bool) -> None:
        at = self.leaves + capacity
        self.open[at] = is_open
        while at > 1:
            at //= 2
            self.open[at] = self.open[2 * at] or self.open[2 * at + 1]

    def tightest(self, length: int) -> int | None:
        """The least open capacity of at least ``length``."""
        at = self.leaves + length
        while not self.open[at]:
            while at & 1:  # a right child: what lies further right hangs higher up
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit(counts: dict[int, int], size: int) -> np.ndarray:
    """Places of ``counts[length]`` documents of each length, by best-fit decreasing.

    Rows ``length, first, sequence, each, offset``: documents of that length from
    number ``first`` on go to sequences from ``sequence`` on, ``each`` to a
    sequence, the first at ``offset``.
    """
    tree, rooms, used, plan = OpenCapacities(size), defaultdict(list), 0, []
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            each = (room or size) // length
            if room is None:
                room, sequence, there = size, used, -(-left // each)
                used += there
            else:  # sequences with this much room, as (first, how many)
                sequence, there = rooms[room].pop()
            plan.append((length, first, sequence, each, size - room))
            # a sequence that got its share is as tight as can be for this length, so the next ones follow it
            full, rest = min(there, left // each), 0
            if full < there and left > full * each:
                rest = left - full * each
                rooms[room - rest * length].append((sequence + full, 1))
            if full:
                rooms[room - each * length].append((sequence, full))
            if there > full + (rest > 0):
                rooms[room].append((sequence + full + (rest > 0), there - full - (rest > 0)))
            for capacity in {room, room - rest * length, room - each * length}:
                tree.set(capacity, capacity > 0 and bool(rooms[capacity]))
            placed = full * each + rest
            first, left = first + placed, left - placed
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` (any columns, with ``doc_id, piece, length``) with the sequence
    that each lies in and its offset there. Lengths are 1 to ``size``."""
    spark = pieces.sparkSession
    pieces = store(pieces, "pieces")
    # a common length is numbered in as many parts as there are partitions
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    split = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    counts = store(split.groupBy("length", "part").count(), "lengths")
    total = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = best_fit(total, size)  # total has at most ``size`` entries
    keys = plan[:, 0] << 40 | plan[:, 1]

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
        _, first, sequence, each, offset = plan[np.searchsorted(keys, length << 40 | number, "right") - 1].T
        return pa.StructArray.from_arrays([pa.array(sequence + (number - first) // each),
                                           pa.array(offset + (number - first) % each * length)],
                                          ["sequence_id", "offset"])

    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    earlier = counts.select("length", "part", earlier.alias("earlier"))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    numbered = split.withColumn("number", number).join(earlier, ["length", "part"])
    placed = numbered.withColumn("place", place("length", F.col("earlier") + F.col("number")))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")
