"""Removal of every byte string of some length that occurs more than once.

A string of ``length`` bytes is the beginning of the text's suffix at its first
byte, so repeated strings are neighbours in the sorted list of all suffixes. Only
suffixes that can have an equal neighbour are sorted:

* Each string is filed under its core, the shorter string in it whose hash is
  least. Equal strings have equal cores, and strings that start side by side
  mostly share one, so a text is a row of stretches: neighbouring strings with
  one core. A stretch whose core occurs nowhere else holds no repeated string.
* Stretches that are the same from end to end repeat as a whole; of those, one
  is sorted for all.

What is left are the edges of repeats. Their suffixes are written as tokens,
fingerprints of half a string each, and dealt to tasks by splitters that are
sampled from them. Each task sorts its range by multikey quicksort and compares
neighbours; suffixes at the border of two ranges are compared afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.blocks import RollingHash
from shelfwise.session import store

LENGTH = 400
# String starts handled at once; a place among them fits the lowest bits of a hash.
BLOCK = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)
# Suffixes that one task sorts, and ranges that are sorted without further splitting.
TASK_SUFFIXES = 1_000_000
LEAF = 1 << 13


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each text begins and the last one ends."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n, reach = len(values) - width + 1, 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:n], values[width - reach:width - reach + n])


def find_stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[list[np.ndarray]]:
    """Columns ``text`` (its number), ``start`` (in the text), ``n`` (strings), ``core``, ``whole`` (hashes) and
    ``loops`` (the core occurs several times in the stretch, so its strings may be equal to each other)."""
    core_length = 3 * length // 4
    width = length - core_length + 1
    for first in range(0, len(data) - length + 1, BLOCK):
        part = data[first:first + BLOCK + length - 1]
        hashes, at = RollingHash(part), np.arange(len(part) - core_length + 1)
        cores = hashes.spans(at, at + core_length)
        place = (_least_within((cores & ~_PLACE) | at.astype(np.uint64), width) & _PLACE).astype(np.int64)
        core = cores[place]
        begins = offsets[np.searchsorted(offsets, first):np.searchsorted(offsets, first + len(core))] - first
        starts = np.unique(np.concatenate([[0], np.flatnonzero(core[1:] != core[:-1]) + 1, begins]))
        text = np.searchsorted(offsets, first + starts, "right") - 1
        n = np.minimum(np.append(starts[1:], len(core)), offsets[text + 1] - length + 1 - first) - starts
        pieces = np.maximum(0, -(-n // width))  # only looping texts have longer stretches
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts, text, n = (np.repeat(x, pieces) for x in (starts, text, n))
        starts, n = starts + nth * width, np.minimum(n - nth * width, width)
        last = starts + n - 1
        yield [text, first + starts - offsets[text], n, core[starts].view(np.int64),
               hashes.spans(starts, last + length).view(np.int64), place[starts] != place[last]]


def _stretches(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, start, n, *rest in find_stretches(*text_bytes(batch["text"]), length):
                owner = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].take(owner), batch["version"].take(owner), pa.array(start), pa.array(n.astype(np.int32)),
                     *map(pa.array, rest)], ["doc", "version", "start", "n", "core", "whole", "loops"])

    return docs.where(F.octet_length("text") >= length).mapInArrow(
        find, "doc bigint, version bigint, start bigint, n int, core bigint, whole bigint, loops boolean")


def _suffixes(docs: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """``a, b, number, place``: both tokens of each string in the stretches ``edges``."""
    half = length // 2

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            held = batch["held"]
            rows = held.flatten()
            number, start, n = (rows.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            start = start + np.repeat(offsets[:-1], held.value_lengths().to_numpy(zero_copy_only=False))
            order = np.argsort(start)
            number, start, n = number[order], start[order], n[order].astype(np.int64)
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at, number = np.repeat(start, n) + place, np.repeat(number, n)
            for first in range(0, len(data), BLOCK):
                now = slice(*np.searchsorted(at, [first, first + BLOCK]))
                if now.start < now.stop:
                    hashes, here = RollingHash(data[first:first + BLOCK + length - 1]), at[now] - first
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes.spans(here, here + half).view(np.int64)),
                         pa.array(hashes.spans(here + half, here + length).view(np.int64)),
                         pa.array(number[now]), pa.array(place[now].astype(np.int32))], ["a", "b", "number", "place"])

    held = edges.groupBy("doc", "version").agg(F.collect_list(F.struct("number", "start", "n")).alias("held"))
    texts = docs.join(store(held, "edge_texts"), ["doc", "version"]).select("text", "held")
    return texts.mapInArrow(write, "a bigint, b bigint, number bigint, place int")


def multikey_order(tokens: list[np.ndarray]) -> np.ndarray:
    """Order of rows by their tokens: split in three by one token, the equal part then by the next."""
    order, todo = np.arange(len(tokens[0])), [(0, len(tokens[0]), 0)]
    while todo:
        low, high, depth = todo.pop()
        if high - low < 2 or depth == len(tokens):
            continue
        rows = order[low:high]
        if high - low <= LEAF:
            order[low:high] = rows[np.lexsort([token[rows] for token in tokens[depth:][::-1]])]
            continue
        values = tokens[depth][rows]
        pivot = np.sort(values[::len(values) // 32])[16]
        less, more = values < pivot, values > pivot
        order[low:high] = np.concatenate([rows[less], rows[~(less | more)], rows[more]])
        same, above = low + int(less.sum()), high - int(more.sum())
        todo += [(low, same, depth), (same, above, depth + 1), (above, high, depth)]
    return order


def _repeated(suffixes: DataFrame, tasks: int) -> DataFrame:
    """``number, place`` of the suffixes that begin with the same tokens as another one."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        a, b, number, place = (rows[i].to_numpy() for i in range(4))
        order = multikey_order([a, b])
        a, b = a[order], b[order]
        same = np.concatenate([[False], (a[1:] == a[:-1]) & (b[1:] == b[:-1]), [False]])
        same = same[1:] | same[:-1]
        border = np.zeros(len(a), bool)
        border[[0, -1]] = True
        out = same | border
        yield pa.RecordBatch.from_arrays(
            [pa.array(a[out]), pa.array(b[out]), pa.array(number[order][out]), pa.array(place[order][out]),
             pa.array(same[out]), pa.array(border[out])], ["a", "b", "number", "place", "same", "border"])

    dealt = suffixes.repartitionByRange(tasks, "a", "b", "number", "place")
    found = store(dealt.mapInArrow(
        compare, "a bigint, b bigint, number bigint, place int, same boolean, border boolean"), "sorted_suffixes")
    across = found.where("border").groupBy("a", "b").count().where("count > 1").select("a", "b")
    return found.where("same").unionByName(found.where("border and not same").join(
        F.broadcast(across), ["a", "b"], "left_semi")).select("number", "place")


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc, version, ranges``: the bytes (``start``, ``end`` exclusive, overlapping) of each text in
    ``docs`` (``doc, version, text``) that a repeated string covers. Other texts are left out."""
    stretches = store(_stretches(docs, length), "stretches")
    cores = stretches.groupBy("core").agg(F.sum(F.when(F.col("loops"), 2).otherwise(1)).alias("times"))
    shared = store(stretches.join(store(cores.where("times > 1").select("core"), "cores"), "core"), "shared_stretches")

    kinds = shared.groupBy("core", "whole").agg(
        F.count(F.lit(1)).alias("copies"), F.first("loops").alias("loops"), F.min(F.struct("doc", "version", "start", "n")).alias("at"))
    kinds = store(kinds.select("*", F.monotonically_increasing_id().alias("number")), "stretch_kinds")
    mixed = kinds.groupBy("core").count().where("count > 1").select("core", F.lit(True).alias("mixed"))
    edges = kinds.join(mixed, "core", "left").where("mixed or (loops and copies = 1)").select("number", "at.*")
    edges = store(edges, "edges")
    total = edges.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    parts = _repeated(_suffixes(docs, edges, length), max(1, -(-total // TASK_SUFFIXES)))

    # the strings of one stretch overlap, so together they cover all from the first to the last
    parts = parts.groupBy("number").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    whole = F.col("copies") > 1
    covered = kinds.join(parts, "number", "left").where(whole | F.col("low").isNotNull()).select(
        "core", "whole", F.when(whole, 0).otherwise(F.col("low")).alias("low"),
        F.when(whole, F.col("at.n") - 1).otherwise(F.col("high")).alias("high"))
    ranges = shared.join(store(covered, "covered"), ["core", "whole"]).select("doc", "version", F.struct(
        (F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + length).alias("end")).alias("range"))
    return ranges.groupBy("doc", "version").agg(F.collect_list("range").alias("ranges"))


def _cut(text: Column, ranges: Column) -> Column:
    """Struct of ``kept`` (the bytes outside all ranges), ``n_removed`` and ``n_spans``; null without ranges."""
    @F.arrow_udf("struct<kept: binary, n_removed: bigint, n_spans: bigint>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, ranges):
            if not found.is_valid:
                out.append(None)
                continue
            text = text.as_py()
            start, end = (found.values.field(i).to_numpy() for i in range(2))
            order = np.argsort(start)
            start, end = start[order], np.maximum.accumulate(end[order])
            new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
            start, end = start[new], end[np.append(new[1:] - 1, len(end) - 1)]
            kept = b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(text)]))
            out.append({"kept": kept, "n_removed": len(text) - len(kept), "n_spans": len(start)})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    return cut(F.when(ranges.isNotNull(), text.cast("binary")), ranges)


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` (any columns, with ``doc_id`` and ``text``) and in ``cut`` what is left of each text.

    ``cut`` is a struct of ``kept`` (binary, since a cut may fall inside a
    character), ``n_removed`` (bytes) and ``n_spans`` (runs of removed bytes). A
    byte goes if a string of ``length`` bytes that covers it also starts anywhere
    else, be it in the same text and overlapping; no copy stays. Every row counts as
    a document of its own, whatever its id, so repeated rows empty each other.
    A null text counts as empty. A column ``cut`` of the caller is replaced.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "cut"]).alias("row")
    # rows with one id, or none, are told apart by their texts, on which alone the result depends
    keyed = docs.select(F.coalesce("doc_id", F.lit(-1)).cast("bigint").alias("doc"), F.xxhash64("text").alias("version"),
                        F.coalesce("text", F.lit("")).alias("text"), others)
    ranges = store(repeated_ranges(keyed.select("doc", "version", "text"), length), "repeated_ranges")
    cut = keyed.join(ranges, ["doc", "version"], "left").select("row", "text", _cut(F.col("text"), F.col("ranges")).alias("cut"))
    whole = F.struct(F.col("text").cast("binary").alias("kept"), F.lit(0).cast("bigint").alias("n_removed"),
                     F.lit(0).cast("bigint").alias("n_spans"))
    return cut.select("row.*", F.coalesce("cut", whole).alias("cut"))
