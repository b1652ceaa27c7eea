"""Near-duplicate documents by the overlap of their word shingles.

One hash function orders all shingles, and each document keeps its least ones: a
bottom-k sketch. Inverted lists over retained values propose pairs, the sketch of
a pair's union estimates their Jaccard similarity and drops what is far off, and
the full sets decide. Documents with equal sets are one from the start, so groups
of copies never form pairs.

A list's documents are compared with its least one first. Only where that leaves
a list in several groups are documents of different groups compared: in short lists
all of them, in long ones those that differ from the head of one group in the same
shingles. Two documents that resemble each other, but not both that head, share about
half of such differences. So near copies that were each edited on their own, however
many, are hardly ever compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.blocks import RollingHash, TextArray, runs, text_function
from shelfwise.operators.components import connected_components
from shelfwise.session import store

SKETCH = 96
# Sets up to this size are listed by single values, of which an exact number suffices; larger ones, from
# the size on that can resemble those, by neighbouring pairs of values, which are shared by chance far less.
SMALL = 80
PAIRS = 32
# Values used to estimate a similarity, and how far below the limit an estimate may lie: five deviations.
ESTIMATE = 32
MARGIN = 0.35
# Up to so many documents of a list are compared with each other.
SHORT_LIST = 32

_SPACE = np.zeros(0x110000, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def shingle_sets(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, ascending, and where each text's begin.

    Letters A-Z are lower-cased. A text of fewer words is one shingle, a text
    without words has none.
    """
    block = TextArray(texts)
    points = block.points + 32 * ((block.points >= 65) & (block.points <= 90)).astype(np.uint32)
    starts, ends = runs(~_SPACE[points])
    owner = block.text_of(starts)
    count = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(count) - count
    hashes = RollingHash(RollingHash(points).spans(starts, ends))
    at = np.arange(max(0, len(starts) - words + 1))
    at = at[owner[at] == owner[at + words - 1]]
    short = np.flatnonzero((count > 0) & (count < words))
    values = np.concatenate([hashes.spans(at, at + words), hashes.spans(first[short], first[short] + count[short])])
    owner = np.concatenate([owner[at], short])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new].view(np.int64), np.searchsorted(owner[new], np.arange(len(texts) + 1))


def full_sets(text: Column, words: int) -> Column:
    """A text's distinct shingles as hashes."""
    def work(texts: list[str]) -> pa.Array:
        values, offsets = shingle_sets(texts, words)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))

    return text_function(lambda: work, "array<bigint>")(text)


def sketches(text: Column, words: int) -> Column:
    """Struct of ``n`` (set size), ``digest`` (equal for equal sets) and ``least``
    (the ``SKETCH`` least hashes, ascending as unsigned numbers)."""
    def work(texts: list[str]) -> pa.Array:
        values, offsets = shingle_sets(texts, words)
        n = np.diff(offsets)
        least = np.arange(len(values)) - np.repeat(offsets[:-1], n) < SKETCH
        # sums of two independent mixtures tell sets apart whatever their order
        upto = np.zeros((2, len(values) + 1), np.uint64)
        for row, factor in zip(upto, (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)):
            x = values.view(np.uint64) * np.uint64(factor)
            np.cumsum((x ^ (x >> np.uint64(32))) * np.uint64(factor), out=row[1:])
        a, b = (upto[:, offsets[1:]] - upto[:, offsets[:-1]]).view(np.int64)
        sizes = np.concatenate(([0], np.cumsum(np.minimum(n, SKETCH))))
        digest = pa.StructArray.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        return pa.StructArray.from_arrays([pa.array(n.astype(np.int64)), digest, pa.ListArray.from_arrays(
            pa.array(sizes, pa.int32()), pa.array(values[least]))], ["n", "digest", "least"])

    return text_function(lambda: work, "struct<n: bigint, digest: struct<a: bigint, b: bigint>, least: array<bigint>>")(text)


def inverted_lists(sets: DataFrame, percent: int) -> DataFrame:
    """``key, doc, n``: the lists in which each set's document stands.

    Values held by more documents than the square root of their number come last
    in the common order, so lists stay short. There are at most ``SKETCH`` times
    that root of such values, which is what is sent to the tasks.
    """
    values = sets.select(F.explode("least").alias("value")).groupBy("value").count()
    often = values.where(F.col("count") > max(100, int(sets.count() ** 0.5))).orderBy("value").toPandas()
    common, held = often["value"].to_numpy(np.int64), often["count"].to_numpy(np.int64)

    def keys(n: int, least: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(common, least), max(0, len(common) - 1))
        times = np.where(common[at] == least, held[at], 0) if len(common) else np.zeros(len(least), np.int64)
        ordered, out = least[np.argsort(times, kind="stable")], []
        if n <= SMALL:  # two sets this alike share one of so many first values in any common order
            out.append(ordered[:n - -(-percent * n // 100) + 1])
        if 100 * n > percent * SMALL:
            first = ordered[:PAIRS + 1].view(np.uint64)
            out.append((first[:-1] * np.uint64(0x9E3779B97F4A7C15) + first[1:]).view(np.int64))
        return np.concatenate(out)

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, n, least = batch.columns
            found = [keys(size, part.values.to_numpy()) for size, part in zip(n.to_pylist(), least)]
            each = np.array([len(x) for x in found], np.int64)
            if each.sum():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found)), pa.array(np.repeat(doc.to_numpy(), each)),
                     pa.array(np.repeat(n.to_numpy(), each))], ["key", "doc", "n"])

    return sets.select("doc", "n", "least").mapInArrow(lists, "key bigint, doc bigint, n bigint")


def _alike_in_size(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _estimated(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` whose union's sketch does not rule them out."""
    part = sets.select("doc", F.slice("least", 1, ESTIMATE).alias("least"))
    both = (pairs.join(part.withColumnsRenamed({"doc": "a", "least": "left"}), "a")
            .join(part.withColumnsRenamed({"doc": "b", "least": "right"}), "b"))
    # hashes ascend as unsigned numbers; with the highest bit flipped they do so as signed ones
    flip = lambda x: x.bitwiseXOR(F.lit(-2**63))
    union = F.slice(F.array_sort(F.transform(F.array_union("left", "right"), flip)), 1, ESTIMATE)
    shared = F.size(F.array_intersect(union, F.transform(F.array_intersect("left", "right"), flip)))
    return both.where(shared >= (percent / 100 - MARGIN) * F.size(union)).select("a", "b")


def _sets_of(ids: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, set``: the full sets of the documents in ``ids``."""
    ids = store(ids.distinct(), "compared")  # once its size is known, a small table is sent to the texts and not the other way
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    return store(texts.select("doc_id", full_sets(F.col("text"), words).alias("set")), "shingles")


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` that are similar enough by their full sets."""
    sets = _sets_of(pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))), docs, words)
    both = (pairs.join(sets.withColumnsRenamed({"doc_id": "a", "set": "left"}), "a")
            .join(sets.withColumnsRenamed({"doc_id": "b", "set": "right"}), "b"))
    shared = F.size(F.array_intersect("left", "right"))
    return both.where(100 * shared >= percent * (F.size("left") + F.size("right") - shared)).select("a", "b")


def _all_pairs(listed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different groups in one list, of ``key, doc, n, group, main``."""
    other = listed.where(F.col("group") != F.col("main")).select(
        "key", F.col("doc").alias("other"), F.col("n").alias("other_n"), F.col("group").alias("other_group"))
    return listed.join(other, "key").where((F.col("group") < F.col("other_group")) & _alike_in_size(
        F.col("n"), F.col("other_n"), percent)).select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b"))


def _pairs_by_difference(listed: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different groups, of ``head, doc, group``, that differ from their head in the same shingles,
    and those of a head and a similar document. A head is the least document of a group.

    Sets of n and m shingles are similar enough if they differ in at most
    f * (n + m), where f = (100 - percent) / (100 + percent). Let x and y be so and
    have h and k differences from a head of m shingles, which is not similar enough
    to y. They share (h + k - what x and y differ in) / 2 of these, which is more than
    (h + f * (m - n)) / 2. So one of them is among the other differences of x and one
    more, in any order; with the rarest first, few documents meet there.
    """
    far, near = 100 - percent, 100 + percent
    sets = _sets_of(listed.select(F.col("doc").alias("doc_id")).unionByName(listed.select(F.col("head").alias("doc_id"))), docs, words)
    both = (listed.join(sets.withColumnsRenamed({"doc_id": "doc"}), "doc")
            .join(sets.withColumnsRenamed({"doc_id": "head", "set": "base"}), "head"))
    rows = both.select("head", "doc", "group", F.size("set").alias("n"), F.size("base").alias("m"), F.concat(
        F.array_except("set", "base"), F.array_except("base", "set")).alias("differences")).withColumn("h", F.size("differences")).withColumn(
        "unlike", near * F.size("differences") > far * (F.col("n") + F.col("m")))
    heads = rows.where(~F.col("unlike") & (F.col("group") != F.col("head"))).select(F.col("head").alias("a"), F.col("doc").alias("b"))
    # differences of x that a similar document can lack, whatever its size, and if that one is unlike the head
    most = F.floor(F.col("n") * far / percent)
    fewer = F.col("h") - F.floor((near * F.col("h") + far * (F.col("m") - F.col("n"))) / (2 * near)) - 1
    values = store(rows.select("head", "doc", "group", "n", "h", "unlike", most.alias("most"), F.least(most, fewer).alias("fewer"),
                               F.explode("differences").alias("value")), "differences")

    held = values.groupBy("head", "value").count().where("count > 1")
    own = Window.partitionBy("head", "doc")
    # values that no other document has come first
    before = F.col("h") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("count", "value")) - 1
    ranked = values.join(held, ["head", "value"]).withColumn("before", before)
    ranked = store(ranked.where(F.col("before") <= F.when(F.col("unlike"), F.col("most")).otherwise(F.col("fewer"))).select(
        "head", "value", "doc", "group", "n", "h", "unlike", (F.col("before") <= F.col("fewer")).alias("first")), "rare_differences")
    other = ranked.where("unlike").select("head", "value", *[F.col(c).alias(f"other_{c}") for c in ("doc", "group", "n", "h", "first")])
    once = ~F.col("unlike") | (F.col("other_first") & (F.col("doc") < F.col("other_doc")))
    pairs = ranked.where("first").join(other, ["head", "value"]).where(
        once & (F.col("group") != F.col("other_group")) & _alike_in_size(F.col("n"), F.col("other_n"), percent)
        & (near * F.abs(F.col("h") - F.col("other_h")) <= far * (F.col("n") + F.col("other_n")))).select(
            F.least("doc", "other_doc").alias("a"), F.greatest("doc", "other_doc").alias("b"))
    return heads.unionByName(pairs)


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of each document in ``docs`` (``doc_id, text``).

    Documents are linked if 100 * intersection >= ``percent`` * union of their
    distinct ``words``-word shingles; ``component_id`` is the least id that links
    lead to. Documents without words are linked with nothing. Ids are unique and
    not null.
    """
    held = store(docs.select("doc_id", sketches(F.col("text"), words).alias("s")).select("doc_id", "s.*"), "sketches")
    # all documents with one set stand behind the least of them
    sets = held.where("n > 0").groupBy("digest", "n").agg(F.min("doc_id").alias("doc"))
    sets = store(held.join(sets.select("doc"), F.col("doc_id") == F.col("doc"), "left_semi")
                 .select(F.col("doc_id").alias("doc"), "n", "digest", "least"), "sets")
    lists = store(inverted_lists(sets, percent), "lists")

    heads = lists.groupBy("key").agg(F.min(F.struct("doc", "n")).alias("head"), F.count(F.lit(1)).alias("size"))
    shared = store(lists.join(heads.where("size > 1").select("key", "head"), "key"), "shared_lists")
    pairs = shared.where((F.col("doc") != F.col("head.doc")) & _alike_in_size(
        F.col("n"), F.col("head.n"), percent)).select(F.col("head.doc").alias("a"), F.col("doc").alias("b")).distinct()
    links = store(_verified(store(_estimated(pairs, sets, percent), "pairs"), docs, words, percent), "links")
    group = connected_components(links, "a", "b")

    # lists whose documents are not all in one group yet
    labelled = shared.join(group, shared["doc"] == group["node"], "left").select(
        "key", "doc", "n", F.coalesce("component", "doc").alias("group"))
    open_lists = labelled.groupBy("key").agg(
        F.min("group").alias("main"), F.max("group").alias("last"), F.count(F.lit(1)).alias("size")).where("main != last")
    labelled = store(labelled.join(open_lists.select("key", "main", "size"), "key"), "open_lists")
    long = labelled.where(F.col("size") > SHORT_LIST).select(F.col("main").alias("head"), "doc", "group").distinct()
    more = _all_pairs(labelled.where(F.col("size") <= SHORT_LIST), percent).unionByName(
        _pairs_by_difference(store(long, "long_lists"), docs, words, percent)).distinct()
    more = store(_estimated(more.join(pairs, ["a", "b"], "left_anti"), sets, percent), "more_pairs")
    links = links.unionByName(_verified(more, docs, words, percent))
    group = connected_components(links, "a", "b")

    found = sets.join(group, sets["doc"] == group["node"], "left").select(
        "digest", F.col("n").alias("size"), F.coalesce("component", "doc").alias("component"))
    same = (held["digest"] == found["digest"]) & (held["n"] == found["size"])
    return held.join(found, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
