"""Removal of passages that repeat across or within documents.

Texts are cut after line feeds and sentence ends. The pieces' hashes choose where chunks
begin: at every long piece, at about half of the short ones and wherever a piece repeats the
one before it. The choice depends only on what stands there, so a repeated passage is cut
alike wherever it stands. A passage of n short pieces and no long one holds no such place in
one of 2^n cases, and then stays unless its surroundings repeat too.

Chunks that occur again are matched by hash, together with what begins the next chunk. A
passage seldom ends where a chunk does, so from each beginning that several different
chunks share, the match is extended piece by piece in both directions. The bytes of all
matches are compared; white space at the end of a piece does not count. Neighbouring
matches form a passage, which goes if it is long enough. The first copy in the corpus
(least document id, then place) stays; of text that repeats end to end one period stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import store

# Passages of so many characters are removed where they repeat.
LEAST_CHARS = 150

_PIECE_END = r"(?<=\n)|(?<=[.!?]\x20)|(?<=[。！？])"
# A chunk without a place to end goes on for so many pieces.
MOST_PIECES = 8


def pieces(text: Column) -> Column:
    """Lines and sentences of a text, which joined are the text again. A null or empty text has one empty piece."""
    return F.split(F.coalesce(text, F.lit("")), _PIECE_END, -1)


def _bare(piece: Column) -> Column:
    return F.rtrim(piece, F.lit(" \t\r\n"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _between(array: Column, start: Column, end: Column) -> Column:
    """Elements from ``start`` up to but not including ``end``, without a copy of the whole array."""
    return F.when(end > start, F.transform(F.sequence(start, end - 1), lambda i: F.get(array, i))).otherwise(F.slice(array, 1, 0))


def _chunks(text: Column, least_chars: int) -> Column:
    """Chunks of a text: ``start, n`` (first piece, from 0, and their number), ``hashes`` of the pieces,
    ``next``, the hash of the piece that begins the next chunk, and whether the first piece is ``long``."""
    marks = F.transform(pieces(text), lambda p: _with(_bare(p), lambda bare: F.struct(
        F.xxhash64(bare).alias("hash"), (F.length(bare) >= least_chars // 3).alias("long"))))

    def cut(marks: Column, begins: Column) -> Column:
        def chunk(start: Column, end: Column) -> Column:
            return F.struct(start.alias("start"), (end - start).alias("n"), F.get(marks, end)["hash"].alias("next"),
                            F.get(marks, start)["long"].alias("long"),
                            F.transform(F.sequence(start, end - 1), lambda i: F.get(marks, i)["hash"]).alias("hashes"))

        def bounded(start: Column, end: Column) -> Column:
            return F.transform(F.sequence(start, end - 1, F.lit(MOST_PIECES)), lambda s: chunk(s, F.least(s + MOST_PIECES, end)))

        return F.flatten(F.transform(begins, lambda b, k: bounded(b, F.coalesce(F.get(begins, k + 1), F.size(marks)))))

    def begins(marks: Column) -> Column:
        at = lambda i: F.get(marks, i)["hash"]
        return F.filter(F.sequence(F.lit(0), F.size(marks) - 1), lambda i: (i == 0) | F.get(marks, i)["long"] | (
            at(i) % 2 == 0) | (at(i) == at(i - 1)))

    return _with(marks, lambda m: _with(begins(m), lambda b: cut(m, b)))


def _later_copies(rows: DataFrame) -> DataFrame:
    """Of ``doc_id, version, start, n, hash`` the rows whose hash stands earlier too, with its ``first`` place."""
    at = F.struct("doc_id", "version", "start", "n")
    copies = rows.groupBy("hash").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first != last")
    return rows.join(copies.select("hash", "first"), "hash").where(at != F.col("first"))


def _extensions(chunks: DataFrame) -> DataFrame:
    """``doc_id, version, start, n, hash`` of the first and last pieces of chunks that differ from
    others with the same beginning, or before the same beginning. A short piece alone is no match."""
    def shared(mark: Column) -> DataFrame:
        marked = chunks.withColumn("mark", mark).where(F.col("mark").isNotNull())
        return marked.join(marked.groupBy("mark").count().where("count > 1").select("mark"), "mark")

    after = F.transform(F.sequence(F.lit(1), F.col("n")), lambda k: F.struct(
        F.col("start").alias("start"), k.alias("n"), F.xxhash64(F.lit("after"), F.slice("hashes", 1, k)).alias("hash")))
    before = F.transform(F.sequence(F.lit(1), F.col("n")), lambda k: F.struct(
        (F.col("start") + F.col("n") - k).alias("start"), (k + 1).alias("n"),
        F.xxhash64(F.lit("before"), "mark", F.slice("hashes", -k, k)).alias("hash")))
    after = F.filter(after, lambda e: F.col("long") | (e["n"] > 1))
    first = F.when(F.col("long"), F.get("hashes", F.lit(0))).when(F.col("n") > 1, F.xxhash64(F.slice("hashes", 1, 2)))
    return (shared(first).select("doc_id", "version", F.inline(after))
            .unionByName(shared(F.col("next")).select("doc_id", "version", F.inline(before))))


def _unlike(docs: DataFrame, later: DataFrame) -> DataFrame:
    """Hashes whose copies, first ones included, are not the same bytes."""
    wanted = (later.select("doc_id", "version", "start", "n", "hash").unionByName(later.select("first.*", "hash").distinct())
              .groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "n", "hash")).alias("wanted")))
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text").join(wanted, ["doc_id", "version"])
    passages = _with(F.transform(pieces(F.col("text")), _bare), lambda bare: F.transform("wanted", lambda w: F.struct(
        w["hash"].alias("hash"), F.array_join(_between(bare, w["start"], w["start"] + w["n"]), "\n").alias("passage"))))
    return (texts.select(F.inline(passages)).groupBy("hash").agg(F.min("passage").alias("a"), F.max("passage").alias("b"))
            .where("a != b").select("hash"))


def repeated_passages(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``doc_id, version, runs``: in each document the runs of pieces (``start``, from 0, and ``end``,
    exclusive; ascending) that an earlier place in the corpus holds too, short ones included.

    ``version`` is the hash of the text, which tells rows with one id apart; equal
    rows are one document. Documents without any such piece are left out.
    """
    chunks = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.inline(_chunks(F.col("text"), least_chars)))
    chunks = store(chunks, "chunks")
    # the piece after a chunk belongs to the match
    whole = (F.col("n") + F.col("next").isNotNull().cast("int")).alias("n")
    later = store(_later_copies(chunks.select("doc_id", "version", "start", whole, F.xxhash64("hashes", "next").alias("hash"))),
                  "repeated_chunks")
    # copies of a chunk go as a whole, so only the first of them can share a part with other chunks
    place = ["doc_id", "version", "start"]
    single = chunks.join(later.select(*place), place, "left_anti")
    later = store(later.unionByName(_later_copies(store(_extensions(single), "extensions"))), "repeats")

    known = later.join(_unlike(docs, later), "hash", "left_anti").select(
        "doc_id", "version", "start", (F.col("start") + F.col("n")).alias("end"))
    before = Window.partitionBy("doc_id", "version").orderBy("start", "end")
    gap = F.col("start") > F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    known = known.repartition("doc_id", "version").withColumn("gap", F.coalesce(gap, F.lit(True)).cast("int"))
    runs = known.withColumn("run", F.sum("gap").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("doc_id", "version", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.groupBy("doc_id", "version").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("runs"))


def _without(text: Column, runs: Column, least_chars: int) -> Column:
    """``text`` without the runs of pieces that are long enough, and the number of pieces ``removed``."""
    def cut(parts: Column, runs: Column) -> Column:
        # what stays lies between the end of one run and the start of the next
        kept = F.transform(F.sequence(F.lit(0), F.size(runs)), lambda k: _between(
            parts, F.coalesce(F.get(runs, k - 1)["end"], F.lit(0)), F.coalesce(F.get(runs, k)["start"], F.size(parts))))
        removed = F.aggregate(runs, F.lit(0), lambda n, r: n + r["end"] - r["start"])
        return F.struct(F.array_join(F.flatten(kept), "").alias("text"), removed.alias("removed"))

    # a piece counts one character more than it has, for what parts it from the next
    chars = lambda parts, r: F.aggregate(_between(parts, r["start"], r["end"]), F.lit(0), lambda n, p: n + F.length(_bare(p)) + 1)
    return _with(pieces(text), lambda parts: _with(
        F.filter(runs, lambda r: chars(parts, r) > least_chars), lambda long: cut(parts, long)))


def remove_repeated_passages(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs`` (any columns, with ``doc_id`` and ``text``) with repeated passages
    cut out of ``text`` and the number of their lines and sentences in
    ``removed_chunks``. Every row stays, if need be with an empty text; null texts
    and rows without an id stay as they are."""
    columns = [c for c in docs.columns if c != "removed_chunks"]
    others = F.struct(*[F.col(f"`{c}`") for c in columns if c != "text"]).alias("others")
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), F.col("text").alias("whole"), others)
    rows = rows.join(repeated_passages(docs, least_chars), ["doc_id", "version"], "left")
    left = F.when(F.col("runs").isNotNull() & F.col("whole").isNotNull(), _without(F.col("whole"), F.col("runs"), least_chars))
    rows = rows.select("whole", "others", left.alias("left"))
    text = F.coalesce("left.text", "whole")
    return rows.select(*[text.alias(c) if c == "text" else F.col("others")[c].alias(c) for c in columns],
                       F.coalesce("left.removed", F.lit(0)).alias("removed_chunks"))
