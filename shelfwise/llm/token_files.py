"""Token files: documents as frequency-ranked ids in a byte-aligned code.

Every id is replaced by its rank among the corpus's ids, so that frequent ids
are small numbers. A number takes 1 to 4 bytes; how many is kept apart, two bits
each, in control bytes, so a reader finds all numbers of a document at once by
table lookup. A file set holds

* ``ranks``: ``rank, id`` for every id in use, and
* ``documents``: ``doc_id, start, n_tokens, control, data`` in folders
  ``shard=<n>``; documents ascend by id within and across shards, and ``start``
  counts the ids before the document in its shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.word_tokens import token_ids
from shelfwise.session import store

# Bytes taken by the four numbers that each control byte describes.
WIDTHS = (((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1).astype(np.uint8)
PLACES = np.arange(4, dtype=np.uint8)
# Numbers handled at a time: documents are short, so many go together, but not a whole batch of long ones.
BLOCK = 1_000_000


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Bytes cut at ``ends`` into one value per document."""
    offsets = np.concatenate(([0], ends)).astype("<i4")
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _joined(column: pa.Array, kind: str) -> np.ndarray:
    """The bytes of all values of a column as one array of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _blocks(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Consecutive rows of about ``BLOCK`` numbers, or with one longer document, and their sizes."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(start, end - start), sizes[start:end]


def _filled(sizes: np.ndarray) -> np.ndarray:
    """Which places hold a number when each document begins a new control byte."""
    groups = -(-sizes // 4)
    ends, free = 4 * np.cumsum(groups), 4 * groups - sizes
    filled = np.ones(4 * groups.sum(), bool)
    for k in (1, 2, 3):
        filled[ends[free >= k] - k] = False
    return filled


def pack_numbers(values: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control and data bytes per document; ``values`` are the unsigned 32-bit
    numbers of all documents, of which each has as many as ``sizes`` says."""
    values = values.astype("<u4")
    widths = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    filled = _filled(sizes)
    codes = np.zeros(len(filled), np.uint8)
    codes[filled] = widths - 1
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    data = values.view(np.uint8).reshape(-1, 4)[PLACES < widths[:, None]]
    ends = np.concatenate(([0], np.cumsum(widths, dtype=np.int64)))[np.cumsum(sizes)]
    return _binary(control, np.cumsum(-(-sizes // 4))), _binary(data, ends)


def unpack_numbers(control: pa.Array, data: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all documents that ``pack_numbers`` gave these bytes for."""
    widths = WIDTHS[_joined(control, "u1")].reshape(-1)[_filled(sizes)]
    out = np.zeros((len(widths), 4), np.uint8)
    out[PLACES < widths[:, None]] = _joined(data, "u1")
    return out.reshape(-1).view("<u4")


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids in use and how often, summed over the task."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(_joined(batch.column(0), "<u4"), minlength=len(total))
        found[:len(total)] += total
        total = found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode ``doc_id, text`` and write the file set to the new folder ``path``.

    A null or empty text holds only ``end_id``; an empty table gives an empty
    file set. Ids must not be null; of equal ids the order is by tokens.
    """
    spark = docs.sparkSession
    tokens = store(docs.select("doc_id", token_ids(F.col("text"), tokenizer_file, end_id).alias("ids")), "tokens")
    counts = tokens.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ranked = [row.id for row in counts.orderBy(F.desc("n"), "id").collect()]  # at most the vocabulary
    spark.createDataFrame([(rank, i) for rank, i in enumerate(ranked)], "rank int, id int").coalesce(1).write.parquet(
        f"{path}/ranks")
    rank_of = np.zeros(max(ranked, default=0) + 1, np.uint32)
    rank_of[ranked] = np.arange(len(ranked))

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.unique(tokens.approxQuantile("doc_id", [i / shards for i in range(1, shards)], 0.1 / shards)
                       if shards > 1 else [])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64)
            for rows, sizes in _blocks(batch, lengths // 4):
                control, data = pack_numbers(rank_of[_joined(rows.column(1), "<u4")], sizes)
                shard = np.searchsorted(bounds, rows.column(0).to_numpy(zero_copy_only=False), "left")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.astype(np.int32)), rows.column(0), pa.array(sizes), control, data],
                    ["shard", "doc_id", "n_tokens", "control", "data"])

    coded = tokens.mapInArrow(encode, "shard int, doc_id long, n_tokens long, control binary, data binary")
    before = Window.partitionBy("shard").orderBy("doc_id", "data").rowsBetween(Window.unboundedPreceding, -1)
    (coded.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
     .write.partitionBy("shard").option("compression", "zstd").parquet(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of a file set: ``start`` counts the ids of
    all documents before it, ``ids`` are little-endian unsigned 32-bit integers."""
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()  # at most the vocabulary
    id_of = np.array([row.id for row in ranks], "<u4")
    files = spark.read.schema("doc_id long, n_tokens long, control binary, data binary, start long, shard int").parquet(
        f"{path}/documents")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, sizes in _blocks(batch, batch.column(3).to_numpy(zero_copy_only=False)):
                shard, doc, start, n, control, data = block.columns
                ids = id_of[unpack_numbers(control, data, sizes)]
                yield pa.RecordBatch.from_arrays([shard, doc, start, n, _binary(ids.view(np.uint8), 4 * np.cumsum(sizes))],
                                                 ["shard", "doc_id", "shard_start", "n_tokens", "ids"])

    rows = files.select("shard", "doc_id", "start", "n_tokens", "control", "data").mapInArrow(
        decode, "shard int, doc_id long, shard_start long, n_tokens long, ids binary")
    # one row per shard
    sizes = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    offsets = sizes.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("offset"))
    return rows.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("offset") + F.col("shard_start")).alias("start"), "n_tokens", "ids")
