"""Corpus jobs over a folder of tables: each takes a session and the folder and
applies one operator of this package to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (hard_negatives, line_chunks, near_duplicates, packing, private_data, repeated_strings,
                           repetition, sentence_pieces, token_counts, token_files, toxicity, vector_graph, whitening)
from shelfwise.session import new_run_dir
from shelfwise.sources.feeds import table_path

TOKEN_LIMIT = 4096
SEQUENCE_LENGTH = 1024
END_ID = 2
NEIGHBOURS = 20
REPEATED_BYTES = 400


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, table))


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded to sentence pieces and decoded again, as digests."""
    coded = sentence_pieces.encode_and_decode(F.col("text"), tokenizer("piece_bpe_32k.model"))
    rows = read(spark, base_dir, "documents").select("doc_id", coded.alias("coded"))
    return rows.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("coded.ids", ","), 256).alias("ids_sha256"),
                       F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document and whether they exceed the context of a model."""
    n = token_counts.count_tokens(F.col("text"), tokenizer("piece_bpe_32k.model"))
    rows = read(spark, base_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n.alias("n_tokens"))
    return rows.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share most of their two-word shingles; the least id of each is kept."""
    groups = near_duplicates.near_duplicate_groups(read(spark, base_dir, "documents"), words=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where personal data lies in every document, and how much of each kind."""
    found = private_data.find_personal_data(read(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, private_data.PATTERNS), F.sha2(written("base"), 256).alias("base_sha256"),
                        written(F.concat("base", "terms")).alias("spans"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    cut = line_chunks.remove_repeated_passages(read(spark, base_dir, "documents"))
    return cut.select("doc_id", "text", "removed_chunks")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's repetition measures and whether it is good enough to train on."""
    profile = F.col("profile")
    rows = read(spark, base_dir, "documents").select("doc_id", repetition.repetition_profile(F.col("text")).alias("profile"))
    return rows.select("doc_id", "profile.*", repetition.base_failed(profile).alias("base_failed"),
                       repetition.is_good(profile).alias("kept"))


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding."""
    vectors = read(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    vectors = vectors.where(vector_graph.usable(F.col("vector")))
    index = vector_graph.build_index(vectors, NEIGHBOURS)
    return vector_graph.search_index(index, vectors.where(F.col("vec_id") % 20 == 0), NEIGHBOURS)


def token_file_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document written to token files, and what the files hold of it."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(read(spark, base_dir, "documents"), tokenizer("word_bpe_49k.json"), END_ID, path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fifth."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("found"))
    return rows.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                       "found.offending")


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.cut_documents(read(spark, base_dir, "documents"), tokenizer("byte_bpe_50k.json"), END_ID, SEQUENCE_LENGTH)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces, SEQUENCE_LENGTH)


def documents_without_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once all strings of 400 bytes that occur twice are gone."""
    cut = repeated_strings.remove_repeated_strings(read(spark, base_dir, "documents"), REPEATED_BYTES)
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                      "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def finite(vector: Column) -> Column:
    """A vector without null, infinite or undefined components; anything else becomes null."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, vector)


def stepped(vector: Column, steps: int) -> Column:
    """Each component in whole steps, ``steps`` to the unit, so that sums of products are exact."""
    return F.transform(vector, lambda x: F.floor(steps * x.cast("double")).cast("bigint"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the 16 directions in which embeddings differ most, in standard deviations."""
    x = F.transform(stepped(finite(F.col("embedding")), 64), lambda step: step + 1_000_000)
    rows = read(spark, base_dir, "embeddings").select("vec_id", x.alias("vector"))
    return whitening.whiten(rows.where(F.col("vector").isNotNull())).withColumn("deviation", F.col("deviation").try_cast("bigint"))


def hard_negative_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every hundredth embedding and each of its five best of its label, ten of other labels that come close."""
    # one label in seven is moved on, so that labels and neighbourhoods differ
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read(spark, base_dir, "embeddings").select(
        "vec_id", label.alias("label"), stepped(finite(F.col("embedding")), 256).alias("vector"))
    return hard_negatives.mine_hard_negatives(rows.where(F.col("vector").isNotNull()), F.col("vec_id") % 100 == 0)
