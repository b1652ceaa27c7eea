"""The corpus pipeline: documents in, packed training sequences out.

Each stage takes the documents that the one before it kept, and its result is
written before the next one starts, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import line_chunks, near_duplicates, packing, private_data, repetition
from shelfwise.llm.queries import END_ID, SEQUENCE_LENGTH, read, tokenizer
from shelfwise.session import store


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return repetition.keep_good_documents(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without the passages that an earlier one holds."""
    return line_chunks.remove_repeated_passages(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles.

    Of rows that share id and text one stays. Rows without an id cannot be told
    apart by it and all stay.
    """
    repeated = store(docs.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id"), "repeated_ids")
    once = docs.where("doc_id is not null").join(repeated, "doc_id", "left_anti").select(docs.columns)
    several = docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    named = once.unionByName(several)
    groups = near_duplicates.near_duplicate_groups(named)
    kept = groups.where("doc_id = component_id").select("doc_id")
    return named.join(kept, "doc_id", "left_semi").select(docs.columns).unionByName(docs.where("doc_id is null"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with personal data and words that disclose it replaced."""
    return private_data.sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, placed in training sequences."""
    pieces = packing.cut_documents(docs, tokenizer("byte_bpe_50k.json"), END_ID, SEQUENCE_LENGTH)
    return packing.pack(pieces, SEQUENCE_LENGTH)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", remove_repeated_passages),
    ("near-duplicate documents", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
