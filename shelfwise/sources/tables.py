"""Versioned Parquet tables.

Parquet has no MERGE and a path cannot be overwritten while it is being
read, so every write of a table goes to a new version folder
``<table>/v<NNNNNN>`` and readers take the newest complete version (the one
with Spark's ``_SUCCESS`` marker). Old versions stay for time travel and are
never deleted by this library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def list_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Complete versions of a table, ascending."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[1:]))
    return sorted(out)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v{version:06d}"


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    versions = list_versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.parquet(version_path(table_dir, versions[-1]))


def write_next(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table and return its path."""
    spark = df.sparkSession
    versions = list_versions(spark, table_dir)
    path = version_path(table_dir, (versions[-1] + 1) if versions else 1)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def merge_upsert(target: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` replace target rows with the same keys; other target
    rows stay; nothing is deleted. ``batch`` must be unique on ``keys``."""
    if target is None:
        return batch
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True).select(*batch.columns)


def schema_sync_merge(target: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert that follows the batch's schema: new columns are added (NULL in
    old rows), dropped columns disappear, and changed types are cast (NULL where
    a value does not fit)."""
    if target is None:
        return batch
    common = [c for c in batch.columns if c in target.columns]
    aligned = target.select(*[target[c].try_cast(batch.schema[c].dataType).alias(c) for c in common])
    kept = aligned.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True).select(*batch.columns)
