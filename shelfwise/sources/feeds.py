"""The seven raw feeds as file listings: one row per line of a JSON file.

A feed table has ``source_file, file_row, file_modified, raw_data``; each line
holds an envelope ``{"<entity>_data": [record, ...]}``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class Feed:
    table: str      # listing table name, e.g. ``order_feed``
    name: str       # feed name used in outputs, e.g. ``orders``
    array: str      # envelope member holding the records
    id_field: str   # natural id member of a record
    entity: str     # singular entity name


FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (
        Feed("order_feed", "orders", "orders_data", "order_id", "order"),
        Feed("product_feed", "products", "products_data", "product_id", "product"),
        Feed("customer_feed", "customers", "customers_data", "customer_id", "customer"),
        Feed("store_feed", "stores", "stores_data", "store_id", "store"),
        Feed("campaign_feed", "campaigns", "campaigns_data", "campaign_id", "campaign"),
        Feed("supplier_feed", "suppliers", "suppliers_data", "supplier_id", "supplier"),
        Feed("employee_feed", "employees", "employees_data", "employee_id", "employee"),
    )
}

LISTING_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("file_row", T.LongType()),
    T.StructField("file_modified", T.TimestampNTZType()),
    T.StructField("raw_data", T.StringType()),
])


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_listing(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """One feed listing with a fixed schema (no inference)."""
    return spark.read.schema(LISTING_SCHEMA).parquet(table_path(base_dir, FEEDS[feed].table))


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, table))
