"""Data-quality checks declared on the silver and gold tables: not-null,
uniqueness and foreign-key relationships, plus a stored result per check run.

Each check is one aggregation (or one anti join) over one table; results are
one small row per check, unioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (model, column) pairs declared unique (and not null).
UNIQUE_CHECKS = (
    ("silver_customers", "customer_id"), ("silver_employees", "employee_id"),
    ("silver_campaigns", "campaign_id"), ("silver_products", "product_id"), ("silver_stores", "store_id"),
    ("silver_suppliers", "supplier_id"), ("silver_orders", "order_id"),
    ("silver_product_history", "product_history_key"), ("silver_order_items", "order_item_key"),
    ("silver_inventory", "inventory_key"), ("dim_date", "date_key"), ("dim_date", "full_date"),
    ("dim_campaigns", "campaign_key"), ("dim_campaigns", "campaign_id"),
    ("dim_products", "product_key"), ("dim_products", "product_id"),
    ("dim_stores", "store_key"), ("dim_stores", "store_id"),
    ("dim_suppliers", "supplier_key"), ("dim_suppliers", "supplier_id"),
    ("fact_inventory", "inventory_key"), ("fact_marketing_performance", "marketing_performance_key"),
)

# (model, column) pairs declared not null only.
NOT_NULL_ONLY = (
    ("silver_product_history", "product_id"), ("silver_product_history", "source_snapshot_date"),
    ("silver_order_items", "order_id"), ("silver_order_items", "product_id"),
    ("silver_inventory", "product_id"), ("silver_inventory", "inventory_date"),
    ("dim_campaigns", "start_date"), ("dim_campaigns", "end_date"),
    ("fact_inventory", "product_key"), ("fact_inventory", "date_key"), ("fact_inventory", "store_key"),
    ("fact_inventory", "supplier_key"),
    ("fact_marketing_performance", "campaign_key"), ("fact_marketing_performance", "date_key"),
    ("fact_marketing_performance", "campaign_id"), ("fact_marketing_performance", "full_date"),
)
NOT_NULL_CHECKS = UNIQUE_CHECKS + NOT_NULL_ONLY

# (child, column, parent, column) foreign keys from the facts to their dimensions.
RELATIONSHIP_CHECKS = (
    ("fact_inventory", "product_key", "dim_products", "product_key"),
    ("fact_inventory", "date_key", "dim_date", "date_key"),
    ("fact_inventory", "store_key", "dim_stores", "store_key"),
    ("fact_inventory", "supplier_key", "dim_suppliers", "supplier_key"),
    ("fact_marketing_performance", "campaign_key", "dim_campaigns", "campaign_key"),
    ("fact_marketing_performance", "date_key", "dim_date", "date_key"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _status(col: str):
    return F.when(F.col(col) == 0, "pass").otherwise("fail")


def check_not_null(tables: dict[str, DataFrame], checks=NOT_NULL_CHECKS) -> DataFrame:
    """Rows where the column is NULL, per check; each table is read once."""
    frames = []
    for model in dict.fromkeys(m for m, _ in checks):
        columns = [c for m, c in checks if m == model]
        counts = tables[model].agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failing_rows")) for c in columns])
        frames.append(counts.select(F.lit(model).alias("model"), F.inline(rows)))
    return _union(frames).withColumn("status", _status("failing_rows"))


def check_unique(tables: dict[str, DataFrame], checks=UNIQUE_CHECKS) -> DataFrame:
    """Non-NULL values seen more than once, and the rows holding them, per check."""
    frames = []
    for m, c in checks:
        counts = tables[m].where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
        dup = counts.where(F.col("n") > 1).agg(
            F.count(F.lit(1)).alias("duplicate_values"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("duplicate_rows"))
        frames.append(dup.select(F.lit(m).alias("model"), F.lit(c).alias("column_name"), "duplicate_values",
                                 "duplicate_rows"))
    return _union(frames).withColumn("status", _status("duplicate_values"))


def check_relationships(tables: dict[str, DataFrame], checks=RELATIONSHIP_CHECKS) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key, per check."""
    frames = []
    for child, cc, parent, pc in checks:
        parents = tables[parent].select(F.col(pc).alias("__k")).where(F.col("__k").isNotNull()).distinct()
        orphans = (tables[child].select(F.col(cc).alias("__k")).where(F.col("__k").isNotNull())
                   .join(parents, "__k", "left_anti").agg(F.count(F.lit(1)).alias("orphan_rows")))
        frames.append(orphans.select(F.lit(child).alias("child"), F.lit(cc).alias("child_column"),
                                     F.lit(parent).alias("parent"), F.lit(pc).alias("parent_column"),
                                     "orphan_rows"))
    return _union(frames).withColumn("status", _status("orphan_rows"))


def quality_results(run_id: str, checked_at: str, not_null: DataFrame, unique: DataFrame,
                    relationships: DataFrame, freshness: DataFrame) -> DataFrame:
    """One result row per check in a common shape, stamped with the run."""
    parts = [
        not_null.select(F.lit("not_null").alias("check_type"), "model", "column_name",
                        F.col("failing_rows").cast("bigint").alias("failures"), "status"),
        unique.select(F.lit("unique").alias("check_type"), "model", "column_name",
                      F.col("duplicate_rows").cast("bigint").alias("failures"), "status"),
        relationships.select(F.lit("relationships").alias("check_type"), F.col("child").alias("model"),
                             F.col("child_column").alias("column_name"),
                             F.col("orphan_rows").cast("bigint").alias("failures"), "status"),
        freshness.select(F.lit("freshness").alias("check_type"), F.col("feed").alias("model"),
                         F.lit("file_modified").alias("column_name"),
                         F.col("age_seconds").cast("bigint").alias("failures"), "status"),
    ]
    return _union(parts).select(F.lit(run_id).alias("run_id"),
                                F.lit(checked_at).cast("timestamp").alias("checked_at"), "*")
