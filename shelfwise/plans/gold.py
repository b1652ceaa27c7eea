"""Star schema: product, store, supplier and campaign dimensions keyed by a
hash of the natural id, and the inventory fact keyed to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parse import clean_id, field
from shelfwise.functions.text import join_labels, surrogate_key
from shelfwise.operators.envelope import flatten_records
from shelfwise.plans.calendar import calendar_key
from shelfwise.sources.feeds import FEEDS


def build_dim_campaigns(silver_campaigns: DataFrame) -> DataFrame:
    return silver_campaigns.select(
        surrogate_key(F.col("campaign_id")).alias("campaign_key"), "campaign_id", "campaign_name",
        "campaign_type", F.col("target_audience_segmentation").alias("target_audience_segment"), "budget",
        F.col("campaign_duration_days").alias("duration"), F.col("roi_calculation").alias("roi"),
        "start_date", "end_date")


def build_dim_products(silver_products: DataFrame, silver_suppliers: DataFrame) -> DataFrame:
    """Products with the supplier name from the current supplier rows."""
    sup = (silver_suppliers.where(F.col("supplier_id").isNotNull())
           .select(F.col("supplier_id").alias("s_id"), "supplier_name"))
    p = silver_products.join(sup, F.col("supplier_id") == F.col("s_id"), "left")
    return p.select(surrogate_key(F.col("product_id")).alias("product_key"), "product_id", "product_name",
                    "category", "subcategory", "brand", "color", "size", "unit_price", "cost_price",
                    "supplier_id", "supplier_name")


def build_dim_stores(silver_stores: DataFrame) -> DataFrame:
    return silver_stores.select(surrogate_key(F.col("store_id")).alias("store_key"), "store_id", "store_name",
                                F.col("standardized_address").alias("address"), "region", "store_type",
                                "opening_date", "size_category")


def build_dim_suppliers(silver_suppliers: DataFrame) -> DataFrame:
    contact = join_labels(" | ", F.col("contact_name"), F.col("email"), F.col("phone"))
    return silver_suppliers.select(surrogate_key(F.col("supplier_id")).alias("supplier_key"), "supplier_id",
                                   "supplier_name", contact.alias("contact_information"), "payment_terms",
                                   "supplier_type")


def known_ids(listing: DataFrame, feed: str) -> DataFrame:
    """Distinct trimmed non-NULL ids over every record of a feed."""
    id_field = FEEDS[feed].id_field
    return (flatten_records(listing, feed, keep=())
            .select(clean_id(field("record", id_field)).alias("id"))
            .where(F.col("id").isNotNull()).distinct())


def build_fact_inventory(inventory: DataFrame, product_ids: DataFrame, store_ids: DataFrame,
                         supplier_ids: DataFrame) -> DataFrame:
    """Inventory rows keyed to the dimensions; a key is NULL when the id is not
    an id of any record of its feed. The date key is NULL outside the calendar."""
    inv = inventory
    for col, ids, flag in (("product_id", product_ids, "p_known"), ("store_id", store_ids, "s_known"),
                           ("supplier_id", supplier_ids, "u_known")):
        inv = inv.join(ids.select(F.col("id").alias(col), F.lit(True).alias(flag)), col, "left")

    def key(c: str, flag: str):
        return F.when(F.col(flag), surrogate_key(F.col(c)))

    return inv.select(
        surrogate_key(F.col("product_id"), F.col("store_id"),
                      F.date_format("inventory_date", "yyyy-MM-dd")).alias("inventory_key"),
        key("product_id", "p_known").alias("product_key"),
        calendar_key(F.col("inventory_date")).alias("date_key"),
        key("store_id", "s_known").alias("store_key"),
        key("supplier_id", "u_known").alias("supplier_key"),
        "beginning_stock", "purchased_quantity", "sold_quantity", "ending_stock", "inventory_value",
        "stock_turnover_ratio", "supplier_contribution_percentage", "snapshot_gap_flag", "snapshot_gap_days",
        # natural ids travel with the fact for reports that label rows
        "product_id", "store_id", "supplier_id", "inventory_date",
    )
