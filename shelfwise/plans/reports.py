"""The nine warehouse reports plus a budget-once ROI comparison.

Reports read the facts and look up labels in the dimensions with left joins;
dimensions are one row per key, so Spark broadcasts them when they fall under
the session's broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import pascal_case
from shelfwise.operators.ranking import global_ntile
from shelfwise.plans.marketing import campaign_row


def key_to_date(key_col: str = "date_key"):
    return F.to_date(F.col(key_col).cast("string"), "yyyyMMdd")


def _with_campaigns(fact: DataFrame, dim_campaigns: DataFrame) -> DataFrame:
    d = dim_campaigns.select(F.col("campaign_key").alias("d_key"), F.col("campaign_id").alias("d_campaign_id"),
                             F.col("campaign_type").alias("d_campaign_type"))
    return fact.join(d, F.col("campaign_key") == F.col("d_key"), "left")


def rpt_customer_engagement(fact: DataFrame, dim_campaigns: DataFrame) -> DataFrame:
    j = _with_campaigns(fact, dim_campaigns)
    return j.groupBy("campaign_key", F.col("d_campaign_id").alias("campaign_id"),
                     F.col("d_campaign_type").alias("campaign_type")).agg(
        F.min("date_key").alias("campaign_start_date_key"),
        F.max("date_key").alias("campaign_end_date_key"),
        F.sum("new_customers_acquired").cast("bigint").alias("new_customers_acquired"),
        F.avg("repeat_purchase_rate").alias("repeat_purchase_rate"),
        F.avg(F.col("total_sales_influenced").cast("double")).alias("average_daily_sales_influenced"),
        F.sum("total_sales_influenced").cast("decimal(38,2)").alias("total_sales_influenced"),
    )


def rpt_roi_by_campaign_type(fact: DataFrame, dim_campaigns: DataFrame) -> DataFrame:
    j = _with_campaigns(fact, dim_campaigns)
    g = j.groupBy(F.col("d_campaign_type").alias("campaign_type")).agg(
        F.count_distinct("campaign_key").alias("campaign_count"),
        F.sum("total_sales_influenced").cast("decimal(38,2)").alias("total_sales_influenced"),
        F.sum("total_campaign_cost").cast("decimal(38,2)").alias("total_campaign_cost"),
        F.avg("roi").alias("average_roi"),
    )
    cost = F.col("total_campaign_cost")
    return g.withColumn("calculated_roi", F.when(cost > 0, (F.col("total_sales_influenced") - cost).cast("double")
                                                  / cost.cast("double") * 100))


def rpt_sales_impact(fact: DataFrame, dim_campaigns: DataFrame) -> DataFrame:
    j = _with_campaigns(fact, dim_campaigns)
    return j.select("campaign_key", F.col("d_campaign_id").alias("campaign_id"),
                    F.col("d_campaign_type").alias("campaign_type"), "date_key",
                    key_to_date().alias("full_date"), "total_sales_influenced", "total_campaign_cost", "roi")


def campaign_roi_budget_once(daily_sales: DataFrame, silver_campaigns: DataFrame) -> DataFrame:
    """ROI per campaign type with each campaign's budget counted once."""
    per_campaign = daily_sales.groupBy("campaign_row").agg(
        F.sum("total_sales_influenced").alias("sales"))
    types = silver_campaigns.select(
        campaign_row().alias("campaign_row"),
        "campaign_type", F.coalesce("budget", F.lit(0)).alias("cost"))
    j = per_campaign.join(types, "campaign_row")
    g = j.groupBy("campaign_type").agg(
        F.count(F.lit(1)).alias("campaign_count"),
        F.sum("sales").cast("decimal(38,2)").alias("total_sales_influenced"),
        F.sum("cost").cast("decimal(38,2)").alias("total_campaign_cost"))
    cost = F.col("total_campaign_cost")
    return g.withColumn("calculated_roi", F.when(cost > 0, (F.col("total_sales_influenced") - cost).cast("double")
                                                  / cost.cast("double") * 100))


# ----------------------------------------------------------------- inventory reports
def _labels(fact: DataFrame, dim_products: DataFrame, dim_stores: DataFrame,
            dim_suppliers: DataFrame | None = None) -> DataFrame:
    p = dim_products.select(F.col("product_key").alias("p_key"), "product_name", "category", "subcategory")
    s = dim_stores.select(F.col("store_key").alias("s_key"), "store_name", "region", "store_type")
    j = (fact.join(p, F.col("product_key") == F.col("p_key"), "left")
         .join(s, F.col("store_key") == F.col("s_key"), "left"))
    if dim_suppliers is not None:
        u = dim_suppliers.select(F.col("supplier_key").alias("u_key"), "supplier_name", "supplier_type")
        j = j.join(u, F.col("supplier_key") == F.col("u_key"), "left")
    return j


def _id_if_keyed(id_col: str, key_col: str):
    return F.when(F.col(key_col).isNotNull(), F.col(id_col)).alias(id_col)


def rpt_inventory_valuation(fact: DataFrame, dim_products: DataFrame, dim_stores: DataFrame,
                            dim_suppliers: DataFrame) -> DataFrame:
    j = _labels(fact, dim_products, dim_stores, dim_suppliers)
    return j.select("date_key", key_to_date().alias("full_date"), "product_key",
                    _id_if_keyed("product_id", "product_key"), "product_name", "category", "subcategory",
                    "store_key", _id_if_keyed("store_id", "store_key"), "store_name",
                    "supplier_key", _id_if_keyed("supplier_id", "supplier_key"), "supplier_name",
                    "ending_stock", "inventory_value")


def turnover_category(ratio):
    return (F.when(ratio.isNull(), "No Turnover Data").when(ratio == 0, "No Movement")
            .when(ratio >= 1, "High Turnover").otherwise("Low Turnover"))


def rpt_stock_turnover(fact: DataFrame, dim_products: DataFrame, dim_stores: DataFrame) -> DataFrame:
    j = _labels(fact, dim_products, dim_stores)
    return j.select("product_key", _id_if_keyed("product_id", "product_key"), "product_name", "category",
                    "subcategory", "store_key", _id_if_keyed("store_id", "store_key"), "store_name",
                    "date_key", key_to_date().alias("full_date"), "sold_quantity", "beginning_stock",
                    "ending_stock", "stock_turnover_ratio",
                    turnover_category(F.col("stock_turnover_ratio")).alias("turnover_category"))


def quartile_rank(df: DataFrame, value: str, key: str, buckets: int = 4) -> DataFrame:
    """Quartile (NTILE) of each row by ``value`` ascending, NULLs last, ties by ``key``."""
    return global_ntile(df, [F.col(value).asc_nulls_last(), F.col(key).asc_nulls_first()], buckets, "__bucket")


def rpt_product_movement(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    g = fact.groupBy("product_key").agg(
        F.sum("sold_quantity").cast("bigint").alias("total_sold_quantity"),
        F.avg("stock_turnover_ratio").alias("average_stock_turnover_ratio"),
        F.sum("inventory_value").cast("decimal(38,2)").alias("total_inventory_value"),
        F.first("product_id", ignorenulls=True).alias("fact_product_id"))
    b = quartile_rank(g, "average_stock_turnover_ratio", "product_key")
    cat = (F.when(F.col("average_stock_turnover_ratio").isNull(), "No Movement")
           .when(F.col("__bucket") == 1, "Slow-Moving").when(F.col("__bucket") == 4, "Fast-Moving")
           .otherwise("Medium-Moving"))
    p = dim_products.select(F.col("product_key").alias("p_key"), "product_name", "category", "subcategory")
    j = b.join(p, F.col("product_key") == F.col("p_key"), "left")
    return j.select("product_key",
                    F.when(F.col("product_key").isNotNull(), F.col("fact_product_id")).alias("product_id"),
                    "product_name", "category", "subcategory", "total_sold_quantity",
                    "average_stock_turnover_ratio", "total_inventory_value",
                    cat.alias("product_movement_category"))


def rpt_supplier_contribution(fact: DataFrame, silver_products: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    cats = (silver_products.where(F.col("product_id").isNotNull())
            .select(F.col("product_id").alias("c_product_id"), "category"))
    g = (fact.groupBy("supplier_key", "product_key").agg(
        F.sum("purchased_quantity").cast("bigint").alias("supplier_purchased_quantity"),
        F.first("product_id", ignorenulls=True).alias("product_id"),
        F.first("supplier_id", ignorenulls=True).alias("fact_supplier_id"))
        .join(cats, F.col("product_id") == F.col("c_product_id"), "left"))
    totals = (g.where(F.col("category").isNotNull()).groupBy(F.col("category").alias("t_category"))
              .agg(F.sum("supplier_purchased_quantity").cast("bigint").alias("total_category_purchased_quantity")))
    j = g.join(totals, F.col("category") == F.col("t_category"), "left")
    u = dim_suppliers.select(F.col("supplier_key").alias("u_key"), "supplier_name")
    j = j.join(u, F.col("supplier_key") == F.col("u_key"), "left")
    total = F.col("total_category_purchased_quantity")
    return j.select("supplier_key",
                    F.when(F.col("supplier_key").isNotNull(), F.col("fact_supplier_id")).alias("supplier_id"),
                    "supplier_name", "category", "supplier_purchased_quantity", "total_category_purchased_quantity",
                    F.when(total > 0, F.col("supplier_purchased_quantity") * 100.0 / total)
                     .alias("supplier_contribution_percentage"))


def risk_band(share):
    return (F.when(share >= 50, "Very High").when(share >= 30, "High").when(share >= 15, "Medium")
            .otherwise("Low"))


def rpt_supplier_concentration(fact: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    g = fact.groupBy("supplier_key").agg(
        F.sum("purchased_quantity").cast("bigint").alias("total_purchased_quantity"),
        F.first("supplier_id", ignorenulls=True).alias("fact_supplier_id"))
    # one-row grand total: a broadcast of a single row is a proven size bound
    total = fact.agg(F.sum("purchased_quantity").cast("bigint").alias("all_supplier_purchased_quantity"))
    j = g.crossJoin(F.broadcast(total))
    u = dim_suppliers.select(F.col("supplier_key").alias("u_key"), "supplier_name")
    j = j.join(u, F.col("supplier_key") == F.col("u_key"), "left")
    all_q = F.col("all_supplier_purchased_quantity")
    share = F.when(all_q > 0, F.col("total_purchased_quantity") * 100.0 / all_q)
    return j.select("supplier_key",
                    F.when(F.col("supplier_key").isNotNull(), F.col("fact_supplier_id")).alias("supplier_id"),
                    "supplier_name", "total_purchased_quantity", "all_supplier_purchased_quantity",
                    share.alias("supplier_purchase_share_percentage"),
                    risk_band(share).alias("supplier_concentration_risk"))


def rpt_supply_timeliness(fact: DataFrame, dim_stores: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    status = F.when(F.col("snapshot_gap_flag"), "Delayed").otherwise("On Time")
    f = fact.withColumn("supply_status", status)
    # inventory_key is unique per fact row, so counting rows counts distinct keys
    g = f.groupBy("supplier_key", "store_key", "date_key", "supply_status").agg(
        F.count(F.lit(1)).alias("inventory_snapshot_count"),
        F.sum("purchased_quantity").cast("bigint").alias("total_purchased_quantity"),
        F.sum("sold_quantity").cast("bigint").alias("total_sold_quantity"),
        F.sum("ending_stock").cast("bigint").alias("total_ending_inventory"),
        F.sum("inventory_value").cast("decimal(38,2)").alias("total_inventory_value"),
        F.avg("snapshot_gap_days").alias("average_snapshot_gap_days"),
        F.sum(F.when(F.col("supply_status") == "On Time", 1).otherwise(0)).cast("bigint").alias("on_time_snapshot_count"),
        F.sum(F.when(F.col("supply_status") == "Delayed", 1).otherwise(0)).cast("bigint").alias("delayed_snapshot_count"),
        F.first("supplier_id", ignorenulls=True).alias("fact_supplier_id"),
        F.first("store_id", ignorenulls=True).alias("fact_store_id"))
    s = dim_stores.select(F.col("store_key").alias("s_key"), "store_name", "region", "store_type")
    u = dim_suppliers.select(F.col("supplier_key").alias("u_key"), "supplier_name", "supplier_type")
    j = (g.join(s, F.col("store_key") == F.col("s_key"), "left")
         .join(u, F.col("supplier_key") == F.col("u_key"), "left"))
    n = F.col("inventory_snapshot_count")
    d = key_to_date()

    def pct(c):
        return F.round(F.col(c).cast("decimal(38,6)") * 100 / n, 2).cast("decimal(38,2)")

    return j.select(
        "supplier_key", F.when(F.col("supplier_key").isNotNull(), F.col("fact_supplier_id")).alias("supplier_id"),
        "supplier_name", "supplier_type", "store_key",
        F.when(F.col("store_key").isNotNull(), F.col("fact_store_id")).alias("store_id"), "store_name", "region",
        "store_type", "date_key", d.alias("full_date"), F.year(d).alias("year"), F.month(d).alias("month"),
        F.quarter(d).alias("quarter"), "supply_status", "inventory_snapshot_count", "total_purchased_quantity",
        "total_sold_quantity", "total_ending_inventory", "total_inventory_value", "average_snapshot_gap_days",
        "on_time_snapshot_count", "delayed_snapshot_count", pct("on_time_snapshot_count").alias("on_time_percentage"),
        pct("delayed_snapshot_count").alias("delayed_percentage"))


def category_label(raw_category):
    """Category as products carry it: title-cased, then only ASCII letters and digits."""
    return pascal_case(raw_category)
