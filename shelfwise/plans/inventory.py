"""Daily stock movement per product, store and snapshot date.

Stock is reported per product (not per store) in dated product files. Each
snapshot is paired with every store that has ever ordered the product, and
sales of that exact day are attached. Window work (previous snapshot, gap)
runs on the per-product snapshots, and a store brings its sales days along, so
all shuffles come *before* the store fan-out: they move products × dates and
products × stores, never products × stores × dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import surrogate_key
from shelfwise.operators.envelope import shuffled
from shelfwise.plans.orders import build_daily_units_sold

INVENTORY_COLUMNS = ("product_id", "store_id", "inventory_date", "beginning_stock", "sold_quantity",
                     "purchased_quantity", "ending_stock", "inventory_value", "stock_turnover_ratio",
                     "snapshot_gap_days", "snapshot_gap_flag", "supplier_id",
                     "supplier_contribution_percentage")


def product_store_pairs(order_items: DataFrame) -> DataFrame:
    """Distinct (product, store) pairs seen in any order item, any status."""
    return (order_items.where(F.col("product_id").isNotNull() & F.col("store_id").isNotNull())
            .select("product_id", "store_id").distinct())


def build_silver_inventory(snapshots: DataFrame, order_items: DataFrame,
                           daily_units: DataFrame | None = None) -> DataFrame:
    """Inventory rows from dated product snapshots and silver order items.

    ``snapshots``: one row per (product_id, snapshot_date) with stock_quantity,
    reorder_level, cost_price and supplier_id. Also returns ``reorder_level``.
    """
    w = Window.partitionBy("product_id").orderBy("snapshot_date")
    per_product = snapshots.select(
        "product_id", F.col("snapshot_date").alias("inventory_date"),
        F.col("stock_quantity").alias("ending_stock"),
        F.lag("stock_quantity").over(w).alias("beginning_stock"),
        F.coalesce(F.datediff("snapshot_date", F.lag("snapshot_date").over(w)), F.lit(0)).alias("snapshot_gap_days"),
        "cost_price", "reorder_level", "supplier_id",
    )
    if daily_units is None:
        daily_units = build_daily_units_sold(order_items)
    sold = daily_units.groupBy("product_id", "store_id").agg(
        F.map_from_entries(F.collect_list(F.struct("order_date", "sold_quantity"))).alias("sold_on"))
    pairs = product_store_pairs(order_items).join(sold, ["product_id", "store_id"], "left")
    rows = (shuffled(per_product).join(pairs, "product_id")
            .withColumn("sold_quantity", F.coalesce(F.try_element_at("sold_on", "inventory_date"), F.lit(0)).cast("bigint")))
    b0, e0 = F.coalesce("beginning_stock", F.lit(0)), F.coalesce("ending_stock", F.lit(0))
    purchased = (e0 - b0 + F.col("sold_quantity")).cast("bigint")
    average = (b0 + e0) / 2.0
    return rows.select(
        surrogate_key(F.col("product_id"), F.col("store_id"),
                      F.date_format("inventory_date", "yyyy-MM-dd")).alias("inventory_key"),
        "product_id", "store_id", "inventory_date", "beginning_stock", "sold_quantity",
        purchased.alias("purchased_quantity"), "ending_stock",
        (F.col("ending_stock") * F.col("cost_price")).cast("decimal(38,2)").alias("inventory_value"),
        F.when(average > 0, F.col("sold_quantity") / average).alias("stock_turnover_ratio"),
        F.col("snapshot_gap_days").cast("int").alias("snapshot_gap_days"),
        (F.col("snapshot_gap_days") > 1).alias("snapshot_gap_flag"),
        "supplier_id",
        F.when(purchased > 0, 100).otherwise(0).cast("int").alias("supplier_contribution_percentage"),
        "reorder_level",
        F.coalesce(F.col("ending_stock") < F.col("reorder_level"), F.lit(False)).alias("low_stock_flag"),
        (purchased < 0).alias("negative_inferred_purchase_flag"),
    )


def negative_purchase_exceptions(inventory: DataFrame) -> DataFrame:
    """Rows whose stock fell more than recorded sales explain."""
    return inventory.where(F.col("purchased_quantity") < 0).select(
        "product_id", "store_id", "inventory_date", "beginning_stock", "sold_quantity", "ending_stock",
        "purchased_quantity", (-F.col("purchased_quantity")).alias("unexplained_loss"))


def stock_ageing(snapshots: DataFrame, daily_units: DataFrame) -> DataFrame:
    """When the stock on hand was received and what it cost, if units received first are sold first.

    ``snapshots`` hold ``product_id, snapshot_date, stock_quantity, cost_price``, ``daily_units``
    the units sold per product and day. Units received at a snapshot are the rise in stock since
    the one before it plus what was sold since, at least 0; a product's first stock is received
    as a whole. Snapshots without a stock figure are passed over, negative stock counts as 0.
    """
    sold = daily_units.groupBy("product_id", F.col("order_date").alias("day")).agg(F.sum("sold_quantity").alias("sold"))
    known = snapshots.where(F.col("stock_quantity").isNotNull()).select(
        "product_id", F.col("snapshot_date").alias("day"), F.greatest("stock_quantity", F.lit(0)).alias("stock"), "cost_price")
    # a product has one row per day and kind at most
    by_day = Window.partitionBy("product_id").orderBy("day")
    both = known.unionByName(sold, allowMissingColumns=True).withColumn("sold_so_far", F.coalesce(F.sum("sold").over(by_day), F.lit(0)))
    rows = both.where(F.col("stock").isNotNull())
    since = F.greatest(F.col("sold_so_far") - F.lag("sold_so_far").over(by_day), F.lit(0))
    before = F.lag("stock").over(by_day)
    received = F.when(before.isNull(), F.col("stock")).otherwise(F.greatest(F.col("stock") - before + since, F.lit(0)))
    rows = rows.withColumn("received", received)
    newest = Window.partitionBy("product_id").orderBy(F.col("day").desc())
    later = F.sum("received").over(newest) - F.col("received")
    rows = rows.select("*", F.first("stock").over(newest).alias("on_hand"), F.first("day").over(newest).alias("snapshot_date"),
                       later.alias("later"))
    left = F.least(F.col("received"), F.col("on_hand") - F.col("later")).cast("bigint")
    return rows.withColumn("units_left", left).where("units_left > 0").select(
        "product_id", F.col("day").alias("received_date"), "snapshot_date", F.datediff("snapshot_date", "day").alias("age_days"),
        "units_left", F.col("cost_price").alias("unit_cost"),
        (F.col("units_left") * F.col("cost_price")).cast("decimal(38,2)").alias("stock_value"))
