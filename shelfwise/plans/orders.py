"""Order jobs: headers, items, per-order rollups, profit, delivery and time
features, and the silver orders and order-items tables.

Orders are the largest feed. Records are parsed once; headers and items are
both derived from the same flattened records. The shuffles are: one by
``order_id`` to keep the latest header and one by ``order_id`` to sum items;
the join of the two needs no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.parse import (clean_id, field, parse_date, parse_decimal, parse_money,
                                       parse_timestamp, parse_whole)
from shelfwise.functions.text import surrogate_key
from shelfwise.operators.dedup import keep_first, keep_latest, latest_first
from shelfwise.operators.envelope import flatten_records, shuffled
from shelfwise.sources.feeds import read_listing

COMPLETED_STATUSES = ("completed", "delivered")
AS_OF = "2024-09-28"

TOTAL_COLS = ("total_items", "total_quantity", "total_amount", "total_cost", "total_discount",
              "line_revenue")
LINEAGE = ("source_file", "row_number", "position")


def order_records(listing: DataFrame) -> DataFrame:
    """Flattened order records with parsed header fields (every version kept)."""
    r = F.col("record")
    return flatten_records(listing, "orders").select(
        "source_file", "row_number", "position", "file_modified", "record",
        clean_id(field(r, "order_id")).alias("order_id"),
        clean_id(field(r, "customer_id")).alias("customer_id"),
        clean_id(field(r, "store_id")).alias("store_id"),
        clean_id(field(r, "employee_id")).alias("employee_id"),
        clean_id(field(r, "campaign_id")).alias("campaign_id"),
        clean_id(field(r, "order_status")).alias("order_status"),
        parse_timestamp(field(r, "order_date")).alias("order_datetime"),
        parse_date(field(r, "shipping_date")).alias("shipping_date"),
        parse_date(field(r, "delivery_date")).alias("delivery_date"),
        parse_date(field(r, "estimated_delivery_date")).alias("estimated_delivery_date"),
        parse_decimal(field(r, "discount_amount"), 18, 6, 0).alias("order_discount_amount"),
        parse_money(field(r, "shipping_cost"), 0).alias("shipping_cost"),
        parse_money(field(r, "tax_amount"), 0).alias("tax_amount"),
    ).withColumn("order_date", F.col("order_datetime").cast("date"))


def order_item_rows(records: DataFrame) -> DataFrame:
    """One row per element of each record's ``order_items`` array."""
    items = records.select(
        *LINEAGE, "order_id", "customer_id", "store_id",
        parse_date(field(F.col("record"), "order_date")).alias("order_date"), "order_status",
        F.posexplode(F.try_variant_get("record", "$.order_items", "array<variant>")).alias("item_pos", "item"),
    )
    i = F.col("item")
    return items.select(
        *LINEAGE, "order_id", "customer_id", "store_id", "order_date", "order_status",
        (F.col("item_pos") + 1).cast("int").alias("item_number"),
        clean_id(field(i, "product_id")).alias("product_id"),
        parse_whole(field(i, "quantity"), 0).alias("quantity"),
        parse_money(field(i, "unit_price")).alias("sent_price"),
        parse_money(field(i, "unit_price"), 0).alias("unit_price"),
        parse_money(field(i, "cost_price"), 0).alias("cost_price"),
        parse_decimal(field(i, "discount_amount"), 18, 6, 0).alias("discount"),
    )


def _item_sums(items: DataFrame, keys: list[str]) -> DataFrame:
    amount = F.col("quantity") * F.col("unit_price")
    return items.groupBy(*keys).agg(
        F.count("product_id").alias("total_items"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(amount).cast("decimal(38,2)").alias("total_amount"),
        F.sum(F.col("quantity") * F.col("cost_price")).cast("decimal(38,2)").alias("total_cost"),
        F.sum("discount").cast("decimal(38,6)").alias("total_discount"),
        F.sum(amount * (F.lit(1) - F.col("discount"))).cast("double").alias("line_revenue"),
    )


def _zero_fill(df: DataFrame) -> DataFrame:
    zeros = {"total_items": 0, "total_quantity": 0, "total_amount": 0, "total_cost": 0,
             "total_discount": 0, "line_revenue": 0.0}
    return df.select(*[c for c in df.columns if c not in zeros],
                     *[F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)).alias(c)
                       for c, v in zeros.items()])


def _by_order(rows: DataFrame) -> DataFrame:
    """Rows dealt out by order before one per key is chosen. Few orders are sent
    twice, so choosing in each map task first would only sort whole input splits."""
    return rows.repartition("order_id")


def kept_headers(records: DataFrame) -> DataFrame:
    """One header per order_id (latest order timestamp, NULLs last, then greatest
    file, line, position); records without an id keep one per line."""
    return keep_latest(_by_order(records.drop("record")), "order_id", latest_first("order_datetime"))


def record_totals(records: DataFrame) -> DataFrame:
    """Every version of every order with the totals of its own items."""
    sums = _item_sums(order_item_rows(records), list(LINEAGE))
    return _zero_fill(records.drop("record").join(shuffled(sums), list(LINEAGE), "left"))


def headers_with_totals(records: DataFrame, all_versions: bool = True) -> DataFrame:
    """Kept headers joined to their item totals.

    ``all_versions=True`` sums the items of every record carrying the id (re-sent
    orders count again, as the warehouse has always reported); ``False`` sums
    only the kept record's own items. Headers without an id get zero totals in
    the first form.
    """
    headers = kept_headers(records)
    items = order_item_rows(records)
    if all_versions:
        sums = _item_sums(items.where(F.col("order_id").isNotNull()), ["order_id"])
        joined = headers.join(shuffled(sums), "order_id", "left")
    else:
        sums = _item_sums(items, list(LINEAGE))
        joined = headers.join(shuffled(sums), list(LINEAGE), "left")
    return _zero_fill(joined)


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per kept order header: counts and amounts over every version's items."""
    h = headers_with_totals(order_records(read_listing(spark, base_dir, "orders")))
    return h.select("order_id", *LINEAGE, *TOTAL_COLS)


def orders_dedup_first_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per kept order header: counts and amounts over the kept version's items only."""
    h = headers_with_totals(order_records(read_listing(spark, base_dir, "orders")), all_versions=False)
    return h.select("order_id", *LINEAGE, *TOTAL_COLS)


def profit_columns(df: DataFrame) -> DataFrame:
    """Profit after item and order discounts, cost, shipping and tax; margin on
    line revenue (NULL unless line revenue is positive)."""
    profit = (F.col("line_revenue") * (F.lit(1.0) - F.col("order_discount_amount").cast("double"))
              - F.col("total_cost").cast("double") - F.col("shipping_cost").cast("double")
              - F.col("tax_amount").cast("double"))
    return (df.withColumn("profit_amount", profit)
              .withColumn("profit_margin_percentage",
                          F.when(F.col("line_revenue") > 0,
                                 F.col("profit_amount") / F.col("line_revenue") * 100)))


def order_profitability(spark: SparkSession, base_dir: str) -> DataFrame:
    h = profit_columns(headers_with_totals(order_records(read_listing(spark, base_dir, "orders"))))
    return h.select("order_id", *LINEAGE, "profit_amount", "profit_margin_percentage")


def delivery_columns(df: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Delivery status and processing and shipping durations in days."""
    d, e, s, o = (F.col("delivery_date"), F.col("estimated_delivery_date"), F.col("shipping_date"),
                  F.col("order_date"))
    status = (F.when(d.isNotNull() & e.isNotNull() & (d <= e), "On Time")
              .when(d.isNotNull() & e.isNotNull() & (d > e), "Delayed")
              .when(d.isNull() & e.isNotNull() & (F.lit(as_of).cast("date") > e), "Potentially Delayed")
              .otherwise("In Transit"))
    return (df.withColumn("delivery_status", status)
              .withColumn("processing_days", F.datediff(s, o))
              .withColumn("shipping_days", F.datediff(d, s)))


def order_delivery_status(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    h = delivery_columns(kept_headers(order_records(read_listing(spark, base_dir, "orders"))), as_of)
    return h.select("order_id", *LINEAGE, "delivery_status", "processing_days", "shipping_days")


def time_columns(df: DataFrame) -> DataFrame:
    """Hour, time-of-day band, ISO week, month, quarter and year of the order."""
    ts = F.col("order_datetime")
    hour = F.hour(ts)
    band = (F.when((hour >= 5) & (hour < 12), "Morning").when((hour >= 12) & (hour < 17), "Afternoon")
            .when((hour >= 17) & (hour < 22), "Evening").otherwise("Night"))
    return df.select("*", hour.alias("order_hour"), band.alias("order_time_of_day"),
                     F.weekofyear(ts).alias("order_week"), F.month(ts).alias("order_month"),
                     F.quarter(ts).alias("order_quarter"), F.year(ts).alias("order_year"))


def order_time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    h = time_columns(kept_headers(order_records(read_listing(spark, base_dir, "orders"))))
    return h.select("order_id", *LINEAGE, "order_hour", "order_time_of_day", "order_week",
                    "order_month", "order_quarter", "order_year")


def build_silver_orders(records: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One current row per order: ids, dates, money, item rollups (over every
    version), profit, calendar parts, durations and delivery status."""
    h = headers_with_totals(records)
    h = time_columns(delivery_columns(profit_columns(h), as_of))
    return h.select(
        "order_id", "customer_id", "store_id", "employee_id", "campaign_id",
        "order_datetime", "order_date", "shipping_date", "delivery_date", "estimated_delivery_date",
        "order_discount_amount", "shipping_cost", "tax_amount",
        "total_items", "total_quantity", "total_amount", "total_cost", "total_discount",
        "line_revenue", F.col("total_cost").alias("line_cost"),
        "order_hour", "order_time_of_day", "order_week", "order_month", "order_quarter", "order_year",
        "profit_amount", "profit_margin_percentage", "processing_days", "shipping_days",
        "delivery_status", "order_status", "file_modified", *LINEAGE,
    )


def kept_items(records: DataFrame) -> DataFrame:
    """One current row per (order_id, item_number): the item from the record with
    the latest order date (NULLs last), then greatest file, line, position.
    Items are matched by position, so an item dropped from a later version of
    an order survives from the earlier one."""
    order = [F.col("order_date").desc_nulls_last(), F.col("source_file").desc(),
             F.col("row_number").desc(), F.col("position").desc()]
    return keep_first(_by_order(order_item_rows(records)), ["order_id", "item_number"], order)


def build_silver_order_items(records: DataFrame) -> DataFrame:
    """The current order items with their key and discount rate."""
    return kept_items(records).select(
        surrogate_key(F.col("order_id"), F.col("item_number")).alias("order_item_key"),
        "order_id", "item_number", "customer_id", "store_id", "order_date", "order_status",
        "product_id", "quantity", "unit_price", "cost_price",
        F.col("discount").alias("discount_percentage"),
        (F.col("discount") / F.lit(100)).cast("decimal(18,8)").alias("discount_rate"),
        "source_file", "row_number",
    )


def sold_items(order_items: DataFrame) -> DataFrame:
    """Completed or delivered items with a product, a store and a day."""
    return order_items.where(
        F.lower("order_status").isin(*COMPLETED_STATUSES)
        & F.col("product_id").isNotNull() & F.col("store_id").isNotNull() & F.col("order_date").isNotNull())


def build_daily_units_sold(order_items: DataFrame) -> DataFrame:
    """Units of completed or delivered items per product, store and day."""
    return sold_items(order_items).groupBy("product_id", "store_id", "order_date").agg(
        F.sum("quantity").cast("bigint").alias("sold_quantity"))


def build_store_daily_sales(records: DataFrame) -> DataFrame:
    h = headers_with_totals(records)
    return h.groupBy("store_id", F.col("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"),
        F.sum("line_revenue").alias("line_revenue"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
    )
