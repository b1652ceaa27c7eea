"""Dated product snapshots: file dates, the arrival-order watermark, product
history, low-stock alerts and price changes.

Each product file is a snapshot of the catalogue on the date in its name.
Per-file decisions (date, watermark) are made on one row per file, never on
the records, so the only record-level shuffles are keyed by product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.parse import (clean_id, field, parse_bool, parse_date, parse_decimal,
                                       parse_money, parse_whole)
from shelfwise.functions.text import join_labels, keep_clean, pascal_case, surrogate_key, title_case, title_clean
from shelfwise.operators.dedup import keep_first
from shelfwise.operators.envelope import flatten_records
from shelfwise.sources.feeds import read_listing
from shelfwise.sources.tables import schema_sync_merge

FIRST_WATERMARK = "1900-01-01"


def file_date(path: Column) -> Column:
    """First ``YYYY-MM-DD`` substring of a path that is a real calendar date."""
    candidates = F.regexp_extract_all(path, F.lit(r"(\d{4}-\d{2}-\d{2})"), 1)
    valid = F.filter(candidates, lambda s: s.try_cast("date").isNotNull())
    return F.try_element_at(valid, F.lit(1)).try_cast("date")


def product_file_watermarks(listing: DataFrame) -> DataFrame:
    """One row per product file with its snapshot date and whether the
    incremental load accepts it when files arrive in modification order.

    The load keeps rows dated strictly after the greatest date already loaded,
    and the first file is always taken. Because skipped files are never later
    than the watermark, the watermark before a file equals the greatest date of
    all earlier files: those of the same day of arrival, and those of earlier
    days, of which one value a day is carried on.
    """
    files = (listing.groupBy("source_file").agg(F.max("file_modified").alias("file_modified"))
             .select("*", file_date(F.col("source_file")).alias("snapshot_date"), F.col("file_modified").cast("date").alias("arrived")))
    per_day = files.groupBy("arrived").agg(F.max("snapshot_date").alias("newest"))
    days = per_day.agg(F.array_sort(F.collect_list(F.struct("arrived", "newest"))).alias("days"))
    before = lambda i: F.array_max(F.slice("days", F.lit(1), i)["newest"])
    carried = days.select(F.explode(F.transform("days", lambda day, i: F.struct(
        day["arrived"].alias("arrived"), before(i).alias("newest_before"), (i == 0).alias("first_day")))).alias("d")).select("d.*")
    w = Window.partitionBy("arrived").orderBy("file_modified", "source_file")
    same_day = F.max("snapshot_date").over(w.rowsBetween(Window.unboundedPreceding, -1))
    first = F.col("first_day") & (F.row_number().over(w) == 1)
    wm = F.coalesce(F.greatest(same_day, "newest_before"), F.lit(FIRST_WATERMARK).cast("date"))
    return (files.join(carried, "arrived").select("*", wm.alias("watermark_before"), first.alias("first"))
            .withColumn("accepted", F.col("first") | F.coalesce(F.col("snapshot_date") > F.col("watermark_before"), F.lit(False)))
            .select("source_file", "file_modified", "snapshot_date", "watermark_before", "accepted"))


def product_late_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_file_watermarks(read_listing(spark, base_dir, "products"))


def dated_snapshots(listing: DataFrame) -> DataFrame:
    """One product record per (product_id, snapshot_date) from files with a
    dated name (greatest file, line, position wins), with stock and price."""
    recs = flatten_records(listing, "products").withColumn("snapshot_date", file_date(F.col("source_file")))
    r = F.col("record")
    recs = recs.where(F.col("snapshot_date").isNotNull()).select(
        "source_file", "row_number", "position", "snapshot_date",
        clean_id(field(r, "product_id")).alias("product_id"),
        parse_whole(field(r, "stock_quantity")).alias("stock_quantity"),
        parse_whole(field(r, "reorder_level")).alias("reorder_level"),
        parse_money(field(r, "cost_price")).alias("cost_price"),
        parse_money(field(r, "unit_price")).alias("unit_price"),
        clean_id(field(r, "supplier_id")).alias("supplier_id"),
    ).where(F.col("product_id").isNotNull())
    order = [F.col("source_file").desc(), F.col("row_number").desc(), F.col("position").desc()]
    return keep_first(recs, ["product_id", "snapshot_date"], order)


def low_stock_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose latest dated snapshot is below its reorder level."""
    snaps = dated_snapshots(read_listing(spark, base_dir, "products"))
    latest = keep_first(snaps, ["product_id"], [F.col("snapshot_date").desc()])
    low = latest.where(F.col("stock_quantity").isNotNull() & F.col("reorder_level").isNotNull()
                       & (F.col("stock_quantity") < F.col("reorder_level")))
    return low.select("product_id", "snapshot_date", "stock_quantity", "reorder_level", "supplier_id",
                      (F.col("reorder_level") - F.col("stock_quantity")).alias("shortfall"))


def product_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit price changes between consecutive dated snapshots of each product."""
    snaps = dated_snapshots(read_listing(spark, base_dir, "products"))
    w = Window.partitionBy("product_id").orderBy("snapshot_date")
    s = snaps.select("product_id", "snapshot_date", F.col("unit_price").alias("new_price"),
                     F.lag("unit_price").over(w).alias("previous_price"),
                     F.lag("snapshot_date").over(w).alias("previous_date"))
    changed = s.where(F.col("new_price").isNotNull() & F.col("previous_price").isNotNull()
                      & (F.col("new_price") != F.col("previous_price")))
    pct = F.when(F.col("previous_price") > 0,
                 (F.col("new_price") - F.col("previous_price")).cast("double")
                 / F.col("previous_price").cast("double") * 100)
    return changed.select("product_id", "snapshot_date", "previous_date", "previous_price", "new_price",
                          pct.alias("change_pct"))


# ----------------------------------------------------------------- history rows
def history_rows(records: DataFrame) -> DataFrame:
    """Cleaned product-history columns for flattened product records that carry
    ``source_snapshot_date`` and ``loaded_at``."""
    r = F.col("record")
    raw_id = field(r, "product_id")
    stock = parse_whole(field(r, "stock_quantity"))
    reorder = parse_whole(field(r, "reorder_level"))
    price, cost = parse_money(field(r, "unit_price")), parse_money(field(r, "cost_price"))
    name, desc, specs = (F.trim(field(r, k)) for k in ("name", "short_description", "technical_specs"))
    return records.select(
        surrogate_key(raw_id, F.col("source_snapshot_date")).alias("product_history_key"),
        clean_id(raw_id).alias("product_id"),
        "source_snapshot_date",
        pascal_case(field(r, "name")).alias("product_name"),
        keep_clean(field(r, "short_description"), ".,;:/()&%-").alias("short_description"),
        keep_clean(field(r, "technical_specs"), ".,;:/()&%-_=").alias("technical_specs"),
        join_labels(" - ", name, desc, specs).alias("full_description"),
        pascal_case(field(r, "category")).alias("category"),
        pascal_case(field(r, "subcategory")).alias("subcategory"),
        pascal_case(field(r, "product_line")).alias("product_line"),
        title_case(F.trim(field(r, "brand"))).alias("brand"),
        title_case(F.trim(field(r, "color"))).alias("color"),
        title_case(F.trim(field(r, "size"))).alias("size"),
        clean_id(field(r, "supplier_id")).alias("supplier_id"),
        price.alias("unit_price"), cost.alias("cost_price"),
        stock.alias("stock_quantity"), reorder.alias("reorder_level"),
        F.when(price > 0, ((price - cost) / price * 100).cast("double")).alias("profit_margin_percentage"),
        F.when(stock.isNotNull() & reorder.isNotNull(), stock < reorder).alias("low_stock_flag"),
        parse_date(field(r, "last_modified_date")).alias("last_modified_date"),
        F.trim(field(r, "dimensions")).alias("dimensions"),
        F.trim(field(r, "warranty_period")).alias("warranty_period"),
        F.regexp_replace(field(r, "weight"), r"[^0-9.\-]", "").try_cast("decimal(10,2)").alias("weight_kg"),
        parse_date(field(r, "launch_date")).alias("launch_date"),
        parse_bool(field(r, "is_featured"), False).alias("is_featured"),
        "source_file", "loaded_at", "file_modified", "row_number", "position",
    )


def dedup_history(rows: DataFrame) -> DataFrame:
    """One row per (product_id, source_snapshot_date): greatest file, load time, line, then position."""
    order = [F.col(c).desc() for c in ("source_file", "loaded_at", "row_number", "position")]
    return keep_first(rows, ["product_id", "source_snapshot_date"], order).drop("row_number", "position")


def history_from_files(listing: DataFrame, loaded_at: str) -> DataFrame:
    recs = (flatten_records(listing, "products")
            .withColumn("source_snapshot_date", file_date(F.col("source_file")))
            .withColumn("loaded_at", F.lit(loaded_at).cast("timestamp")))
    return dedup_history(history_rows(recs))


def build_product_history(listing: DataFrame, loaded_at: str = "2024-09-28 00:00:00") -> DataFrame:
    """Product history as the incremental load leaves it after every product
    file has arrived in modification order: rows of accepted files only."""
    accepted = product_file_watermarks(listing).where("accepted").select("source_file")
    return history_from_files(listing.join(accepted, "source_file", "left_semi"), loaded_at)


def extend_product_history(history: DataFrame | None, listing: DataFrame,
                           loaded_at: str = "2024-09-28 00:00:00") -> DataFrame:
    """A stored product history with the files that arrived since added.

    ``listing`` holds all files so far. A file is loaded once, and only if it
    passed the date watermark when it arrived, so loads in any number of steps
    give what one load of everything gives. The result has today's columns.
    """
    if history is not None:
        accepted = product_file_watermarks(listing).where("accepted").select("source_file")
        new = accepted.join(history.select("source_file"), "source_file", "left_anti")
        rows = history_from_files(listing.join(new, "source_file", "left_semi"), loaded_at)
        return schema_sync_merge(history, rows, ["product_id", "source_snapshot_date"])
    return build_product_history(listing, loaded_at)
