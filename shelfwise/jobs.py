"""Entry points: one function per warehouse job, each taking a session and the
folder holding the feed listings, and returning the job's result DataFrame.

Jobs that the warehouse stores (silver and gold tables) write their table
under a fresh run folder in the shared storage root and return it read back;
reports are registered as temporary views. Jobs that can continue an earlier
run take its folder (``table_dir``, ``bronze_dir``, ``report_dir``, ``run_dir``).
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.plans import audits, entities, history, inventory, marketing, orders, products, reports, sales
from shelfwise.plans.warehouse import Warehouse
from shelfwise.session import new_run_dir, store
from shelfwise.sources import bronze
from shelfwise.sources.feeds import read_listing
from shelfwise.sources.tables import read_latest, write_next

LOADED_AT = "2024-09-28 00:00:00"
RUN_TS = "2024-09-28 00:00:00"


# ----------------------------------------------------------------- bronze and feed audits
def bronze_ingest_feeds(spark: SparkSession, base_dir: str, loaded_at: str = LOADED_AT,
                        batch_id: str = "batch-0001", bronze_dir: str | None = None) -> DataFrame:
    bronze_dir = bronze_dir or new_run_dir(spark, "bronze")
    bronze.ingest_feeds(spark, base_dir, bronze_dir, loaded_at, batch_id)
    return bronze.read_bronze(spark, bronze_dir)


def bronze_from_json_folders(spark: SparkSession, folders: dict[str, str], loaded_at: str = LOADED_AT,
                             batch_id: str = "batch-0001", bronze_dir: str | None = None) -> DataFrame:
    """Bronze straight from one folder of JSON files per feed name, each line with its path, number and file time."""
    bronze_dir = bronze_dir or new_run_dir(spark, "bronze")
    bronze.ingest_json_folders(spark, folders, bronze_dir, loaded_at, batch_id)
    return bronze.read_bronze(spark, bronze_dir, list(folders))


feed_envelope_flatten = audits.feed_envelope_flatten
bronze_batch_audit = audits.bronze_batch_audit
record_version_audit = audits.record_version_audit
late_order_arrivals = audits.late_order_arrivals
order_status_vocabulary = audits.order_status_vocabulary
resent_order_audit = audits.resent_order_audit
orphan_references = audits.orphan_references
product_late_file_audit = products.product_late_file_audit


def source_freshness(spark: SparkSession, base_dir: str, now: str = audits.FRESHNESS_NOW) -> DataFrame:
    """Each feed's age against its limits. Feeds past the first limit are warned of; one past the second fails the run."""
    freshness = audits.source_freshness(spark, base_dir, now)
    late = audits.enforce_freshness(freshness)
    if late:
        warnings.warn(f"feeds without recent files: {', '.join(sorted(late))}", stacklevel=2)
    return freshness


def feed_quarantine_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable feed lines with the reason, written to a quarantine table."""
    path = f"{new_run_dir(spark, 'quarantine')}/bad_lines"
    audits.feed_quarantine_bad_lines(spark, base_dir).write.parquet(path)
    return spark.read.parquet(path)


# ----------------------------------------------------------------- orders
order_totals = orders.order_totals
orders_dedup_first_totals = orders.orders_dedup_first_totals
order_profitability = orders.order_profitability
order_delivery_status = orders.order_delivery_status
order_time_features = orders.order_time_features


def silver_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).silver_orders


def silver_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).silver_order_items


def daily_units_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = orders.order_records(read_listing(spark, base_dir, "orders"))
    return orders.build_daily_units_sold(orders.build_silver_order_items(recs))


def store_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.build_store_daily_sales(orders.order_records(read_listing(spark, base_dir, "orders")))


def top_selling_products(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` products by completed or delivered units (a top-k report)."""
    units = daily_units_sold(spark, base_dir).groupBy("product_id").agg(
        F.sum("sold_quantity").cast("bigint").alias("units"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("order_date").alias("days"))
    best = units.orderBy(F.col("units").desc(), F.col("product_id").asc()).limit(top)
    w = Window.orderBy(F.col("units").desc(), F.col("product_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "units", "stores", "days")


# ----------------------------------------------------------------- silver entities
def silver_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).silver_customers


def silver_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).silver_employees


def silver_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).silver_products


def silver_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).silver_stores


def silver_suppliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).silver_suppliers


def silver_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).silver_campaigns.select(
        "campaign_id", "campaign_name", "campaign_type", "target_audience_segmentation", "start_date",
        "end_date", "budget", "total_cost", "total_revenue", "roi_calculation", "last_modified_date",
        "campaign_duration_days", "source_file", "row_number")


contact_validation = entities.contact_validation
postal_code_validation = entities.postal_code_validation
customer_age_segments = entities.customer_age_segments
store_performance_flags = entities.store_performance_flags


# ----------------------------------------------------------------- products and inventory
def silver_product_history(spark: SparkSession, base_dir: str, loaded_at: str = LOADED_AT,
                           table_dir: str | None = None) -> DataFrame:
    table_dir = table_dir or new_run_dir(spark, "product-history")
    listing = read_listing(spark, base_dir, "products")
    write_next(products.extend_product_history(read_latest(spark, table_dir), listing, loaded_at), table_dir)
    return read_latest(spark, table_dir)


def silver_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).silver_inventory.select(*inventory.INVENTORY_COLUMNS)


def negative_purchase_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return inventory.negative_purchase_exceptions(Warehouse(spark, base_dir).silver_inventory)


low_stock_alerts = products.low_stock_alerts
product_price_changes = products.product_price_changes


# ----------------------------------------------------------------- star schema
def dim_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).dim_campaigns


def dim_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).dim_products


def dim_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).dim_stores


def dim_suppliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).dim_suppliers


FACT_INVENTORY_COLUMNS = ("inventory_key", "product_key", "date_key", "store_key", "supplier_key",
                          "beginning_stock", "purchased_quantity", "sold_quantity", "ending_stock",
                          "inventory_value", "stock_turnover_ratio", "supplier_contribution_percentage",
                          "snapshot_gap_flag", "snapshot_gap_days")


def fact_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).fact_inventory.select(*FACT_INVENTORY_COLUMNS)


def purchase_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).purchase_flags.select(
        "order_id", "source_file", "row_number", "position", "customer_id", "order_day", "total_amount",
        "is_first_purchase", "is_repeat_purchase")


def campaign_customer_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return marketing.campaign_customer_metrics(w.purchase_flags, w.silver_campaigns)


def campaign_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).campaign_daily_sales.select(
        "campaign_id", "full_date", "date_key", "total_sales_influenced")


def fact_marketing_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).fact_marketing_performance


def campaign_roi_budget_once(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return reports.campaign_roi_budget_once(w.campaign_daily_sales, w.silver_campaigns)


def _report(name: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return Warehouse(spark, base_dir).report(name)
    job.__name__ = name
    job.__doc__ = f"The {name} report, published as a temporary view of that name."
    return job


rpt_customer_engagement = _report("rpt_customer_engagement")
rpt_roi_by_campaign_type = _report("rpt_roi_by_campaign_type")
rpt_sales_impact = _report("rpt_sales_impact")
rpt_inventory_valuation = _report("rpt_inventory_valuation")
rpt_stock_turnover = _report("rpt_stock_turnover")
rpt_product_movement = _report("rpt_product_movement")
rpt_supplier_contribution = _report("rpt_supplier_contribution")
rpt_supplier_concentration = _report("rpt_supplier_concentration")
rpt_supply_timeliness = _report("rpt_supply_timeliness")


# ----------------------------------------------------------------- type-2 histories
def _snapshot(feed: str):
    def job(spark: SparkSession, base_dir: str, run_ts: str = RUN_TS, table_dir: str | None = None) -> DataFrame:
        table_dir = table_dir or new_run_dir(spark, f"snapshot-{feed}")
        h = history.snapshot_run(read_listing(spark, base_dir, feed), feed, read_latest(spark, table_dir), run_ts)
        write_next(h, table_dir)
        return read_latest(spark, table_dir)
    job.__name__ = f"snapshot_{feed}"
    job.__doc__ = (f"One snapshot run of {feed}, merged into the history in ``table_dir``; "
                   "a new folder gets one open version per key.")
    return job


snapshot_campaigns = _snapshot("campaigns")
snapshot_customers = _snapshot("customers")
snapshot_employees = _snapshot("employees")
snapshot_products = _snapshot("products")
snapshot_stores = _snapshot("stores")
snapshot_suppliers = _snapshot("suppliers")


def snapshot_replay_customers(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """The customers' history from one run per file date, written to ``table_dir``.

    Every run sees all files so far, so replaying them again after new files came
    extends the stored history, and without new files leaves it as it is."""
    table_dir = table_dir or new_run_dir(spark, "customer-history")
    write_next(history.replay_customer_history(read_listing(spark, base_dir, "customers")), table_dir)
    return read_latest(spark, table_dir)


def product_listing_history(spark: SparkSession, base_dir: str, table_dir: str | None = None,
                            until: str | None = None) -> DataFrame:
    """Which products the dated snapshots listed when: a type-2 history that closes
    products a snapshot no longer holds and reopens those that return. Snapshots
    later than the history in ``table_dir``, up to ``until``, are merged into it."""
    table_dir = table_dir or new_run_dir(spark, "product-listing")
    before = read_latest(spark, table_dir)
    after = history.extend_product_listing(before, read_listing(spark, base_dir, "products"), until)
    if after is not before:
        write_next(after, table_dir)
    return read_latest(spark, table_dir).drop("last_run")


# ----------------------------------------------------------------- data quality
def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    from shelfwise.plans import quality
    return _stored(spark, "check_not_null", quality.check_not_null(Warehouse(spark, base_dir).tables()))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    from shelfwise.plans import quality
    return _stored(spark, "check_unique", quality.check_unique(Warehouse(spark, base_dir).tables()))


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    from shelfwise.plans import quality
    return _stored(spark, "check_relationships", quality.check_relationships(Warehouse(spark, base_dir).tables()))


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    path = f"{new_run_dir(spark, 'checks')}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def run_quality_checks(wh: Warehouse, report_dir: str, run_id: str, checked_at: str = RUN_TS,
                       now: str = audits.FRESHNESS_NOW) -> DataFrame:
    """Run every declared check on a built warehouse and append one result row
    per check to the stored quality report; returns the whole report."""
    from shelfwise.plans import quality
    tables = wh.tables()
    results = quality.quality_results(
        run_id, checked_at, quality.check_not_null(tables), quality.check_unique(tables),
        quality.check_relationships(tables), audits.source_freshness(wh.spark, wh.base_dir, now))
    previous = read_latest(wh.spark, report_dir)
    report = results if previous is None else previous.unionByName(results)
    write_next(report, report_dir)
    return read_latest(wh.spark, report_dir)


def quality_report(spark: SparkSession, base_dir: str, run_id: str = "run-0001",
                   report_dir: str | None = None) -> DataFrame:
    wh = Warehouse(spark, base_dir)
    return run_quality_checks(wh, report_dir or f"{wh.run_dir}/quality_report", run_id)


def warehouse_build_all(spark: SparkSession, base_dir: str, run_id: str = "run-0001") -> DataFrame:
    """The whole build in dependency order: bronze, silver, product history,
    inventory, type-2 histories, star schema, the nine reports (as views) and
    the checks. Returns one row per stored table with its row count."""
    run_dir = new_run_dir(spark, "build")
    bronze_dir = f"{run_dir}/bronze"
    bronze.ingest_feeds(spark, base_dir, bronze_dir, LOADED_AT, run_id)
    wh = Warehouse(spark, base_dir, run_dir=f"{run_dir}/tables")
    wh.listing = lambda feed: bronze.bronze_as_listing(bronze.read_bronze(spark, bronze_dir, [feed]), feed)
    audits.enforce_freshness(audits.source_freshness(spark, base_dir))
    counts = []
    for name, df in wh.tables().items():
        counts.append((name, df.count()))
    for feed in ("campaigns", "customers", "employees", "products", "stores", "suppliers"):
        snap = history.snapshot_run(wh.listing(feed), feed, None, RUN_TS)
        path = f"{run_dir}/snapshots/{feed}"
        snap.write.parquet(path)
        counts.append((f"snapshot_{feed}", spark.read.parquet(path).count()))
    for name in Warehouse.REPORTS:
        counts.append((name, wh.report(name).count()))
    report = run_quality_checks(wh, f"{run_dir}/quality_report", run_id)
    counts.append(("quality_report", report.count()))
    return spark.createDataFrame(counts, "table string, row_count bigint")


# ----------------------------------------------------------------- analytics
def customer_lifetime_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    from shelfwise.plans import analytics
    return analytics.customer_lifetime_summary(Warehouse(spark, base_dir).purchase_flags)


def customer_rfm_scores(spark: SparkSession, base_dir: str, as_of: str = orders.AS_OF) -> DataFrame:
    """Every customer scored by recency, frequency and amount of their orders."""
    return sales.customer_rfm_scores(customer_lifetime_summary(spark, base_dir), as_of)


def sales_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each day's reported sales were revised as later files arrived."""
    return sales.sales_restatements(Warehouse(spark, base_dir).order_records)


def stock_ageing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stock on hand by the day it was received, with its cost."""
    wh = Warehouse(spark, base_dir)
    return inventory.stock_ageing(wh.product_snapshots, wh.daily_units_sold)


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers of each first-purchase month who order again later, and their spend."""
    return sales.customer_cohort_retention(Warehouse(spark, base_dir).purchase_flags)


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support, confidence and lift of every two products that share an order."""
    return sales.products_bought_together(Warehouse(spark, base_dir).silver_order_items)


def sales_by_region_category_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and amounts by store region, product category and month, with all subtotals."""
    wh = Warehouse(spark, base_dir)
    return sales.sales_by_region_category_month(wh.silver_order_items, wh.silver_stores, wh.silver_products)


def sold_vs_list_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ordered item's price against the list price in force on the order day."""
    wh = Warehouse(spark, base_dir)
    items = store(orders.kept_items(wh.order_records).select(
        "order_id", "item_number", "product_id", "order_date", "sent_price"), "sold-prices")
    return sales.sold_vs_list_price(items, wh.product_snapshots)


def sales_by_loyalty_tier_at_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per month and the loyalty tier each customer held on the order day."""
    versions = history.replay_customer_history(read_listing(spark, base_dir, "customers"), ("loyalty_tier",))
    return sales.sales_by_loyalty_tier(Warehouse(spark, base_dir).purchase_flags, versions)


def customer_entity_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    from shelfwise.plans import analytics
    contacts = (entities.contact_validation(spark, base_dir)
                .where((F.col("entity") == "customer") & F.col("id").isNotNull()))
    out = analytics.resolve_entities(contacts, "id")
    return out.withColumnRenamed("id", "customer_id")


def approx_campaign_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    from shelfwise.plans import analytics
    w = Warehouse(spark, base_dir)
    return analytics.approx_campaign_reach(w.purchase_flags, w.silver_campaigns)


def approx_order_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    from shelfwise.plans import analytics
    return analytics.approx_order_value_quantiles(Warehouse(spark, base_dir).silver_orders)


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    from shelfwise.plans import analytics
    return analytics.demand_forecast(daily_units_sold(spark, base_dir))


def stockout_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    from shelfwise.plans import analytics
    return analytics.stockout_risk_model(Warehouse(spark, base_dir).silver_inventory)


def campaign_uplift_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    from shelfwise.plans import analytics
    w = Warehouse(spark, base_dir)
    return analytics.campaign_uplift_estimate(w.purchase_flags, w.silver_campaigns)


# ----------------------------------------------------------------- streaming
def feed_stream_ingest(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    from shelfwise.streaming import jobs as streaming
    run = run_dir or new_run_dir(spark, "stream-bronze")
    return streaming.stream_bronze(spark, base_dir, f"{run}/bronze", f"{run}/checkpoints")


def stream_daily_units_sold(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    from shelfwise.streaming import jobs as streaming
    run = run_dir or new_run_dir(spark, "stream-units")
    return streaming.stream_daily_units(spark, base_dir, f"{run}/state", f"{run}/checkpoint")


def stream_campaign_daily_sales(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    from shelfwise.streaming import jobs as streaming
    run = run_dir or new_run_dir(spark, "stream-campaigns")
    campaigns = Warehouse(spark, base_dir).silver_campaigns
    return streaming.stream_campaign_sales(spark, base_dir, campaigns, f"{run}/state", f"{run}/checkpoint")


def stream_customer_snapshot(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    from shelfwise.streaming import jobs as streaming
    run = run_dir or new_run_dir(spark, "stream-customers")
    return streaming.stream_customer_history(spark, base_dir, f"{run}/state", f"{run}/checkpoint")
