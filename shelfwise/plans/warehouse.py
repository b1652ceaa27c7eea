"""The warehouse build: every table in dependency order.

:class:`Warehouse` builds each table once, writes it as Parquet under a run
folder in the shared storage root and reads it back, so downstream jobs start
from a short lineage and shared inputs (silver orders feed four marketing
jobs) are computed once instead of once per consumer.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import entities, gold, inventory, marketing, orders, products, reports
from shelfwise.plans.calendar import build_dim_date
from shelfwise.session import new_run_dir
from shelfwise.sources.feeds import read_listing


class Warehouse:
    """Lazily built warehouse tables over one folder of feed listings."""

    def __init__(self, spark: SparkSession, base_dir: str, run_dir: str | None = None,
                 as_of: str = orders.AS_OF, store: bool = True):
        self.spark = spark
        self.base_dir = base_dir
        self.as_of = as_of
        self.store = store
        self.run_dir = run_dir or new_run_dir(spark, "warehouse")
        self.written: list[str] = []

    # ------------------------------------------------------------ plumbing
    def listing(self, feed: str) -> DataFrame:
        return read_listing(self.spark, self.base_dir, feed)

    def _publish(self, name: str, df: DataFrame) -> DataFrame:
        if not self.store:
            return df
        path = f"{self.run_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        self.written.append(name)
        return self.spark.read.parquet(path)

    def table_path(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    # ------------------------------------------------------------ silver
    @cached_property
    def order_records(self) -> DataFrame:
        return orders.order_records(self.listing("orders"))

    @cached_property
    def silver_orders(self) -> DataFrame:
        return self._publish("silver_orders", orders.build_silver_orders(self.order_records, self.as_of))

    @cached_property
    def silver_order_items(self) -> DataFrame:
        return self._publish("silver_order_items", orders.build_silver_order_items(self.order_records))

    @cached_property
    def daily_units_sold(self) -> DataFrame:
        return orders.build_daily_units_sold(self.silver_order_items)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return self._publish("silver_customers", entities.build_silver_customers(self.listing("customers"), self.as_of))

    @cached_property
    def silver_employees(self) -> DataFrame:
        return self._publish("silver_employees", entities.build_silver_employees(self.listing("employees")))

    @cached_property
    def silver_campaigns(self) -> DataFrame:
        return self._publish("silver_campaigns", entities.build_silver_campaigns(self.listing("campaigns")))

    @cached_property
    def silver_products(self) -> DataFrame:
        return self._publish("silver_products", entities.build_silver_products(self.listing("products")))

    @cached_property
    def silver_stores(self) -> DataFrame:
        return self._publish("silver_stores", entities.build_silver_stores(self.listing("stores"), self.as_of))

    @cached_property
    def silver_suppliers(self) -> DataFrame:
        return self._publish("silver_suppliers", entities.build_silver_suppliers(self.listing("suppliers")))

    @cached_property
    def product_snapshots(self) -> DataFrame:
        return products.dated_snapshots(self.listing("products"))

    @cached_property
    def silver_product_history(self) -> DataFrame:
        return self._publish("silver_product_history", products.build_product_history(self.listing("products")))

    @cached_property
    def silver_inventory(self) -> DataFrame:
        inv = inventory.build_silver_inventory(self.product_snapshots, self.silver_order_items)
        return self._publish("silver_inventory", inv)

    # ------------------------------------------------------------ gold
    @cached_property
    def dim_date(self) -> DataFrame:
        return build_dim_date(self.spark)

    @cached_property
    def dim_campaigns(self) -> DataFrame:
        return self._publish("dim_campaigns", gold.build_dim_campaigns(self.silver_campaigns))

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._publish("dim_products", gold.build_dim_products(self.silver_products, self.silver_suppliers))

    @cached_property
    def dim_stores(self) -> DataFrame:
        return self._publish("dim_stores", gold.build_dim_stores(self.silver_stores))

    @cached_property
    def dim_suppliers(self) -> DataFrame:
        return self._publish("dim_suppliers", gold.build_dim_suppliers(self.silver_suppliers))

    @cached_property
    def fact_inventory(self) -> DataFrame:
        fact = gold.build_fact_inventory(
            self.silver_inventory, gold.known_ids(self.listing("products"), "products"),
            gold.known_ids(self.listing("stores"), "stores"), gold.known_ids(self.listing("suppliers"), "suppliers"))
        return self._publish("fact_inventory", fact)

    @cached_property
    def purchase_flags(self) -> DataFrame:
        flags = marketing.purchase_flags(marketing.attributable_orders(self.silver_orders))
        return self._publish("purchase_flags", flags)

    @cached_property
    def campaign_days(self) -> DataFrame:
        return marketing.campaign_days(self.silver_campaigns)

    @cached_property
    def campaign_daily_sales(self) -> DataFrame:
        return marketing.campaign_daily_sales(self.purchase_flags, self.campaign_days)

    @cached_property
    def fact_marketing_performance(self) -> DataFrame:
        fact = marketing.build_fact_marketing_performance(self.purchase_flags, self.silver_campaigns)
        return self._publish("fact_marketing_performance", fact)

    # ------------------------------------------------------------ reports
    def report(self, name: str) -> DataFrame:
        """A report as a lazily evaluated DataFrame, also registered as a temp view."""
        builders = {
            "rpt_customer_engagement": lambda: reports.rpt_customer_engagement(
                self.fact_marketing_performance, self.dim_campaigns),
            "rpt_roi_by_campaign_type": lambda: reports.rpt_roi_by_campaign_type(
                self.fact_marketing_performance, self.dim_campaigns),
            "rpt_sales_impact": lambda: reports.rpt_sales_impact(self.fact_marketing_performance, self.dim_campaigns),
            "rpt_inventory_valuation": lambda: reports.rpt_inventory_valuation(
                self.fact_inventory, self.dim_products, self.dim_stores, self.dim_suppliers),
            "rpt_stock_turnover": lambda: reports.rpt_stock_turnover(
                self.fact_inventory, self.dim_products, self.dim_stores),
            "rpt_product_movement": lambda: reports.rpt_product_movement(self.fact_inventory, self.dim_products),
            "rpt_supplier_contribution": lambda: reports.rpt_supplier_contribution(
                self.fact_inventory, self.silver_products, self.dim_suppliers),
            "rpt_supplier_concentration": lambda: reports.rpt_supplier_concentration(
                self.fact_inventory, self.dim_suppliers),
            "rpt_supply_timeliness": lambda: reports.rpt_supply_timeliness(
                self.fact_inventory, self.dim_stores, self.dim_suppliers),
        }
        df = builders[name]()
        df.createOrReplaceTempView(name)
        return df

    def tables(self) -> dict[str, DataFrame]:
        """Every checked silver and gold table by name."""
        return {
            "silver_customers": self.silver_customers, "silver_employees": self.silver_employees,
            "silver_campaigns": self.silver_campaigns, "silver_products": self.silver_products,
            "silver_stores": self.silver_stores, "silver_suppliers": self.silver_suppliers,
            "silver_orders": self.silver_orders, "silver_order_items": self.silver_order_items,
            "silver_product_history": self.silver_product_history,
            "silver_inventory": self.silver_inventory, "dim_date": self.dim_date,
            "dim_campaigns": self.dim_campaigns, "dim_products": self.dim_products,
            "dim_stores": self.dim_stores, "dim_suppliers": self.dim_suppliers,
            "fact_inventory": self.fact_inventory, "fact_marketing_performance": self.fact_marketing_performance,
        }

    REPORTS = ("rpt_customer_engagement", "rpt_roi_by_campaign_type", "rpt_sales_impact",
               "rpt_inventory_valuation", "rpt_stock_turnover", "rpt_product_movement",
               "rpt_supplier_contribution", "rpt_supplier_concentration", "rpt_supply_timeliness")
