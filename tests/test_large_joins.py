"""Joins whose sides grow with the feeds shuffle them and broadcast none. All rows are made up."""

import datetime as dt

from conftest import listing
from test_orders import order_line

from shelfwise.operators import components
from shelfwise.plans import inventory, orders, sales


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_totals_of_order_versions(spark):
    lines = listing(spark, [("orders/a.json", 1, "2024-04-02 23:00:00", order_line())])
    assert "Broadcast" not in plan(orders.record_totals(orders.order_records(lines)))


def test_customers_tiers(spark):
    flags = spark.createDataFrame([("c", dt.date(2024, 5, 1), 1)], "customer_id string, order_day date, total_amount int")
    versions = spark.createDataFrame([("c", None, None, "f", 1, "gold")], "customer_id string, valid_from timestamp_ntz,"
                                     " valid_to timestamp_ntz, source_file string, row_number long, loyalty_tier string")
    assert "Broadcast" not in plan(sales.sales_by_loyalty_tier(flags, versions))


def test_stock_is_not_shuffled_once_stores_are_paired(spark):
    day = dt.date(2024, 5, 1)
    snapshots = spark.createDataFrame([("p", day, 5, 2, 3, "u"), ("p", dt.date(2024, 5, 3), 4, 2, 3, "u")],
                                      "product_id string, snapshot_date date, stock_quantity long, reorder_level long, cost_price int, supplier_id string")
    items = spark.createDataFrame([("p", "s", day, "completed", 2), ("p", "s", day, "Delivered", 1), ("p", "t", day, "shipped", 4)],
                                  "product_id string, store_id string, order_date date, order_status string, quantity long")
    stock = inventory.build_silver_inventory(snapshots, items)
    assert "Exchange" not in plan(stock).split("SortMergeJoin")[0] and "inventory_date" not in "".join(
        line for line in plan(stock).splitlines() if "Exchange" in line)
    assert {(r.store_id, r.inventory_date.day, r.sold_quantity) for r in stock.collect()} == {
        ("s", 1, 3), ("s", 3, 0), ("t", 1, 0), ("t", 3, 0)}


def test_linked_nodes(spark):
    links = spark.createDataFrame([("b", "a"), ("c", "b")], "node string, other string")
    assert "Broadcast" not in plan(components._with_least(links))
