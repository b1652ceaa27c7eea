"""Cohorts, baskets and sales cubes with values worked out by hand."""

import datetime as dt
from decimal import Decimal

from shelfwise.plans import sales


def test_cohorts(spark):
    day = dt.date
    rows = [("a", day(2024, 4, 30), 10), ("a", day(2024, 5, 1), 5), ("a", day(2024, 5, 9), 1), ("b", day(2024, 4, 1), 2),
            ("c", day(2024, 5, 31), 7), (None, day(2024, 5, 1), 99), ("b", None, 99)]
    flags = spark.createDataFrame([(c, d, Decimal(n)) for c, d, n in rows],
                                  "customer_id string, order_day date, total_amount decimal(38,2)")
    got = sorted(map(tuple, sales.customer_cohort_retention(flags).collect()))
    april, may = day(2024, 4, 1), day(2024, 5, 1)
    assert got == [(april, 0, 2, 2, 1.0, 12), (april, 1, 2, 1, 0.5, 6), (may, 0, 1, 1, 1.0, 7)]


def test_products_bought_together(spark):
    orders = {"1": "ab", "2": "baa", "3": "abc", "4": "c", None: "ac"}
    rows = [(order, product) for order, products in orders.items() for product in products] + [("5", None)]
    items = spark.createDataFrame(rows, "order_id string, product_id string")
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in sales.products_bought_together(items).collect()}
    assert got == {("a", "b"): (3, 3, 3, 0.75, 1.0, 1.0, 12 / 9), ("a", "c"): (1, 3, 2, 0.25, 1 / 3, 0.5, 4 / 6),
                   ("b", "c"): (1, 3, 2, 0.25, 1 / 3, 0.5, 4 / 6)}


def test_sales_subtotals_keep_null_groups_apart(spark):
    day = dt.date(2024, 5, 3)
    rows = [("1", "p", "s", "Completed", 2, 3), ("1", "q", "s", "completed", 1, 10), ("2", "p", "x", "delivered", 1, 3),
            ("3", "p", "s", "cancelled", 9, 9)]
    items = spark.createDataFrame(
        [(o, p, s, day, status, n, Decimal(price), Decimal(1)) for o, p, s, status, n, price in rows],
        "order_id string, product_id string, store_id string, order_date date, order_status string, quantity long,"
        " unit_price decimal(18,2), cost_price decimal(18,2)")
    stores = spark.createDataFrame([("s", "North"), (None, "South")], "store_id string, region string")
    products = spark.createDataFrame([("p", "Toys"), ("q", None)], "product_id string, category string")
    found = sales.sales_by_region_category_month(items, stores, products).collect()
    got = {tuple(r)[:2] + tuple(r)[3:5]: (r.orders, r.units, r.gross_amount, r.cost_amount) for r in found if r.all_months}
    assert got == {
        ("North", "Toys", False, False): (1, 2, 6, 2), ("North", None, False, False): (1, 1, 10, 1),
        (None, "Toys", False, False): (1, 1, 3, 1), ("North", None, False, True): (1, 3, 16, 3),
        (None, None, False, True): (1, 1, 3, 1), (None, "Toys", True, False): (2, 3, 9, 3),
        (None, None, True, False): (1, 1, 10, 1), (None, None, True, True): (2, 4, 19, 4)}
    assert len(found) == 16


def test_subtotals_do_not_repeat_orders(spark):
    items = spark.createDataFrame([], "order_id string, product_id string, store_id string, order_date date, order_status string,"
                                      " quantity long, unit_price decimal(18,2), cost_price decimal(18,2)")
    stores, products = (spark.createDataFrame([], s) for s in ("store_id string, region string", "product_id string, category string"))
    cube = sales.sales_by_region_category_month(items, stores, products)
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    expanded = [line for line in plan.splitlines() if "Expand" in line]
    assert all("order_id" not in line for line in expanded) and cube.count() == 0
