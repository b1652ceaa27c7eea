"""Order rollups, profit and item deduplication on hand-built feed lines.

All order lines below are made up for the tests.
"""

import json
from decimal import Decimal

from conftest import listing

from shelfwise.plans import orders


def order_line(order_id="ORD1", status="completed", date="2024-04-02T10:00:00", items=None, **extra):
    rec = {"order_id": order_id, "customer_id": "CUST1", "store_id": "STR1", "order_status": status,
           "order_date": date, "discount_amount": 0.1, "shipping_cost": "$5.00", "tax_amount": "4",
           "estimated_delivery_date": "2024-04-05", "delivery_date": "2024-04-04", "shipping_date": "2024-04-03",
           "order_items": items if items is not None else [
               {"product_id": "PRD1", "quantity": 2, "unit_price": "50.00", "cost_price": 30, "discount_amount": 0.1}]}
    rec.update(extra)
    return json.dumps({"orders_data": [rec]})


def test_profit_and_resend(spark):
    one = listing(spark, [("orders/a.json", 1, "2024-04-02 23:00:00", order_line())])
    recs = orders.order_records(one)
    h = orders.profit_columns(orders.headers_with_totals(recs)).first()
    assert h.total_amount == Decimal("100.00") and h.line_revenue == 90.0
    assert round(h.profit_amount, 6) == 12.0 and round(h.profit_margin_percentage, 2) == 13.33

    two = listing(spark, [("orders/a.json", 1, "2024-04-02 23:00:00", order_line()),
                          ("orders/b.json", 1, "2024-04-05 23:00:00", order_line(status="delivered"))])
    recs = orders.order_records(two)
    rows = orders.headers_with_totals(recs).collect()
    assert len(rows) == 1 and rows[0].total_amount == Decimal("200.00")
    assert rows[0].source_file == "orders/b.json"
    items = orders.build_silver_order_items(recs).collect()
    assert len(items) == 1 and items[0].discount_rate == Decimal("0.00100000")
    once = orders.headers_with_totals(recs, all_versions=False).first()
    assert once.total_amount == Decimal("100.00")


def test_null_ids_and_bad_lines(spark):
    rows = [("orders/a.json", 1, "2024-04-02 23:00:00", order_line(order_id="  ")),
            ("orders/a.json", 2, "2024-04-02 23:00:00", order_line(order_id=None)),
            ("orders/a.json", 3, "2024-04-02 23:00:00", '{"orders_data": [{"order_id": "X"'),
            ("orders/a.json", 4, "2024-04-02 23:00:00", '{"orders_data": []}')]
    recs = orders.order_records(listing(spark, rows))
    h = orders.headers_with_totals(recs).collect()
    assert len(h) == 2 and all(r.order_id is None and r.total_amount == 0 for r in h)


def test_delivery_and_time(spark):
    rows = [("orders/a.json", 1, "2024-04-02 23:00:00", order_line(date="2024-04-02 21:30:00")),
            ("orders/a.json", 2, "2024-04-02 23:00:00",
             order_line(order_id="ORD2", delivery_date=None, estimated_delivery_date="2024-09-01"))]
    recs = orders.order_records(listing(spark, rows))
    out = {r.order_id: r for r in orders.time_columns(orders.delivery_columns(orders.kept_headers(recs))).collect()}
    assert out["ORD1"].delivery_status == "On Time" and out["ORD1"].order_time_of_day == "Evening"
    assert out["ORD1"].processing_days == 1 and out["ORD1"].shipping_days == 1
    assert out["ORD2"].delivery_status == "Potentially Delayed"


def test_daily_units_matches_brute_force(spark, small):
    """Units sold per product, store and day against a plain-Python recount."""
    from collections import defaultdict

    from shelfwise.sources.feeds import read_listing
    recs = orders.order_records(read_listing(spark, small, "orders"))
    items = orders.build_silver_order_items(recs)
    got = {(r.product_id, r.store_id, r.order_date): r.sold_quantity
           for r in orders.build_daily_units_sold(items).collect()}
    want = defaultdict(int)
    for r in items.collect():
        if (r.order_status or "").lower() in ("completed", "delivered") and r.product_id and r.store_id \
                and r.order_date:
            want[(r.product_id, r.store_id, r.order_date)] += r.quantity
    assert got == dict(want)


def test_sums_of_orders_are_not_broadcast(spark):
    recs = orders.order_records(listing(spark, [("orders/a.json", 1, "2024-04-02 23:00:00", order_line())]))
    for all_versions in (True, False):
        plan = orders.headers_with_totals(recs, all_versions)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_input_splits_are_not_sorted(spark):
    recs = orders.order_records(listing(spark, [("orders/a.json", 1, "2024-04-02 23:00:00", order_line())]))
    for kept in (orders.kept_headers(recs), orders.kept_items(recs)):
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "Sort " not in plan.split("Exchange")[1]
