"""Customer scores, revised sales and stock ages against plain Python over the same rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from shelfwise import jobs
from shelfwise.plans import inventory, orders, sales
from shelfwise.sources.feeds import read_listing

DAY = dt.date(2024, 5, 1)


def day(n):
    return None if n is None else DAY + dt.timedelta(days=n)


def test_customers_with_equal_values_share_a_score(spark):
    rows = [("a", day(0), 1, 10), ("b", day(0), 1, 20), ("c", day(3), 2, 20), ("d", None, 1, 0), ("e", day(9), 7, 50),
            (None, day(9), 99, 99)]
    summary = spark.createDataFrame([(c, d, n, Decimal(x)) for c, d, n, x in rows],
                                    "customer_id string, last_order_day date, orders long, gross_amount decimal(38,2)")
    got = {r.customer_id: (r.recency_days, r.rfm) for r in sales.customer_rfm_scores(summary, "2024-05-05").collect()}
    assert got == {"a": (4, "212"), "b": (4, "213"), "c": (1, "443"), "d": (None, "111"), "e": (-5, "555")}


def test_restated_sales_match_a_report_on_each_day(spark, odd):
    listing = read_listing(spark, odd, "orders")
    versions = orders.record_totals(orders.order_records(listing)).select(
        "order_id", "source_file", "row_number", "position", "order_datetime", "total_amount", "file_modified").collect()
    expected, before = {}, {}
    for report in sorted({r.file_modified.date() for r in listing.select("file_modified").distinct().collect()}):
        kept = {}
        for r in versions:
            if r.file_modified.date() <= report:
                key = r.order_id or (r.source_file, r.row_number)
                rank = (r.position if r.order_id is None else 0, r.order_datetime or dt.datetime.min, r.source_file,
                        r.row_number, r.position)
                if key not in kept or rank > kept[key][0]:
                    kept[key] = rank, r
        now = defaultdict(lambda: (0, Decimal(0)))
        for _, r in kept.values():
            at = r.order_datetime and r.order_datetime.date()
            now[at] = now[at][0] + 1, now[at][1] + r.total_amount
        for at in now.keys() | before.keys():
            new, old = now.get(at, (0, 0)), before.get(at, (0, 0))
            if new != old:
                expected[at, report] = (*new, new[0] - old[0], new[1] - old[1])
        before = dict(now)
    found = jobs.sales_restatements(spark, odd).collect()
    assert len(found) == len(expected) > 0
    assert {(r.order_day, r.report_day): tuple(r)[3:] for r in found} == expected


def test_stock_on_hand_was_received_last(spark):
    # p: 10 received, 4 sold and 6 received, then 9 sold; q has a gap and negative stock, r no stock left
    stock = [("p", 0, 10, 1), ("p", 5, 12, 2), ("p", 9, 3, 3), ("q", 0, -5, 1), ("q", 2, None, 9), ("q", 4, 8, None),
             ("r", 0, 5, 1), ("r", 1, 0, 1), ("s", 0, 10, 1), ("s", 5, 12, 2)]
    snapshots = spark.createDataFrame([(p, day(d), n, None if c is None else Decimal(c)) for p, d, n, c in stock],
                                      "product_id string, snapshot_date date, stock_quantity long, cost_price decimal(18,2)")
    units = spark.createDataFrame([("p", "x", day(5), 3), ("p", "y", day(1), 1), ("p", "x", day(7), 9), ("p", "x", day(0), 50),
                                   ("s", "x", day(3), 4), ("s", "x", day(6), 70)],
                                  "product_id string, store_id string, order_date date, sold_quantity long")
    got = {(r.product_id, r.received_date): tuple(r)[2:] for r in inventory.stock_ageing(snapshots, units).collect()}
    assert got == {("p", day(5)): (day(9), 4, 3, 2, 6), ("q", day(4)): (day(4), 0, 8, None, None),
                   ("s", day(0)): (day(5), 5, 6, 1, 6), ("s", day(5)): (day(5), 0, 6, 2, 12)}
