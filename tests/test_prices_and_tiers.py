"""Prices and tiers as they were on the order day, against plain loops over made-up rows."""

import datetime as dt
import random
from decimal import Decimal

from shelfwise.plans import sales

DAY = lambda n: dt.date(2024, 5, 1) + dt.timedelta(n)


def test_list_price_is_the_latest_one_up_to_the_order_day(spark):
    rng = random.Random(1)
    prices = {(f"p{p}", DAY(d)): rng.choice([None, Decimal(d), Decimal(d) / 2]) for p in range(4) for d in rng.sample(range(40), 6)}
    items = [(f"o{i}", 1, rng.choice(["p0", "p0", "p0", "p1", "p2", "p9", None]), rng.choice([None, *map(DAY, range(40))]),
              rng.choice([None, Decimal(7)])) for i in range(300)]
    want = set()
    for order, number, product, day, sold in items:
        if product and day:
            known = [(d, price) for (p, d), price in prices.items() if p == product and price is not None and d <= day]
            on, listed = max(known, default=(None, None))
            want.add((order, number, product, day, sold, on, listed, sold - listed if known and sold is not None else None))
    got = sales.sold_vs_list_price(
        spark.createDataFrame(items, "order_id string, item_number int, product_id string, order_date date, sent_price decimal(18,2)"),
        spark.createDataFrame([(*k, v) for k, v in prices.items()], "product_id string, snapshot_date date, unit_price decimal(18,2)"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_orders_count_in_the_tier_held_that_day(spark):
    rng = random.Random(2)
    at = lambda n: dt.datetime.combine(DAY(n), dt.time(9))
    versions = []
    for i in range(60):  # overlapping versions, open ends, padded ids
        start = rng.choice([None, *range(50)])
        end = rng.choice([None, (start or 0) + rng.randint(0, 30)])
        versions.append((rng.choice(["a", "b ", "\tb", "c", " "]), None if start is None else at(start), None if end is None else at(end),
                         f"f{i % 7}", i, rng.choice(["gold", " Silver", "", None])))
    orders = [(rng.choice(["a", "a", "b", "c", "d", None]), rng.choice([None, *map(DAY, range(70))]), Decimal(i)) for i in range(400)]
    groups = {}
    for customer, day, amount in orders:
        if day is None:
            continue
        fit = [v for v in versions if customer and v[0].strip() == customer and (v[1] is None or v[1].date() <= day)
               and (v[2] is None or v[2].date() > day)]
        best = max(fit, key=lambda v: (v[1] is not None, v[1] or at(0), v[3], v[4]), default=None)
        tier = ((best[5] or "").strip().upper() or None) if best else None
        group = groups.setdefault((day.replace(day=1), tier), [0, set(), Decimal(0)])
        group[0] += 1
        group[1] |= {customer} - {None}
        group[2] += amount
    got = sales.sales_by_loyalty_tier(
        spark.createDataFrame(orders, "customer_id string, order_day date, total_amount decimal(38,2)"),
        spark.createDataFrame(versions, "customer_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, source_file string,"
                                        " row_number long, loyalty_tier string")).collect()
    assert {(r.sales_month, r.loyalty_tier): (r.orders, r.customers, r.gross_amount) for r in got} == {
        key: (n, len(customers), amount) for key, (n, customers, amount) in groups.items()}
    assert len(got) == len(groups)
