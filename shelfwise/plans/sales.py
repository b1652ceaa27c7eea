"""Sales analyses over silver orders and items: customer cohorts, products
bought together, sales by region, category and month, sold against list prices,
sales by the loyalty tier that customers held at the time, customer scores and
how reported sales were revised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.parse import SPACE_TAB
from shelfwise.operators.asof import latest_on_or_before
from shelfwise.operators.envelope import shuffled
from shelfwise.operators.ranking import rows_before
from shelfwise.plans.orders import record_totals, sold_items
from shelfwise.session import store


def customer_cohort_retention(flags: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month order again, and what they spend.

    ``flags`` are orders with ``customer_id, order_day, total_amount``. Orders
    are summed per customer and month first, so a customer with very many
    orders takes a few rows from then on.
    """
    known = flags.where(F.col("customer_id").isNotNull() & F.col("order_day").isNotNull())
    monthly = known.groupBy("customer_id", F.trunc("order_day", "month").alias("month")).agg(
        F.sum("total_amount").alias("amount"))
    monthly = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    cells = monthly.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("amount").cast("decimal(38,2)").alias("gross_amount"))
    # every customer of a cohort is active in its first month
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "gross_amount")


def products_bought_together(items: DataFrame) -> DataFrame:
    """Support, confidence and lift of every two products that share an order.

    ``items`` have ``order_id, product_id``. Orders for the same products are
    counted once, with their number, before pairs are formed; a pair is formed
    only within such a basket, which is as small as one order.
    """
    known = items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    baskets = (known.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
               .groupBy("products").agg(F.count(F.lit(1)).alias("n")))
    baskets = store(baskets, "baskets")  # read four times below
    single = baskets.select(F.explode("products").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("n"))
    first = baskets.where(F.size("products") > 1).select("products", "n", F.posexplode("products").alias("at", "product_a"))
    pairs = (first.select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"), "n")
             .groupBy("product_a", "product_b").agg(F.sum("n").alias("orders_together")))
    total = baskets.agg(F.sum("n").alias("total"))  # one row
    out = (pairs.join(single.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
           .join(single.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
           .crossJoin(F.broadcast(total)))
    together, a, b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return out.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                      (together / F.col("total")).alias("support"), (together / a).alias("confidence_a_to_b"),
                      (together / b).alias("confidence_b_to_a"), (together * F.col("total") / (a * b)).alias("lift"))


def sales_by_region_category_month(items: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Units and amounts of completed or delivered items by store region, product
    category and month, with subtotals over every combination of the three.

    A column that is summed over is null and its ``all_`` flag true; a null with
    a false flag is a group of its own. An order counts once in every group that
    holds an item of it.
    """
    sold = (sold_items(items)
            .join(stores.where(F.col("store_id").isNotNull()).select("store_id", "region"), "store_id", "left")
            .join(products.where(F.col("product_id").isNotNull()).select("product_id", "category"), "product_id", "left"))
    levels = ["region", "category", "sales_month"]
    # one row per order and group, collected to one row per order: an order's groups are few
    parts = sold.groupBy("region", "category", F.trunc("order_date", "month").alias("sales_month"), "order_id").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("gross"),
        F.sum(F.col("quantity") * F.col("cost_price")).alias("cost"))
    orders = parts.groupBy("order_id").agg(F.collect_list(F.struct(*levels, "units", "gross", "cost")).alias("parts"))

    def first_of_order(part: Column, at: Column, kept: list[str]) -> Column:
        """1 for the first part of an order with its values in the ``kept`` columns, so that sums count orders."""
        values = lambda x: F.struct(F.lit(0), *(x[c] for c in kept))
        first = F.array_position(F.transform("parts", values), values(part)) == at + 1
        return (F.col("order_id").isNotNull() & first).cast("int")

    # by grouping id, whose bits are set for the columns summed over
    kept = [[c for k, c in enumerate(levels) if not summed >> (2 - k) & 1] for summed in range(8)]
    marked = F.transform("parts", lambda part, at: F.struct(
        *(part[c].alias(c) for c in (*levels, "units", "gross", "cost")),
        *(first_of_order(part, at, columns).alias(f"orders_{summed}") for summed, columns in enumerate(kept))))
    sums = ["units", "gross", "cost", *(f"orders_{summed}" for summed in range(8))]
    groups = orders.select("order_id", F.inline(marked)).groupBy(*levels).agg(*(F.sum(c).alias(c) for c in sums))
    return groups.cube(*levels).agg(
        *((F.grouping(c) == 1).alias(flag) for c, flag in zip(levels, ("all_regions", "all_categories", "all_months"))),
        F.array(*(F.sum(f"orders_{summed}") for summed in range(8)))[F.grouping_id().cast("int")].alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("gross").cast("decimal(38,2)").alias("gross_amount"), F.sum("cost").cast("decimal(38,2)").alias("cost_amount"))


def sold_vs_list_price(items: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each ordered item's price against the product's list price on the order day.

    ``items`` are current order items with ``sent_price`` (null if unreadable),
    ``snapshots`` the dated product records. The list price is that of the latest
    snapshot with a price dated on or before the order, so later prices never
    change a row. Items without one are listed with nulls.
    """
    prices = snapshots.where(F.col("unit_price").isNotNull()).select(
        "product_id", F.col("snapshot_date").alias("list_date"), F.col("unit_price").alias("list_price"))
    sold = items.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "order_id", "item_number", "product_id", "order_date", F.col("sent_price").alias("sold_price"))
    return latest_on_or_before(sold, prices, "product_id", "order_date", "list_date").select(
        "order_id", "item_number", "product_id", "order_date", "sold_price", "list_date", "list_price",
        (F.col("sold_price") - F.col("list_price")).alias("price_difference"))


def sales_by_loyalty_tier(flags: DataFrame, versions: DataFrame) -> DataFrame:
    """Orders, customers and amounts per month and the tier held on the order day.

    ``flags`` are orders with ``customer_id, order_day, total_amount``; ``versions``
    a type-2 customer history with ``loyalty_tier``. Orders are summed per customer
    and day first, so a customer with very many orders meets its versions once a
    day. Where versions overlap, the one that began last counts. A null tier is a
    group of its own: no customer, no version in force, or a version without tier.
    """
    daily = flags.where(F.col("order_day").isNotNull()).groupBy("customer_id", "order_day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount"))
    held = versions.select(
        F.btrim("customer_id", F.lit(SPACE_TAB)).alias("holder"), "valid_from", "valid_to",
        F.struct("valid_from", "source_file", "row_number").alias("rank"), F.upper(F.trim("loyalty_tier")).alias("tier"))
    in_force = ((F.col("customer_id") == F.col("holder"))
                & (F.col("valid_from").isNull() | (F.col("valid_from").cast("date") <= F.col("order_day")))
                & (F.col("valid_to").isNull() | (F.col("valid_to").cast("date") > F.col("order_day"))))
    tiered = daily.join(shuffled(held), in_force, "left").groupBy("customer_id", "order_day").agg(
        F.first("orders").alias("orders"), F.first("amount").alias("amount"), F.max_by("tier", "rank").alias("tier"))
    month, tier = F.trunc("order_day", "month").alias("sales_month"), F.when(F.col("tier") != "", F.col("tier"))
    # one row per customer first, so that counting customers needs no distinct
    return tiered.groupBy(month, tier.alias("loyalty_tier"), "customer_id").agg(
        F.sum("orders").alias("orders"), F.sum("amount").alias("amount")).groupBy("sales_month", "loyalty_tier").agg(
        F.sum("orders").alias("orders"), F.count("customer_id").alias("customers"),
        F.sum("amount").cast("decimal(38,2)").alias("gross_amount"))


def customer_rfm_scores(summary: DataFrame, as_of: str) -> DataFrame:
    """How recently, how often and for how much each customer bought, scored from 1 (worst) to 5 (best).

    ``summary`` has one row per customer: ``customer_id, last_order_day, orders, gross_amount``.
    A score is one plus five times the share of customers who are strictly worse, rounded
    down, so customers with equal values share it. Without an order day recency is worst of
    all. Rows without a customer are left out.
    """
    customers = store(summary.where(F.col("customer_id").isNotNull())
                      .select("customer_id", "last_order_day", "orders", "gross_amount"), "customers")
    out = customers.crossJoin(F.broadcast(customers.agg(F.count(F.lit(1)).alias("total"))))  # one row
    scores = {"recency_score": "last_order_day", "frequency_score": "orders", "monetary_score": "gross_amount"}
    for score, measure in scores.items():
        worse = rows_before(customers.select(F.col(measure).alias("value")), F.col("value").asc_nulls_first())
        out = out.join(worse, F.col(measure).eqNullSafe(F.col("value"))).withColumn(
            score, (F.floor(5 * F.col("before") / F.col("total")) + 1).cast("int")).drop("value", "before")
    return out.select("customer_id", F.datediff(F.lit(as_of).cast("date"), "last_order_day").alias("recency_days"),
                      "orders", "gross_amount", *scores, F.concat(*scores).alias("rfm"))


def sales_restatements(records: DataFrame) -> DataFrame:
    """How each order day's number of orders and gross amount changed from one report day to the next.

    ``records`` are all versions of all orders. On each day a file arrived, an order's best
    version so far counts; where a later file brings a better one, the old version's amount
    leaves its order day and the new one's joins its own. So every version is read once,
    however many report days there are.
    """
    no_id = F.col("order_id").isNull()
    # orders without an id are told apart by their line, of which the last record counts
    line = F.when(no_id, F.struct("source_file", "row_number"))
    version = F.struct(F.when(no_id, F.col("position")), "order_datetime", "source_file", "row_number", "position",
                       F.col("order_date").alias("day"), F.col("total_amount").alias("amount"))
    arrived = record_totals(records).groupBy("order_id", line.alias("line"), F.col("file_modified").cast("date").alias(
        "report_day")).agg(F.max(version).alias("version"))
    order = Window.partitionBy("order_id", "line").orderBy("report_day")
    best = arrived.withColumn("new", F.max("version").over(order)).withColumn("old", F.lag("new").over(order))
    moved = best.where(F.col("old").isNull() | (F.col("old") != F.col("new")))
    step = lambda side, sign: F.struct(F.col(side)["day"].alias("order_day"), F.lit(sign).alias("orders"),
                                       (sign * F.col(side)["amount"]).cast("decimal(38,2)").alias("amount"))
    steps = F.when(F.col("old").isNull(), F.array(step("new", 1))).otherwise(F.array(step("new", 1), step("old", -1)))
    daily = moved.select("report_day", F.inline(steps)).groupBy("order_day", "report_day").agg(
        F.sum("orders").alias("orders_change"), F.sum("amount").cast("decimal(38,2)").alias("gross_change"))
    # at most one row per report day in each window
    upto = Window.partitionBy("order_day").orderBy("report_day")
    return daily.where("orders_change != 0 or gross_change != 0").select(
        "order_day", "report_day", F.datediff("report_day", "order_day").alias("days_after"),
        F.sum("orders_change").over(upto).alias("orders"),
        F.sum("gross_change").over(upto).cast("decimal(38,2)").alias("gross_amount"), "orders_change", "gross_change")
