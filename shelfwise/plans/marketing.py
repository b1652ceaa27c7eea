"""Campaign attribution: purchase flags, in-window customers, daily
influenced sales, new customers and the campaign-by-day marketing fact.

Orders are pre-aggregated before meeting campaigns wherever the grain allows
(per campaign and day, per campaign and customer), so the hot untagged and
walk-in groups are combined map-side rather than shuffled row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import surrogate_key
from shelfwise.plans.calendar import CALENDAR_END_EXCLUSIVE, CALENDAR_START, date_key, expand_days


def attributable_orders(silver_orders: DataFrame) -> DataFrame:
    """Kept orders with an id at gross ``total_amount`` (all versions, every status)."""
    h = silver_orders.where(F.col("order_id").isNotNull())
    return h.select("order_id", "source_file", "row_number", "position", "customer_id", "campaign_id",
                    F.col("order_date").alias("order_day"), "total_amount",
                    surrogate_key(F.col("customer_id")).alias("customer_key"))


def purchase_flags(orders: DataFrame) -> DataFrame:
    """First-purchase-day and repeat flags per order.

    The customer's first day is an aggregate joined back (not a window), so the
    walk-in account's many orders are reduced map-side.
    """
    first = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.min("order_day").alias("first_day")))
    o = orders.join(first, "customer_id", "left")
    known = F.col("customer_id").isNotNull() & F.col("order_day").isNotNull()
    return o.select(
        "order_id", "source_file", "row_number", "position", "customer_id", "customer_key", "campaign_id",
        "order_day", "total_amount",
        (known & (F.col("order_day") == F.col("first_day"))).alias("is_first_purchase"),
        (known & (F.col("order_day") > F.col("first_day"))).alias("is_repeat_purchase"),
    )


def _in_window(flags: DataFrame, campaigns: DataFrame) -> DataFrame:
    c = campaigns.select(F.col("campaign_id").alias("c_id"), "start_date", "end_date")
    cond = (F.col("campaign_id").eqNullSafe(F.col("c_id"))
            & (F.col("order_day") >= F.col("start_date")) & (F.col("order_day") <= F.col("end_date")))
    return flags.join(c, cond, "inner")


def campaign_customer_metrics(flags: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct in-window customers per campaign, and those with a first or a
    repeat purchase there (the NULL customer counts as one)."""
    per_customer = (_in_window(flags, campaigns)
                    .groupBy("campaign_id", "customer_key")
                    .agg(F.max(F.col("is_first_purchase").cast("int")).alias("first"),
                         F.max(F.col("is_repeat_purchase").cast("int")).alias("repeat")))
    return per_customer.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("total_campaign_customers"),
        F.sum("first").cast("bigint").alias("first_purchase_customers"),
        F.sum("repeat").cast("bigint").alias("repeat_purchase_customers"),
    )


def campaign_row() -> Column:
    """Key of a silver campaign row: one line of a file can hold several campaigns."""
    return F.concat_ws("#", "source_file", F.col("row_number").cast("string"), "campaign_id")


def campaign_days(campaigns: DataFrame, cal_start: str = CALENDAR_START,
                  cal_end_exclusive: str = CALENDAR_END_EXCLUSIVE) -> DataFrame:
    """One row per silver campaign row and active calendar day."""
    c = campaigns.withColumn("campaign_row", campaign_row())
    return expand_days(c, "start_date", "end_date", cal_start, cal_end_exclusive).withColumn(
        "date_key", date_key(F.col("full_date")))


def campaign_daily_sales(orders: DataFrame, days: DataFrame) -> DataFrame:
    """Gross sales of orders tagged with the campaign on each active day (0 if none)."""
    sales = (orders.groupBy("campaign_id", "order_day")
             .agg(F.sum("total_amount").alias("sales"))
             .withColumnRenamed("campaign_id", "s_campaign_id"))
    cond = F.col("campaign_id").eqNullSafe(F.col("s_campaign_id")) & (F.col("full_date") == F.col("order_day"))
    j = days.join(sales, cond, "left")
    return j.select("campaign_row", "campaign_id", "full_date", "date_key", "start_date", "budget",
                    F.coalesce("sales", F.lit(0)).cast("decimal(38,2)").alias("total_sales_influenced"))


def new_customers_per_day(flags: DataFrame, days: DataFrame) -> DataFrame:
    """Distinct buyers per campaign row and day with no order at all before the
    campaign's start (the NULL customer counts as one)."""
    first_any = flags.groupBy("customer_key").agg(F.min("order_day").alias("first_order_day"))
    per_day = (flags.groupBy("campaign_id", "order_day", "customer_key").agg(F.count(F.lit(1)).alias("n"))
               .join(first_any, "customer_key"))
    d = days.select("campaign_row", F.col("campaign_id").alias("c_id"), "full_date", "start_date")
    cond = (F.col("campaign_id").eqNullSafe(F.col("c_id")) & (F.col("order_day") == F.col("full_date"))
            & (F.col("first_order_day") >= F.col("start_date")))
    return (per_day.join(d, cond).groupBy("campaign_row", "full_date")
            .agg(F.count(F.lit(1)).alias("new_customers_acquired")))


def build_fact_marketing_performance(flags: DataFrame, campaigns: DataFrame,
                                     cal_start: str = CALENDAR_START,
                                     cal_end_exclusive: str = CALENDAR_END_EXCLUSIVE) -> DataFrame:
    """Campaign-by-day fact: influenced sales, new customers, repeat rate, cost
    (the whole budget on each day) and daily ROI."""
    days = campaign_days(campaigns, cal_start, cal_end_exclusive)
    daily = campaign_daily_sales(flags, days)
    new = new_customers_per_day(flags, days)
    metrics = campaign_customer_metrics(flags, campaigns).withColumnRenamed("campaign_id", "m_campaign_id")
    f = (daily.join(new, ["campaign_row", "full_date"], "left")
         .join(metrics, F.col("campaign_id").eqNullSafe(F.col("m_campaign_id")), "left"))
    ckey = surrogate_key(F.col("campaign_id"))
    budget = F.col("budget")
    return f.select(
        surrogate_key(ckey, F.col("date_key")).alias("marketing_performance_key"),
        ckey.alias("campaign_key"), "date_key", "campaign_id", "full_date", "total_sales_influenced",
        F.coalesce("new_customers_acquired", F.lit(0)).cast("bigint").alias("new_customers_acquired"),
        F.when(F.col("total_campaign_customers") > 0,
               F.col("repeat_purchase_customers") * 100.0 / F.col("total_campaign_customers"))
         .alias("repeat_purchase_rate"),
        budget.cast("decimal(18,2)").alias("total_campaign_cost"),
        F.when(budget > 0, (F.col("total_sales_influenced") - budget).cast("double") / budget.cast("double") * 100)
         .alias("roi"),
    )
