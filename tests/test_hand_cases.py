"""Hand-worked cases: item dates, campaigns sharing a line, ranks over ties, and streams over folders."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shelfwise.operators.ranking import global_ntile
from shelfwise.plans import marketing, orders

from conftest import listing


def test_item_date_leaves_out_us_dates_with_a_time(spark):
    # made-up orders in the accepted and the refused date shape
    rows = [{"order_id": "a", "order_date": "05/03/2024 10:30", "order_items": [{"product_id": "p", "quantity": 1}]},
            {"order_id": "b", "order_date": "05/03/2024", "order_items": [{"product_id": "p", "quantity": 1}]}]
    records = orders.order_records(listing(spark, [("orders/x.json", 1, "2024-05-03", json.dumps({"orders_data": rows}))]))
    day = dt.date(2024, 5, 3)
    assert {r.order_id: r.order_date for r in records.collect()} == {"a": day, "b": day}
    assert {r.order_id: r.order_date for r in orders.order_item_rows(records).collect()} == {"a": None, "b": day}


def test_campaigns_of_one_line_keep_their_own_new_customers(spark):
    day = dt.date(2024, 5, 1)
    campaigns = spark.createDataFrame([("f", 1, c, day, day) for c in ("A", "B", None)],
                                      "source_file string, row_number long, campaign_id string, start_date date, end_date date")
    flags = spark.createDataFrame([("A", day, "x"), ("A", day, "y"), ("B", day, "z")],
                                  "campaign_id string, order_day date, customer_key string")
    days = marketing.campaign_days(campaigns)
    assert days.select("campaign_row").distinct().count() == 3
    got = {r.campaign_row: r.new_customers_acquired for r in marketing.new_customers_per_day(flags, days).collect()}
    assert got == {"f#1#A": 2, "f#1#B": 1}


def test_global_quartiles_of_many_tied_rows(spark):
    n = 200_000
    rows = spark.range(n).select("id", (F.col("id") % 7).alias("v"))
    got = global_ntile(rows, [F.col("v"), F.col("id")], 4).select("id", "v", "ntile").toPandas()
    got = got.sort_values(["v", "id"], ignore_index=True)
    assert (got["ntile"] == got.index // (n // 4) + 1).all()


def test_stream_reads_a_listing_stored_as_a_folder(spark, tmp_path):
    from shelfwise.streaming.jobs import feed_stream
    rows = [("suppliers/x.json", i, "2024-05-03", "{}") for i in range(1, 41)]
    listing(spark, rows).repartition(4).write.parquet(str(tmp_path / "supplier_feed.parquet"))
    stream = feed_stream(spark, str(tmp_path), "suppliers", max_files=2)
    stream.writeStream.format("memory").queryName("folder_rows").option(
        "checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start().awaitTermination()
    assert spark.table("folder_rows").count() == 40


def test_campaign_names_keep_apostrophes(spark):
    from shelfwise.plans.entities import build_silver_campaigns
    rows = [("c.json", 1, "2024-04-01", json.dumps({"campaigns_data": [{
        "campaign_id": "C1", "campaign_name": " mother's day & MORE! ", "campaign_type": "in-store/online", "target_audience": "kids' toys"}]}))]
    got = build_silver_campaigns(listing(spark, rows)).first()
    assert (got.campaign_name, got.campaign_type, got.target_audience_segmentation) == (
        "Mother's Day & More", "In-Store/Online", "Kids' Toys")
