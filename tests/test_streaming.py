"""Streaming jobs end with what the batch jobs compute over the whole table."""

import glob
import json

import pytest
from conftest import listing
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.plans.warehouse import Warehouse
from shelfwise.sources.feeds import read_listing
from shelfwise.streaming import jobs as streaming


def rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def test_stream_units_and_bronze_match_batch(spark, tiny):
    cols = ["product_id", "store_id", "order_date", "sold_quantity"]
    assert rows(jobs.stream_daily_units_sold(spark, tiny), cols) == rows(jobs.daily_units_sold(spark, tiny), cols)
    bcols = ["feed", "source_file", "row_number", "file_last_modified", "raw_data"]
    assert rows(jobs.feed_stream_ingest(spark, tiny), bcols) == rows(jobs.bronze_ingest_feeds(spark, tiny), bcols)


def test_stream_campaign_sales_matches_batch(spark, tiny):
    cols = ["campaign_id", "full_date", "date_key", "total_sales_influenced"]
    assert rows(jobs.stream_campaign_daily_sales(spark, tiny), cols) == \
        rows(jobs.campaign_daily_sales(spark, tiny), cols)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_streams_match_batch_however_the_files_are_split(spark, tiny, tmp_path, seed):
    """Order versions come in three micro-batches, in any order; each writes no more than it brings."""
    lines = read_listing(spark, tiny, "orders").withColumn("part", F.pmod(F.xxhash64("source_file", "file_row", F.lit(seed)), F.lit(3)))
    for part in range(3):
        lines.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(str(tmp_path / "order_feed.parquet"))
    run = lambda name: (str(tmp_path / name), str(tmp_path / f"{name}-checkpoint"))
    units = streaming.stream_daily_units(spark, str(tmp_path), *run("units"), max_files=1)
    cols = ["product_id", "store_id", "order_date", "sold_quantity"]
    assert rows(units, cols) == rows(jobs.daily_units_sold(spark, tiny), cols)
    written = [spark.read.parquet(path).count() for path in sorted(glob.glob(str(tmp_path / "units" / "items" / "v*")))]
    assert len(written) == 3 and max(written) < 0.5 * sum(written)
    sales = streaming.stream_campaign_sales(spark, str(tmp_path), Warehouse(spark, tiny).silver_campaigns, *run("sales"), max_files=1)
    cols = ["campaign_id", "full_date", "date_key", "total_sales_influenced"]
    assert rows(sales, cols) == rows(jobs.campaign_daily_sales(spark, tiny), cols)


def test_an_unreadable_time_freezes_a_customer_in_later_batches(spark, tmp_path):
    for n, time in enumerate(["2024-05-01", "some day", "2024-06-01"]):  # made-up customers
        records = [{"customer_id": "C1", "last_modified_date": time}, {"customer_id": "C2", "last_modified_date": f"2024-05-0{n + 1}"}]
        listing(spark, [(f"{n}.json", 1, "2024-06-02", json.dumps({"customers_data": records}))]).coalesce(1).write.mode(
            "append").parquet(str(tmp_path / "customer_feed.parquet"))
    got = streaming.stream_customer_history(spark, str(tmp_path), str(tmp_path / "s"), str(tmp_path / "c"), max_files=1).collect()
    assert sorted((r.customer_id, str(r.valid_from)[:10]) for r in got) == [
        ("C1", "2024-05-01"), ("C2", "2024-05-01"), ("C2", "2024-05-02"), ("C2", "2024-05-03")]
