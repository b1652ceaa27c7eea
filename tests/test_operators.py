"""Envelope classification, global NTILE and the product watermark."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import listing

from shelfwise.operators.envelope import classify_line
from shelfwise.operators.ranking import global_ntile
from shelfwise.plans.products import product_file_watermarks


def test_classify_line(spark):
    df = spark.createDataFrame([('{"orders_data":[{"a":1}]}',), ('{"orders_data":[]}',), ('{"orders_data":5}',),
                                ('[1]',), ('{"orders_data":[{"a"',), ('null',)], "raw string")
    got = [r.c for r in df.select(classify_line(F.col("raw"), "orders_data").alias("c")).collect()]
    assert got == [None, "empty_array", "no_array", "no_array", "invalid_json", "no_array"]


def test_global_ntile_matches_window(spark):
    df = spark.range(0, 103).select(F.col("id").cast("string").alias("k"),
                                    F.when(F.col("id") % 7 == 0, None).otherwise((F.col("id") * 37) % 11).alias("v"))
    order = [F.col("v").asc_nulls_last(), F.col("k").asc()]
    got = {r.k: r.q for r in global_ntile(df, order, 4, "q").collect()}
    want = {r.k: r.q for r in df.select("k", F.ntile(4).over(Window.orderBy(*order)).alias("q")).collect()}
    assert got == want


def test_watermark_skips_late_files(spark):
    rows = [("products/products_2024-04-01_000.json", 1, "2024-04-01 05:00:00", "{}"),
            ("products/products_2024-04-05_000.json", 1, "2024-04-05 05:00:00", "{}"),
            ("products/products_2024-04-03_000.json", 1, "2024-04-06 05:00:00", "{}"),
            ("products/products_latest.json", 1, "2024-04-07 05:00:00", "{}"),
            ("products/products_2024-04-08_000.json", 1, "2024-04-08 05:00:00", "{}")]
    out = {r.source_file: r.accepted for r in product_file_watermarks(listing(spark, rows)).collect()}
    assert out == {rows[0][0]: True, rows[1][0]: True, rows[2][0]: False, rows[3][0]: False, rows[4][0]: True}
