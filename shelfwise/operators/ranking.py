"""Global ranking without a single-partition window.

``Window.orderBy(...)`` with no partition key moves every row into one task.
Here rows are range-partitioned on the sort order, ranked inside each range,
and shifted by the row counts of the earlier ranges (one small row per
partition), which gives the exact global rank with the work spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import store


def global_rank(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Add ``global_rank`` (1-based, dense over rows, no gaps) following ``order``,
    which must end in a unique tie-breaker."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # stored, since the ranges are sampled anew whenever the split is repeated
    ranged = store(df.repartitionByRange(n_parts, *order).withColumn("__pid", F.spark_partition_id()), "ranges")
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
    # one row per range partition: bounded by the partition count
    sizes = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__pid", (F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")).alias("__offset"))
    out = local.join(F.broadcast(offsets), "__pid")
    return out.withColumn("global_rank", F.col("__offset") + F.col("__local")).drop("__pid", "__local", "__offset")


def global_ntile(df: DataFrame, order: list[Column], buckets: int, name: str = "ntile") -> DataFrame:
    """NTILE over the whole table: ``buckets`` consecutive groups whose sizes
    differ by at most one, earlier groups larger."""
    ranked = global_rank(df, order)
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    j = ranked.crossJoin(F.broadcast(total))
    n, i = F.col("__total"), F.col("global_rank")
    q = F.floor(n / buckets)
    r = n - q * buckets
    big = r * (q + 1)
    bucket = F.when(i <= big, F.floor((i - 1) / (q + 1)) + 1).otherwise(r + F.floor((i - big - 1) / q) + 1)
    return j.withColumn(name, bucket.cast("int")).drop("__total", "global_rank")


def rows_before(df: DataFrame, order: Column) -> DataFrame:
    """``value, before``: each distinct value of ``order``'s column and how many rows of ``df`` come
    before all that hold it. ``order`` is a column with a direction, such as ``F.col("x").asc_nulls_first()``,
    over a column named ``value``."""
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    # stored, since the ranges are sampled anew whenever the split is repeated
    ranged = store(counts.repartitionByRange(n_parts, order).withColumn("part", F.spark_partition_id()), "value_ranges")
    sizes = ranged.groupBy("part").agg(F.sum("n").alias("size"))  # one row per range
    earlier = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("earlier"))
    upto = F.sum("n").over(Window.partitionBy("part").orderBy(order))
    return ranged.withColumn("upto", upto).join(F.broadcast(earlier), "part").select(
        "value", (F.col("earlier") + F.col("upto") - F.col("n")).alias("before"))
