"""Streaming ingest and incrementally maintained results.

State is kept as logs to which every micro-batch adds its own changes, so what it
writes follows its own size and not that of the state.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.dedup import keep_first, latest_first, null_first
from shelfwise.operators.envelope import shuffled
from shelfwise.operators.scd2 import replay_history, version_id
from shelfwise.plans import history, marketing, orders
from shelfwise.sources import bronze
from shelfwise.sources.feeds import FEEDS, LISTING_SCHEMA
from shelfwise.sources.tables import list_versions, version_path

ITEM_KEYS = ["order_id", "item_number"]


# ----------------------------------------------------------------- change logs
def read_log(spark: SparkSession, log_dir: str, before: int | None = None) -> DataFrame | None:
    """All rows that micro-batches (only those before ``before``) added to a log."""
    parts = [version_path(log_dir, v) for v in list_versions(spark, log_dir) if before is None or v < before]
    return spark.read.parquet(*parts) if parts else None


def add_to_log(rows: DataFrame, log_dir: str, version: int) -> DataFrame:
    """Write what one micro-batch adds; a repeated micro-batch replaces its own part."""
    path = version_path(log_dir, version)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def feed_stream(spark: SparkSession, base_dir: str, feed: str, max_files: int | None = None) -> DataFrame:
    """A feed listing read as a file stream (each new listing file is new input).
    The listing may be one file or a folder of them."""
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{base_dir.rstrip('/')}/{FEEDS[feed].table}*.parquet")


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ----------------------------------------------------------------- bronze
def stream_bronze(spark: SparkSession, base_dir: str, bronze_dir: str, checkpoint_dir: str,
                  feeds: list[str] | None = None, max_files: int | None = None) -> DataFrame:
    """Ingest feed listings as streams. A micro-batch adds the lines that bronze
    does not hold yet, stamped with its own load time and batch id."""
    feeds = feeds or list(FEEDS)
    for feed in feeds:
        table = f"{bronze_dir.rstrip('/')}/{FEEDS[feed].name}"

        def handler(batch: DataFrame, epoch: int, feed=feed, table=table) -> None:
            new = bronze.stamp(batch, feed, "1970-01-01 00:00:00", f"{feed}-{epoch}").withColumn(
                "loaded_at", F.current_timestamp()).dropDuplicates(bronze.BRONZE_KEYS)
            held = read_log(spark, table, epoch + 1)
            if held is not None:
                new = new.join(held.select(*bronze.BRONZE_KEYS), bronze.BRONZE_KEYS, "left_anti")
            add_to_log(new.select(*bronze.BRONZE_COLUMNS), table, epoch + 1)

        _run(feed_stream(spark, base_dir, feed, max_files), handler, f"{checkpoint_dir}/{FEEDS[feed].name}")
    logs = [read_log(spark, f"{bronze_dir.rstrip('/')}/{FEEDS[feed].name}") for feed in feeds]
    return reduce(DataFrame.unionByName, [log for log in logs if log is not None])


# ----------------------------------------------------------------- units sold
GROUP = ["product_id", "store_id", "order_date"]


def _known_versions(log: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of a log for the keys of a batch; null keys match each other."""
    if log is None:
        return batch.limit(0)
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    return log.alias("l").join(batch.select(*keys).distinct().alias("r"), same, "left_semi")


def stream_daily_units(spark: SparkSession, base_dir: str, state_dir: str, checkpoint_dir: str,
                       max_files: int | None = None) -> DataFrame:
    """Units sold per product, store and day kept current as order files stream in.

    A log holds the item versions that were the chosen one of their (order_id,
    item_number) at some time. Where a micro-batch changes the choice, it takes the
    old item's units back and adds the new one's. Both logs grow by no more than
    the micro-batch brings; the result is the sum of all changes.
    """
    items_dir, change_dir = f"{state_dir}/items", f"{state_dir}/changes"
    cols = ["order_id", "item_number", "customer_id", "store_id", "order_date", "order_status", "product_id",
            "quantity", "source_file", "row_number", "position"]

    def handler(batch: DataFrame, epoch: int) -> None:
        new = keep_first(orders.order_item_rows(orders.order_records(batch)).select(*cols), ITEM_KEYS, latest_first("order_date"))
        old = keep_first(_known_versions(read_log(spark, items_dir, epoch + 1), new, ITEM_KEYS), ITEM_KEYS, latest_first("order_date"))
        both = old.withColumn("held", F.lit(True)).unionByName(new.withColumn("held", F.lit(False)))
        best = keep_first(both, ITEM_KEYS, [*latest_first("order_date"), F.col("held").desc()])
        chosen = add_to_log(best.where("not held").drop("held"), items_dir, epoch + 1)
        replaced = _known_versions(old, chosen, ITEM_KEYS)
        changes = orders.sold_items(chosen).select(*GROUP, F.lit(1).alias("items"), "quantity").unionByName(
            orders.sold_items(replaced).select(*GROUP, F.lit(-1).alias("items"), (-F.col("quantity")).alias("quantity")))
        add_to_log(changes.groupBy(*GROUP).agg(F.sum("items").alias("items"), F.sum("quantity").alias("quantity")),
                   change_dir, epoch + 1)

    _run(feed_stream(spark, base_dir, "orders", max_files), handler, checkpoint_dir)
    total = read_log(spark, change_dir).groupBy(*GROUP).agg(
        F.sum("items").alias("items"), F.sum("quantity").cast("bigint").alias("sold_quantity"))
    return total.where("items > 0").drop("items")


# ----------------------------------------------------------------- campaign daily sales
def stream_campaign_sales(spark: SparkSession, base_dir: str, campaigns: DataFrame, state_dir: str,
                          checkpoint_dir: str, max_files: int | None = None) -> DataFrame:
    """Campaign-by-day influenced sales kept current as order files stream in.

    One log holds the headers and amounts of all order versions. A micro-batch takes
    back what its orders counted for before and adds what they count for now: the
    items of every version, on the campaign and day of the latest one.
    """
    order_dir, change_dir = f"{state_dir}/orders", f"{state_dir}/changes"
    headers = ["order_id", "campaign_id", "order_datetime", "order_date", "source_file", "row_number", "position"]
    group = ["campaign_id", "order_date"]

    def counted(versions: DataFrame, sign: int) -> DataFrame:
        amount = versions.groupBy("order_id").agg(F.sum("amount").alias("amount"))
        kept = keep_first(versions.drop("amount"), ["order_id"], latest_first("order_datetime"))
        return kept.join(amount, "order_id").select(*group, (sign * F.col("amount")).alias("sales"))

    def handler(batch: DataFrame, epoch: int) -> None:
        recs = orders.order_records(batch).where(F.col("order_id").isNotNull())
        amounts = orders.order_item_rows(recs).groupBy(*orders.LINEAGE).agg(
            F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("amount"))
        new = recs.select(*headers).join(shuffled(amounts), list(orders.LINEAGE), "left")
        new = new.select(*headers, F.coalesce("amount", F.lit(0)).cast("decimal(38,2)").alias("amount"))
        new = add_to_log(new, order_dir, epoch + 1)
        old = _known_versions(read_log(spark, order_dir, epoch + 1), new, ["order_id"])
        changes = counted(old, -1).unionByName(counted(old.unionByName(new), 1))
        add_to_log(changes.groupBy(*group).agg(F.sum("sales").cast("decimal(38,2)").alias("sales")), change_dir, epoch + 1)

    _run(feed_stream(spark, base_dir, "orders", max_files), handler, checkpoint_dir)
    sales = read_log(spark, change_dir).groupBy(F.col("campaign_id").alias("sold_with"), "order_date").agg(F.sum("sales").alias("sales"))
    same = F.col("campaign_id").eqNullSafe(F.col("sold_with")) & (F.col("full_date") == F.col("order_date"))
    return marketing.campaign_days(campaigns).join(sales, same, "left").select(
        "campaign_id", "full_date", "date_key", F.coalesce("sales", F.lit(0)).cast("decimal(38,2)").alias("total_sales_influenced"))


# ----------------------------------------------------------------- customer history
def stream_customer_history(spark: SparkSession, base_dir: str, state_dir: str, checkpoint_dir: str,
                            max_files: int | None = None) -> DataFrame:
    """Customer type-2 history in which each micro-batch of customer files is one run.

    A log holds of each micro-batch what can decide a key's history: its latest record
    with a time, and one without. The history replays that log, so a record without a
    time keeps its key from changing in all later micro-batches too.
    """
    log_dir = f"{state_dir}/customer_records"

    def handler(batch: DataFrame, epoch: int) -> None:
        recs = history.snapshot_records(batch, "customers").drop("file_modified").withColumn("untimed", F.col("updated_at").isNull())
        deciding = keep_first(recs, ["customer_id", "untimed"], null_first("updated_at")).drop("untimed")
        add_to_log(deciding.withColumn("run", F.lit(epoch).cast("bigint")), log_dir, epoch + 1)

    _run(feed_stream(spark, base_dir, "customers", max_files), handler, checkpoint_dir)
    versions = replay_history(read_log(spark, log_dir), "customer_id", "run", ["raw_record"])
    return versions.withColumn("version_id", version_id("customer_id")).select("customer_id", *history.SNAPSHOT_COLUMNS)
