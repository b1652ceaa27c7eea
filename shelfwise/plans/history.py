"""Type-2 histories of customers, campaigns, employees, products, stores and
suppliers, taken from their feeds (orders have none)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.parse import field, parse_timestamp
from shelfwise.operators.dedup import keep_first, keep_latest, null_first
from shelfwise.operators.envelope import flatten_records
from shelfwise.operators.scd2 import replay_history, replay_snapshots, scd2_merge
from shelfwise.plans.products import file_date
from shelfwise.sources.feeds import FEEDS

SNAPSHOT_COLUMNS = ("updated_at", "raw_record", "source_file", "row_number", "valid_from", "valid_to",
                    "version_id")


def snapshot_records(listing: DataFrame, feed: str, members: tuple[str, ...] = ()) -> DataFrame:
    """Records with the raw (untrimmed) id as text, ``updated_at`` from
    ``last_modified_date``, the record as JSON text and the given ``members`` as
    text; keyless records dropped."""
    key = FEEDS[feed].id_field
    r = F.col("record")
    return flatten_records(listing, feed).select(
        field(r, key).alias(key), parse_timestamp(field(r, "last_modified_date")).alias("updated_at"),
        F.to_json(r).alias("raw_record"), "source_file", "row_number", "position", "file_modified",
        *[field(r, member).alias(member) for member in members],
    ).where(F.col(key).isNotNull())


def latest_for_snapshot(records: DataFrame, feed: str) -> DataFrame:
    """One record per key: ``updated_at`` descending with NULLs first (an
    unparseable time wins), then greatest file, line, position."""
    key = FEEDS[feed].id_field
    kept = keep_latest(records, key, null_first("updated_at"), null_key_per_line=False)
    return kept.select(key, "updated_at", "raw_record", "source_file", "row_number")


def snapshot_run(listing: DataFrame, feed: str, history: DataFrame | None = None,
                 run_ts: str | None = None) -> DataFrame:
    """History after one snapshot run over everything currently in the feed;
    open versions of keys gone from the feed are closed at ``run_ts``."""
    key = FEEDS[feed].id_field
    current = latest_for_snapshot(snapshot_records(listing, feed), feed)
    out = scd2_merge(history, current, key, run_ts, close_missing=True)
    return out.select(key, *SNAPSHOT_COLUMNS)


def replay_customer_history(listing: DataFrame, members: tuple[str, ...] = ()) -> DataFrame:
    """Customer history from one run per distinct file date, each run seeing
    every file written on or before that date, with ``members`` of the record
    that opened each version."""
    recs = snapshot_records(listing, "customers", members).withColumn("run_date", F.col("file_modified").cast("date"))
    h = replay_history(recs, "customer_id", "run_date", list(members))
    return h.select("customer_id", "opened_run", "updated_at", "valid_from", "valid_to", "source_file",
                    "row_number", *members)


def extend_product_listing(history: DataFrame | None, listing: DataFrame, until: str | None = None) -> DataFrame:
    """A stored history of the product listing with all later snapshots merged in.

    Each snapshot date in a file name is one run whose source holds only that
    date's files. ``history`` (None at first) remembers in ``last_run`` up to which
    date it is merged; later dates, up to ``until``, follow in ascending order. A
    file that comes for an earlier date afterwards is not taken in.
    """
    files = listing.select("source_file").distinct().select(file_date(F.col("source_file")).alias("run_date"))
    done = history.agg(F.max("last_run")).first()[0] if history is not None else None
    # one value a day
    dates = sorted(r.run_date for r in files.where("run_date is not null").distinct().collect())
    runs = [d for d in dates if (done is None or d > done) and (until is None or str(d) <= until)]
    if history is not None and not runs:
        return history
    recs = snapshot_records(listing, "products").withColumn("run_date", file_date(F.col("source_file")))
    recs = recs.where(F.col("run_date").isin(runs) if runs else F.lit(False))
    latest = keep_first(recs, ["product_id", "run_date"], null_first("updated_at"))
    latest = latest.select("product_id", "run_date", "updated_at", "source_file", "row_number")
    return replay_snapshots(history, latest, "product_id", runs)


def replay_runs_incrementally(spark: SparkSession, listing: DataFrame, feed: str, run_dates: list[str],
                              write_dir: str | None = None) -> DataFrame:
    """The same history built the way scheduled runs build it: one merge per
    run date over the files visible then, written after each run when
    ``write_dir`` is given (which also cuts the lineage between runs)."""
    from shelfwise.sources.tables import read_latest, write_next
    key = FEEDS[feed].id_field
    history = None
    for run in run_dates:
        visible = listing.where(F.col("file_modified").cast("date") <= F.lit(run).cast("date"))
        current = latest_for_snapshot(snapshot_records(visible, feed), feed)
        opened = current.withColumn("opened_run", F.lit(run).cast("date"))
        nxt = scd2_merge(history, opened, key, None, close_missing=False)
        if write_dir:
            write_next(nxt, write_dir)
            history = read_latest(spark, write_dir)
        else:
            history = nxt.checkpoint()
    return history
