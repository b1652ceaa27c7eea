"""Type-2 history (slowly changing dimension) with the timestamp strategy.

A version is ``key, updated_at, payload..., valid_from, valid_to, version_id``;
the open version has ``valid_to`` NULL. A run compares the latest source
record per key with the open version:

* a key without an open version opens one (``valid_from = updated_at``);
* a strictly newer ``updated_at`` closes the open version at that time and
  opens another;
* an equal, older or NULL ``updated_at`` changes nothing, so once a key's
  open version has a NULL time it never updates;
* optionally, open versions of keys missing from the source are closed at
  the run time (hard deletes); a returning key then opens a new version.

All of it is joins on the key and unions, so a run is one shuffle by key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import surrogate_key


def version_id(key: str) -> Column:
    return surrogate_key(F.col(key), F.col("updated_at").cast("string"))


def open_first_run(current: DataFrame, key: str) -> DataFrame:
    """History after a first run: one open version per key."""
    return current.select("*", F.col("updated_at").alias("valid_from"),
                          F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                          version_id(key).alias("version_id"))


def scd2_merge(history: DataFrame | None, current: DataFrame, key: str, run_ts: str | None = None,
               close_missing: bool = False) -> DataFrame:
    """Next state of a type-2 history after one run.

    ``current``: one row per key with ``updated_at`` and payload columns.
    ``history``: the previous state (or None for a first run).
    """
    if history is None:
        return open_first_run(current, key)
    cols = history.columns
    closed_before = history.where(F.col("valid_to").isNotNull())
    open_v = history.where(F.col("valid_to").isNull())
    cur = current.select(*[F.col(c).alias(f"n_{c}") for c in current.columns])
    j = open_v.join(cur, F.col(key) == F.col(f"n_{key}"), "full_outer")

    has_open = F.col(key).isNotNull()
    has_new = F.col(f"n_{key}").isNotNull()
    newer = (has_open & has_new & F.col("updated_at").isNotNull() & F.col(f"n_updated_at").isNotNull()
             & (F.col("n_updated_at") > F.col("updated_at")))

    # open versions that stay as they are
    keep = j.where(has_open & ~newer & (has_new | F.lit(not close_missing))).select(*cols)
    # open versions closed by a newer record
    superseded = j.where(newer).select(*[F.col("n_updated_at").alias("valid_to") if c == "valid_to" else F.col(c)
                                         for c in cols])
    # open versions closed because the key left the source
    if close_missing:
        gone = j.where(has_open & ~has_new).select(
            *[F.lit(run_ts).cast("timestamp_ntz").alias("valid_to") if c == "valid_to" else F.col(c) for c in cols])
    else:
        gone = None
    # new versions: new keys and newer records
    opened = j.where((~has_open & has_new) | newer).select(
        *[F.col(f"n_{c}").alias(c) for c in current.columns])
    opened = open_first_run(opened, key).select(*cols)
    out = closed_before.unionByName(keep).unionByName(superseded).unionByName(opened)
    if gone is not None:
        out = out.unionByName(gone)
    return out


def replay_history(records: DataFrame, key: str, run_col: str, payload: list[str]) -> DataFrame:
    """Full history from replaying one run per distinct ``run_col`` value in
    ascending order, each run seeing every record with ``run_col`` up to it,
    with no closing for absence — computed in one pass.

    Within a key, the latest record under (updated_at descending, NULLs
    first; then greatest ``source_file, row_number, position``) over a
    growing set only moves forward, so a new version opens exactly when the
    running maximum ``updated_at`` strictly rises before any NULL time has
    been seen. ``records`` needs ``key, run_col, updated_at, source_file,
    row_number, position`` and the ``payload`` columns.
    """
    tie = ["source_file", "row_number", "position"]
    rec = F.struct(*tie, *payload)
    per_run = records.groupBy(key, run_col).agg(
        F.max(F.col("updated_at").isNull().cast("int")).alias("has_null"),
        F.max("updated_at").alias("max_ts"),
        F.max_by(rec, F.when(F.col("updated_at").isNull(), F.struct(*tie))).alias("null_rec"),
        F.max_by(rec, F.struct("updated_at", *tie)).alias("max_rec"),
    )
    w = Window.partitionBy(key).orderBy(run_col)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    s = per_run.select(
        "*",
        F.row_number().over(w).alias("run_seq"),
        F.max("has_null").over(upto).alias("cum_null"),
        F.max("max_ts").over(upto).alias("cum_max"),
        F.max("max_ts").over(before).alias("prev_max"),
        F.max("has_null").over(before).alias("prev_null"),
    )
    first = F.col("run_seq") == 1
    rises = (~first & (F.col("cum_null") == 0) & F.col("max_ts").isNotNull()
             & (F.col("prev_max").isNull() | (F.col("max_ts") > F.col("prev_max"))))
    events = s.where(first | rises).select(
        key, F.col(run_col).alias("opened_run"),
        F.when(first & (F.col("has_null") == 1), F.lit(None).cast("timestamp_ntz"))
         .otherwise(F.col("max_ts")).alias("updated_at"),
        F.when(first & (F.col("has_null") == 1), F.col("null_rec")).otherwise(F.col("max_rec")).alias("rec"),
    )
    # a NULL-time first version never changes, so nothing follows it
    wv = Window.partitionBy(key).orderBy("opened_run")
    return events.select(
        key, "opened_run", "updated_at", F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(wv).alias("valid_to"), "rec.*").drop("position")


def replay_snapshots(history: DataFrame | None, records: DataFrame, key: str, runs: list[date]) -> DataFrame:
    """Merge full snapshots, one per date in ``runs`` (ascending), into a history in one pass.

    ``records`` holds one row per key and ``run_date`` in which the key is listed,
    with ``updated_at`` and payload columns. An open version whose key is missing from a
    run is closed at midnight of its date and marked ``removed``; when the key
    returns, it opens a new version whatever its time. While a key stays listed the
    rules of this module hold. The result has ``opened_run`` (the run that opened a
    version) and ``last_run`` (the last one merged) and is what merging the runs one
    by one gives.
    """
    payload = [c for c in records.columns if c not in (key, "run_date", "updated_at")]
    columns = [key, "opened_run", "updated_at", "valid_from", "valid_to", "removed", *payload]
    number = F.array_position(F.lit(runs) if runs else F.array().cast("array<date>"), F.col("run_date")).cast("int")
    rows = records.select(key, number.alias("run"), F.col("run_date").alias("opened_run"), "updated_at", *payload)
    closed = None
    if history is not None:  # versions still open stand as if listed in a run before the first
        closed = history.where(F.col("valid_to").isNotNull() | F.col("removed")).select(*columns)
        still = history.where(F.col("valid_to").isNull() & ~F.col("removed"))
        rows = still.select(key, F.lit(0).alias("run"), "opened_run", "updated_at", *payload).unionByName(rows)

    by_run = Window.partitionBy(key).orderBy("run")
    rows = rows.withColumn("stay", F.col("run") - F.row_number().over(by_run))  # equal while a key stays listed
    stay = Window.partitionBy(key, "stay")
    before = stay.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.select("*", F.max("run").over(stay).alias("last"), F.row_number().over(stay.orderBy("run")).alias("nth"),
                       F.max("updated_at").over(before).alias("newest"),
                       F.first(F.col("updated_at").isNull()).over(before).alias("frozen"))
    opened = seen.where((F.col("nth") == 1) | (~F.col("frozen") & (F.col("updated_at") > F.col("newest"))))
    after = F.lead("updated_at").over(stay.orderBy("run"))
    gone = (F.col("last") < len(runs)) & after.isNull()
    missed = F.try_element_at(F.lit(runs) if runs else F.array().cast("array<date>"), F.col("last") + 1).cast("timestamp_ntz")
    out = opened.select(key, "opened_run", "updated_at", F.col("updated_at").alias("valid_from"),
                        F.coalesce(after, F.when(gone, missed)).alias("valid_to"), gone.alias("removed"), *payload)
    merged = out if closed is None else closed.unionByName(out)
    return merged.withColumn("last_run", F.lit(runs[-1] if runs else None).cast("date"))
