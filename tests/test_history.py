"""Type-2 history: a key seen at t1, t2, t1 again, gone, then back.

The customer records below are made up for the tests.
"""

import json

from conftest import listing

from shelfwise.operators.scd2 import scd2_merge
from shelfwise.plans import history


def cust(cid, ts, name="a"):
    return json.dumps({"customers_data": [{"customer_id": cid, "first_name": name, "last_modified_date": ts}]})


def run(spark, hist, rows, run_ts, close_missing=True):
    cur = history.latest_for_snapshot(history.snapshot_records(listing(spark, rows), "customers"), "customers")
    return scd2_merge(hist, cur, "customer_id", run_ts, close_missing).checkpoint()


def test_scd2_lifecycle(spark):
    f1 = ("customers/1.json", 1, "2024-04-01 00:00:00", cust("C1", "2024-04-01"))
    f2 = ("customers/2.json", 1, "2024-04-02 00:00:00", cust("C1", "2024-04-02", "b"))
    f3 = ("customers/3.json", 1, "2024-04-03 00:00:00", cust("C1", "2024-04-01", "c"))
    other = ("customers/x.json", 1, "2024-04-01 00:00:00", cust("C2", "2024-04-01"))
    h = run(spark, None, [f1], "2024-04-01 12:00:00")
    assert h.count() == 1 and h.first().valid_to is None
    h = run(spark, h, [f1, f2], "2024-04-02 12:00:00")
    assert h.count() == 2 and h.where("valid_to is null").count() == 1
    h2 = run(spark, h, [f1, f2, f3], "2024-04-03 12:00:00")
    assert sorted(map(tuple, h2.select("updated_at", "valid_to").collect())) == \
        sorted(map(tuple, h.select("updated_at", "valid_to").collect()))
    gone = run(spark, h2, [other], "2024-04-04 00:00:00")
    c1 = gone.where("customer_id = 'C1'")
    assert c1.where("valid_to is null").count() == 0
    back = run(spark, gone, [f1, f2, other], "2024-04-05 00:00:00")
    assert back.where("customer_id = 'C1' and valid_to is null").count() == 1
    assert back.where("customer_id = 'C1'").count() == 3


def test_null_time_freezes_history(spark):
    f1 = ("customers/1.json", 1, "2024-04-01 00:00:00", cust("C1", "not a date"))
    f2 = ("customers/2.json", 1, "2024-04-02 00:00:00", cust("C1", "2024-05-01"))
    h = run(spark, None, [f1], None)
    h = run(spark, h, [f1, f2], None)
    assert h.count() == 1 and h.first().updated_at is None


def test_replay_matches_run_by_run(spark, tiny):
    """The one-pass replay equals running the merge once per file date."""
    from pyspark.sql import functions as F

    from shelfwise.sources.feeds import read_listing
    full = read_listing(spark, tiny, "customers")
    dates = [str(r.d) for r in full.select(F.col("file_modified").cast("date").alias("d")).distinct()
             .orderBy("d").limit(4).collect()]
    # the first four run dates keep the run-by-run side short
    lst = full.where(F.col("file_modified").cast("date") <= F.lit(dates[-1]).cast("date"))
    one_pass = history.replay_customer_history(lst)
    stepwise = history.replay_runs_incrementally(spark, lst, "customers", dates)
    cols = ["customer_id", "opened_run", "updated_at", "valid_from", "valid_to", "source_file", "row_number"]
    a = sorted(map(tuple, one_pass.select(*cols).collect()), key=str)
    b = sorted(map(tuple, stepwise.select(*cols).collect()), key=str)
    assert a == b
