"""Jobs that continue from the tables of an earlier run. All feed lines are made up."""

import json

import pytest
from conftest import listing

from shelfwise import jobs
from shelfwise.operators.dedup import keep_latest, latest_first


def write_feed(spark, folder, feed, table, files):
    """``files``: (path, file time, records), one line each."""
    rows = [(path, 1, modified, json.dumps({f"{feed}_data": records})) for path, modified, records in files]
    listing(spark, rows).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def store_record(number, day):
    return {"store_id": f"STR{number}", "last_modified_date": f"{day}T00:00:00"}


def versions(df):
    return sorted((r.store_id, str(r.valid_from)[:10], str(r.valid_to)[:10]) for r in df.collect())


def test_later_snapshot_runs_extend_the_history(spark, tmp_path):
    first = write_feed(spark, tmp_path / "first", "stores", "store_feed",
                       [("s1.json", "2024-05-01", [store_record(1, "2024-04-30"), store_record(2, "2024-04-30")])])
    later = write_feed(spark, tmp_path / "later", "stores", "store_feed",
                       [("s2.json", "2024-05-03", [store_record(1, "2024-05-02"), store_record(3, "2024-05-02")])])
    table = str(tmp_path / "history")
    opened = [("STR1", "2024-04-30", "None"), ("STR2", "2024-04-30", "None")]
    assert versions(jobs.snapshot_stores(spark, first, "2024-05-01", table)) == opened
    assert versions(jobs.snapshot_stores(spark, first, "2024-05-02", table)) == opened
    after = [("STR1", "2024-04-30", "2024-05-02"), ("STR1", "2024-05-02", "None"),
             ("STR2", "2024-04-30", "2024-05-03"), ("STR3", "2024-05-02", "None")]
    assert versions(jobs.snapshot_stores(spark, later, "2024-05-03", table)) == after


def test_product_history_takes_only_new_files(spark, tmp_path):
    product = lambda price: [{"product_id": "PRD1", "unit_price": price}]
    files = [("products_2024-05-01.json", "2024-05-01", product(1)),
             ("products_2024-05-08.json", "2024-05-08", product(2)),
             ("products_2024-05-03.json", "2024-05-09", product(3)),  # late: behind the watermark
             ("products_2024-05-15.json", "2024-05-15", product(4))]
    start = write_feed(spark, tmp_path / "start", "products", "product_feed", files[:2])
    full = write_feed(spark, tmp_path / "full", "products", "product_feed", files)
    table = str(tmp_path / "history")
    rows = lambda df: sorted((str(r.source_snapshot_date), int(r.unit_price), str(r.loaded_at)[:10]) for r in df.collect())
    loaded = [("2024-05-01", 1, "2024-05-10"), ("2024-05-08", 2, "2024-05-10")]
    assert rows(jobs.silver_product_history(spark, start, "2024-05-10", table)) == loaded
    loaded.append(("2024-05-15", 4, "2024-05-16"))
    assert rows(jobs.silver_product_history(spark, full, "2024-05-16", table)) == loaded
    assert rows(jobs.silver_product_history(spark, full, "2024-05-17", table)) == loaded


def test_customer_history_grows_with_new_files_only(spark, tmp_path):
    files = [(f"c{day}.json", f"2024-05-0{day}", [{"customer_id": "C1", "last_modified_date": f"2024-04-0{day}"}]) for day in (1, 2, 3)]
    start = write_feed(spark, tmp_path / "start", "customers", "customer_feed", files[:2])
    full = write_feed(spark, tmp_path / "full", "customers", "customer_feed", files)
    run = lambda folder: sorted(str(r.opened_run) for r in jobs.snapshot_replay_customers(spark, folder, str(tmp_path / "h")).collect())
    assert run(start) == run(start) == ["2024-05-01", "2024-05-02"]
    assert run(full) == ["2024-05-01", "2024-05-02", "2024-05-03"]


def test_old_feeds_warn_and_then_fail_the_run(spark, tmp_path):
    from shelfwise.sources.feeds import FEEDS
    for name, feed in FEEDS.items():
        write_feed(spark, tmp_path, name, feed.table, [("f.json", "2024-05-01 00:00:00", [])])
    with pytest.warns(UserWarning, match="orders"):
        rows = jobs.source_freshness(spark, str(tmp_path), "2024-05-03 00:00:00").collect()
    assert {r.feed for r in rows if r.status == "pass"} == {"products"}
    with pytest.raises(RuntimeError, match="stale feeds"):
        jobs.source_freshness(spark, str(tmp_path), "2025-05-03 00:00:00")


def test_stream_restart_takes_up_where_it_stopped(spark, tiny, tmp_path):
    run = str(tmp_path / "run")
    once = jobs.stream_daily_units_sold(spark, tiny, run)
    again = jobs.stream_daily_units_sold(spark, tiny, run)
    assert once.count() > 0
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_keep_latest_reads_its_input_once(spark, tmp_path):
    rows = [("a", "2024-01-01", "f", 1, 1), ("a", "2024-01-02", "f", 1, 2), ("a", None, "g", 9, 1),
            (None, "2024-01-09", "f", 1, 3), (None, "2024-01-01", "f", 1, 4), (None, None, "f", 2, 1)]
    path = str(tmp_path / "records")
    spark.createDataFrame(rows, "id string, ts string, source_file string, row_number long, position int").write.parquet(path)
    kept = keep_latest(spark.read.parquet(path), "id", latest_first("ts"))
    assert {(r.id, r.row_number, r.position) for r in kept.collect()} == {("a", 1, 2), (None, 1, 4), (None, 2, 1)}
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
