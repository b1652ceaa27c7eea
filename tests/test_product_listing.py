"""History of a product listing from full snapshots. All products are made up."""

import datetime as dt
import random

from test_repeated_runs import write_feed

from shelfwise import jobs


def test_watermarks_follow_arrival_over_days(spark):
    from conftest import listing

    from shelfwise.plans.products import product_file_watermarks
    rng = random.Random(4)
    for first_dated in (True, False):
        files = []
        for n in range(80):
            arrived = f"2024-05-{rng.randint(1, 12):02d} {rng.randint(0, 3):02d}:00:00" if n else "2024-04-30 00:00:00"
            dated = f"2024-04-{rng.randint(1, 30):02d}" if (n or first_dated) and rng.random() < 0.9 else "undated"
            files.append((arrived, f"products_{n:03d}_{dated}.json", dated))
        want, newest, nth = {}, "1900-01-01", 0
        for arrived, name, dated in sorted(files):
            known = dated != "undated"
            taken = nth == 0 or (known and dated > newest)
            want[name] = (newest, taken)
            newest, nth = max(newest, dated) if taken and known else newest, nth + 1
        got = product_file_watermarks(listing(spark, [(name, line, arrived, "") for arrived, name, _ in files for line in (1, 2)]))
        assert {r.source_file: (str(r.watermark_before), r.accepted) for r in got.collect()} == want


def by_loop(snapshots):
    """Versions as ``[id, opened run, time, valid to, removed]``, one run after the other."""
    versions, held = [], {}
    for run, products in sorted(snapshots.items()):
        for product in [p for p in held if p not in products]:
            held.pop(product)[3:] = [f"{run} 00:00:00", True]
        for product, time in products.items():
            now = held.get(product)
            if now is None or (time and now[2] and time > now[2]):
                if now:
                    now[3] = time
                held[product] = [product, run, time, None, False]
                versions.append(held[product])
    return sorted(versions, key=str)


def test_products_vanish_and_return(spark, tmp_path):
    rng = random.Random(3)
    snapshots, files = {}, []
    for n in range(9):
        run = str(dt.date(2024, 5, 1) + dt.timedelta(3 * n))
        times = [None, *(f"2024-04-{d:02d} 00:00:00" for d in range(1, 12))]
        products = {f"P{i}": rng.choice(times) for i in range(25) if rng.random() < 0.7} if n != 5 else {}
        snapshots[run] = products
        files.append((f"products_{run}.json", run, [
            {"product_id": p, "last_modified_date": time[:10] if time else "some day"} for p, time in products.items()]))
    files.append(("products_undated.json", "2024-06-01", [{"product_id": "P99", "last_modified_date": "2024-04-01"}]))
    folder = write_feed(spark, tmp_path / "feeds", "products", "product_feed", files)
    rows = lambda df: sorted([[r.product_id, str(r.opened_run), r.updated_at and str(r.updated_at), r.valid_to and str(r.valid_to),
                               r.removed] for r in df.collect()], key=str)
    at_once = rows(jobs.product_listing_history(spark, folder))
    assert at_once == by_loop(snapshots) and any(r[4] for r in at_once)

    table = str(tmp_path / "listing")
    for run in list(snapshots)[1::2]:  # two runs at a time, each merged twice
        upto = {r: p for r, p in snapshots.items() if r <= run}
        assert rows(jobs.product_listing_history(spark, folder, table, run)) == by_loop(upto)
        assert rows(jobs.product_listing_history(spark, folder, table, run)) == by_loop(upto)
    assert rows(jobs.product_listing_history(spark, folder, table)) == at_once
