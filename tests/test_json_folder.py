"""Line numbers of files that Spark splits. All file contents are made up."""

import random

from shelfwise import jobs


def test_bronze_from_folders_is_the_same_after_a_rerun(spark, tmp_path):
    (tmp_path / "stores").mkdir()
    (tmp_path / "stores" / "s.json").write_text('{"stores_data": []}\nbroken\n')
    run = lambda: sorted((r.feed, r.source_file, r.row_number, r.raw_data) for r in jobs.bronze_from_json_folders(
        spark, {"stores": str(tmp_path / "stores")}, bronze_dir=str(tmp_path / "bronze")).collect())
    assert run() == run() == [("stores", "s.json", 1, '{"stores_data": []}'), ("stores", "s.json", 2, "broken")]
