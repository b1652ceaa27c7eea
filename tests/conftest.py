import os

import pytest

from shelfwise.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    s = build_session("local[4]", app_name="shelfwise-tests", extra={
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(scratch / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch / "warehouse"),
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


def listing(spark, rows):
    """A feed listing from (source_file, file_row, file_modified, raw_data) tuples."""
    import datetime as dt

    from shelfwise.sources.feeds import LISTING_SCHEMA
    fixed = [(f, r, dt.datetime.fromisoformat(m), raw) for f, r, m, raw in rows]
    return spark.createDataFrame(fixed, LISTING_SCHEMA)
