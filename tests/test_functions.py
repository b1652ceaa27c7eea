"""Column functions: lenient parsing, text cleaning and contact validation."""

from pyspark.sql import functions as F

from shelfwise.functions.parse import parse_bool, parse_date, parse_money, parse_timestamp, parse_whole
from shelfwise.functions.text import (normalize_email, normalize_phone, normalize_postal, pascal_case,
                                      surrogate_key, title_clean)


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("o")).first().o


def test_timestamps(spark):
    import datetime as dt
    cases = {
        "2024-03-17T10:18:44": dt.datetime(2024, 3, 17, 10, 18, 44),
        " 2024-03-17 10:18:44 ": dt.datetime(2024, 3, 17, 10, 18, 44),
        "2024-04-02": dt.datetime(2024, 4, 2),
        "04/01/2024 08:18": dt.datetime(2024, 4, 1, 8, 18),
        "03/24/2024": dt.datetime(2024, 3, 24),
        "24-MAR-2024": dt.datetime(2024, 3, 24),
        "1712275200": dt.datetime(2024, 4, 5),
        "-323568000": dt.datetime(1959, 10, 1),
        "32/13/2024": None, "not a date": None, "": None, "2024-02-30": None,
        "2024": dt.datetime(1970, 1, 1, 0, 33, 44),
    }
    for raw, want in cases.items():
        assert one(spark, parse_timestamp, raw) == want, raw
    assert one(spark, parse_date, "\t2024-03-31 ") == dt.date(2024, 3, 31)


def test_numbers(spark):
    from decimal import Decimal
    assert one(spark, lambda c: parse_money(c, 0), "$1,200.50") == Decimal("1200.50")
    assert one(spark, lambda c: parse_money(c, 0), "N/A") == Decimal("0.00")
    assert one(spark, parse_money, " 24.99 ") == Decimal("24.99")
    assert one(spark, parse_money, "") is None
    assert one(spark, lambda c: parse_whole(c, 0), "12.5") == 13
    assert one(spark, lambda c: parse_whole(c, 0), "about 12") == 0
    assert one(spark, parse_bool, "on") is True
    assert one(spark, parse_bool, "maybe") is False


def test_text(spark):
    assert one(spark, lambda c: title_clean(c, "'-"), "mary-jane") == "Mary-Jane"
    assert one(spark, lambda c: title_clean(c, "'-"), "o'neil GARCIA") == "O'neil Garcia"
    assert one(spark, lambda c: title_clean(c, "&-"), "summer sale!! 22") == "Summer Sale 22"
    assert one(spark, pascal_case, "usb-c hub") == "UsbCHub"
    assert one(spark, pascal_case, "home & kitchen") == "HomeKitchen"


def test_contacts(spark):
    assert one(spark, normalize_phone, "1-212-555-0100") == "(212) 555-0100"
    assert one(spark, normalize_phone, "555-0100") is None
    assert one(spark, normalize_phone, "767-555-0164 x12") is None
    assert one(spark, normalize_email, " A@B.Co ") == "a@b.co"
    assert one(spark, normalize_email, "a@b") is None
    assert one(spark, normalize_email, "amara.kim1@localhost") is None
    assert one(spark, normalize_postal, "1234") is None
    assert one(spark, normalize_postal, "10960-4285") == "10960-4285"


def test_surrogate_key_null_sentinel(spark):
    import hashlib
    got = spark.range(1).select(surrogate_key(F.lit(None).cast("string"), F.lit(3)).alias("k")).first().k
    assert got == hashlib.md5(b"_dbt_utils_surrogate_key_null_-3").hexdigest()
