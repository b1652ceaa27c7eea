"""Envelope parsing: one row per record of each line's ``<entity>_data`` array.

Lines are parsed once into Spark's VARIANT type; records stay variants so
later field extraction does not re-parse text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.feeds import FEEDS


def envelope_array(raw: Column, array: str) -> Column:
    """The envelope's record array (``array<variant>``), NULL when the line is
    not JSON, not an object with that member, or the member is not an array."""
    return F.try_variant_get(F.try_parse_json(raw), f"$.{array}", "array<variant>")


def flatten_records(listing: DataFrame, feed: str, keep: tuple[str, ...] = ("file_modified",)) -> DataFrame:
    """Records of one feed listing.

    Output: ``feed, source_file, row_number, position (0-based), record``
    (variant) plus the ``keep`` columns. Broken lines, non-arrays and empty
    arrays give no rows. A narrow map step: no shuffle.
    """
    spec = FEEDS[feed]
    arr = envelope_array(F.col("raw_data"), spec.array)
    return listing.select(
        F.lit(spec.name).alias("feed"),
        "source_file",
        F.col("file_row").alias("row_number"),
        *keep,
        F.posexplode(arr).alias("position", "record"),
    )


def shuffled(side: DataFrame) -> DataFrame:
    """Mark a join side made from records as one to shuffle, not to broadcast.

    The planner counts 2 KB for every record, so it takes the columns read from
    records for a small part of the feed and would send them whole through the
    driver to every executor.
    """
    return side.hint("merge")


def classify_line(raw: Column, array: str) -> Column:
    """'invalid_json', 'no_array', 'empty_array' or NULL for a usable line."""
    parsed = F.try_parse_json(raw)
    arr = F.try_variant_get(parsed, f"$.{array}", "array<variant>")
    return (F.when(parsed.isNull(), F.lit("invalid_json"))
            .when(arr.isNull(), F.lit("no_array"))
            .when(F.size(arr) == 0, F.lit("empty_array")))
