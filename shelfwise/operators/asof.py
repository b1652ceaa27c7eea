"""As-of lookups: the latest value dated on or before a day.

The left side is first reduced to its distinct keys and days, in the map tasks. So
however many rows a key has, its window holds at most one row a day and one a
value, and the rows themselves are then joined by key and day, which spreads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_on_or_before(rows: DataFrame, dated: DataFrame, key: str, day: str, dated_day: str) -> DataFrame:
    """``rows`` with the columns of ``dated`` from the key's latest row dated on or before ``day``.

    ``dated`` is unique on ``key`` and ``dated_day``; all its columns but the key are added and are
    null where there is no such row. ``rows`` keeps every row, also with a null key or day, and
    none of its columns shares a name with an added one.
    """
    values = [c for c in dated.columns if c != key]
    asked = rows.select(key, F.col(day).alias("at"), F.lit(None).cast(dated.select(F.struct(*values)).schema[0].dataType).alias("found"))
    asked = asked.where(F.col(key).isNotNull() & F.col("at").isNotNull()).distinct()
    given = dated.select(key, F.col(dated_day).alias("at"), F.struct(*values).alias("found"))
    upto = Window.partitionBy(key).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = asked.withColumn("asked", F.lit(True)).unionByName(given.withColumn("asked", F.lit(False)))
    known = both.withColumn("found", F.max(F.when(~F.col("asked"), F.struct(F.col("at").alias("at"), F.col("found").alias("row")))).over(upto))
    known = known.where("asked").select(key, F.col("at").alias(day), *[F.col("found.row")[c].alias(c) for c in values])
    return rows.join(known, [key, day], "left")
