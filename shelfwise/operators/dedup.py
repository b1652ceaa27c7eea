"""Keep the latest record per natural key.

Implemented as ``row_number() == 1`` over a window partitioned by the key;
Spark plans it with a map-side ``WindowGroupLimit`` so each task keeps only its
local winner per key before the shuffle, which also tames hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE_COLS = ("source_file", "row_number")


def keep_latest(df: DataFrame, key: str, order: list[Column], null_key_per_line: bool = True) -> DataFrame:
    """One row per non-NULL ``key`` value, the first under ``order``.

    Rows with a NULL key keep one row per line (``source_file, row_number``)
    when ``null_key_per_line``; otherwise they are dropped. ``order`` must end
    with unique tie-breakers so the result is deterministic.
    """
    rn = "__rank"
    no_key = F.col(key).isNull()
    if null_key_per_line:
        # these columns are NULL for keyed rows, so one window serves both kinds
        keys = [F.col(key), *(F.when(no_key, F.col(c)) for c in LINE_COLS)]
        order = [F.when(no_key, F.col("position")).desc(), *order]
    else:
        df, keys = df.where(~no_key), [F.col(key)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def latest_first(ts: str) -> list[Column]:
    """Order: ``ts`` descending with NULLs last, then greatest file, line, position."""
    return [F.col(ts).desc_nulls_last(), F.col("source_file").desc(),
            F.col("row_number").desc(), F.col("position").desc()]


def null_first(ts: str) -> list[Column]:
    """Order: ``ts`` descending with NULLs first, then greatest file, line, position."""
    return [F.col(ts).desc_nulls_first(), F.col("source_file").desc(),
            F.col("row_number").desc(), F.col("position").desc()]


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys`` combination (NULLs group together), first under ``order``."""
    rn = "__rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
