"""The business calendar (date dimension) and range expansion onto it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Business calendar: 180 days from 2024-04-01; US holidays inside it.
CALENDAR_START = "2024-04-01"
CALENDAR_END_EXCLUSIVE = "2024-09-28"
HOLIDAYS = ("2024-05-27", "2024-06-19", "2024-07-04", "2024-09-02")


def date_key(d: Column) -> Column:
    """``YYYYMMDD`` as an integer."""
    return F.date_format(d, "yyyyMMdd").cast("int")


def calendar_key(d: Column, start: str = CALENDAR_START, end_exclusive: str = CALENDAR_END_EXCLUSIVE) -> Column:
    """Date key when the day lies inside the calendar, else NULL."""
    inside = (d >= F.lit(start).cast("date")) & (d < F.lit(end_exclusive).cast("date"))
    return F.when(inside, date_key(d))


def date_spine(spark: SparkSession, start: str = CALENDAR_START,
               end_exclusive: str = CALENDAR_END_EXCLUSIVE) -> DataFrame:
    """Gap-free run of days ``[start, end_exclusive)``."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"),
                                                      F.date_sub(F.lit(end_exclusive).cast("date"), 1)))
                                 .alias("full_date"))


def build_dim_date(spark: SparkSession, start: str = CALENDAR_START, end_exclusive: str = CALENDAR_END_EXCLUSIVE,
                   holidays: tuple[str, ...] = HOLIDAYS) -> DataFrame:
    d = F.col("full_date")
    month = F.month(d)
    season = (F.when(month.isin(12, 1, 2), "Winter").when(month.isin(3, 4, 5), "Spring")
              .when(month.isin(6, 7, 8), "Summer").otherwise("Fall"))
    return date_spine(spark, start, end_exclusive).select(
        date_key(d).alias("date_key"), "full_date", F.year(d).alias("year"), F.quarter(d).alias("quarter"),
        month.alias("month"), F.weekofyear(d).alias("week"), (F.dayofweek(d) - 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        d.isin(*[F.lit(h).cast("date") for h in holidays]).alias("holiday_flag"),
        season.alias("season"))


def expand_days(df: DataFrame, start: str, end: str, cal_start: str = CALENDAR_START,
                cal_end_exclusive: str = CALENDAR_END_EXCLUSIVE) -> DataFrame:
    """One row per day of each row's ``[start, end]`` interval clipped to the
    calendar; NULL or reversed bounds give no rows.

    Replaces a range join against the calendar (a nested loop in Spark) with a
    per-row ``sequence`` and ``explode``: linear in the output.
    """
    lo = F.greatest(F.col(start), F.lit(cal_start).cast("date"))
    hi = F.least(F.col(end), F.date_sub(F.lit(cal_end_exclusive).cast("date"), 1))
    days = F.when(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)) & (lo <= hi),
                  F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))
    return df.withColumn("full_date", F.explode(days))
