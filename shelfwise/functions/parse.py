"""Lenient parsing of loosely typed JSON values into typed columns.

Feed values arrive as JSON numbers or as text in many shapes; each parser
accepts a fixed set of shapes and gives NULL for anything else, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_TAB = " \t"

# Shapes accepted for dates and timestamps (after trimming):
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"
US_DATE = r"^\d{2}/\d{2}/\d{4}$"
US_DATETIME = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"
DAY_MON_YEAR = r"^\d{2}-[A-Za-z]{3}-\d{4}$"
EPOCH = r"^-?\d{1,12}$"

EPOCH_ZERO = "1970-01-01 00:00:00"


def field(record: Column | str, path: str) -> Column:
    """The value at ``path`` of a variant record as text.

    Strings come back as they are, numbers and booleans as their JSON text,
    objects and arrays as JSON; a missing member or JSON null gives NULL.
    """
    return F.try_variant_get(record, path if path.startswith("$") else f"$.{path}", "string")


def clean_id(text: Column) -> Column:
    """Trim spaces and tabs; a blank value becomes NULL; case is kept."""
    trimmed = F.btrim(text, F.lit(SPACE_TAB))
    return F.when(trimmed != "", trimmed)


def blank_to_null(text: Column) -> Column:
    """Trim spaces; a blank value becomes NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def _ts(text: Column, fmt: str) -> Column:
    return F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Timestamp without zone from ISO date-times ('T' or space), bare ISO
    dates, ``MM/DD/YYYY[ HH:MM]``, ``DD-MON-YYYY`` or epoch seconds (UTC)."""
    s = F.btrim(text, F.lit(SPACE_TAB))
    return (
        F.when(s.rlike(ISO_DATETIME) | s.rlike(ISO_DATE), s.try_cast("timestamp_ntz"))
        .when(s.rlike(US_DATETIME), _ts(s, "MM/dd/yyyy HH:mm"))
        .when(s.rlike(US_DATE), _ts(s, "MM/dd/yyyy"))
        .when(s.rlike(DAY_MON_YEAR), _ts(s, "dd-MMM-yyyy"))
        .when(s.rlike(EPOCH), F.timestamp_add("SECOND", s.try_cast("bigint"),
                                              F.lit(EPOCH_ZERO).cast("timestamp_ntz")))
    )


def parse_date(text: Column) -> Column:
    """Date from the same shapes as :func:`parse_timestamp` (time dropped), except
    that ``MM/DD/YYYY`` with a time is not a date."""
    return F.when(~F.btrim(text, F.lit(SPACE_TAB)).rlike(US_DATETIME), parse_timestamp(text)).cast("date")


def strip_money(text: Column) -> Column:
    """Drop ``$`` and ``,`` and surrounding spaces."""
    return F.trim(F.regexp_replace(text, r"[$,]", ""))


def parse_money(text: Column, default: float | int | None = None, scale: int = 2,
                precision: int = 18) -> Column:
    """Decimal money from ``24.99``, ``"$1,024.00"``, ``" 24.99 "``; bad values
    give ``default`` (NULL when not given)."""
    value = strip_money(text).try_cast(f"decimal({precision},{scale})")
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast(f"decimal({precision},{scale})"))


def parse_decimal(text: Column, precision: int, scale: int, default=None) -> Column:
    """Decimal from a JSON number or numeric text (no symbol stripping)."""
    value = F.trim(text).try_cast(f"decimal({precision},{scale})")
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast(f"decimal({precision},{scale})"))


def parse_whole(text: Column, default: int | None = None) -> Column:
    """Integer from a number or numeric text, rounded half up (``"12.5"`` is 13)."""
    value = F.trim(text).try_cast("decimal(38,0)").try_cast("bigint")
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast("bigint"))


def parse_bool(text: Column, default: bool | None = False) -> Column:
    """Boolean from true/false, yes/no, on/off, 1/0 in any case; anything else
    gives ``default``."""
    s = F.lower(F.trim(text))
    value = (F.when(s.isin("true", "yes", "on", "1", "t", "y"), F.lit(True))
             .when(s.isin("false", "no", "off", "0", "f", "n"), F.lit(False)))
    if default is None:
        return value
    return F.coalesce(value, F.lit(default))
