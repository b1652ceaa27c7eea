"""Text standardisation: title casing, whitelists, contact validation, keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word starts after any character that is not a letter, digit or apostrophe.
_WORD_BREAK = r"(?<=[^\p{L}\p{N}'])"

# Whole-string email shape: local part, '@', domain, a literal dot, a TLD of
# two or more letters (ASCII only).
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# Five-digit ZIP code, optionally followed by '-' and four digits.
POSTAL_PATTERN = r"\A[0-9]{5}(-[0-9]{4})?\z"

# Hash input written for a NULL part of a surrogate key.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def title_case(text: Column) -> Column:
    """Upper-case each word's first character and lower-case the rest.

    Unlike Spark's ``initcap`` (which only breaks on spaces), a word here also
    starts after punctuation such as ``-`` or ``/``, but not after an
    apostrophe: ``mary-jane o'neil`` becomes ``Mary-Jane O'neil``.
    """
    pieces = F.split(F.lower(text), _WORD_BREAK)
    return F.array_join(
        F.transform(pieces, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))),
        "",
    )


def keep_chars(text: Column, extra: str) -> Column:
    """Drop every character other than ASCII letters, digits, space and ``extra``."""
    escaped = "".join("\\" + ch if ch in "\\]^-[" else ch for ch in extra)
    return F.regexp_replace(text, f"[^A-Za-z0-9 {escaped}]", "")


def title_clean(text: Column, extra: str = "") -> Column:
    """Trim spaces, keep ASCII letters, digits, space and ``extra``, title-case."""
    return title_case(keep_chars(F.trim(text), extra))


def keep_clean(text: Column, extra: str = "") -> Column:
    """Keep ASCII letters, digits, space and ``extra``, then trim; no casing."""
    return F.trim(keep_chars(text, extra))


def pascal_case(text: Column) -> Column:
    """Title-case, then drop every character that is not an ASCII letter or digit:
    ``usb-c hub`` becomes ``UsbCHub``."""
    return F.regexp_replace(title_case(F.trim(text)), "[^A-Za-z0-9]", "")


def normalize_email(text: Column) -> Column:
    """Trimmed, lower-cased email if it wholly matches the accepted shape, else NULL."""
    e = F.lower(F.trim(text))
    return F.when(e.rlike(EMAIL_PATTERN), e)


def normalize_phone(text: Column) -> Column:
    """``(AAA) BBB-CCCC`` from any layout with 10 digits, or 11 starting with 1;
    anything else is NULL."""
    digits = F.regexp_replace(text, r"[^0-9]", "")
    ten = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(
        F.length(ten) == 10,
        F.concat(F.lit("("), F.substring(ten, 1, 3), F.lit(") "), F.substring(ten, 4, 3),
                 F.lit("-"), F.substring(ten, 7, 4)),
    )


def normalize_postal(text: Column) -> Column:
    """Trimmed postal code if it is a five-digit or ZIP+4 code, else NULL."""
    p = F.trim(text)
    return F.when(p.rlike(POSTAL_PATTERN), p)


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``; a NULL part is
    written as a fixed sentinel, so the key itself is never NULL."""
    texts = [F.coalesce(p.cast("string"), F.lit(NULL_KEY_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def join_labels(sep: str, *parts: Column) -> Column:
    """Parts joined by ``sep``; NULL if any part is NULL (blank parts count as NULL)."""
    cleaned = [F.when(F.trim(p) != "", p) for p in parts]
    out = cleaned[0]
    for p in cleaned[1:]:
        out = F.concat(out, F.lit(sep), p)
    return out
