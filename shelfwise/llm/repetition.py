"""Quality rules that reject short, repetitive and symbol-ridden documents.

Repetition is measured as coverage: the share of a text's word characters that
lie inside word n-grams found more than once in that text, for several n, and
inside repeated lines. Rolling hashes over a block of texts give all n-grams at
once, so the work is linear in the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.blocks import RollingHash, TextArray, mix, runs, text_function

# Largest share of word characters inside repeated n-grams, by n, and inside repeated lines.
COVERAGE_LIMITS = {5: 0.35, 8: 0.30, 16: 0.25}
LINE_LIMIT = 0.30
# Largest number of symbols per word.
SYMBOL_LIMIT = 0.5

WINDOW = 8
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SHARES = ("line_share", *(f"share_{n}" for n in COVERAGE_LIMITS))

_SPACE = np.zeros(0x110000, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SYMBOL = np.zeros(0x110000, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key is found more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def _later_copies(keys: np.ndarray) -> np.ndarray:
    """Whether each key equals an earlier one."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:]] = keys[order][1:] == keys[order][:-1]
    return out


def measure(texts: list[str]) -> dict[str, np.ndarray]:
    """Counts and coverage shares of each text."""
    n = len(texts)
    block = TextArray(texts)
    points = block.points
    starts, ends = runs(~_SPACE[points])
    sizes, owner = ends - starts, block.text_of(starts)
    sums = lambda at, weights=None: np.bincount(at, weights, n).astype(np.int64)
    out = {"n_words": sums(owner), "word_chars": sums(owner, sizes),
           "n_symbols": sums(block.text_of(np.flatnonzero(_SYMBOL[points])))}
    chars = RollingHash(points)
    salt = mix(np.arange(n) + 1)

    line_ends = np.flatnonzero(points == 0x0A)
    line_starts = np.concatenate(([0], line_ends[:-1] + 1)) if len(line_ends) else line_ends
    first_word = np.searchsorted(starts, line_starts)
    last_word = np.searchsorted(starts, line_ends)
    held = last_word > first_word
    line_starts, line_ends, first_word, last_word = (x[held] for x in (line_starts, line_ends, first_word, last_word))
    line_owner = block.text_of(line_starts)
    again = _later_copies(chars.spans(line_starts, line_ends) ^ salt[line_owner])
    out["n_dup_lines"] = sums(line_owner[again])
    upto = np.concatenate(([0], np.cumsum(sizes)))
    total = np.maximum(out["word_chars"], 1)
    out["line_share"] = sums(line_owner[again], (upto[last_word] - upto[first_word])[again]) / total

    words = RollingHash(chars.spans(starts, ends))
    for length in sorted({WINDOW, *COVERAGE_LIMITS}):
        at = np.arange(max(0, len(starts) - length + 1))
        at = at[owner[at] == owner[at + length - 1]]
        at = at[_repeated(words.spans(at, at + length) ^ salt[owner[at]])]
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + length, -1)
        covered = np.cumsum(change[:-1]) > 0
        if length == WINDOW:
            out["n_repeat_words"] = sums(owner[covered])
        if length in COVERAGE_LIMITS:
            out[f"share_{length}"] = sums(owner[covered], sizes[covered]) / total
    return out


def _measured(texts: list[str]) -> pa.Array:
    found = measure(texts)
    return pa.StructArray.from_arrays([*(pa.array(found[c], pa.int64()) for c in _COUNTS),
                                       *(pa.array(found[c], pa.float64()) for c in _SHARES)], [*_COUNTS, *_SHARES])


def repetition_profile(text: Column) -> Column:
    """Struct of ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``
    and the coverage shares ``line_share`` and ``share_<n>`` (0 to 1).

    Null and empty texts have zeros everywhere.
    """
    fields = [*(f"{c}: bigint" for c in _COUNTS), *(f"{c}: double" for c in _SHARES)]
    return text_function(lambda: _measured, f"struct<{', '.join(fields)}>")(text)


def base_failed(profile: Column) -> Column:
    """Under 20 words, or over 30% of words in repeated 8-word windows."""
    return (profile.n_words < 20) | (100 * profile.n_repeat_words > 30 * profile.n_words)


def is_good(profile: Column) -> Column:
    """Passes the base rules and every limit on coverage and symbols."""
    good = ~base_failed(profile) & (profile.line_share <= LINE_LIMIT)
    good &= profile.n_symbols <= SYMBOL_LIMIT * profile.n_words
    for n, most in COVERAGE_LIMITS.items():
        good &= profile[f"share_{n}"] <= most
    return good


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows whose text passes, with their columns as they were."""
    judged = docs.select(F.struct("*").alias("row"), repetition_profile(F.col("text")).alias("profile"))
    return judged.where(is_good(F.col("profile"))).select("row.*")
