"""Texts in bounded blocks, and a block of texts as one array of code points."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

BLOCK_CHARS = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def text_blocks(texts: list[str | None], chars: int = BLOCK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """``(first index, texts)`` in order, each block of at most ``chars`` characters
    or one longer text; a null counts as empty."""
    first, size, block = 0, 0, []
    for i, text in enumerate(texts):
        text = text or ""
        if block and size + len(text) > chars:
            yield first, block
            first, size, block = i, 0, []
        block.append(text)
        size += len(text)
    if block:
        yield first, block


def text_function(make: Callable[[], Callable[[list[str]], pa.Array]], returns: str):
    """A Spark function of a text column, computed over bounded blocks of texts.

    ``make`` runs once per task; what it returns turns a block of texts into as
    many results. Marked nondeterministic only so that the planner never
    computes it twice.
    """
    @F.arrow_udf(returns)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for batch in batches:
            parts = [work(block) for _, block in text_blocks(batch.to_pylist())]
            yield pa.concat_arrays(parts) if parts else work([])

    return apply.asNondeterministic()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (one-to-one)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RollingHash:
    """Hashes of any spans of a sequence in constant time each, from prefix sums modulo 2**64."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        powers = np.cumprod(np.full(n, _BASE, np.uint64))
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(mix(values) * powers, out=self._sums[1:])
        self._inverse = np.cumprod(np.full(n + 1, _INVERSE, np.uint64))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


class TextArray:
    """Several texts as one array of code points, a line feed after each.

    ``starts[i]:ends[i]`` is text i without that line feed.
    """

    def __init__(self, texts: list[str]):
        self.points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes

    def text_of(self, places: np.ndarray) -> np.ndarray:
        """Index of the text that holds each place."""
        return np.searchsorted(self.ends, places, "left")


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]
