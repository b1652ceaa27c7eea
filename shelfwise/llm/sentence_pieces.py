"""Encoding texts to SentencePiece ids and decoding ids back to text.

Where no piece of the model continues past a whitespace marker, a text splits
into marked words that are segmented independently. Each distinct marked word
is then segmented once and its ids are joined back by position. A model with
pieces that do cross markers gets whole texts instead.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column

from shelfwise.llm.blocks import text_function

MARKER = "▁"
MARKED_WORD = re.compile(r" *[^ ]+(?: +\Z)?| +")
TABLE_SIZE = 800_000


def marked_words(text: str) -> list[str]:
    """The text as the model sees it, with the leading marker that it adds, cut
    before each run of markers but one at the end."""
    return MARKED_WORD.findall(" " + text.replace(MARKER, " ")) if text else []


class PieceCodec:
    """Encoder with a table of the marked words seen so far in this process."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.splits = not any(MARKER in piece.lstrip(MARKER) for piece in pieces)
        self.table: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit integers."""
        if not self.splits:
            return [array("i", ids).tobytes() for ids in self.model.encode(texts, num_threads=1)]
        words = [marked_words(text) for text in texts]
        used = {word for found in words for word in found}
        new = list(used.difference(self.table))
        if len(self.table) + len(new) > TABLE_SIZE:  # common words are in use at any time
            self.table = {word: self.table[word] for word in used.intersection(self.table)}
        for word, ids in zip(new, self.model.encode([word[1:] for word in new], num_threads=1)):
            self.table[word] = array("i", ids).tobytes()
        return [b"".join(map(self.table.__getitem__, found)) for found in words]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.model.decode(ids, num_threads=1) if ids else []


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def encode_and_decode(text: Column, model_file: str) -> Column:
    """Struct of ``ids`` (array of int, no begin or end ids) and ``decoded``, the
    text that those ids stand for. A null or empty text has no ids and decodes
    to an empty text."""
    def make():
        tool = codec(model_file)

        def work(texts: list[str]) -> pa.Array:
            ids = tool.encode(texts)
            offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            decoded = tool.decode([np.frombuffer(x, np.int32).tolist() for x in ids])
            return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), values),
                                               pa.array(decoded, pa.string())], ["ids", "decoded"])
        return work

    return text_function(make, "struct<ids: array<int>, decoded: string>")(text)
