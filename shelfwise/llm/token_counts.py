"""Token counts of texts under a SentencePiece byte-pair vocabulary, in numpy.

All distinct pre-tokens of a block lie in one ragged array of symbols. In each
round every pre-token's lowest-rank pair is found and merged, in all pre-tokens
at once, until no pair is in the vocabulary; the symbols left are the tokens.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column

from shelfwise.llm.blocks import text_function
from shelfwise.llm.sentence_pieces import MARKER, TABLE_SIZE, marked_words

_NONE = np.int32(2**31 - 1)


class MergeTable:
    """The vocabulary's merges: which two neighbouring pieces form which piece, and how early."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        usable = [i for i in range(size) if not special(i)]
        usable.sort(key=lambda i: (-model.get_score(i), i))
        pieces = [model.id_to_piece(i) for i in usable]
        scores = [model.get_score(i) for i in usable]
        number = {piece: i for i, piece in enumerate(pieces)}
        self.size = len(pieces)
        # equal scores are one rank, so that the leftmost of them goes first
        self.rank = np.cumsum([0, *(a != b for a, b in zip(scores, scores[1:]))]).astype(np.int32)
        pairs = sorted((number[piece[:cut]] * self.size + number[piece[cut:]], number[piece])
                       for piece in pieces for cut in range(1, len(piece))
                       if piece[:cut] in number and piece[cut:] in number)
        self.keys = np.array([k for k, _ in pairs], np.int64)
        self.merged = np.array([m for _, m in pairs], np.int32)
        self.points = np.full(0x110000, -1, np.int32)
        # a character outside the vocabulary becomes one token for each of its bytes
        self.bytes = np.repeat(np.array([1, 2, 3, 4], np.int8), [0x80, 0x780, 0xF800, 0x100000])
        for piece, i in number.items():
            if len(piece) == 1:
                self.points[ord(piece)] = i
        self.splits = not any(MARKER in piece.lstrip(MARKER) for piece in pieces)
        # Where pieces of markers alone are the last to be formed, all with one rank, a long run of markers
        # becomes the longest of them over and over, from the left: so many markers more are one token more.
        runs = [i for i, piece in enumerate(pieces) if len(piece) > 1 and not piece.strip(MARKER)]
        last = bool(runs) and all(self.rank[i] == self.rank[self.size - 1] for i in runs)
        self.period = max(len(pieces[i]) for i in runs) if last else 0

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two neighbours form, or none."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.keys[at] == keys), self.merged[at], _NONE)

    def _hasty(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Whether the piece ``new`` at each place would join a neighbour before
        its twins further right are made; then only the leftmost may go now."""
        end = len(symbols) - 1
        before = np.where((at > 0) & (owner[at - 1] == owner[at]), symbols[at - 1], -1)
        after = np.where((at + 2 <= end) & (owner[np.minimum(at + 2, end)] == owner[at]),
                         symbols[np.minimum(at + 2, end)], -1)
        out = np.zeros(len(at), bool)
        for left, right in ((before, new), (new, after), (new, new)):
            pair = self.join(left, right)
            out |= (pair != _NONE) & (self.rank[np.minimum(pair, self.size - 1)] <= self.rank[new])
        return out

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each pre-token (markers written as spaces)."""
        n = len(words)
        whole = np.zeros(n, np.int64)
        if self.period:
            words, least = list(words), " " * 4 * self.period
            for i, word in enumerate(words):
                if word.startswith(least):
                    whole[i] = (len(word) - len(word.lstrip(" "))) // self.period - 3
                    words[i] = word[whole[i] * self.period:]
        points = np.frombuffer("".join(words).replace(" ", MARKER).encode("utf-32-le", "surrogatepass"), "<u4")
        owner = np.repeat(np.arange(n), np.fromiter(map(len, words), np.int64, n))
        symbols = self.points[points]
        unknown = symbols < 0
        counts = np.bincount(owner[unknown], self.bytes[points[unknown]] - 1, n).astype(np.int64)
        while len(symbols):
            joined = np.full(len(symbols), _NONE)
            joined[:-1] = np.where(owner[1:] == owner[:-1], self.join(symbols[:-1], symbols[1:]), _NONE)
            ranks = np.where(joined == _NONE, _NONE, self.rank[np.minimum(joined, self.size - 1)])
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff(np.append(first, len(symbols)))
            least = np.minimum.reduceat(ranks, first)
            going = least != _NONE
            if not going.all():  # these words are done
                counts += np.bincount(owner[first[~going]], sizes[~going], n).astype(np.int64)
                stay = np.repeat(going, sizes)
                symbols, owner, joined, ranks = symbols[stay], owner[stay], joined[stay], ranks[stay]
                least, sizes = least[going], sizes[going]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(least, sizes))
            # of overlapping pairs the leftmost goes first: every other one of a run
            new_run = np.concatenate(([True], np.diff(at) > 1))
            place = np.arange(len(at))
            at = at[(place - place[new_run][np.cumsum(new_run) - 1]) % 2 == 0]
            leftmost = np.concatenate(([True], owner[at[1:]] != owner[at[:-1]]))
            if not leftmost.all():
                twins = at[~leftmost | ~np.append(leftmost[1:], True)]
                word_alone = np.zeros(n, bool)
                word_alone[owner[twins[self._hasty(symbols, owner, twins, joined[twins])]]] = True
                at = at[leftmost | ~word_alone[owner[at]]]
            symbols[at] = joined[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts + whole


class TokenCounter:
    """Counts with a table of the pre-tokens seen so far in this process."""

    def __init__(self, model_file: str):
        self.merges = MergeTable(model_file)
        self.table: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        split = marked_words if self.merges.splits else lambda text: [" " + text] if text else []
        words = [split(text) for text in texts]
        used = {word for found in words for word in found}
        new = list(used.difference(self.table))
        if len(self.table) + len(new) > TABLE_SIZE:  # common words are in use at any time
            self.table = {word: self.table[word] for word in used.intersection(self.table)}
        self.table.update(zip(new, self.merges.count(new).tolist()))
        return [sum(map(self.table.__getitem__, found)) for found in words]


@lru_cache(maxsize=2)
def counter(model_file: str) -> TokenCounter:
    return TokenCounter(model_file)


def count_tokens(text: Column, model_file: str) -> Column:
    """Number of tokens of each whole text, without begin or end tokens. A null
    or empty text has none."""
    return text_function(lambda: lambda texts: pa.array(counter(model_file).count(texts), pa.int64()), "bigint")(text)
