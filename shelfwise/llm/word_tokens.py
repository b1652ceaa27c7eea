"""Token ids of whole texts, as the tokenizers library gives them.

Byte-pair tokenizers that split at white space give a text the ids of its words
in order. Words repeat far more often than texts, so each distinct word is
encoded once per process and its ids are joined back by position.

Where the tokenizer merges plain bytes and numbers its tokens in the order of
their merges, tiktoken gives the same ids for whole texts in half the time. Where
such a tokenizer also marks the ends of words, tiktoken encodes the distinct words
with that mark written as a character.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from tokenizers import Tokenizer

from shelfwise.llm.blocks import text_function

# Unicode white space, which unlike Python's leaves out the separators 1C to 1F.
_SPACE = r"[^\S\x1c-\x1f]"
_OTHER = r"[\S\x1c-\x1f]"
# ASCII punctuation but the apostrophe, which can begin a contraction.
_MARK = r"[!-&(-/:-@\[-`{-~]"
# Letters that a tokenizer's normalization (composition, lower case) turns into a letter and a
# combining mark; the mark would join the punctuation after it.
_PARTED = "".join(c for c in map(chr, range(0x10000)) if c.isalnum()
                  and unicodedata.category(unicodedata.normalize("NFC", c.lower())[-1])[0] == "M")
# Letters and digits, or punctuation, up to a place where every such tokenizer cuts; any other
# text up to the next white space. Each takes the single space before it. What is left of a run
# of white space stands alone.
WORDS = re.compile(rf" ?[^\W_]+(?<![{_PARTED}])(?={_MARK}|{_SPACE}|\Z)| ?{_MARK}+(?=[^\W_]|{_SPACE}|\Z)| ?{_OTHER}+"
                   rf"|{_SPACE}+(?!{_OTHER})|{_SPACE}")
TABLE_SIZE = 400_000
GROUP = 100


class WordEncoder:
    """Encoder with a table of the words seen so far in this process."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.table: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.begins, self.ends = np.zeros((2, max(vocabulary.values()) + 1), bool)
        for token, i in vocabulary.items():
            self.begins[i], self.ends[i] = token.startswith("Ġ"), token.endswith("</w>")

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _spaced_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words that are a space and letters. The library takes half the time
        for many in one text; tokens that begin or end a word tell them apart again."""
        groups = [words[at:at + GROUP] for at in range(0, len(words), GROUP)]
        out = []
        for group, joined in zip(groups, self._ids(["".join(group) for group in groups])):
            ids = np.frombuffer(joined, "<u4")
            starts, ends = np.flatnonzero(self.begins[ids]), np.flatnonzero(self.ends[ids]) + 1
            if len(starts) == len(group):
                ends = np.append(starts[1:], len(ids))
            elif len(ends) == len(group):
                starts = np.append(0, ends[:-1])
            else:
                out += self._ids(group)
                continue
            out += [joined[start:end] for start, end in zip((4 * starts).tolist(), (4 * ends).tolist())]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        # a special token cuts the text around it, also within white space: such texts go whole
        words = [[text] if any(token in text for token in self.special) else WORDS.findall(text) for text in texts]
        used = {word for found in words for word in found}
        new = list(used.difference(self.table))
        if len(self.table) + len(new) > TABLE_SIZE:  # common words are in use at any time
            self.table = {word: self.table[word] for word in used.intersection(self.table)}
        spaced = [word for word in new if word[0] == " " and word[1:].isalpha()]
        other = [word for word in new if word[0] != " " or not word[1:].isalpha()]
        self.table.update(zip(spaced, self._spaced_ids(spaced)))
        self.table.update(zip(other, self._ids(other)))
        return [b"".join(map(self.table.__getitem__, found)) for found in words]


# Where byte-level tokenizers cut a text.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Such tokenizers write these bytes as the characters themselves, the others as those from U+0100 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(byte): byte for byte in _PRINTED} | {
    chr(0x100 + i): byte for i, byte in enumerate(byte for byte in range(256) if byte not in _PRINTED)}


def _bytes_of(token: str) -> bytes:
    """The bytes that a token of a byte-level tokenizer stands for."""
    return bytes(map(_BYTE_OF.__getitem__, token))


def _in_merge_order(model: dict, first: int) -> bool:
    """Whether merges are numbered one after another from ``first`` on."""
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    return merged == list(range(first, first + len(merged)))


def merge_ranks(tokenizer: dict) -> dict[bytes, int] | None:
    """Ids by the bytes of each token, if the tokenizer described merges bytes,
    changes nothing else in a text and numbers its tokens in merge order."""
    cut, model, added = tokenizer["pre_tokenizer"] or {}, tokenizer["model"], tokenizer["added_tokens"]
    if (tokenizer["normalizer"] or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"]
            or model.get("ignore_merges") or model["continuing_subword_prefix"] or model["end_of_word_suffix"]
            or any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in added)):
        return None
    if not _in_merge_order(model, 256):
        return None
    special = {token["content"] for token in added}
    return {_bytes_of(token): i for token, i in model["vocab"].items() if token not in special}


class ByteEncoder:
    """Encoder for tokenizers that have ``merge_ranks``."""

    def __init__(self, tokenizer_file: str, tokenizer: dict, ranks: dict[bytes, int]):
        special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
        self.encoding = tiktoken.Encoding(tokenizer_file, pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens=special)
        self.words = WordEncoder(tokenizer_file)

    def _ids(self, text: str) -> bytes:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:  # a run of white space too long for its pattern matcher
            return self.words.encode([text])[0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        return list(map(self._ids, texts))


# How tokenizers that mark the ends of words change a text and cut it into words.
MARKED_NORMALIZER = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
MARKED_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END, STOP = "\0", "\1"
# The same cuts in lower-cased text of the characters that are not _UNUSUAL: ASCII, the
# letters up to U+017F that lower case leaves single, dashes, quotes and dots.
_PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^{STOP}a-z0-9ß-öø-ſ]+")
_UNUSUAL = re.compile("[^\x02-\x7fÀ-ÖØ-öø-įı-ſ\u2010-\u2027]")
LONG_WORD = 500


def word_end_ranks(tokenizer: dict) -> dict[bytes, int] | None:
    """Ids by the bytes of each token, with ``WORD_END`` after those that end a word, if the
    tokenizer described merges bytes, marks the ends of words and numbers its tokens in merge order."""
    model, added, end = tokenizer["model"], tokenizer["added_tokens"], tokenizer["model"].get("end_of_word_suffix")
    cut = [{"type": "Split", "pattern": {"Regex": MARKED_WORDS}, "behavior": "Removed", "invert": True},
           {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]
    if (not end or (tokenizer["normalizer"] or {}).get("normalizers") != MARKED_NORMALIZER
            or (tokenizer["pre_tokenizer"] or {}).get("pretokenizers") != cut
            or model.get("ignore_merges") or model["continuing_subword_prefix"] or not _in_merge_order(model, 512)):
        return None
    special = {token["content"] for token in added}
    whole = lambda token: _bytes_of(token.removesuffix(end)) + WORD_END.encode() * token.endswith(end)
    return {whole(token): i for token, i in model["vocab"].items() if token not in special}


class WordEndEncoder:
    """Encoder for tokenizers that have ``word_end_ranks``, with a table of the words seen so far in this process."""

    def __init__(self, tokenizer_file: str, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding(tokenizer_file, pat_str=rf"{STOP}|[^{WORD_END}{STOP}]+{WORD_END}",
                                          mergeable_ranks=ranks, special_tokens={})
        self.stop = ranks[STOP.encode()]
        self.words = WordEncoder(tokenizer_file)
        # texts with these are not cut at white space alone, or not where Arrow cuts
        self.apart = [*self.words.special, *"\x1c\x1d\x1e\x1f"]
        self.table: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        usual, others = [], []
        for word in words:
            (others if len(word) > LONG_WORD or _UNUSUAL.search(word) else usual).append(word)
        self.table.update(zip(others, self.words.encode(others)))
        marked = _PARTS.sub(rf"\g<0>{WORD_END}", "".join(word + STOP for word in usual).lower())
        ids = self.encoding.encode_to_numpy(marked, disallowed_special=()).astype("<u4")
        ends, data = 4 * np.flatnonzero(ids == self.stop), ids.tobytes()
        self.table.update((word, data[start:end]) for word, start, end in zip(usual, [0, *(ends + 4).tolist()], ends.tolist()))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if not texts:
            return []
        apart = [i for i, text in enumerate(texts) if any(mark in text for mark in self.apart)]
        if apart:
            texts = list(texts)
            whole = self.words.encode([texts[i] for i in apart])
            for i in apart:
                texts[i] = ""
        parts = pc.utf8_split_whitespace(pa.array(texts, pa.string()))
        words = parts.values.dictionary_encode()
        used = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in used if word not in self.table]
        if len(self.table) + len(new) > TABLE_SIZE:  # common words are in use at any time
            self.table = {word: self.table[word] for word in used if word in self.table}
        self._learn(new)
        found = pa.array([self.table[word] for word in used], pa.binary()).take(words.indices)
        _, offsets, data = found.buffers()
        ends = np.frombuffer(offsets, "<i4")[parts.offsets.to_numpy()].tolist()
        data = data.to_pybytes() if data else b""
        out = [data[start:end] for start, end in zip(ends, ends[1:])]
        for i in apart:
            out[i] = whole.pop(0)
        return out


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> ByteEncoder | WordEndEncoder | WordEncoder:
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = json.load(file)
    if ranks := merge_ranks(tokenizer):
        return ByteEncoder(tokenizer_file, tokenizer, ranks)
    if ranks := word_end_ranks(tokenizer):
        return WordEndEncoder(tokenizer_file, ranks)
    return WordEncoder(tokenizer_file)


def token_ids(text: Column, tokenizer_file: str, end_id: int | None = None) -> Column:
    """Ids of each whole text as little-endian unsigned 32-bit integers (binary),
    with ``end_id`` after them. A null or empty text has only that id."""
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def make():
        tool = encoder(tokenizer_file)
        return lambda texts: pa.array([ids + end for ids in tool.encode(texts)], pa.binary())

    return text_function(make, "binary")(text)
