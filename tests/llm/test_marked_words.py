"""Tokenizers that mark the ends of words: the library's ids, mostly without the library's work."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from shelfwise.llm.word_tokens import encoder

# Made-up scraps of text: contractions, white space of all kinds, marks, letters that lower case changes oddly.
SCRAPS = ["a", "B", "the", "ing", "é", "É", "é", "İ", "ſ", "ß", "ẞ", "Σ", "Dž", "Ÿ", "×", "'s", "'S", "'ll", "'", "1", "²", "½",
          " ", "  ", "\n", "\x85", "\xa0", "　", "\x00", "\x01", "\x1c", "\x1f", "中文", "。", "—", "…", "_", "😀", "​",
          "<|endoftext|>"]


def test_marked_words_match_the_library():
    path, pick = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(3)
    texts = ["".join(pick.choices(SCRAPS, k=pick.randint(0, 12))) for _ in range(5000)] + ["", "ab" * 2000]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder(path).encode(texts)]
    assert found == [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_ordinary_words_do_not_go_through_the_library(monkeypatch):
    tool = encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    asked = []
    library = type(getattr(tool, "words", tool))._ids
    monkeypatch.setattr("shelfwise.llm.word_tokens.WordEncoder._ids", lambda self, texts: asked.extend(texts) or library(self, texts))
    tool.encode(["Unseen words, like qwxv and Zürich's \"grün-blau\" 2047 -- all ordinary.", "鱷魚 stands apart"])
    assert asked == ["鱷魚"]
