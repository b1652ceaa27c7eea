"""Removal of repeated byte strings, against a brute-force version on small made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import repeated_strings


def brute_force(texts, length):
    texts = [(text or "").encode() for text in texts]
    times = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    out = []
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if times[text[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append((bytes(c for c, g in zip(text, gone) if not g), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum())))
    return out


def made_texts(seed, length):
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abcdé🙂 ", k=rng.randint(length // 2, 3 * length))) for _ in range(12)]
    texts = [None, "", "x", "a" * (length + length // 8), "b" * (9 * length), "ab" * length, "same text " * length]
    for _ in range(60):
        parts = ["".join(rng.choices("abcdefgh", k=rng.randint(0, length)))]
        for _ in range(rng.randint(0, 5)):
            passage = rng.choice(passages)
            parts += [passage[rng.randint(0, 3):len(passage) - rng.randint(0, 3)], "".join(rng.choices("abcdefgh", k=rng.randint(0, length)))]
        texts.append("".join(parts))
    return texts + texts[-3:]


@pytest.mark.parametrize("seed, length, task", [(1, 40, 1_000_000), (2, 24, 50), (3, 101, 300)])
def test_repeated_strings_match_brute_force(spark, monkeypatch, seed, length, task):
    monkeypatch.setattr(repeated_strings, "TASK_SUFFIXES", task)  # many ranges, so that equal suffixes lie across borders
    texts = made_texts(seed, length)
    rows = [(i if i % 7 else None, text, "x", f"{i}", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cut string, doc string, `a.b` long").repartition(3)
    got = {r["a.b"]: (bytes(r.cut.kept), r.cut.n_removed, r.cut.n_spans)
           for r in repeated_strings.remove_repeated_strings(docs, length).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, length)


def test_blocks_may_cut_texts_anywhere(monkeypatch):
    texts = [(text or "").encode() for text in made_texts(4, 30)]
    offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(texts), np.uint8)
    for block in (7, 64, 1 << 20):
        monkeypatch.setattr(repeated_strings, "BLOCK", block)
        seen = Counter((int(t), int(s) + i) for part in repeated_strings.find_stretches(data, offsets, 30)
                       for t, s, n in zip(*part[:3]) for i in range(n))
        assert seen == Counter((t, s) for t, text in enumerate(texts) for s in range(len(text) - 29))


def test_multikey_order_sorts_by_all_tokens(monkeypatch):
    monkeypatch.setattr(repeated_strings, "LEAF", 40)
    tokens = [np.random.default_rng(i).integers(0, 6, 5000) for i in range(3)]
    order = repeated_strings.multikey_order(tokens)
    assert sorted(order) == list(range(5000))
    assert list(zip(*(t[order] for t in tokens))) == sorted(zip(*tokens))


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_strings.remove_repeated_strings(none).count() == 0
