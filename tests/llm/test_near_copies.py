"""Large groups of near copies: right links without comparing every two of them."""

from __future__ import annotations

import random

from shelfwise.llm import near_duplicates


def _edited_copies(n: int, words: int, seed: int) -> list[str]:
    """Made-up texts: one of distinct words, and copies with 3 to 20 of its words replaced."""
    draw = random.Random(seed)
    base = [f"w{i}" for i in range(words)]
    texts = [" ".join(base)]
    for copy in range(1, n):
        text = list(base)
        for place in draw.sample(range(words), draw.randint(3, 20)):
            text[place] = f"x{copy}y{place}" if draw.random() < 0.8 else f"z{place}"
        texts.append(" ".join(text))
    return texts


def _least_reachable(texts: list[str], percent: int) -> list[int]:
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    out = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and out[a] != out[b]:
                old, new = max(out[a], out[b]), min(out[a], out[b])
                out = [new if x == old else x for x in out]
    return out


def test_edited_copies_are_linked_without_comparing_all(spark, monkeypatch):
    texts = _edited_copies(400, 100, 7)
    compared = []
    estimated = near_duplicates._estimated

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return estimated(pairs, sets, percent)

    monkeypatch.setattr(near_duplicates, "_estimated", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, words=2, percent=80).collect()}
    expected = _least_reachable(texts, 80)
    assert [found[i] for i in range(len(texts))] == expected
    assert 50 < expected.count(0) < 350
    assert sum(compared) < 20 * len(texts)
