"""Toxicity scores from document labels, with the sentences to blame.

Multiple-instance learning: labels are per document, scores per sentence. A
document is toxic if at least one of its sentences is, so its probability is the
noisy-or of theirs, 1 - prod(1 - p). Training the sentence scores through that
formula teaches them which sentences carry the label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.blocks import RollingHash, TextArray, runs, text_function

BITS = 18
BEGINNINGS = (6, 8)
# Most labelled documents that training reads, and the fewest of them that must hold a word for it to count.
TRAINING_DOCUMENTS = 16_000
LEAST_DOCUMENTS = 4

_LETTER = np.array([chr(i).isalnum() for i in range(0x110000)])
_STOP = np.zeros(0x110000, bool)
_STOP[[ord(c) for c in "\n.!?。！？"]] = True


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class Sentences:
    """Distinct hashed words and word beginnings of each sentence of a block of
    texts, with the sentence of each and the text of each sentence."""

    words: np.ndarray
    sentence: np.ndarray
    owner: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def sentences(texts: list[str]) -> Sentences:
    """Sentences end at a line's end, full stop, exclamation or question mark."""
    block = TextArray(texts)
    # case folding one to one keeps every place; few letters lack a single lower-case form
    lower = TextArray([low if len(low := text.lower()) == len(text) else text for text in texts]).points
    starts, ends = runs(_LETTER[lower])
    stops = np.flatnonzero(_STOP[block.points])
    sentence = np.searchsorted(stops, starts)
    used, sentence = np.unique(sentence, return_inverse=True)
    from_ = np.concatenate(([0], stops[:-1] + 1))[used] if len(stops) else stops
    owner = block.text_of(from_)
    hashes_of = RollingHash(lower).spans
    keys = [sentence << BITS | _bucket(hashes_of(starts, ends))]
    for length in BEGINNINGS:  # inflected and compound forms of a word begin alike
        longer = ends - starts > length
        keys.append(sentence[longer] << BITS | _bucket(hashes_of(starts[longer], starts[longer] + length)))
    keys = np.unique(np.concatenate(keys))
    return Sentences(keys & ((1 << BITS) - 1), keys >> BITS, owner, from_ - block.starts[owner], stops[used] - block.starts[owner])


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def hazards(self, found: Sentences) -> np.ndarray:
        """-log(1 - p) of each sentence."""
        z = np.bincount(found.sentence, self.weights[found.words], len(found.owner)) + self.bias
        return np.logaddexp(0, z)


def train(texts: list[str], labels: np.ndarray, epochs: int = 20, rate: float = 1.0, decay: float = 3e-5,
          batch: int = 32) -> Model:
    """Fit sentence weights to document labels by adaptive gradient steps on the
    noisy-or likelihood. Words in few documents get no weight. The order of
    documents is drawn from a fixed seed."""
    rng = np.random.default_rng(7)
    order = rng.permutation(len(texts))
    parts = [(sentences([texts[i] for i in at]), labels[at].astype(float))
             for at in np.array_split(order, max(1, len(texts) // batch))] if texts else []
    held = np.zeros(1 << BITS, np.int64)
    for found, y in parts:
        pairs = np.unique(found.owner[found.sentence] << BITS | found.words)
        held += np.bincount(pairs & ((1 << BITS) - 1), minlength=1 << BITS)
    known = held >= LEAST_DOCUMENTS
    model = Model(np.zeros(1 << BITS), -4.0)
    seen, seen_bias = np.full(1 << BITS, 1e-8), 1e-8
    for _ in range(epochs):
        for i in rng.permutation(len(parts)):
            found, y = parts[i]
            hazard = model.hazards(found)
            total = np.maximum(np.bincount(found.owner, hazard, len(y)), 1e-9)
            by_total = np.where(y > 0, -1 / np.expm1(np.minimum(total, 50)), 1.0)
            by_z = np.clip(by_total, -1e3, 1)[found.owner] * -np.expm1(-hazard)
            gradient = np.bincount(found.words, by_z[found.sentence], 1 << BITS) * known + decay * len(y) * model.weights
            seen += gradient ** 2
            model.weights -= rate * gradient / np.sqrt(seen)
            seen_bias += by_z.sum() ** 2
            model.bias -= rate * by_z.sum() / seen_bias ** 0.5
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """Train on at most ``most`` documents with a ``toxic`` label (0 or 1; rows with
    another or none are left out), chosen by a hash of their id."""
    chosen = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda row: (row.doc_id, row.text or ""))
    return train([row.text or "" for row in rows], np.array([row.toxic for row in rows], np.int64))


def toxicity(text: Column, model: Model) -> Column:
    """Struct of ``score`` (0 to 1) and ``offending``: start, end (code points, end
    exclusive) and score of each sentence that is toxic by itself (0.5 or more).

    A text without words, empty or null scores 0.
    """
    def work(texts: list[str]) -> pa.Array:
        found = sentences(texts)
        hazard = model.hazards(found)
        score = -np.expm1(-np.bincount(found.owner, hazard, len(texts)))
        single = -np.expm1(-hazard)
        guilty = np.flatnonzero(single >= 0.5)
        offsets = np.searchsorted(found.owner[guilty], np.arange(len(texts) + 1))
        spans = pa.StructArray.from_arrays([pa.array(found.starts[guilty]), pa.array(found.ends[guilty]),
                                            pa.array(single[guilty])], ["start", "end", "score"])
        return pa.StructArray.from_arrays(
            [pa.array(score), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)], ["score", "offending"])

    return text_function(lambda: work,
                         "struct<score: double, offending: array<struct<start: bigint, end: bigint, score: double>>>")(text)
