"""Hard negatives, against a brute-force version on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import hard_negatives


def brute_force(rows, is_anchor):
    """Rows of ``(id, label, vector)``; scores as exact whole numbers."""
    score = lambda a, b: sum(int(x) * int(y) for x, y in zip(a[2], b[2]))
    out = set()
    for anchor in filter(lambda r: is_anchor(r[0]), rows):
        ranked = sorted(((-score(anchor, r), r[0], r[1]) for r in rows if r[0] != anchor[0]))
        for minus, positive, _ in [r for r in ranked if r[2] == anchor[1]][:5]:
            fit = [r for r in ranked if r[2] != anchor[1] and -30 * minus <= -100 * r[0] <= -90 * minus][:10]
            out |= {(anchor[0], positive, rank + 1, r[1], -minus, -r[0]) for rank, r in enumerate(fit)}
    return out


@pytest.mark.parametrize("size, reach", [(10, 4), (64, 200), (7, 2**28)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, size, reach):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(size)
    centres = rng.integers(-reach, reach, (4, size))
    made = [(i, i % 3, (centres[i % 4] // 2 + rng.integers(-reach, reach, size) // 2).tolist()) for i in range(500)]
    made += [(500 + i, i % 3, made[7][2]) for i in range(60)]  # ties
    odd = [(900, None, made[0][2]), (901, 1, None), (902, 1, [None] * size), (None, 1, made[0][2]), made[20]]
    table = spark.createDataFrame([(*r, 1, "x") for r in made + odd], "vec_id long, label int, vector array<long>, rank int, row string")
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0).collect()]
    want = brute_force(made, lambda i: i % 20 == 0)
    assert len(got) == len(set(got)) and set(got) == want and want


def test_bounds_hold_every_score():
    import pandas as pd
    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (40, 37))
    means, spread = hard_negatives.summaries(vectors.astype(float))
    held = hard_negatives.Vectors(pd.DataFrame({"vec_id": range(40), "label": 0, "vector": list(vectors),
                                                "means": list(means), "deviations": list(spread)}))
    exact, last = vectors @ vectors.T, np.inf
    for length, means, spread in held.levels:
        gap = np.abs(exact - length * means @ means.T) - spread @ spread.T
        assert gap.max() <= 1e-6
        assert (spread @ spread.T).sum() < last  # shorter segments bound more closely
        last = (spread @ spread.T).sum()
    assert [m.shape[1] for _, m, _ in held.levels] == [1, 4, 16]


def test_no_rows_and_no_positives(spark):
    none = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert hard_negatives.mine_hard_negatives(none, F.col("vec_id") % 2 == 0).count() == 0
    alone = spark.createDataFrame([(0, 0, [1, 2]), (1, 1, [1, 2])], none.schema)
    assert hard_negatives.mine_hard_negatives(alone, F.col("vec_id") % 2 == 0).count() == 0
