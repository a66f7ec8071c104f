import math
import random

import numpy as np
import pytest

from threadline.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def plain_hard_negatives(rows, every):
    """The definition row by row, in whole numbers of any size."""
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows}
    out = []
    for anchor, (label, own) in rows.items():
        if anchor % every:
            continue
        score = {i: sum(x * y for x, y in zip(own, v)) for i, (_, v) in rows.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][0] == label][:5]:
            inside = [
                i for i in order if rows[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]
            ]
            out += [(anchor, p, r + 1, i, score[p], score[i]) for r, i in enumerate(inside[:10])]
    return sorted(out)


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 33, 33), (70, 65, 131), (64, 64, 300), (40, 0, 40)])
def test_products_are_exact(shape):
    n, k, m = shape
    rng = np.random.default_rng(n)
    for most in (300, 1 << 26):
        a, b = rng.integers(-most, most, (n, k)), rng.integers(-most, most, (k, m))
        assert (hn.product(a, b) == (a.astype(object) @ b.astype(object) if k else np.zeros((n, m)))).all()


def test_negatives_are_those_of_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(i, rng.choice([0, 0, 0, 1, 2]), [rng.gauss(0.2, 0.3) for _ in range(9)], "x") for i in range(260)]
    rows += [(i, i % 3, rows[7][2], "x") for i in range(260, 330)]  # ties
    rows += [(400, 9, rows[0][2], "x")]  # the only one of its label
    rows = [(i, label, [float(np.float32(x)) for x in v], more) for i, label, v, more in rows]
    odd = [(440, None, [1.0] * 9, "x"), (460, 1, None, "x"), (480, 1, [float("nan")] * 9, "x"), (500, 1, [None] * 9, "x")]
    odd += [(520, 1, [1.0], None), (540, 1, [3e38] * 9, None), (None, 1, [1.0] * 9, None), rows[20], rows[0], (560, 1, [], None)]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    expected = plain_hard_negatives(rows, 20)
    assert sorted(map(tuple, hn.hard_negatives(df, "vec_id % 20 = 0").collect())) == expected
    monkeypatch.setattr(hn, "CANDIDATES_PER_BLOCK", 90)
    monkeypatch.setattr(hn, "ANCHORS_PER_BLOCK", 5)
    assert sorted(map(tuple, hn.hard_negatives(df, "vec_id % 20 = 0").collect())) == expected
    assert hn.hard_negatives(df.limit(0), "vec_id % 20 = 0").count() == 0
    assert hn.hard_negatives(df, "vec_id = -1").count() == 0
