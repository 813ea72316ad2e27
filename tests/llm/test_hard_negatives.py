import numpy as np
import pytest
from pyspark.sql import functions as F

from metricguard.llm import hard_negatives as H


def expected(rows, anchors, positives=5, negatives=3):
    """Every anchor against every row, with Python integers."""
    out = set()
    for a, label, vector in rows:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != a)
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(i, -m) for m, i, other in scored if other != label and 50 * -minus <= 100 * -m <= 95 * -minus]
            out |= {(a, positive, rank, i, -minus, score) for rank, (i, score) in enumerate(fit[:negatives], 1)}
    return out


@pytest.mark.parametrize("block", [H.BLOCK, 16])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(H, "BLOCK", block)
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(4)), rng.integers(-9, 12, 5).tolist()) for i in range(150)]
    rows += [(i, 1, rows[7][2]) for i in range(150, 170)]  # many equal vectors
    rows += [(170, 9, rows[0][2])]  # the only one of its label
    df = spark.createDataFrame(rows + rows[:9] + [(500, None, [1] * 5), (505, 1, None), (510, 1, [1, None, 1, 1, 1]), (515, 1, [])],
                               "vec_id long, label int, vector array<long>")
    got = [tuple(r) for r in H.hard_negatives(df, F.col("vec_id") % 5 == 0).collect()]
    exp = expected(rows, range(0, 1000, 5))
    assert len(got) == len(exp) > 100 and set(got) == exp


def test_no_anchor_and_no_row(spark):
    df = spark.createDataFrame([(1, 1, [1])], "vec_id long, label int, vector array<long>")
    assert H.hard_negatives(df, F.lit(False)).count() == 0
    assert H.hard_negatives(df.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("reach", [1, 150, 5000, 10**6])
def test_packed_scores_are_exact(reach):
    rng = np.random.default_rng(reach)
    anchors, rows = rng.integers(-reach, reach + 1, (7, 64)), rng.integers(-reach, reach + 1, (31, 64))
    assert (H.packed_scores(anchors.astype(float), rows.astype(float)) == anchors @ rows.T).all()
    with pytest.raises(ValueError):
        H.packed_scores(anchors * 1e9, rows * 1e9)
