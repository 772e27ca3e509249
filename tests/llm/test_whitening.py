"""Whitening against a plain computation with exact fractions."""

from fractions import Fraction

import numpy as np
import pytest

from ledgerlens.llm.vectors import square_sums
from ledgerlens.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def table(spark, vectors):
    """Made-up rows; the last two columns have names that the job uses itself."""
    return spark.createDataFrame([(i, v, "x", 1) for i, v in vectors], SCHEMA)


def test_square_sums_are_exact():
    y = np.array([[3, -(2**61) - 5], [-4, 2**60 + 7]])
    assert list(square_sums(y)) == [25, (2**61 + 5) ** 2 + (2**60 + 7) ** 2]


def test_whitening_equals_exact_covariance(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(60, 5)) * [1, 3, 0.5, 2, 1]).astype(np.float32)
    vectors = [(i, v.tolist()) for i, v in enumerate(x)] + [(100 + i, x[0].tolist()) for i in range(40)]
    odd = [(200, None), (201, []), (202, [1.0, None, 1.0, 1.0, 1.0]), (203, [float("nan")] * 5), (204, [float("inf")] * 5), (205, [1.0, 2.0])]
    rows = whiten(table(spark, vectors + odd)).collect()
    assert len(rows) == 4 * 100

    whole = np.floor(x.astype(float) * 256).astype(int)
    n = len(np.unique(whole, axis=0))
    mean = [Fraction(int(s), n) for s in whole.sum(0)]
    cov = np.array([[float(sum((int(r[i]) - mean[i]) * (int(r[j]) - mean[j]) for r in whole) / n) for j in range(5)] for i in range(5)])
    values, axes = np.linalg.eigh(cov)
    got = {(r.vec_id, r.component): r for r in rows}
    for k in range(1, 5):
        along = (whole - np.array(mean, float)) @ axes[:, -k] / np.sqrt(values[-k])
        found = np.array([got[i, k].whitened for i in range(60)])
        assert min(abs(found - along).max(), abs(found + along).max()) < 1e-9
        assert got[0, k].explained == pytest.approx(values[-k] / values.sum(), rel=1e-9)
        assert got[139, k].whitened == got[0, k].whitened
    assert {r.n for r in rows} == {n} and len({r.identity_error for r in rows}) == 1 and rows[0].identity_error < 1e-9
    assert got[7, 1].deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(whole[7], whole.sum(0)))


def test_few_or_no_vectors(spark):
    assert whiten(table(spark, [(1, None)])).count() == 0
    alone = whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r.component, r.n, r.whitened, r.explained) for r in alone] == [(1, 1, None, 0.0), (2, 1, None, 0.0)] * 2
    flat = {(r.vec_id, r.component): r.whitened for r in whiten(table(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0])])).collect()}
    assert abs(flat[1, 1]) == pytest.approx(1) and flat[1, 1] == -flat[2, 1] and flat[1, 2] is None
