"""Exact quantiles against a brute-force sort of small made-up groups."""

import numpy as np
import pytest

from ledgerlens.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def _rows():
    rng = np.random.default_rng(7)
    rows = [("wide", float(x)) for x in rng.normal(50, 10, 300)]
    rows += [("outlier", float(x)) for x in rng.uniform(0, 1, 200)] + [("outlier", 1e12)]
    rows += [("repeats", float(x)) for x in [3, 3, 3, 1, 1, 2, 2, 2, 2, 9]]
    rows += [("one", 4.5), ("constant", 2.0), ("constant", 2.0), ("constant", 2.0)]
    rows += [(None, 1.0), (None, 5.0), (None, 2.0), ("wide", None), ("only_null", None)]
    return rows


def _expected(rows):
    groups: dict = {}
    for k, x in rows:
        if x is not None:
            groups.setdefault(k, []).append(x)
    return {(k, p): float(np.percentile(np.array(v), p * 100)) for k, v in groups.items()
            for p in PROBS}


@pytest.mark.parametrize("buckets,final_rows", [(1 << 16, 1 << 20), (4, 3), (2, 1)])
def test_exact_quantiles_match_sorting(spark, buckets, final_rows):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, x double")
    got = {(r["k"], r["p"]): r["value"] for r in exact_quantiles(
        df, ["k"], "x", PROBS, buckets=buckets, final_rows=final_rows).collect()}
    want = _expected(rows)
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == pytest.approx(value, rel=1e-12, abs=1e-12), key


def test_exact_quantiles_whole_table(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r["p"]: r["value"] for r in exact_quantiles(df, [], "x", PROBS, buckets=8,
                                                         final_rows=5).collect()}
    values = np.array([x for _, x in rows if x is not None])
    for p in PROBS:
        assert got[p] == pytest.approx(float(np.percentile(values, p * 100)), rel=1e-12)
