"""Lead exploration jobs against reference SQL; split and model invariants."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.density import lattice_density
from ledgerlens.plans import leads as L
from tests.conftest import assert_same_rows, rows_of_duckdb

CASES = [
    (L.lead_profile, L.LEAD_PROFILE_SQL),
    (L.lead_value_counts, L.LEAD_VALUE_COUNTS_SQL),
    (L.lead_numeric_summary, L.LEAD_NUMERIC_SUMMARY_SQL),
    (L.conversion_rate_by_level, L.CONVERSION_RATE_BY_LEVEL_SQL),
    (L.conversion_by_channel_flag, L.CONVERSION_BY_CHANNEL_FLAG_SQL),
    (L.lead_numeric_correlation, L.LEAD_NUMERIC_CORRELATION_SQL),
    (L.lead_histograms, L.LEAD_HISTOGRAMS_SQL),
    (L.lead_feature_matrix, L.LEAD_FEATURE_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, job, sql, which):
    base = sf_dir if which == "sf" else odd_dir
    assert_same_rows(job(spark, base), sql, base)


def test_split_bounds_and_repeatability(spark, sf_dir):
    a = L.assign_split(L.leads(spark, sf_dir), seed=7).select("ID", "split")
    b = L.assign_split(L.leads(spark, sf_dir), seed=7).select("ID", "split")
    assert a.exceptAll(b).count() == 0
    rows = L.lead_train_test_split(spark, sf_dir, seed=7).collect()
    n = {(r["split"], r["status"]): r["n"] for r in rows}
    total = sum(n.values())
    test = sum(v for (s, _), v in n.items() if s == "test")
    assert abs(test - 0.3 * total) <= 1
    whole = sum(v for (_, c), v in n.items() if c == 1) / total
    for s in ("train", "test"):
        size = sum(v for (sp, _), v in n.items() if sp == s)
        assert abs(n.get((s, 1), 0) / size - whole) <= 5 * (whole * (1 - whole) / size) ** 0.5


def test_split_does_not_follow_the_label(spark):
    """Made-up leads: the test set's share of class 1 differs from seed to seed."""
    df = spark.range(400).selectExpr("cast(id as string) as ID", "id % 2 as status")
    found = {L.assign_split(df, seed).where("split = 'test'").agg(F.sum("status"), F.count("*")).first() for seed in range(4)}
    assert {n for _, n in found} == {120} and len(found) > 1
    assert L.assign_split(df.limit(0)).count() == 0


def lattice_sum(rows, axes):
    """Density times the size of a cell, over all lattice points."""
    area = np.prod([min(np.diff(sorted({round(r[a], 9) for r in rows}))) for a in axes])
    return sum(r.density for r in rows) * area


def test_density_of_few_and_many_rows(spark):
    """The densities sum to 1, also if the bandwidth is small against the range; points agree with a plain kernel sum."""
    x = np.random.default_rng(3).normal(size=(400, 2)) * [5, 0.2]
    few = spark.createDataFrame([(0, *map(float, v)) for v in x] + [(1, 1.0, None), (1, 1.0, 2.0)], "g int, x double, y double")
    rows = lattice_density(few, "g", ["x", "y"], per_bandwidth=8).collect()
    assert {r.g for r in rows} == {0} and lattice_sum(rows, "xy") == pytest.approx(1, abs=1e-3)
    h = x.std(0, ddof=1) * 400 ** (-1 / 6)
    for r in rows[::5000]:
        plain = np.exp(-0.5 * (((x - [r.x, r.y]) / h) ** 2).sum(1)).mean() / (2 * np.pi * h.prod())
        assert r.density == pytest.approx(plain, abs=0.01 / (2 * np.pi * h.prod()))
    far = spark.range(200_000).selectExpr("0 as g", "cast(if(id = 0, 1000000, id % 10) as double) as x")
    assert lattice_sum(lattice_density(far, "g", ["x"]).collect(), "x") == pytest.approx(1, abs=1e-3)


def test_density_of_leads(spark, sf_dir):
    rows = L.lead_density_2d(spark, sf_dir).collect()
    for kind, axes in (("joint", "xy"), ("x", "x"), ("y", "y")):
        for status in (0, 1):
            assert lattice_sum([r for r in rows if (r.kind, r.status) == (kind, status)], axes) == pytest.approx(1, abs=1e-3)
