"""Nearest neighbours against a comparison of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm.neighbours import balanced_centres, distances_near, linked, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, key string, ids int"


def found(spark, vectors, **limits):
    """Made-up rows; the last two columns have names that the job uses itself."""
    rows = spark.createDataFrame([(i, v, "x", 1) for i, v in vectors], SCHEMA)
    out = {}
    for r in nearest_neighbours(rows, F.col("vec_id") % 10 == 0, **limits).collect():
        out.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert all(sorted(of) == list(range(1, len(of) + 1)) for of in out.values())
    return {q: [of[r] for r in sorted(of)] for q, of in out.items()}


def all_pairs(vectors, k=10):
    ids, x = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors], np.float32).astype(float)
    out = {}
    for at in np.flatnonzero(ids % 10 == 0):
        far = np.sqrt(((x - x[at]) ** 2).sum(1))
        out[int(ids[at])] = [(int(ids[j]), far[j]) for j in np.lexsort((ids, far)) if ids[j] != ids[at]][:k]
    return out


def same(got, want):
    return [i for i, _ in got] == [i for i, _ in want] and np.allclose([s for _, s in got], [s for _, s in want], rtol=1e-12)


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(30, 16)) * 2
    vectors = [(i, (middles[i % 30] + rng.normal(size=16)).tolist()) for i in range(3000)]
    got, want = found(spark, vectors, list_size=64, block=50), all_pairs(vectors)
    assert set(got) == set(want)
    hits = sum(len(set(got[q]) & {(i, s) for i, s in want[q]}) for q in want)
    near = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert near >= hits and near >= 0.95 * 10 * len(want)
    true = {q: dict(pairs) for q, pairs in all_pairs(vectors, 3000).items()}
    assert all(abs(true[q][i] - s) < 1e-12 for q in got for i, s in got[q])


def test_copies_ties_and_unusable_vectors(spark):
    """A third of all rows are copies, and many vectors are equally far from each other."""
    vectors = [(i, [1.0, 0.0, 0.0]) for i in range(200)] + [(200 + i, np.eye(3)[i % 3].tolist()) for i in range(7)] + [
        (210 + i, [float(i), 1.0, -1.0]) for i in range(30)]
    odd = [(1000, None), (1010, [0.0, 0.0, 0.0]), (1020, [1.0, None, 1.0]), (1030, [float("nan"), 1.0, 1.0]), (1040, [1.0]), (None, [1.0, 1.0, 1.0])]
    got, want = found(spark, vectors + odd + vectors[:1]), all_pairs(vectors)
    assert set(got) == set(want) and all(same(got[q], want[q]) for q in want)


def test_fewer_vectors_than_wanted(spark):
    vectors = [(10, [1.0, 2.0]), (11, [1.0, 3.0]), (20, [5.0, 5.0])]
    got = found(spark, vectors)
    assert all(same(got[q], w) for q, w in all_pairs(vectors).items()) and len(got[10]) == 2
    assert found(spark, []) == {} and found(spark, [(10, [1.0])]) == {}


def test_links_lead_to_the_nearest_centres():
    x = np.random.default_rng(4).normal(size=(4000, 8))
    lists = linked(balanced_centres(x, 100), 8)
    far = distances_near(x[:500], lists, 1.0, 4)
    assert np.mean(far.min(1) == np.sqrt(((x[:500, None] - lists.centres) ** 2).sum(2)).min(1)) > 0.98
    assert np.isfinite(far).mean() < 0.8
