"""Basket rules against all subsets of small baskets."""

import itertools
import random
from collections import Counter

import pytest

from ledgerlens.plans.baskets import basket_rules, item_basket_rules
from tests.conftest import rows_of_duckdb


def brute_force(baskets, least):
    count = Counter(s for b in baskets for k in range(1, len(b) + 1) for s in itertools.combinations(sorted(b), k))
    n = len(baskets)
    return {(tuple(x for x in s if x != c), c): (m, m / count[tuple(x for x in s if x != c)], m * n / count[tuple(x for x in s if x != c)] / count[c,])
            for s, m in count.items() if m >= least and len(s) > 1 for c in s}


@pytest.mark.parametrize("share,orders,least", [("0.07", 2, 7), ("0.071", 2, 8), ("0.001", 12, 12), ("1", 101, 101)])
def test_rules_equal_all_subsets(spark, share, orders, least):
    """Made-up baskets of up to six items; 0.07 of 100 must not be rounded up to 8."""
    rng = random.Random(1)
    baskets = [{min(int(rng.expovariate(0.3)), 9) for _ in range(rng.randrange(7))} for _ in range(100)]
    rules = basket_rules(spark.createDataFrame([(list(b),) for b in baskets], "items array<bigint>"), share, orders).collect()
    got = {(tuple(r.antecedent), r.consequent): (r.orders, pytest.approx(r.confidence), pytest.approx(r.lift)) for r in rules}
    assert len(got) == len(rules) and got == brute_force(baskets, least)


def test_pairs_of_stored_orders(spark, odd_dir):
    """Pairs can be stated in SQL."""
    rules = item_basket_rules(spark, odd_dir).where("size(antecedent) = 1").selectExpr("antecedent[0]", "consequent", "orders").collect()
    _, want = rows_of_duckdb("""
        WITH b AS (SELECT DISTINCT order_id, item_id FROM pos_line_items), n AS (SELECT count(DISTINCT order_id) AS n FROM b)
        SELECT x.item_id, y.item_id, count(*) AS orders FROM b x JOIN b y ON x.order_id = y.order_id AND x.item_id != y.item_id
        GROUP BY ALL HAVING orders >= 5 AND orders >= 0.001 * (SELECT n FROM n)""", odd_dir)
    assert {tuple(r) for r in rules} == set(want)
