"""Restaurant suggestions: complete, new to the customer, and better than chance."""

from collections import defaultdict

from ledgerlens.plans import suggestions as s
from ledgerlens.sources.tables import load_table


def test_suggestions_of_stored_orders(spark, sf_dir, tmp_path):
    first = {}
    for r in load_table(spark, sf_dir, "food_orders").collect():
        of = first.setdefault(r.customer_id, {})
        of[r.restaurant_name] = min(r.order_id, of.get(r.restaurant_name, r.order_id))
    every = {name for of in first.values() for name in of}
    got = defaultdict(list)
    for r in s.restaurant_recommendations(spark, sf_dir, out_dir=str(tmp_path)).orderBy("customer_id", "rank").collect():
        got[r.customer_id].append(r)
    hits = chance = 0
    assert set(got) == set(first)
    for customer, rows in got.items():
        newest = max(first[customer], key=first[customer].get) if len(first[customer]) > 1 else None
        choice, names = every - (set(first[customer]) - {newest}), [r.restaurant_name for r in rows]
        assert set(names) <= choice and len(set(names)) == len(names) == min(10, len(choice))
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and [r.came_true for r in rows] == [n == newest for n in names]
        hits += newest in names
        chance += newest is not None and len(names) / len(choice)
    assert hits > chance
    for r in spark.read.parquet(f"{tmp_path}/suggestions").collect():
        assert r.restaurant_name not in first[r.customer_id]


def test_neighbours_count_more_than_popularity(spark, tmp_path):
    """Made-up customers: who orders at a also orders at b; c is more popular, but with others."""
    pairs = [(i, r) for i in range(100) for r in "ab"] + [(200 + i, r) for i in range(150) for r in "cd"] + [(1, "e"), (500, "a"), (501, "d")]
    tried = spark.createDataFrame(pairs, "customer_id long, restaurant_name string")
    got = defaultdict(dict)
    for r in s.suggest(tried, *s.fit_restaurants(tried, str(tmp_path)), k=2).collect():
        got[r.customer_id][r.rank] = r.restaurant_name
    assert got[500][1] == "b" and got[501][1] == "c" and got[1] == {1: "d", 2: "c"}
