"""Customers against a plain union of identifiers in Python."""

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal

from ledgerlens.plans import customers as c
from ledgerlens.sources.schemas import SCHEMAS


def orders_table(spark, rows):
    """Made-up orders of (user, address, time, status, total), stored as the jobs read them."""
    schema, folder = SCHEMAS["pos_orders"], tempfile.mkdtemp(prefix="ledgerlens-orders-")
    full = [tuple({"id": i, "user_id": u, "receipt_email": e, "created_at": t, "status": s, "total": n}.get(f.name) for f in schema.fields)
            for i, (u, e, t, s, n) in enumerate(rows)]
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/pos_orders.parquet")
    return folder


def union(orders):
    """Each identifier's customer, by relabelling whole groups."""
    group = {}
    for user, address in orders:
        address = (address or "").strip().lower()
        keys = [k for k in (("user", user) if user is not None else None, ("email", address) if address else None) if k]
        merged = set(keys).union(*(group[k] for k in keys if k in group))
        group.update(dict.fromkeys(merged, merged))
    return group


def expected(orders):
    group = union(orders)
    placed = Counter(id(group["user", u] if u is not None else group["email", e.strip().lower()]) for u, e in orders if u is not None or (e or "").strip())
    out = set()
    for (kind, name), members in group.items():
        users = [n for k, n in members if k == "user"]
        owner = f"user:{min(users)}" if users else "email:" + min(n for _, n in members)
        out.add((kind, str(name), owner, len(users), len(members) - len(users), placed[id(members)]))
    return out


def test_chains_shared_addresses_and_odd_spelling(spark):
    t = dt.datetime(2024, 1, 1)
    chain = [(k, f"a{k}@x") for k in range(100, 140)] + [(k + 1, f"A{k}@X ") for k in range(100, 139)]
    shared = [(k, "desk@x") for k in range(1000, 1300)]
    odd = [(None, None), (None, " "), (7, None), (7, ""), (7, "\tq@x "), (None, "Q@x"), (None, "only@x"), (9, "desk@x"), (10, "a100@x")] * 2
    orders = chain + shared + odd
    base = orders_table(spark, [(*o, t, 500, 1) for o in orders])
    got = [tuple(r) for r in c.customer_identity(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(orders)
    assert ("user", "139", "user:10", 41, 40, 81) in got


def test_cohorts(spark):
    """Two logins of one person, a guest with an address, an idle month and orders that don't count."""
    day = dt.datetime
    base = orders_table(spark, [
        (1, "a@x", day(2024, 9, 5), 500, 1000), (2, "a@x", day(2024, 11, 30, 23), 500, 250), (2, None, day(2024, 11, 2), 500, 50),
        (3, None, day(2024, 9, 30), 500, 100), (None, "g@x", day(2024, 11, 1), 500, 7), (None, None, day(2024, 9, 1), 500, 99),
        (4, None, day(2024, 8, 1), 700, 5), (3, None, day(2025, 1, 1), 500, 5)])
    got = [tuple(r) for r in c.customer_cohort_retention(spark, base).orderBy("cohort", "months_since").collect()]
    september, november = day(2024, 9, 1), day(2024, 11, 1)
    assert got == [(september, 0, 2, 2, 1.0, 2, Decimal("11.00")), (september, 1, 2, 0, 0.0, 0, Decimal("0.00")),
                   (september, 2, 2, 1, 0.5, 2, Decimal("3.00")), (september, 3, 2, 0, 0.0, 0, Decimal("0.00")),
                   (november, 0, 1, 1, 1.0, 1, Decimal("0.07")), (november, 1, 1, 0, 0.0, 0, Decimal("0.00"))]
