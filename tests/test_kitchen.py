"""Kitchen load against a comparison of all orders of an hour."""

import datetime as dt
import tempfile

import pytest

from ledgerlens.plans import kitchen as k
from ledgerlens.sources.schemas import SCHEMAS
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, which):
    base = sf_dir if which == "sf" else odd_dir
    assert_same_rows(k.kitchen_load_by_hour(spark, base), k.KITCHEN_LOAD_BY_HOUR_SQL, base)


def test_orders_that_meet_at_an_instant(spark):
    """Made-up orders: one ends when the next starts, one lasts over two hours, one has no length."""
    t, schema, folder = dt.datetime(2024, 1, 1, 12), SCHEMAS["pos_orders"], tempfile.mkdtemp(prefix="ledgerlens-kitchen-")
    times = [(0, 30), (30, 60), (45, 150), (50, 50), (None, 60), (55, None)]
    rows = [tuple({"id": i, "store_id": 1, "started_at": a is not None and t + dt.timedelta(minutes=a) or None,
                   "served_at": b is not None and t + dt.timedelta(minutes=b) or None}.get(f.name) for f in schema.fields) for i, (a, b) in enumerate(times)]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/pos_orders.parquet")
    got = [tuple(r)[1:] for r in k.kitchen_load_by_hour(spark, folder).orderBy("hour").collect()]
    assert got == [(t, 3, 2, 1.25, 3300.0), (t + dt.timedelta(hours=1), 0, 1, 1.0, None), (t + dt.timedelta(hours=2), 0, 1, 0.5, None)]
