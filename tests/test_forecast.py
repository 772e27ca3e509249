"""The forecast beats last week's orders, and doesn't see what comes later."""

import datetime as dt

import pytest

from ledgerlens.plans import forecast as f


def test_half_life_follows_the_store(spark):
    """Made-up stores: 1 has doubled its orders five weeks ago, 2 varies around 6, 3 opened on the last day."""
    start = dt.date(2024, 3, 4)
    days = [(1, start - dt.timedelta(days=k), 20 if k <= 35 else 10) for k in range(1, 201)]
    days += [(2, start - dt.timedelta(days=k), 2 if k // 7 % 2 else 10) for k in range(1, 201)] + [(3, start - dt.timedelta(days=1), 4)]
    model = {(r.store_id, r.weekday): r for r in f.fit_store_demand(spark.createDataFrame(days, "store_id long, day date, n long"), start).collect()}
    assert model[1, 0].half_life == 2 and model[1, 0].level > 17
    assert model[2, 0].half_life > 4 and abs(model[2, 0].level - 6) < 1
    assert model[3, 6].level == 4 and model[3, 6].half_life == 52 and (3, 0) not in model
