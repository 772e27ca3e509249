"""Churn risk: better than the overall share, and blind to what comes later."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import churn as c


def test_later_shifts_change_nothing(spark, sf_dir):
    def risks(as_of):
        return {(r.month, r.account, r.segment): r.probability for r in c.facility_churn_risk(spark, sf_dir, as_of).collect()}

    early, late = risks("2024-07-01"), risks("2025-01-01")
    both = early.keys() & late.keys()
    assert {m for m, *_ in both} == {dt.datetime(2024, m, 1) for m in range(1, 8)}
    assert {k: early[k] for k in both} == pytest.approx({k: late[k] for k in both})


def test_probabilities_worked_out_by_hand(spark):
    """Made-up accounts: of those with one shift half churn, those with eight stay."""
    months = [dt.datetime(2024, m, 1) for m in range(1, 5)]
    shifts = {1: [1, 0, 0, 0], 2: [1, 1, 0, 0], 3: [8, 8, 8, 8], 4: [8, 9, 8, 0]}
    spine = spark.createDataFrame([(a, None, m, n) for a, s in shifts.items() for m, n in zip(months, s)], "account long, segment string, month timestamp_ntz, shifts long")
    booked = c.booked_months(spine)
    assert {(r.month.month, r.band, r.lately, r.churned) for r in booked.where("account in (2, 4)").collect()} == {
        (2, 0, 0, False), (3, 0, 1, True), (2, 3, 0, False), (3, 3, 1, False), (4, 3, 2, True)}
    model = {(r.band, r.lately): r for r in c.churn_model(booked, "2024-03-01", weight=2).where(F.col("month") == months[2]).collect()}
    everyone = 1.5 / 5
    one, eight = (1 + 2 * everyone) / 4, (0 + 2 * everyone) / 4
    assert model[0, 0].probability == pytest.approx((1 + 2 * one) / 4) and model[0, 1].probability == pytest.approx(one)
    assert model[3, 0].probability == pytest.approx(2 * eight / 4) and (model[3, 2].n, model[0, 0].n) == (0, 2)
