"""Growth accounting jobs against their reference SQL."""

import datetime as dt

import pytest

from ledgerlens.operators.lifecycle import classify_months


@pytest.fixture(scope="module")
def statuses(spark):
    """Made-up accounts of one segment over two months, with their revenue now and before."""
    rows = [("a", 1, 100.0, 0.0, "New", "New", None), ("b", 1, 50.0, 0.0, "New", "New", None), ("c", 1, 0.0, 0.0, "Inactive", "Inactive", None),
            ("a", 2, 160.0, 100.0, "Expansion", "Expansion", "New"), ("b", 2, 0.0, 50.0, "Churned", "Churned", "New"),
            ("c", 2, 20.0, 0.0, "Reactivated", "Reactivated", "Inactive")]
    return spark.createDataFrame([("s", *r) for r in rows], "segment string, account string, month int, gtv_realized double, "
                                 "prev_gtv_realized double, gtv_status string, facility_status string, previous_status string")


def by_month(df, *columns):
    return {tuple(r) for r in df.select("month", *columns).collect()}


def test_statuses_of_negative_revenue(spark):
    """One made-up account: first month, sales, corrections only, corrections again, nothing."""
    rows = [("a", dt.datetime(2024, m, 1), dt.datetime(2024, 1, 9), 1, v) for m, v in enumerate([-5.0, 10.0, -3.0, -2.0, 0.0], 1)]
    months = spark.createDataFrame(rows, "account string, month timestamp_ntz, first timestamp_ntz, shifts int, gtv double")
    got = classify_months(months, "account", ["month"], "first", "shifts", "gtv").orderBy("month")
    assert [(r.gtv_status, r.previous_gtv_status) for r in got.collect()] == [
        ("New", "Inactive"), ("Expansion", "New"), ("Other", "Expansion"), ("Other", "Other"), ("Inactive", "Other")]
