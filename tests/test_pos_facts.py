"""Order and line facts: grain, money, and reports over stored and fresh facts."""

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import pos_facts as pf
from tests.conftest import assert_same_rows


def same_rows(a, b):
    left, right = (Counter(map(tuple, df.select(*a.columns).collect())) for df in (a, b))
    assert left == right and left


@pytest.fixture(scope="module")
def facts(spark, sf_dir, tmp_path_factory):
    return pf.pos_order_facts_load(spark, sf_dir, str(tmp_path_factory.mktemp("facts")))


def test_order_facts_have_their_types_and_one_row_per_order(facts):
    assert dict(facts.dtypes) == pf.ORDER_FACTS
    assert facts.count() == facts.select("order_id").distinct().count() > 0


def test_line_facts_have_their_types_and_one_row_per_line(spark, sf_dir, facts):
    lines = pf.line_facts(spark, sf_dir, facts)
    assert dict(lines.dtypes) == pf.LINE_FACTS
    assert lines.count() == lines.select("line_item_id").distinct().count()
    assert lines.where("nth_of_account < 0").count() == 0


def test_refund_listing_core(spark, sf_dir, odd_dir):
    for base in (sf_dir, odd_dir):
        assert_same_rows(pf.refund_listing_core(spark, base), pf.REFUND_LISTING_CORE_SQL, base)


def test_reports_are_the_same_from_stored_and_fresh_facts(spark, sf_dir, facts):
    for report in (pf.trailing_order_listing, pf.item_modifier_consumption):
        same_rows(report(spark, sf_dir, as_of="2024-06-01"), report(spark, sf_dir, as_of="2024-06-01", facts=facts))
    fresh = pf.monthly_refund_listing(spark, sf_dir)
    same_rows(fresh.where("delivered_at is not null"), pf.monthly_refund_listing(spark, sf_dir, facts=facts))
    assert fresh.count() == pf.refund_listing_core(spark, sf_dir).count()


def test_windows_end_at_the_run_date(spark, sf_dir, facts):
    listing = pf.trailing_order_listing(spark, sf_dir, as_of="2024-06-01", facts=facts)
    days, times = zip(*listing.select("delivered_on", "ordered_at").collect())
    assert dt.date(2024, 5, 2) <= min(days) and max(days) <= dt.date(2024, 6, 1)
    assert list(times) == sorted(times, reverse=True)
    used = pf.item_modifier_consumption(spark, sf_dir, as_of="2024-03-31", facts=facts)
    first, last, off, n = used.agg(F.min("delivered_on"), F.max("delivered_on"), F.max(F.abs("checksum")), F.min("used")).first()
    assert dt.date(2024, 2, 29) <= first and last <= dt.date(2024, 3, 31) and off == 0 and n > 0


def test_every_unit_has_one_use(spark):
    """Made-up units: charged, channel, promo, paid by promo, test, employee, repeats, comped."""
    rows = [(9, "kiosk", None, 0, True, True, None, True, "test"), (0, "kiosk", None, 9, False, True, 7, False, "employee_meal"),
            (0, "kiosk", None, 0, False, False, 7, True, "waste"), (9, "kiosk", None, 0, False, False, 7, False, "sold"),
            (9, "kiosk", None, 0, False, False, None, True, "make_good"), (0, "mobile", "Marketing", 9, False, False, None, False, "marketing"),
            (0, "mobile", "Marketing - Customer Success", 9, False, False, None, False, "make_good"),
            (0, "delivery", "Third Party Delivery", 9, False, False, None, False, "sold"), (0, "kiosk", None, 0, False, False, None, False, "sold")]
    df = spark.createDataFrame(rows, "charged int, channel string, promo string, promo_paid int, is_test boolean, by_employee boolean, "
                               "repeats_order long, is_comped boolean, want string")
    assert df.where(pf.use_of_unit() != F.col("want")).collect() == []


def test_finance_rule(spark):
    """Made-up orders, of which only the first counts as revenue."""
    good = ("delivered to customer", 5, False, False, "vantiv", "visa")
    rows = [good, *[(*good[:i], bad, *good[i + 1:]) for i, bad in enumerate(("scheduled", 0, True, True, None, "unknown"))], (*good[:5], None)]
    df = spark.createDataFrame(rows, "status string, charged int, by_employee boolean, has_comp boolean, processor string, card string")
    assert [r[0] for r in df.select(pf.finance_rule()).collect()] == [True] + [False] * 7


def test_reporting_run_without_deliveries(spark, sf_dir):
    rows = {r.table_name: (r.rows, r.control_total) for r in pf.pos_reporting_run(spark, sf_dir, "2030-01-01", "2030-02-01", "2030-02-01").collect()}
    assert rows["consumption"] == rows["order_report"] == rows["refund_report"] == (0, 0)


def test_order_facts_are_joined_by_order_last(spark, sf_dir):
    """So that whole fact rows need no further shuffle, however large the promo table is."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = pf.order_facts(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    keys = re.search(r"SortMergeJoin \[(.*?)\]", plan)[1]
    assert re.fullmatch(r"id#\d+L?", keys)
