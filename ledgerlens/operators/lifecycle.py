"""Account lifecycle accounting: monthly spine, gap fill and status classification.

An account's status in a month compares its activity with the previous month(s):
New in its first month, Reactivated when activity resumes, Churned when it stops,
Inactive while it stays at zero, and Expansion / Contraction by revenue otherwise. By revenue, a month of
more corrections than sales (below zero) is Other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.clocks import month_of_date, month_start
from ledgerlens.operators.keys import join_null_safe

NEW, REACTIVATED, CHURNED, INACTIVE = "New", "Reactivated", "Churned", "Inactive"
EXPANSION, CONTRACTION, OTHER = "Expansion", "Contraction", "Other"


def month_spine(first_seen: DataFrame, keys: list[str], first_col: str, as_of) -> DataFrame:
    """One row per key and month from the month of ``first_col`` through the month
    before ``as_of``; keys whose first month is later get no rows."""
    start = month_start(F.col(first_col))
    last = F.add_months(month_of_date(as_of).cast("date"), -1).cast("timestamp_ntz")
    eligible = first_seen.where(start <= last)
    return eligible.select(*keys, first_col, F.explode(
        F.sequence(start, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))


def gap_fill(spine: DataFrame, facts: DataFrame, keys: list[str],
             measures: list[str]) -> DataFrame:
    """Left join facts onto the spine; absent or null measures become 0."""
    joined = join_null_safe(spine, facts.select(*keys, *measures), keys, "left")
    return joined.withColumns({m: F.coalesce(F.col(m), F.lit(0).cast(facts.schema[m].dataType))
                               for m in measures})


def status(is_first: Column, activity: Column, prev_activity: Column, value: Column,
           prev_value: Column) -> Column:
    """First match: New, Other (activity below zero), Reactivated, Churned, Inactive, Expansion,
    else Contraction."""
    return (F.when(is_first, F.lit(NEW))
            .when(activity < 0, F.lit(OTHER))
            .when((activity > 0) & (prev_activity == 0), F.lit(REACTIVATED))
            .when((activity == 0) & (prev_activity > 0), F.lit(CHURNED))
            .when(activity == 0, F.lit(INACTIVE))
            .when(value >= prev_value, F.lit(EXPANSION))
            .otherwise(F.lit(CONTRACTION)))


def classify_months(filled: DataFrame, account: str, order_cols: list[str], first_col: str,
                    activity: str, value: str) -> DataFrame:
    """Add lags and the four statuses (activity / value, this / previous month).

    Lags run per account over rows ordered by ``order_cols`` (row offsets, after the
    spine made months contiguous). An account's rows are at most one per month and
    segment, so each window partition is small.
    """
    w = Window.partitionBy(account).orderBy(*order_cols)
    p1 = F.coalesce(F.lag(activity, 1).over(w), F.lit(0))
    p2 = F.coalesce(F.lag(activity, 2).over(w), F.lit(0))
    g1 = F.coalesce(F.lag(value, 1).over(w), F.lit(0.0))
    g2 = F.coalesce(F.lag(value, 2).over(w), F.lit(0.0))
    lagged = filled.withColumns({"_p1": p1, "_p2": p2, "_g1": g1, "_g2": g2})
    first_month = month_start(F.col(first_col))
    is_first = F.col("month") == first_month
    is_second = F.col("month") == F.add_months(first_month.cast("date"), 1).cast("timestamp_ntz")
    a, v = F.col(activity), F.col(value)
    return lagged.withColumns({
        "facility_status": status(is_first, a, F.col("_p1"), v, F.col("_g1")),
        "previous_status": status(is_second, F.col("_p1"), F.col("_p2"), F.col("_g1"),
                                  F.col("_g2")),
        "gtv_status": status(is_first, v, F.col("_g1"), v, F.col("_g1")),
        "previous_gtv_status": status(is_second, F.col("_g1"), F.col("_g2"), F.col("_g1"),
                                      F.col("_g2")),
        "prev_" + value: F.col("_g1"),
    }).drop("_p1", "_p2", "_g1", "_g2")
