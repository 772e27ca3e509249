"""Exact quantiles with linear interpolation, computed without gathering a group.

For a group of n non-null values sorted ascending, the p-quantile sits at position
``p * (n - 1)`` (zero-based); between order statistics it is interpolated linearly
(the rule of pandas ``describe`` and numpy's default).

Plan: every wanted rank starts with the search range [min, max] of its group.

1. per group: n, min, max;
2. refine (repeated while needed): split each open range into ``buckets``
   equal-width buckets, count rows and take the min and max per bucket, and keep
   the bucket whose running count covers the rank (at most ``buckets`` rows per
   range are ordered). A bucket holding a single value answers the rank; a bucket
   of at most ``final_rows`` rows goes to step 3; a larger one (a crowded part of
   the range, such as all values but one extreme outlier) is refined again;
3. for those small buckets only: counts per distinct value and their running sum,
   from which the exact order statistic is read.

No task ever holds all values of a group, so a group holding a third of all rows,
or a range where almost every value lands in one bucket, costs the same as any
other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.dimensions import broadcast_if_few

DEFAULT_BUCKETS = 1 << 16
FINAL_ROWS = 1 << 20


def _on(left: str, right: str, cols: list[str]) -> list[Column]:
    return [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    probs: list[float], buckets: int = DEFAULT_BUCKETS,
                    final_rows: int = FINAL_ROWS) -> DataFrame:
    """Rows (group..., p, n, value) with the exact interpolated p-quantile per group.

    Null values are ignored; groups without values give no rows.
    """
    g = list(group_cols)
    whole_table = not g
    if whole_table:
        df = df.withColumn("_all", F.lit(0))
        g = ["_all"]
    v = F.col(value_col).cast("double")
    data = df.select(*g, v.alias("_v")).where(F.col("_v").isNotNull())

    stats = data.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"),
                                 F.max("_v").alias("_hi"))
    # Wanted ranks: floor and ceil of p*(n-1) for every p; each starts on [min, max].
    pos = F.col("p") * (F.col("_n") - 1)
    targets = stats.select(*g, "_n", "_lo", "_hi", F.explode(F.array(
        *[F.lit(float(p)) for p in probs])).alias("p")).withColumn("_pos", pos) \
        .withColumn("_r", F.explode(F.array(F.floor(pos), F.ceil(pos)).cast("array<bigint>"))) \
        .dropDuplicates([*g, "p", "_r"]).withColumn("_before", F.lit(0).cast("bigint"))
    keep = [*g, "p", "_n", "_pos", "_r"]

    answered: list[DataFrame] = []
    small: list[DataFrame] = []
    open_ranks = broadcast_if_few(targets)
    while True:  # a pass cuts every open range into buckets, so they end with one value at the latest
        ranges = broadcast_if_few(open_ranks.select(*g, "_lo", "_hi").dropDuplicates())
        d, r = data.alias("d"), ranges.alias("r")
        inside = d.join(r, _on("d", "r", g) + [F.col("d._v") >= F.col("r._lo"),
                                               F.col("d._v") <= F.col("r._hi")], "inner") \
            .select(*[F.col(f"r.{c}").alias(c) for c in g], "r._lo", "r._hi", "d._v")
        span = F.col("_hi") - F.col("_lo")
        bucket = F.when(span == 0, F.lit(0)).otherwise(
            F.least(F.floor((F.col("_v") - F.col("_lo")) / span * F.lit(buckets)),
                    F.lit(buckets - 1))).cast("int")
        per_bucket = inside.withColumn("_b", bucket).groupBy(*g, "_lo", "_hi", "_b").agg(
            F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmn"),
            F.max("_v").alias("_bmx"))
        w = Window.partitionBy(*g, "_lo", "_hi").orderBy("_b") \
            .rowsBetween(Window.unboundedPreceding, 0)
        per_bucket = per_bucket.withColumn("_cum", F.sum("_c").over(w))
        t, b = open_ranks.alias("t"), per_bucket.alias("b")
        located = t.join(b, _on("t", "b", [*g, "_lo", "_hi"]) + [
            F.col("t._before") + F.col("b._cum") - F.col("b._c") <= F.col("t._r"),
            F.col("t._r") < F.col("t._before") + F.col("b._cum")], "inner").select(
            *[F.col(f"t.{c}").alias(c) for c in keep],
            F.col("b._bmn").alias("_lo"), F.col("b._bmx").alias("_hi"),
            (F.col("t._before") + F.col("b._cum") - F.col("b._c")).alias("_before"),
            F.col("b._c").alias("_c"))
        # One row per open rank: store it once so the answered, small and still-open
        # parts below (and later passes) read it instead of re-running this pass's scan.
        located = broadcast_if_few(located)
        answered.append(located.where(F.col("_lo") == F.col("_hi"))
                        .select(*keep, F.col("_lo").alias("_val")))
        pending = located.where(F.col("_lo") != F.col("_hi"))
        small.append(pending.where(F.col("_c") <= final_rows).drop("_c"))
        open_ranks = pending.where(F.col("_c") > final_rows).drop("_c")
        if open_ranks.isEmpty():
            break
        open_ranks = broadcast_if_few(open_ranks)

    # Exact order statistic inside each remaining small range.
    last = small[0]
    for extra in small[1:]:
        last = last.unionByName(extra)
    last = broadcast_if_few(last)
    ranges = broadcast_if_few(last.select(*g, "_lo", "_hi", "_before").dropDuplicates())
    d, r = data.alias("d"), ranges.alias("r")
    inside = d.join(r, _on("d", "r", g) + [F.col("d._v") >= F.col("r._lo"),
                                           F.col("d._v") <= F.col("r._hi")], "inner") \
        .select(*[F.col(f"r.{c}").alias(c) for c in g], "r._lo", "r._hi", "r._before", "d._v")
    per_value = inside.groupBy(*g, "_lo", "_hi", "_before", "_v").agg(
        F.count(F.lit(1)).alias("_vc"))
    w_v = Window.partitionBy(*g, "_lo", "_hi").orderBy("_v") \
        .rowsBetween(Window.unboundedPreceding, 0)
    per_value = per_value.withColumn("_vcum", F.sum("_vc").over(w_v))
    lo, pv = last.alias("l"), per_value.alias("v")
    picked = lo.join(pv, _on("l", "v", [*g, "_lo", "_hi"]) + [
        F.col("l._before") + F.col("v._vcum") - F.col("v._vc") <= F.col("l._r"),
        F.col("l._r") < F.col("l._before") + F.col("v._vcum")], "inner").select(
        *[F.col(f"l.{c}").alias(c) for c in keep], F.col("v._v").alias("_val"))
    for part in answered:
        picked = picked.unionByName(part)

    lo_rank = F.floor(F.col("_pos")).cast("bigint")
    hi_rank = F.ceil(F.col("_pos")).cast("bigint")
    result = picked.groupBy(*g, "p", "_n", "_pos").agg(
        F.max(F.when(F.col("_r") == lo_rank, F.col("_val"))).alias("_lo"),
        F.max(F.when(F.col("_r") == hi_rank, F.col("_val"))).alias("_hi"))
    frac = F.col("_pos") - F.floor(F.col("_pos"))
    value = F.when(frac == 0, F.col("_lo")).otherwise(
        F.col("_lo") + frac * (F.col("_hi") - F.col("_lo")))
    out = result.select(*g, "p", F.col("_n").alias("n"), value.alias("value"))
    return out.drop("_all") if whole_table else out


def quantile_columns(df: DataFrame, group_cols: list[str], value_col: str,
                     named_probs: dict[str, float],
                     buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Wide form: one row per group with one column per named quantile."""
    long = exact_quantiles(df, group_cols, value_col, list(named_probs.values()), buckets)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("value"))).alias(name)
            for name, p in named_probs.items()]
    if not group_cols:
        return long.agg(*aggs)
    return long.groupBy(*group_cols).agg(*aggs)
