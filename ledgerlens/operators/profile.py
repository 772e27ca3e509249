"""Profiling tables: value counts, numeric summaries, box statistics, histograms,
kernel densities and correlation matrices.

Every table is built from grouped aggregates. Column loops become one ``unpivot``
(one scan, one shuffle); densities are evaluated over distinct values with their
counts, never over raw rows crossed with a grid.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.dimensions import broadcast_if_few
from ledgerlens.operators.keys import join_null_safe
from ledgerlens.operators.quantiles import exact_quantiles, quantile_columns
from ledgerlens.operators.ranking import row_number_within


def long_values(df: DataFrame, columns: list[str], name_col: str = "column_name",
                value_col: str = "value", value_type: str = "string",
                keep: list[str] | None = None) -> DataFrame:
    """Stack ``columns`` into (keep..., name_col, value_col) rows, one scan."""
    keep = list(keep or [])
    stacked = df.select(*keep, *[F.col(c).cast(value_type).alias(c) for c in columns])
    if keep:
        return stacked.unpivot(keep, columns, name_col, value_col)
    return (stacked.withColumn("_k", F.lit(0))
            .unpivot(["_k"], columns, name_col, value_col).drop("_k"))


def value_counts(df: DataFrame, columns: list[str], with_rank: bool = False) -> DataFrame:
    """(column_name, value, n, share[, rank]) for every value of every column.

    ``share`` divides by the table's row count, which equals each column's total and
    is joined back on ``column_name`` (one row per column).
    """
    long = long_values(df, columns)
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("_total"))
    out = counts.join(F.broadcast(totals), "column_name")  # one row per listed column
    out = out.withColumn("share", F.col("n") / F.col("_total")).drop("_total")
    if with_rank:
        out = row_number_within(out, "column_name", [F.desc("n"), F.asc_nulls_last("value")],
                                "rank")
    return out


def numeric_summary(df: DataFrame, columns: list[str], group_cols: list[str] | None = None,
                    quartile_names: tuple[str, str, str] = ("q25", "q50", "q75")) -> DataFrame:
    """count, mean, sample std, min, exact quartiles, max per column (and group)."""
    g = group_cols or []
    long = long_values(df, columns, value_type="double", keep=g)
    basic = long.groupBy(*g, "column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    q = quantile_columns(long, [*g, "column_name"], "value",
                         dict(zip(quartile_names, (0.25, 0.5, 0.75))))
    return join_null_safe(basic, q, [*g, "column_name"], "left")


def box_stats(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """n, mean, q1, median, q3, whiskers (furthest points inside 1.5 IQR) and outliers."""
    g = list(group_cols)
    data = df.select(*g, F.col(value_col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull())
    q = quantile_columns(data, g, "_v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
        .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    fence_cols = fences.select(*g, "_lo", "_hi")
    tagged = join_null_safe(data, broadcast_if_few(fence_cols), g, "inner")
    agg = tagged.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"), F.avg("_v").alias("mean"),
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("upper_whisker"),
        F.count(F.when((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi")),
                       F.lit(1))).alias("outliers"))
    return join_null_safe(agg, q, g, "inner")


def equal_width_histogram(df: DataFrame, group_cols: list[str], value_col: str,
                          bins: int) -> DataFrame:
    """Fixed number of equal bins from min to max per group, empty bins included.

    Bin i covers [min + i*w, min + (i+1)*w); the maximum falls in the last bin. When
    max = min every value is in bin 0 and w = 0.
    """
    g = list(group_cols)
    data = df.select(*g, F.col(value_col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull())
    stats = data.groupBy(*g).agg(F.min("_v").alias("_mn"), F.max("_v").alias("_mx"))
    stats = stats.withColumn("width", (F.col("_mx") - F.col("_mn")) / F.lit(bins))
    return _histogram(data, stats, g, bins_col=F.lit(bins))


def fd_histogram(df: DataFrame, value_col: str) -> DataFrame:
    """Freedman-Diaconis bins over the whole column: w = 2*IQR/cbrt(n)."""
    data = df.select(F.col(value_col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull()).withColumn("_all", F.lit(0))
    q = quantile_columns(data, ["_all"], "_v", {"_q1": 0.25, "_q3": 0.75})
    stats = data.groupBy("_all").agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_mn"),
                                     F.max("_v").alias("_mx"))
    stats = stats.join(q, "_all").withColumn(
        "width", 2 * (F.col("_q3") - F.col("_q1")) / F.cbrt(F.col("_n")))
    nbins = F.when(F.col("width") <= 0, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil((F.col("_mx") - F.col("_mn")) / F.col("width"))))
    out = _histogram(data, stats.select("_all", "_mn", "_mx", "width"), ["_all"], nbins)
    return out.drop("_all")


def _histogram(data: DataFrame, stats: DataFrame, g: list[str], bins_col) -> DataFrame:
    stats = broadcast_if_few(stats.withColumn("_bins", bins_col.cast("int")))
    idx = F.when(F.col("width") == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("_v") - F.col("_mn")) / F.col("width")),
                F.col("_bins") - 1)).cast("int")
    tagged = join_null_safe(data, stats, g, "inner").withColumn("bin", idx)
    counts = tagged.groupBy(*g, "bin").agg(F.count(F.lit(1)).alias("count"))
    many = F.ceil(F.sqrt("_bins")).cast("int")  # in two steps: an outlier can make bins very many
    grid = stats.select(*g, "_mn", "width",
                        F.explode(F.sequence(F.lit(0), F.col("_bins") - 1, many)).alias("_from"), "_bins")
    grid = grid.withColumn("bin", F.explode(F.sequence("_from", F.least(F.col("_from") + many, F.col("_bins")) - 1))).drop("_from", "_bins")
    out = join_null_safe(grid, counts, [*g, "bin"], "left")
    return out.select(*g, "bin", (F.col("_mn") + F.col("bin") * F.col("width")).alias("lower"),
                      (F.col("_mn") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                      "width")


def gaussian_kde(df: DataFrame, group_cols: list[str], value_col: str,
                 points: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid.

    Bandwidth h = s * n^(-1/5) (s the sample deviation); the grid runs from
    min - cut*h to max + cut*h inclusive. The sum over values is taken over distinct
    values weighted by their counts, which is exact and bounded by the number of
    distinct values, not rows.
    """
    g = list(group_cols)
    data = df.select(*g, F.col(value_col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull())
    stats = data.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"),
                                 F.stddev_samp("_v").alias("_s"),
                                 F.min("_v").alias("_mn"), F.max("_v").alias("_mx"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn(
        "bandwidth", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    lo = F.col("_mn") - cut * F.col("bandwidth")
    hi = F.col("_mx") + cut * F.col("bandwidth")
    grid = stats.select(*g, "_n", "bandwidth",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                        lo.alias("_lo"), hi.alias("_hi"))
    grid = grid.withColumn("x", F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo"))
                           / F.lit(points - 1))
    distinct = data.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c"))
    # Broadcast, the grid leaves the values of a large group where they are.
    pairs = join_null_safe(broadcast_if_few(grid.select(*g, "point", "x", "_n", "bandwidth")), distinct, g, "inner")
    u = (F.col("x") - F.col("_v")) / F.col("bandwidth")
    kern = F.col("_c") * F.exp(-0.5 * u * u) / F.lit(math.sqrt(2 * math.pi))
    dens = pairs.groupBy(*g, "point", "x", "_n", "bandwidth").agg(F.sum(kern).alias("_k"))
    return dens.select(*g, "point", "x",
                       (F.col("_k") / (F.col("_n") * F.col("bandwidth"))).alias("density"),
                       "bandwidth")


def correlation_matrix(df: DataFrame, columns: list[str], with_n: bool = False,
                       pairwise: bool = True) -> DataFrame:
    """Pearson correlation for every ordered pair of columns, in one aggregate pass.

    Each pair uses rows where both values are present. The result is null with fewer
    than two such rows or zero variance on either side (instead of failing).
    """
    data = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    aggs = []
    for i, x in enumerate(columns):
        for y in columns[i:]:
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xv, yv = F.when(both, F.col(x)), F.when(both, F.col(y))
            aggs += [F.count(xv).alias(f"n|{x}|{y}"),
                     F.covar_samp(xv, yv).alias(f"c|{x}|{y}"),
                     F.stddev_samp(xv).alias(f"sx|{x}|{y}"),
                     F.stddev_samp(yv).alias(f"sy|{x}|{y}")]
    row = data.agg(*aggs)
    stacks = []
    for i, x in enumerate(columns):
        for y in columns[i:]:
            n, c = F.col(f"`n|{x}|{y}`"), F.col(f"`c|{x}|{y}`")
            sx, sy = F.col(f"`sx|{x}|{y}`"), F.col(f"`sy|{x}|{y}`")
            corr = F.when((n >= 2) & (sx > 0) & (sy > 0), c / (sx * sy))
            corr = F.when(F.lit(x == y) & corr.isNotNull(), F.lit(1.0)).otherwise(corr)
            stacks.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                                   n.alias("n"), corr.alias("corr")))
            if x != y:
                stacks.append(F.struct(F.lit(y).alias("x"), F.lit(x).alias("y"),
                                       n.alias("n"), corr.alias("corr")))
    out = row.select(F.explode(F.array(*stacks)).alias("_p")).select("_p.*")
    out = out.withColumn("corr", F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("corr"))))
    return out if with_n else out.drop("n")


def group_mean_interval(df: DataFrame, group_cols: list[str], measures: list[str],
                        z: float = 1.96) -> DataFrame:
    """Mean, sample deviation and a normal interval mean -/+ z*sd/sqrt(n) per group
    and measure; sd and bounds are null below two values, empty groups are left out."""
    long = long_values(df, measures, name_col="measure", value_col="_v",
                       value_type="double", keep=group_cols)
    agg = long.groupBy(*group_cols, "measure").agg(
        F.count("_v").alias("n"), F.avg("_v").alias("mean"), F.stddev_samp("_v").alias("sd"))
    agg = agg.where(F.col("n") > 0).withColumn(
        "sd", F.when(F.col("n") >= 2, F.col("sd")))
    half = z * F.col("sd") / F.sqrt(F.col("n"))
    return agg.select(*group_cols, "measure", "n", "mean", "sd",
                      (F.col("mean") - half).alias("lo"), (F.col("mean") + half).alias("hi"))


__all__ = ["long_values", "value_counts", "numeric_summary", "box_stats",
           "equal_width_histogram", "fd_histogram", "gaussian_kde", "correlation_matrix",
           "group_mean_interval", "exact_quantiles"]
