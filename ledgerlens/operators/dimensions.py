"""Joins against dimensions: size-checked broadcast and effective-dated (SCD2) joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.store import stored

# Sides whose planned size is at most this many bytes are shipped to every task;
# larger ones are joined by shuffle (AQE may still switch to a broadcast at run time
# once it has measured the shuffled side).
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def planned_size_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan, without running it.

    For file scans it derives from file sizes and only grows through filters,
    projections, joins and aggregates, so it bounds the real size from above.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast hint only when the side's planned size is within ``max_bytes``."""
    try:
        size = planned_size_bytes(df)
    except Exception:
        return df
    return F.broadcast(df) if size <= max_bytes else df


def effective_join(facts: DataFrame, versions: DataFrame, fact_key: str, version_key: str,
                   at: str, effective: str = "effective_date",
                   expiration: str = "expiration_date", how: str = "left",
                   broadcast: bool = True) -> DataFrame:
    """Join each fact to the dimension versions in force at its time ``at``.

    A version matches when keys are equal and ``effective <= at < expiration``
    (half-open). Overlapping versions give one row each; with ``how='left'`` a fact
    without a version keeps one row with null version columns. The equality is the
    hash/sort key, the range a residual filter, so a hot key never becomes a
    cartesian product of unrelated rows.
    """
    dim = bounded_broadcast(versions) if broadcast else versions
    cond = ((facts[fact_key] == dim[version_key]) & (dim[effective] <= facts[at])
            & (facts[at] < dim[expiration]))
    return facts.join(dim, cond, how)


def first_by_order(df: DataFrame, keys: list[str], order: list[Column],
                   value_cols: list[str]) -> DataFrame:
    """One row per key: the values of the row that sorts first by ``order``.

    ``order`` holds plain value columns (negate a numeric column for descending
    order). Done as a grouped ``min_by`` over a struct so partial aggregation runs
    before the shuffle and no window sort of a hot key is needed.
    """
    packed = F.struct(*[F.col(c) for c in value_cols])
    ordering = F.struct(*order)
    return (df.groupBy(*keys).agg(F.min_by(packed, ordering).alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in value_cols]))


def resolve_versions(versions: DataFrame, key: str, pick: str = "version_id",
                     effective: str = "effective_date",
                     expiration: str = "expiration_date") -> DataFrame:
    """Disjoint validity intervals per key, each carrying the version with the least
    ``pick`` among those in force there.

    Computed on the (small) dimension itself: its boundary times split each key's
    timeline into elementary intervals; every interval keeps the winning version's
    columns with the interval as its new ``[effective, expiration)``. Joining facts to
    the result gives at most one row per fact, with no shuffle or window on the fact
    side.
    """
    cols = [c for c in versions.columns if c not in (key, effective, expiration)]
    bounds = (versions.select(key, F.col(effective).alias("_t"))
              .union(versions.select(key, F.col(expiration).alias("_t"))).distinct())
    from pyspark.sql import Window
    w = Window.partitionBy(key).orderBy("_t")
    pieces = bounds.withColumn("_next", F.lead("_t").over(w)).where(F.col("_next").isNotNull())
    p, v = pieces.alias("p"), versions.alias("v")
    cover = p.join(v, (F.col(f"p.{key}") == F.col(f"v.{key}"))
                   & (F.col(f"v.{effective}") <= F.col("p._t"))
                   & (F.col("p._next") <= F.col(f"v.{expiration}")), "inner")
    packed = F.struct(*[F.col(f"v.{c}").alias(c) for c in cols])
    best = cover.groupBy(F.col(f"p.{key}").alias(key), F.col("p._t"), F.col("p._next")).agg(
        F.min_by(packed, F.col(f"v.{pick}")).alias("_row"))
    return best.select(key, *[F.col("_row")[c].alias(c) for c in cols],
                       F.col("_t").alias(effective), F.col("_next").alias(expiration))


def broadcast_if_few(df: DataFrame) -> DataFrame:
    """Store a per-group table, and broadcast it if its files are small.

    Joining raw rows to per-group statistics by shuffle would send every row of a hot
    group to one task; a broadcast keeps the raw side where it is. With too many groups for
    that, none is likely to be large, and the join is left to the optimizer.
    """
    return bounded_broadcast(stored(df, "groups"))
