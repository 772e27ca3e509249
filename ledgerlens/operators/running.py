"""Running counts per group that stay parallel when one group is huge.

A plain ``sum(...) OVER (PARTITION BY g ORDER BY t)`` puts every row of a group in one
task. Here the order is cut into time chunks: a small aggregate gives each chunk's
count, a window over those chunk counts gives each chunk's offset, and the running
count inside a chunk is added to it. A group holding a third of all rows is spread
over as many tasks as it has chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_count(df: DataFrame, group: str, order: list[str], flag: Column, out: str,
                  chunk: Column) -> DataFrame:
    """Add ``out``: number of rows with ``flag`` true among rows of the same ``group``
    up to and including this one in ``order`` (which must be a total order within the
    group and sort consistently with ``chunk``). Null groups form one group; nulls in
    ``order`` come last."""
    tagged = df.withColumn("_flag", F.when(flag, F.lit(1)).otherwise(F.lit(0))) \
        .withColumn("_chunk", chunk).withColumn("_gnull", F.col(group).isNull())
    per_chunk = tagged.groupBy("_gnull", group, "_chunk").agg(F.sum("_flag").alias("_cnt"))
    w_chunk = Window.partitionBy("_gnull", group).orderBy(F.asc_nulls_last("_chunk")).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_chunk.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w_chunk),
                                                         F.lit(0))).drop("_cnt")
    w_in = Window.partitionBy("_gnull", group, "_chunk").orderBy(*map(F.asc_nulls_last, order)).rowsBetween(
        Window.unboundedPreceding, 0)
    inner = tagged.withColumn("_in", F.sum("_flag").over(w_in))
    o = offsets.alias("o")
    joined = inner.alias("i").join(
        o, (F.col("i._gnull") == F.col("o._gnull")) & F.col(f"i.{group}").eqNullSafe(
            F.col(f"o.{group}")) & F.col("i._chunk").eqNullSafe(F.col("o._chunk")), "inner")
    keep = [F.col(f"i.{c}") for c in df.columns]
    return joined.select(*keep, (F.col("i._in") + F.col("o._offset")).cast("bigint").alias(out))
