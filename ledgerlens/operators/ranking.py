"""Row numbers within groups that stay parallel when a group is huge.

``row_number() OVER (PARTITION BY g ORDER BY ...)`` sends every row of a group to a
single task. Here the rows are sorted globally by (group, order) with range
partitioning, the sorted result is checkpointed so later passes see the same
partitions, and each row's global position comes from its partition's offset (a
table with one row per partition) plus its place inside the partition. A row's
number within its group is its position minus the group's first position, plus one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.keys import join_null_safe
from ledgerlens.session import checkpoint_root

# monotonically_increasing_id keeps the row's place inside its partition in the
# lower 33 bits and the partition index above them.
ROW_BITS = 33


def row_number_within(df: DataFrame, group: str, order: list[Column], out: str) -> DataFrame:
    """Add ``out``: 1, 2, ... within each ``group`` (nulls one group) by ``order``,
    which must be a total order within a group."""
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(F.col(group).asc_nulls_last(), *order).checkpoint(eager=True)
    tagged = ordered.withColumns({
        "_pid": F.spark_partition_id(),
        "_in_part": F.monotonically_increasing_id()
        - F.shiftleft(F.spark_partition_id().cast("bigint"), ROW_BITS),
    })
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    # One row per partition of the sorted frame: a bounded broadcast.
    placed = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        "_pos", F.col("_offset") + F.col("_in_part"))
    first = placed.groupBy(group).agg(F.min("_pos").alias("_first"))
    ranked = join_null_safe(placed, first, [group], "inner")
    return ranked.withColumn(out, F.col("_pos") - F.col("_first") + 1).select(
        *df.columns, out)
