"""De-duplication and current-version selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, key: str | None = None) -> DataFrame:
    """Remove exact repeated rows.

    When the source guarantees that rows equal in ``key`` are full copies, the
    de-duplication shuffles on that key only, which is cheaper than hashing every
    column and gives the same rows.
    """
    return df.dropDuplicates([key]) if key else df.dropDuplicates()


def latest_per_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """One row per ``key``: the row greatest by ``order_cols`` (in that order).

    A grouped ``max_by`` keeps map-side partial aggregation, so a key with very many
    versions never sits in one sorted window partition.
    """
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*[F.col(c) for c in order_cols])
    return (df.groupBy(key).agg(F.max_by(packed, ordering).alias("_row"))
            .select(*[F.col("_row")[c].alias(c) for c in cols]))


def duplicate_row_count(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: total rows and rows beyond the first copy of each distinct row."""
    cols = columns or df.columns
    per = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(F.sum("_n").cast("bigint").alias("rows"),
                   F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_rows"))
