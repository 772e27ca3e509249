"""Joins on key columns that may hold nulls (a null key is its own group)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` with null equal to null; key columns appear once."""
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    lt, rt = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    joined = lt.join(rt, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    right_only = [c for c in right.columns if c not in keys]
    left_only = [c for c in left.columns if c not in keys]
    if how in ("right", "right_outer"):
        key_cols = [F.col(f"_r.{k}").alias(k) for k in keys]
    elif how in ("full", "full_outer", "outer"):
        key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    else:
        key_cols = [F.col(f"_l.{k}").alias(k) for k in keys]
    return joined.select(*key_cols, *[F.col(f"_l.{c}") for c in left_only],
                         *[F.col(f"_r.{c}") for c in right_only if c not in left_only])
