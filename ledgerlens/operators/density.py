"""Kernel densities on a lattice whose step follows the bandwidth."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lattice_density(df: DataFrame, group: str, axes: list[str], per_bandwidth: int = 2, cut: int = 4) -> DataFrame:
    """Gaussian density of the values ``axes`` in each ``group``, at all lattice points near a value.

    An axis' bandwidth is its sample deviation * n^(-1 / (number of axes + 4)), and ``per_bandwidth`` points
    stand in it. So density times cell size sums to 1 whatever the number of rows. Values count at
    their nearest point and spread along one axis after the other, up to ``cut`` bandwidths; the
    work grows with the points near values, not with rows. Rows with a null value are left
    out, as are groups where an axis doesn't vary. The parameters of all groups are broadcast: few groups only.
    """
    data = df.select(group, *[F.col(a).cast("double").alias(a) for a in axes]).na.drop(subset=axes)
    n = F.count("*")
    steps = data.groupBy(group).agg(n.alias("n"), *[
        (F.stddev_samp(a) * F.pow(n.cast("double"), F.lit(-1 / (len(axes) + 4))) / per_bandwidth).alias(f"step_{a}") for a in axes])
    steps = F.broadcast(steps.where(" and ".join(f"step_{a} > 0" for a in axes)))
    mass = data.join(steps, group).groupBy(group, *[F.round(F.col(a) / F.col(f"step_{a}")).cast("long").alias(a) for a in axes]).agg(
        n.cast("double").alias("mass"))
    for a in axes:
        near = F.explode(F.sequence(F.lit(-cut * per_bandwidth), F.lit(cut * per_bandwidth))).alias("off")
        spread = mass.select("*", near).withColumns({
            a: F.col(a) + F.col("off"), "mass": F.col("mass") * F.exp(-0.5 * F.pow(F.col("off") / per_bandwidth, F.lit(2.0)))})
        mass = spread.groupBy(group, *axes).agg(F.sum("mass").alias("mass"))
    density = F.col("mass") / F.col("n")
    for a in axes:
        density = density / (F.col(f"step_{a}") * per_bandwidth * math.sqrt(2 * math.pi))
    return mass.join(steps, group).select(group, *[(F.col(a) * F.col(f"step_{a}")).alias(a) for a in axes], density.alias("density"))
