"""Integer cents to currency, exact to the cent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def cents_to_money(cents: Column) -> Column:
    """Cents (integer) to a ``decimal(38,2)`` amount, without binary rounding."""
    return (cents.cast("decimal(38,0)") / F.lit(100)).cast(MONEY)


def sum_money(cents: Column) -> Column:
    """Sum of cents as currency."""
    return cents_to_money(F.sum(cents))


def ceil_rate(rate: Column, cents: Column) -> Column:
    """Smallest whole cent >= rate * cents, computed in decimal."""
    return F.ceil(rate.cast("decimal(10,4)") * cents.cast("decimal(20,0)")).cast("bigint")
