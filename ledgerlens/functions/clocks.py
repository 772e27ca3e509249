"""Calendar buckets and clock conversions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A fixed UTC-6 clock (no daylight saving), as the refund reports use.
FIXED_UTC_MINUS_6_HOURS = 6


def as_column(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


# All helpers below work on zone-less values only, so results never depend on the
# session time zone.

def month_start(ts: Column) -> Column:
    """First instant of the month, kept zone-less."""
    return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def month_of_date(d) -> Column:
    """First instant of the month containing a date parameter, zone-less."""
    return F.trunc(as_column(d).cast("date"), "month").cast("timestamp_ntz")


EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` (zone-less wall clock)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def utc_to_local(ts: Column, tz: Column) -> Column:
    """UTC wall clock to the wall clock of an IANA zone (daylight saving applied)."""
    return F.convert_timezone(F.lit("UTC"), tz, ts)


def utc_to_fixed_minus_6(ts: Column) -> Column:
    return ts - F.expr(f"INTERVAL {FIXED_UTC_MINUS_6_HOURS} HOURS")


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds (floor) of a zone-less timestamp."""
    micros = micros_between(F.expr(EPOCH_NTZ), ts)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def second_boundaries(start: Column, end: Column) -> Column:
    """Number of whole-second boundaries between two times (negative if end is earlier)."""
    return epoch_seconds(end) - epoch_seconds(start)


def clock_hours(ts: Column) -> Column:
    """Hour of day plus minutes as a fraction."""
    return F.hour(ts) + F.minute(ts) / F.lit(60.0)


def daypart(delivered_local: Column, delivered_at: Column, fire_at: Column) -> Column:
    """Breakfast before 10:30, Dinner from 16:30, null without any time, else Lunch."""
    h = clock_hours(delivered_local)
    return (F.when(h < 10.5, F.lit("Breakfast"))
            .when(h >= 16.5, F.lit("Dinner"))
            .when(delivered_at.isNull() & fire_at.isNull(), F.lit(None).cast("string"))
            .otherwise(F.lit("Lunch")))
