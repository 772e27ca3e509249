"""Decoders from integer codes to the labels the reports show."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status code -> label, in code order. Codes not listed decode to null.
ORDER_STATUS_LABELS = [
    (0, "in queue"),
    (100, "scheduled"),
    (300, "on the line"),
    (400, "ready for pickup"),
    (500, "delivered to customer"),
    (700, "customer cancelled"),
    (800, "attendant cancelled"),
    (900, "hold for recubby"),
    (1000, "ready to recubby"),
]

# Saved-card brand code -> label; any other code, or null, is 'unknown'.
CARD_TYPE_LABELS = [
    (0, "visa"),
    (100, "amex"),
    (200, "master card"),
    (300, "discover"),
    (400, "diners club"),
    (500, "maestro"),
    (600, "jcb"),
]
UNKNOWN_CARD = "unknown"

# Payment processor code -> label; anything else, or null, is 'other'.
PROCESSOR_LABELS = [(300, "vantiv"), (100, "braintree")]
OTHER_PROCESSOR = "other"

DELIVERED_STATUS = 500
CANCELLED_STATUSES = (700, 800)


def decode(col: Column, pairs: list[tuple[int, str]], default: str | None = None) -> Column:
    """Simple ``CASE col WHEN code THEN label ... ELSE default END``."""
    expr = None
    for code, label in pairs:
        expr = F.when(col == F.lit(code), F.lit(label)) if expr is None else \
            expr.when(col == F.lit(code), F.lit(label))
    return expr.otherwise(F.lit(default).cast("string"))


def order_status(col: Column) -> Column:
    return decode(col, ORDER_STATUS_LABELS)


def card_type(col: Column) -> Column:
    return decode(col, CARD_TYPE_LABELS, UNKNOWN_CARD)


def processor(col: Column) -> Column:
    return decode(col, PROCESSOR_LABELS, OTHER_PROCESSOR)


def is_true_text(col: Column) -> Column:
    """'true' exactly (the reports' comparison); null and other text are false."""
    return F.coalesce(col == F.lit("true"), F.lit(False))


def is_true_loose(col: Column) -> Column:
    """'true' ignoring letter case and surrounding white space."""
    return F.coalesce(F.lower(F.trim(col)) == F.lit("true"), F.lit(False))
