"""A table of bits that marks hash keys; its size is the same for any corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 27


def bits_of(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys.view(np.uint64) & np.uint64(SLOTS - 1)
    return (slots[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def marks(keys: DataFrame, before: np.ndarray | None = None) -> np.ndarray:
    """A table of ``SLOTS`` bits in which the slots of ``keys`` (column ``key``) are set, besides those set ``before``."""
    slot = F.col("key").bitwiseAND(F.lit(SLOTS - 1))
    words = keys.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, int((key & {SLOTS - 1}) & 63))")).alias("bits")).toArrow()
    slots = np.zeros(SLOTS >> 6, np.uint64) if before is None else before.copy()
    slots[words["word"].to_numpy()] |= words["bits"].to_numpy().view(np.uint64)
    return slots


def with_marks(rows: DataFrame, column: str, slots, marked: bool = True) -> DataFrame:
    """The ``rows`` whose ``column`` is marked in the broadcast ``slots``, or the others.

    Keys that share a slot are marked together, so a join must still decide about marked rows.
    """
    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(bits_of(slots.value, batch[column].to_numpy()) == marked))

    return rows.mapInArrow(chosen, rows.schema)
