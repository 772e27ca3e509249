"""Vectors fit for arithmetic, and exact sums over their entries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose vector has entries, all of them finite numbers.

    Vectors of another length than most (the greater one in a tie) are left out.
    """
    finite = F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    found = rows.select("vec_id", F.col(vector).alias("vector")).where((F.size("vector") > 0) & finite)
    length = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.where(F.size("vector") == (length.length if length else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.empty((0, 0), values.dtype)


def square_sums(y: np.ndarray) -> np.ndarray:
    """The exact sum of squares of each column, as Python integers.

    Values below 2^62 in size are cut into parts of 21 bits, whose products can be summed in 64 bits.
    """
    mask = (1 << 21) - 1
    parts = [y & mask, (y >> 21) & mask, y >> 42]
    total = np.zeros(y.shape[1], object)
    for i in range(3):
        for j in range(i, 3):
            total += np.einsum("rc,rc->c", parts[i], parts[j]).astype(object) * ((1 if i == j else 2) << 21 * (i + j))
    return total


def totals(rows: DataFrame, column: str, summed) -> dict[int, int]:
    """Sums, over all rows, of the integers that ``summed`` gives for a matrix of some of them.

    Every task adds up its rows; what reaches the caller is as long as one answer of ``summed``.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + summed(matrix(batch[column]))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([str(v) for v in total])], ["at", "total"])

    sums = rows.select(column).mapInArrow(partial, "at int, total string").groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return {r.at: int(r.total) for r in sums.collect()}
