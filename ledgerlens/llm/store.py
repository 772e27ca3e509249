"""Intermediate tables, and the size of the batches that Python gets."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerlens.operators.store import stored

__all__ = ["small_batches", "stored"]


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python in Arrow batches of 4 MB at most, for the rest of the session.

    Rows of whole texts make the usual batches so large that their copies, in the JVM and in
    Python, take a good part of an executor's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
