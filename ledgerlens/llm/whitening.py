"""Whitening of embeddings: their main directions, each scaled to unit variance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.store import stored
from ledgerlens.llm.vectors import matrix, square_sums, totals, usable_vectors
from ledgerlens.sources.tables import table_path

PAIRS_AT_ONCE = 1 << 20


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times the distance of whole numbers from their mean, which is a whole number too."""
    if 4 * n * max(map(abs, (int(x.min(initial=0)), int(x.max(initial=0))))) >= 1 << 62:
        return x.astype(object) * n - sums
    return x * n - sums.astype(np.int64)


def covariance(points: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance matrix of the vectors ``x``, each entry rounded once.

    Only squares are summed: of every centred dimension and of the sum of every two. As
    (a + b)^2 - a^2 - b^2 = 2ab, their differences are the products of two dimensions.
    """
    i, j = np.triu_indices(len(sums))

    def squares(x: np.ndarray) -> np.ndarray:
        y, step = centred(x, n, sums), max(1, PAIRS_AT_ONCE // len(i))
        return sum(square_sums(y[at:at + step, i] + y[at:at + step, j]) for at in range(0, len(y), step))

    found = totals(points, "x", squares)
    summed = np.zeros((len(sums), len(sums)), object)
    summed[i, j] = summed[j, i] = [found[k] for k in range(len(i))]
    alone = np.diag(summed) // 4  # a dimension was added to itself
    return ((summed - alone[:, None] - alone) / (2 * n ** 3)).astype(float)


def whiten(rows: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Coordinates of every vector along the main directions of all different vectors.

    Entries count in whole steps of 1 / ``scale``. A row comes back for each usable vector and component,
    numbered from 1 by falling variance: ``n`` different vectors, the vector's exact squared ``deviation``
    from their mean (times n^2), ``whitened``, the share of variance that the component ``explained``, and
    ``identity_error``, how far the covariance of ``whitened`` is from the identity.

    Vectors that are null, empty or hold nulls or non-finite entries have no row (see
    ``usable_vectors``), nor have those with an entry of 2^40 steps or more. Copies get equal rows, but count
    once in the mean and the covariance. A component without variance has null in ``whitened``. Sums have 38
    digits, which is enough for 10^10 different vectors with entries of up to 1,000 steps.
    """
    steps = usable_vectors(rows).where(F.forall("vector", lambda c: F.abs(c.cast("double")) * scale < 2.0 ** 40))
    points = steps.select("vec_id", F.transform("vector", lambda c: F.floor(c.cast("double") * scale)).alias("x"))
    fit = stored(points.select("x").distinct(), "different-vectors")
    found = totals(fit, "x", lambda x: np.array([len(x), *x.sum(0, dtype=object)], object))
    n, sums = found.get(0, 0), np.array([found[k] for k in range(1, len(found))], object)
    kind = "vec_id long, deviation decimal(38,0), whitened array<double>"
    if not n:
        values, axes, total = np.empty(0), np.empty((0, 0)), 1.0
    else:
        values, axes = np.linalg.eigh(covariance(fit, n, sums))
        total = float(values.sum()) or 1.0
        values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    varies = values > max(values, default=0) * 1e-12
    mean, scaled = (sums / n).astype(float) if n else sums, axes / np.sqrt(np.where(varies, values, 1.0))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch["x"])
                far = square_sums(centred(x, n, sums).T)
                along = np.where(varies, (x - mean) @ scaled, np.nan)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array([str(v) for v in far]).cast(pa.decimal128(38, 0)), pa.array(
                    [[None if v != v else v for v in row] for row in along.tolist()], pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    pairs = [(i, j) for i in np.flatnonzero(varies).tolist() for j in np.flatnonzero(varies).tolist() if i <= j]
    error = None
    if pairs:
        w = F.col("whitened")
        spread = fit.select(F.lit(0).cast("long").alias("vec_id"), "x").mapInArrow(projected, kind).agg(
            *[F.covar_pop(w[i], w[j]) for i, j in pairs]).first()
        error = max(abs(v - (i == j)) for v, (i, j) in zip(spread, pairs))
    shares = F.array(*[F.lit(float(v) / total) for v in values]) if len(values) else F.array().cast("array<double>")
    return points.mapInArrow(projected, kind).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "at").alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored embeddings whitened; ``deviation`` is null where it doesn't fit a long."""
    return whiten(spark.read.parquet(table_path(base_dir, "embeddings"))).withColumn("deviation", F.col("deviation").try_cast("long"))
