"""Nearest neighbours of many vectors, by lists of those that lie close together."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.store import stored
from ledgerlens.llm.vectors import matrix, usable_vectors
from ledgerlens.sources.tables import table_path


class Lists(NamedTuple):
    """The centres of the lists, and for each the numbers of those next to it."""

    centres: np.ndarray
    links: np.ndarray


def balanced_centres(x: np.ndarray, n: int, rounds: int = 3) -> np.ndarray:
    """The means of ``n`` cells that hold nearly as many vectors each.

    The largest cell is halved at the median of the direction in which it is longest, then the
    centres move to the vectors nearest to them.
    """
    cells = [np.arange(len(x))]
    while len(cells) < n:
        largest = max(range(len(cells)), key=lambda k: len(cells[k]))
        cell = cells.pop(largest)
        y = x[cell] - x[cell].mean(0)
        axis = y[np.argmax((y ** 2).sum(1))]
        for _ in range(4):
            axis = y.T @ (y @ axis)
            axis /= np.linalg.norm(axis) or 1.0
        order = cell[np.argsort(y @ axis, kind="stable")]
        cells += [order[:len(order) // 2], order[len(order) // 2:]]
    centres = np.stack([x[cell].mean(0) for cell in cells])
    for _ in range(rounds):
        nearest = np.concatenate([np.argmax(x[i:i + 4096] @ centres.T - (centres ** 2).sum(1) / 2, 1) for i in range(0, len(x), 4096)])
        size, total = np.bincount(nearest, minlength=n), np.zeros_like(centres)
        np.add.at(total, nearest, x)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres


def linked(centres: np.ndarray, degree: int) -> Lists:
    """Link every centre with the ``degree`` nearest, and with one further on, so that all can be reached."""
    n = len(centres)
    apart = np.concatenate([(centres ** 2).sum(1) - 2 * centres[i:i + 512] @ centres.T for i in range(0, n, 512)])
    apart[np.arange(n), np.arange(n)] = -np.inf
    near = np.argsort(apart, 1, kind="stable")[:, 1:degree + 1]
    return Lists(centres, np.column_stack((near, (np.arange(n) + 1) % n)))


def distances_near(x: np.ndarray, lists: Lists, reach: float, at_least: int) -> np.ndarray:
    """Each vector's distance to the centres near it; infinite for the others.

    Follows the links from a few centres, always from those seen so far that are among the ``at_least``
    nearest or at most ``reach`` times as far as the nearest, until these lead to nothing new.
    """
    n, at_least = len(lists.centres), min(at_least, len(lists.centres))
    seen, done = np.full((len(x), n), np.inf), np.zeros((len(x), n), bool)
    entries = np.linspace(0, n, min(n, 16), endpoint=False).astype(int)
    row, at = np.repeat(np.arange(len(x)), len(entries)), np.tile(entries, len(x))
    while len(row):
        seen[row, at] = np.sqrt(((x[row] - lists.centres[at]) ** 2).sum(1))
        limit = np.maximum(seen.min(1) * reach, np.partition(seen, at_least - 1, 1)[:, at_least - 1])
        row, at = np.nonzero((seen <= limit[:, None]) & ~done & np.isfinite(seen))
        done[row, at] = True
        row, at = np.repeat(row, lists.links.shape[1]), lists.links[at].ravel()
        new = np.unique(row[np.isinf(seen[row, at])] * n + at[np.isinf(seen[row, at])])
        row, at = new // n, new % n
    return seen


def fitted_lists(points: DataFrame, list_size: int, most_lists: int, sample: int, degree: int) -> Lists:
    """Lists fitted to the ``sample`` vectors with the smallest hashes of their ids, for ``list_size`` of ``points`` each."""
    some = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow()
    x = matrix(some["vector"].combine_chunks()).astype(np.float64)
    if not len(x):
        return linked(np.zeros((1, 1)), degree)
    return linked(balanced_centres(x, max(1, min(most_lists, len(x) // 8, round(points.count() / list_size)))), degree)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for batch in batches for at in range(0, len(batch), rows))


def searched(points: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` of ``points`` nearest to each of ``queries``, with exact distances."""
    x, y = (matrix(t["vector"].combine_chunks()).astype(np.float64) for t in (queries, points))
    squares = (y ** 2).sum(1)
    apart = (x ** 2).sum(1)[:, None] + squares - 2 * x @ y.T
    limit = np.partition(apart, min(k, len(y)) - 1, 1)[:, min(k, len(y)) - 1] + 1e-12 * (squares.max() + (x ** 2).sum(1))
    row, at = np.nonzero(apart <= limit[:, None])
    score = np.sqrt(((x[row] - y[at]) ** 2).sum(1))
    order = np.lexsort((points["vec_id"].to_numpy()[at], score, row))
    row, at, score = row[order], at[order], score[order]
    near = np.arange(len(row)) - np.searchsorted(row, row) < k
    return pa.Table.from_arrays([queries["key"].take(pa.array(row[near])), pa.array(score[near]), points["ids"].take(pa.array(at[near]))], ["key", "score", "ids"])


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 10, vector: str = "embedding", list_size: int = 512, copies: int = 2, border: float = 1.15,
                       reach: float = 1.15, most_lists: int = 4096, sample: int = 32_768, degree: int = 16, block: int = 4096) -> DataFrame:
    """The ``k`` nearest vectors of every row for which ``is_query`` holds, by Euclidean distance.

    Lists hold about ``list_size`` vectors around a centre. A vector near a border stands in up to ``copies`` lists: those whose
    centres are at most ``border`` times as far as the nearest. A query searches all lists within ``reach`` times
    its nearest, and more if these hold less than ``k`` others. Distances are exact, and only lists that aren't
    searched can hide a neighbour; greater limits find more. Centres are fitted to a ``sample`` of the vectors
    and ``most_lists`` bounds their number, so that they fit in memory; all vectors are listed.

    Equal vectors are searched once, whatever their number: their ``k`` + 1 smallest ids are all that a
    result can need. Long lists, and many queries of one list, are split into blocks of ``block``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and the distance ``score``. Equal distances are ranked by id, and if there
    are fewer vectors than ``k``, all are returned. Rows without an id, and vectors that are null, zero, hold
    null or non-finite entries or have another length than most, take no part. Rows of equal id and vector
    count once. An empty table gives no rows.
    """
    usable = usable_vectors(rows, vector).where(F.exists("vector", lambda c: c != 0)).where("vec_id is not null")
    keyed = usable.select("vec_id", "vector", F.struct(F.xxhash64("vector").alias("a"), F.hash("vector").alias("b")).alias("key"))
    smallest = F.dense_rank().over(Window.partitionBy("key").orderBy("vec_id"))
    points = stored(keyed.withColumn("nth", smallest).where(F.col("nth") <= k + 1).groupBy("key").agg(
        F.first("vector").alias("vector"), F.array_sort(F.collect_set("vec_id")).alias("ids")).withColumn("vec_id", F.get("ids", F.lit(0))), "points")
    lists = rows.sparkSession.sparkContext.broadcast(fitted_lists(points, list_size, most_lists, sample, degree))
    as_vector = points.schema["vector"].dataType.simpleString()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The lists of each vector; ``first`` marks the nearest."""
        for some in in_slices(batches):
            far = distances_near(matrix(some["vector"]).astype(np.float64), lists.value, border, copies)
            order = np.argsort(far, 1, kind="stable")[:, :copies]
            far = np.take_along_axis(far, order, 1)
            row, place = np.nonzero(far <= far[:, :1] * border)
            some = some.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(order[row, place].astype(np.int32)), pa.array(place == 0), *some.columns], ["list", "first", *some.schema.names])

    postings = stored(points.select("vec_id", "vector", "ids").mapInArrow(
        listed, f"list int, first boolean, vec_id long, vector {as_vector}, ids array<long>"), "postings")
    lengths = postings.groupBy("list").agg(F.count("*").alias("n"), F.count_if("first").alias("own"))
    own = np.zeros(len(lists.value.centres), np.int64)
    for r in lengths.collect():
        own[r.list] = r.own

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The lists that each query searches."""
        for some in in_slices(batches):
            x = matrix(some["vector"]).astype(np.float64)
            far = distances_near(x, lists.value, reach, copies)
            short = np.where(np.isfinite(far), own, 0).sum(1) <= k
            far[short] = np.sqrt(((x[short][:, None] - lists.value.centres) ** 2).sum(2))
            order = np.argsort(far, 1, kind="stable")
            far, before = np.take_along_axis(far, order, 1), np.cumsum(own[order], 1) - own[order]
            row, place = np.nonzero(((far <= far[:, :1] * reach) | (before <= k)) & np.isfinite(far))
            some = some.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(order[row, place].astype(np.int32)), *some.columns], ["list", *some.schema.names])

    asked = keyed.where(is_query).select(F.col("vec_id").alias("query_id"), "key").distinct()
    probes = stored(points.join(asked.select("key").distinct(), "key", "left_semi").select("key", "vector").mapInArrow(
        probed, f"list int, key struct<a: long, b: int>, vector {as_vector}"), "probes")
    split = lengths.join(probes.groupBy("list").agg(F.count("*").alias("asked")), "list").select(
        "list", F.ceil(F.col("n") / block).alias("blocks"), F.ceil(F.col("asked") / block).alias("turns"))
    split = F.broadcast(split)  # one row for each list, at most ``most_lists``
    cells = ["list", "block", "turn"]
    sought = postings.join(split, "list").select("*", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"), F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"))
    asking = probes.join(split, "list").select("*", F.pmod(F.xxhash64("key"), "turns").alias("turn"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    found = sought.select(*cells, "vec_id", "vector", "ids").groupBy(*cells).cogroup(asking.select(*cells, "key", "vector").groupBy(*cells)).applyInArrow(
        lambda left, right: searched(left, right, k + 1), "key struct<a: long, b: int>, score double, ids array<long>")

    pairs = found.select("key", "score", F.explode("ids").alias("vec_id"))
    place = F.dense_rank().over(Window.partitionBy("key").orderBy("score", "vec_id"))
    nearest = pairs.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("key").agg(F.array_sort(F.collect_set(F.struct("score", "vec_id"))).alias("nearest"))
    others = F.slice(F.filter("nearest", lambda p: p.vec_id != F.col("query_id")), 1, k)
    return asked.join(nearest, "key").select("query_id", F.posexplode(others).alias("rank", "near")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "near.vec_id", "near.score")


def neighbours_of_hundredths(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest of every stored embedding whose id is divisible by 100."""
    return nearest_neighbours(spark.read.parquet(table_path(base_dir, "embeddings")), F.col("vec_id") % 100 == 0)
