"""How many orders each store will have in the coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.store import stored
from ledgerlens.plans import pos
from ledgerlens.session import job_folder

DEFAULT_FROM = "2024-12-04"
DAYS = 28
HALF_LIVES = (2, 4, 8, 16, 52)


def fit_store_demand(days: DataFrame, start: dt.date, held_out: int = DAYS, half_lives: tuple[int, ...] = HALF_LIVES) -> DataFrame:
    """The expected orders (``level``) of each store and weekday from ``start`` on.

    ``days`` holds the orders ``n`` of every store's days before ``start``. A level is the mean of the weekday's
    orders, where a day counts half as much as one ``half_life`` weeks later. Each store takes the half-life that
    would have forecast its last ``held_out`` days best; equals and new stores take the longest.
    """
    tested = start - dt.timedelta(days=held_out)
    tries = days.select("store_id", "day", "n", F.weekday("day").alias("weekday"), F.explode(F.array(*map(F.lit, half_lives))).alias("half_life"))
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(start), "day") / 7 / F.col("half_life"))
    before = F.when(F.col("day") < F.lit(tested), weight)
    levels = stored(tries.groupBy("store_id", "weekday", "half_life").agg(
        (F.sum(weight * F.col("n")) / F.sum(weight)).alias("level"), (F.sum(before * F.col("n")) / F.sum(before)).alias("earlier")), "demand-levels")
    errors = tries.where(F.col("day") >= F.lit(tested)).join(levels, ["store_id", "weekday", "half_life"]).groupBy("store_id", "half_life").agg(
        F.sum(F.pow(F.col("n") - F.coalesce("earlier", F.lit(0)), F.lit(2.0))).alias("error"))
    best = errors.groupBy("store_id").agg(F.min_by("half_life", F.struct("error", -F.col("half_life"))).alias("half_life"))
    return levels.join(best, ["store_id", "half_life"]).select("store_id", "weekday", "level", "half_life")


def store_demand_forecast(spark: SparkSession, base_dir: str, from_date: str | dt.date = DEFAULT_FROM, out_dir: str | None = None) -> DataFrame:
    """The ``forecast`` orders of each store for 28 days from ``from_date``, beside the ``actual`` ones.

    ``naive`` repeats the last week before. The fitted model is saved in ``out_dir``. It has a level for every weekday, 0 for
    one that a new store hasn't seen yet.
    """
    start = dt.date.fromisoformat(from_date) if isinstance(from_date, str) else from_date
    end = start + dt.timedelta(days=DAYS)
    orders = pos.orders(spark, base_dir).where(F.col("created_at") < F.lit(end))
    counts = stored(orders.groupBy("store_id", F.to_date("created_at").alias("day")).agg(F.count("*").alias("n")), "orders-per-day")
    stores = counts.where(F.col("day") < F.lit(start)).groupBy("store_id").agg(F.min("day").alias("opened"))

    def filled(first, last) -> DataFrame:
        days = stores.select("store_id", F.explode(F.sequence(first, F.lit(last))).alias("day"))
        return days.join(counts, ["store_id", "day"], "left").na.fill(0, ["n"])

    path = f"{out_dir or job_folder(spark, 'store_demand')}/model"
    fit_store_demand(filled(F.col("opened"), start - dt.timedelta(days=1)), start).write.mode("overwrite").parquet(path)
    last_week = counts.where(F.col("day").between(start - dt.timedelta(days=7), start - dt.timedelta(days=1))).select(
        "store_id", F.weekday("day").alias("weekday"), F.col("n").alias("naive"))
    coming = filled(F.lit(start), end - dt.timedelta(days=1)).withColumn("weekday", F.weekday("day"))
    return coming.join(spark.read.parquet(path), ["store_id", "weekday"], "left").join(last_week, ["store_id", "weekday"], "left").select(
        "store_id", "day", F.coalesce("level", F.lit(0.0)).alias("forecast"), F.col("n").alias("actual"), F.coalesce("naive", F.lit(0)).alias("naive"))
