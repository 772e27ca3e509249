"""Restaurants that customers haven't tried yet and would probably order from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.store import stored
from ledgerlens.session import job_folder
from ledgerlens.sources.tables import load_table

WEIGHT = 20.0
NEIGHBOURS = 100


def fit_restaurants(tried: DataFrame, path: str, weight: float = WEIGHT, neighbours: int = NEIGHBOURS) -> tuple[DataFrame, DataFrame]:
    """Learn from ``tried`` (distinct ``customer_id``, ``restaurant_name``) what is ordered by the same people.

    Saves two tables below ``path``: each restaurant's ``popularity`` (the share of customers) and, for the ``neighbours`` with
    which it shares most customers, the chance ``also`` that one of its customers orders there too. It is drawn
    towards popularity, which weighs as much as ``weight`` customers; ``base`` is the part that popularity has in it.
    """
    customers = tried.select("customer_id").distinct().count()
    popular = tried.groupBy("restaurant_name").agg(F.count("*").alias("n")).select(
        "restaurant_name", "n", (F.col("n") / F.lit(max(customers, 1))).alias("popularity"), (weight / (F.col("n") + weight)).alias("base"))
    popular.write.mode("overwrite").parquet(f"{path}/restaurants")
    popular = tried.sparkSession.read.parquet(f"{path}/restaurants")
    both = tried.join(tried.select("customer_id", F.col("restaurant_name").alias("other")), "customer_id").where("restaurant_name != other")
    shared = both.groupBy("restaurant_name", "other").agg(F.count("*").alias("shared"))
    place = F.row_number().over(Window.partitionBy("restaurant_name").orderBy(F.desc("shared"), "other"))
    (shared.withColumn("place", place).where(F.col("place") <= neighbours).join(popular, "restaurant_name")
     .select("restaurant_name", "other", (F.col("shared") / (F.col("n") + weight)).alias("also")).write.mode("overwrite").parquet(f"{path}/neighbours"))
    return popular, tried.sparkSession.read.parquet(f"{path}/neighbours")


def suggest(tried: DataFrame, popular: DataFrame, neighbours: DataFrame, k: int) -> DataFrame:
    """The ``k`` likeliest restaurants of every customer that aren't in ``tried``, all if there are fewer.

    A restaurant scores the sum, over those that the customer tried, of the chance that their customers order there.
    ``popular`` holds all restaurants. Equal scores are ranked by name.
    """
    history = tried.join(popular.select("restaurant_name", "base"), "restaurant_name").groupBy("customer_id").agg(F.count("*").alias("size"), F.sum("base").alias("base"))
    most = history.agg(F.max("size")).first()[0] or 0
    # Among so many of the most popular, each customer has k untried ones; the list is as long as the longest history and k.
    top = [r[0] for r in popular.orderBy(F.desc("popularity"), "restaurant_name").limit(k + most).select("restaurant_name").collect()]
    fallback = history.select("customer_id", F.explode(F.slice(F.array(*map(F.lit, top)).cast("array<string>"), F.lit(1), F.col("size") + k)).alias("restaurant_name"), F.lit(0.0).alias("also"))
    near = tried.join(neighbours, "restaurant_name").select("customer_id", F.col("other").alias("restaurant_name"), "also")
    scored = near.unionByName(fallback).groupBy("customer_id", "restaurant_name").agg(F.sum("also").alias("also")).join(
        tried, ["customer_id", "restaurant_name"], "left_anti").join(popular.select("restaurant_name", "popularity"), "restaurant_name").join(history, "customer_id")
    # Sums may differ in their last digits with the order of rows.
    score = F.round(F.col("also") + F.col("base") * F.col("popularity"), 12)
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "restaurant_name"))
    return scored.withColumn("score", score).withColumn("rank", rank).where(F.col("rank") <= k).select("customer_id", "rank", "restaurant_name")


def restaurant_recommendations(spark: SparkSession, base_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Suggestions learned without each customer's newest restaurant, and whether they name it (``came_true``).

    Those for use in the app are learned from all orders and written to ``suggestions`` below ``out_dir``, beside
    their ``model``.
    """
    root = out_dir or job_folder(spark, "restaurant_recommendations")
    first = load_table(spark, base_dir, "food_orders").groupBy("customer_id", "restaurant_name").agg(F.min("order_id").alias("first"))
    tried = stored(first, "tried-restaurants")
    suggest(tried.drop("first"), *fit_restaurants(tried.drop("first"), f"{root}/model"), k).write.mode("overwrite").parquet(f"{root}/suggestions")

    newest = tried.groupBy("customer_id").agg(F.max_by("restaurant_name", "first").alias("newest"), F.count("*").alias("n")).where("n > 1").drop("n")
    known = stored(tried.join(newest, "customer_id", "left").where("newest is null or restaurant_name != newest").select("customer_id", "restaurant_name"), "known-restaurants")
    popular, neighbours = fit_restaurants(known, f"{root}/tested_model")
    unseen = tried.select("restaurant_name").distinct().join(popular, "restaurant_name", "left_anti").select(
        "restaurant_name", F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("popularity"), F.lit(1.0).alias("base"))
    found = suggest(known, stored(popular.unionByName(unseen), "all-restaurants"), neighbours, k)
    return found.join(newest, "customer_id", "left").select(
        "customer_id", "rank", "restaurant_name", F.coalesce(F.col("restaurant_name") == F.col("newest"), F.lit(False)).alias("came_true"))
