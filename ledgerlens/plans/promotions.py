"""Whether promotions bring guests back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.store import stored
from ledgerlens.plans import pos
from ledgerlens.plans.customers import DELIVERED, customers, identifiers

DEFAULT_AS_OF = "2025-01-01"
LAST_NUMBER = 10


def promo_return_lift(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """How many return within ``days`` of a visit with each kind of promotion, against visits without one.

    Regulars return more often than new guests, and promotions don't reach both alike. So each visit is
    compared with visits of the same number in their customers' history (10 and later as one).
    """
    orders = pos.orders(spark, base_dir)
    visits = identifiers(orders.where(F.col("status") == DELIVERED)).select(
        F.col("id").alias("order_id"), "created_at", F.coalesce("user", "email").alias("identifier"))
    visits = visits.join(customers(orders.select("user_id", "receipt_email")), "identifier")
    history = Window.partitionBy("customer_id").orderBy("created_at", "order_id")
    window = F.expr(f"INTERVAL {int(days) * 24} HOURS")
    visits = visits.select(
        "order_id", "created_at", F.least(F.row_number().over(history), F.lit(LAST_NUMBER)).alias("number"),
        F.coalesce(F.lead("created_at").over(history) <= F.col("created_at") + window, F.lit(False)).cast("int").alias("returned"))
    measured = visits.where(F.col("created_at") <= F.lit(dt.datetime.fromisoformat(as_of)).cast("timestamp_ntz") - window)

    labels = pos.promo_category_label(spark, base_dir).where("promo_label is not null").select("order_id", "promo_label").distinct()
    labelled = stored(measured.join(labels, "order_id", "left").select("promo_label", "number", "returned"), "visits")
    usual = labelled.where("promo_label is null").groupBy("number").agg(F.avg("returned").alias("usual"))
    found = labelled.where("promo_label is not null").groupBy("promo_label", "number").agg(F.count("*").alias("n"), F.sum("returned").alias("returned"))
    compared = F.sum(F.when(F.col("usual").isNotNull(), F.col("n")))
    return found.join(usual, "number", "left").groupBy("promo_label").agg(
        F.sum("n").alias("visits"), F.sum("returned").alias("returned"), (F.sum("returned") / F.sum("n")).alias("return_rate"),
        (F.sum(F.col("n") * F.col("usual")) / compared).alias("expected_rate")).withColumn("lift", F.col("return_rate") - F.col("expected_rate"))
