"""What guests order together."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.store import stored
from ledgerlens.sources.tables import load_table


def basket_rules(baskets: DataFrame, min_share: float | str | Decimal, min_orders: int) -> DataFrame:
    """Rules from sets of ``items`` to one more item, for all sets that are in enough ``baskets``.

    Items of a basket must be distinct. ``min_share`` counts as the decimal that it is written as.
    """
    baskets = stored(baskets, "baskets")
    n = baskets.count()
    least = max(min_orders, math.ceil(Decimal(str(min_share)) * n), 1)
    if least > n:
        kind = baskets.schema["items"].dataType
        return baskets.sparkSession.createDataFrame([], f"antecedent {kind.simpleString()}, consequent {kind.elementType.simpleString()}, "
                                                    "orders bigint, confidence double, lift double")
    # The limit is rounded up from a share of the baskets; half a basket less keeps it at ``least``.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n).fit(baskets)
    sets = stored(model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("orders")), "item-sets")
    rules = sets.where(F.size("items") > 1).select("items", "orders", F.explode("items").alias("consequent")).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "orders")
    given = sets.select(F.col("items").alias("antecedent"), F.col("orders").alias("with_antecedent"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("orders").alias("with_consequent"))
    confidence = F.col("orders") / F.col("with_antecedent")
    return rules.join(given, "antecedent").join(single, "consequent").select(
        "antecedent", "consequent", "orders", confidence.alias("confidence"), (confidence / (F.col("with_consequent") / F.lit(n))).alias("lift"))


def item_basket_rules(spark: SparkSession, base_dir: str, min_share: float | str | Decimal = "0.001", min_orders: int = 5) -> DataFrame:
    """Which menu items are ordered together more often than chance."""
    lines = load_table(spark, base_dir, "pos_line_items")
    return basket_rules(lines.groupBy("order_id").agg(F.collect_set("item_id").alias("items")).select("items"), min_share, min_orders)
