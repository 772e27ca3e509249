"""What price changes on the menu did to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import cents_to_money
from ledgerlens.operators.dimensions import bounded_broadcast
from ledgerlens.operators.store import stored
from ledgerlens.plans import pos


def price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The versions of menu items whose price differs from that of the version before."""
    before = F.lag("price").over(Window.partitionBy("id").orderBy("effective_date", "version_id"))
    return pos.menu(spark, base_dir, "item").withColumn("old_price", before).where("old_price != price").select(
        "version_id", F.col("id").alias("item_id"), F.col("effective_date").alias("changed_at"), "old_price", F.col("price").alias("new_price"))


def menu_price_change_effect(spark: SparkSession, base_dir: str, days: int = 28) -> DataFrame:
    """Each price change with the item's share of sold lines and its net sales in the ``days`` before and after.

    All periods begin and end at a few instants. Sales are summed per item between two of these, and a
    period is a run of such slices: sales are read once, however many changes there are.
    """
    length = F.expr(f"INTERVAL {int(days) * 24} HOURS")
    changes = stored(price_changes(spark, base_dir), "price-changes")
    instants = changes.select(F.explode(F.array(F.col("changed_at") - length, "changed_at", F.col("changed_at") + length)).alias("begin")).distinct()
    # The slices that touch a day, so that a line is compared with these only.
    slices = instants.withColumn("end", F.lead("begin").over(Window.orderBy("begin"))).where("end is not null").withColumn(
        "day", F.explode(F.sequence(F.to_date("begin"), F.to_date("end"))))
    sold = pos.lines_with_channel(spark, base_dir).select("item_id", "created_at", "net_sales_cents", F.to_date("created_at").alias("day"))
    within = (F.col("created_at") >= F.col("begin")) & (F.col("created_at") < F.col("end"))
    sales = stored(sold.join(bounded_broadcast(stored(slices, "slices")), "day").where(within).groupBy("begin", "item_id").agg(
        F.count("*").alias("lines"), F.sum("net_sales_cents").alias("cents")), "sales-by-slice")
    everything = sales.groupBy("begin").agg(F.sum("lines").alias("all_lines"))

    periods = changes.select("version_id", "item_id", F.inline(F.array(
        F.struct(F.lit("before").alias("period"), (F.col("changed_at") - length).alias("from"), F.col("changed_at").alias("to")),
        F.struct(F.lit("after").alias("period"), F.col("changed_at").alias("from"), (F.col("changed_at") + length).alias("to")))))
    covered = periods.join(F.broadcast(instants), F.col("begin").between(F.col("from"), F.col("to")) & (F.col("begin") < F.col("to")))
    summed = covered.join(everything, "begin", "left").join(sales, ["begin", "item_id"], "left").groupBy("version_id").pivot("period", ["before", "after"]).agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"), F.sum("all_lines").alias("all"), F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"))
    shares = {f"share_{p}": F.col(f"{p}_lines") / F.nullif(F.col(f"{p}_all"), F.lit(0)) for p in ("before", "after")}
    change = F.col("share_after") / F.nullif(F.col("share_before"), F.lit(0.0)) - 1
    return changes.join(summed, "version_id").withColumns(shares).select(
        "version_id", "item_id", "changed_at", "old_price", "new_price", F.col("before_lines").alias("lines_before"), F.col("after_lines").alias("lines_after"),
        "share_before", "share_after", cents_to_money(F.col("before_cents")).alias("net_sales_before"), cents_to_money(F.col("after_cents")).alias("net_sales_after"),
        (change / (F.col("new_price") / F.nullif(F.col("old_price"), F.lit(0)) - 1)).alias("elasticity"))


MENU_PRICE_CHANGE_EFFECT_SQL = "WITH " + pos.CHANNEL_CTE + """,
versions AS (SELECT *, lag(price) OVER (PARTITION BY id ORDER BY effective_date, version_id) AS old_price
             FROM menu_versions WHERE kind = 'item'),
changes AS (SELECT version_id, id AS item_id, effective_date AS changed_at, old_price, price AS new_price FROM versions WHERE old_price != price),
sold AS (SELECT item_id, created_at, CASE WHEN order_channel = 'delivery' THEN coalesce(gross_total, 0) WHEN is_refunded = 'true' THEN 0
                                          ELSE coalesce(line_item_total, 0) END AS cents
         FROM (SELECT DISTINCT * FROM pos_line_items) JOIN ch USING (order_id)),
placed AS (SELECT c.*, s.cents, s.item_id = c.item_id AS i, s.created_at >= changed_at - INTERVAL 28 DAY AND s.created_at < changed_at AS b,
                  s.created_at >= changed_at AND s.created_at < changed_at + INTERVAL 28 DAY AS a FROM changes c, sold s)
SELECT version_id, item_id, changed_at, old_price, new_price, count(*) FILTER (b AND i) AS lines_before, count(*) FILTER (a AND i) AS lines_after,
       lines_before / nullif(count(*) FILTER (b), 0) AS share_before, lines_after / nullif(count(*) FILTER (a), 0) AS share_after,
       CAST(coalesce(sum(cents) FILTER (b AND i), 0) / 100 AS DECIMAL(38,2)) AS net_sales_before,
       CAST(coalesce(sum(cents) FILTER (a AND i), 0) / 100 AS DECIMAL(38,2)) AS net_sales_after,
       (share_after / nullif(share_before, 0) - 1) / (new_price / nullif(old_price, 0) - 1) AS elasticity
FROM placed GROUP BY version_id, item_id, changed_at, old_price, new_price
"""
