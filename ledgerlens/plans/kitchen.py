"""How busy the restaurants' kitchens are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.clocks import hour_start, micros_between
from ledgerlens.plans import pos

HOUR = 3_600_000_000


def kitchen_load_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders in work per store and UTC hour: how many start, the most at once, the mean, and how long they take.

    An order is in work from its start until just before it is served. It is cut at full hours, so every hour of a
    store is worked out by itself: starts count 1, ends -1, and the greatest running sum is the peak.
    """
    work = pos.orders(spark, base_dir).where("served_at > started_at").select("store_id", "started_at", "served_at")
    first, last = hour_start(F.col("started_at")), hour_start(F.col("served_at") - F.expr("INTERVAL '0.000001' SECOND"))
    parts = work.select("*", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    begin, end = F.greatest("started_at", "hour"), F.least("served_at", F.col("hour") + F.expr("INTERVAL 1 HOUR"))
    is_first = F.col("hour") == first
    sums = parts.groupBy("store_id", "hour").agg(
        F.count_if(is_first).alias("started"), (F.sum(micros_between(begin, end)) / HOUR).alias("mean_in_work"),
        (F.sum(F.when(is_first, micros_between(F.col("started_at"), F.col("served_at")))) / F.nullif(F.count_if(is_first), F.lit(0)) / 1_000_000).alias("avg_seconds"))
    changes = parts.select("store_id", "hour", F.inline(F.array(
        F.struct(begin.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change"))))).groupBy(
        "store_id", "hour", "at").agg(F.sum("change").alias("change"))
    at_once = F.sum("change").over(Window.partitionBy("store_id", "hour").orderBy("at"))
    peaks = changes.withColumn("at_once", at_once).groupBy("store_id", "hour").agg(F.max("at_once").alias("peak"))
    return sums.join(peaks, ["store_id", "hour"]).select("store_id", "hour", "started", "peak", "mean_in_work", "avg_seconds")


KITCHEN_LOAD_BY_HOUR_SQL = """
WITH work AS (SELECT id, store_id, started_at, served_at FROM pos_orders WHERE served_at > started_at),
parts AS (SELECT *, unnest(generate_series(date_trunc('hour', started_at)::TIMESTAMP,
                    date_trunc('hour', served_at - INTERVAL 1 MICROSECOND)::TIMESTAMP, INTERVAL 1 HOUR)) AS hour FROM work),
cut AS (SELECT *, greatest(started_at, hour) AS b, least(served_at, hour + INTERVAL 1 HOUR) AS e FROM parts),
at_once AS (SELECT x.store_id, x.hour, x.id, count(*) AS n FROM cut x JOIN cut y
            ON x.store_id = y.store_id AND x.hour = y.hour AND y.b <= x.b AND x.b < y.e GROUP BY ALL),
peaks AS (SELECT store_id, hour, max(n) AS peak FROM at_once GROUP BY ALL)
SELECT store_id, hour, count(*) FILTER (started_at >= hour) AS started, any_value(peak) AS peak,
       sum(epoch_us(e) - epoch_us(b)) / 3600e6 AS mean_in_work,
       avg(epoch_us(served_at) - epoch_us(started_at)) FILTER (started_at >= hour) / 1e6 AS avg_seconds
FROM cut JOIN peaks USING (store_id, hour) GROUP BY ALL
"""
