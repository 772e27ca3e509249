"""Streaming rollups over arriving point-of-sale rows.

Both jobs read the raw table folder as a file stream with the declared schema, keep
aggregation state in the query's checkpoint (so a restart resumes without counting
anything twice) and upsert every micro-batch's changed groups into a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import codes
from ledgerlens.functions.clocks import EPOCH_NTZ, micros_between
from ledgerlens.functions.money import cents_to_money
from ledgerlens.session import job_folder
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.streaming.storage import upsert_partitions

LINE_LATENESS = "3 days"
HOUR_MICROS = 3_600_000_000


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """The rows arriving in ``<name>.parquet``, a single file or a folder of part files."""
    reader = spark.readStream.format("parquet").schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A file stream takes a single file only when its path is a pattern.
    return reader.load(f"{base_dir}/{name}.parque[t]")


def _run(agg: DataFrame, root: str, keys: list[str], partition_col: str, query_name: str,
         available_now: bool = True):
    target, staging = f"{root}/table", f"{root}/staging"

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, target, f"{staging}/batch={batch_id}", keys, partition_col)

    writer = (agg.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", f"{root}/checkpoint").queryName(query_name))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), target


def store_daily_orders_stream(orders: DataFrame) -> DataFrame:
    """Per store and UTC day: orders, charged value and cancellations.

    Order ids are unique in the source and the file stream reads each file exactly
    once, so a row count is the distinct-order count without unbounded id state.
    """
    return orders.groupBy("store_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").alias("_charged_cents"),
        F.count_if(F.col("status").isin(*codes.CANCELLED_STATUSES)).alias("cancelled"))


def streaming_store_daily_orders(spark: SparkSession, base_dir: str, run_id: str | None = None,
                                 files_per_trigger: int | None = None) -> DataFrame:
    root = job_folder(spark, "streaming_store_daily_orders", run_id)
    agg = store_daily_orders_stream(stream_table(spark, base_dir, "pos_orders",
                                                 files_per_trigger))
    agg = agg.withColumn("month", F.trunc("day", "month"))
    query, target = _run(agg, root, ["store_id", "day"], "month", f"store_daily_{id(root)}")
    query.awaitTermination()
    stored = spark.read.parquet(target)
    return stored.select("store_id", "day", "orders",
                         cents_to_money(F.col("_charged_cents")).alias("charged"), "cancelled")


def item_hourly_stream(lines: DataFrame, lateness: str = LINE_LATENESS) -> DataFrame:
    """Per item and UTC hour: distinct lines, their total and comped count.

    Exact repeats share id and created_at, so de-duplicating on id and hour under the
    watermark removes them with bounded state. Event time is the end of the line's hour; the
    watermark allows one hour more than ``lateness``, since the newest line's hour may end up to
    an hour after that line. So no line is dropped until ``lateness`` after its hour.
    """
    # Event time must be a zone-aware timestamp: take the zone-less clock's epoch
    # microseconds as UTC, so hours align whatever the session zone is.
    micros = micros_between(F.expr(EPOCH_NTZ), F.col("created_at"))
    end = F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)) + HOUR_MICROS)
    w = (lines.withColumn("_end", end)
         .withWatermark("_end", f"{lateness} 1 hour").dropDuplicates(["id", "_end"]))
    agg = w.groupBy("item_id", "_end").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("line_item_total"), F.lit(0)).alias("line_item_total_cents"),
        F.count_if(codes.is_true_loose(F.col("is_comped"))).alias("comped_lines"))
    hour = F.timestamp_add("MICROSECOND", F.unix_micros(F.col("_end")) - HOUR_MICROS, F.expr(EPOCH_NTZ))
    return agg.select("item_id", hour.alias("hour"),
                      "lines", "line_item_total_cents", "comped_lines")


def streaming_item_sales_by_hour(spark: SparkSession, base_dir: str, run_id: str | None = None,
                                 files_per_trigger: int | None = None) -> DataFrame:
    root = job_folder(spark, "streaming_item_sales_by_hour", run_id)
    agg = item_hourly_stream(stream_table(spark, base_dir, "pos_line_items", files_per_trigger))
    agg = agg.withColumn("month", F.trunc(F.to_date("hour"), "month"))
    query, target = _run(agg, root, ["item_id", "hour"], "month", f"item_hourly_{id(root)}")
    query.awaitTermination()
    return spark.read.parquet(target).select("item_id", "hour", "lines",
                                             "line_item_total_cents", "comped_lines")


STREAMING_STORE_DAILY_ORDERS_SQL = """
SELECT store_id, CAST(created_at AS DATE) AS day, count(DISTINCT id) AS orders,
       CAST(sum(total) / 100 AS DECIMAL(38,2)) AS charged,
       count(*) FILTER (WHERE status IN (700, 800)) AS cancelled
FROM pos_orders GROUP BY 1, 2
"""

STREAMING_ITEM_SALES_BY_HOUR_SQL = """
SELECT item_id, date_trunc('hour', created_at)::TIMESTAMP AS hour, count(*) AS lines,
       CAST(coalesce(sum(line_item_total), 0) AS BIGINT) AS line_item_total_cents,
       count(*) FILTER (WHERE lower(is_comped) = 'true') AS comped_lines
FROM (SELECT DISTINCT * FROM pos_line_items) GROUP BY 1, 2
"""
