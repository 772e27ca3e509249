"""Which accounts will book no shifts next month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.clocks import month_of_date
from ledgerlens.operators.keys import join_null_safe
from ledgerlens.operators.store import stored
from ledgerlens.plans.growth import DEFAULT_AS_OF, facility_month_spine
from ledgerlens.session import job_folder

MONTHS_BEFORE = 12
LARGEST_BAND = 6
WEIGHT = 20.0


def next_month(month: str = "month"):
    return F.add_months(F.col(month).cast("date"), 1).cast("timestamp_ntz")


def booked_months(spine: DataFrame) -> DataFrame:
    """The rows of ``spine`` with shifts, by the month after (``month``), with what predicts it and whether it had none.

    ``band`` is the power of two of the shifts, ``lately`` in how many of the two months before there were any.
    """
    history = Window.partitionBy("account", "segment").orderBy("month")
    before = sum((F.coalesce(F.lag("shifts", k).over(history) > 0, F.lit(False)).cast("int") for k in (1, 2)), F.lit(0))
    rows = spine.select("account", "segment", next_month().alias("month"), "shifts", before.alias("lately"), (F.lead("shifts").over(history) == 0).alias("churned"))
    return rows.where("shifts > 0").select("account", "segment", "month", F.least(F.floor(F.log2("shifts")), F.lit(LARGEST_BAND)).cast("int").alias("band"),
                                           "lately", "churned")


def churn_model(booked: DataFrame, as_of, weight: float = WEIGHT) -> DataFrame:
    """The ``probability`` of each ``band`` and ``lately`` in every ``month`` from a year before ``as_of`` on.

    It is the share that churned in all earlier months. Few examples are drawn towards the share of the band, and
    this to that of all accounts, each of which weighs as much as ``weight`` examples; without any it is 1/2.
    """
    counts = booked.groupBy("band", "lately", F.col("month").alias("known")).agg(F.count("churned").alias("n"), F.count_if("churned").alias("lost"))
    cells = counts.select("band", "lately").distinct().select("*", F.explode(F.sequence(
        F.add_months(month_of_date(as_of).cast("date"), -MONTHS_BEFORE), month_of_date(as_of).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    # At most 21 cells in each month.
    sums = cells.join(counts, ["band", "lately"]).groupBy("month", "band", "lately").agg(
        *[F.sum(F.when(F.col("known") < F.col("month"), F.col(c)).otherwise(0)).alias(c) for c in ("n", "lost")])
    total, band = Window.partitionBy("month"), Window.partitionBy("month", "band")
    share = (F.sum("lost").over(total) + 0.5) / (F.sum("n").over(total) + 1)
    share = (F.sum("lost").over(band) + weight * share) / (F.sum("n").over(band) + weight)
    return sums.select(F.col("month").cast("timestamp_ntz").alias("month"), "band", "lately", "n", "lost",
                       ((F.col("lost") + weight * share) / (F.col("n") + weight)).alias("probability"))


def facility_churn_risk(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The chance that an account with shifts in the last month has none in ``month``, for the coming month and a year back.

    Each month is predicted from earlier ones only, so ``churned`` shows how far to trust the coming one. The
    models are saved in ``out_dir``, by month.
    """
    booked = stored(booked_months(facility_month_spine(spark, base_dir, as_of)), "booked-months")
    path = f"{out_dir or job_folder(spark, 'facility_churn')}/model"
    churn_model(booked, as_of).write.mode("overwrite").parquet(path)
    return join_null_safe(booked, spark.read.parquet(path), ["month", "band", "lately"]).select("month", "account", "segment", "probability", "churned")
