"""Row numbers from one global sort equal the per-group window row numbers."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import row_number_within


def test_row_number_within_matches_window(spark):
    # Made-up rows: three groups (one of them null, one holding most rows) with many
    # tied counts, so the order falls back to the value.
    rows = [("big", f"v{i:04d}", i % 7) for i in range(900)]
    rows += [("small", f"s{i}", i % 2) for i in range(40)]
    rows += [(None, f"n{i}", 1) for i in range(25)] + [("single", "x", 5)]
    df = spark.createDataFrame(rows, "g string, value string, n int")
    order = [F.desc("n"), F.asc_nulls_last("value")]
    prior = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = row_number_within(df, "g", order, "rank").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", prior)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))
                         .cast("bigint"))
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert len(got) == len(rows)
