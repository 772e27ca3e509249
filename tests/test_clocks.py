"""Clock helpers give the same results under any session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import clocks


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Asia/Kolkata"])
def test_zone_independent(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Made-up instants around a daylight-saving change in Chicago.
        rows = [(dt.datetime(2024, 3, 10, 1, 59, 59, 500000), dt.datetime(2024, 3, 10, 3, 0, 1)),
                (dt.datetime(1969, 12, 31, 23, 59, 59, 250000), dt.datetime(1970, 1, 1, 0, 0, 0))]
        df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
        got = df.select(clocks.second_boundaries(F.col("a"), F.col("b")).alias("s"),
                        clocks.month_start(F.col("a")).alias("m"),
                        clocks.hour_start(F.col("a")).alias("h"),
                        clocks.utc_to_local(F.col("a"), F.lit("America/Chicago")).alias("l")
                        ).collect()
        assert [r["s"] for r in got] == [3602, 1]
        assert got[0]["m"] == dt.datetime(2024, 3, 1)
        assert got[0]["h"] == dt.datetime(2024, 3, 10, 1)
        assert got[1]["h"] == dt.datetime(1969, 12, 31, 23)
        assert got[0]["l"] == dt.datetime(2024, 3, 9, 19, 59, 59, 500000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
