"""Streams and incremental merges: final results equal batch recomputes, restarts
neither skip nor double count, and late or repeated rows are handled."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.streaming import pos_streams as ps
from tests.conftest import assert_same_rows, rows_of_spark


def test_store_daily_stream_matches_batch(spark, sf_dir):
    assert_same_rows(ps.streaming_store_daily_orders(spark, sf_dir),
                     ps.STREAMING_STORE_DAILY_ORDERS_SQL, sf_dir)


def test_item_hourly_stream_matches_batch(spark, odd_dir):
    assert_same_rows(ps.streaming_item_sales_by_hour(spark, odd_dir),
                     ps.STREAMING_ITEM_SALES_BY_HOUR_SQL, odd_dir)


def _line(i, order, item, ts, total, comped="false"):
    return (i, order, item, ts, comped, "false", total, total, 1, None)


def test_item_stream_late_and_repeated_rows_over_several_files(spark):
    """Made-up lines in three files: a repeat, a line two days late, upper-case flag."""
    folder = tempfile.mkdtemp(prefix="ledgerlens-lines-")
    t0 = dt.datetime(2024, 1, 5, 10, 15)
    files = [
        [_line(1, 10, 1001, t0, 100), _line(2, 10, 1002, t0, 250, "TRUE"), _line(5, 10, None, t0, 5)],
        [_line(3, 11, 1001, t0 + dt.timedelta(days=2), 300), _line(6, 10, None, t0, 7),
         _line(1, 10, 1001, t0, 100)],
        [_line(4, 12, 1001, t0 + dt.timedelta(minutes=20), 50)],
        [_line(7, 13, 1002, t0 + dt.timedelta(days=3, minutes=44), 1)],
        [_line(8, 13, 1001, t0 - dt.timedelta(minutes=15), 3)],
    ]
    for rows in files:
        (spark.createDataFrame(rows, SCHEMAS["pos_line_items"]).coalesce(1).write.mode("append")
         .parquet(os.path.join(folder, "pos_line_items.parquet")))
    out = ps.streaming_item_sales_by_hour(spark, folder, files_per_trigger=1)
    got = {(r["item_id"], r["hour"]): (r["lines"], r["line_item_total_cents"], r["comped_lines"])
           for r in out.collect()}
    hour = dt.datetime(2024, 1, 5, 10)
    assert got[(1001, hour)] == (3, 153, 0)
    assert got[(1002, hour)] == (1, 250, 1)
    assert got[(None, hour)] == (2, 12, 0)
    assert got[(1001, hour + dt.timedelta(days=2))] == (1, 300, 0)
    assert out.count() == len(got) == 5


def test_stream_restart_does_not_double_count(spark, sf_dir):
    run = uuid.uuid4().hex
    first = rows_of_spark(ps.streaming_store_daily_orders(spark, sf_dir, run_id=run))[1]
    again = rows_of_spark(ps.streaming_store_daily_orders(spark, sf_dir, run_id=run))[1]
    assert sorted(first, key=str) == sorted(again, key=str)
