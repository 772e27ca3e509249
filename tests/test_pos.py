"""Point-of-sale per-order and per-line jobs against their reference SQL."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from ledgerlens.functions import classify


def test_item_categories(spark):
    """Made-up menu items, one for each category and some that nearly fit another."""
    rows = [("drink", None, "Iced Tea", "Cold Beverage"), ("drink", None, "Sprite", "Cold Beverage"), ("drink", None, "sprite", "Hot Beverage"),
            ("drink", None, None, "Hot Beverage"), ("side", None, "Pork BAO", "Bao"), ("side", None, "Glazed", "Donut"),
            ("entree", "bowl", "Chicken Soup", "Soups"), ("entree", None, "dumplings", "Potstickers/Dumplings"),
            ("entree", "bowl", "Salad", "Salad"), ("entree", "bowl", "Beef", "Bowl"), ("entree", None, "All Vegetable", "Bowl"),
            ("entree", "Breakfast", "Eggs", "Breakfast Bowl"), ("entree", None, "Eggs", "Unknown"), (None, "bowl", "Beef", "Unknown")]
    df = spark.createDataFrame(rows, "t string, s string, n string, want string")
    assert df.where(~classify.item_category(F.col("t"), F.col("s"), F.col("n")).eqNullSafe(F.col("want"))).collect() == []


def test_promo_labels(spark):
    """Made-up authorizations: category, code, amount, cap and the label they get."""
    rows = [(1200, "X", 5, None, "Third Party Delivery"), (1200, "CREWMEAL", 5, None, "Employee Discount"), (100, "X", 5, 1, "Marketing - Customer Success"),
            (100, "X", 5, 2, "Marketing"), (100, "X", 5, None, "Marketing"), (300, "X", 5, 1, "Testing"), (400, "X", 5, 1, "Employee Discount"),
            (999, "X", 5, 1, "Unknown"), (None, "X", 5, 1, "Unknown"), (100, None, 5, 1, None), (100, "X", 0, 1, None), (100, "X", None, 1, None)]
    df = spark.createDataFrame(rows, "c int, code string, amount long, cap int, want string")
    got = classify.promo_label(F.col("c"), F.col("code"), F.col("amount"), F.col("cap"), "CREWMEAL")
    assert df.where(~got.eqNullSafe(F.col("want"))).collect() == []
