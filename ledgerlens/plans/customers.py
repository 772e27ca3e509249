"""Who the restaurants' customers are, and how many come back.

One person may order with several logins and receipt addresses. Identifiers that occur on one
order belong to one customer, and so do those that a chain of orders connects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.clocks import month_of_date, month_start
from ledgerlens.functions.money import cents_to_money
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.store import stored
from ledgerlens.plans import pos

DEFAULT_AS_OF = "2025-01-01"
DELIVERED = 500


def email(column: str = "receipt_email") -> Column:
    """An address as it is compared: lower case, without white space around it; null if empty."""
    return F.nullif(F.regexp_replace(F.lower(column), r"(?U)^\s+|\s+$", ""), F.lit(""))


def identifiers(orders: DataFrame) -> DataFrame:
    """``orders`` with the columns ``user`` and ``email``: identifiers that say their kind, or null."""
    return orders.withColumns({"user": F.concat(F.lit("user:"), F.col("user_id").cast("string")), "email": F.concat(F.lit("email:"), email())})


def customers(orders: DataFrame) -> DataFrame:
    """``identifier`` (such as ``user:7``) and ``customer_id`` of all that occur in ``orders``.

    The customer's id is that of the smallest user, or else the smallest address.
    """
    seen = identifiers(orders)
    groups = connected_components(seen.where("user is not null and email is not null").select(F.col("user").alias("a"), F.col("email").alias("b")))
    every = seen.select(F.explode(F.array("user", "email")).alias("identifier")).where("identifier is not null").distinct()
    grouped = stored(every.join(groups.withColumnRenamed("node", "identifier"), "identifier", "left").select(
        "identifier", F.coalesce("component", "identifier").alias("group")), "identifiers")
    user = F.when(F.col("identifier").startswith("user:"), F.substring("identifier", 6, 20).cast("bigint"))
    named = grouped.groupBy("group").agg(F.min(user).alias("user"), F.min("identifier").alias("least")).select(
        "group", F.coalesce(F.concat(F.lit("user:"), F.col("user").cast("string")), "least").alias("customer_id"))
    return grouped.join(named, "group").select("identifier", "customer_id")


def customer_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user id and receipt address with its customer, and how many of each and of orders the customer has."""
    orders = pos.orders(spark, base_dir).select("user_id", "receipt_email")
    known = stored(customers(orders), "customers")
    placed = identifiers(orders).groupBy(F.coalesce("user", "email").alias("identifier")).agg(F.count("*").alias("n"))
    is_user = F.col("identifier").startswith("user:")
    sizes = known.join(placed, "identifier", "left").groupBy("customer_id").agg(
        F.count_if(is_user).alias("user_ids"), F.count_if(~is_user).alias("emails"), F.sum("n").alias("orders"))
    return known.join(sizes, "customer_id").select(
        F.when(is_user, "user").otherwise("email").alias("kind"), F.expr("substring(identifier, instr(identifier, ':') + 1)").alias("identifier"),
        "customer_id", "user_ids", "emails", "orders")


def customer_cohort_retention(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers by the month of their first delivered order, and what they order in each month since.

    Months in which nobody of a cohort returned have a row too, up to the month before ``as_of``.
    """
    orders = pos.orders(spark, base_dir)
    delivered = identifiers(orders.where((F.col("status") == DELIVERED) & (F.col("created_at") < month_of_date(as_of))))
    months = delivered.groupBy(F.coalesce("user", "email").alias("identifier"), month_start(F.col("created_at")).alias("month")).agg(
        F.count("*").alias("n"), F.sum("total").alias("cents"))
    months = stored(months.join(customers(orders.select("user_id", "receipt_email")), "identifier").groupBy("customer_id", "month").agg(
        F.sum("n").alias("n"), F.sum("cents").alias("cents")), "customer-months")
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    found = months.join(first, "customer_id").groupBy("cohort", "month").agg(
        F.count("*").alias("active"), F.sum("n").alias("orders"), F.sum("cents").alias("cents"))
    last = F.add_months(month_of_date(as_of).cast("date"), -1).cast("timestamp_ntz")
    spine = first.groupBy("cohort").agg(F.count("*").alias("cohort_size")).select(
        "*", F.posexplode(F.sequence("cohort", last, F.expr("INTERVAL 1 MONTH"))).alias("months_since", "month"))
    filled = spine.join(found, ["cohort", "month"], "left").na.fill(0, ["active", "orders", "cents"])
    return filled.select("cohort", "months_since", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"),
                         "orders", cents_to_money(F.col("cents")).alias("charged"))
