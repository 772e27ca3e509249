"""Order and line fact tables of the restaurants, and the reports that read them.

``order_facts`` has one row per delivered order: lines, refunds and repeats are rolled up
per order before any join, and one promo authorization and one saved card are chosen, so
no join multiplies money. The columns are those that the reports need; ``ORDER_FACTS`` and
``LINE_FACTS`` declare their types. Every report reads stored facts if it is given them, and
else builds the facts of its own window only.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import classify, codes
from ledgerlens.functions.clocks import as_column, daypart, month_of_date, utc_to_fixed_minus_6
from ledgerlens.functions.money import cents_to_money
from ledgerlens.operators.dimensions import effective_join, first_by_order, resolve_versions
from ledgerlens.operators.running import running_count
from ledgerlens.operators.store import stored
from ledgerlens.plans import pos
from ledgerlens.session import job_folder
from ledgerlens.sources.tables import load_table
from ledgerlens.streaming.storage import publish

DEFAULT_AS_OF = "2025-01-01"
DEFAULT_FLOOR_DATE = "2017-11-27"

MONEY = "decimal(38,2)"
ORDER_FACTS = {
    "order_id": "bigint", "status": "string", "channel": "string",
    # where and when, by the store's clock
    "store_id": "bigint", "store": "string", "city": "string", "ordered_at": "timestamp_ntz",
    "served_at": "timestamp_ntz", "delivered_at": "timestamp_ntz", "delivered_on": "date",
    "daypart": "string", "seconds_to_serve": "bigint", "seconds_off_estimate": "bigint",
    # who, and how they paid
    "account": "string", "note": "string", "card": "string", "processor": "string",
    "promo_code": "string", "promo": "string", "by_employee": "boolean", "is_test": "boolean",
    # what
    "food": "bigint", "drinks": "bigint", "free_waters": "bigint", "repeats": "bigint", "has_comp": "boolean",
    # money: charged is what was paid before refunds
    "charged": MONEY, "refunded": MONEY, "promo_paid": MONEY, "tax": MONEY, "food_gross": MONEY,
    "drink_gross": MONEY, "food_net": MONEY, "drink_net": MONEY, "net_sales": MONEY, "list_price": MONEY,
    "unreconciled": MONEY, "is_finance": "boolean",
}
LINE_FACTS = {
    "line_item_id": "bigint", "order_id": "bigint", "store_id": "bigint", "delivered_on": "date",
    "account": "string", "nth_of_account": "bigint", "repeats_order": "bigint",
    "item_id": "bigint", "item": "string", "category": "string", "is_comped": "boolean",
    "net_sales": MONEY, "tax": MONEY,
    "visit": "int", "receipt_rating": "int", "food_score": "int", "ordering_score": "int", "store_score": "int",
}


def typed(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Exactly the declared columns, in their order and types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])


def day(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def line_money(spark: SparkSession, base_dir: str, order_ids: DataFrame | None = None) -> DataFrame:
    """Per order (``id``): what was ordered, and its money in cents.

    Net sales depend on the order's channel, which the lines don't know: both variants are
    summed, ``at_*`` for a delivery and ``in_*`` for other orders.
    """
    lines = pos.line_totals(spark, base_dir, how="left", resolved=True, order_ids=order_ids)
    kinds = {"food": F.col("item_type").isin("entree", "side"), "drink": F.col("item_type") == "drink", "all": F.lit(True)}
    gross = F.coalesce("gross_total", F.lit(0))
    paths = {
        "gross": gross,
        "at": pos.net_sales_cents(F.lit("delivery"), F.col("is_refunded"), F.col("gross_total"), F.col("line_item_total")),
        "in": pos.net_sales_cents(F.lit("store"), F.col("is_refunded"), F.col("gross_total"), F.col("line_item_total")),
    }
    return lines.groupBy(F.col("order_id").alias("id")).agg(
        *[F.sum(F.when(is_kind, cents)).alias(f"{path}_{kind}") for kind, is_kind in kinds.items() for path, cents in paths.items()],
        *[F.count_if(kinds[kind]).alias(name) for kind, name in (("food", "food"), ("drink", "drinks"))],
        F.count_if(F.lower(F.trim("name")) == classify.FREE_WATER_NAME).alias("free_waters"),
        F.sum("item_total").alias("list_cents"), F.max(codes.is_true_loose(F.col("is_comped"))).alias("has_comp"))


def promo_of_order(spark: SparkSession, base_dir: str, employee_code: str = pos.EMPLOYEE_CODE) -> DataFrame:
    """One authorization per order (``id``) and user: the largest redemption, then the least id."""
    labels = pos.promo_labels(spark, base_dir, employee_code).where("user_id is not null")
    return first_by_order(labels.withColumnRenamed("order_id", "of_order"), ["of_order", "user_id"],
                          [-F.coalesce("redemption_amount", F.lit(0)), F.col("id")],
                          ["redemption_amount", "promo_code", "promo_label", "is_employee", "is_test_order"]
                          ).withColumnRenamed("of_order", "id")


def card_of_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """The brand of each user's earliest saved card."""
    cards = load_table(spark, base_dir, "user_funds").withColumn("card", codes.card_type(F.col("cc_type")))
    return first_by_order(cards, ["user_id"], [F.col("created_at"), F.col("id")], ["card"])


def order_facts(spark: SparkSession, base_dir: str, floor_date=DEFAULT_FLOOR_DATE,
                employee_code: str = pos.EMPLOYEE_CODE, delivered: tuple[dt.date, dt.date] | None = None,
                scope: DataFrame | None = None) -> DataFrame:
    """One row per order delivered on or after ``floor_date``, by the store's clock.

    ``delivered`` (first and last day) or ``scope`` (a frame of ``order_id``) restrict the orders
    first; lines and refunds of other orders are then left out before they are rolled up. The
    raw delivery time is tested too, a day wider than any zone needs, so that the scan can
    skip what lies outside.
    """
    orders = pos.orders_with_store(spark, base_dir)
    on = F.to_date("delivered_at_local")
    if floor_date is not None:
        orders = orders.where(on >= as_column(floor_date))
    if delivered is not None:
        first, last = delivered
        orders = orders.where(on.between(first, last) & (F.col("delivered_at") >= F.lit(first - dt.timedelta(days=1)))
                              & (F.col("delivered_at") < F.lit(last + dt.timedelta(days=2))))
    if scope is not None:
        orders = orders.join(scope.select(F.col("order_id").alias("id")), "id", "left_semi")
    kept = None if delivered is None and scope is None else orders.select(F.col("id").alias("order_id"))

    # Guests have no user id; the second key spreads them over the tasks of the join.
    spread = F.when(F.col("user_id").isNull(), F.pmod("id", F.lit(1000))).otherwise(0)
    cards = card_of_user(spark, base_dir).withColumn("spread", F.lit(0).cast("bigint"))
    refunds = pos.refund_rollup(spark, base_dir, kept).withColumnRenamed("order_id", "id")
    repeats = pos.reorder_rollup(pos.repeating_lines(spark, base_dir)).withColumnRenamed("order_id", "id")
    facts = (pos.with_order_channel(orders, pos.delivery_flags(spark, base_dir, employee_code))
             .withColumns(pos.fulfillment_columns()).withColumn("spread", spread.cast("bigint"))
             # Joins by the order's id come last: they share one shuffle, and earlier ones move fewer columns.
             .join(cards, ["user_id", "spread"], "left").join(promo_of_order(spark, base_dir, employee_code), ["id", "user_id"], "left")
             .join(line_money(spark, base_dir, kept), "id", "left").join(refunds, "id", "left").join(repeats, "id", "left"))

    def cents(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    def net(kind: str) -> Column:
        return cents_to_money(F.when(F.col("order_channel") == "delivery", cents(f"at_{kind}")).otherwise(cents(f"in_{kind}")))

    paid, tax = F.col("total") + cents("_refund_cents"), F.col("total_taxes") + cents("_refund_tax_cents")
    no = F.lit(False)
    facts = facts.select(
        F.col("id").alias("order_id"), codes.order_status(F.col("status")).alias("status"), F.col("order_channel").alias("channel"),
        "store_id", F.col("store_address").alias("store"), F.col("store_locality").alias("city"),
        F.col("created_at_local").alias("ordered_at"), F.col("served_at_local").alias("served_at"),
        F.col("delivered_at_local").alias("delivered_at"), on.alias("delivered_on"),
        daypart(F.col("delivered_at_local"), F.col("delivered_at"), F.col("scheduled_to_fire_at")).alias("daypart"),
        F.col("fulfillment_time").alias("seconds_to_serve"), F.col("absolute_eta_error").alias("seconds_off_estimate"),
        F.coalesce("receipt_email", F.col("user_id").cast("string")).alias("account"), F.col("notes").alias("note"),
        "card", codes.processor(F.col("payment_processor")).alias("processor"), "promo_code", F.col("promo_label").alias("promo"),
        F.coalesce("is_employee", no).alias("by_employee"), F.coalesce("is_test_order", no).alias("is_test"),
        *[cents(c).alias(c) for c in ("food", "drinks", "free_waters")], cents("reorder_lines").alias("repeats"),
        F.coalesce("has_comp", no).alias("has_comp"),
        cents_to_money(paid).alias("charged"), cents_to_money(cents("_refund_cents")).alias("refunded"),
        cents_to_money(cents("redemption_amount")).alias("promo_paid"), cents_to_money(tax).alias("tax"),
        cents_to_money(cents("gross_food")).alias("food_gross"), cents_to_money(cents("gross_drink")).alias("drink_gross"),
        net("food").alias("food_net"), net("drink").alias("drink_net"), net("all").alias("net_sales"),
        cents_to_money(cents("list_cents")).alias("list_price"),
        cents_to_money(paid + cents("redemption_amount") - cents("gross_food") - cents("gross_drink") - tax).alias("unreconciled"))
    return typed(facts.withColumn("is_finance", finance_rule()), ORDER_FACTS)


def finance_rule() -> Column:
    """Finance revenue: delivered, charged, not an employee's, nothing comped, paid by a known card."""
    return F.coalesce((F.col("status") == "delivered to customer") & (F.col("charged") > 0) & ~F.col("by_employee")
                      & ~F.col("has_comp") & F.col("processor").isNotNull() & (F.col("card") != codes.UNKNOWN_CARD), F.lit(False))


def by_day(df: DataFrame) -> DataFrame:
    """The layout of fact tables: files sorted so that scans can skip days and stores."""
    return df.sortWithinPartitions("delivered_on", "store_id")


def write_fact_table(df: DataFrame, path: str) -> None:
    """Full refresh of a fact table."""
    df.write.mode("overwrite").parquet(path)


def pos_order_facts_load(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         floor_date=DEFAULT_FLOOR_DATE, employee_code: str = pos.EMPLOYEE_CODE) -> DataFrame:
    """Nightly full refresh of the order-fact table; returns the stored table."""
    path = f"{out_dir or job_folder(spark, 'pos_order_facts')}/order_facts"
    write_fact_table(by_day(order_facts(spark, base_dir, floor_date, employee_code)), path)
    return spark.read.parquet(path)


def order_checksum_reconciliation(spark: SparkSession, base_dir: str, floor_date=DEFAULT_FLOOR_DATE,
                                  facts: DataFrame | None = None) -> DataFrame:
    """Orders where what was paid and promoted differs from revenue and tax, for review."""
    facts = facts if facts is not None else order_facts(spark, base_dir, floor_date)
    return facts.where("unreconciled != 0").select(
        "order_id", "store_id", "delivered_on", "status", "channel", "charged", "promo_paid", "food_gross",
        "drink_gross", "tax", "unreconciled")


def finance_order_flag(spark: SparkSession, base_dir: str, floor_date=DEFAULT_FLOOR_DATE,
                       facts: DataFrame | None = None) -> DataFrame:
    """Whether each order counts as finance revenue, with what decides it."""
    facts = facts if facts is not None else order_facts(spark, base_dir, floor_date)
    return facts.select("order_id", "is_finance", "status", "charged", "by_employee", "has_comp", "card", "processor")


# ---------------------------------------------------------------- line facts

def items_of_orders(spark: SparkSession, base_dir: str, facts: DataFrame, restrict: bool = False) -> DataFrame:
    """The lines of the orders in ``facts`` with their menu item and net sales.

    ``restrict`` leaves other orders' lines out before the menu is looked up; it pays when
    ``facts`` cover a short time.
    """
    lines = pos.line_versions(spark, base_dir, resolved=True, order_ids=facts.select("order_id") if restrict else None)
    lines = lines.select(
        F.col("id").alias("line_item_id"), "order_id", "item_id", F.col("name").alias("item"),
        classify.item_category(F.col("item_type"), F.col("item_subtype"), F.col("name")).alias("category"),
        F.col("reorder_id").alias("repeats_order"), F.coalesce(codes.is_true_loose(F.col("is_comped")), F.lit(False)).alias("is_comped"),
        cents_to_money(F.coalesce("line_item_total_taxes", F.lit(0))).alias("tax"), "is_refunded", "gross_total", "line_item_total")
    return lines.join(facts.select("order_id", "store_id", "delivered_on", "account", "channel"), "order_id").withColumn(
        "net_sales", cents_to_money(pos.net_sales_cents(F.col("channel"), F.col("is_refunded"), F.col("gross_total"), F.col("line_item_total"))))


def line_facts(spark: SparkSession, base_dir: str, facts: DataFrame | None = None) -> DataFrame:
    """One row per line of the orders in ``facts``, with the order's survey answers.

    ``nth_of_account`` counts the account's lines so far, in order of time, without those that
    repeat an earlier order.
    """
    facts = facts if facts is not None else order_facts(spark, base_dir)
    orders = pos.orders(spark, base_dir).select(
        F.col("id").alias("order_id"), F.col("created_at").alias("at"), F.col("visit_number").alias("visit"),
        F.col("email_receipt_rating").alias("receipt_rating"), "food_score",
        F.col("ordering_exp_score").alias("ordering_score"), F.col("store_exp_score").alias("store_score"))
    lines = items_of_orders(spark, base_dir, facts).join(orders, "order_id")
    return typed(running_count(lines, "account", ["at", "line_item_id"], F.col("repeats_order").isNull(), "nth_of_account",
                               pos.chunk_of(F.col("at"), F.col("account"))), LINE_FACTS)


def pos_line_facts_load(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        floor_date=DEFAULT_FLOOR_DATE) -> DataFrame:
    """Full refresh of the line-fact table, from order facts stored beside it."""
    root = out_dir or job_folder(spark, "pos_line_facts")
    facts = pos_order_facts_load(spark, base_dir, root, floor_date)
    write_fact_table(by_day(line_facts(spark, base_dir, facts)), f"{root}/line_facts")
    return spark.read.parquet(f"{root}/line_facts")


# ---------------------------------------------------------------- reports

def window_facts(spark: SparkSession, base_dir: str, first: dt.date, last: dt.date, floor_date,
                 facts: DataFrame | None) -> DataFrame:
    """The orders delivered from ``first`` to ``last``, from stored ``facts`` if there are any."""
    if facts is None:
        return order_facts(spark, base_dir, floor_date, delivered=(first, last))
    return facts.where(F.col("delivered_on").between(first, last))


def modifiers_added(spark: SparkSession, base_dir: str, lines: DataFrame) -> DataFrame:
    """Modifiers of ``lines``, with the name in force when they were added."""
    names = resolve_versions(pos.menu(spark, base_dir, "modifier"), "id").select(
        F.col("id").alias("of_id"), F.col("name").alias("modifier"), "effective_date", "expiration_date")
    return effective_join(pos.modifications(spark, base_dir, lines.select("line_item_id")), names, "modifier_id", "of_id", "created_at").select(
        "line_item_id", "modifier_id", "modifier")


USES = ("test", "employee_meal", "waste", "make_good", "marketing", "sold")


def use_of_unit() -> Column:
    """What became of an item or modifier: the first of ``USES`` that fits.

    Test orders and employees' meals come first, whatever was paid. A repeat of an earlier order
    that nobody paid for is waste. What is comped, or free by a promo of customer service, makes
    good for something; what else is free by a promo is marketing. The rest is sold, which
    includes orders that a delivery service paid for and free water without a promo.
    """
    unpaid = (F.col("charged") <= 0) & (F.col("channel") != "delivery")
    return (F.when(F.col("is_test"), "test").when(F.col("by_employee"), "employee_meal")
            .when(unpaid & F.col("repeats_order").isNotNull(), "waste")
            .when(F.col("is_comped") | (unpaid & F.col("promo").eqNullSafe("Marketing - Customer Success")), "make_good")
            .when(unpaid & (F.col("promo_paid") > 0), "marketing").otherwise("sold"))


def item_modifier_consumption(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                              floor_date=DEFAULT_FLOOR_DATE, facts: DataFrame | None = None, from_date=None) -> DataFrame:
    """Items and modifiers used per store and day, by what became of them.

    Covers deliveries from ``from_date`` (default: a month before) to ``as_of``. Every unit has one use, so ``checksum``, the total less all uses, is 0 unless rows were
    lost or counted twice.
    """
    last = day(as_of)
    month_before = (last.replace(day=1) - dt.timedelta(days=1))
    first = month_before.replace(day=min(last.day, month_before.day)) if from_date is None else day(from_date)
    facts = window_facts(spark, base_dir, first, last, floor_date, facts).where("status = 'delivered to customer'")
    # Three branches read these facts; writing them once keeps the joins from being repeated.
    facts = stored(facts.select("order_id", "store_id", "store", "delivered_on", "account", "charged", "channel", "promo", "promo_paid",
                                "is_test", "by_employee"), "consumption-orders")
    units = items_of_orders(spark, base_dir, facts, restrict=True).select(
        "order_id", "line_item_id", "item_id", "item", "category", "repeats_order", "is_comped").join(
        facts.select("order_id", "store_id", "store", "delivered_on", "charged", "channel", "promo", "promo_paid", "is_test", "by_employee"),
        "order_id").withColumn("use", use_of_unit())
    place = ["delivered_on", "store_id", "store"]
    items = units.select(*place, F.lit("item").alias("kind"), F.col("item_id").alias("id"), F.col("item").alias("name"), "category", "use")
    modifiers = units.join(modifiers_added(spark, base_dir, units), "line_item_id").select(
        *place, F.lit("modifier").alias("kind"), F.col("modifier_id").alias("id"), F.col("modifier").alias("name"), "category", "use")
    counts = items.unionByName(modifiers).groupBy(*place, "kind", "id", "name", "category").agg(
        F.count("*").alias("used"), *[F.count_if(F.col("use") == u).alias(u) for u in USES])
    return counts.withColumn("checksum", F.col("used") - sum((F.col(u) for u in USES), F.lit(0)))


def pos_reporting_run(spark: SparkSession, base_dir: str, from_date="2024-12-02", to_date=DEFAULT_AS_OF, as_of=DEFAULT_AS_OF,
                      floor_date=DEFAULT_FLOOR_DATE, out_dir: str | None = None) -> DataFrame:
    """The nightly run: store order and line facts, publish the reports made from them, and sum up each table.

    Consumption and orders cover deliveries from ``from_date`` to ``to_date``, refunds the month of the day
    before ``as_of``. Each table below ``out_dir`` is replaced whole once its new rows are complete; read it with
    ``published``. Returns the tables' rows and control totals in currency (consumption: in units).
    """
    root = out_dir or job_folder(spark, "pos_reporting")
    facts = publish(by_day(order_facts(spark, base_dir, floor_date)), f"{root}/order_facts")
    totals = {"order_facts": (facts, "charged")}
    for name, rows, total in (
            ("line_facts", by_day(line_facts(spark, base_dir, facts)), "net_sales"),
            ("consumption", item_modifier_consumption(spark, base_dir, to_date, floor_date, facts, from_date), "used"),
            ("order_report", trailing_order_listing(spark, base_dir, to_date, floor_date=floor_date, facts=facts, from_date=from_date), "charged"),
            ("refund_report", monthly_refund_listing(spark, base_dir, as_of, floor_date, facts), "refunded")):
        totals[name] = (publish(rows, f"{root}/{name}"), total)
    return functools.reduce(DataFrame.unionByName, [
        rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"), F.coalesce(F.sum(total), F.lit(0)).cast(MONEY).alias("control_total"))
        for name, (rows, total) in totals.items()])


def trailing_order_listing(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, days: int = 30,
                           floor_date=DEFAULT_FLOOR_DATE, facts: DataFrame | None = None, from_date=None) -> DataFrame:
    """Orders delivered from ``from_date`` (default: ``days`` before) to ``as_of``, newest first."""
    last = day(as_of)
    first = last - dt.timedelta(days=days) if from_date is None else day(from_date)
    found = window_facts(spark, base_dir, first, last, floor_date, facts)
    kind = F.when(F.col("channel") == "delivery", "delivery").otherwise("dine-in")
    return found.select(
        "order_id", "ordered_at", "served_at", "delivered_at", "delivered_on", "store_id", "store", "city", "status", "channel",
        kind.alias("order_type"), "daypart", "card", "processor", "promo", "charged", "refunded", "food_net", "drink_net",
        "net_sales", "unreconciled").orderBy(F.desc("ordered_at"), "order_id")


def _refunds_this_month(spark: SparkSession, base_dir: str, as_of) -> DataFrame:
    """Refunds updated in the month of the day before ``as_of``, by the fixed clock.

    The month's bounds are moved to UTC instead of each refund to the clock, so that the scan can
    test them.
    """
    first = month_of_date(day(as_of) - dt.timedelta(days=1))
    shift = F.expr("INTERVAL 6 HOURS")
    updated = F.col("updated_at")
    refunds = load_table(spark, base_dir, "pos_refunds").where(
        (updated >= first + shift) & (updated < first + F.expr("INTERVAL 1 MONTH") + shift))
    return refunds.withColumns({"refund_created_at_local": utc_to_fixed_minus_6(F.col("created_at")),
                                "refund_updated_at_local": utc_to_fixed_minus_6(updated)})


def refund_listing_core(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                        floor_date=DEFAULT_FLOOR_DATE) -> DataFrame:
    r = _refunds_this_month(spark, base_dir, as_of)
    o = pos.orders_with_store(spark, base_dir).select(
        F.col("id").alias("order_id"), "store_id", "created_at_local")
    j = r.join(o, "order_id", "inner").where(
        F.to_date("created_at_local") >= as_column(floor_date))
    return j.select(F.col("id").alias("refund_id"), "order_id", "store_id",
                    "refund_created_at_local", "refund_updated_at_local",
                    codes.processor(F.col("refund_payment_processor"))
                    .alias("refund_payment_processor"),
                    codes.processor(F.col("refunded_payment_processor"))
                    .alias("refunded_payment_processor"),
                    cents_to_money(F.col("refund_total")).alias("total_refund_amount"),
                    cents_to_money(F.coalesce(F.col("refund_taxes"), F.lit(0)))
                    .alias("total_refunded_taxes"))


REFUND_LISTING_CORE_SQL = "WITH " + pos.STORE_PICK_CTE + """,
r AS (SELECT *, created_at - INTERVAL 6 HOUR AS rc, updated_at - INTERVAL 6 HOUR AS ru
      FROM pos_refunds)
SELECT r.id AS refund_id, r.order_id, os.store_id, rc AS refund_created_at_local,
       ru AS refund_updated_at_local,
       CASE WHEN refund_payment_processor = 300 THEN 'vantiv'
            WHEN refund_payment_processor = 100 THEN 'braintree' ELSE 'other' END
         AS refund_payment_processor,
       CASE WHEN refunded_payment_processor = 300 THEN 'vantiv'
            WHEN refunded_payment_processor = 100 THEN 'braintree' ELSE 'other' END
         AS refunded_payment_processor,
       CAST(refund_total / 100 AS DECIMAL(38,2)) AS total_refund_amount,
       CAST(coalesce(refund_taxes, 0) / 100 AS DECIMAL(38,2)) AS total_refunded_taxes
FROM r JOIN os ON os.id = r.order_id
WHERE date_trunc('month', ru) = date_trunc('month', DATE '2025-01-01' - INTERVAL 1 DAY)
  AND CAST(os.created_at_local AS DATE) >= DATE '2017-11-27'
"""


def monthly_refund_listing(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                           floor_date=DEFAULT_FLOOR_DATE, facts: DataFrame | None = None) -> DataFrame:
    """Refunds updated in the month of the day before ``as_of`` (fixed UTC-6 clock), with their order.

    Orders placed before ``floor_date`` are left out. Stored ``facts`` hold delivered orders only.
    """
    refunds = _refunds_this_month(spark, base_dir, as_of)
    if facts is None:
        facts = order_facts(spark, base_dir, floor_date=None, scope=refunds.select("order_id"))
    facts = facts.where(F.to_date("ordered_at") >= as_column(floor_date)).drop("refunded", "processor")
    return refunds.select(
        F.col("id").alias("refund_id"), "order_id", "refund_created_at_local", "refund_updated_at_local",
        cents_to_money(F.col("refund_total")).alias("refunded"),
        cents_to_money(F.coalesce("refund_taxes", F.lit(0))).alias("refunded_tax"),
        codes.processor(F.col("refund_payment_processor")).alias("refunded_by")).join(facts, "order_id").select(
        "refund_id", "order_id", "refund_created_at_local", "refund_updated_at_local", "refunded", "refunded_tax", "refunded_by",
        F.col("note").alias("reason"), "store_id", "store", "status", "channel", "daypart", "ordered_at", "delivered_at",
        "card", "promo", "charged", "promo_paid", "by_employee", "has_comp")
