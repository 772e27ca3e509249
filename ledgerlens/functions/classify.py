"""Rule-based classifiers used by the order and line facts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_EMPLOYEE_CODE = "CREWMEAL"

# Drink names (substring, case ignored) that count as cold beverages.
COLD_DRINK_WORDS = ["water", "coke", "ginger ale", "root beer", "iced tea", "iced coffee"]
# Drink names (exact) that count as cold beverages.
COLD_DRINK_NAMES = ["Sprite", "Lemonade", "Pellegrino"]

PROMO_DELIVERY = 1200
PROMO_DISCOUNT = 100
PROMO_TESTING = 300
PROMO_EMPLOYEE_MEAL = 400

FREE_WATER_NAME = "free h20"
BOTTLED_WORD = "bottled"
# Imputed tax rates: bottled items, all others.
BOTTLED_TAX_RATE = "0.1475"
STANDARD_TAX_RATE = "0.1150"


def contains_ci(col: Column, word: str) -> Column:
    return F.lower(col).contains(word.lower())


def any_contains_ci(col: Column, words: list[str]) -> Column:
    cond = None
    for w in words:
        c = contains_ci(col, w)
        cond = c if cond is None else (cond | c)
    return cond


def item_category(item_type: Column, item_subtype: Column, name: Column) -> Column:
    """Eleven reporting categories from a menu item's type, subtype and name."""
    is_drink = item_type == F.lit("drink")
    is_side = item_type == F.lit("side")
    cold = is_drink & (any_contains_ci(name, COLD_DRINK_WORDS) | name.isin(*COLD_DRINK_NAMES))
    entree = (F.when(any_contains_ci(name, ["broth", "soup"]), F.lit("Soups"))
              .when(any_contains_ci(name, ["potstickers", "dumplings"]),
                    F.lit("Potstickers/Dumplings"))
              .when(contains_ci(name, "salad"), F.lit("Salad"))
              .when((item_subtype == F.lit("bowl")) | (name == F.lit("All Vegetable")),
                    F.lit("Bowl"))
              .when(contains_ci(item_subtype, "breakfast"), F.lit("Breakfast Bowl"))
              .otherwise(F.lit("Unknown")))
    return (F.when(cold, F.lit("Cold Beverage"))
            .when(is_drink, F.lit("Hot Beverage"))
            .when(is_side & contains_ci(name, "bao"), F.lit("Bao"))
            .when(is_side, F.lit("Donut"))
            .when(item_type == F.lit("entree"), entree)
            .otherwise(F.lit("Unknown")))


def is_delivery_promo(category: Column, code: Column,
                      employee_code: str = DEFAULT_EMPLOYEE_CODE) -> Column:
    """Third-party delivery authorization: category 1200 with a code other than the
    employee code (a null code never qualifies)."""
    return F.coalesce((category == F.lit(PROMO_DELIVERY)) & (code != F.lit(employee_code)),
                      F.lit(False))


def is_employee_promo(category: Column, code: Column,
                      employee_code: str = DEFAULT_EMPLOYEE_CODE) -> Column:
    return F.coalesce(category == F.lit(PROMO_EMPLOYEE_MEAL), F.lit(False)) | \
        F.coalesce(code == F.lit(employee_code), F.lit(False))


def is_test_promo(category: Column) -> Column:
    return F.coalesce(category == F.lit(PROMO_TESTING), F.lit(False))


def promo_code(code: Column, amount: Column) -> Column:
    return F.when(amount > 0, code)


def promo_label(category: Column, code: Column, amount: Column, cap: Column,
                employee_code: str = DEFAULT_EMPLOYEE_CODE) -> Column:
    """Reporting category of a promo authorization (null unless a code redeemed value)."""
    label = (F.when(is_delivery_promo(category, code, employee_code),
                    F.lit("Third Party Delivery"))
             .when((category == F.lit(PROMO_DISCOUNT)) & (cap == F.lit(1)),
                   F.lit("Marketing - Customer Success"))
             .when(category == F.lit(PROMO_DISCOUNT), F.lit("Marketing"))
             .when(category == F.lit(PROMO_TESTING), F.lit("Testing"))
             .when(is_employee_promo(category, code, employee_code),
                   F.lit("Employee Discount"))
             .otherwise(F.lit("Unknown")))
    return F.when(code.isNotNull() & (amount > 0), label)


def order_channel(has_delivery_promo: Column, is_mobile: Column) -> Column:
    return (F.when(has_delivery_promo, F.lit("delivery"))
            .when(F.coalesce(is_mobile == F.lit("true"), F.lit(False)), F.lit("mobile"))
            .otherwise(F.lit("kiosk")))


def tax_rate(name: Column) -> Column:
    return F.when(F.coalesce(contains_ci(name, BOTTLED_WORD), F.lit(False)),
                  F.lit(BOTTLED_TAX_RATE).cast("decimal(6,4)")) \
        .otherwise(F.lit(STANDARD_TAX_RATE).cast("decimal(6,4)"))
