"""Returns after promotions, and sales around price changes."""
from datetime import datetime, timedelta

import pytest
from ledgerlens.plans.customers import customer_identity
from ledgerlens.plans.prices import MENU_PRICE_CHANGE_EFFECT_SQL, menu_price_change_effect
from ledgerlens.plans.promotions import promo_return_lift
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_price_changes_match_reference_sql(spark, sf_dir, odd_dir, which):
    base = sf_dir if which == "sf" else odd_dir
    assert_same_rows(menu_price_change_effect(spark, base), MENU_PRICE_CHANGE_EFFECT_SQL, base)
