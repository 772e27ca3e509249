"""Declared schemas of the raw source tables.

Times are zone-less (``timestamp_ntz``); point-of-sale times are UTC, shift times
local wall clock. Money is integer cents. String booleans hold 'true'/'false'.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

B, I, S, D, T = LongType(), IntegerType(), StringType(), DoubleType(), TimestampNTZType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, StructType] = {
    "pos_orders": _schema(
        ("id", B), ("store_id", B), ("user_id", B), ("status", I), ("notes", S),
        ("created_at", T), ("updated_at", T), ("queued_at", T), ("started_at", T),
        ("served_at", T), ("delivered_at", T), ("scheduled_time", T),
        ("scheduled_to_fire_at", T), ("initial_eta", I), ("is_mobile", S),
        ("is_refunded", S), ("payment_processor", I), ("total", B),
        ("total_without_adjustments", B), ("total_taxes", B), ("receipt_email", S),
        ("visit_number", I), ("email_receipt_rating", I), ("food_score", I),
        ("store_exp_score", I), ("ordering_exp_score", I)),
    "pos_line_items": _schema(
        ("id", B), ("order_id", B), ("item_id", B), ("created_at", T), ("is_comped", S),
        ("is_refunded", S), ("gross_total", B), ("line_item_total", B),
        ("line_item_total_taxes", B), ("reorder_id", B)),
    "pos_modifications": _schema(
        ("id", B), ("line_item_id", B), ("modifier_id", B), ("created_at", T)),
    "menu_versions": _schema(
        ("version_id", B), ("kind", S), ("id", B), ("name", S), ("item_type", S),
        ("item_subtype", S), ("price", B), ("effective_date", T), ("expiration_date", T)),
    "store_versions": _schema(
        ("version_id", B), ("store_id", B), ("address", S), ("locality", S),
        ("timezone", S), ("effective_date", T), ("expiration_date", T)),
    "user_funds": _schema(("id", B), ("user_id", B), ("cc_type", I), ("created_at", T)),
    "pos_refunds": _schema(
        ("id", B), ("order_id", B), ("created_at", T), ("updated_at", T),
        ("refund_total", B), ("refund_taxes", B), ("refund_payment_processor", I),
        ("refunded_payment_processor", I)),
    "promo_redemptions": _schema(
        ("id", B), ("order_id", B), ("user_id", B), ("promo_id", B),
        ("redemption_amount", B), ("promo_category", I), ("redemption_code", S),
        ("multi_usage_authorization_cap", I)),
    "facilities": _schema(
        ("facility_id", B), ("hospital_id", B), ("facility_type", S), ("name", S)),
    "shift_bills": _schema(
        ("row_id", B), ("bill_id", B), ("shift_agreement_id", B), ("facility_id", B),
        ("payor", I), ("state", I), ("bill_type", I), ("payor_total_amount_cents", B),
        ("updated_at", T), ("agreement_state", I), ("start_time_local", T),
        ("end_time_local", T), ("work_proposal_id", B), ("work_type", I)),
    "food_orders": _schema(
        ("order_id", B), ("customer_id", B), ("restaurant_name", S), ("cuisine_type", S),
        ("cost_of_the_order", D), ("day_of_the_week", S), ("rating", S),
        ("food_preparation_time", B), ("delivery_time", B)),
    "leads": _schema(
        ("ID", S), ("age", B), ("current_occupation", S), ("first_interaction", S),
        ("profile_completed", S), ("website_visits", B), ("time_spent_on_website", B),
        ("page_views_per_visit", D), ("last_activity", S), ("print_media_type1", S),
        ("print_media_type2", S), ("digital_media", S), ("educational_channels", S),
        ("referral", S), ("status", B)),
}
