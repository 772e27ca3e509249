"""Delivery-order exploration jobs against their reference SQL."""

import pytest

from ledgerlens.plans import delivery as d
from tests.conftest import assert_same_rows

CASES = [
    (d.food_orders_ingest, d.FOOD_ORDERS_INGEST_SQL),
    (d.numeric_column_summary, d.NUMERIC_COLUMN_SUMMARY_SQL),
    (d.categorical_value_counts, d.CATEGORICAL_VALUE_COUNTS_SQL),
    (d.orders_per_customer_distribution, d.ORDERS_PER_CUSTOMER_DISTRIBUTION_SQL),
    (d.top_restaurants_by_orders, d.TOP_RESTAURANTS_BY_ORDERS_SQL),
    (d.top_weekend_cuisine, d.TOP_WEEKEND_CUISINE_SQL),
    (d.top_customers_for_voucher, d.TOP_CUSTOMERS_FOR_VOUCHER_SQL),
    (d.top_restaurants_orders_and_revenue, d.TOP_RESTAURANTS_ORDERS_AND_REVENUE_SQL),
    (d.order_share_thresholds, d.ORDER_SHARE_THRESHOLDS_SQL),
    (d.delivery_time_summary, d.DELIVERY_TIME_SUMMARY_SQL),
    (d.restaurant_promo_eligibility, d.RESTAURANT_PROMO_ELIGIBILITY_SQL),
    (d.tiered_company_revenue, d.TIERED_COMPANY_REVENUE_SQL),
    (d.cuisine_cost_box_stats, d.CUISINE_COST_BOX_STATS_SQL),
    (d.group_mean_interval, d.GROUP_MEAN_INTERVAL_SQL),
    (d.numeric_correlation_matrix, d.NUMERIC_CORRELATION_MATRIX_SQL),
    (d.cost_histogram, d.COST_HISTOGRAM_SQL),
    (d.cost_density_by_cuisine, d.COST_DENSITY_BY_CUISINE_SQL),
    (d.rating_by_cuisine_counts, d.RATING_BY_CUISINE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, job, sql, which):
    base = sf_dir if which == "sf" else odd_dir
    assert_same_rows(job(spark, base), sql, base)


def test_approx_customers_within_bound(spark, sf_dir):
    from tests.conftest import rows_of_duckdb
    got = {r["restaurant_name"]: (r["orders"], r["approx_customers"])
           for r in d.approx_customers_per_restaurant(spark, sf_dir).collect()}
    _, exact = rows_of_duckdb("SELECT restaurant_name, count(*), count(DISTINCT customer_id) "
                              "FROM food_orders GROUP BY 1", sf_dir)
    ok = 0
    for name, orders, distinct in exact:
        o, a = got[name]
        assert o == orders and 1 <= a <= orders
        ok += abs(a - distinct) <= 0.05 * distinct
    assert ok >= 0.95 * len(exact)


def test_approx_quantiles_rank_bound(spark, sf_dir):
    import math
    from tests.conftest import rows_of_duckdb
    _, costs = rows_of_duckdb("SELECT cuisine_type, list(cost_of_the_order ORDER BY "
                              "cost_of_the_order) FROM food_orders GROUP BY 1", sf_dir)
    by = {c: list(v) for c, v in costs}
    for r in d.approx_cost_quantiles(spark, sf_dir).collect():
        vals = by[r["cuisine_type"]]
        n = len(vals)
        assert r["n"] == n
        target = math.ceil(r["p"] * n)
        ranks = [i + 1 for i, x in enumerate(vals) if x == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_ingest_from_csv_export(spark, sf_dir):
    """The export may arrive as header CSV; the typed table is the same."""
    import tempfile
    folder = tempfile.mkdtemp(prefix="ledgerlens-csv-")
    src = spark.read.parquet(f"{sf_dir}/food_orders.parquet")
    (src.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/export"))
    typed = d.food_orders_ingest(spark, sf_dir, source_format="csv",
                                 source_path=f"{folder}/export", out_dir=f"{folder}/out")
    assert typed.count() == src.count()
    assert typed.exceptAll(d.typed_orders(src)).count() == 0
    report = spark.read.parquet(f"{folder}/out/report")
    assert report.count() == len(src.columns)
