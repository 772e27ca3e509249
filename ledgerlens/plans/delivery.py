"""Food-delivery order exploration: profiling, top lists, shares, tiered revenue,
promotion eligibility and distribution tables over the order export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import profile
from ledgerlens.operators.dedup import duplicate_row_count
from ledgerlens.session import job_folder
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.sources.tables import check_schema, load_table, read_csv, table_path

NUMERIC_COLUMNS = ["order_id", "customer_id", "cost_of_the_order", "food_preparation_time",
                   "delivery_time"]
CATEGORICAL_COLUMNS = ["restaurant_name", "cuisine_type", "day_of_the_week", "rating"]
RATED_VALUES = ["3", "4", "5"]
WEEKEND = "Weekend"


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "food_orders")


def rating_value(rating) -> F.Column:
    """Numeric rating: '3'/'4'/'5' (trimmed) as int, anything else ('Not given') null."""
    t = F.trim(rating)
    return F.when(t.isin(*RATED_VALUES), t.cast("int"))


def with_rating_value(orders: DataFrame) -> DataFrame:
    return orders.withColumn("rating_value", rating_value(F.col("rating")))


# ---------------------------------------------------------------- ingest

def typed_orders(orders: DataFrame) -> DataFrame:
    return with_rating_value(orders).withColumns({
        "total_time": F.col("food_preparation_time") + F.col("delivery_time"),
        "is_weekend": F.coalesce(F.col("day_of_the_week") == F.lit(WEEKEND), F.lit(False)),
    })


def ingest_report(orders: DataFrame) -> DataFrame:
    """Per column null counts plus the table's row and duplicate-row counts."""
    nulls = orders.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in orders.columns])
    long = nulls.withColumn("_k", F.lit(0)).unpivot(["_k"], orders.columns, "column_name",
                                                      "nulls")
    dup = duplicate_row_count(orders).withColumn("_k", F.lit(0))
    return long.join(dup, "_k").drop("_k")


def food_orders_ingest(spark: SparkSession, base_dir: str, source_format: str = "parquet",
                       source_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Read the export with its declared schema, report nulls and duplicates, store a
    typed table (numeric rating, total time, weekend flag) and return it."""
    schema = SCHEMAS["food_orders"]
    if source_format == "csv":
        raw = read_csv(spark, source_path, schema)
    else:
        raw = spark.read.parquet(source_path or table_path(base_dir, "food_orders"))
    orders = check_schema(raw, schema, "food_orders")
    out = out_dir or job_folder(spark, "food_orders_ingest")
    ingest_report(orders).coalesce(1).write.mode("overwrite").parquet(f"{out}/report")
    typed_orders(orders).write.mode("overwrite").parquet(f"{out}/food_orders_typed")
    return spark.read.parquet(f"{out}/food_orders_typed")


FOOD_ORDERS_INGEST_SQL = """
SELECT *, CASE WHEN trim(rating) IN ('3','4','5') THEN CAST(trim(rating) AS INTEGER) END
         AS rating_value,
       food_preparation_time + delivery_time AS total_time,
       coalesce(day_of_the_week = 'Weekend', false) AS is_weekend
FROM food_orders
"""


# ---------------------------------------------------------------- profiles

def numeric_column_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    s = profile.numeric_summary(_orders(spark, base_dir), NUMERIC_COLUMNS)
    return s.select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


NUMERIC_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
       stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM food_orders"""
    for c in NUMERIC_COLUMNS)


def categorical_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    vc = profile.value_counts(_orders(spark, base_dir), CATEGORICAL_COLUMNS, with_rank=True)
    return vc.select("column_name", "value", "n", "share", F.col("rank").cast("int"))


CATEGORICAL_VALUE_COUNTS_SQL = """
WITH long AS (
""" + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM food_orders"
                         for c in CATEGORICAL_COLUMNS) + """
), c AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY ALL)
SELECT column_name, value, n, n / sum(n) OVER (PARTITION BY column_name) AS share,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST)
            AS INTEGER) AS rank
FROM c
"""


def orders_per_customer_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    per = _orders(spark, base_dir).groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return per.groupBy("orders").agg(F.count(F.lit(1)).alias("customers"))


ORDERS_PER_CUSTOMER_DISTRIBUTION_SQL = """
SELECT orders, count(*) AS customers
FROM (SELECT customer_id, count(*) AS orders FROM food_orders GROUP BY customer_id)
GROUP BY orders
"""


# ---------------------------------------------------------------- top lists

def _top_k(counts: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    order = [F.desc(measure), F.asc(key)]
    top = counts.orderBy(*order).limit(k)
    w = Window.orderBy(*order)  # k rows only
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_restaurants_by_orders(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    counts = _orders(spark, base_dir).groupBy("restaurant_name").agg(
        F.count(F.lit(1)).alias("orders"))
    return _top_k(counts, "orders", "restaurant_name", k).select("rank", "restaurant_name",
                                                                  "orders")


TOP_RESTAURANTS_BY_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY orders DESC, restaurant_name) AS INTEGER) AS rank,
       restaurant_name, orders
FROM (SELECT restaurant_name, count(*) AS orders FROM food_orders GROUP BY 1)
ORDER BY orders DESC, restaurant_name LIMIT 5
"""


def top_weekend_cuisine(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = (_orders(spark, base_dir).where(F.col("day_of_the_week") == F.lit(WEEKEND))
              .groupBy("cuisine_type").agg(F.count(F.lit(1)).alias("orders")))
    return counts.orderBy(F.desc("orders"), F.asc("cuisine_type")).limit(1)


TOP_WEEKEND_CUISINE_SQL = """
SELECT cuisine_type, count(*) AS orders FROM food_orders WHERE day_of_the_week = 'Weekend'
GROUP BY 1 ORDER BY orders DESC, cuisine_type LIMIT 1
"""


def top_customers_for_voucher(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    counts = _orders(spark, base_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"))
    return _top_k(counts, "orders", "customer_id", k).select("rank", "customer_id", "orders")


TOP_CUSTOMERS_FOR_VOUCHER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY orders DESC, customer_id) AS INTEGER) AS rank,
       customer_id, orders
FROM (SELECT customer_id, count(*) AS orders FROM food_orders GROUP BY 1)
ORDER BY orders DESC, customer_id LIMIT 3
"""


def top_restaurants_orders_and_revenue(spark: SparkSession, base_dir: str,
                                       k: int = 10) -> DataFrame:
    per = _orders(spark, base_dir).groupBy("restaurant_name").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("cost_of_the_order").alias("revenue"))
    by_orders = per.orderBy(F.desc("orders"), F.asc("restaurant_name")).limit(k) \
        .select("restaurant_name", "orders")
    by_revenue = per.orderBy(F.desc("revenue"), F.asc("restaurant_name")).limit(k) \
        .select("restaurant_name", "revenue")
    return by_orders.join(by_revenue, "restaurant_name", "full")


TOP_RESTAURANTS_ORDERS_AND_REVENUE_SQL = """
WITH per AS (SELECT restaurant_name, count(*) AS orders, sum(cost_of_the_order) AS revenue
             FROM food_orders GROUP BY 1),
a AS (SELECT restaurant_name, orders FROM per ORDER BY orders DESC, restaurant_name LIMIT 10),
b AS (SELECT restaurant_name, revenue FROM per ORDER BY revenue DESC, restaurant_name LIMIT 10)
SELECT coalesce(a.restaurant_name, b.restaurant_name) AS restaurant_name, a.orders, b.revenue
FROM a FULL OUTER JOIN b ON a.restaurant_name = b.restaurant_name
"""


# ---------------------------------------------------------------- shares and revenue

def order_share_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    o = _orders(spark, base_dir)
    row = o.agg(F.count(F.lit(1)).alias("_all"),
                F.count_if(F.col("cost_of_the_order") > 20).alias("cost_over_20"),
                F.count_if(F.col("food_preparation_time") + F.col("delivery_time") > 60)
                .alias("total_time_over_60"))
    long = row.unpivot(["_all"], ["cost_over_20", "total_time_over_60"], "measure", "n")
    return long.select("measure", "n",
                       F.bround(100 * F.col("n") / F.col("_all"), 2).alias("pct"))


ORDER_SHARE_THRESHOLDS_SQL = """
SELECT 'cost_over_20' AS measure, count(*) FILTER (WHERE cost_of_the_order > 20) AS n,
       round_even(100.0 * count(*) FILTER (WHERE cost_of_the_order > 20) / count(*), 2) AS pct
FROM food_orders
UNION ALL
SELECT 'total_time_over_60', count(*) FILTER (WHERE food_preparation_time + delivery_time > 60),
       round_even(100.0 * count(*) FILTER (WHERE food_preparation_time + delivery_time > 60)
                  / count(*), 2)
FROM food_orders
"""


def delivery_time_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    o = _orders(spark, base_dir)
    by_day = o.groupBy(F.col("day_of_the_week").alias("day_type")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("delivery_time").alias("mean_minutes"))
    overall = o.agg(F.count(F.lit(1)).alias("orders"),
                    F.avg("delivery_time").alias("mean_minutes")) \
        .select(F.lit("All").alias("day_type"), "orders", "mean_minutes")
    both = overall.unionByName(by_day)
    minutes = F.floor(F.col("mean_minutes"))
    return both.select("day_type", "orders", "mean_minutes", minutes.cast("bigint").alias("minutes"),
                       F.bround((F.col("mean_minutes") - minutes) * 60, 0).cast("bigint")
                       .alias("seconds"))


DELIVERY_TIME_SUMMARY_SQL = """
WITH t AS (
  SELECT 'All' AS day_type, count(*) AS orders, avg(delivery_time) AS mean_minutes
  FROM food_orders
  UNION ALL
  SELECT day_of_the_week, count(*), avg(delivery_time) FROM food_orders GROUP BY 1)
SELECT day_type, orders, mean_minutes, CAST(floor(mean_minutes) AS BIGINT) AS minutes,
       CAST(round_even((mean_minutes - floor(mean_minutes)) * 60, 0) AS BIGINT) AS seconds
FROM t
"""


def restaurant_promo_eligibility(spark: SparkSession, base_dir: str, min_ratings: int = 50,
                                 min_avg: float = 4.0) -> DataFrame:
    rated = with_rating_value(_orders(spark, base_dir)).where(F.col("rating_value").isNotNull())
    per = rated.groupBy("restaurant_name").agg(F.count(F.lit(1)).alias("rating_count"),
                                                F.avg("rating_value").alias("avg_rating"))
    return per.where((F.col("rating_count") > min_ratings) & (F.col("avg_rating") > min_avg))


RESTAURANT_PROMO_ELIGIBILITY_SQL = """
SELECT restaurant_name, count(*) AS rating_count, avg(CAST(trim(rating) AS INTEGER)) AS avg_rating
FROM food_orders WHERE trim(rating) IN ('3','4','5')
GROUP BY 1 HAVING count(*) > 50 AND avg(CAST(trim(rating) AS INTEGER)) > 4
"""


def tiered_company_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    c = F.col("cost_of_the_order")
    return _orders(spark, base_dir).agg(
        F.sum(F.when(c > 20, c * 0.25).when(c > 5, c * 0.15).otherwise(F.lit(0.0)))
        .alias("revenue"),
        F.count_if(c > 20).alias("orders_over_20"),
        F.count_if((c > 5) & (c <= 20)).alias("orders_5_to_20"))


TIERED_COMPANY_REVENUE_SQL = """
SELECT sum(CASE WHEN cost_of_the_order > 20 THEN cost_of_the_order * 0.25
                WHEN cost_of_the_order > 5 THEN cost_of_the_order * 0.15 ELSE 0 END) AS revenue,
       count(*) FILTER (WHERE cost_of_the_order > 20) AS orders_over_20,
       count(*) FILTER (WHERE cost_of_the_order > 5 AND cost_of_the_order <= 20) AS orders_5_to_20
FROM food_orders
"""


# ---------------------------------------------------------------- distributions

def cuisine_cost_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    b = profile.box_stats(_orders(spark, base_dir), ["cuisine_type"], "cost_of_the_order")
    return b.select("cuisine_type", "n", "mean", "q1", "median", "q3", "lower_whisker",
                    "upper_whisker", "outliers")


CUISINE_COST_BOX_STATS_SQL = """
WITH q AS (SELECT cuisine_type, count(*) AS n, avg(cost_of_the_order) AS mean,
                  quantile_cont(cost_of_the_order, 0.25) AS q1,
                  quantile_cont(cost_of_the_order, 0.5) AS median,
                  quantile_cont(cost_of_the_order, 0.75) AS q3
           FROM food_orders GROUP BY 1)
SELECT q.cuisine_type, n, mean, q1, median, q3,
       min(o.cost_of_the_order) FILTER (WHERE o.cost_of_the_order >= q1 - 1.5 * (q3 - q1))
         AS lower_whisker,
       max(o.cost_of_the_order) FILTER (WHERE o.cost_of_the_order <= q3 + 1.5 * (q3 - q1))
         AS upper_whisker,
       count(*) FILTER (WHERE o.cost_of_the_order < q1 - 1.5 * (q3 - q1)
                           OR o.cost_of_the_order > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN food_orders o USING (cuisine_type)
GROUP BY q.cuisine_type, n, mean, q1, median, q3
"""

INTERVAL_MEASURES = ["cost_of_the_order", "food_preparation_time", "delivery_time",
                     "rating_value"]


def group_mean_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    o = with_rating_value(_orders(spark, base_dir))
    return profile.group_mean_interval(o, ["cuisine_type"], INTERVAL_MEASURES)


GROUP_MEAN_INTERVAL_SQL = """
WITH o AS (SELECT *, CASE WHEN trim(rating) IN ('3','4','5') THEN CAST(trim(rating) AS INTEGER)
                     END AS rating_value FROM food_orders),
long AS (
""" + " UNION ALL ".join(f"SELECT cuisine_type, '{m}' AS measure, CAST({m} AS DOUBLE) AS v FROM o"
                         for m in INTERVAL_MEASURES) + """
), a AS (SELECT cuisine_type, measure, count(v) AS n, avg(v) AS mean,
                CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS sd
         FROM long GROUP BY 1, 2)
SELECT cuisine_type, measure, n, mean, sd, mean - 1.96 * sd / sqrt(n) AS lo,
       mean + 1.96 * sd / sqrt(n) AS hi
FROM a WHERE n > 0
"""

CORRELATION_MEASURES = ["cost_of_the_order", "food_preparation_time", "delivery_time",
                        "rating_value"]


def numeric_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    o = with_rating_value(_orders(spark, base_dir))
    return profile.correlation_matrix(o, CORRELATION_MEASURES, with_n=True)


NUMERIC_CORRELATION_MATRIX_SQL = """
WITH o AS (SELECT CAST(cost_of_the_order AS DOUBLE) AS cost_of_the_order,
                  CAST(food_preparation_time AS DOUBLE) AS food_preparation_time,
                  CAST(delivery_time AS DOUBLE) AS delivery_time,
                  CASE WHEN trim(rating) IN ('3','4','5') THEN CAST(trim(rating) AS DOUBLE) END
                    AS rating_value FROM food_orders)
""" + " UNION ALL ".join(
    f"""SELECT '{x}' AS x, '{y}' AS y, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)
       AS n, CASE WHEN stddev_samp({x}) FILTER (WHERE {y} IS NOT NULL) > 0
              AND stddev_samp({y}) FILTER (WHERE {x} IS NOT NULL) > 0
              THEN greatest(-1.0, least(1.0, corr({x}, {y}))) END AS corr FROM o"""
    for x in CORRELATION_MEASURES for y in CORRELATION_MEASURES)


def cost_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.fd_histogram(_orders(spark, base_dir), "cost_of_the_order") \
        .select("bin", "lower", "upper", "count", "width")


COST_HISTOGRAM_SQL = """
WITH s AS (SELECT count(*) AS n, min(cost_of_the_order) AS mn, max(cost_of_the_order) AS mx,
                  2 * (quantile_cont(cost_of_the_order, 0.75)
                       - quantile_cont(cost_of_the_order, 0.25)) / cbrt(count(*)) AS width
           FROM food_orders),
b AS (SELECT *, CASE WHEN width <= 0 THEN 1 ELSE greatest(1, CAST(ceil((mx - mn) / width) AS BIGINT))
                END AS bins FROM s),
grid AS (SELECT mn, width, bins, unnest(range(bins)) AS bin FROM b),
c AS (SELECT CASE WHEN width = 0 THEN 0
                  ELSE least(CAST(floor((cost_of_the_order - mn) / width) AS BIGINT), bins - 1)
             END AS bin, count(*) AS cnt
      FROM food_orders, b GROUP BY 1)
SELECT CAST(grid.bin AS INTEGER) AS bin, mn + grid.bin * width AS lower,
       mn + (grid.bin + 1) * width AS upper, coalesce(cnt, 0) AS count, width
FROM grid LEFT JOIN c ON grid.bin = c.bin
"""


def cost_density_by_cuisine(spark: SparkSession, base_dir: str, points: int = 200) -> DataFrame:
    d = profile.gaussian_kde(_orders(spark, base_dir), ["cuisine_type"], "cost_of_the_order",
                             points=points)
    return d.select("cuisine_type", F.col("point").cast("int"), "x", "density", "bandwidth")


COST_DENSITY_BY_CUISINE_SQL = """
WITH s AS (SELECT cuisine_type, count(*) AS n, stddev_samp(cost_of_the_order) AS sd,
                  min(cost_of_the_order) AS mn, max(cost_of_the_order) AS mx
           FROM food_orders GROUP BY 1 HAVING count(*) >= 2 AND stddev_samp(cost_of_the_order) > 0),
h AS (SELECT *, sd * pow(n, -0.2) AS bw FROM s),
g AS (SELECT cuisine_type, n, bw, unnest(range(200)) AS point, mn - 3 * bw AS lo,
             mx + 3 * bw AS hi FROM h),
gx AS (SELECT *, lo + point * (hi - lo) / 199 AS x FROM g)
SELECT gx.cuisine_type, CAST(point AS INTEGER) AS point, x,
       sum(exp(-0.5 * ((x - o.cost_of_the_order) / bw) ^ 2) / sqrt(2 * pi())) / (n * bw)
         AS density, bw AS bandwidth
FROM gx JOIN food_orders o USING (cuisine_type)
GROUP BY gx.cuisine_type, point, x, n, bw
"""


def rating_by_cuisine_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = _orders(spark, base_dir).groupBy("cuisine_type", "rating").agg(
        F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("cuisine_type").agg(F.sum("n").alias("_t"))
    from ledgerlens.operators.keys import join_null_safe
    out = join_null_safe(counts, totals, ["cuisine_type"], "inner")
    return out.select("cuisine_type", "rating", "n", (F.col("n") / F.col("_t")).alias("share"))


RATING_BY_CUISINE_COUNTS_SQL = """
SELECT cuisine_type, rating, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY cuisine_type) AS share
FROM food_orders GROUP BY 1, 2
"""


# ---------------------------------------------------------------- approximate, for volume

def approx_customers_per_restaurant(spark: SparkSession, base_dir: str,
                                    rsd: float = 0.01) -> DataFrame:
    """Distinct customers per restaurant by HyperLogLog++ (fixed memory per group)."""
    per = _orders(spark, base_dir).groupBy("restaurant_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).alias("_a"))
    return per.select("restaurant_name", "orders",
                      F.least(F.col("orders"), F.greatest(F.lit(1), F.col("_a")))
                      .cast("bigint").alias("approx_customers"))


APPROX_QUANTILE_PROBS = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_cost_quantiles(spark: SparkSession, base_dir: str,
                          accuracy: int = 10_000) -> DataFrame:
    """Cost percentiles per cuisine from a bounded-size sketch (rank error n/accuracy)."""
    per = _orders(spark, base_dir).groupBy("cuisine_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("cost_of_the_order", APPROX_QUANTILE_PROBS, accuracy).alias("_q"))
    probs = F.array(*[F.lit(p) for p in APPROX_QUANTILE_PROBS])
    return per.select("cuisine_type", "n",
                      F.explode(F.arrays_zip(probs.alias("p"), F.col("_q").alias("value")))
                      .alias("_z")) \
        .select("cuisine_type", F.col("_z.p").alias("p"), "n", F.col("_z.value").alias("value"))
