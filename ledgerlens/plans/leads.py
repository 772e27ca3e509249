"""Lead-conversion exploration: profile, value counts, numeric summaries, conversion
rates by level and channel, correlations, histograms and joint density, plus the
feature encoding and the seeded train/test split the models use."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import profile
from ledgerlens.operators.density import lattice_density
from ledgerlens.operators.keys import join_null_safe
from ledgerlens.operators.quantiles import quantile_columns
from ledgerlens.session import job_folder
from ledgerlens.sources.tables import load_table

NUMERIC = ["age", "website_visits", "time_spent_on_website", "page_views_per_visit"]
CHANNELS = ["print_media_type1", "print_media_type2", "digital_media", "educational_channels",
            "referral"]
CATEGORICAL = ["current_occupation", "first_interaction", "profile_completed", "last_activity"]
# One-hot levels per categorical feature; the alphabetically first level of each
# (Professional, Mobile App, High, Email Activity) is the dropped baseline.
ONE_HOT_LEVELS = {
    "current_occupation": ["Student", "Unemployed"],
    "first_interaction": ["Website"],
    "profile_completed": ["Low", "Medium"],
    "last_activity": ["Phone Activity", "Website Activity"],
}
LABEL = "status"


def leads(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "leads")


# ---------------------------------------------------------------- profile

def lead_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column: position, Spark type, nulls, distinct non-null values; with the
    table's rows and duplicate rows ignoring the ID."""
    df = leads(spark, base_dir)
    cols = df.columns
    long = profile.long_values(df, cols)
    per = long.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_distinct("value").alias("distinct"))
    meta = df.sparkSession.createDataFrame(
        [(i + 1, c, df.schema[c].dataType.simpleString()) for i, c in enumerate(cols)],
        "position int, column_name string, type string")
    others = [c for c in cols if c != "ID"]
    dup = df.groupBy(*others).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_rows")).withColumn("_k", F.lit(1))
    out = meta.join(F.broadcast(per), "column_name").withColumn("_k", F.lit(1)) \
        .join(F.broadcast(dup), "_k").drop("_k")
    return out.select("position", "column_name", "type", "nulls", "distinct", "rows",
                      "duplicate_rows")


LEAD_PROFILE_SQL = """
WITH cols AS (SELECT * FROM (VALUES """ + ", ".join(
    f"({i + 1}, '{c}', '{t}')" for i, (c, t) in enumerate([
        ("ID", "string"), ("age", "bigint"), ("current_occupation", "string"),
        ("first_interaction", "string"), ("profile_completed", "string"),
        ("website_visits", "bigint"), ("time_spent_on_website", "bigint"),
        ("page_views_per_visit", "double"), ("last_activity", "string"),
        ("print_media_type1", "string"), ("print_media_type2", "string"),
        ("digital_media", "string"), ("educational_channels", "string"),
        ("referral", "string"), ("status", "bigint")])) + """) t(position, column_name, type)),
stats AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_n FROM leads"
    for c in ["ID", "age", "current_occupation", "first_interaction", "profile_completed",
              "website_visits", "time_spent_on_website", "page_views_per_visit",
              "last_activity", "print_media_type1", "print_media_type2", "digital_media",
              "educational_channels", "referral", "status"]) + """),
d AS (SELECT count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ID)
      FROM leads)) AS duplicate_rows FROM leads)
SELECT CAST(position AS INTEGER) AS position, column_name, type, nulls, distinct_n AS "distinct",
       rows, duplicate_rows
FROM cols JOIN stats USING (column_name), d
"""

VALUE_COUNT_COLUMNS = CATEGORICAL + CHANNELS + [LABEL]


def lead_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.value_counts(leads(spark, base_dir), VALUE_COUNT_COLUMNS)


LEAD_VALUE_COUNTS_SQL = "WITH long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM leads"
    for c in VALUE_COUNT_COLUMNS) + """)
SELECT column_name, value, count(*) AS n, count(*) / (SELECT count(*) FROM leads) AS share
FROM long GROUP BY 1, 2
"""


def lead_numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per measure and status group ('all', '0', '1'): moments, exact quartiles,
    1.5-IQR outliers and zero counts."""
    df = leads(spark, base_dir)
    long = profile.long_values(df, NUMERIC, name_col="measure", value_col="v",
                               value_type="double", keep=[LABEL])
    long = long.withColumn("status_group", F.explode(F.array(
        F.lit("all"), F.col(LABEL).cast("string")))).drop(LABEL)
    g = ["measure", "status_group"]
    q = quantile_columns(long, g, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = q.select(*g, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    tagged = join_null_safe(long, F.broadcast(fences), g, "inner")  # <= 12 rows
    agg = tagged.groupBy(*g).agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"),
        F.count_if((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi"))).alias("outliers"),
        F.count_if(F.col("v") == 0).alias("zero_count"))
    out = join_null_safe(agg, q, g, "inner")
    return out.select("measure", "status_group", "n", "mean", "std", "min", "q1", "median", "q3",
                      "max", "outliers", "zero_count")


LEAD_NUMERIC_SUMMARY_SQL = """
WITH long AS (""" + " UNION ALL ".join(
    f"SELECT '{m}' AS measure, g AS status_group, CAST({m} AS DOUBLE) AS v FROM leads, "
    f"(SELECT unnest(['all', '0', '1']) AS g) WHERE g = 'all' OR g = CAST(status AS VARCHAR)"
    for m in NUMERIC) + """),
q AS (SELECT measure, status_group, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
             min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3, max(v) AS max FROM long GROUP BY 1, 2)
SELECT q.measure, q.status_group, n, mean, std, min, q1, median, q3, max,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       count(*) FILTER (WHERE v = 0) AS zero_count
FROM q JOIN long USING (measure, status_group)
GROUP BY q.measure, q.status_group, n, mean, std, min, q1, median, q3, max
"""


# ---------------------------------------------------------------- conversion

def conversion_rate_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    long = profile.long_values(leads(spark, base_dir), CATEGORICAL, name_col="feature",
                               value_col="level", keep=[LABEL])
    agg = long.groupBy("feature", "level").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(F.col(LABEL) == 1).alias("converted"))
    return agg.withColumn("conversion_pct",
                          F.bround(100 * F.col("converted") / F.col("leads"), 2))


CONVERSION_RATE_BY_LEVEL_SQL = "WITH long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c} AS level, status FROM leads" for c in CATEGORICAL) + """)
SELECT feature, level, count(*) AS leads, count(*) FILTER (WHERE status = 1) AS converted,
       round_even(100.0 * count(*) FILTER (WHERE status = 1) / count(*), 2) AS conversion_pct
FROM long GROUP BY 1, 2
"""


def conversion_by_channel_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    long = profile.long_values(leads(spark, base_dir), CHANNELS, name_col="channel",
                               value_col="seen", keep=[LABEL])
    seen = F.coalesce(F.col("seen") == "Yes", F.lit(False))
    agg = long.groupBy("channel").agg(
        F.count_if(seen).alias("leads"), F.count_if(seen & (F.col(LABEL) == 1)).alias("converted"))
    return agg.withColumn("conversion_rate",
                          F.col("converted") / F.nullif(F.col("leads"), F.lit(0)))


CONVERSION_BY_CHANNEL_FLAG_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS channel, count(*) FILTER (WHERE {c} = 'Yes') AS leads,
       count(*) FILTER (WHERE {c} = 'Yes' AND status = 1) AS converted,
       count(*) FILTER (WHERE {c} = 'Yes' AND status = 1)
         / nullif(count(*) FILTER (WHERE {c} = 'Yes'), 0) AS conversion_rate FROM leads"""
    for c in CHANNELS)

CORRELATION_COLUMNS = NUMERIC + [LABEL]


def lead_numeric_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.correlation_matrix(leads(spark, base_dir), CORRELATION_COLUMNS)


LEAD_NUMERIC_CORRELATION_SQL = " UNION ALL ".join(
    f"""SELECT '{x}' AS x, '{y}' AS y, CASE WHEN stddev_samp({x}) > 0 AND stddev_samp({y}) > 0
       THEN greatest(-1.0, least(1.0, corr({x}, {y}))) END AS corr FROM leads"""
    for x in CORRELATION_COLUMNS for y in CORRELATION_COLUMNS)


# ---------------------------------------------------------------- distributions

def lead_histograms(spark: SparkSession, base_dir: str, bins: int = 40) -> DataFrame:
    long = profile.long_values(leads(spark, base_dir), NUMERIC, name_col="measure",
                               value_col="v", value_type="double")
    h = profile.equal_width_histogram(long, ["measure"], "v", bins)
    return h.select("measure", F.col("bin").cast("int"), "lower", "count")


LEAD_HISTOGRAMS_SQL = """
WITH long AS (""" + " UNION ALL ".join(
    f"SELECT '{m}' AS measure, CAST({m} AS DOUBLE) AS v FROM leads" for m in NUMERIC) + """),
s AS (SELECT measure, min(v) AS mn, (max(v) - min(v)) / 40 AS w FROM long GROUP BY 1),
g AS (SELECT measure, mn, w, unnest(range(40)) AS bin FROM s),
c AS (SELECT measure, CASE WHEN w = 0 THEN 0 ELSE least(CAST(floor((v - mn) / w) AS BIGINT), 39)
             END AS bin, count(*) AS n FROM long JOIN s USING (measure) GROUP BY 1, 2)
SELECT g.measure, CAST(g.bin AS INTEGER) AS bin, mn + g.bin * w AS lower,
       coalesce(n, 0) AS count
FROM g LEFT JOIN c ON c.measure = g.measure AND c.bin = g.bin
"""


def lead_density_2d(spark: SparkSession, base_dir: str, x_col: str = "time_spent_on_website",
                    y_col: str = "page_views_per_visit") -> DataFrame:
    """Joint Gaussian density of two measures per conversion status, with marginals.

    Rows with kind 'joint' carry (x, y, density); 'x' and 'y' rows are the marginal densities. Points further
    than four bandwidths from all leads have no row: the density is 0 there.
    """
    df = leads(spark, base_dir).select(F.col(LABEL).alias("status"), F.col(x_col).alias("x"), F.col(y_col).alias("y"))
    none = F.lit(None).cast("double")
    found = [lattice_density(df, "status", axes).withColumns({"kind": F.lit(kind)} | {a: none for a in "xy" if a not in axes})
             for kind, axes in (("joint", ["x", "y"]), ("x", ["x"]), ("y", ["y"]))]
    return functools.reduce(DataFrame.unionByName, found).select("kind", "status", "x", "y", "density")


# ---------------------------------------------------------------- features and split

def feature_matrix(df: DataFrame) -> DataFrame:
    cols = [F.col("ID")] + [F.col(c).cast("double").alias(c) for c in NUMERIC]
    cols += [F.when(F.col(c) == "Yes", 1).otherwise(0).cast("int").alias(c) for c in CHANNELS]
    for feature, levels in ONE_HOT_LEVELS.items():
        cols += [F.when(F.col(feature) == lvl, 1).otherwise(0).cast("int")
                 .alias(f"{feature}_{lvl.replace(' ', '_')}") for lvl in levels]
    cols.append(F.col(LABEL))
    return df.select(*cols)


FEATURE_COLUMNS = NUMERIC + CHANNELS + [f"{f}_{lvl.replace(' ', '_')}"
                                        for f, lv in ONE_HOT_LEVELS.items() for lvl in lv]


def lead_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return feature_matrix(leads(spark, base_dir))


LEAD_FEATURE_MATRIX_SQL = "SELECT ID, " + ", ".join(
    [f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC]
    + [f"CAST(CASE WHEN {c} = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS {c}" for c in CHANNELS]
    + [f"CAST(CASE WHEN {f} = '{lvl}' THEN 1 ELSE 0 END AS INTEGER) AS {f}_{lvl.replace(' ', '_')}"
       for f, lv in ONE_HOT_LEVELS.items() for lvl in lv]) + ", status FROM leads"

TEST_SHARE = 0.3
DEFAULT_SEED = 1


def assign_split(df: DataFrame, seed: int = DEFAULT_SEED, test_share: float = TEST_SHARE,
                 key: str = "ID") -> DataFrame:
    """Seeded 70/30 assignment that does not depend on partitioning or on the label.

    A hash of the seed and the key puts the leads in random order; the first ``test_share``
    of them are the test set. The place to cut is found from counts per leading 16 bits of
    the hash and a sort of the one group that the cut falls in. Rows with equal keys stay together.
    """
    u = F.xxhash64(F.lit(f"split {seed}"), F.col(key))
    group = F.shiftright(u, 48)
    sizes = sorted((r["g"], r["count"]) for r in df.groupBy(group.alias("g")).count().collect())
    left = round(test_share * sum(n for _, n in sizes))
    for g, n in sizes:
        if left <= n:
            break
        left -= n
    if not left:
        return df.withColumn("split", F.lit("train"))
    cut = df.where(group == g).select(u.alias("u")).orderBy("u").limit(left).agg(F.max("u")).first()[0]
    return df.withColumn("split", F.when(u <= cut, "test").otherwise("train"))


def lead_train_test_split(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED,
                          out_dir: str | None = None) -> DataFrame:
    """Store each lead's split with its label; return the classes' shares in each split."""
    path = f"{out_dir or job_folder(spark, 'lead_split')}/assignment"
    assign_split(leads(spark, base_dir).select("ID", LABEL), seed).write.mode("overwrite").parquet(path)
    counts = spark.read.parquet(path).groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("split").agg(F.sum("n").alias("_t"))
    return counts.join(F.broadcast(totals), "split").select(
        "split", LABEL, "n", (F.col("n") / F.col("_t")).alias("share"))
