"""Raw point-of-sale ingest: declared-schema reads, exact de-duplication and a
quarantine of rows that break references, with a count per table and reason.

Each source is read once against its declared schema (a missing or retyped column
fails the run), de-duplicated on all columns and stored; the reference checks read
the stored copies, so the lineage of the de-duplication is cut before the anti-joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.dimensions import bounded_broadcast
from ledgerlens.session import job_folder
from ledgerlens.sources.tables import load_table

RAW_TABLES = ["pos_orders", "pos_line_items", "pos_modifications", "pos_refunds",
              "promo_redemptions", "user_funds", "menu_versions", "store_versions"]

# (table, reason, column, referenced table, referenced column)
REFERENCE_RULES = [
    ("pos_line_items", "orphan_order", "order_id", "pos_orders", "id"),
    ("pos_refunds", "orphan_order", "order_id", "pos_orders", "id"),
    ("promo_redemptions", "orphan_order", "order_id", "pos_orders", "id"),
    ("pos_modifications", "orphan_line", "line_item_id", "pos_line_items", "id"),
    ("pos_line_items", "unknown_menu_id", "item_id", "menu_versions", "id"),
    ("pos_modifications", "unknown_menu_id", "modifier_id", "menu_versions", "id"),
]
SMALL_REFERENCES = {"menu_versions"}


def pos_raw_ingest_validation(spark: SparkSession, base_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    out = out_dir or job_folder(spark, "pos_raw_ingest")
    raw = {t: load_table(spark, base_dir, t) for t in RAW_TABLES}
    for t, df in raw.items():
        df.dropDuplicates().write.mode("overwrite").parquet(f"{out}/clean/{t}")
    clean = {t: spark.read.parquet(f"{out}/clean/{t}") for t in RAW_TABLES}

    # Row counts come from the files' footers, so that each table is shuffled once.
    counts = [clean[t].agg((F.lit(raw[t].count()) - F.count("*")).alias("rows")).select(
        F.lit(t).alias("table_name"), F.lit("exact_duplicate").alias("reason"), "rows") for t in RAW_TABLES]
    for table, reason, col, ref, ref_col in REFERENCE_RULES:
        keys = clean[ref].select(F.col(ref_col).alias("_k")).distinct()
        if ref in SMALL_REFERENCES:
            keys = bounded_broadcast(keys)
        src = clean[table].where(F.col(col).isNotNull())
        bad = src.join(keys, src[col] == keys["_k"], "left_anti")
        path = f"{out}/quarantine/{table}/reason={reason}"
        bad.write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit(reason).alias("reason"), "rows"))
    return reduce(DataFrame.unionByName, counts).where(F.col("rows") > 0)


POS_RAW_INGEST_VALIDATION_SQL = " UNION ALL ".join(
    [f"""SELECT '{t}' AS table_name, 'exact_duplicate' AS reason,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows"""
     for t in RAW_TABLES]
    + [f"""SELECT '{t}', '{r}', count(*) FROM (SELECT DISTINCT * FROM {t}) s
       WHERE s.{c} IS NOT NULL AND s.{c} NOT IN (SELECT {rc} FROM {ref} WHERE {rc} IS NOT NULL)"""
       for t, r, c, ref, rc in REFERENCE_RULES])
POS_RAW_INGEST_VALIDATION_SQL = (
    "SELECT table_name, reason, CAST(sum(rows) AS BIGINT) AS rows FROM ("
    + POS_RAW_INGEST_VALIDATION_SQL + ") GROUP BY 1, 2 HAVING sum(rows) > 0")
