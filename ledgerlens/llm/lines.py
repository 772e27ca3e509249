"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.store import stored
from ledgerlens.sources.tables import table_path


def line_key(line: Column) -> Column:
    """Hash of a line without case and outer or repeated white space; 0 if it is blank."""
    plain = F.trim(F.regexp_replace(F.lower(line), r"\s+", " "))
    return F.when(plain == "", F.lit(0).cast("long")).otherwise(F.xxhash64(plain))


def line_keys(text: Column) -> Column:
    return F.transform(F.split(text, "\n", -1), line_key)


def lines_by_host(docs: DataFrame, host: str) -> DataFrame:
    """``host``, ``key``, ``pages``, ``total``: how many of a host's pages hold a line.

    Pages of one host with the same text count as one page, so that a text copied many
    times isn't taken for boilerplate. A null host is the empty host.
    """
    pages = (docs.where(F.col("text").isNotNull())
             .select(F.coalesce(F.col(host), F.lit("")).alias("host"),
                     F.xxhash64("text").alias("page"),
                     F.array_distinct(line_keys(F.col("text"))).alias("keys"))
             .groupBy("host", "page").agg(F.first("keys").alias("keys")))
    totals = pages.groupBy("host").agg(F.count("*").alias("total"))
    counts = (pages.select("host", F.explode("keys").alias("key")).where("key != 0")
              .groupBy("host", "key").agg(F.count("*").alias("pages")))
    return counts.where("pages > 1").join(totals, "host")


def frequent_lines(docs: DataFrame, host: str, ratio: float, min_pages: int) -> DataFrame:
    """``host`` and the array ``frequent`` of its lines above both limits.

    A host has at most (its lines per page) / ``ratio`` such lines, however large it is,
    so the arrays stay short.
    """
    lines = lines_by_host(docs, host).where(
        (F.col("pages") >= min_pages) & (F.col("pages") > ratio * F.col("total")))
    return stored(lines.groupBy("host").agg(F.collect_list("key").alias("frequent")), "frequent-lines")


def _length(array: str) -> Column:
    return F.when(F.col(array).isNull(), 0).otherwise(F.size(array)).cast("long")


def drop_site_lines(docs: DataFrame, host: str = "source", ratio: float = 0.05,
                    min_pages: int = 5) -> DataFrame:
    """``docs`` with the lines removed that over ``ratio`` of the host's pages hold.

    The other columns stay as they are; ``n_lines`` and ``n_dropped`` are added, and
    replace columns of these names. Lines are compared without case and spacing; blank
    lines always stay. A null text stays null with no lines, an empty one has one line.
    Repeated rows are treated alike. Hosts with fewer than ``min_pages`` pages keep all.
    """
    frequent = frequent_lines(docs, host, ratio, min_pages)
    row = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(host), F.lit("")).alias("host"))
    lines = F.split("row.text", "\n", -1)
    rest = F.when(F.col("frequent").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.array_contains(F.col("frequent"), line_key(x))))
    parts = row.join(frequent, "host", "left").select("row", lines.alias("lines"), rest.alias("rest"))
    return parts.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in ("text", "n_lines", "n_dropped")],
                        F.array_join("rest", "\n").alias("text"), _length("lines").alias("n_lines"),
                        (_length("lines") - _length("rest")).alias("n_dropped"))


def site_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without its source's boilerplate lines."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return drop_site_lines(docs).select("doc_id", "source", "text", "n_lines", "n_dropped")
