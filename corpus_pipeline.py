"""Prepares documents for training, in stages that each keep, clean or encode them.

Every stage takes (spark, docs, base_dir) and returns a DataFrame. It is written as Parquet
and read back as the next stage's ``docs``, so each stage works on what the one before kept
and a failure repeats one stage only. Rows may have null ids and texts; repeated rows are
treated as documents of their own until near copies are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.benchmarks import drop_benchmark_leaks
from ledgerlens.llm.language import keep_known_languages
from ledgerlens.llm.lines import drop_site_lines
from ledgerlens.llm.near_copies import drop_near_copies
from ledgerlens.llm.store import stored
from ledgerlens.llm.tokens import encode_texts, ranks_in
from ledgerlens.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language that the model knows, recognised with some certainty."""
    return keep_known_languages(docs)


def without_site_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without their source's boilerplate lines; ``n_chars`` follows the text."""
    # The other columns are put aside, as some may be named like the counts that this adds.
    others = [c for c in docs.columns if c != "text"]
    cleaned = drop_site_lines(docs.select("source", "text", F.struct(*others).alias("others")))
    row = {c: F.col("others")[c] for c in others} | {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cleaned.select(*[row[c].alias(c) for c in docs.columns])


def one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id."""
    return drop_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_benchmark_leaks(docs, spark.read.parquet(table_path(base_dir, "benchmark")))


def encoded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token counts and digests of the documents that are left."""
    return encode_texts(docs, ranks_in())


STAGES = [
    ("language", known_language),
    ("site lines", without_site_lines),
    ("near copies", one_of_near_copies),
    ("benchmarks", without_benchmarks),
    ("tokens", encoded),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
