"""Loading source tables with a declared-schema check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it with another type."""


def check_schema(df: DataFrame, declared: StructType, name: str = "table") -> DataFrame:
    """Fail when a declared column is missing or typed differently; keep declared order.

    Extra columns in the source are dropped, so later projections stay pruned.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` and check it against its declared schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    declared = SCHEMAS.get(name)
    return check_schema(df, declared, name) if declared is not None else df


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a header CSV export with an explicit schema (no inference pass)."""
    return (spark.read.option("header", True).option("mode", "FAILFAST")
            .schema(schema).csv(path))


class Tables:
    """Lazy accessor for the source tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load_table(self.spark, self.base_dir, name)
