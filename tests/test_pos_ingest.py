"""Raw ingest validation: counts against reference SQL and schema enforcement."""

import os
import tempfile

import pytest

from ledgerlens.plans.pos_ingest import POS_RAW_INGEST_VALIDATION_SQL, pos_raw_ingest_validation
from ledgerlens.sources.tables import SchemaMismatch, load_table
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_counts_match_reference_sql(spark, sf_dir, odd_dir, which):
    base = sf_dir if which == "sf" else odd_dir
    assert_same_rows(pos_raw_ingest_validation(spark, base), POS_RAW_INGEST_VALIDATION_SQL, base)


def test_retyped_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="ledgerlens-schema-")
    spark.createDataFrame([(1, "x")], "id string, order_id string").write.parquet(
        os.path.join(folder, "pos_refunds.parquet"))
    with pytest.raises(SchemaMismatch):
        load_table(spark, folder, "pos_refunds")
