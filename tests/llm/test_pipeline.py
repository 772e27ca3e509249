"""The stages of the corpus pipeline, one after the other."""

from pyspark.sql import functions as F

import corpus_pipeline as cp


def test_stages_and_result(spark, sf_dir, tmp_path):
    """Stored documents with made-up ones: a near copy, a leaked question, a text without letters, and two odd columns."""
    stored = spark.read.parquet(f"{sf_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    prose = " ".join(f"the {a} house and the {b} garden were near the old river" for a, b in zip("big small white green".split(), "wild quiet long wide".split()))
    question = max((r.text for r in benchmark.where("text is not null").collect()), key=len)
    # Each row: id, text. They are made up for this test.
    extra = [(10**9, prose + " where we played as children every summer"), (10**9 + 1, prose + " where we played as children every winter"),
             (10**9 + 2, f"{prose[:90]}\n{question}"), (10**9 + 3, "12345 67890"), (10**9 + 4, None)]
    more = spark.createDataFrame(extra, "doc_id long, text string").select("doc_id", "text", F.lit("en").alias("lang"), F.lit("made-up").alias("source"),
                                                                          F.length("text").cast(stored.schema["n_chars"].dataType).alias("n_chars"))
    docs = stored.unionByName(more).withColumns({"n_lines": F.lit("kept"), "others": F.lit(7)})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    assert [name for name, _ in cp.STAGES] == ["language", "site lines", "near copies", "benchmarks", "tokens"]
    cleaned = cp.without_site_lines(spark, docs, str(tmp_path))
    assert cleaned.schema.names == docs.schema.names and cleaned.count() == docs.count()
    assert cleaned.where("n_lines != 'kept' or others != 7 or n_chars != length(text)").count() == 0

    rows = {r.doc_id: r for r in cp.run(spark, str(tmp_path)).collect()}
    assert {i - 10**9 for i in rows if i >= 10**9} == {0}
    assert rows[10**9].n_tokens > 20 and len(rows) > 0.5 * stored.count()
