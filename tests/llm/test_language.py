"""Language identification by its accuracy on held-out documents."""

from pyspark.sql import functions as F

from ledgerlens.llm.language import identify_languages, keep_known_languages


def test_held_out_documents_are_recognised(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang_pred != 'und'")
    right, calibrated = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg("score")).first()
    assert right > 0.97 and abs(right - calibrated) < 0.05


def test_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("lang_pred", F.lit("x"))
    more = spark.createDataFrame([(-1, None), (-2, ""), (-3, "123 !"), (None, "the house is here"), (-4, "Z" * 200_000)], "doc_id long, text string")
    found = identify_languages(docs.unionByName(more, allowMissingColumns=True))
    rows = {r.doc_id: r for r in found.where("doc_id < 0 or doc_id is null").collect()}
    assert found.count() == docs.count() + 5
    assert {rows[i].lang_pred for i in (-1, -2, -3)} == {"und"} and rows[-1].score == 0
    assert rows[None].held_out and rows[None].lang_pred != "und" and 0 < rows[-4].score <= 1


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in identify_languages(docs).collect()] == ["und"]
    assert identify_languages(docs.limit(0)).count() == 0


def test_filter_keeps_whole_rows(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("score", F.lit("own"))
    kept = keep_known_languages(docs.unionByName(spark.createDataFrame([(None, "123", None, "own")], "doc_id long, text string, lang string, score string"), allowMissingColumns=True))
    assert kept.columns == docs.columns and 0.97 * docs.count() < kept.count() <= docs.count()
    assert kept.where("doc_id is null or score != 'own'").count() == 0
