"""Removal of site lines, by hand-worked pages."""

from ledgerlens.llm.lines import drop_site_lines


def test_lines_above_the_ratio_go(spark):
    rows = [(i, f"body {i}\nHome  | About\n\nrare {i % 10}", "a") for i in range(20)]
    rows += [(100, "home | about\nalone", "b"), (101, None, "a"), (102, "", "a"), (103, "HOME | ABOUT", "a"), (104, "no host", None), (None, "no id\nhome | about", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "7 n_dropped", "'x' frequent", "'y' host", "'z' _host", "1 lines")
    out = drop_site_lines(docs, ratio=0.2)
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in out.collect()}
    assert found[3] == ("body 3\n\nrare 3", 4, 1)
    assert found[100] == ("home | about\nalone", 2, 0)
    assert found[101] == (None, 0, 0) and found[102] == ("", 1, 0) and found[103] == ("", 1, 1)
    assert found[104] == ("no host", 1, 0) and found[None] == ("no id", 2, 1)
    assert set(docs.columns) <= set(out.columns) and {(r.frequent, r.host, r._host) for r in out.collect()} == {("x", "y", "z")}


def test_copies_of_a_page_count_once_and_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([(i, "one text\nof two lines", "a") for i in range(50)] + [(99, "other", "a")], "doc_id long, text string, source string")
    assert drop_site_lines(docs).where("n_dropped > 0").count() == 0
    assert drop_site_lines(docs.limit(0)).count() == 0


def test_rows_stay_whole(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert drop_site_lines(docs).count() == docs.count()
