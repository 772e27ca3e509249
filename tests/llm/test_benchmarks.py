"""Benchmark items in documents, as they are and with other values. The questions are made up."""

from ledgerlens.llm.benchmarks import drop_benchmark_leaks, find_benchmark_leaks

QUESTION = "A farmer sells 12 apples and 7 pears at the market in Lyon for 40 euros. How many apples does the farmer sell if 12 more are picked before the sale?"
ITEMS = [(1, QUESTION), (2, "Which river flows through the old town and then into the northern sea?"), (3, None), (None, "x"), (4, ""), (5, "Two words")]
FILL = "This page has other words which say nothing of interest to anyone at all. " * 3


def leaks(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string").selectExpr("*", "1 key", "2 _leaked")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in find_benchmark_leaks(docs, items).collect()}
    kept = drop_benchmark_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(len(texts)) if not any(i == d for d, _ in found)]
    return found


def test_items_are_found_with_other_values_but_only_consistent_ones(spark):
    other = QUESTION.replace("12", "31").replace("7", "9").replace("Lyon", "Oslo").replace("40", "55")
    mixed = QUESTION.replace("sells 12", "sells 31")
    found = leaks(spark, [f"{FILL}{QUESTION} {FILL}", f"{FILL}\n{other}\n{FILL}", QUESTION.upper(), FILL, None, "", ITEMS[1][1], "two words", f"{FILL} two words", mixed])
    assert found == {(0, 1): False, (1, 1): True, (2, 1): False, (6, 2): False, (7, 5): False, (9, 1): True}


def test_items_full_of_names_and_numbers_are_found_in_any_case(spark):
    items = ["Compute 12 + 45 - 7 * 3 + 18 / 6 - 2.", "Did Anna meet Ben, Carl, Dora, Emil, Frida and Gustav in Paris?",
             "Welche Farbe hat der Mantel, den die Schwester der Lehrerin am Abend im Theater trug?", "Anna Schmidt"]
    texts = [f"{FILL}{t}\n{FILL}" for i in items[:3] for t in (i, i.lower(), i.upper())] + ["anna schmidt", f"{FILL} Anna Schmidt", "Compute 13 + 46 - 8 * 4 + 19 / 7 - 3."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_benchmark_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage, r.changed) for r in found) == [(i, i // 3, 1.0, False) for i in range(10)]


def test_values_that_do_not_fit_cost_only_their_own_windows(spark):
    item = "There were 5 birds on the roof and 5 cats under it while 8 dogs slept in the yard behind the old house"
    texts = [item.replace("5 birds", "6 birds").replace("5 cats", "7 cats").replace("8", "9")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    row, = find_benchmark_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    words = item.split()
    mixed = sum("5" in words[i:i + 5] for i in range(len(words) - 4))
    assert row.changed and row.coverage == 1 - mixed / (len(words) - 4)


def test_values_are_compared_behind_words_put_in_but_not_from_copy_to_copy(spark):
    item = "There were 5 birds on the roof and 5 cats under it while 8 dogs slept in the yard behind the old house"
    two_values = item.replace("5 birds", "6 birds").replace("5 cats", "7 cats")
    longer = two_values.replace("roof and", "roof today and")
    copies = " ".join(item.replace("5", n) for n in ("6", "7"))
    docs = spark.createDataFrame(list(enumerate([two_values, longer, copies])), "doc_id long, text string")
    found = {r.doc_id: r.coverage for r in find_benchmark_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"), least=0.1).collect()}
    assert found[1] <= found[0] < 1 and found[2] == 1


def test_phrases_that_an_item_repeats_do_not_confuse_its_values(spark):
    item = "Tom has 12 apples in the box and 7 apples in the box and 3 apples in the box so how many are there"
    text = item.replace("12", "31").replace("7", "9").replace("3 apples", "4 apples")
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row, = find_benchmark_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert row.changed and row.coverage == 1


def test_all_texts_of_an_item_are_searched(spark):
    items = spark.createDataFrame([(1, QUESTION), (1, ITEMS[1][1]), (1, QUESTION)], "item_id long, text string")
    docs = spark.createDataFrame([(1, QUESTION), (2, ITEMS[1][1]), (3, f"{QUESTION} {ITEMS[1][1]}"), (4, FILL)], "doc_id long, text string")
    assert sorted(tuple(r) for r in find_benchmark_leaks(docs, items).collect()) == [(i, 1, 1.0, False) for i in (1, 2, 3)]


def test_an_item_in_a_very_long_text(spark):
    other = QUESTION.replace("12", "31")
    docs = spark.createDataFrame([(1, FILL * 4000 + other + FILL * 4000), (2, FILL * 8000)], "doc_id long, text string")
    assert [r.doc_id for r in find_benchmark_leaks(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()] == [1]


def test_many_copies_and_empty_tables(spark):
    assert len(leaks(spark, [QUESTION] * 50 + [FILL] * 50)) == 50
    docs = spark.createDataFrame([(1, QUESTION)], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_benchmark_leaks(docs.limit(0), items).count() == find_benchmark_leaks(docs, items.limit(0)).count() == 0


def test_stored_documents_that_hold_an_item(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    texts = [(r.doc_id, " ".join(r.text.split())) for r in docs.collect()]
    whole = {(d, r.item_id) for r in items.collect() for d, t in texts if " ".join(r.text.split()) in t}
    found = {(r.doc_id, r.item_id) for r in find_benchmark_leaks(docs, items).collect()}
    assert whole and whole <= found
