"""Quality figures against plain definitions, and the line limits on made-up hosts."""

import re

from ledgerlens.llm.quality import judge_quality, text_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    dup = sum(1 for i, x in enumerate(lines) if WORD.search(x) and x in lines[:i])
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)


def test_counts():
    for text in ("", " \n\t", "a b c a b c a", "x\nx\n \n \nx y", "é\u00a0z #*$ %&|<>", "a a a a", "1 2 3 9 1 2 3 4 2 3 4", "a\x1cb a\x0bb\x0cc\rd", "k\r\nk\nk\r"):
        assert text_counts(text) == plain_counts(text), text


def test_stored_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where("length(text) < 3000")
    for r in judge_quality(docs).join(docs.dropDuplicates(["doc_id"]).select("doc_id", "text"), "doc_id").limit(300).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(r.text)


def test_documents_of_boilerplate_are_rejected(spark):
    def words(i, n):
        return " ".join(f"w{i}x{k}" for k in range(n))

    menu = words("menu", 90)
    rows = [(i, f"{words(i, 60)}\n{menu if i < 20 else 'own'}", "a") for i in range(40)]
    rows += [(100, f"{menu.upper()} \n{words(100, 10)}", "a"), (101, f"{menu}\n{words(101, 10)}", "b"), (102, None, None), (103, "", "a"), (104, words(1, 60), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'x' host", "1 frequent", "2 kept")
    kept = {r.doc_id: (r.base_failed, r.kept) for r in judge_quality(docs).collect()}
    assert kept[100] == (False, False) and kept[101] == (False, True) and kept[104] == (False, True)
    assert kept[102] == kept[103] == (True, False)
    assert all(kept[i] == (False, i >= 20) for i in range(40))
    assert judge_quality(docs.limit(0)).count() == 0


def test_boilerplate_is_told_by_documents_however_large_the_host(spark):
    notice = " ".join(f"notice{k}" for k in range(90))
    rows = [(i, f"{notice}\nw{i} x\n\n{notice}" if i < 10 else f"{i} " + " ".join(f"w{i}x{k}" for k in range(60)), "a") for i in range(400)]
    rows += [(400 + i, notice, "a") for i in range(2)] + [(402, rows[0][1], "a")] + [(500 + i, f"{notice}\n{i}", "b") for i in range(8)] + [(508, f"{notice}\n7", "b")]
    judged = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeated=1.0).collect()}
    assert len(judged) == len(rows)
    assert {i for i, r in judged.items() if not r.kept} == {*range(10), 400, 401, 402}
    assert judged[400].left_share == 0 and judged[0].left_share == judged[402].left_share == len("w0 x\n") / len(rows[0][1])
