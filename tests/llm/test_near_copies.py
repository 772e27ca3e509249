"""Near copies against all pairs compared by brute force."""

import random
import re
from itertools import combinations

import pyarrow as pa

from ledgerlens.llm import near_copies
from ledgerlens.llm.near_copies import bits_apart, cost_boundary, drop_near_copies, frequency_levels, keys_of, link_near_copies, mean_list_length, parity, set_key

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingle_set(text) for _, text in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    return sorted((doc, len(s), min(d for (d, _), h in zip(rows, group) if h == g))
                  for (doc, _), s, g in zip(rows, sets, group))


def made_up_texts(rng):
    """Families of texts that differ in more and more words, of many lengths."""
    for _ in range(60):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice((1, 3, 5, 6, 8, 12, 20, 40, 90, 200)))]
        yield " ".join(base)
        for _ in range(rng.randrange(6)):
            other = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25 + 1)):
                other[rng.randrange(len(other))] = f"x{rng.randrange(9)}"
            yield rng.choice((" ", "\n", " \t")).join(other[:rng.choice((len(other), max(1, len(other) - 1)))])


def test_links_are_those_of_all_pairs(spark):
    rng = random.Random(3)
    texts = [*made_up_texts(rng), None, "", " \n ", "One", "one", "É a b c d e", "é a b c d e", "a\x1cb c", "a\x1cb C"]
    texts += ["same words again and again here"] * 30
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, text_key string, component int")
    found = sorted(tuple(r) for r in link_near_copies(docs, sample=1).select("doc_id", "n_shingles", "component_id").collect())
    assert found == brute_force(rows)


def test_long_lists_are_compared_in_parts(spark):
    words = "in short all of our shops are closed today because of".split()
    rows = [(i, " ".join([*words, f"a{i % 25}", f"b{i % 7}", *(f"c{i // 9}x{k}" for k in range(i % 4))])) for i in range(150)]
    found = link_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), sample=1, part=3).collect()
    assert sorted(tuple(r) for r in found) == brute_force(rows)


def test_lists_are_measured_by_different_sets(spark):
    import numpy as np

    def measured(*texts):
        docs = spark.createDataFrame([(t,) for t in texts], "text string")
        return mean_list_length(docs, lambda: np.zeros(1 << 24, np.uint8), 75)

    assert measured() == measured("", "a b c d e", "A b c d e", "v w x y z") == 1
    # Prefixes of five shingles have two, in the order of their hashes; those of three sets that share four are alike but for the own one.
    assert 1 < measured(*(f"a b c d e f g h {i}" for i in range(3))) <= 3


def test_shingles_are_counted_in_all_texts(spark, monkeypatch):
    import numpy as np

    measured = []

    def keep_levels(texts, levels, percent):
        measured.append(levels())
        return 1.0

    monkeypatch.setattr(near_copies, "mean_list_length", keep_levels)
    rows = [(i, f"all of these share it {i} {i + 1000} {i + 2000}") for i in range(60)]
    link_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    common = next(near_copies.shingles(pa.array(["all of these share it"])))
    assert measured[0][common & (near_copies.SLOTS - 1)].tolist() == [np.ceil(np.log2(60))]


def test_stored_documents_are_linked_as_by_all_pairs(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").where("doc_id < 300").select("doc_id", "text")
    found = sorted(tuple(r) for r in link_near_copies(docs).collect())
    assert found == brute_force([tuple(r) for r in docs.collect()])


def test_a_chain_of_links_is_one_group(spark):
    words = [f"w{i}" for i in range(80)]
    rows = [(99 - k, " ".join(words[k:k + 40])) for k in range(40)]
    assert {r.component_id for r in link_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {60}


def test_one_document_of_each_group_stays(spark):
    text = "the quick brown fox jumps over the lazy dog and runs far away from here now"
    rows = [(3, text), (2, text + " ."), (2, text + " ."), (5, "another text"), (5, "with the same id"), (None, "no id"), (7, None), (8, ""), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' component", "1 text_key", "2 row")
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, "no id"), (2, text + " ."), (5, "another text"), (5, "with the same id"), (7, ""), (8, ""), (8, "")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert link_near_copies(docs).count() == drop_near_copies(docs).count() == 0


def test_parity_bits_of_sets_of_different_size(spark):
    import numpy as np

    items = np.sort(np.random.default_rng(2).integers(0, 1 << 60, 1100))
    rows = [(parity(items).tolist(), parity(items[:1000]).tolist())]
    pair = spark.createDataFrame(rows, "a array<long>, b array<long>")
    assert (len(rows[0][0]), len(rows[0][1])) == (128, 64)
    assert [90 < r[0] <= 100 and r[0] == r[1] for r in pair.select(bits_apart("a", "b"), bits_apart("b", "a")).collect()] == [True]


def test_similar_sets_share_a_key_whatever_the_boundary():
    import numpy as np

    rng = np.random.default_rng(1)
    for _ in range(400):
        a = np.unique(rng.integers(0, 1 << 60, rng.integers(1, 40)))
        b = np.unique(np.concatenate((a[rng.random(len(a)) < 0.9], rng.integers(0, 1 << 60, rng.integers(0, 3)))))
        if len(b) and set(a) != set(b) and 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b)):
            levels = frequency_levels(a[::2], rng.integers(1, 1000, len(a[::2])))
            assert len(parity(a)) != len(parity(b)) or np.bitwise_count((parity(a) ^ parity(b)).view(np.uint64)).sum() <= len(np.setxor1d(a, b))
            for boundary in (0, 4, 10, 20, 100):
                assert set(keys_of(a, levels, 75, boundary)[0]) & set(keys_of(b, levels, 75, boundary)[0])
    assert set_key(np.array([1, 2])) != set_key(np.array([1, 3]))
    assert cost_boundary({}, 1.0, 75) == 0
