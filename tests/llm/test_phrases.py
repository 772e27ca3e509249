"""Collocations against a brute-force count in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm.marks import SLOTS
from ledgerlens.llm.phrases import Summary, counted_phrases, mine_phrases

SCHEMA = "doc_id long, text string, lang string, words int, n string"


def brute_force(rows, at_least, absorb, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        of = counts.setdefault(lang, Counter())
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            of.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, of in counts.items():
        found = {p: a for p, a in of.items() if len(p) > 1 and a >= at_least}
        gone = {p[i:i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= absorb * of[p[i:i + k]]}
        scored = []
        for p, a in found.items():
            score, k = min((1000 * a * totals[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
            if p not in gone:
                scored.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("absorb", [100, 60])
def test_equals_brute_force(spark, absorb):
    """Made-up texts of few words, with set phrases, odd separators, repeated rows and one long text."""
    rng = random.Random(5)
    vocabulary = ["Alpha", "beta", "gämma", "delta", "ÉTÉ", "x", "the", "of"]
    texts = []
    for i in range(300):
        parts = [rng.choice([rng.choice(vocabulary), "new york city hall", "of the", "a a a"]) for _ in range(rng.randrange(0, 30))]
        texts.append(("".join(p + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ".", " \r"]) for p in parts), rng.choice(["en", "de", None])))
    texts += [(None, "en"), ("", "fr"), (" ., ", None), texts[0], texts[0], ("New York city hall " * 5000, "en")]
    rows = spark.createDataFrame([(i, *row, 1, "x") for i, row in enumerate(texts)], SCHEMA).repartition(7)
    got = mine_phrases(rows, at_least=12, absorb=absorb, top=25, parts=5)
    assert sorted(map(tuple, got.collect())) == brute_force(texts, 12, absorb, 25)


def test_no_rows(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_merged_summaries_keep_all_frequent_keys():
    rng = np.random.default_rng(1)
    keys = np.minimum(rng.zipf(1.3, 20000), 10**9).astype(np.int64)
    total, at_least = Summary(len(keys) // 100 + 1), 100
    for part in np.array_split(keys, 9):
        one = Summary(total.capacity)
        for some in np.array_split(part, 5):
            one.add(some, np.ones(len(some), np.int64))
        total.lost += one.lost
        total.add(one.keys, one.counts)
        assert len(total.keys) <= total.capacity
    true = dict(zip(*np.unique(keys, return_counts=True)))
    assert 0 < total.lost < at_least
    kept = dict(zip(total.keys.tolist(), total.counts.tolist()))
    assert {k for k, n in true.items() if n >= at_least} <= set(kept)
    assert all(n <= true[k] <= n + total.lost for k, n in kept.items())


def test_partial_sums_do_not_grow_with_the_number_of_files(spark):
    context = spark.sparkContext
    texts = spark.range(0, 600, numPartitions=60).selectExpr("'deep sea' AS text", "'en' AS lang", "7L AS language")
    all_marked = context.broadcast(np.full(SLOTS >> 6, np.iinfo(np.uint64).max))
    sums = [r["count"] for r in counted_phrases(texts, all_marked).where("phrase = 'deep sea'").collect()]
    assert sum(sums) == 600 and len(sums) <= 2 * context.defaultParallelism
