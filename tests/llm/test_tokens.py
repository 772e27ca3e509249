"""Encoding against the tokenizer library applied to whole texts, and the round trip."""

import hashlib
import random

import numpy as np

from ledgerlens.llm.tokens import codec, encode_texts, ranks_in


def expected(text):
    ids = np.array(codec(ranks_in())[0](text or ""), "<u4")
    return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()


def test_chunks_give_the_ids_of_the_whole_text(spark):
    rng = random.Random(2)
    parts = ["hello", " world", "'ll", "'", " ", "  ", "\n", "\n\n ", "\t", "12", "é", "日本", "!?", " ...", "\u00a0", "\x1c", "\u2003", "a" * 70, " " * 50, "🙂", "I'd"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(800))) for _ in range(80)]
    texts += [None, "", " ", "x" * 3000, " " * 3000, "1" * 500, "<|endoftext|>", "same", "same", "same " * 400, "same " * 400]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, k int")
    found = {r.doc_id: tuple(r)[1:] for r in encode_texts(docs, ranks_in(), size=200, overlap=60).collect()}
    assert found == {i: expected(t) for i, t in enumerate(texts)}


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "a b " * 100)] * 2 + [(None, "a b " * 100), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert encode_texts(docs, ranks_in(), size=50, overlap=10).count() == 4
    assert encode_texts(docs.limit(0), ranks_in()).count() == 0
