"""Spans of credentials against Python's own search. All credentials here are made up."""

import random
import re

from ledgerlens.llm.credentials import BASE_RULES, MORE_RULES, Rule, covering, find_credentials, trigram_query


def plain(text, rules):
    return sorted((m.start(), i, m.end(), r.kind) for i, r in enumerate(rules)
                  for m in re.finditer(r.pattern, text or "", re.ASCII) if len(m[r.group]) >= r.least)


def test_same_spans_as_a_plain_search(spark):
    rng = random.Random(4)
    parts = ["password", "PassWd", " = ", ":", "'", '"', "api_key", "APIKEY", "token", "secret", "abc123XYZ", "x/y+z", " ", "\n", "é🙂", "AKIA", "AKIA" + "Q7" * 9,
             "0123456789abcdef" * 2, "deadbeef", "ghp_" + "a1" * 20, "xoxb-" + "1" * 12, "sk_live_" + "b" * 20, "-----BEGIN RSA PRIVATE KEY-----", "eyJhbGciOiJI.eyJzdWIiOiIx.abc", "K"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(400)] + [None, "", "a" * 100_000, "ſecret=abcdefgh", "toKen=abcdefgh"]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, key string").selectExpr("*", "1 kinds")
    rules = BASE_RULES + MORE_RULES
    for r in find_credentials(docs, rules).collect():
        assert [tuple(s) for s in r.found] == plain(texts[r.doc_id], rules), texts[r.doc_id]
    assert find_credentials(docs.limit(0)).count() == 0


def test_rules_without_trigrams_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "ab 12"), (1, "ab 12"), (None, None)], "doc_id long, text string")
    rows = find_credentials(docs, (Rule("number", r"[0-9]+"),)).collect()
    assert sorted(len(r.found) for r in rows) == [0, 1, 1]


def test_every_match_meets_its_trigram_query():
    samples = {"assign": "API_KEY=abcdef", "access": "AKIA1", "private_key": "-----BEGIN PRIVATE KEY-----", "code_host": "gho_" + "a" * 36}
    for rule in BASE_RULES + MORE_RULES:
        query = trigram_query(rule.pattern)
        assert bool(query) == (rule.kind != "hex")
        if rule.kind in samples:
            text = samples[rule.kind].lower()
            assert all(any(all(g in text for g in grams) for grams in clause) for clause in query)
        assert all(grams & covering(clause) for clause in query for grams in clause)
    assert len({g for rule in BASE_RULES + MORE_RULES for clause in trigram_query(rule.pattern) for g in covering(clause)}) < 20
