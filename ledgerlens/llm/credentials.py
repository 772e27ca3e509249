"""Search for credentials in texts through a trigram index."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.store import stored
from ledgerlens.sources.tables import table_path


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]+", least=24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
)

Clause = frozenset[frozenset[str]]


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def trigram_query(pattern: str, most: int = 64) -> set[Clause]:
    """The trigrams that a match must hold, in lower case.

    Every clause must be met, by all trigrams of at least one of its alternatives. The
    pattern is read from left to right; as long as its parts stand for few strings,
    these are spelled out, and each run so spelled gives a clause. An empty set means that
    the pattern has no mandatory trigrams.
    """
    clauses: set[Clause] = set()

    def close(strings: set[str]) -> set[str]:
        if all(len(s) >= 3 for s in strings):
            clauses.add(frozenset(map(trigrams, strings)))
        return {""}

    def spelled(part) -> set[str] | None:
        """All strings that a part stands for, or nothing if they are many."""
        kind, value = str(part[0]), part[1]
        if kind == "LITERAL":
            return {chr(value).lower()}
        if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value) and len(value) <= 8:
            return {chr(c).lower() for _, c in value}
        if kind == "SUBPATTERN":
            return strings_of(value[-1])
        if kind == "BRANCH":
            found = [strings_of(x) for x in value[1]]
            return None if None in found else set().union(*found)
        if kind == "MAX_REPEAT" and value[1] == 1:
            found = strings_of(value[2])
            return None if found is None else found | ({""} if value[0] == 0 else set())
        return None

    def strings_of(parts) -> set[str] | None:
        strings = {""}
        for part in parts:
            more = spelled(part)
            if more is None or len(strings) * len(more) > most:
                return None
            strings = {a + b for a, b in product(strings, more)}
        return strings

    run = {""}
    for part in re._parser.parse(pattern):
        more = spelled(part)
        if more is None or len(run) * len(more) > most:
            run = close(run)
        if more is not None:
            run = {a + b for a, b in product(run, more)}
    close(run)
    return clauses


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Start, rank, end and kind of the matches of ``rule``, in characters.

    The text between the matches comes from a split by the same pattern, so the
    lengths of both add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("match"), values.alias("value"))
    span = "struct<start:int,rank:int,end:int,kind:string>"

    def step(state, part):
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        one = F.array(F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"),
                               F.lit(rule.kind).alias("kind")).cast(span))
        kept = F.when(F.length(part["value"]) >= rule.least, F.concat(state["spans"], one)).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    none = F.array().cast(f"array<{span}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    matched = F.slice(parts, 1, F.size(found))
    return F.when(F.exists(values, lambda v: F.length(v) >= rule.least),
                  F.aggregate(matched, start, step, lambda s: s["spans"])).otherwise(none)


# Letters from rare to frequent; everything else is rarer.
FREQUENCY = "zqxjkvbpygfwmucldrhsnioate"


def covering(clause: Clause) -> frozenset[str]:
    """Few trigrams, of which each alternative of ``clause`` holds at least one.

    Takes the trigram that most of the alternatives left share, and the rarest letters of equals.
    """
    left, chosen = set(clause), set()
    while left:
        chosen.add(min(frozenset().union(*left), key=lambda g: (-sum(g in grams for grams in left), sum(map(FREQUENCY.find, g)), g)))
        left = {grams for grams in left if not grams & chosen}
    return frozenset(chosen)


def candidates(texts: DataFrame, queries: dict[str, set[Clause]]) -> DataFrame:
    """The keys of ``texts`` whose trigrams satisfy a query, and the ``kinds`` of these.

    The inverted index holds few trigrams that cover the queries' clauses. Each has a column that marks the
    texts in its posting list. For each query, the lists of a clause are united and those of its clauses
    intersected. Texts are put into lower case and read once for all trigrams.
    """
    needed = {kind: [covering(clause) for clause in query] for kind, query in queries.items()}
    low = F.lower("text")
    grams = sorted({g for clauses in needed.values() for some in clauses for g in some})
    index = texts.select("key", *[low.contains(g).alias(f"has {g}") for g in grams]).groupBy("key").agg(
        *[F.bool_or(F.col(f"`has {g}`")).alias(f"has {g}") for g in grams])
    met = {kind: reduce(Column.__and__, [reduce(Column.__or__, [F.col(f"`has {g}`") for g in sorted(some)]) for some in clauses])
           for kind, clauses in needed.items()}
    return index.where(reduce(Column.__or__, met.values())).select(
        "key", F.array_compact(F.array(*[F.when(m, F.lit(kind)) for kind, m in met.items()])).alias("kinds"))


def find_credentials(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``doc_id`` and ``found`` of every row: the spans of all rules, by start and rule.

    A rule runs only on the texts that satisfy its trigram query; one without mandatory
    trigrams runs on every text. Matches of a rule are leftmost and don't overlap; those of
    different rules may. A null text has no spans. Equal texts share their postings,
    repeated rows get a row each, and other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    matches = stored(candidates(texts, queries), "candidates") if queries else texts.select(
        "key", F.array().cast("array<string>").alias("kinds")).limit(0)
    found = []
    for order, rule in enumerate(rules):
        one = spans(F.col("text"), rule, order)
        if rule.kind in queries:
            one = F.when(F.array_contains("kinds", rule.kind), one).otherwise(F.array().cast(
                "array<struct<start:int,rank:int,end:int,kind:string>>"))
        found.append(one)
    return texts.join(matches, "key", "left").select("doc_id", F.array_sort(F.concat(*found)).alias("found"))


def written(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_credentials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and spans of the credentials in every document."""
    found = find_credentials(spark.read.parquet(table_path(base_dir, "documents")))
    base = F.filter("found", lambda s: s["rank"] < len(BASE_RULES))
    counts = [F.size(F.filter("found", lambda s: s["rank"] == i)).cast("long").alias(f"n_{r.kind}")
              for i, r in enumerate(BASE_RULES)]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"))
