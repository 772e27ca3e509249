"""Quality rules for documents, with boilerplate measured across documents."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.lines import line_key, lines_by_host
from ledgerlens.llm.store import stored
from ledgerlens.operators.dimensions import bounded_broadcast
from ledgerlens.sources.tables import table_path

SYMBOLS = re.compile(r"[#*$%&|<>]")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: str) -> tuple[int, ...]:
    """The figures named in ``COUNTS``. Words are parted by ASCII white space."""
    data = text.encode()
    words = data.split()
    blanks = sum(data.count(c) for c in (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"))
    lines = [x for x in data.split(b"\n") if x.strip()]
    triples = list(zip(words, words[1:], words[2:]))
    seen = Counter(triples)
    repeated, covered = 0, 0
    if len(seen) < len(triples):
        for i, triple in enumerate(triples):
            if seen[triple] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return len(words), len(text) - blanks, len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated


def boilerplate_lengths(docs: DataFrame, min_docs: int) -> DataFrame:
    """``host``, ``page`` and ``removed``: the characters, with line breaks, of a text's boilerplate lines.

    ``docs`` has ``host``, ``page`` (a hash of the text) and ``text``. Texts without such lines are left out.
    """
    known = stored(lines_by_host(docs, "host").where(F.col("pages") >= min_docs).select("host", "key"), "boilerplate")
    lines = F.transform(F.split("text", "\n", -1), lambda x: F.struct(line_key(x).alias("key"), (F.length(x) + 1).alias("n")))
    return (docs.select("host", "page", F.posexplode(lines).alias("at", "line")).select("host", "page", "at", "line.*").where("key != 0")
            .join(bounded_broadcast(known), ["host", "key"]).select("host", "page", "at", "n").distinct()
            .groupBy("host", "page").agg(F.sum("n").alias("removed")))


def judge_quality(docs: DataFrame, host: str = "source", min_docs: int = 10,
                  min_left: float = 0.5, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Keep or reject each document by its own figures and by what boilerplate leaves.

    Lines found in at least ``min_docs`` distinct documents of a host are removed, however many it has; a document left with under ``min_left`` of its characters is depleted and
    rejected. So are documents of under ``min_words`` words or with over ``max_repeated`` of their
    words in repeated three-word windows (``base_failed``).

    Returns ``doc_id``, the figures, ``base_failed``, ``left_share`` and ``kept``, a row for each
    row. A null text counts as an empty one, which is rejected. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col(host), F.lit("")).alias("host"))
    docs = docs.withColumn("page", F.xxhash64("text"))
    removed = stored(boilerplate_lengths(docs, min_docs), "removed")

    def count(batches):
        for batch in batches:
            columns = list(zip(*(text_counts(t.as_py()) for t in batch["text"]))) or [()] * len(COUNTS)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns), batch["host"], batch["page"], batch["length"]],
                ["doc_id", *COUNTS, "host", "page", "length"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text", "host", "page", F.length("text").alias("length")).mapInArrow(
        count, f"doc_id {id_type}, {', '.join(f'{c} long' for c in COUNTS)}, host string, page long, length int")
    # The last line has no line break, so a text of boilerplate only would be left with -1 characters.
    share = F.when(F.col("removed").isNull(), 1.0).otherwise(F.greatest(F.col("length") - F.col("removed"), F.lit(0)) / F.col("length"))
    counted = counted.join(bounded_broadcast(removed), ["host", "page"], "left").withColumn("left_share", share)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return counted.select("doc_id", *COUNTS, failed.alias("base_failed"), "left_share",
                          (~failed & (F.col("left_share") >= min_left)).alias("kept"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return judge_quality(spark.read.parquet(table_path(base_dir, "documents")))
