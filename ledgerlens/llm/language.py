"""Language identification by a sparse linear model on character n-grams."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.store import small_batches
from ledgerlens.sources.tables import table_path

FEATURES = 1 << 15
UNKNOWN = "und"


@functools.lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point itself if it is a letter, else a space."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], np.uint32)


def ngram_counts(text: str) -> np.ndarray | None:
    """Hashed counts of a text's letter n-grams of one to three; null if it has no letter."""
    codes = letters()[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    if not (codes != 32).any():
        return None
    codes = np.concatenate(([32], codes, [32])).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA6B) + codes[2:]
    grams = np.concatenate((codes, pairs, triples)) * np.uint32(0xC2B2AE35)
    return np.bincount(grams >> np.uint32(17), minlength=FEATURES)


def weigh(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's TF-IDF vector of length one."""
    index = np.flatnonzero(counts)
    values = (1 + np.log(counts[index])) * idf[index]
    return index.astype(np.int32), (values / np.sqrt(values @ values)).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = ngram_counts(text) if text and self.languages else None
        if counts is None:
            return UNKNOWN, 0.0
        index, values = weigh(counts, self.idf)
        p = softmax(values @ self.weights[index] / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_regularised_leader(rows: list, classes: int, alpha: float = 0.5, beta: float = 1.0,
                                  l1: float = 0.02, l2: float = 0.01, epochs: int = 3) -> np.ndarray:
    """Multinomial logistic regression, with steps per coordinate and an elastic-net penalty.

    ``rows`` are (indices, values, class). Coordinates whose accumulated gradient stays
    within ``l1`` keep a weight of exactly zero.
    """
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def solve(z, n):
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            index, values, label = rows[i]
            zi, ni = z[index], n[index]
            w = solve(zi, ni)
            error = softmax(values @ w)
            error[label] -= 1
            g = np.outer(values, error)
            z[index] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[index] = ni + g * g
    return solve(z, n).astype(np.float32)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which the calibration rows are likeliest."""
    if not len(labels):
        return 1.0
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in TEMPERATURES]
    return float(TEMPERATURES[int(np.argmin(loss))])


TEMPERATURES = np.geomspace(0.02, 5, 120)


def train_language_model(labelled: DataFrame, per_language: int = 700) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``labelled``, whose ``doc_id`` only draws the sample.

    Document frequencies cover every row. The weights are fitted in Spark's driver on about
    ``per_language`` rows of each language, drawn by a hash of the id, with a fifth of them set
    aside for the temperature; only their sparse vectors are collected.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")

    def frequencies(batches):
        found = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                if (counts := ngram_counts(text.as_py())) is not None:
                    found += counts > 0
        index = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(index, pa.int32()), pa.array(found[index])], ["feature", "n"])

    rows = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages, idf = sorted(rows), np.full(FEATURES, np.log(1 + sum(rows.values())) + 1)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), idf)
    for r in (labelled.select("text").mapInArrow(frequencies, "feature int, n long")
              .groupBy("feature").agg(F.sum("n").alias("n")).collect()):
        idf[r.feature] -= np.log(1 + r.n)

    def vectors(batches):
        for batch in batches:
            out = [(*weigh(c, idf), languages.index(lang)) for text, lang in zip(batch["text"], batch["lang"].to_pylist())
                   if (c := ngram_counts(text.as_py())) is not None]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0].tobytes() for x in out], pa.binary()), pa.array([x[1].tobytes() for x in out], pa.binary()),
                 pa.array([x[2] for x in out], pa.int32())], ["index", "value", "label"])

    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    limit = F.coalesce(*[F.when(F.col("lang") == x, int(1e6 * min(1, per_language / n))) for x, n in rows.items()])
    sample = [(np.frombuffer(r["index"], np.int32), np.frombuffer(r["value"], np.float32), r["label"])
              for r in labelled.where(draw < limit).mapInArrow(vectors, "index binary, value binary, label int").collect()]
    weights = follow_the_regularised_leader([x for i, x in enumerate(sample) if i % 5], len(languages))
    aside = sample[::5]
    logits = np.array([v @ weights[i] for i, v, _ in aside]).reshape(-1, len(languages))
    return LanguageModel(languages, weights, idf, fit_temperature(logits, np.array([x[2] for x in aside], int)))


def is_held_out() -> Column:
    """Whether a row takes no part in training: by a hash of its id; true for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def language_of(docs: DataFrame) -> Column:
    """``lang_pred`` and ``score`` of ``text``, by a model of the rows of ``docs`` that aren't held out."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(train_language_model(docs.where(~is_held_out())))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict("text")


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every ``text``; return ``doc_id``, ``held_out``, ``lang_pred``, ``score``.

    The model is trained on the rows that aren't held out: those whose id, as text, has a
    CRC-32 not divisible by 5. Null ids are held out. A text that is null or has no letter is
    ``und`` with score 0; so is every text if no row is labelled. Repeated rows get a row each,
    and other columns are ignored. Of equally likely languages the first by name is taken.
    """
    found = docs.select("doc_id", is_held_out().alias("held_out"), language_of(docs).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def keep_known_languages(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` in a language that the model knows and recognises with ``least_score``.

    Null texts and texts without a letter go. Rows are judged one by one, repeated ones alike.
    """
    found = language_of(docs)
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= least_score))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_languages(spark.read.parquet(table_path(base_dir, "documents")))
