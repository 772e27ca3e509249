"""Phrases whose words stand together more often than chance."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import mixed, part_hashes, prefix_sums
from ledgerlens.llm.marks import bits_of, marks
from ledgerlens.llm.store import small_batches, stored
from ledgerlens.sources.tables import table_path

LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
BLANKS = np.isin(np.arange(256), list(b" \t"))
LONGEST = 5
#: Phrases are mined in this order; longer ones only where all their pairs of words are frequent.
LEVELS = ((1,), (2,), (3, 4, 5))
AT_ONCE = 1 << 20


class Phrases(NamedTuple):
    """All phrases of one length in some texts: their hashes, and their first words' places."""

    length: int
    keys: np.ndarray
    at: np.ndarray


class Words(NamedTuple):
    """The words of some texts: lower-case bytes, where each word starts and ends, its text and piece."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    piece: np.ndarray

    def phrase(self, at: int, length: int) -> str:
        spans = zip(self.start[at:at + length].tolist(), self.end[at:at + length].tolist())
        return b" ".join(self.data[s:e].tobytes() for s, e in spans).decode("utf-8", "replace")


def words_of(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """The words of about ``AT_ONCE`` bytes of texts at a time, after the number of the first text."""
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1] or b"", np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + AT_ONCE, "right")) - 1)
        bounds = ends[first:last + 1] - ends[first]
        data = LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[first]:ends[last]]]
        cut = np.zeros(len(data) + 1, bool)
        cut[bounds] = True
        broken = BREAKS[data]
        word = np.concatenate(([False], ~(broken | BLANKS[data]), [False]))
        start = np.flatnonzero(word[1:-1] & (~word[:-2] | cut[:-1]))
        end = np.flatnonzero(word[1:-1] & (~word[2:] | cut[1:])) + 1
        row = np.searchsorted(bounds, start, "right") - 1
        yield first, Words(data, start, end, row, np.cumsum(broken)[start] + row)
        first = last


def phrases_of(words: Words, language: np.ndarray, lengths: tuple[int, ...], frequent: np.ndarray | None) -> Iterator[Phrases]:
    """Phrases of the given ``lengths`` within pieces; equal ones of different languages differ in hash.

    ``frequent`` marks the phrases found frequent so far. A longer one that holds a word or pair which
    isn't marked can't be frequent, and is left out.
    """
    each = part_hashes(prefix_sums(words.data), words.start, words.end)
    keys, fits = mixed(each ^ language[words.row]), np.ones(len(each), bool)
    single, pair = fits, fits
    for length in range(1, max(lengths) + 1):
        if length > 1:
            n = len(each) - length + 1
            if n <= 0:
                return
            keys = mixed(keys[:n] + each[length - 1:])
            fits = words.piece[length - 1:] == words.piece[:n]
            if frequent is not None and length == 2:
                fits &= single[:-1] & single[1:]
                pair = fits & bits_of(frequent, keys) if max(lengths) > 2 else fits
            elif frequent is not None:
                fits &= np.logical_and.reduce([pair[k:k + n] for k in range(length - 1)])
        elif frequent is not None:
            single = bits_of(frequent, keys)
        if length in lengths:
            at = np.flatnonzero(fits)
            yield Phrases(length, keys[at].view(np.int64), at)


def hashed(batch: pa.RecordBatch, lengths: tuple[int, ...], frequent: np.ndarray | None) -> Iterator[tuple[int, Words, Phrases]]:
    language = mixed(batch["language"].to_numpy().view(np.uint64))
    for first, words in words_of(batch["text"]):
        for found in phrases_of(words, language[first:], lengths, frequent):
            yield first, words, found


class Summary:
    """A Misra-Gries summary: counts of the most frequent keys, with at most ``capacity`` of them.

    If there are more, the count next in size is taken off all, and those left without one go. So a
    count is too small by ``lost`` at most, which stays below all mass / ``capacity``. Summaries are merged
    by adding their counts and losses.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys, counts = np.concatenate((self.keys, keys)), np.concatenate((self.counts, counts))
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(keys) > self.capacity:
            less = int(np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1])
            self.lost += less
            stay = counts > less
            keys, counts = keys[stay], counts[stay] - less
        self.keys, self.counts = keys, counts


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys.view(np.uint64) >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def masses(texts: DataFrame, parts: int) -> tuple[dict[tuple[int, int], int], DataFrame]:
    """How many phrases of each level fall into each hash partition, and how many words a language has."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_part, by_language = np.zeros((len(LEVELS), parts), np.int64), {}
        for batch in batches:
            names = batch["lang"].dictionary_encode()
            code, n = names.indices.to_numpy(), np.zeros(len(batch), np.int64)
            for first, words, found in hashed(batch, sum(LEVELS, ()), None):
                level = next(i for i, lengths in enumerate(LEVELS) if found.length in lengths)
                by_part[level] += np.bincount(part_of(found.keys, parts), minlength=parts)
                if found.length == 1:
                    n += np.bincount(first + words.row, minlength=len(batch))
            for name, total in zip(names.dictionary.to_pylist(), np.bincount(code, n, len(names.dictionary)).tolist()):
                by_language[name] = by_language.get(name, 0) + int(total)
        rows = [(None, level, part, int(n)) for (level, part), n in np.ndenumerate(by_part)]
        columns = zip(*rows, *[(name, None, None, n) for name, n in by_language.items()])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int32(), pa.int64()))],
                                         ["lang", "level", "part", "n"])

    found = stored(texts.mapInArrow(counted, "lang string, level int, part int, n long").groupBy("lang", "level", "part").agg(F.sum("n").alias("n")), "masses")
    return {(r.level, r.part): r.n for r in found.where("lang is null").collect()}, found.where("lang is not null").select("lang", "n")


SUMMARY = "part int, key long, count long"


def summarised(texts: DataFrame, lengths: tuple[int, ...], frequent, capacity: np.ndarray, at_least: int) -> DataFrame:
    """The keys (``key``) of all phrases with ``at_least`` so many occurrences, and of some others.

    Every task summarises what it reads by hash partition, and passes summaries on before they outgrow its
    memory. Then those of each partition are merged. A partition's ``capacity`` exceeds its mass / ``at_least``,
    so its losses stay below that limit and no frequent phrase is lost. A row without a key holds a loss.
    """
    parts = len(capacity)

    def rows(part: int, summary: Summary) -> pa.RecordBatch:
        n = len(summary.keys) + 1
        keys = pa.array(np.append(summary.keys, 0), mask=np.arange(n) == n - 1)
        return pa.RecordBatch.from_arrays([pa.array(np.full(n, part, np.int32)), keys, pa.array(np.append(summary.counts, summary.lost))], ["part", "key", "count"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = None if frequent is None else frequent.value
        summaries: dict[int, Summary] = {}
        waiting, size = [], 0

        def summarise() -> None:
            keys, counts = np.unique(np.concatenate(waiting), return_counts=True)
            part = part_of(keys, parts)
            order = np.argsort(part, kind="stable")
            ends = np.cumsum(np.bincount(part, minlength=parts))
            for k in np.unique(part).tolist():
                of = order[ends[k - 1] if k else 0:ends[k]]
                summaries.setdefault(k, Summary(int(capacity[k]))).add(keys[of], counts[of])
            waiting.clear()

        for batch in batches:
            for _, _, found in hashed(batch, lengths, marked):
                waiting.append(found.keys)
                size += len(found.keys)
                if size >= 4 * AT_ONCE:
                    summarise()
                    size = 0
                    if sum(len(s.keys) for s in summaries.values()) >= 8 * AT_ONCE:
                        yield from (rows(k, s) for k, s in summaries.items())
                        summaries = {}
        if waiting:
            summarise()
        yield from (rows(k, s) for k, s in summaries.items())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = {}
        waiting: dict[int, list] = {}
        sizes: dict[int, int] = {}

        def add(k: int) -> None:
            keys, counts = map(np.concatenate, zip(*waiting.pop(k)))
            summaries[k].add(keys, counts)
            sizes[k] = 0

        for batch in batches:
            part, has_key = batch["part"].to_numpy(), batch["key"].is_valid().to_numpy(zero_copy_only=False)
            keys, counts = batch["key"].fill_null(0).to_numpy(), batch["count"].to_numpy()
            for k in np.unique(part).tolist():
                summary = summaries.setdefault(k, Summary(int(capacity[k])))
                of = part == k
                summary.lost += int(counts[of & ~has_key].sum())
                waiting.setdefault(k, []).append((keys[of & has_key], counts[of & has_key]))
                sizes[k] = sizes.get(k, 0) + int(of.sum())
                if sizes[k] >= max(AT_ONCE // 4, len(summary.keys)):
                    add(k)
        for k in list(waiting):
            add(k)
        for summary in summaries.values():
            yield pa.RecordBatch.from_arrays([pa.array(summary.keys[summary.counts + summary.lost >= at_least])], ["key"])

    return texts.select("text", "language").mapInArrow(read, SUMMARY).repartition(parts, "part").mapInArrow(merge, "key long")


def counted_phrases(texts: DataFrame, frequent) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``count`` of the phrases marked in ``frequent``, added up within tasks.

    A frequent phrase has a sum in most tasks. Two tasks a core, however many files there are, keep these few.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, list] = {}

        def rows() -> pa.RecordBatch:
            columns = list(zip(*known.values())) or [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int64()))],
                                              ["lang", "phrase", "words", "count"])

        for batch in batches:
            lang = batch["lang"]
            for first, words, found in hashed(batch, sum(LEVELS, ()), frequent.value):
                marked = bits_of(frequent.value, found.keys)
                keys, at, counts = np.unique(found.keys[marked], return_index=True, return_counts=True)
                for key, place, n in zip(keys.tolist(), found.at[marked][at].tolist(), counts.tolist()):
                    if key in known:
                        known[key][3] += n
                    else:
                        known[key] = [lang[first + int(words.row[place])].as_py(), words.phrase(place, found.length), found.length, n]
            if len(known) >= AT_ONCE // 2:
                yield rows()
                known = {}
        yield rows()

    tasks = 2 * texts.sparkSession.sparkContext.defaultParallelism
    return texts.coalesce(tasks).mapInArrow(counted, "lang string, phrase string, words int, count long")


def mine_phrases(docs: DataFrame, at_least: int = 100, absorb: int = 100, top: int = 2000, parts: int = 64) -> DataFrame:
    """The ``top`` collocations of every language (null: ``und``) by score, from whole texts.

    Words are runs without blanks in pieces, which end at punctuation and line ends; A-Z count as a-z. Phrases
    are 2 to 5 words of a piece that occur ``at_least`` so often. One cut into two parts scores 1000 * a * n /
    (l * r), rounded down, for its own count ``a``, those of its parts (``l``, ``r``) and the language's words
    (``n``); its lowest cut counts, the leftmost of equals. A phrase goes if a longer one around it has
    ``absorb`` percent of its occurrences. Equal scores are ranked by ``a``, then by the phrase's bytes.

    Misra-Gries summaries find all phrases that may be frequent, a second pass over the texts counts these exactly.
    Null and empty texts have no words; repeated rows count each; a corpus without frequent phrases gives no
    rows. Counts may have up to 15 digits.
    """
    small_batches(docs.sparkSession)
    lang = F.coalesce(F.col("lang"), F.lit("und"))
    texts = docs.where("text is not null").select("text", lang.alias("lang"), F.xxhash64(lang).alias("language"))
    mass, totals = masses(texts, parts)
    context, frequent, slots = docs.sparkSession.sparkContext, None, None
    for level, lengths in enumerate(LEVELS):
        capacity = np.array([mass.get((level, part), 0) // at_least + 1 for part in range(parts)])
        slots = marks(summarised(texts, lengths, frequent, capacity, at_least), slots)
        frequent = context.broadcast(slots)

    counts = stored(counted_phrases(texts, frequent).groupBy("lang", "phrase", "words").agg(F.sum("count").alias("a")).where(
        F.col("a") >= at_least), "frequent-phrases")
    return best_phrases(counts, totals, absorb, top)


def best_phrases(counts: DataFrame, totals: DataFrame, absorb: int, top: int) -> DataFrame:
    """Score, prune and rank the frequent phrases in ``counts``, which holds single words too."""
    word = F.split("phrase", " ")
    phrases = counts.where("words > 1").withColumn("word", word)

    def joined(start, length):
        return F.array_join(F.slice("word", start, length), " ")

    cuts = phrases.select("lang", "phrase", "words", "a", F.explode(F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
        k.alias("k"), joined(F.lit(1), k).alias("left"), joined(k + 1, F.col("words") - k).alias("right")))).alias("cut")).select("*", "cut.*")
    one = counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    other = counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    score = F.expr("cast(1000 * cast(a as decimal(15,0)) * cast(n as decimal(15,0)) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0))) as long)")
    scored = cuts.join(one, ["lang", "left"]).join(other, ["lang", "right"]).join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut"))

    inner = phrases.where("words > 2").select("lang", "a", F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("words") - n + 1), lambda at: joined(at, n))))).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorb * F.col("a")))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = kept.select("lang", "phrase", "a", "cut.*", "n").withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(
        F.col("rank") <= top)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collocations of the stored documents' languages."""
    return mine_phrases(spark.read.parquet(table_path(base_dir, "documents")))
