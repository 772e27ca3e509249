"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import mixed, part_hashes, prefix_sums
from ledgerlens.llm.marks import marks, with_marks
from ledgerlens.llm.store import small_batches, stored
from ledgerlens.operators.dimensions import bounded_broadcast
from ledgerlens.sources.tables import table_path

# Strings that start up to SPAN - 1 bytes apart are first judged together, then in
# ever smaller ranges of starts.
SPAN, STEPS = 256, (256, 16, 1)
BLOCK = 1 << 20
# Rows of hashes fill about four times the room of their files once they are broadcast, on Spark's driver too.
BROADCAST_FILES = 8 << 20

NODES = pa.schema([("text_key", pa.int64()), ("anchor", pa.int32()), ("near", pa.int32()), ("far", pa.int32()),
                   ("start", pa.int32()), ("core", pa.int64()), ("whole", pa.int64())])
NODE_TYPES = "text_key long, anchor int, near int, far int, start int, core long, whole long"


def anchors(data: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """For all strings of ``length`` bytes: an anchor, and the range of their distances to it.

    The anchor of a string is where, among its first ``SPAN`` bytes, the q-gram with the
    least hash begins. It depends on the string's bytes only, so equal strings have equal
    distances. Long texts are done in blocks.
    """
    gram = length - SPAN + 1
    for first in range(0, len(data) - length + 1, BLOCK):
        part = data[first:first + BLOCK + length - 1]
        at = np.arange(len(part) - gram + 1)
        rank = part_hashes(prefix_sums(part), at, at + gram) & np.uint64(~((1 << 22) - 1) & (1 << 64) - 1) | at.astype(np.uint64)
        rows = np.full((-(-len(rank) // SPAN), SPAN), np.iinfo(np.uint64).max)
        rows.ravel()[:len(rank)] = rank
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = len(part) - length + 1
        anchor = (np.minimum(behind[:starts], ahead[SPAN - 1:SPAN - 1 + starts]) & np.uint64((1 << 22) - 1)).astype(np.int64)
        begin = np.flatnonzero(np.diff(anchor, prepend=-1))
        end = np.append(begin[1:], starts) - 1
        yield np.stack((anchor[begin] + first, anchor[begin] - end, anchor[begin] - begin))


def nodes(key: int, data: np.ndarray, ranges: np.ndarray, length: int, width: int) -> Iterator[pa.RecordBatch]:
    """Split ``ranges`` (anchor, nearest, farthest distance) at multiples of ``width`` and name their strings.

    ``core`` is what all strings of a whole split have in common, ``whole`` all that they cover.
    Where ``whole`` would leave the text, its name is one that no other has.
    """
    low, high = ranges[1] // width, ranges[2] // width
    count = high - low + 1
    anchor, near, far = np.repeat(ranges, count, axis=1)
    block = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    near, far = np.maximum(near, block * width), np.minimum(far, block * width + width - 1)
    begin = anchor - block * width
    for at in range(0, len(anchor), BLOCK):
        some = slice(at, at + BLOCK)
        left, right = begin[some] - width + 1, begin[some] + length
        base = max(0, int(left.min()))
        sums = prefix_sums(data[base:int(right.max())])
        core = part_hashes(sums, begin[some] - base, left + length - base)
        inside = (left >= 0) & (right <= len(data))
        whole = mixed(mixed(np.uint64(key & (1 << 64) - 1) + left.astype(np.uint64)) + np.uint64(width))
        whole[inside] = part_hashes(sums, left[inside] - base, right[inside] - base)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(left), key)), *(pa.array(x.astype(np.int32)) for x in (anchor[some], near[some], far[some], left)),
            pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))], schema=NODES)


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Larger batches made of the small ones that single texts give."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows > 50_000:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def refine(rows: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The repeated ranges among ``rows``, and the ranges that smaller ones must decide.

    A bucket holds the rows with one ``core``. If it holds one row, its strings occur once. Rows
    with equal ``whole`` are repeated throughout. What else a bucket holds is refined; of equal
    rows one goes on, which the others' partners may need. Most strings occur once; their rows stay where they are.
    """
    place = F.struct("text_key", "start")
    classes = rows.groupBy("core", "whole").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    buckets = classes.groupBy("core").agg((F.min("whole") != F.max("whole")).alias("mixed"))
    classes = stored(classes.withColumn("repeated", F.col("first") != F.col("last")).join(buckets, "core")
                     .where("repeated or mixed").select("core", "whole", "first", "repeated", "mixed"), "buckets")
    shared = rows.sparkSession.sparkContext.broadcast(marks(classes.select(F.col("core").alias("key"))))
    found = with_marks(rows, "core", shared).join(bounded_broadcast(classes, BROADCAST_FILES), ["core", "whole"])
    repeated = found.where("repeated").select("text_key", (F.col("anchor") - F.col("far")).alias("begin"),
                                              (F.col("anchor") - F.col("near") + length).alias("end"))
    undecided = found.where(F.col("mixed") & (place == F.col("first"))).select("text_key", "anchor", "near", "far").distinct()
    return stored(repeated, "repeated"), stored(undecided, "undecided")


def merged(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges, as disjoint ranges that don't touch."""
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order])
    new = np.append(True, begin[1:] > end[:-1])
    return begin[new], end[np.append(new[1:], True)]


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes which also starts elsewhere.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``, the
    bytes that are left, for every row. All texts are judged as they were given. Overlapping
    occurrences count, and none crosses from one text to the next.

    A sparse suffix array is refined bucket by bucket. Its suffixes start at anchors, which
    every string has one of. Buckets by q-gram come first; those with several different rows are
    refined by the names of longer strings around the same anchors, and what is settled takes no further part. A
    name is a 64-bit hash of a string, so that rows meet by their bucket without a global sort. Only texts that may share
    a string with another are sent to their ranges; the others stay in the partitions they were read in.

    Equal texts are repeated as a whole if they have ``length`` bytes. A null text counts as an empty
    one, repeated rows as copies of each other, and other columns are ignored. ``length`` must be over ``SPAN``.
    """
    small_batches(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    texts = docs.where(F.octet_length("text") >= length)

    def initial(batches):
        for batch in batches:
            yield from gathered(row for key, text in zip(batch["text_key"].to_pylist(), batch["text"])
                                for data in [as_bytes(text.as_py())] for found in anchors(data, length)
                                for row in nodes(key, data, found, length, STEPS[0]))

    def split(width):
        def make(batches):
            for batch in batches:
                yield from gathered(row for key, text, ranges in zip(*(batch[c] for c in ("text_key", "text", "ranges")))
                                    for row in nodes(key.as_py(), as_bytes(text.as_py()), np.array(
                                        [[r["anchor"], r["near"], r["far"]] for r in ranges.as_py()]).T, length, width))
        return make

    repeated, undecided = refine(stored(texts.select("text_key", "text").mapInArrow(initial, NODE_TYPES), "nodes"), length)
    copies = stored(texts.groupBy("text_key").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("end")).where(
        "n > 1").select("text_key", F.lit(0).alias("begin"), "end"), "copies")
    keys = repeated.select("text_key").union(undecided.select("text_key")).union(copies.select("text_key"))
    touched = docs.sparkSession.sparkContext.broadcast(marks(keys.withColumnRenamed("text_key", "key")))
    shared = stored(with_marks(docs, "text_key", touched), "shared-texts")
    for width in STEPS[1:]:
        ranges = stored(undecided.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "near", "far")).alias("ranges")), "ranges")
        rows = shared.select("text_key", "text").join(bounded_broadcast(ranges, BROADCAST_FILES), "text_key").mapInArrow(split(width), NODE_TYPES)
        more, undecided = refine(stored(rows, "nodes"), length)
        repeated = repeated.unionByName(more)

    spans = stored(repeated.join(copies, "text_key", "left_anti").unionByName(copies).distinct().groupBy("text_key").agg(
        F.collect_list("begin").alias("begin"), F.collect_list("end").alias("end")), "spans")

    def cut(batches):
        for batch in batches:
            rows = []
            for text, begin, end in zip(*(batch[c] for c in ("text", "begin", "end"))):
                data, spans = text.as_py().encode(), 0
                kept = data
                if begin.is_valid:
                    begin, end = merged(np.array(begin.as_py()), np.array(end.as_py()))
                    spans = len(begin)
                    kept = b"".join(data[a:b] for a, b in zip([0, *end], [*begin, len(data)]))
                rows.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    none = F.lit(None).cast("array<int>")
    whole = with_marks(docs, "text_key", touched, marked=False).select("doc_id", "text", none.alias("begin"), none.alias("end"))
    parts = shared.join(bounded_broadcast(spans, BROADCAST_FILES), "text_key", "left").select("doc_id", "text", "begin", "end")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    types = f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return whole.mapInArrow(cut, types).unionByName(parts.mapInArrow(cut, types))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    return remove_repeats(spark.read.parquet(table_path(base_dir, "documents"))).drop("kept")
