"""Byte-level BPE encoding and decoding of whole texts."""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.store import small_batches
from ledgerlens.sources.tables import table_path

# Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


@functools.lru_cache(maxsize=1)
def codec(ranks_file: bytes):
    """The encoder and the list of each id's bytes; made once in a worker process."""
    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines()) if a}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoding.encode_ordinary, {i: b for b, i in ranks.items()}


@functools.lru_cache(maxsize=1)
def piece_pattern():
    import regex

    return regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


def digests(ids: np.ndarray, vocabulary: dict[int, bytes]) -> tuple[int, str, str]:
    decoded = b"".join(map(vocabulary.__getitem__, ids.tolist()))
    return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()


def boundaries(text: str, start: int = 0) -> list[int]:
    """Where pieces end before white space, when the split begins at ``start``."""
    ends = (m.end() for m in piece_pattern().finditer(text, start))
    return [e for e in ends if e < len(text) and text[e] in " \n" and not text[e - 1].isspace()]


def chunks_of(text: str, size: int, overlap: int) -> Iterator[str]:
    """Chunks that begin every ``size`` characters and run ``overlap`` into the next."""
    for start in range(0, max(1, len(text)), size):
        yield text[start:start + size + overlap]


def stitch(chunks: list[tuple[str, list[int]]], size: int) -> Iterator[str]:
    """Segments of a text from its ``chunks`` in order, each with its ``boundaries``.

    A chunk begins anywhere, perhaps inside a piece, so its first boundaries may be
    wrong. From the first boundary that it shares with the chunk before it, both splits go
    on alike, and the text can be cut there. Where the overlap has no such boundary, as
    within a very long word, the segment goes on into the next chunk.
    """
    held, start = [], 0
    for k, (text, ends) in enumerate(chunks):
        if k + 1 < len(chunks):
            after = {e + size for e in chunks[k + 1][1]}
            cut = next((e for e in ends if e > size and e in after and e >= start), None)
            if cut is None:
                held.append(text[start:size])
                start = 0
                continue
            yield "".join([*held, text[start:cut]])
            held, start = [], cut - size
        else:
            yield "".join([*held, text[start:]])


def encode_texts(docs: DataFrame, ranks_file: bytes, size: int = 32_768,
                 overlap: int = 1_024) -> DataFrame:
    """Encode and decode ``text`` of every row; return ``doc_id`` and the digests.

    Texts of up to ``size`` characters are encoded where they are read. Longer ones are
    cut into overlapping chunks that are pre-tokenised in parallel, stitched where the
    splits of neighbours agree, encoded in parallel as segments, and put together again.
    Each distinct long text is encoded once and joined back by its hash, so repeated ids
    and repeated rows keep one result each.

    A null text is encoded like an empty one: no tokens. Null ids stay null. Other columns are ignored.
    """
    spark = docs.sparkSession
    small_batches(spark)
    shared = spark.sparkContext.broadcast(ranks_file)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > size

    def whole(batches):
        encode, vocabulary = codec(shared.value)
        for batch in batches:
            rows = [digests(np.array(encode(t.as_py()), "<u4"), vocabulary) for t in batch["text"]]
            n, ids, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    def cut(batches):
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                for k, chunk in enumerate(chunks_of(text.as_py(), size, overlap)):
                    yield pa.RecordBatch.from_pydict({"key": [key], "k": pa.array([k], pa.int32()), "chunk": [chunk]})

    def split(frames):
        for frame in frames:
            yield frame.assign(ends=[boundaries(t) for t in frame["chunk"]])

    def join(frame):
        frame = frame.sort_values("k")
        segments = list(stitch(list(zip(frame["chunk"], frame["ends"])), size))
        return pd.DataFrame({"key": frame["key"].iloc[0], "k": range(len(segments)), "segment": segments})

    def encode_segments(frames):
        encode, _ = codec(shared.value)
        for frame in frames:
            ids = [np.array(encode(t), "<u4").tobytes() for t in frame["segment"]]
            yield frame[["key", "k"]].assign(ids=ids)

    def finish(frame):
        ids = np.frombuffer(b"".join(frame.sort_values("k")["ids"]), "<u4")
        n, encoded, decoded = digests(ids, codec(shared.value)[1])
        return pd.DataFrame({"key": [frame["key"].iloc[0]], "n_tokens": [n], "ids_sha256": [encoded],
                             "decoded_sha256": [decoded]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    short = docs.where(~is_long).mapInArrow(whole, f"doc_id {id_type}, {DIGESTS}")
    long = docs.where(is_long).withColumn("key", F.sha2("text", 256))
    chunks = (long.select("key", "text").mapInArrow(cut, "key string, k int, chunk string")
              .dropDuplicates(["key", "k"]))
    segments = (chunks.mapInPandas(split, "key string, k int, chunk string, ends array<int>")
                .groupBy("key").applyInPandas(join, "key string, k int, segment string"))
    encoded = (segments.repartition("key", "k").mapInPandas(encode_segments, "key string, k int, ids binary")
               .groupBy("key").applyInPandas(finish, f"key string, {DIGESTS}"))
    return short.unionByName(long.select("doc_id", "key").join(encoded, "key").drop("key"))


def ranks_in(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def document_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    return encode_texts(spark.read.parquet(table_path(base_dir, "documents")), ranks_in())
