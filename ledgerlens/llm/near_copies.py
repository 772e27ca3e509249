"""Groups of near copies: an exact join of word-shingle sets by Jaccard similarity."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import mixed, part_hashes, prefix_sums
from ledgerlens.llm.store import small_batches, stored
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.dimensions import bounded_broadcast
from ledgerlens.sources.tables import table_path

WORD = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
WORDS = 5
BATCH = 1 << 17
SLOTS = 1 << 24
# Sets of up to SMALL shingles may be listed under subsets; their texts rarely have more than SHORT bytes.
SMALL, SHORT = 100, 2_000


def shingles(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a text of fewer words is one shingle.

    Texts are hashed together, about ``BATCH`` bytes at a time.
    """
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1] or b"", np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BATCH, "right")) - 1)
        bounds = ends[first:last + 1] - ends[first]
        data = LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[first]:ends[last]]]
        cut = np.zeros(len(data) + 1, bool)
        cut[bounds] = True
        word = np.concatenate(([False], WORD[data], [False]))
        start = np.flatnonzero(word[1:-1] & (~word[:-2] | cut[:-1]))
        end = np.flatnonzero(word[1:-1] & (~word[2:] | cut[1:])) + 1
        each = np.concatenate((part_hashes(prefix_sums(data), start, end), np.zeros(words, np.uint64)))
        runs = [mixed(each)]
        for k in range(1, words):
            runs.append(mixed(runs[-1][:-1] + each[k:]))
        at = np.searchsorted(start, bounds)
        for low, high in zip(at[:-1], at[1:]):
            n = min(words, high - low)
            found = np.sort(runs[n - 1][low:high - n + 1].view(np.int64)) if n else np.empty(0, np.int64)
            yield found[np.diff(found, prepend=~found[:1]) != 0]
        first = last


def set_key(items: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(mixed(mixed(items.view(np.uint64)).sum(keepdims=True) + np.uint64(len(items))).view(np.int64)[0])


def prefix_length(size: int, percent: int) -> int:
    """So many first elements, in any common order, hold one of every similar set's."""
    return size - -(-percent * size // 100) + 1


def parity(items: np.ndarray) -> np.ndarray:
    """Some bits per item: whether the items hashed there are odd in number.

    Two sets' bits differ in at most as many places as the sets do. The number of bits is a
    power of two; xor of the halves gives what half as many would be.
    """
    bits = max(64, 4 << (len(items) - 1).bit_length())
    return np.packbits(np.bincount(items & (bits - 1), minlength=bits).astype(np.uint8) & 1).view(np.int64)


def bits_apart(a: str, b: str) -> Column:
    """In how many places the ``parity`` of similarly large sets differs."""
    def xor(x: Column, y: Column) -> Column:
        return x.bitwiseXOR(y)

    def as_short_as(x: str, y: str) -> Column:
        return F.when(F.size(x) <= F.size(y), F.col(x)).otherwise(F.zip_with(
            F.slice(x, 1, F.size(y)), F.slice(x, F.size(y) + 1, F.size(y)), xor))

    return F.aggregate(F.zip_with(as_short_as(a, b), as_short_as(b, a), xor), F.lit(0), lambda s, x: s + F.bit_count(x))


def frequency_levels(items: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A table of ``SLOTS`` levels, by which shingles are ordered: 0, and more for frequent ones."""
    levels = np.zeros(SLOTS, np.uint8)
    np.maximum.at(levels, items & (SLOTS - 1), np.ceil(np.log2(counts)).astype(np.uint8))
    return levels


def centrality(items: np.ndarray, levels: np.ndarray) -> int:
    """How frequent a set's shingles are on average: most so for the source of many near copies."""
    return int(16 * levels[items & (SLOTS - 1)].mean()) if len(items) else 0


def keys_of(items: np.ndarray, levels: np.ndarray, percent: int, boundary: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which a set is listed, and their places in its order, frequent shingles last.

    Large sets, and small ones that a large one may resemble, are listed under the
    elements of their prefix. Small sets are listed under all two-element subsets of a prefix
    that is one longer, of which different but similar sets share one.
    """
    if not len(items):
        return items, items
    ordered = items[np.argsort(levels[items & (SLOTS - 1)], kind="stable")]
    p = prefix_length(len(items), percent)
    keys, at = [], []
    if 100 * len(items) >= percent * boundary:
        keys.append(ordered[:p])
        at.append(np.arange(p))
    if len(items) <= boundary:
        i, j = np.triu_indices(min(p + 1, len(items)), 1)
        low, high = np.minimum(ordered[i], ordered[j]), np.maximum(ordered[i], ordered[j])
        keys.append(mixed(mixed(low.view(np.uint64)) + high.view(np.uint64)).view(np.int64))
        at.append(i)
    return np.concatenate(keys), np.concatenate(at)


def cost_boundary(sizes: dict[int, int], list_length: float, percent: int) -> int:
    """The largest size of small sets, at which listing and scanning cost least.

    A small set costs a row for each subset. A large one costs a row for each element
    of its prefix and a comparison with the others in that element's list.
    """
    best, cheapest = 0, float("inf")
    for boundary in range(0, max(sizes, default=0) + 1):
        cost = 0.0
        for size, n in sizes.items():
            p = prefix_length(size, percent)
            cost += n * (p + 1) * p / 2 if size <= boundary else 0
            cost += n * p * (1 + list_length) if 100 * size >= percent * boundary else 0
        if cost < cheapest:
            best, cheapest = boundary, cost
    return best


DESCRIBED = pa.schema([("text_key", pa.int64()), ("set_key", pa.int64()), ("n_shingles", pa.int64()), ("bits", pa.list_(pa.int64()))])
LISTED = pa.schema([("key", pa.int64()), ("set_key", pa.int64()), ("at", pa.int32()), ("size", pa.int32()), ("rank", pa.int32())])


def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The key, size and ``parity`` of each text's set."""
    for batch in batches:
        rows = [(set_key(s), len(s), parity(s)) for s in shingles(batch["text"])]
        columns = list(zip(*rows)) or [()] * 3
        yield pa.RecordBatch.from_arrays([batch["text_key"], *map(pa.array, columns, DESCRIBED.types[1:])], schema=DESCRIBED)


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a batch have each shingle; shingles of one slot of the levels count together."""
    for batch in batches:
        if len(batch):
            items, counts = np.unique(np.concatenate(list(shingles(batch["text"]))) & (SLOTS - 1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(counts)], ["item", "n"])


def spelled_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's whole set."""
    for batch in batches:
        for at in range(0, len(batch), 256):
            found = list(shingles(batch["text"].slice(at, 256)))
            yield pa.RecordBatch.from_arrays([pa.array(map(set_key, found), pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["set_key", "items"])


def similar_pairs(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets are similar.

    Sizes and ``parity`` rule out most others; only the sets that are left are compared whole.
    """
    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_key").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("text_key", "n_shingles", "bits")))

    close = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                   .where(100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
                   .where((100 + percent) * bits_apart("bits_a", "bits_b") <= (100 - percent) * (F.col("n_shingles_a") + F.col("n_shingles_b")))
                   .select("a", "b", "text_key_a", "text_key_b"), "close-pairs")
    wanted = close.select(F.explode(F.array("text_key_a", "text_key_b")).alias("text_key")).distinct()
    whole = stored(texts.join(stored(wanted, "wanted-texts"), "text_key", "left_semi").select("text")
                   .mapInArrow(spelled_out, "set_key long, items array<long>").dropDuplicates(["set_key"]), "shingle-sets")
    both = F.size(F.array_intersect("items_a", "items_b"))
    return stored(close.join(whole.toDF("a", "items_a"), "a").join(whole.toDF("b", "items_b"), "b").where(
        100 * both >= percent * (F.size("items_a") + F.size("items_b") - both)).select("a", "b"), "links")


def mean_list_length(texts: DataFrame, levels: Callable[[], np.ndarray], percent: int) -> float:
    """How many different sets are listed where an element of a small set's prefix is, itself included.

    All texts of up to ``SHORT`` bytes are counted.
    """
    def prefixes(batches):
        table = levels()
        for batch in batches:
            found = [(set_key(s), keys_of(s, table, percent, 0)[0]) for s in shingles(batch["text"]) if len(s) <= SMALL]
            if found:
                keys, items = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(items)), pa.array(np.repeat(np.array(keys), [len(i) for i in items]))],
                                                 ["key", "set_key"])

    lists = (texts.where(F.octet_length("text") <= SHORT).select("text").mapInArrow(prefixes, "key long, set_key long")
             .distinct().groupBy("key").count())
    return lists.agg(F.sum(F.col("count") * F.col("count")) / F.sum("count")).first()[0] or 1.0


def grouped_texts(texts: DataFrame, percent: int = 75, sample: int = 1, most_frequent: int = 1_000_000, part: int = 2_000) -> DataFrame:
    """``text_key``, ``n_shingles`` and ``component`` of each different text.

    Texts with the same set of shingles stand for one set. Sets are listed under the keys
    of ``keys_of``, so that any two similar sets meet under a key. There each set is first
    compared with one pivot, the most central of its list. Only sets that this leaves in different
    components are then compared with each other. So a large group of copies costs about one
    comparison per copy, and no link between components is missed. Lists of more than ``part`` sets are compared
    in parts, which are tasks of their own.

    What two sets have in common begins at the first key that they share. So that key must stand
    early enough in both orders, and earlier still in the smaller set's. This keeps sets apart that
    share a common passage only.

    The order of shingles affects the run time only. It follows the ``most_frequent`` shingles, which
    bounds what is broadcast. They are counted in all texts, or in one of ``sample`` if that is given.
    Texts without a word have no shingles and no component.
    """
    small_batches(texts.sparkSession)
    known = stored(texts.mapInArrow(described, "text_key long, set_key long, n_shingles long, bits array<long>")
                   .dropDuplicates(["text_key"]), "texts")
    sets = stored(known.where("n_shingles > 0").dropDuplicates(["set_key"]), "sets")
    sizes = {r.n_shingles: r["count"] for r in sets.where(F.col("n_shingles") <= SMALL).groupBy("n_shingles").count().collect()}
    frequent = (texts.where(F.pmod("text_key", F.lit(sample)) == 0).mapInArrow(counted, "item long, n long")
                .groupBy("item").agg(F.sum("n").alias("n")).where("n > 2").orderBy(F.desc("n"), "item").limit(most_frequent).toArrow())
    shared = texts.sparkSession.sparkContext.broadcast((frequent["item"].to_numpy(), frequent["n"].to_numpy()))
    boundary = cost_boundary(sizes, mean_list_length(texts, lambda: frequency_levels(*shared.value), percent), percent)

    def listed(batches):
        levels = frequency_levels(*shared.value)
        for batch in batches:
            for at in range(0, len(batch), 512):
                found = [(*keys_of(s, levels, percent, boundary), set_key(s), len(s), centrality(s, levels))
                         for s in shingles(batch["text"].slice(at, 512))]
                keys, places, *values = zip(*found)
                n = [len(k) for k in keys]
                key, place = np.concatenate(keys), np.concatenate(places).astype(np.int32)
                each, size, rank = (np.repeat(np.array(v), n) for v in values)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(each), pa.array(place), pa.array(size.astype(np.int32)),
                                                  pa.array(rank.astype(np.int32))], schema=LISTED)

    lists = texts.mapInArrow(listed, "key long, set_key long, at int, size int, rank int")
    pivots = stored(lists.groupBy("key").agg(F.max_by("set_key", "rank").alias("pivot"), F.min("set_key").alias("low"),
                                             F.max("set_key").alias("high")).where("low != high").select("key", "pivot"), "pivots")
    lists = stored(lists.drop("rank").join(bounded_broadcast(pivots), "key").distinct(), "lists")

    first = stored(lists.where("set_key != pivot").select(
        F.least("pivot", "set_key").alias("a"), F.greatest("pivot", "set_key").alias("b")).distinct(), "pivot-pairs")
    links = similar_pairs(first, sets, texts, percent)
    group = connected_components(links)

    placed = stored(lists.join(group.select(F.col("node").alias("set_key"), "component"), "set_key", "left").select(
        "key", "set_key", "at", "size", F.coalesce("component", "set_key").alias("component")), "placed")
    open_keys = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where(
        "low != high").select("key", F.ceil(F.col("n") / part).alias("parts"))
    rest = placed.join(open_keys, "key")
    x = rest.withColumn("part", F.pmod("set_key", "parts")).alias("x")
    y = (rest.where((100 + percent) * (F.col("size") - F.col("at")) >= 2 * percent * F.col("size"))
         .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).alias("y"))
    smaller = F.struct("y.size", "y.set_key") < F.struct("x.size", "x.set_key")
    in_common = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at"))
    second = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.part") == F.col("y.part")) & smaller & (F.col("x.component") != F.col("y.component"))
                    & ((100 + percent) * in_common >= percent * (F.col("x.size") + F.col("y.size")))).select(
        F.least("x.set_key", "y.set_key").alias("a"), F.greatest("x.set_key", "y.set_key").alias("b")).distinct().join(
        first, ["a", "b"], "left_anti")
    group = connected_components(links.unionByName(similar_pairs(second, sets, texts, percent)))

    return stored(known.join(group.select(F.col("node").alias("set_key"), "component"), "set_key", "left").select(
        "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key")).alias("component")), "groups")


def text_key() -> Column:
    """A hash of ``text``; null for a null text."""
    return F.when(F.col("text").isNotNull(), F.xxhash64("text"))


def link_near_copies(docs: DataFrame, **limits) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row, whose texts ``grouped_texts`` links.

    The component's id is its smallest ``doc_id``. A null text or one without a word is linked
    with nothing; such a row, and one in a component without ids, has its own id. Repeated
    rows get a row each, and other columns are ignored.
    """
    keyed = docs.select("doc_id", "text", text_key().alias("text_key"))
    groups = grouped_texts(keyed.where("text is not null").select("text_key", "text"), **limits)
    numbered = keyed.select("doc_id", "text_key").join(groups, "text_key", "left")
    least = stored(numbered.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n"), "components")
    return numbered.join(least, "component", "left").select(
        "doc_id", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, **limits) -> DataFrame:
    """One row of ``docs`` for each group of near copies: that with the smallest id.

    Among equal ids the text with the smallest hash stays, and one of fully equal rows. Null ids come
    last. Rows without a word are in no group, so all of them stay.
    """
    texts = docs.where("text is not null").select(text_key().alias("text_key"), "text")
    groups = grouped_texts(texts, **limits).select("text_key", "component")
    texts = (docs.select("doc_id", text_key().alias("text_key")).join(groups.where("component is not null"), "text_key")
             .groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("n")))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    ranked = stored(texts.join(texts.groupBy("component").agg(F.min(order).alias("first")), "component").select(
        "doc_id", "text_key", "n", (order == F.col("first")).alias("stays")), "ranked")

    rows = docs.select(F.struct("*").alias("row"), text_key().alias("text_key"))

    def among(found: DataFrame, how: str) -> DataFrame:
        found = stored(found.select("doc_id", F.col("text_key").alias("key")), "rows-found")
        return rows.join(bounded_broadcast(found), (F.col("text_key") == F.col("key")) & F.col("row.doc_id").eqNullSafe(found.doc_id), how)

    once = among(ranked.where("not stays or n > 1"), "left_anti")
    repeated = among(ranked.where("stays and n > 1"), "left_semi").withColumn("id", F.col("row.doc_id")).dropDuplicates(["text_key", "id"])
    return once.select("row.*").unionByName(repeated.select("row.*"))


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return link_near_copies(spark.read.parquet(table_path(base_dir, "documents")))
