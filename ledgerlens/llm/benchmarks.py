"""Search for benchmark questions in documents, also with other names and numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.store import stored
from ledgerlens.operators.dimensions import bounded_broadcast
from ledgerlens.sources.tables import table_path

# A slot is a word behind one of these marks. They sort before all printable characters.
NAME, NUMBER, UNIT, LAST = "\x01", "\x02", "\x03", "\x04"
UNITS = ("km", "cm", "mm", "m", "miles?", "feet", "ft", "inch(?:es)?", "kg", "g", "mg", "lbs?", "pounds?", "l", "ml",
         "litres?", "liters?", "hours?", "minutes?", "seconds?", "days?", "weeks?", "years?", "dollars?", "euros?", "cents?",
         "percent", "degrees?")


def marked_words(text: Column) -> Column:
    """Lower-case words without punctuation; numbers, units behind them and names marked.

    A name is a word with a capital and a small letter that doesn't begin a sentence or a line.
    """
    numbers = F.regexp_replace(text, r"(?<![\p{L}\p{N}])\d+(?:[.,]\d+)*", f"{NUMBER}$0")
    units = F.regexp_replace(numbers, rf"(?i)({NUMBER}[\d.,]+)\s?({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f"$1 {UNIT}$2")
    text = F.when(text.rlike(r"\d"), units).otherwise(text)
    text = F.regexp_replace(text, r"(?<=[^.!?\s][ \t])(?=\p{Lu}\p{Ll})", NAME)
    return F.split(F.trim(F.regexp_replace(F.lower(text), rf"[^\p{{L}}\p{{N}}{NAME}-{UNIT}]+(?=\s|$)|(?<=\s)[^\p{{L}}\p{{N}}{NAME}-{UNIT}]+|\s+", " ")), " +")


def bare(word: Column) -> Column:
    """A word without its mark."""
    return F.when(word < LAST, F.substr(word, F.lit(2))).otherwise(word)


def windows(words: Column, size: int) -> Column:
    """Two hashes of each run of ``size`` words: of the bare words, and with slots that count as their mark only.

    Both are the same if the run has no slot.
    """
    # The outer lambdas bind the words and their hashes, which would else be made anew for each use.
    each = F.transform(F.array(words), lambda x: F.array(
        F.transform(x, lambda w: F.xxhash64(bare(w))),
        F.transform(x, lambda w: F.xxhash64(F.when(w < LAST, F.substring(w, 1, 1)).otherwise(w)))))
    return F.transform(each, lambda h: F.transform(
        F.sequence(F.lit(0), F.greatest(2 * (F.size(h[0]) - size) + 1, F.lit(1))),
        lambda i: F.xxhash64(F.slice(h[i % 2], F.shiftright(i, 1) + 1, size))))[0]


def leaked_texts(texts: DataFrame, benchmark: DataFrame, size: int = 5, least: float = 0.5, fixed: int = 3) -> DataFrame:
    """``key``, ``item_id``, ``coverage`` and ``changed`` of texts (``key``, ``text``) that hold an item."""
    items = stored(benchmark.where("item_id is not null and text is not null").select(
        "item_id", marked_words(F.col("text")).alias("item_words")).where("item_words[0] != ''")
        .withColumn("item", F.xxhash64("item_id", "item_words")).dropDuplicates(["item"]), "items")
    plain = F.size(F.filter(F.slice("item_words", F.col("at") + 1, size), lambda w: w >= LAST))
    asked = stored(items.select("item", "item_words", F.posexplode(windows(F.col("item_words"), size)).alias("i", "window"))
                   .withColumn("at", F.shiftright("i", 1)).withColumn("open", plain >= F.least(F.lit(fixed), F.size("item_words")))
                   .where("open or i % 2 = 0").select("item", "at", "open", "window").distinct(), "item-windows")

    def counted(found: DataFrame, *by: str) -> DataFrame:
        return found.select(*by, "at", "open").distinct().groupBy(*by).agg(F.count("*").alias("n"), F.count_if("open").alias("n_open"))

    total = counted(asked, "item").toDF("item", "total", "total_open")
    coverage = F.greatest(F.col("n") / F.col("total"), F.try_divide("n_open", "total_open"))

    found = stored(texts.select("key", F.posexplode(windows(marked_words(F.col("text")), size)).alias("i", "window"))
                   .join(bounded_broadcast(asked), "window").select("key", "item", "at", "open", F.shiftright("i", 1).alias("place")).distinct(), "found")
    likely = counted(found, "key", "item").join(total, "item").where(coverage >= least).select("key", "item")
    keys = stored(likely.select("key").distinct(), "likely-texts")
    words = stored(texts.join(bounded_broadcast(keys), "key").dropDuplicates(["key"])
                   .select("key", marked_words(F.col("text")).alias("words")), "likely-words")

    pairs = F.transform(F.filter(F.arrays_zip(F.slice("item_words", F.col("at") + 1, size).alias("asked"),
                                              F.slice("words", F.col("place") + 1, size).alias("given")), lambda p: p["asked"] < LAST),
                        lambda p: F.struct(p["asked"].alias("asked"), bare(p["given"]).alias("given")))
    runs = stored(consistent_runs(
        found.join(likely, ["key", "item"], "left_semi").join(items, "item").join(words, "key")
        .select("key", "item", "at", "open", "place", F.size("item_words").alias("n_words"), pairs.alias("pairs"))
        .withColumn("changed", F.exists("pairs", lambda p: bare(p["asked"]) != p["given"]))), "runs")
    changed = runs.groupBy("key", "item").agg(F.max("changed").alias("changed"))
    best = F.max(F.struct(coverage.alias("coverage"), (~F.col("changed")).alias("same")))
    return (counted(runs.where("sound"), "key", "item").join(total, "item").where(coverage >= least)
            .join(changed, ["key", "item"]).join(items.select("item", "item_id"), "item").groupBy("key", "item_id").agg(best.alias("best"))
            .select("key", "item_id", "best.coverage", (~F.col("best.same")).alias("changed")))


def consistent_runs(runs: DataFrame) -> DataFrame:
    """``key``, ``item``, ``at``, ``open``, ``changed`` and ``sound`` of matched windows: whether their values fit the others'.

    The windows of one occurrence are shifted against the item by about the same number of words; words put in or
    left out move the rest. Shifts are cut into cells as wide as the item, twice, the second time half a cell on. So
    shifts less than half an item apart share a cell, and one copy behind another doesn't. In a cell each value of the
    item must stand for one value of the text. Where a place of the text fits several windows, that
    with the shift of most windows tells what its values stand for.
    """
    half = F.greatest(F.shiftright("n_words", 1), F.lit(1))
    shift = Window.partitionBy("key", "item", "shift")
    place = Window.partitionBy("key", "item", "place").orderBy(F.desc("support"), "at")
    runs = (runs.withColumn("shift", F.col("place") - F.col("at")).withColumn("support", F.count("*").over(shift))
            .withColumn("tells", F.row_number().over(place) == 1).where("tells or not changed")
            .withColumn("grid", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("cell", F.floor((F.col("shift") + F.col("grid") * half) / (2 * half))))
    cells = runs.groupBy("key", "item", "grid", "cell").agg(
        F.collect_set(F.struct("at", "open", "place", "changed", "pairs")).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("tells"), F.col("pairs")))))).alias("values"))
    # Equal values of the item stand side by side; one that occurs twice here has two values in the text.
    unclear = F.transform(F.filter("values", lambda p, i: (i > 0) & (F.get("values", i - 1)["asked"] == p["asked"])), lambda p: p["asked"])
    sound = ~F.col("changed") | ~F.exists("pairs", lambda p: F.array_contains("unclear", p["asked"]))
    return (cells.select("key", "item", unclear.alias("unclear"), F.explode("runs").alias("run")).select("key", "item", "unclear", "run.*")
            .groupBy("key", "item", "at", "open", "place", "changed").agg(F.min(sound).alias("sound")))


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """The rows of ``docs`` that hold an item of ``benchmark``, once for each item.

    Windows of ``size`` words are joined by hash: all of them word for word, without regard to case, and
    those with at least ``fixed`` other words also with placeholders for numbers, units and names. In one
    occurrence, each value of the item must stand for the same value of the document throughout, also behind
    words put in; windows with a value that doesn't are left out, unless they are the item's word for word. An item is leaked
    if at least the share ``least`` is found of all its windows, or of those that may have placeholders.
    ``changed`` tells whether any value differs from the item's.

    Items of under ``size`` words are only found as whole texts. Of several texts with one ``item_id``, the one
    found best counts. Null texts and items never match, and an empty table gives no rows. Repeated rows get a row
    each, and other columns are ignored.
    """
    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("key"), "text")
    leaks = stored(leaked_texts(texts.select("key", "text"), benchmark, **limits), "leaks")
    return texts.select("doc_id", "key").join(leaks, "key").select("doc_id", "item_id", "coverage", "changed")


def drop_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """``docs`` without the rows that hold an item of ``benchmark``."""
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("key"), "text")
    leaks = stored(leaked_texts(texts, benchmark, **limits).select("key").distinct(), "leaks")
    rows = docs.select(F.struct("*").alias("row"), F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("key"))
    return rows.join(leaks, "key", "left_anti").select("row.*")


def document_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item."""
    return find_benchmark_leaks(spark.read.parquet(table_path(base_dir, "documents")),
                                spark.read.parquet(table_path(base_dir, "benchmark")))
