"""Benchmark decontamination by winnowed word fingerprints, with DataFrame functions only.

Both sides are cut into words; runs of ``GRAM`` words are hashed, and of every ``WINDOW`` hashes
in a row the least is kept. Any 13 words that a document shares with a benchmark item contain
such a row of hashes, so the two share a kept one: joining the few kept hashes finds every
document worth a closer look. Only those are then compared window by window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustframe.llm.tables import text_key, written
from trustframe.operators.flags import join_groups

SPAN = 13  # words that count as a shared passage; a shorter item counts as a whole
GRAM = 5
WINDOW = SPAN - GRAM + 1
LEAST_SHARE = 20  # contaminated: one word in so many lies in a shared passage
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, A-Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def _neighbours(values: Column, step: int, join) -> Column:
    """``join`` of each element with the one ``step`` places on; the last ``step`` elements have none."""
    n = F.greatest(F.size(values) - step, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), n), F.slice(values, F.lit(step + 1), n), lambda x, y: join(x, y))


def with_fingerprints(rows: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``: the winnowed hashes of the array of words in ``column``; none below 13 words."""
    two = rows.withColumn("__h", F.transform(column, lambda w: F.xxhash64(w)))
    two = two.withColumn("__g", _neighbours(F.col("__h"), 1, F.xxhash64))
    four = two.withColumn("__g", _neighbours(F.col("__g"), 2, F.xxhash64))
    five = four.withColumn("__g", F.zip_with(
        F.slice("__g", F.lit(1), F.greatest(F.size("__h") - 4, F.lit(0))),
        F.slice("__h", F.lit(5), F.greatest(F.size("__h") - 4, F.lit(0))), lambda x, y: F.xxhash64(x, y),
    ))
    least = five
    for step in (1, 2, 4, 1):  # the least of 2, 4, 8 and 9 hashes in a row
        least = least.withColumn("__g", _neighbours(F.col("__g"), step, F.least))
    return least.withColumn(out, F.array_distinct("__g")).drop("__h", "__g")


def windows(column: str, size: int) -> Column:
    """(at, key) of each run of ``size`` words; at counts from 1, key is a 128-bit hash."""
    last = F.size(column) - size + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.slice(column, i, size)).alias("a"), F.xxhash64(F.lit(1), F.slice(column, i, size)).alias("b"),
    )))


def shared_passages(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where texts of ``docs`` share passages with ``benchmark`` (item_id, text).

    Returns (document rows with their text key and number of words, one row per text key with
    n_hit, n_items and items, the sorted ids joined by commas). Texts without a shared passage
    are not in the second.
    """
    items = written(benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w")).filter(F.size("w") > 0), "benchmark-words")
    short = sorted(r.n for r in items.filter(F.size("w") < SPAN).select(F.size("w").alias("n")).distinct().collect())
    sizes = [*short, SPAN]  # at most 13 numbers

    keyed = docs.withColumn("text_key", text_key(F.col("text"))).withColumn("w", words(F.col("text")))
    traces, probes = with_fingerprints(keyed, "w", "traces"), with_fingerprints(items, "w", "traces")
    for size in short:  # a short item needn't contain a kept hash, so runs of its length are all compared
        traces = traces.withColumn("traces", F.array_union("traces", F.coalesce(F.transform(windows("w", size), lambda x: x["a"]), F.array().cast("array<long>"))))
        whole = F.when(F.size("w") == size, F.array(F.xxhash64(F.col("w")))).otherwise(F.array().cast("array<long>"))
        probes = probes.withColumn("traces", F.array_union("traces", whole))
    counted = written(traces.withColumn("n_words", F.size("w").cast("long")).drop("w", "text"), "document-traces")
    # Written before it is taken apart: a filter on an array's size would repeat the whole computation of the array.
    probe = written(probes.select("traces"), "benchmark-traces").select(F.explode("traces").alias("trace")).distinct()
    suspects = counted.select("text_key", F.explode("traces").alias("trace")).join(probe, "trace", "left_semi").select("text_key").distinct()
    suspects = written(suspects, "suspects")

    near = docs.select(text_key(F.col("text")).alias("text_key"), "text").join(suspects, "text_key", "left_semi")
    near = near.groupBy("text_key").agg(F.first("text").alias("text")).select("text_key", words(F.col("text")).alias("w"))
    near = written(near, "suspect-words")  # the words are read many times below, but cut once
    hits, targets = None, None
    for size in sizes:
        own = items if size == SPAN else items.filter(F.size("w") == size)
        target = own.select("item_id", F.explode(windows("w", size)).alias("x")).select("item_id", "x.a", "x.b", F.lit(size).alias("size"))
        here = near.select("text_key", F.explode(windows("w", size)).alias("x")).select("text_key", "x.at", "x.a", "x.b", F.lit(size).alias("size"))
        hits, targets = (here, target) if hits is None else (hits.unionAll(here), targets.unionAll(target))
    targets = written(targets.distinct(), "benchmark-windows")
    window = ["a", "b", "size"]
    hits = written(hits.join(targets.select(*window).distinct(), window, "left_semi"), "shared-windows")

    before = Window.partitionBy("text_key").orderBy("at", "size").rowsBetween(Window.unboundedPreceding, -1)
    covered = hits.withColumn("end", F.col("at") + F.col("size")).withColumn("seen", F.coalesce(F.max("end").over(before), F.lit(1)))
    new_words = F.greatest(F.col("end") - F.greatest("at", "seen"), F.lit(0))
    n_hit = covered.groupBy("text_key").agg(F.sum(new_words).alias("n_hit"))
    named = hits.select("text_key", *window).distinct().join(targets, window).groupBy("text_key").agg(F.sort_array(F.collect_set("item_id")).alias("ids"))
    found = n_hit.join(named, "text_key").select("text_key", "n_hit", F.size("ids").cast("long").alias("n_items"), F.concat_ws(",", "ids").alias("items"))
    return counted.drop("traces"), found


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each text of ``docs`` (doc_id, text) also stands in ``benchmark`` (item_id, text).

    A word is hit if it lies in 13 words in a row that an item has too, or in a whole item of
    fewer words. Null and empty texts have no words and no hits; items without words are
    ignored; an item without an id hits but is not named; other columns are ignored; empty
    tables are fine. Returns per row: doc_id, n_words, n_hit, n_items, items (ids as sorted text,
    joined by commas) and contaminated (one word in 20 or more is hit).
    """
    counted, found = shared_passages(docs.select("doc_id", "text"), benchmark)
    none = {"n_hit": 0, "n_items": 0, "items": ""}
    rows = join_groups(counted, found, "text_key").fillna(none).drop("text_key")
    return rows.withColumn("contaminated", (F.col("n_hit") > 0) & (LEAST_SHARE * F.col("n_hit") >= F.col("n_words")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    counted, found = shared_passages(docs.select("text"), benchmark)
    bad = found.join(counted.distinct(), "text_key").filter(LEAST_SHARE * F.col("n_hit") >= F.col("n_words"))
    keyed = docs.withColumn("__text_key", text_key(F.col("text")))
    return keyed.join(bad.select(F.col("text_key").alias("__text_key")), "__text_key", "left_anti").drop("__text_key")
