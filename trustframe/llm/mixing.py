"""Mixing sources to target weights by highest quotients, with DataFrame functions only.

The mix is dealt in blocks of equally many words. Sources get blocks by the Sainte-Laguë rule: the
next block goes to the source with the highest quotient of its target and one, three, five, ...
That gives each source a whole number of blocks close to its share. The same rule divides a source's
blocks among its shards. In a shard, documents stand in an order drawn from the seed, and its
blocks are taken from the front; a shard that must give more words than it has starts over.

Blocks are never listed. A divisor a little too large and one a little too small tell how many
blocks everyone gets in any case; only the few quotients between them are ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustframe.llm.tables import running_start, written

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 8
MOST_REPEATS = 3
SHARD_DOCUMENTS = 1_000  # at least


def equal_weights(place: Column) -> Column:
    """All sources weigh the same; ``place`` counts them in order from 0."""
    return F.lit(1.0) + 0 * place


def _in_order(rows: DataFrame, order: str, name: str) -> DataFrame:
    """Write small ``rows`` sorted by ``order`` in slices that ``part`` numbers."""
    return written(rows.repartitionByRange(order).withColumn("part", F.spark_partition_id()), name)


def targets(sources: DataFrame, weight) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    All words are shared by weight, but no source gets more than ``MOST_REPEATS`` times its size; the others
    share what is left over. In order of size by weight, the sources that stop are the first ones: each
    compares its limit with its share of what those before it leave.
    """
    named = sources.withColumn("name", F.struct(F.col("source").isNull().alias("unknown"), "source")).withColumn("one", F.lit(1))
    placed = running_start(_in_order(named, "name", "mix-sources"), "part", "name", "one", "place").drop("part", "one")
    limited = placed.withColumn("weight", weight(F.col("place")).cast("double")).withColumn("most", (MOST_REPEATS * F.col("source_size")).cast("double"))
    level = F.struct((F.col("most") / F.col("weight")).alias("level"), "place")
    rows = _in_order(limited.withColumn("order", level), "order", "mix-levels")
    rows = running_start(running_start(rows, "part", "order", "most", "stopped"), "part", "order", "weight", "weight_before")
    total = rows.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("words"), F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weights")).first()
    share = (F.lit(total.words) - F.col("stopped")) / (F.lit(total.weights) - F.col("weight_before"))  # for each unit of weight
    rows = rows.withColumn("stops", F.col("order.level") <= share)
    stopped = rows.filter("stops").agg(F.coalesce(F.sum("most"), F.lit(0.0)).alias("words"), F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weights")).first()
    rest = (total.words - stopped.words) / max(total.weights - stopped.weights, 1e-9)
    target = F.when(F.col("stops"), F.col("most")).otherwise(F.col("weight") * rest)
    return rows.select("source", "source_size", target.alias("target"))


def apportion(rows: DataFrame, key: str, group: str, votes: str, seats: str, out: str) -> DataFrame:
    """Add ``out``: how many of its group's ``seats`` each row gets by its ``votes`` (Sainte-Laguë).

    ``key`` tells the rows of a group apart and settles equal quotients. Per row about two quotients
    are ranked, however many seats there are.
    """
    totals = rows.groupBy(group).agg(F.sum(votes).alias("__votes"), F.count("*").alias("__n"))
    both = rows.join(totals, group).withColumn("__votes", F.col("__votes").cast("double"))
    slack = F.col("__n") / 2 + 1  # rounding moves at most half a seat for each row

    def at(total: Column) -> Column:
        """Seats of a row if about ``total`` are given out."""
        return F.when((total > 0) & (F.col("__votes") > 0), F.floor(F.col(votes) / F.col("__votes") * total + 0.5)).otherwise(0).cast("long")

    sure = both.withColumns({"__sure": at(F.col(seats) - slack), "__most": at(F.col(seats) + slack)})
    given = sure.groupBy(group).agg(F.sum("__sure").alias("__given"))
    asking = sure.filter("__most > __sure").withColumn("__seat", F.explode(F.sequence(F.col("__sure"), F.col("__most") - 1)))
    quotient = F.col(votes) / (2 * F.col("__seat") + 1)
    rank = F.row_number().over(Window.partitionBy(group).orderBy(quotient.desc(), key))
    more = asking.withColumn("__rank", rank).join(given, group).filter(F.col("__rank") <= F.col(seats) - F.col("__given"))
    more = more.groupBy(group, key).agg(F.count("*").alias("__more"))
    got = F.col("__sure") + F.coalesce("__more", F.lit(0))
    return sure.join(more, [group, key], "left").withColumn(out, got).drop("__votes", "__n", "__sure", "__most", "__more")


def mix(docs: DataFrame, weight=equal_weights, seed: int = 0) -> DataFrame:
    """Choose how much of each text of ``docs`` (doc_id, text, source) a mix of the same size takes.

    ``weight`` gives each source's weight from its place in the order of source names, null last.
    A text's size is its number of words between white space, 0 if it is null or empty. A source
    gives at most ``MOST_REPEATS`` times its words, and so does every document. The choice depends on
    the seed, ids, sizes and sources alone, not on how the table is cut; repeated rows are rows of their own.
    Other columns are ignored; an empty table gives no rows. Returns per row: doc_id, size,
    source, source_size, target (words wanted of its source) and taken (words taken of it).

    Sources are cut into shards, so one that holds most rows spreads over many tasks. A shard's documents and
    the list of shards both grow with the square root of the table.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", size.alias("size")), "mix-sizes")
    n = rows.count()
    shards = n // max(SHARD_DOCUMENTS, math.isqrt(n)) + 1
    draw = F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.lit(-1)))
    rows = rows.withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).withColumn("draw", draw)
    rows = rows.withColumn("shard", F.pmod(F.xxhash64(F.lit(1), "draw"), F.lit(shards)))

    held = written(rows.groupBy("name", "source", "shard").agg(F.sum("size").alias("shard_size")), "mix-shards")
    wanted = targets(held.groupBy("source").agg(F.sum("shard_size").alias("source_size")), weight)
    wanted = written(wanted.withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).withColumn("mix", F.lit(0)), "mix-targets")
    blocks = round((wanted.agg(F.sum("source_size")).first()[0] or 0) / BLOCK_WORDS)
    sources = apportion(wanted.withColumn("blocks", F.lit(blocks).cast("long")), "name", "mix", "target", "blocks", "source_blocks")
    sources = written(sources.select("name", "source_size", "target", "source_blocks"), "mix-source-blocks")
    given = apportion(held.join(sources, "name"), "shard", "name", "shard_size", "source_blocks", "shard_blocks")
    given = written(given.select("name", "shard", "source_size", "target", "shard_size", "shard_blocks"), "mix-shard-blocks")

    # Documents lie one behind the other in their shard; its words up to `words` are taken, again from the front if need be.
    order = Window.partitionBy("name", "shard").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(order), F.lit(0))).join(given, ["name", "shard"])
    words = F.least(F.col("shard_blocks") * BLOCK_WORDS, MOST_REPEATS * F.col("shard_size"))
    rounds = F.when(F.col("shard_size") > 0, F.expr("words div shard_size")).otherwise(0)
    last = F.greatest(F.least(F.col("words") - F.col("rounds") * F.col("shard_size") - F.col("start"), F.col("size")), F.lit(0))
    placed = placed.withColumn("words", words).withColumn("rounds", rounds)
    taken = (F.col("rounds") * F.col("size") + last).cast("long")
    return placed.select("doc_id", "size", "source", F.col("source_size").cast("long").alias("source_size"), "target", taken.alias("taken"))
