"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustframe.sources.sinks import written


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hang(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the least node around it: the larger neighbours, or the
    node itself and its smaller neighbours."""
    around = _both_ways(links) if larger_only else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    joined = around.join(least, "a")
    if larger_only:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = joined.select("b", "root").unionAll(least.select("a", "root")).toDF("a", "b")
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, root) for every node of ``links`` (a, b): root is the least node of its component.

    Alternates two steps that hang nodes onto smaller ones until every component is a star,
    after a number of steps that grows with the logarithm of its size. Each step is written, so a
    lost executor doesn't repeat earlier ones. No node's neighbours are gathered in one place.
    """
    state = None
    while True:
        links = written(_hang(_hang(links, larger_only=True), larger_only=False), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root")).unionAll(links.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
        state = now
