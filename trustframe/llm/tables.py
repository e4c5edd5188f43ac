"""Small helpers shared by the text operators: written intermediate tables and running sums."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trustframe.sources.sinks import written

__all__ = ["batches", "read_table", "running_start", "text_key", "written"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_key(text: Column) -> Column:
    """128 bits that stand for a text, so that equal texts are examined once; null is empty."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def batches(texts: Sequence[str], limit: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs ``(start, stop)`` of about ``limit`` characters, so that
    the arrays built for a run stay small; a longer text is a run of its own."""
    start = total = 0
    for i, text in enumerate(texts):
        if i > start and total + len(text) > limit:
            yield start, i
            start, total = i, 0
        total += len(text)
    if len(texts) > start:
        yield start, len(texts)


def running_start(rows: DataFrame, part: str, order: str, amount: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over all rows before this one, ordered by (part, order).

    ``part`` numbers the slices of an ordered table. Each slice is summed on its own and only
    the slice totals, one row each, are summed in one place.
    """
    totals = rows.groupBy(part).agg(F.sum(amount).alias("__total"))
    before = F.sum("__total").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(F.col(part), F.coalesce(before, F.lit(0)).alias("__before"))
    inside = F.sum(amount).over(Window.partitionBy(part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    return (
        rows.withColumn("__inside", F.coalesce(inside, F.lit(0)))
        .join(offsets, part)
        .withColumn(out, F.col("__before") + F.col("__inside"))
        .drop("__before", "__inside")
    )
