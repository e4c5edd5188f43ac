"""How far the values of a table's number columns shift from one load to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustframe.functions.columns import col, resolve
from trustframe.sources import sinks
from trustframe.sources.warehouse import read_table

KEYS, MEASURES = (T.LongType,), (T.ShortType, T.DecimalType, T.DoubleType)


VALUE = ["key", "number", "rest"]


def _value(c: Column, dtype: T.DataType) -> list[Column]:
    """Values of all columns in three that order them: keys as they are, numbers as doubles. Decimals too
    close for a double stay apart by ``rest``, what a double leaves of them; others have none."""
    number = c.cast("double")
    rest = F.lit(None)
    if isinstance(dtype, T.DecimalType):
        wide = T.DecimalType(min(dtype.precision + 1, 38), dtype.scale)
        rest = F.when(F.abs(number) >= 10.0 ** (15 - dtype.scale), c - number.try_cast(wide))
    key, number = (c, F.lit(None)) if isinstance(dtype, KEYS) else (F.lit(None), number)
    return [key.cast("long").alias("key"), number.cast("double").alias("number"), rest.cast("double").alias("rest")]


def _sides(counts: DataFrame, *kept: str) -> DataFrame:
    """Each count belongs to its own month, and to the next one as the value's count before."""
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("month").alias("load_month"), F.col("n").alias("now"), none.alias("before")),
        F.struct(F.col("next").alias("load_month"), none.alias("now"), F.col("n").alias("before")),
    )
    both = counts.select("c", *kept, F.inline(sides)).groupBy("c", "load_month", *kept)
    return both.agg(F.sum("now").alias("now"), F.sum("before").alias("before"))


def largest_gaps(counts: DataFrame, compared: DataFrame) -> DataFrame:
    """Per column and load, the largest difference between the shares of values up to any x now and before.

    The ordered values are cut into slices, and each is summed on its own. Of a slice only its totals and the places
    where the running shares lie furthest apart either way are needed: what comes before it moves all its places alike.
    """
    sliced = counts.repartitionByRange("c", "number", "rest").withColumn("slice", F.spark_partition_id()).repartition("c", "slice")
    both = _sides(sliced, "slice", "number", "rest").join(F.broadcast(compared), ["c", "load_month"])
    inside = Window.partitionBy("c", "slice", "load_month").orderBy("number", "rest").rowsBetween(Window.unboundedPreceding, 0)
    summed = both.withColumns({"n": F.sum("now").over(inside), "b": F.sum("before").over(inside)})
    place, gap = F.struct("n", "b"), F.col("n") / F.col("all_now") - F.col("b") / F.col("all_before")
    slices = summed.groupBy("c", "slice", "load_month").agg(
        F.sum("now").alias("n"), F.sum("before").alias("b"), F.array(F.max_by(place, gap), F.min_by(place, gap)).alias("places"),
        F.first("all_now").alias("all_now"), F.first("all_before").alias("all_before"),
    )
    earlier = Window.partitionBy("c", "load_month").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumns({f"{x}0": F.coalesce(F.sum(x).over(earlier), F.lit(0)) for x in ("n", "b")})
    ends = slices.select("c", "load_month", "all_now", "all_before", "n0", "b0", F.explode("places").alias("at"))
    gap = F.abs((F.col("at.n") + F.col("n0")) / F.col("all_now") - (F.col("at.b") + F.col("b0")) / F.col("all_before"))
    return ends.groupBy("c", "load_month").agg(F.max(gap).alias("distance"))


def drift(df: DataFrame, loaded: str) -> DataFrame:
    """Compare the rows of ``df`` that were ``loaded`` in each month with those of the latest earlier month.

    One row per month but the first and per column of type bigint, smallint, decimal or double. Bigint columns
    hold keys: their distance is half the sum of all changes of a value's share. For numbers it is the largest
    difference between the shares of values up to any x. NULLs don't take part but have shares of their own; without a value in one
    of the months the distance is NULL. Rows without a load date are left out.
    """
    fields = [f for f in df.schema.fields if isinstance(f.dataType, KEYS + MEASURES)]
    values = F.array(*[F.struct(F.lit(i).alias("c"), *_value(col(f.name), f.dataType)) for i, f in enumerate(fields)])
    month = F.trunc(col(resolve(df, loaded)), "month").alias("month")
    counts = df.select(month, F.inline(values)).filter("month IS NOT NULL").groupBy("month", "c", *VALUE).agg(F.count("*").alias("n"))
    counts = sinks.written(counts, "load-values")

    there = F.col("key").isNotNull() | F.col("number").isNotNull()
    of_month = counts.groupBy("month", "c").agg(F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(there, F.col("n"))), F.lit(0)).alias("filled"))
    in_order = Window.partitionBy("c").orderBy("month")  # one row a month
    loads = of_month.select(
        "c", "month", F.lead("month").over(in_order).alias("next"), F.lag("month").over(in_order).alias("previous"),
        F.col("filled").alias("all_now"), F.lag("filled").over(in_order).alias("all_before"),
        (1 - F.col("filled") / F.col("rows")).alias("null_share"), F.lag(1 - F.col("filled") / F.col("rows")).over(in_order).alias("previous_null_share"),
    )
    loads = sinks.written(loads, "loads")

    # One row per month and column: a small broadcast.
    present = counts.filter(there).join(F.broadcast(loads.select("c", "month", "next")), ["c", "month"])
    compared = loads.filter("all_now > 0 AND all_before > 0").select("c", F.col("month").alias("load_month"), "all_now", "all_before")
    keys = _sides(present.filter("key IS NOT NULL").repartition("c", "key"), "key").join(F.broadcast(compared), ["c", "load_month"])
    change = F.abs(F.col("now") / F.col("all_now") - F.col("before") / F.col("all_before"))
    keys = keys.groupBy("c", "load_month").agg((F.sum(change) / 2).alias("distance"))
    distances = keys.unionByName(largest_gaps(present.filter("key IS NULL"), compared))

    names = df.sparkSession.createDataFrame([(i, f.name.upper()) for i, f in enumerate(fields)], "c int, column_name string")
    rows = loads.filter("previous IS NOT NULL").withColumnRenamed("month", "load_month")
    return rows.join(distances, ["c", "load_month"], "left").join(names, "c").select(
        "load_month", "column_name", "null_share", "previous_null_share", F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance")).alias("distance")
    )


def load_drift(spark: SparkSession, warehouse_dir: str, table: str = "FACT_RESELLER_SALES", loaded: str = "LOADED_AT") -> DataFrame:
    """Show changes in the data of monthly loads that no check looks for: see ``drift``."""
    return drift(read_table(spark, warehouse_dir, table), loaded)
