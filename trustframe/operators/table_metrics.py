"""Table-level metrics: completeness, uniqueness of whole rows, entities and schema shape."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustframe.functions.columns import col
from trustframe.functions.scores import pct, round_half_up


def schema_facts(df: DataFrame) -> dict:
    """Facts read from the schema alone: column count, names holding a space."""
    names = df.columns
    spaced = [n for n in names if " " in n]
    return {"column_count": len(names), "whitespace_columns": spaced, "whitespace_count": len(spaced)}


def completeness(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, total_rows, column count, null_cells (SQL NULL only), cells."""
    k = len(df.columns)
    null_terms = [F.count(F.lit(1)) - F.count(col(c)) for c in df.columns]
    nulls = null_terms[0]
    for t in null_terms[1:]:
        nulls = nulls + t
    return df.agg(F.count(F.lit(1)).alias("total_rows"), nulls.cast("long").alias("null_cells")).select(
        F.lit(table_name).alias("table_name"),
        "total_rows",
        F.lit(k).alias("total_columns"),
        "null_cells",
        (F.col("total_rows") * F.lit(k)).cast("long").alias("cells"),
    )


def row_uniqueness(df: DataFrame, table_name: str) -> DataFrame:
    """One row: total_rows and distinct_rows, rows equal in every column being one."""
    return row_profile(df, table_name).select("table_name", "total_rows", "distinct_rows")


def row_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row with total_rows, distinct_rows, null_cells and cells, from one grouping.

    Only a hash of each row and its number of NULL cells are shuffled, and identical copies collapse
    in the map-side partial aggregation before that.
    """
    k = len(df.columns)
    nulls = reduce(lambda a, b: a + b, [col(c).isNull().cast("int") for c in df.columns])
    # A hash skips NULLs, so each column is followed by whether it is one; two hashes make 128 bits.
    values = [x for c in df.columns for x in (col(c), col(c).isNull())]
    hashed = df.select(F.xxhash64(*values).alias("__a"), F.xxhash64(F.lit(1), *values).alias("__b"), nulls.alias("__nulls"))
    groups = hashed.groupBy("__a", "__b")
    groups = groups.agg(F.count(F.lit(1)).alias("__k"), F.sum("__nulls").alias("__nulls"))
    return groups.agg(
        F.coalesce(F.sum("__k"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.coalesce(F.sum("__nulls"), F.lit(0)).cast("long").alias("null_cells"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "total_rows",
        "distinct_rows",
        "null_cells",
        (F.col("total_rows") * F.lit(k)).cast("long").alias("cells"),
        F.lit(k).alias("total_columns"),
    )


def entity_counts(df: DataFrame, key_columns: list[str], by: tuple[str, ...] = ()) -> DataFrame:
    """One row, or one for each group ``by``: entities, repeated_entities (groups of more than one row), single_entities,
    and their shares of all entities rounded half up to 2 decimals."""
    groups = df.groupBy(*by, *[col(c).alias(f"__e{i}") for i, c in enumerate(key_columns)]).agg(F.count(F.lit(1)).alias("k"))
    agg = groups.groupBy(*by).agg(
        F.count(F.lit(1)).alias("entities"),
        F.count_if(F.col("k") > 1).alias("repeated_entities"),
        F.count_if(F.col("k") == 1).alias("single_entities"),
    )
    return agg.select(
        *by,
        F.col("entities").cast("long").alias("entities"),
        F.col("repeated_entities").cast("long").alias("repeated_entities"),
        F.col("single_entities").cast("long").alias("single_entities"),
        round_half_up(pct(F.col("repeated_entities"), F.col("entities"))).alias("repeated_pct"),
        round_half_up(pct(F.col("single_entities"), F.col("entities"))).alias("single_pct"),
    )
