"""Per-column value counts for many columns at once.

Distinct counts and duplicate counts of every column come from one shuffle: each row
is unpivoted into (column number, value) pairs, grouped with map-side partial
aggregation, and the group sizes are folded into per-column totals. A hot value (one
value in a third of all rows) collapses into one partial row per input partition
before the shuffle, so no reducer sees it whole.

This replaces one ``count(DISTINCT ...)`` per column, which Spark plans as an
``Expand`` of the whole input per distinct column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustframe.functions.columns import canonical_text, col, is_groupable
from trustframe.operators.column_metrics import union_all


def unpivot_values(df: DataFrame, columns: list[str], first: int = 0, keep: list[str] | None = None) -> DataFrame | None:
    """Rows of (c, v): the column's number, counted from ``first``, and each value as canonical text.
    The columns ``keep`` come before them.

    Columns that can't be grouped are left out but keep their number; None if no column is left.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    structs = [
        F.struct(F.lit(i).alias("c"), canonical_text(col(name), types[name]).alias("v"))
        for i, name in enumerate(columns, first)
        if is_groupable(types[name])
    ]
    return df.select(*(keep or []), F.inline(F.array(*structs))) if structs else None


def numbered_values(sources: list[tuple[str, DataFrame, list[str]]]) -> tuple[DataFrame, DataFrame]:
    """All values of all ``sources`` (table label, DataFrame, columns) as rows (c, v), and the
    names (c, table_name, column_name) of the numbered columns.

    Only the small number travels with each value; names are joined after the last aggregation.
    """
    spark = sources[0][1].sparkSession
    names, parts = [], []
    for table, df, columns in sources:
        parts.append(unpivot_values(df, columns, len(names)))
        names += [(len(names) + i, table, name.upper()) for i, name in enumerate(columns)]
    stacked = union_all([p for p in parts if p is not None])
    return stacked, spark.createDataFrame(names, "c int, table_name string, column_name string")


def fold_values(values: DataFrame, by: list[str]) -> DataFrame:
    """Per group ``by`` of ``values`` (..., v): distinct and repeated values, as ``distinct_and_duplicates`` names them."""
    repeated = F.when(F.col("k") > 1, F.col("k"))
    return values.groupBy(*by, "v").agg(F.count(F.lit(1)).alias("k")).groupBy(*by).agg(
        F.count(F.lit(1)).alias("distinct_count"),
        F.count("v").alias("distinct_non_null"),
        F.coalesce(F.sum(repeated), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), repeated)), F.lit(0)).cast("long").alias("repeated_null_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("k"))), F.lit(0)).cast("long").alias("non_null_rows"),
    )


def distinct_and_duplicates(sources: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Per (table_name, column_name):

    * ``distinct_count``: distinct values, NULL counting as one value;
    * ``distinct_non_null``: distinct non-NULL values;
    * ``duplicate_rows``: rows whose value occurs more than once, repeated NULLs included;
    * ``repeated_null_rows``: NULL rows when NULL occurs more than once, else 0;
    * ``non_null_rows``: rows holding a non-NULL value.
    """
    values, names = numbered_values(sources)
    return fold_values(values, ["c"]).join(F.broadcast(names), "c").drop("c")  # one row per column on both sides
