"""Single-pass column metrics for many columns, in long format.

All metrics of all columns of a table are computed by one ``agg`` (one scan, partial
aggregation, one tiny shuffle), then unpivoted into one row per column with ``inline``.
Catalyst keeps the whole thing in whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustframe.functions.columns import col

MetricFn = Callable[[str, T.DataType], dict[str, Column]]


def per_column_agg(
    df: DataFrame,
    table_name: str,
    columns: list[str],
    metrics: MetricFn,
    fields: list[tuple[str, str]],
) -> DataFrame:
    """Rows of (table_name, column_name, n, <fields>) with one row per column.

    ``metrics(name, type)`` returns aggregate Columns keyed by field name; fields it
    leaves out are NULL for that column. ``n`` is the table's row count.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("__n")]
    plan = []
    for i, c in enumerate(columns):
        got = metrics(c, types[c]) if c in types else {}
        entry = {}
        for fname, ftype in fields:
            if fname in got and got[fname] is not None:
                alias = f"__m{i}_{fname}"
                aggs.append(got[fname].alias(alias))
                entry[fname] = F.col(alias).cast(ftype)
            else:
                entry[fname] = F.lit(None).cast(ftype)
        plan.append((c, entry))
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c.upper()).alias("column_name"),
            *[entry[fname].alias(fname) for fname, _ in fields],
        )
        for c, entry in plan
    ]
    if not structs:
        schema = ", ".join([f"{n} {t}" for n, t in fields])
        return df.sparkSession.createDataFrame([], f"table_name string, column_name string, n bigint, {schema}")
    return wide.select(F.lit(table_name).alias("table_name"), F.col("__n").alias("n"), F.inline(F.array(*structs))).select(
        "table_name", "column_name", "n", *[fname for fname, _ in fields]
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def shortest_value(c: Column) -> Column:
    """The shortest non-NULL value; ties go to the smallest value in code-point order."""
    return F.min_by(c, F.when(c.isNotNull(), F.struct(F.length(c), c)))


def longest_value(c: Column) -> Column:
    """The longest non-NULL value; ties go to the smallest value in code-point order."""
    return F.min_by(c, F.when(c.isNotNull(), F.struct(-F.length(c), c)))


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


__all__ = ["per_column_agg", "union_all", "shortest_value", "longest_value", "count_where", "col"]
