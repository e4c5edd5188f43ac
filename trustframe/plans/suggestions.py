"""Drafting a check suite from the data as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustframe.functions.columns import col, is_groupable, is_numeric, is_text, type_name
from trustframe.operators.column_metrics import count_where
from trustframe.operators.value_counts import distinct_and_duplicates
from trustframe.sources.warehouse import WAREHOUSE_TABLES, read_warehouse

MOST_LISTED = 20
SUGGESTION = "table_name string, column_name string, check_name string, expected_value string, value_list array<string>, check_level string"


def suggest_checks(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Checks that the given tables pass now, as rows of a check suite without ids.

    Values of all tables are counted in one grouping, and each table is read once more for its counts of NULLs and
    negatives, and again for the listed values of columns that have few.
    """
    sources = [
        (name, df, [f.name for f in df.schema.fields if is_groupable(f.dataType) and not isinstance(f.dataType, T.BinaryType)])
        for name, df in tables.items()
    ]
    counted = distinct_and_duplicates([s for s in sources if s[2]]).collect() if any(s[2] for s in sources) else []
    values = {(r.table_name, r.column_name): r for r in counted}  # one row per column
    checks = []
    for table, df in tables.items():
        fields = df.schema.fields
        numeric = [f.name for f in fields if is_numeric(f.dataType)]
        n, *counts = df.agg(F.count("*"), *[F.count(col(f.name)) for f in fields], *[count_where(col(c) < 0) for c in numeric]).first()
        if not n:
            continue
        present = dict(zip([f.name for f in fields], counts, strict=False))
        negative = dict(zip(numeric, counts[len(fields) :], strict=True))
        coded = [f.name for f in fields if is_text(f.dataType) and (v := values.get((table, f.name.upper()))) and 1 <= v.distinct_non_null <= MOST_LISTED]
        listed = dict(zip(coded, df.agg(*[F.sort_array(F.collect_set(col(c))) for c in coded]).first(), strict=True)) if coded else {}

        def add(column, check, expected, listing=None, table=table):
            checks.append((table, column and column.upper(), check, str(expected), listing, "Warning"))

        add(None, "column_count_match", len(fields))
        add(None, "min_row_count", n)
        for f in fields:
            add(f.name, "check_datatype", type_name(f.dataType))
            add(f.name, "max_null_percentage", -(-100 * (n - present[f.name]) // n))  # rounded up
            found = values.get((table, f.name.upper()))
            if found and not found.duplicate_rows:
                add(f.name, "max_duplicates_count", 0)
            if present[f.name] and negative.get(f.name) == 0:
                add(f.name, "max_negatives_count", 0)
            if f.name in listed:
                add(f.name, "min_valid_values_text_percentage", 100, listed[f.name])
    return spark.createDataFrame(checks, SUGGESTION)


def suggest_check_suite(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Draft a suite for every warehouse table: today's data pass it, and later damage fails.

    It fixes the number and types of columns and the least number of rows, and it holds the share of NULLs, unique
    columns, numbers without negatives and short lists of codes to what they are now.
    """
    return suggest_checks(spark, read_warehouse(spark, warehouse_dir, WAREHOUSE_TABLES))
