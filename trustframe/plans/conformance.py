"""What the catalog declares about the tables, compared with their data before a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustframe.functions.columns import col, is_text, resolve, type_name
from trustframe.operators.column_metrics import count_where
from trustframe.operators.flags import key_counts
from trustframe.plans.catalog import catalog_rows
from trustframe.sources.warehouse import WAREHOUSE_TABLES, read_catalog, read_warehouse

# Types of the source database and the column types that hold their values.
COLUMN_TYPES = {
    "BIGINT": ("bigint",),
    "INT": ("int",),
    "SMALLINT": ("smallint",),
    "TINYINT": ("smallint",),
    "MONEY": ("decimal(19,4)",),
    "FLOAT": ("double",),
    "BIT": ("boolean",),
    "DATE": ("date",),
    "DATETIME": ("timestamp", "timestamp_ntz"),
    "NCHAR": ("string",),
    "NVARCHAR": ("string",),
    "VARBINARY": ("binary",),
}
TEXT_TYPES = ("NCHAR", "NVARCHAR")
KEYS = {"PK": "primary_key", "UK": "unique_key"}


def _upper(value: str | None) -> str:
    return (value or "").strip().upper()


def table_violations(df: DataFrame, declared: list) -> list[tuple[str, list[str], int]]:
    """(declaration, columns, violating rows) of the catalog rows of one table.

    All columns are counted in one pass; each declared key is one grouping.
    """
    found, counts, keys = [], {}, {}
    for r in declared:
        name, wanted = _upper(r.column_name), _upper(r.data_type)
        own = resolve(df, r.column_name)
        if wanted:
            kind = "string" if own and is_text(df.schema[own].dataType) else own and type_name(df.schema[own].dataType)
            found.append(("type", [name], kind not in COLUMN_TYPES.get(wanted, ())))
        if _upper(r.key_type) in KEYS:
            keys.setdefault(KEYS[_upper(r.key_type)], []).append((name, own))
        if own is None:
            continue
        if _upper(r.is_nullable) == "NO":
            counts["not_null", name] = count_where(col(own).isNull())
        length = (r.data_length or "").strip()
        if wanted in TEXT_TYPES and length.isdigit() and int(length) > 0:
            counts["length", name] = count_where(F.length(col(own).cast("string")) > int(length))
    n, *values = df.agg(F.count("*"), *counts.values()).first()
    rows = [(declaration, names, n if broken else 0) for declaration, names, broken in found]
    rows += [(declaration, [name], value) for (declaration, name), value in zip(counts, values, strict=True)]
    for declaration, columns in keys.items():
        if all(own for _, own in columns):
            repeated = key_counts(df, [own for _, own in columns]).filter("k > 1").agg(F.coalesce(F.sum("k"), F.lit(0))).first()[0]
            rows.append((declaration, sorted(name for name, _ in columns), repeated))
    return rows


def catalog_conformance(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """How many rows of each warehouse table break the catalog's types, NULL rules, text lengths and keys.

    One row per declaration. A column of another type, or one that is missing, breaks its type with every row of
    the table; a missing column is not examined further. All columns of a primary key form one key, as do those of
    a unique key, and all rows with a repeated combination count.
    """
    declared = {}
    for r in catalog_rows(read_catalog(spark, warehouse_dir)).collect():  # one row per column
        declared.setdefault(_upper(r.table_name), []).append(r)
    rows = []
    for table, df in read_warehouse(spark, warehouse_dir, WAREHOUSE_TABLES).items():
        if table in declared:
            rows += [(table, *row) for row in table_violations(df, declared[table])]
    return spark.createDataFrame(rows, "table_name string, declaration string, column_names array<string>, violating_rows bigint")
