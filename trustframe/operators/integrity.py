"""Referential integrity: do child foreign-key values find a parent row?

Every foreign key of every child table is handled in one plan. Child key values are
unpivoted into (fk_id, key) and counted with map-side partial aggregation, so a hot key
(a product on a third of all fact rows) becomes one row per partition before the
shuffle. The per-key counts are then joined to the distinct parent keys: both sides of
that join hold at most one row per key, so it cannot skew, and its output carries the
matched and orphan counts of every key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustframe.functions.columns import canonical_text, col, is_numeric, resolve
from trustframe.functions.scores import pct


@dataclass(frozen=True)
class ForeignKey:
    fk_id: int
    child_table: str  # upper-case, as in the catalog
    child_column: str  # upper-case, as in the catalog
    parent_table: str
    parent_column: str


FK_SCHEMA = T.StructType(
    [
        T.StructField("fk_id", T.IntegerType()),
        T.StructField("child_table", T.StringType()),
        T.StructField("child_column", T.StringType()),
        T.StructField("parent_table", T.StringType()),
        T.StructField("parent_column", T.StringType()),
    ]
)


def declared_foreign_keys(catalog: DataFrame) -> list[ForeignKey]:
    """Foreign keys declared in the catalog (key_type FK with a reference table).

    The reference column defaults to the child column's own name. Self-references are
    kept. The catalog is a small control table, so its FK rows are brought to the driver.
    """
    rows = (
        catalog.where(F.upper(F.trim("key_type")) == "FK")
        .where(F.col("reference_table").isNotNull())
        .select(
            F.upper(F.trim("table_name")).alias("ct"),
            F.upper(F.trim("column_name")).alias("cc"),
            F.upper(F.trim("reference_table")).alias("pt"),
            F.upper(F.trim(F.coalesce("reference_column", "column_name"))).alias("pc"),
        )
        .distinct()
        .orderBy("ct", "cc", "pt", "pc")
        .collect()
    )
    return [ForeignKey(i, r.ct, r.cc, r.pt, r.pc) for i, r in enumerate(rows)]


def resolvable(fks: list[ForeignKey], tables: dict[str, DataFrame]) -> list[tuple[ForeignKey, str, str]]:
    """FKs whose child and parent tables and columns exist, with the data's column names."""
    out = []
    for fk in fks:
        child = tables.get(fk.child_table)
        parent = tables.get(fk.parent_table)
        if child is None or parent is None:
            continue
        cc = resolve(child, fk.child_column)
        pc = resolve(parent, fk.parent_column)
        if cc is None or pc is None:
            continue
        out.append((fk, cc, pc))
    return out


def key_text(df: DataFrame, name: str, other: T.DataType) -> Column:
    """A key as text that is equal for equal values, also if the column it is compared with has another type.

    Numbers of different types, or a number and a text, are compared as numbers: 5.00 is 5.
    """
    own = df.schema[name].dataType
    text = canonical_text(col(name), own)
    if own == other or not (is_numeric(own) or is_numeric(other)):
        return text
    number = F.regexp_replace(col(name).try_cast("decimal(38,10)").cast("string"), r"\.?0+$", "")
    return F.coalesce(number, text)


def key_match_counts(tables: dict[str, DataFrame], fks: list[ForeignKey]) -> DataFrame:
    """(fk_id, key, k, matched): child rows k per non-NULL key and whether a parent has it."""
    usable = resolvable(fks, tables)
    child_parts = []
    by_child: dict[str, list[tuple[ForeignKey, str, T.DataType]]] = {}
    for fk, cc, pc in usable:
        by_child.setdefault(fk.child_table, []).append((fk, cc, tables[fk.parent_table].schema[pc].dataType))
    for table, items in by_child.items():
        df = tables[table]
        structs = [F.struct(F.lit(fk.fk_id).alias("fk_id"), key_text(df, cc, parent).alias("key")) for fk, cc, parent in items]
        child_parts.append(df.select(F.inline(F.array(*structs))))
    parent_parts = []
    for fk, cc, pc in usable:
        pdf, child_type = tables[fk.parent_table], tables[fk.child_table].schema[cc].dataType
        parent_parts.append(pdf.select(F.lit(fk.fk_id).alias("fk_id"), key_text(pdf, pc, child_type).alias("key")))
    if not child_parts:
        return None
    child = child_parts[0]
    for p in child_parts[1:]:
        child = child.unionByName(p)
    parent = parent_parts[0]
    for p in parent_parts[1:]:
        parent = parent.unionByName(p)
    counts = child.where(F.col("key").isNotNull()).groupBy("fk_id", "key").agg(F.count(F.lit(1)).alias("k"))
    parents = parent.where(F.col("key").isNotNull()).distinct().withColumn("matched", F.lit(True))
    return counts.join(parents, on=["fk_id", "key"], how="left").select(
        "fk_id", "key", "k", F.coalesce("matched", F.lit(False)).alias("matched")
    )


def fk_frame(spark: SparkSession, fks: list[ForeignKey]) -> DataFrame:
    return spark.createDataFrame(
        [(fk.fk_id, fk.child_table, fk.child_column, fk.parent_table, fk.parent_column) for fk in fks], FK_SCHEMA
    )


def integrity_scores(spark: SparkSession, tables: dict[str, DataFrame], fks: list[ForeignKey]) -> DataFrame:
    """One row per usable foreign key: keyed_rows, matched_rows, orphan_rows, integrity_score."""
    usable = [fk for fk, _, _ in resolvable(fks, tables)]
    schema = "child_table string, child_column string, parent_table string, parent_column string, " \
             "keyed_rows bigint, matched_rows bigint, orphan_rows bigint, integrity_score double"
    if not usable:
        return spark.createDataFrame([], schema)
    matches = key_match_counts(tables, usable)
    per_fk = matches.groupBy("fk_id").agg(
        F.sum("k").alias("keyed_rows"),
        F.sum(F.when(F.col("matched"), F.col("k")).otherwise(F.lit(0))).alias("matched_rows"),
    )
    out = fk_frame(spark, usable).join(per_fk, on="fk_id", how="left")
    keyed = F.coalesce(F.col("keyed_rows"), F.lit(0)).cast("long")
    matched = F.coalesce(F.col("matched_rows"), F.lit(0)).cast("long")
    return out.select(
        "child_table",
        "child_column",
        "parent_table",
        "parent_column",
        keyed.alias("keyed_rows"),
        matched.alias("matched_rows"),
        (keyed - matched).alias("orphan_rows"),
        pct(matched, keyed).alias("integrity_score"),
    )


def orphan_key_counts(spark: SparkSession, tables: dict[str, DataFrame], fks: list[ForeignKey]) -> DataFrame:
    """One row per (foreign key, orphan value): the value and the child rows holding it."""
    usable = [fk for fk, _, _ in resolvable(fks, tables)]
    if not usable:
        return spark.createDataFrame([], "child_table string, child_column string, orphan_key bigint, rows bigint")
    matches = key_match_counts(tables, usable).where(~F.col("matched"))
    return (
        matches.join(F.broadcast(fk_frame(spark, usable)), on="fk_id")
        .select(
            "child_table",
            "child_column",
            F.col("key").cast("long").alias("orphan_key"),
            F.col("k").cast("long").alias("rows"),
        )
    )
