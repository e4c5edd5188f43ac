"""Column profiles driven by the catalog.

For every catalog column of a table: row count, completeness, uniqueness, NULL and
distinct counts, minimum and maximum as text, classifier tag and key type.

Cost per table: one ``agg`` for counts, minima and maxima, and one grouping of
unpivoted values for distinct counts (every table of a warehouse profile shares that
single shuffle). The catalog and tag tables are small control tables joined by
broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustframe.functions.columns import col, is_orderable, resolve, value_text
from trustframe.functions.scores import pct, pct_or_zero
from trustframe.operators.column_metrics import per_column_agg, union_all
from trustframe.operators.value_counts import distinct_and_duplicates
from trustframe.sources import sinks
from trustframe.sources.warehouse import catalog_warehouse_tables, read_catalog, read_tags

PROFILE_COLUMNS = [
    "table_name",
    "column_name",
    "row_count",
    "completeness_score",
    "uniqueness_score",
    "count_of_nulls",
    "distinct_count",
    "min_value",
    "max_value",
    "tags",
    "column_key_type",
]


def _min_max_metrics(name: str, dt_: T.DataType) -> dict:
    c = col(name)
    out = {"nn": F.count(c)}
    if is_orderable(dt_):
        text = value_text(c, dt_)
        if text is not None:
            out["min_value"] = F.min(c).cast("string") if text is not None else None
            out["max_value"] = F.max(c).cast("string") if text is not None else None
    return out


def basic_metrics(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): n, nn, min_value, max_value (as text), distinct_count."""
    fields = [("nn", "bigint"), ("min_value", "string"), ("max_value", "string")]
    singles = union_all(
        [per_column_agg(df, name, df.columns, _min_max_metrics, fields) for name, df in tables.items()]
    )
    distincts = distinct_and_duplicates([(name, df, df.columns) for name, df in tables.items()]).select(
        "table_name", "column_name", "distinct_count"
    )
    return singles.join(distincts, ["table_name", "column_name"], "left")


def tag_lookup(tags: DataFrame) -> DataFrame:
    """(full_name, tag): one tag per upper-cased, trimmed ``TABLE.COLUMN``."""
    return tags.groupBy(F.upper(F.trim("full_column_name")).alias("full_name")).agg(F.min("tag").alias("tag"))


def profile_rows(catalog: DataFrame, tags: DataFrame, metrics: DataFrame, table_filter: list[str]) -> DataFrame:
    """Join catalog columns of the listed tables with their metrics and tags."""
    cat = (
        catalog.where(F.upper(F.trim("table_name")).isin(table_filter))
        .select(
            F.col("table_name"),
            F.col("column_name"),
            F.upper(F.trim("table_name")).alias("_t"),
            F.upper(F.trim("column_name")).alias("_c"),
            F.col("key_type").alias("column_key_type"),
        )
        .dropDuplicates(["_t", "_c"])
    )
    m = metrics.withColumnRenamed("table_name", "_t").withColumnRenamed("column_name", "_c")
    tl = tag_lookup(tags)
    table_n = metrics.groupBy(F.col("table_name").alias("_t")).agg(F.max("n").alias("_n"))
    joined = (
        cat.join(m, ["_t", "_c"], "left")
        .join(F.broadcast(table_n), "_t", "left")
        .join(F.broadcast(tl), F.concat_ws(".", F.col("_t"), F.col("_c")) == tl.full_name, "left")
    )
    n = F.coalesce(F.col("n"), F.col("_n"))
    return joined.select(
        F.col("table_name"),
        F.col("column_name"),
        n.cast("long").alias("row_count"),
        pct(F.col("nn"), n).alias("completeness_score"),
        F.when(F.col("distinct_count").isNotNull(), pct_or_zero(F.col("distinct_count"), F.col("nn"))).alias(
            "uniqueness_score"
        ),
        (n - F.col("nn")).cast("long").alias("count_of_nulls"),
        F.col("distinct_count").cast("long").alias("distinct_count"),
        "min_value",
        "max_value",
        F.col("tag").alias("tags"),
        "column_key_type",
    )


def warehouse_profile(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Profile every catalog column of every warehouse table in one job."""
    catalog = read_catalog(spark, warehouse_dir)
    tables = catalog_warehouse_tables(spark, warehouse_dir, catalog)
    return profile_rows(catalog, read_tags(spark, warehouse_dir), basic_metrics(tables), list(tables))


def profile_table(spark: SparkSession, catalog: DataFrame, tags: DataFrame, name: str, df: DataFrame) -> DataFrame:
    """Profile the catalog columns of one table given as a DataFrame (e.g. a release)."""
    return profile_rows(catalog, tags, basic_metrics({name: df}), [name])


def column_profile(
    spark: SparkSession,
    warehouse_dir: str,
    table: str = "DIM_CUSTOMER",
    run_ts: dt.datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Profile one table's catalog columns, stamp the run and write the profile
    partitioned by table and run date. Returns this run's written rows."""
    run_ts = run_ts or dt.datetime(2025, 2, 1, 0, 0, 0)
    catalog = read_catalog(spark, warehouse_dir)
    tags = read_tags(spark, warehouse_dir)
    name = table.strip().upper()
    tables = catalog_warehouse_tables(spark, warehouse_dir, catalog)
    prof = profile_table(spark, catalog, tags, name, tables[name]).withColumn(
        "job_run_timestamp", F.lit(run_ts).cast("timestamp")
    )
    path = f"{sinks.output_root(spark, output_dir)}/column_profile"
    sinks.write_partitioned(
        prof.withColumn("table", F.lit(name)).withColumn("run_date", F.lit(run_ts.date())), path, ["table", "run_date"]
    )
    written = spark.read.parquet(path).where((F.col("table") == name) & (F.col("run_date") == F.lit(run_ts.date())))
    return written.select(*PROFILE_COLUMNS, "job_run_timestamp")


__all__ = ["column_profile", "warehouse_profile", "profile_table", "resolve"]
