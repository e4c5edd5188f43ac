"""Table scorecards: "which of my tables can I trust?"

A scorecard row combines four scores into a weighted quality score:

* completeness: share of non-NULL cells;
* uniqueness: share of distinct rows (rows equal in every column count once);
* referential integrity: mean score of the table's declared foreign keys;
* freshness: decays 0.27 points per day since the catalog's last change date.

Each table costs one aggregation for cells, one grouping for distinct rows and, for
all foreign keys of all tables together, one key-count join (see ``operators.integrity``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustframe.functions.scores import days_since, freshness_score, parse_catalog_date, pct, weighted_score
from trustframe.operators import integrity
from trustframe.operators.table_metrics import row_profile, schema_facts
from trustframe.sources import sinks
from trustframe.sources.warehouse import WAREHOUSE_TABLES, read_catalog, read_warehouse

DEFAULT_AS_OF = "2025-02-01"


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def freshness_frame(catalog: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per catalog table_name (as written): last_modified, days_since_modified, freshness_score."""
    per_table = catalog.groupBy("table_name").agg(F.max(parse_catalog_date(F.col("last_modified_date"))).alias("last_modified"))
    days = days_since(as_of, F.col("last_modified"))
    return per_table.select(
        "table_name",
        "last_modified",
        days.cast("int").alias("days_since_modified"),
        freshness_score(days).alias("freshness_score"),
    )


def freshness_scores(spark: SparkSession, warehouse_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days since each catalog table last changed, and its freshness score, as of ``as_of``."""
    return freshness_frame(read_catalog(spark, warehouse_dir), as_of)


def referential_integrity(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Share of child rows with a non-NULL key that find a parent, per declared foreign key."""
    catalog = read_catalog(spark, warehouse_dir)
    fks = integrity.declared_foreign_keys(catalog)
    tables = read_warehouse(spark, warehouse_dir, sorted({fk.child_table for fk in fks} | {fk.parent_table for fk in fks}))
    return integrity.integrity_scores(spark, tables, fks)


def orphan_keys(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Every orphan foreign-key value with the number of child rows holding it."""
    catalog = read_catalog(spark, warehouse_dir)
    fks = integrity.declared_foreign_keys(catalog)
    tables = read_warehouse(spark, warehouse_dir, sorted({fk.child_table for fk in fks} | {fk.parent_table for fk in fks}))
    return integrity.orphan_key_counts(spark, tables, fks)


def integrity_per_table(catalog: DataFrame, scores: DataFrame) -> DataFrame:
    """Plain mean of FK scores per catalog table_name; fk_count counts non-NULL scores."""
    names = catalog.select("table_name").distinct()
    per = scores.groupBy(F.col("child_table").alias("_t")).agg(
        F.count("integrity_score").cast("int").alias("fk_count"), F.avg("integrity_score").alias("ref_integrity_score")
    )
    return names.join(per, F.upper(F.trim(names.table_name)) == per._t, "left").select(
        "table_name", F.coalesce("fk_count", F.lit(0)).cast("int").alias("fk_count"), "ref_integrity_score"
    )


def integrity_by_table(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One referential-integrity score per catalog table: the mean over its foreign keys."""
    catalog = read_catalog(spark, warehouse_dir)
    return integrity_per_table(catalog, referential_integrity(spark, warehouse_dir))


def scorecards(
    spark: SparkSession,
    catalog: DataFrame,
    tables: dict[str, DataFrame],
    all_tables: dict[str, DataFrame],
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Scorecard rows for ``tables`` (upper-case name to DataFrame).

    ``all_tables`` must also hold the parents of their foreign keys.
    """
    fks = [fk for fk in integrity.declared_foreign_keys(catalog) if fk.child_table in tables]
    scores = integrity.integrity_scores(spark, all_tables, fks)
    ref = scores.groupBy(F.col("child_table").alias("table_name")).agg(F.avg("integrity_score").alias("ref_integrity_score"))
    fresh = (
        freshness_frame(catalog, as_of)
        .select(F.upper(F.trim("table_name")).alias("table_name"), "freshness_score")
        .groupBy("table_name")
        .agg(F.max("freshness_score").alias("freshness_score"))
    )
    parts = []
    for name, df in tables.items():
        facts = schema_facts(df)
        parts.append(row_profile(df, name).withColumn("ws", F.lit(facts["whitespace_count"]).cast("int")))
    base = _union(parts)
    out = base.join(ref, "table_name", "left").join(fresh, "table_name", "left")
    n = F.col("total_rows")
    comp = pct(F.col("cells") - F.col("null_cells"), F.col("cells"))
    uniq = pct(F.col("distinct_rows"), n)
    scored = out.select(
        "table_name",
        comp.alias("completeness_score"),
        uniq.alias("uniqueness_score"),
        "ref_integrity_score",
        "freshness_score",
        "total_rows",
        F.col("total_columns").cast("int").alias("total_columns"),
        F.col("ws").alias("count_of_column_name_containing_whitespace"),
        F.col("null_cells").alias("null_values"),
        (n - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
    )
    return scored.select(
        "table_name",
        "completeness_score",
        "uniqueness_score",
        "ref_integrity_score",
        "freshness_score",
        weighted_score(
            {
                "completeness_score": F.col("completeness_score"),
                "uniqueness_score": F.col("uniqueness_score"),
                "ref_integrity_score": F.col("ref_integrity_score"),
                "freshness_score": F.col("freshness_score"),
            }
        ).alias("avg_dq_score"),
        "total_rows",
        "total_columns",
        "count_of_column_name_containing_whitespace",
        "null_values",
        "duplicate_rows",
    )


def warehouse_scorecard(spark: SparkSession, warehouse_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One scorecard row for each warehouse table, in a single job."""
    catalog = read_catalog(spark, warehouse_dir)
    tables = read_warehouse(spark, warehouse_dir, WAREHOUSE_TABLES)
    return scorecards(spark, catalog, tables, tables, as_of)


def table_scorecard(
    spark: SparkSession,
    warehouse_dir: str,
    table: str = "DIM_CUSTOMER",
    as_of=DEFAULT_AS_OF,
    run_ts: dt.datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score one table, stamp the run, and write the scorecard partitioned by table and
    run date (a same-date rerun replaces it). Returns the written rows of this run."""
    run_ts = run_ts or dt.datetime(2025, 2, 1, 0, 0, 0)
    catalog = read_catalog(spark, warehouse_dir)
    all_tables = read_warehouse(spark, warehouse_dir, WAREHOUSE_TABLES)
    name = table.strip().upper()
    card = scorecards(spark, catalog, {name: all_tables[name]}, all_tables, as_of).withColumn(
        "job_run_timestamp", F.lit(run_ts).cast("timestamp")
    )
    root = sinks.output_root(spark, output_dir)
    path = f"{root}/table_scorecard"
    out = card.withColumn("table", F.col("table_name")).withColumn("run_date", F.to_date("job_run_timestamp"))
    sinks.write_partitioned(out, path, ["table", "run_date"])
    written = spark.read.parquet(path).where(
        (F.col("table") == name) & (F.col("run_date") == F.lit(run_ts.date()))
    )
    return written.select(*card.columns)


# Reference SQL (DuckDB) for freshness_scores with as_of 2025-02-01: latest parsable
# dd/MM/yyyy change date per catalog table, days to as_of, and the decayed score.
FRESHNESS_SCORES_SQL = """
WITH p AS (
  SELECT table_name, max(try_strptime(last_modified_date, '%d/%m/%Y'))::DATE AS last_modified
  FROM column_catalog GROUP BY table_name
), d AS (
  SELECT table_name, last_modified, date_diff('day', last_modified, DATE '2025-02-01')::INT AS days FROM p
)
SELECT table_name, last_modified, days AS days_since_modified,
       CASE WHEN days IS NULL THEN NULL
            WHEN 100.0 * (1 - 0.0027 * days) < 0 THEN 0.0
            ELSE 100.0 * (1 - 0.0027 * days) END AS freshness_score
FROM d
"""
