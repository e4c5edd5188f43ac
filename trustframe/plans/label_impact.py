"""What another classification of columns would change in the releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustframe.functions.columns import col, resolve
from trustframe.plans.access import policy_frame
from trustframe.plans.catalog import classify_frame
from trustframe.sources.warehouse import read_catalog, read_grants, read_policy, read_tags, read_warehouse


def label_change_impact(spark: SparkSession, warehouse_dir: str, rules: DataFrame) -> DataFrame:
    """Every released column whose treatment would change if ``rules`` labelled the columns.

    ``rules`` has the form that ``catalog.classify_frame`` takes: patterns of column names with labels, the first
    match wins, and columns without one count as not personal. The stored labels are compared with these
    alone. A change exposes a column, protects it, or alters how it is protected; values_affected counts its
    non-NULL values (NULL if the table lacks the column).
    """
    catalog, grants, policy = read_catalog(spark, warehouse_dir), read_grants(spark, warehouse_dir), read_policy(spark, warehouse_dir)
    key = ["user_name", "table_name", "column_name"]

    def treatment(tags: DataFrame, when: str) -> DataFrame:
        decided = policy_frame(catalog, tags, grants, policy)
        return decided.select(*key, *[F.col(c).alias(f"{when}_{c}") for c in ("method", "argument", "treated")])

    both = treatment(read_tags(spark, warehouse_dir), "old").join(treatment(classify_frame(spark, catalog, rules), "new"), key)
    same = F.col("old_method").eqNullSafe(F.col("new_method")) & F.col("old_argument").eqNullSafe(F.col("new_argument"))
    change = F.when(~F.col("new_treated"), "exposed").when(~F.col("old_treated"), "protected").otherwise("altered")
    changed = both.filter(~same).select(*key, "old_method", "old_argument", "new_method", "new_argument", change.alias("change")).collect()

    columns = {}
    for r in changed:  # one row per user, table and column at most
        columns.setdefault(r.table_name, set()).add(r.column_name)
    values = {}
    for table, df in read_warehouse(spark, warehouse_dir, sorted(columns)).items():
        present = [c for c in sorted(columns[table]) if resolve(df, c)]
        if present:
            counts = df.agg(*[F.count(col(resolve(df, c))) for c in present]).first()
            values |= {(table, c): n for c, n in zip(present, counts, strict=True)}
    return spark.createDataFrame(
        [(*r, values.get((r.table_name, r.column_name))) for r in changed],
        "user_name string, table_name string, column_name string, old_method string, old_argument string, "
        "new_method string, new_argument string, change string, values_affected bigint",
    )
